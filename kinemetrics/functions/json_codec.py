"""JSON payload codec as column expressions.

Decoding reads every field as text first, so that the job can tell apart the three ways a
payload fails, in this order:

* ``malformed_json`` -- null or empty, not exactly one JSON object (literal null, an
  array, broken or cut text, single quotes, bare NaN, anything after the object);
* ``invalid_number`` -- a number field missing, null, or not a number (a word, true,
  1e999, which does not fit a double);
* ``out_of_range`` -- a number NaN or infinite (quoted "NaN" / "Infinity"), or a speed at
  or above 1e15 for positions.

Numbers may be quoted; timestampMs is truncated toward zero. Ids are read as text: a
numeric id becomes its text and an object id its compact JSON text. Unknown fields are
ignored and a repeated field keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinemetrics.functions.columns import MAX_SPEED, is_finite, speed_magnitude

CORRUPT = "_corrupt_record"

POSITION_IDS = ["sessionId", "ballId"]
POSITION_NUMBERS = ["timestampMs", "x", "y", "vx", "vy"]
COLLISION_IDS = ["sessionId", "ballAId", "ballBId"]
COLLISION_NUMBERS = ["timestampMs", "x", "y", "relativeSpeed"]

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


#: Numbers as text: plain decimal ones, and the names of those that aren't finite.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NAMED_NUMBER = r"^\s*(NaN|[+-]?Infinity)\s*$"


def _is_one_object(value: Column) -> Column:
    # Exactly one JSON value that starts with "{": wrapping it in [ ] must give a valid
    # array of length one, which rejects a second object and most trailing text. A closing
    # bracket would end that array early; ``parse_text`` finds those.
    braced = value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$")
    one_value = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))).eqNullSafe(1)
    return F.coalesce(braced & one_value, F.lit(False))


def _timestamp(text: Column) -> Column:
    """Truncated toward zero by cutting the fraction off; with an exponent, through a decimal."""
    whole = F.regexp_replace(F.trim(text), r"\.[0-9]*$", "")
    whole = F.when(whole.isin("", "+", "-"), "0").otherwise(whole)
    number = F.when(text.rlike("[eE]"), text.try_cast("decimal(38,10)").try_cast("bigint"))
    return F.when(text.rlike(PLAIN_NUMBER), F.coalesce(number, whole.try_cast("bigint")))


def _double(text: Column) -> Column:
    """Null for other text than numbers, and for plain numbers that don't fit a double."""
    number = text.try_cast("double")
    fits = text.rlike(PLAIN_NUMBER) & is_finite(number)
    return F.when(fits | text.rlike(NAMED_NUMBER), number)


def parse_text(value: Column, ids: list[str], numbers: list[str]) -> Column:
    """Parse a payload into a struct of text fields (``v``) and the corrupt-record column.

    Bare numbers that have to keep their text (ids and the time) get quotes first, since the
    reader would print them anew: 1.50 as 1.5. An id that is an object stays as it is. The payload is read as a field of an object around it, so that text after its end breaks
    that object instead of being ignored."""
    names = "|".join(ids)
    bare = rf'("(?:{names}|timestampMs)"\s*:\s*)({JSON_NUMBER})(?=\s*[,}}])'
    nested = rf'"(?:{names})"\s*:\s*[{{\[]'
    # Few payloads have such a number; whole times are read as they are.
    needed = rf'"(?:(?:{names})"\s*:\s*-?[0-9]|timestampMs"\s*:\s*-?[0-9]+[.eE])'
    quoted = F.regexp_replace(value, bare, '$1"$2"')
    value = F.when(value.rlike(needed) & ~value.rlike(nested), quoted).otherwise(value)
    fields = T.StructType([T.StructField(f, T.StringType()) for f in ids + numbers])
    around = T.StructType([T.StructField("v", fields), T.StructField(CORRUPT, T.StringType())])
    return F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), around, JSON_OPTIONS)


def reason_for(parsed: str, value: Column, numbers: list[str], speed_pair=None) -> Column:
    """Rejection reason for a payload parsed into struct column ``parsed`` (null if valid)."""
    p = F.col(parsed)["v"]
    malformed = (
        value.isNull()
        | ~_is_one_object(value)
        | p.isNull()
        | F.col(parsed)[CORRUPT].isNotNull()
    )
    typed = {n: (_timestamp(p[n]) if n == "timestampMs" else _double(p[n])) for n in numbers}
    invalid = F.lit(False)
    out_of_range = F.lit(False)
    for n in numbers:
        named = F.coalesce(p[n].rlike(NAMED_NUMBER), F.lit(False))
        invalid = invalid | (typed[n].isNull() & ~named)
        out_of_range = out_of_range | named
    if speed_pair is not None:
        vx, vy = speed_pair
        out_of_range = out_of_range | ~F.coalesce(
            speed_magnitude(typed[vx], typed[vy]) < F.lit(MAX_SPEED), F.lit(False)
        )
    return (
        F.when(malformed, F.lit("malformed_json"))
        .when(invalid, F.lit("invalid_number"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def typed_fields(parsed: str, ids: list[str], numbers: list[str]) -> list[Column]:
    p = F.col(parsed)["v"]
    cols = [p[i].alias(i) for i in ids]
    for n in numbers:
        cols.append((_timestamp(p[n]) if n == "timestampMs" else _double(p[n])).alias(n))
    return cols


def encode_output(fields: list[str]) -> Column:
    """JSON text of the named columns; null values are written as JSON null, not omitted."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
