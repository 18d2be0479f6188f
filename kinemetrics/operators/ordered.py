"""Per-ball "what came before" values that stay parallel on a ball with many rows.

A window partitioned by ball alone puts a whole ball into one task. These helpers cut each
ball's ordered rows into parts (time buckets or arrival-order chunks), compute the value
within each part with a window over (ball, part), and bring in what precedes the part as
one extra carry row, found from a small per-(ball, part) summary and a window over parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def seq_chunk_width(
    df: DataFrame, seq: str = "seq", rows_per_chunk: int = 2_000_000, with_count: bool = False
):
    """A width for cutting ``seq`` into chunks of about ``rows_per_chunk`` rows overall.

    One small aggregate (min, max, count) read back to the driver. With ``with_count``,
    returns (width, number of chunks).
    """
    r = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if r is None or r["n"] == 0 or r["lo"] is None:
        return (1, 1) if with_count else 1
    chunks = max(1, -(-int(r["n"]) // rows_per_chunk))
    span = int(r["hi"]) - int(r["lo"]) + 1
    width = max(1, -(-span // chunks))
    return (width, chunks) if with_count else width


def part_of(col: str, width: int) -> Column:
    """Floor of ``col / width`` as an exact integer."""
    return F.expr(f"({col} div {int(width)}L) - CAST({col} % {int(width)}L < 0 AS BIGINT)")


_INT_BITS = {"bigint": 64, "int": 32, "smallint": 16, "tinyint": 8}


def packed_order(df: DataFrame, order: list[str]) -> Column | None:
    """One exact DECIMAL(38,0) key ordering rows as the non-null integral ``order``
    columns do (each shifted to be non-negative, then concatenated in binary), or None
    when a column is not integral or they need more than 126 bits."""
    widths = [_INT_BITS.get(df.schema[c].dataType.simpleString()) for c in order]
    if any(w is None for w in widths) or sum(widths) > 126:
        return None
    key = None
    for c, w in zip(order, widths):
        term = f"(CAST({c} AS DECIMAL(38,0)) + CAST({2 ** (w - 1)} AS DECIMAL(38,0)))"
        key = term if key is None else f"({key} * CAST({2 ** w} AS DECIMAL(38,0)) + {term})"
    return F.expr(key)


def previous_value(
    df: DataFrame,
    keys: list[str],
    part: str,
    order: list[str],
    value: Column,
    how: str = "last",
    out: str = "prev",
) -> DataFrame:
    """Add column ``out``: over the rows of the same ``keys`` strictly before each row in
    ``order`` (which must sort within ``part``, and parts must follow each other), either
    the value of the immediately preceding row (``how='last'``) or the greatest value
    (``how='max'``). Null when no row precedes.
    """
    tagged = df.withColumn("_v", value).withColumn("_carry", F.lit(False))
    if how not in ("last", "max"):
        raise ValueError(how)
    key = packed_order(tagged, order) if how == "last" else None
    if how == "max":
        per_part = tagged.groupBy(*keys, part).agg(F.max("_v").alias("_pv"))
    elif key is not None:
        # Primitive buffers: a hash aggregate. max_by keeps the first row among equal keys
        # in every step, so the fields of a struct value come from one row.
        vtype = tagged.schema["_v"].dataType
        if isinstance(vtype, T.StructType):
            names = [f.name for f in vtype.fields]
            per_part = tagged.groupBy(*keys, part).agg(
                *[F.max_by(F.col("_v")[n], key).alias(f"_pv{i}") for i, n in enumerate(names)]
            ).select(
                *keys, part,
                F.struct(*[F.col(f"_pv{i}").alias(n) for i, n in enumerate(names)]).alias("_pv"),
            )
        else:
            per_part = tagged.groupBy(*keys, part).agg(F.max_by(F.col("_v"), key).alias("_pv"))
    else:
        per_part = tagged.groupBy(*keys, part).agg(
            F.max_by(F.col("_v"), F.struct(*order)).alias("_pv")
        )
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    agg_before = (
        F.last("_pv", ignorenulls=True).over(before) if how == "last" else F.max("_pv").over(before)
    )
    carry = (
        per_part.select(*keys, part, agg_before.alias("_v"))
        .where(F.col("_v").isNotNull())
        .withColumn("_carry", F.lit(True))
    )
    # Carry rows have null order columns, which sort first.
    for c in tagged.columns:
        if c not in carry.columns:
            carry = carry.withColumn(c, F.lit(None).cast(tagged.schema[c].dataType))
    both = tagged.unionByName(carry.select(*tagged.columns))
    within = Window.partitionBy(*keys, part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    if how == "last":
        prev = F.lag("_v").over(within)
    else:
        prev = F.max("_v").over(within.rowsBetween(Window.unboundedPreceding, -1))
    return both.withColumn(out, prev).where(~F.col("_carry")).drop("_v", "_carry")
