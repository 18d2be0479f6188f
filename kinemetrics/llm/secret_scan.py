"""Find credentials in texts and tell live ones from copied examples.

Patterns find candidates; how many owners and repositories of the corpus hold the same value
decides what it is. A value in many places is an example that people copy from tutorials;
one that a single owner holds looks live. Everything runs as SQL expressions, aggregations
and joins; values leave their text only as hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemetrics.sources.tables import shared_dir


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds candidates; ``group`` (0: the whole match) is the value, which needs
    ``least`` characters. ``quick`` must match any text with a candidate."""

    name: str
    pattern: str
    group: int
    least: int
    quick: str


#: Certain by their form, in the order in which they are listed.
BASE_KINDS = (
    Kind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        r"""(?i)(?:passw|secret|token|api_?key)[a-z]*["']?\x20*[:=]""",
    ),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Kind("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
#: Long mixtures of letters and digits: reported only if their owner is the only one. Twelve
#: characters in a row must mix both, which dates, paths and hyphenated words don't. Addresses
#: are matched without a value up to their query, so that links stay whole; a query, or an
#: address with a user's name and password, is searched like other text.
OWNED_KIND = Kind(
    "owned",
    r"""(?i:https?://|ftp://|www\.)(?![^\s/?#]*@)[^\s?#"'<>]*+"""
    r"|(?<![A-Za-z0-9+/_=-])"
    r"(?=[A-Za-z0-9+/_=-]*?(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12})"
    r"([A-Za-z0-9+/_=-]{20,})",
    1,
    20,
    r"[A-Za-z0-9+/_=-]{20}",
)

_SPANS = "array<struct<start: int, end: int, rank: int, kind: string, hash: string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once: plain expressions inside a lambda are
    computed again for every element."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each has elements, so that work over all
    blocks for every block, and over all of a block for each of its elements, stays small."""

    def cut(items: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size)
        return F.transform(starts, lambda at: F.slice(items, at, size))

    return _once(items, cut)


def _sum(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, x: total + x)


def _running_totals(lengths: Column) -> Column:
    """The sum of every element and all before it."""

    def inside(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, i: before + _sum(F.slice(block, F.lit(1), i + 1)))

    def over(cut: Column) -> Column:
        blocks, sums = cut["blocks"], cut["sums"]
        return F.flatten(
            F.transform(
                blocks,
                lambda block, b: _once(_sum(F.slice(sums, F.lit(1), b)), lambda before: inside(block, before)),
            )
        )

    both = _once(_blocks(lengths), lambda b: F.struct(b.alias("blocks"), F.transform(b, _sum).alias("sums")))
    return _once(both, over)


def find_spans(text: Column, kind: Kind, rank: int) -> Column:
    """The non-overlapping matches of a kind as code point offsets, leftmost first.

    Spark returns matches without places, so those are summed up from the lengths of the
    matches and of the stretches between them.
    """
    # Runs of one character class can be asked for at their least length at once: a shorter
    # run holds no match, and nothing else can begin inside it.
    pattern = kind.pattern
    if kind.group == 0 and pattern.endswith("+"):
        fixed = len("AKIA") if pattern.startswith("AKIA") else 0
        pattern = f"{pattern[:-1]}{{{kind.least - fixed},}}"
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(kind.group)).alias("values"),
        F.split(text, pattern, -1).alias("between"),
    )

    def places(found: Column) -> Column:
        step = F.transform(found["matches"], lambda m, i: F.length(found["between"][i]) + F.length(m))
        return _once(
            _running_totals(step),
            lambda ends: F.transform(
                found["values"],
                lambda value, i: F.struct(
                    (ends[i] - F.length(found["matches"][i])).alias("start"),
                    ends[i].alias("end"),
                    F.lit(rank).alias("rank"),
                    F.lit(kind.name).alias("kind"),
                    F.when(F.length(value) >= kind.least, F.sha2(value, 256)).alias("hash"),
                ),
            ),
        )

    kept = F.filter(_once(found, places), lambda x: x["hash"].isNotNull())
    return F.when(text.rlike(kind.quick), kept.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, of which only near blocks are looked at."""

    def reach(block: Column) -> Column:
        return F.struct(
            F.array_min(F.transform(block, lambda x: x["start"])).alias("start"),
            F.array_max(F.transform(block, lambda x: x["end"])).alias("end"),
            block.alias("spans"),
        )

    def meets(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def free(blocks: Column) -> Column:
        return F.filter(
            spans,
            lambda x: ~F.exists(blocks, lambda b: meets(b, x) & F.exists(b["spans"], lambda o: meets(o, x))),
        )

    held = F.transform(_blocks(others), reach)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), _once(held, free)).otherwise(spans)


def candidates(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns and ``spans`` of every document, base kinds and owner-dependent ones.

    The latter are left out where they overlap a base span. A null text has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[find_spans(whole, kind, i) for i, kind in enumerate(BASE_KINDS)])
    owned = find_spans(whole, OWNED_KIND, len(BASE_KINDS))

    def together(found: Column) -> Column:
        return F.array_sort(F.concat(found["base"], _apart(found["owned"], found["base"])))

    both = F.struct(base.alias("base"), owned.alias("owned"))
    return documents.select(*keep, _once(both, together).alias("spans"))


def scan_secrets(
    documents: DataFrame,
    keep: list[str],
    owner: str = "source",
    repository: tuple[str, ...] = ("source", "lang"),
    text: str = "text",
    max_owners: int = 1,
) -> DataFrame:
    """Per document: the kept columns and ``spans``, ordered by start and kind, each with
    ``owners`` and ``repositories`` (how many hold the same value) and ``live`` (at most
    ``max_owners`` do).

    Base kinds are always reported, the owner-dependent kind only where it is live. Null
    owners count as one owner. Repeated rows each give a row. Columns may have any names.
    """
    shared_dir(documents.sparkSession)
    # Renamed, so that columns of any name can be kept.
    names = [f"k{i}" for i in range(len(keep))]
    places = documents.select(
        *[F.col(k).alias(name) for k, name in zip(keep, names)],
        F.col(text).alias("text"),
        F.xxhash64(F.lit("owner"), owner).alias("_owner"),
        F.xxhash64(F.lit("repository"), *repository).alias("_repository"),
        F.monotonically_increasing_id().alias("_row"),
    )
    found = candidates(places, [*names, "_owner", "_repository", "_row"]).checkpoint()
    rows = found.select("_owner", "_repository", "_row", F.explode("spans").alias("span"))
    value = F.col("span.hash").alias("hash")
    held = rows.select(value, "_owner", "_repository").distinct()
    counts = held.groupBy("hash").agg(
        F.count_distinct("_owner").alias("owners"), F.count("*").alias("repositories")
    )
    # Stored, so that the join has a shuffle of its own, which Spark can split where a value is
    # copied very often.
    counts = counts.checkpoint()
    live = F.col("owners") <= max_owners
    judged = (
        rows.withColumn("hash", value)
        .join(counts, "hash")
        .where(live | (F.col("span.rank") < len(BASE_KINDS)))
        .groupBy("_row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "span.start", "span.rank", "span.end", "span.kind", "owners", "repositories", live.alias("live")
                    )
                )
            ).alias("spans")
        )
    )
    return found.drop("spans", "_owner", "_repository").join(judged, "_row", "left").select(
        *[F.col(name).alias(k) for k, name in zip(keep, names)],
        F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"),
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(
        ",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch covered by spans (ordered by start) replaced by a mark."""
    def covered(blocks: Column) -> Column:
        return F.transform(
            blocks,
            lambda block: F.struct(
                block.alias("spans"), F.array_max(F.transform(block, lambda x: x["end"])).alias("end")
            ),
        )

    def rewrite(part: Column, first: Column, block: Column) -> Column:
        """A part of the text, which begins at ``first``, up to the end of a block of spans."""

        def step(done: Column, span: Column) -> Column:
            before = F.substring(part, done["at"] - first + 1, span["start"] - done["at"])
            more = F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit(mark)))
            return F.struct(
                F.greatest(done["at"], span["end"]).alias("at"), more.otherwise(done["out"]).alias("out")
            )

        start = F.struct(first.alias("at"), F.lit("").alias("out"))
        return F.aggregate(block, start, step, lambda done: done["out"])

    def upto(blocks: Column, count: Column) -> Column:
        ends = F.transform(F.slice(blocks, F.lit(1), count), lambda b: b["end"])
        return F.coalesce(F.array_max(ends), F.lit(0))

    def whole(blocks: Column) -> Column:
        def one(block: Column, b: Column) -> Column:
            return _once(
                F.struct(upto(blocks, b).alias("at"), upto(blocks, b + 1).alias("end")),
                lambda r: _once(
                    F.substring(text, r["at"] + 1, r["end"] - r["at"]),
                    lambda part: rewrite(part, r["at"], block["spans"]),
                ),
            )

        rest = F.substring(text, upto(blocks, F.size(blocks)) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, one), ""), rest)

    return F.when(F.size(spans) > 0, _once(covered(_blocks(spans)), whole)).otherwise(text)
