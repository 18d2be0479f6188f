"""Drop lines that many documents share.

Every line leaves its document only as a hash. The hashes are dealt out in ranges of (hash,
document, position) and sorted within them, so a line's places follow each other by document.
A task streams through them and counts a document where its first place comes. A line that
very many documents share is spread over as many ranges as it needs: a run that touches the
border of a range is decided once the counts of its parts have been added up.

The result is one bitmap per document that says which lines stay, not another copy of the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kinemetrics.llm.rows import TEXTS_AT_ONCE
from kinemetrics.sources.tables import shared_dir

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_HASH = ["hash_high", "hash_low"]
_DOC = ["doc_high", "doc_low"]
_LONG = pa.int64()


def line_keys(text: str) -> list[bytes]:
    """What lines are compared by: without white space at both ends, A-Z lower-cased."""
    return [line.strip() for line in text.encode().translate(_LOWER).split(b"\n")]


def _halves(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of each value's 128-bit hash."""
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, data)), ">i8").astype(np.int64)
    return both[::2], both[1::2]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line that isn't blank; ``first`` where its document first has it."""
    for part in _parts(batches):
        names = [c.to_numpy() for c in part.columns[:2]]
        texts = part.column(2).to_pylist()
        keys = [line_keys(t) for t in texts]
        lengths = [len(k) for k in keys]
        flat = [k for own in keys for k in own]
        if not any(flat):
            continue
        high, low = _halves(flat)
        doc = np.repeat(np.arange(len(texts)), lengths)
        at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        order = np.lexsort((at, low, high, doc))
        same = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0) & (np.diff(doc[order]) == 0)
        first = np.zeros(len(flat), np.int64)
        first[order] = np.append(True, ~same)
        filled = np.array([bool(k) for k in flat])
        columns = [high, low, names[0][doc], names[1][doc], at, first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[filled], _LONG) for c in columns], [*_HASH, *_DOC, "position", "first"]
        )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _decide(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stream sorted places and return those of lines in at least ``least`` documents.

    Of the lines at both ends of a range it also returns the number of documents (without a
    position), and their places while undecided (with their hash). Places of a line are held
    back until it has enough documents, so those of fewer than ``least`` documents wait.
    """

    def rows(places: np.ndarray, with_hash: bool) -> pa.RecordBatch:
        hashes = [pa.array(places[i]) if with_hash else pa.nulls(places.shape[1], _LONG) for i in (0, 1)]
        rest = [pa.array(places[i]) for i in (2, 3, 4)]
        return pa.RecordBatch.from_arrays([*hashes, *rest, pa.nulls(places.shape[1], _LONG)], names)

    def count(key: np.ndarray, documents: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([int(k)]) for k in key] + [pa.nulls(1, _LONG)] * 3 + [pa.array([documents])], names
        )

    names = [*_HASH, *_DOC, "position", "documents"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, documents, held, at_start, last = None, 0, [], True, None

        def close(at_end: bool) -> Iterator[pa.RecordBatch]:
            if at_start or at_end:
                yield count(key, documents)
                yield from (rows(h, True) for h in held)

        for batch in batches:
            if not batch.num_rows:
                continue
            data = np.stack([c.to_numpy() for c in batch.columns])
            # Equal rows come from copies of a document, which is counted once.
            before = data[:5, :1] if last is None else last
            copies = (np.diff(np.concatenate([before, data[:5]], axis=1)) == 0).all(0)
            copies[0] &= last is not None
            data[5, copies], last = 0, data[:5, -1:]
            starts = np.flatnonzero((np.diff(data[:2], axis=1) != 0).any(0)) + 1
            starts = np.concatenate([[0], starts])
            ends = np.append(starts[1:], data.shape[1])
            firsts = np.add.reduceat(data[5], starts)
            # Runs that begin and end within the batch are decided together.
            inner = np.zeros(len(starts), bool)
            inner[1:-1] = firsts[1:-1] >= least
            shared = np.repeat(inner, ends - starts)
            if shared.any():
                yield rows(data[:, shared], False)
            for i in sorted({0, len(starts) - 1}):
                part = data[:, starts[i] : ends[i]]
                if key is None or (part[:2, 0] != key).any():
                    if key is not None:
                        yield from close(False)
                        at_start = False
                    key, documents, held = part[:2, 0], 0, []
                documents += int(firsts[i])
                held.append(part)
                if documents >= least:
                    yield from (rows(h, False) for h in held)
                    held = []
        if key is not None:
            yield from close(True)

    return run


def _named(documents: DataFrame, keep: Sequence[str], doc_id: str, text: str) -> DataFrame:
    """A 128-bit name made of each document's id and text, which is the same in every scan, then
    its text and the kept columns (``k0``, ``k1`` ...)."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    names = [F.xxhash64(F.lit(i), F.col(doc_id), whole).alias(c) for i, c in enumerate(_DOC)]
    return documents.select(*names, whole.alias("text"), *[F.col(k).alias(f"k{i}") for i, k in enumerate(keep)])


def shared_lines(documents: DataFrame, least: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_high``, ``doc_low`` (a document's name) and ``position`` of every line, blank ones
    aside, that at least ``least`` documents have."""
    shared_dir(documents.sparkSession)
    # Rows equal in id and text are one document.
    columns = ", ".join(f"{c} long" for c in [*_HASH, *_DOC, "position", "first"])
    places = _named(documents, [], doc_id, text).mapInArrow(_places, columns)
    order = [*_HASH, *_DOC, "position"]
    ranges = places.repartitionByRange(*order).sortWithinPartitions(*order)
    found = ranges.mapInArrow(_decide(least), ", ".join(f"{c} long" for c in [*order, "documents"])).checkpoint()
    # From each range come at most two counts, and undecided places of few documents.
    ends = found.where("position IS NULL").groupBy(*_HASH).agg(F.sum("documents").alias("documents"))
    waiting = found.where("position IS NOT NULL AND hash_high IS NOT NULL")
    waiting = waiting.join(ends.where(F.col("documents") >= least), _HASH, "left_semi")
    decided = found.where("position IS NOT NULL AND hash_high IS NULL")
    return decided.select(*_DOC, "position").unionByName(waiting.select(*_DOC, "position")).distinct()


def as_bitmap(text: str, stays: np.ndarray) -> tuple:
    """Number of lines and a compressed bitmap with a 1 for every line that stays."""
    return len(stays), zlib.compress(np.packbits(stays).tobytes(), 1)


def stays_of(lines: int, bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=lines).astype(bool)


def kept_text(text: str, stays: np.ndarray) -> str:
    return "\n".join(line for line, stay in zip(text.split("\n"), stays.tolist()) if stay)


def deduplicate_lines(
    documents: DataFrame,
    keep: Sequence[str],
    least: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    result: Callable[[str, np.ndarray], tuple] = as_bitmap,
    values: str = "n_lines int, bitmap binary",
) -> DataFrame:
    """Per document: the kept columns and which of its lines stay once those in at least
    ``least`` documents are dropped, everywhere.

    ``result`` turns a text and its lines' fate into the ``values``. Lines are parted by \\n and
    compared without white space at their ends and with A-Z lower-cased; blank ones stay. A null
    or empty text is one blank line. Rows equal in id and text count as one document, and each
    gives a row.
    """
    added = T._parse_datatype_string(values)
    fields = [*(T.StructField(k, documents.schema[k].dataType) for k in keep), *added.fields]
    names = [f"c{i}" for i in range(len(fields))]
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            made = []
            for text, dropped in zip(part.column(0).to_pylist(), part.column(1)):
                stays = np.ones(text.count("\n") + 1, bool)
                if dropped.is_valid:
                    stays[dropped.values.to_numpy()] = False
                made.append(result(text, stays))
            columns = [pa.array(v, t) for v, t in zip(zip(*made), types)]
            yield pa.RecordBatch.from_arrays([*part.columns[2:], *columns], names)

    dropped = shared_lines(documents, least, doc_id, text).groupBy(*_DOC).agg(F.collect_list("position").alias("dropped"))
    # Hashing the few positions spares a sort of the texts.
    rows = _named(documents, keep, doc_id, text).join(dropped.hint("shuffle_hash"), _DOC, "left")
    rows = rows.select("text", "dropped", *[f"k{i}" for i in range(len(keep))])
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, fields)])
    return rows.mapInArrow(run, schema).toDF(*[f.name for f in fields])
