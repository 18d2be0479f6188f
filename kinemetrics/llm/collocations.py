"""Phrases that occur together more often than their parts do.

Every word occurrence points to a suffix: the group of its text, the word and up to three
words after it within its piece. Sorting these pointers puts equal beginnings side by side, so
the size of each run of equal beginnings is a phrase's number of occurrences.

A task first merges the equal suffixes it reads and cuts them, in order, at borders that split
all suffixes of the corpus into even ranges. Ranges follow the leading words, and a frequent
leading word is spread over as many as it needs. Each range is then sorted by multikey
three-way quicksort, which gives up a partition as soon as it holds too few occurrences. A
phrase that crosses a border is counted on both sides of it, and the parts are added up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinemetrics.sources.tables import shared_dir

#: Words of the longest phrase.
DEPTH = 4
#: Characters of text whose suffixes are sorted in one range.
RANGE_CHARS = 24_000_000
#: Bytes of text whose suffixes a task merges at a time.
MERGED_BYTES = 6_000_000
#: Share of the texts that the borders are chosen from, and suffixes for each one looked at.
BORDER_SHARE = 0.1
BORDER_STEP = 5_000

#: Ends of pieces become a byte that no text holds; A-Z become lower-case.
_END = b"\xff"
_TABLE = bytes(
    0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)

class Suffixes:
    """The different suffixes of some texts in word order, each with its number of occurrences.

    ``columns`` hold places in the sorted ``words``, counted from 1; 0 stands after the end of a
    piece."""

    def __init__(self, texts: list[bytes]) -> None:
        data = (b" " + _END + b" ").join(t.translate(_TABLE).replace(_END, b" \xff ") for t in texts)
        # Every byte that still counts as white space here separates words in the input, too.
        whole = pa.Array.from_buffers(
            pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(data)], np.int64)), pa.py_buffer(data)]
        )
        found = pc.ascii_split_whitespace(whole).flatten().cast(pa.large_binary())
        coded = found.dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        words = coded.dictionary.take(pa.array(order)).to_pylist()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(1, len(order) + 1)
        # The end mark is greater than any word; an empty string may stand at the borders.
        if words and words[-1] == _END:
            place[order[-1]] = 0
            words.pop()
        if words and words[0] == b"":
            place[order[0]] = 0
        ids = np.append(place[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64), [0] * DEPTH)
        columns = [ids[: len(ids) - DEPTH]]
        for i in range(1, DEPTH):
            columns.append(np.where(columns[-1] > 0, ids[i : len(ids) - DEPTH + i], 0))
        starts = columns[0] > 0
        high, low = ((columns[i] << 32 | columns[i + 1])[starts] for i in (0, 2))
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        first = np.flatnonzero(np.append(True, (np.diff(high) != 0) | (np.diff(low) != 0))[: len(high)])
        self.words = words
        self.columns = [(x[first] >> shift & 0xFFFFFFFF).astype(np.int32) for x in (high, low) for shift in (32, 0)]
        self.n = np.diff(np.append(first, len(high)))

    def place(self, suffix: tuple[bytes, ...]) -> int:
        """How many suffixes come before the given one."""
        low, high = 0, len(self.n)
        for word, column in zip(suffix, self.columns):
            at = bisect_left(self.words, word) + 1
            known = at <= len(self.words) and self.words[at - 1] == word
            part = column[low:high]
            low, high = low + np.searchsorted(part, at), low + np.searchsorted(part, at + known)
            if not known:
                break
        return int(low)

    def at(self, i: int) -> tuple[bytes, ...]:
        return tuple(self.words[c[i] - 1] for c in self.columns if c[i])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Suffixes]]:
    """Each language's suffixes among the next texts of a task."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text.encode())
                size += len(texts[lang][-1])
                if size > MERGED_BYTES:
                    yield from ((lang, Suffixes(found)) for lang, found in texts.items())
                    texts, size = {}, 0
    yield from ((lang, Suffixes(found)) for lang, found in texts.items())


def choose_borders(texts: DataFrame, ranges: int) -> list[tuple[str, tuple[bytes, ...]]]:
    """Suffixes that cut all suffixes into ``ranges`` of similar size, from a share of the texts.

    They decide which task counts what and never change a count."""
    if ranges < 2:
        return []

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = BORDER_STEP // 2
        for lang, found in _merged(batches):
            places = range(start, len(found.n), BORDER_STEP)
            start = (start - len(found.n)) % BORDER_STEP
            rows = [list(found.at(i)) for i in places]
            columns = [pa.array([lang] * len(rows), pa.string()), pa.array(rows, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "suffix"])

    seen = texts.sample(BORDER_SHARE, seed=7).mapInArrow(look, "lang string, suffix array<binary>").collect()
    rows = sorted((r["lang"].encode(), tuple(map(bytes, r["suffix"]))) for r in seen)
    cuts = sorted({rows[len(rows) * i // ranges] for i in range(1, ranges)}) if rows else []
    return [(lang.decode(), suffix) for lang, suffix in cuts]


def _routed(texts: DataFrame, borders: list[tuple[str, tuple[bytes, ...]]]) -> DataFrame:
    """Merged suffixes, one row for each task's share of a range."""
    sent = texts.sparkSession.sparkContext.broadcast(borders)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = sent.value
        langs = [lang.encode() for lang, _ in borders]
        for lang, found in _merged(batches):
            first = bisect_left(langs, lang.encode())
            own = [suffix for other, suffix in borders[first:] if other == lang]
            ends = [*(found.place(s) for s in own), len(found.n)]
            words = pa.array(found.words, pa.binary())
            for i, (low, high) in enumerate(zip([0, *ends], ends)):
                if low == high:
                    continue
                columns = [c[low:high] for c in found.columns]
                used = np.unique(np.concatenate(columns))
                used = used[used > 0]
                place = np.zeros(len(found.words) + 1, np.int32)
                place[used] = np.arange(1, len(used) + 1)
                packed = pack(words.take(pa.array(used - 1)), [place[c] for c in columns], found.n[low:high])
                values = [pa.array([first + i], pa.int32()), pa.array([lang]), pa.array([packed], pa.binary())]
                yield pa.RecordBatch.from_arrays(values, ["route", "lang", "suffixes"])

    return texts.mapInArrow(run, "route int, lang string, suffixes binary")


def pack(words: pa.Array, columns: list[np.ndarray], n: np.ndarray) -> bytes:
    """Sorted suffixes for the way to another task, where they would take several times the size
    of the texts: places in ``words``, the first ones as their differences, and numbers."""
    joined = b" ".join(words.to_pylist())
    columns = [np.diff(columns[0], prepend=np.int32(0)), *columns[1:], n]
    numbers = np.concatenate([np.array([len(joined), len(n)]), *columns]).astype(np.int32)
    size = numbers.nbytes + len(joined)
    return size.to_bytes(8, "little") + pa.compress(numbers.tobytes() + joined, "zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """What :func:`pack` was given."""
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    length, rows = np.frombuffer(data, np.int32, 2).tolist()
    numbers = np.frombuffer(data, np.int32, (DEPTH + 1) * rows, 8).reshape(DEPTH + 1, rows)
    words = pa.array(data[len(data) - length :].split(b" "), pa.binary())
    return words, [np.cumsum(numbers[0], dtype=np.int32), *numbers[1:DEPTH]], numbers[DEPTH].astype(np.int64)


def frequent_beginnings(columns: list[np.ndarray], n: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every beginning of the rows with its number of occurrences, by multikey three-way
    quicksort of pointers to the rows.

    A partition with fewer than ``least`` occurrences is given up, unless it holds the first or
    the last row in order: others of its kind may lie in the ranges beside this one. A 0 ends a
    row."""
    everything = np.arange(len(n), dtype=np.int32)
    waiting = [(everything, 0, (), True, True)]
    while waiting:
        pointers, depth, begin, is_first, is_last = waiting.pop()
        weights = n[pointers]
        if not len(pointers) or (weights.sum() < least and not is_first and not is_last):
            continue
        keys = columns[depth][pointers]
        some = keys[:: max(1, len(keys) // 9)]
        pivot = np.sort(some)[len(some) // 2]
        same = keys == pivot
        less = keys < pivot
        before, equal, after = pointers[less], pointers[same], pointers[~(less | same)]
        waiting.append((before, depth, begin, is_first, False))
        waiting.append((after, depth, begin, False, is_last))
        if pivot == 0:
            continue
        is_first, is_last = is_first and not len(before), is_last and not len(after)
        total = int(weights[same].sum())
        if total >= least or is_first or is_last:
            yield (*begin, int(pivot)), total
            if depth + 1 < len(columns):
                waiting.append((equal, depth + 1, (*begin, int(pivot)), is_first, is_last))


def count_phrases(
    documents: DataFrame, least: int, text: str = "text", lang: str = "lang", range_chars: int = RANGE_CHARS
) -> DataFrame:
    """``lang``, ``phrase`` (its words), ``a`` (its occurrences) for every phrase of up to four
    words that occurs at least ``least`` times in its language, and with an empty phrase the
    number of all word occurrences of the language.

    A null text is empty and a null language is ``und``. Ends of sentences and lines end a piece,
    and no phrase crosses them.
    """
    texts = documents.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    borders = choose_borders(texts, -(-chars // range_chars))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, words, columns, n = [], [], [[] for _ in range(DEPTH)], []
        for batch in batches:
            langs += batch.column(1).to_pylist()
            for packed in batch.column(2):
                own, places, times = unpack(packed.as_py())
                words.append(own)
                for column, values in zip(columns, places):
                    column.append(values)
                n.append(times)
        if not n:
            return
        # Every row brings words of its own; their places in one common order replace them.
        coded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(1, len(order) + 1)
        places = np.split(place[coded.indices.to_numpy()], np.cumsum([len(w) for w in words])[:-1])
        joined = []
        for column in columns:
            joined.append(np.concatenate([np.append(np.int32(0), p)[c] for p, c in zip(places, column)]))
            column.clear()
        known = sorted(set(langs), key=str.encode)
        of_lang = np.repeat([known.index(x) + 1 for x in langs], [len(x) for x in n])
        common = coded.dictionary.take(pa.array(order))
        found = frequent_beginnings([of_lang.astype(np.int32), *joined], np.concatenate(n), least)
        rows = []
        for begin, total in found:
            rows.append((known[begin[0] - 1], [common[i - 1].as_py() for i in begin[1:]], total))
            if len(rows) == 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        langs, phrases, totals = zip(*rows)
        values = [pa.array(langs, pa.string()), pa.array(phrases, pa.list_(pa.binary())), pa.array(totals, pa.int64())]
        return pa.RecordBatch.from_arrays(values, ["lang", "phrase", "a"])

    ranges = _routed(texts, borders).repartitionById(len(borders) + 1, "route")
    parts = ranges.mapInArrow(sort, "lang string, phrase array<binary>, a long")
    words = F.transform("phrase", lambda w: w.cast("string"))
    counts = parts.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counts.where((F.col("a") >= least) | (F.size("phrase") == 0)).select("lang", words.alias("phrase"), "a")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_collocations(
    documents: DataFrame,
    least: int = 30,
    most: int = 2_000,
    share: tuple[int, int] = (80, 100),
    text: str = "text",
    lang: str = "lang",
    range_chars: int = RANGE_CHARS,
) -> DataFrame:
    """Each language's ``most`` best phrases of two to four words by how often the words occur
    together: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at its weakest cut (the first such
    one), ``n`` all words of the language; ``score`` is 2,000,000 * a / (l + r), rounded down.
    A phrase is left out if a longer one that holds it has at least the given ``share`` of its
    occurrences. Ties go to the greater ``a``, then to the phrase that sorts first. A table
    without frequent phrases gives no rows.
    """
    shared_dir(documents.sparkSession)
    counts = count_phrases(documents, least, text, lang, range_chars).checkpoint()
    totals = counts.where(F.size("phrase") == 0).select("lang", F.col("a").alias("n"))
    known = counts.where(F.size("phrase") > 0).select("lang", _joined(F.col("phrase")).alias("part"), F.col("a").alias("f"))
    candidates = counts.where(F.size("phrase") > 1)

    size = F.size("phrase")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang",
        _joined(F.col("phrase")).alias("phrase"),
        "a",
        "k",
        _joined(F.slice("phrase", 1, F.col("k"))).alias("left"),
        _joined(F.slice("phrase", F.col("k") + 1, size)).alias("right"),
    )
    left = known.select("lang", F.col("part").alias("left"), F.col("f").alias("l"))
    right = known.select("lang", F.col("part").alias("right"), F.col("f").alias("r"))
    # Decimals hold the product where 64 bits don't.
    score = F.expr("(CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0))) div CAST(l + r AS DECIMAL(20,0))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = F.filter(
        F.flatten(
            F.transform(
                F.sequence(F.lit(2), size - 1),
                lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("phrase", i, m)),
            )
        ),
        lambda x: F.size(x) > 1,
    )
    longer = candidates.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
    longer = longer.groupBy("lang", _joined(F.col("phrase")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = (
        weakest.join(longer, ["lang", "phrase"], "left")
        .where(F.coalesce(F.col("longer").cast("decimal(20,0)") * share[1] < F.col("cut.a") * F.lit(share[0]), F.lit(True)))
        .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    )
    # The best of each part hold the best of all, so no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    best = best.withColumn("rank", rank).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
