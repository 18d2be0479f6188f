"""Language-model scores from Brown classes.

Words are put into classes by exchange clustering, which moves one word at a time to the
class that most raises the likelihood of the corpus's class bigrams. As in Brown's algorithm,
words enter by falling frequency and are drawn by their neighbours among those already there:
first the most frequent ones, the seeds, which are exchanged until none moves; then the other
frequent words, and then all the rest, each group at once on the workers.

A text's probability is the product of class transitions and of words given their class, both
smoothed by one. Every word has a class, and it is the class of a word, frequent or rare, that
tells what comes next.

All counts cover the whole training text. The frequent words are known to every worker; the
counts and classes of the others, of which there is no bound, meet the texts in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemetrics.sources.tables import shared_dir

#: At most so many words have counts that every worker knows.
FREQUENT = 100_000
#: The most frequent words, which are clustered first.
SEEDS = 1_024
CLASSES = 32
#: Stands for the class of a word that has none yet.
OTHER = CLASSES
#: The token after the last word of a text; words are never empty.
END = b""
#: Words that a task counts before it passes them on.
WORDS_AT_ONCE = 4_000_000
#: Bytes of text that are split into words at a time, which bounds a task's memory.
BYTES_AT_ONCE = 6_000_000


def split_texts(texts: pa.Array) -> pa.ListArray:
    """Each text's runs without ASCII white space, A-Z lower-cased, then one end token."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string()).fill_null("")))
    # After a space at its end, a text has one more word, which is empty; an empty text has only that.
    space = pc.if_else(pc.equal(texts, ""), "", " ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, space, ""))


def words_of(text: str) -> list[bytes]:
    """One text's words, as :func:`split_texts` finds them."""
    return split_texts(pa.array([text])).flatten().cast(pa.binary()).to_pylist()


def _parts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows in parts whose texts can be split at once."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The words of many texts in a row. The last one is an end token, which also counts as what
    comes before the first."""
    for part in _parts(batches):
        yield split_texts(part.column(0)).flatten()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` over a table with one text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Array] = []
        for words in _stretches(batches):
            waiting.append(words)
            if sum(map(len, waiting)) > WORDS_AT_ONCE:
                yield rows(waiting)
                waiting = []
        if waiting:
            yield rows(waiting)

    def rows(words: list[pa.Array]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(pa.chunked_array(words).value_counts().flatten(), ["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _strings(words: Iterable[bytes]) -> pa.Array:
    return pa.array(list(words), pa.binary()).cast(pa.string())


def _numbers(known: pa.Array, words: pa.Array) -> np.ndarray:
    """The words' places among the known ones, -1 for others."""
    return pc.index_in(words, value_set=known).fill_null(-1).to_numpy()


def count_seed_pairs(texts: DataFrame, seeds: list[bytes]) -> np.ndarray:
    """How often each seed (a column) follows each other one."""
    size = len(seeds)
    sent = texts.sparkSession.sparkContext.broadcast(_strings(seeds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for words in _stretches(batches):
            found = _numbers(sent.value, words)
            before = np.roll(found, 1)
            both = (before >= 0) & (found >= 0)
            pairs += np.bincount(before[both] * size + found[both], minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """The class of every unit. Units are visited by falling frequency and moved to the class
    that gives the class bigrams the highest likelihood, until a sweep moves none."""
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    of = np.zeros(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            after, before, own = pairs[unit] @ member, pairs[:, unit] @ member, pairs[unit, unit]
            old = of[unit]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            row, column, corner = table + after, table + before[:, None], np.diag(table)
            gain = (_xlogx(row) - _xlogx(table)).sum(1) + (_xlogx(column) - _xlogx(table)).sum(0)
            gain -= _xlogx(np.diag(row)) + _xlogx(np.diag(column)) - 2 * _xlogx(corner)
            gain += _xlogx(corner + after + before + own) - _xlogx(corner)
            out, into = table.sum(1), table.sum(0)
            gain -= _xlogx(out + after.sum() + own) - _xlogx(out)
            gain -= _xlogx(into + before.sum() + own) - _xlogx(into)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[unit] = np.eye(classes)[new]
            of[unit] = new
            moved += new != old
        if not moved:
            break
    return of


def join_gains(table: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How fast the likelihood of the class bigrams in ``table`` rises as each word's occurrences
    enter each class. A word's row says how often each class comes ``after`` and ``before`` it.

    All words choose at once, so what counts is the rise at the start, not that of one word
    alone: else words of all kinds would crowd into the same small class. One is added to all
    counts, since a class may never have met some other one.
    """
    table = table + 1
    follows = np.log(table / table.sum(1, keepdims=True))
    precedes = np.log(table / table.sum(0))
    return after @ follows.T + before @ precedes


def classify_words(texts: DataFrame, known: dict[bytes, int], table: np.ndarray, rest: bool) -> DataFrame:
    """``word``, its number ``n`` and its ``class`` for the words that have no class yet: those
    that are ``OTHER`` in ``known``, or with ``rest`` all that it lacks. A word that never stands
    beside one with a class fits all classes alike and goes to the first.

    Rows without a word are for :func:`count_moves`. Where two words of the rest are neighbours,
    a ``link`` of their own brings their classes together.
    """
    sides = CLASSES + 1
    pack = CLASSES * CLASSES
    sent = texts.sparkSession.sparkContext.broadcast((_strings(known), np.array(list(known.values()))))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = np.zeros(pack, np.int64)
        links = TaskContext.get().partitionId() << 40
        listed, class_of = sent.value
        for words in _stretches(batches):
            seen = _numbers(listed, words)
            classes = np.where(seen < 0, OTHER, class_of[seen])
            before, after = np.roll(classes, 1), np.roll(classes, -1)
            both = (before != OTHER) & (classes != OTHER)
            moves += np.bincount(before[both] * CLASSES + classes[both], minlength=pack)
            new = np.flatnonzero(seen < 0 if rest else (seen >= 0) & (classes == OTHER))
            if not len(new):
                continue
            # End tokens are seeds, so that words have neighbours on both sides.
            names, word = listed, seen[new].astype(np.int64)
            if rest:
                coded = words.take(pa.array(new)).dictionary_encode()
                names, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
            keys = np.concatenate([word * 2 * sides + before[new], word * 2 * sides + sides + after[new]])
            keys, times = np.unique(keys, return_counts=True)
            owners, values = keys // (2 * sides), keys % (2 * sides) + times * pack
            if rest:
                first = np.flatnonzero(np.diff(new) == 1)
                link = (links + np.arange(len(first))) * 2
                links += len(first)
                owners = np.concatenate([owners, word[first], word[first + 1]])
                values = np.concatenate([values, -1 - link, -2 - link])
                order = np.argsort(owners, kind="stable")
                owners, values = owners[order], values[order]
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            lists = pa.ListArray.from_arrays(pa.array([*starts, len(owners)], pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(owners[starts])), lists], ["word", "sides"])
        used = np.flatnonzero(moves)
        packed = pa.array([(used + moves[used] * pack).tolist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.string()), packed], ["word", "sides"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = np.zeros((CLASSES, CLASSES), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                named = part.column(0).is_valid().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(part.num_rows), part.column(1).value_lengths().to_numpy())
                side, times = (x.to_numpy() for x in part.column(1).flatten().flatten())
                np.add.at(moves.reshape(-1), side[~named[row]], times[~named[row]])
                found = np.zeros((part.num_rows, 2 * sides), np.int64)
                own = named[row] & (side >= 0)
                found[row[own], side[own]] = times[own]
                before, after = found[:, :CLASSES], found[:, sides : sides + CLASSES]
                best = join_gains(table, after, before).argmax(1)
                np.add.at(moves.T, best, before)
                np.add.at(moves, best, after)
                n = found[:, :sides].sum(1)
                yield rows(part.column(0).filter(pa.array(named)), n[named], best[named])
                ends = np.flatnonzero(side < 0)
                link = -1 - side[ends]
                yield rows(None, np.ones(len(ends), np.int64), best[row[ends]] * np.where(link % 2, 1, CLASSES), link // 2)
        yield rows(None, moves.ravel(), np.arange(pack))

    def rows(word: pa.Array | None, n: np.ndarray, number: np.ndarray, link: np.ndarray | None = None) -> pa.RecordBatch:
        word = pa.nulls(len(n), pa.string()) if word is None else word
        links = pa.nulls(len(n), pa.int64()) if link is None else pa.array(link)
        return pa.RecordBatch.from_arrays([word, pa.array(n), pa.array(number, pa.int32()), links], ["word", "n", "class", "link"])

    packed = F.col("found")
    side = F.when(packed < 0, packed).otherwise(packed % pack)
    times = F.when(packed < 0, F.lit(1)).otherwise(F.floor(packed / pack))
    found = texts.mapInArrow(neighbours, "word string, sides array<long>").repartition("word")
    found = found.select("word", F.explode("sides").alias("found")).select("word", side.alias("side"), times.alias("n"))
    # A word has at most so many sides, each of which is added up before they are listed.
    found = found.groupBy("word", "side").agg(F.sum("n").alias("n"))
    found = found.groupBy("word").agg(F.collect_list(F.struct("side", "n")).alias("sides"))
    return found.mapInArrow(choose, "word string, n long, class int, link long")


def count_moves(classified: DataFrame) -> np.ndarray:
    """How often each class (a column) follows each other one, from :func:`classify_words`."""
    # The first of two linked words brings its class times CLASSES, the second its class.
    linked = classified.where("link IS NOT NULL").groupBy("link").agg(F.sum("class").alias("move"))
    linked = linked.groupBy("move").agg(F.count("*").alias("n"))
    others = classified.where("word IS NULL AND link IS NULL").select(F.col("class").cast("long").alias("move"), "n")
    found = others.unionByName(linked).groupBy("move").agg(F.sum("n").alias("n")).toArrow()
    moves = np.zeros(CLASSES * CLASSES)
    moves[found["move"].to_numpy()] = found["n"].to_numpy()
    return moves.reshape(CLASSES, CLASSES)


@dataclass(frozen=True)
class ClassModel:
    """``words`` are those that every worker knows, with their counts and classes. ``steps`` holds
    the log10 probability of each class after each other one, less that of a class's tokens.
    Unseen words belong to the class ``unseen``."""

    words: dict[bytes, int]
    log_counts: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    unseen: int
    tokens: int
    distinct: int


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> pa.Table:
    """The words above a number of occurrences that at most ``most`` of them reach, by falling
    number. Only the sizes of groups of like numbers are needed to find it, so no task has to
    sort the vocabulary."""
    group = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(group.alias("group")).count().collect()
    least, total = None, 0
    for at, size in sorted(map(tuple, sizes), reverse=True):
        total += size
        if total > most:
            break
        least = at
    found = counts.where(group >= least if least is not None else F.lit(False))
    return found.toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def fit(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from a table with one text column; returns the model, and ``word``, ``n`` and
    ``class`` of all words but the seeds."""
    shared_dir(texts.sparkSession)
    counts = count_words(texts).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts)
    frequent = dict(zip(top["word"].cast(pa.binary()).to_pylist(), top["n"].to_pylist()))
    seeds = [END, *[w for w in frequent if w != END][: SEEDS - 1]]
    pairs = count_seed_pairs(texts, seeds)
    of = exchange_clusters(pairs)
    member = np.eye(CLASSES)[of]
    classes = dict(zip(seeds, of.tolist()))
    waiting = dict.fromkeys(frequent, OTHER) | classes
    common = classify_words(texts, waiting, member.T @ pairs @ member, rest=False).checkpoint()
    found = common.where("word IS NOT NULL").toArrow()
    classes |= zip(found["word"].cast(pa.binary()).to_pylist(), found["class"].to_pylist())
    classified = classify_words(texts, classes, count_moves(common), rest=True).checkpoint()
    moves = count_moves(classified)
    words = common.unionByName(classified).where("word IS NOT NULL").drop("link")

    different = np.bincount(of if tokens else of[:0], minlength=CLASSES)
    for number, size in words.groupBy("class").count().collect():
        different[number] += size
    unseen = int(different.argmax())
    totals = moves.sum(0) + different + (np.arange(CLASSES) == unseen)
    steps = np.log10((moves + 1) / (moves + 1).sum(1, keepdims=True)) - np.log10(np.maximum(totals, 1))
    if END not in frequent:
        frequent[END] = counts.where("word = ''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    model = ClassModel(
        {w: i for i, w in enumerate(frequent)},
        np.log10(np.array(list(frequent.values())) + 1.0),
        np.array([classes[w] for w in frequent]),
        steps,
        unseen,
        tokens,
        distinct,
    )
    return model, words


def score(documents: DataFrame, model: ClassModel, counts: DataFrame, doc_id: str, text: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability under smoothed word frequencies) and ``score`` (under
    the class model). A null text is an empty one, which is a single end token.

    Rare words leave a text as (row, word, classes beside it) and are joined with their
    counts and classes. Those beside another rare word also keep their place in the text, so that
    both classes meet again. Each document sends one more row with the sums over its frequent
    words. Columns of the documents may have any names.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[doc_id].dataType.simpleString()
    sides = CLASSES + 1

    # Steps from or to a word without a class yet count nothing here.
    padded = np.zeros((sides, sides))
    padded[:CLASSES, :CLASSES] = model.steps

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        listed = _strings(model.words)
        for part in _parts(batches, 2):
            lists = split_texts(part.column(2))
            words, lengths = lists.flatten(), lists.value_lengths().to_numpy()
            seen = _numbers(listed, words)
            classes = np.where(seen < 0, OTHER, model.classes[seen])
            # The end token closes a text and comes before the next one's first word.
            before, after = np.roll(classes, 1), np.roll(classes, -1)
            logs = np.where(seen < 0, 0.0, model.log_counts[seen])
            starts = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(x, starts) for x in ((logs > 0).astype(np.int64), logs, padded[before, classes])]
            columns = [pa.array(lengths, pa.int64()), *map(pa.array, sums)]
            # No word has a space in it, so these keys meet no count and spread over all tasks.
            apart = pc.binary_join_element_wise(" ", part.column(0).cast(pa.string()), "")
            none = [pa.nulls(part.num_rows, pa.int32())] * 2
            yield pa.RecordBatch.from_arrays([*part.columns[:2], apart, *none, *columns], names)

            rare = np.flatnonzero(seen < 0)
            beside = (before * sides + after)[rare]
            place = np.where((before == OTHER) | (after == OTHER), np.arange(len(words)), -1)[rare]
            row = part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), lengths)[rare]))
            ids = pa.nulls(len(rare), part.column(1).type)
            numbers = [pa.array(beside, pa.int32()), pa.array(place, pa.int32())]
            nulls = [pa.nulls(len(rare), c.type) for c in columns]
            yield pa.RecordBatch.from_arrays([row, ids, words.take(pa.array(rare)), *numbers, *nulls], names)

    names = ["row", "id", "word", "beside", "place", "tokens", "known", "logs", "steps"]
    schema = (
        f"row long, id {kind}, word string, beside int, place int, "
        "tokens long, known long, logs double, steps double"
    )
    source = documents.select(F.monotonically_increasing_id(), F.col(doc_id), F.col(text).cast("string"))
    parts = source.toDF("row", "id", "text").mapInArrow(read, schema).join(counts, "word", "left")
    steps = F.lit(padded.ravel().tolist())
    own = F.coalesce("class", F.lit(model.unseen))
    before, after = F.floor(F.col("beside") / sides).cast("int"), F.col("beside") % sides
    step = F.get(steps, before * sides + own) + F.get(steps, own * sides + after)
    placed = F.when(F.col("place") >= 0, F.struct("place", own.alias("class")))

    def add(state: Column, word: Column) -> Column:
        between = F.get(steps, state["last"]["class"] * sides + word["class"])
        more = F.when(state["last"]["place"] + 1 == word["place"], between).otherwise(0.0)
        return F.struct((state["sum"] + more).alias("sum"), word.alias("last"))

    nowhere = F.struct(F.lit(-2).alias("place"), F.lit(0).alias("class"))
    start = F.struct(F.lit(0.0).alias("sum"), nowhere.alias("last"))
    between = F.aggregate(F.sort_array(F.collect_list(placed)), start, add, lambda state: state["sum"])
    count_logs = F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)) + F.sum("logs")
    known = F.count("n") + F.sum("known")
    total = float(np.log10(model.tokens + model.distinct + 1))
    return parts.groupBy("row").agg(
        F.max("id").alias(doc_id),
        F.sum("tokens").alias("n_tokens"),
        known.alias("n_known"),
        (count_logs - F.sum("tokens") * total).alias("base_score"),
        (count_logs + F.coalesce(F.sum(step), F.lit(0.0)) + F.sum("steps") + between).alias("score"),
    ).drop("row")


def fold(doc_id: Column, folds: int) -> Column:
    """A stable share of the documents: crc32 of the id's text, modulo ``folds``; 0 for null."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))
