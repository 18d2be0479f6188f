"""The class model against its definition, word by word, over sentences made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kinemetrics.llm import class_lm

ANIMALS, VERBS, PLACES = (
    [f"{kind}{i}" for i in range(40)] for kind in ("animal", "verb", "place")
)


def sentences(seed, n=400):
    """A few words of each kind are frequent, most are rare."""
    rng = random.Random(seed)
    weights = [1 / (i + 1) ** 1.5 for i in range(40)]

    def pick(words):
        return rng.choices(words, weights)[0]

    return [
        " ".join(f"the {pick(ANIMALS)} {pick(VERBS)} in {pick(PLACES)}" for _ in range(rng.randint(0, 6)))
        for _ in range(n)
    ]


@pytest.fixture
def few_seeds(monkeypatch):
    monkeypatch.setattr(class_lm, "SEEDS", 20)


def learned(spark, texts):
    model, words = class_lm.fit(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    return model, {r["word"].encode(): (r["n"], r["class"]) for r in words.collect()}


@pytest.mark.parametrize("frequent", [100_000, 30])
def test_score_by_definition(spark, few_seeds, monkeypatch, frequent):
    monkeypatch.setattr(class_lm.frequent_words, "__defaults__", (frequent,))
    texts = sentences(1)
    model, words = learned(spark, texts)
    seeds = {w: int(model.classes[i]) for w, i in model.words.items() if w not in words}
    assert len(seeds) == 20
    class_of = {w: c for w, (_, c) in words.items()} | seeds
    counts = Counter(w for t in texts for w in class_lm.words_of(t))
    assert {w: n for w, n in counts.items() if w not in seeds} == {w: n for w, (n, _) in words.items()}

    moves, totals = Counter(), Counter({model.unseen: 1})
    for t in texts:
        before = class_lm.END
        for w in class_lm.words_of(t):
            moves[class_of[before], class_of[w]] += 1
            before = w
    for w, n in counts.items():
        totals[class_of[w]] += n + 1
    row = {h: sum(moves[h, c] + 1 for c in range(class_lm.CLASSES)) for h in range(class_lm.CLASSES)}

    def plain(text):
        before, out = class_lm.END, 0.0
        for w in class_lm.words_of(text):
            h, c = (class_of.get(x, model.unseen) for x in (before, w))
            out += math.log10((moves[h, c] + 1) / row[h]) + math.log10((counts[w] + 1) / totals[c])
            before = w
        return out

    unseen = [*sentences(2, 30), "", "new words new", "the animal3 new in place39 place38", "animal38 verb39 place37 place37 place37"]
    table = spark.createDataFrame(list(enumerate(unseen)), "doc_id int, text string")
    _, words = class_lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    for r in class_lm.score(table, model, words, "doc_id").collect():
        assert r["score"] == pytest.approx(plain(unseen[r["doc_id"]]), abs=1e-9)


def test_many_texts_split_at_once(monkeypatch):
    texts = ["The  cat\tSAT\x0b", None, "", " \n", "a\x1cb \x85É\u2003x", "\r\x0cÄ ß", "\x00 end"]
    want = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    assert class_lm.split_texts(pa.array(texts)).to_pylist() == want
    batch = pa.record_batch([pa.array(texts)], ["text"])
    for size in (1, 10, 1_000):
        monkeypatch.setattr(class_lm, "BYTES_AT_ONCE", size)
        found = [words.to_pylist() for words in class_lm._stretches(iter([batch.slice(1), batch.slice(0, 0)]))]
        assert sum(found, []) == sum(want[1:], [])
        assert len(found) == 1 or size < 1_000


def test_rare_words_join_words_of_their_kind(spark, few_seeds):
    model, words = learned(spark, sentences(3, 2_000))
    of_kind = defaultdict(Counter)
    for word, (_, number) in words.items():
        of_kind[word.rstrip(b"0123456789")][number] += 1
    # Every kind has a few classes that hold nearly all of its words, and no other kind's.
    kinds = list(of_kind)
    for kind in kinds:
        shared = sum(n for c, n in of_kind[kind].items() if any(of_kind[k][c] > n for k in kinds if k != kind))
        assert shared <= 0.1 * sum(of_kind[kind].values())


def test_rare_words_tell_the_next_one(spark, few_seeds, monkeypatch):
    monkeypatch.setattr(class_lm.frequent_words, "__defaults__", (30,))
    model, words = class_lm.fit(spark.createDataFrame([(t,) for t in sentences(4, 2_000)], "text string"))
    # "in" follows a verb and "the" a place, so both pairs of texts hold the same words.
    texts = ["verb30 in", "place30 the", "verb30 the", "place30 in"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r["score"] for r in class_lm.score(table, model, words, "doc_id").sort("doc_id").collect()]
    assert sum(found[:2]) > sum(found[2:]) + 2


def test_gain_is_the_rise_in_likelihood():
    rng = np.random.default_rng(2)
    table = rng.integers(0, 50, (5, 5)).astype(float)
    after, before = rng.integers(0, 9, (2, 3, 5)).astype(float)

    def likelihood(t):
        return (t * np.log(t)).sum() - (t.sum(0) * np.log(t.sum(0))).sum() - (t.sum(1) * np.log(t.sum(1))).sum()

    found, little = class_lm.join_gains(table, after, before), 1e-6
    for w in range(3):
        rises = []
        for c in range(5):
            joined = table + 1
            joined[c] += little * after[w]
            joined[:, c] += little * before[w]
            rises.append((likelihood(joined) - likelihood(table + 1)) / little)
        # What the neighbours' own totals lose is the same for every class.
        np.testing.assert_allclose(found[w] - found[w][0], np.array(rises) - rises[0], atol=1e-3)
