"""Collocations against a count of every phrase, over texts made up for these tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kinemetrics.llm import collocations, jobs


def counted(rows):
    """(lang, words) -> occurrences; an empty phrase counts all words."""
    found = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall("[^ \t]+", piece))
            for i in range(len(words)):
                for k in range(5):
                    if i + k <= len(words):
                        found[lang or "und", words[i : i + k]] += 1
    return found


def best(rows, least=30, most=2000):
    found = counted(rows)
    frequent = {p: a for p, a in found.items() if a >= least and len(p[1]) > 1}
    out = []
    for (lang, words), a in frequent.items():
        inside = [
            b for (other, w), b in frequent.items()
            if other == lang and len(w) > len(words)
            and any(w[i : i + len(words)] == words for i in range(len(w) - len(words) + 1))
        ]
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
        out.append((lang, " ".join(words), a, *cuts[k], found[lang, ()], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranked = []
    for r in out:
        rank = ranked[-1][1] + 1 if ranked and ranked[-1][0] == r[0] else 1
        ranked.append((r[0], rank, *r[1:]))
    return [r for r in ranked if r[1] <= most]


def made_up(seed, n=400):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(25)] + ["Äb", "a\x01", "a", "ab", "\x00", "É", "中文", "a\x1f"]
    rows = []
    for i in range(n):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += rng.choice([*words, "New York City", "new  york", "the of", "a\x01 a"]) + rng.choice(" \t\n,.;" + " " * 12)
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    hot = "very common pair " * 500
    return rows + [("en", None), ("en", ""), (None, " "), ("fr", "one"), ("en", hot), ("en", hot), ("de", "x" * 70_000)]


def as_rows(found):
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("range_chars", [10**9, 4_000])
def test_equals_a_count_of_all_phrases(spark, monkeypatch, range_chars):
    rows = made_up(3)
    monkeypatch.setattr(collocations, "BORDER_SHARE", 0.9)
    monkeypatch.setattr(collocations, "BORDER_STEP", 7)
    monkeypatch.setattr(collocations, "MERGED_BYTES", 9_000)
    texts = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    found = as_rows(collocations.mine_collocations(texts, least=10, most=300, range_chars=range_chars))
    assert found == sorted(best(rows, 10, 300)) and len({r[0] for r in found}) == 3


def test_beginnings_of_sorted_rows():
    rng = np.random.default_rng(1)
    columns = [rng.integers(1, 4, 500).astype(np.int32) for _ in range(3)]
    n = rng.integers(1, 9, 500)
    want = Counter()
    for *row, times in zip(*columns, n.tolist()):
        for k in range(1, 4):
            want[tuple(map(int, row[:k]))] += times
    found = dict(collocations.frequent_beginnings(columns, n, 100))
    edges = {min(want, key=lambda b: (*b, 9)[:1])} | {b for b in found if want[b] < 100}
    assert {b: want[b] for b in found} == found
    assert {b for b, a in want.items() if a >= 100} <= set(found)
    first, last = min(zip(*columns)), max(zip(*columns))
    assert all(b in (tuple(first[: len(b)]), tuple(last[: len(b)])) for b in edges if want[b] < 100)


def test_without_frequent_phrases(spark):
    schema = "lang string, text string"
    for rows in ([], [("en", "one two"), (None, None)]):
        assert collocations.mine_collocations(spark.createDataFrame(rows, schema)).collect() == []


def test_stored_documents(spark, data_root):
    for folder in ("odd", "sf0.001"):
        tables = os.path.join(data_root, folder)
        rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
        assert as_rows(jobs.phrase_collocations(spark, tables)) == sorted(best(rows))


def test_suffixes_travel_packed():
    rng = random.Random(3)
    text = " ".join(f"word{int(rng.paretovariate(0.7)) % 50_000}" for _ in range(60_000)).encode()
    found = collocations.Suffixes([text])
    words = pa.array(found.words, pa.binary())
    packed = collocations.pack(words, found.columns, found.n)
    back = collocations.unpack(packed)
    assert back[0] == words
    for got, want in zip([*back[1], back[2]], [*found.columns, found.n]):
        np.testing.assert_array_equal(got, want)
    plain = b"".join([*found.words, *(c.tobytes() for c in found.columns), found.n.tobytes()])
    assert len(packed) < 0.7 * len(pa.compress(plain, "lz4", asbytes=True))
