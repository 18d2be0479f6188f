"""Shared lines against a plain count of documents per line, over texts made up for these tests."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from kinemetrics.llm import jobs, line_dedup


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\v\f"))


def kept_lines(texts, least):
    """texts: (id, text), one for each document."""
    seen = Counter(k for _, t in set(texts) for k in set(map(key, (t or "").split("\n"))) if k)
    return {(i, t): [x for x in (t or "").split("\n") if seen[key(x)] < least] for i, t in texts}


def made_up(seed, n=300):
    rng = random.Random(seed)
    common = [f"shared line {i}" for i in range(12)] + ["", " ", "©", " Shared LINE 3\r", " "]
    weights = [2**-i for i in range(12)] + [1, 1, 1, 1, 0.1]
    rows = []
    for i in range(n):
        lines = rng.choices(common, weights, k=rng.randint(0, 6)) + [f"own {i}"] * rng.randint(0, 2) + ["everywhere"]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "\n"), (None, "shared line 9\nx"), (n + 3, "many\n" * 30_000)] + rows[:3] + [(n + 4, "copied")] * 12


@pytest.mark.parametrize("partitions, batch", [(1, 10_000), (40, 7)])
def test_equals_a_plain_count(spark, partitions, batch):
    """With few rows to a range and a batch, most lines cross a border."""
    rows = made_up(2)
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, position int").repartition(4)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = line_dedup.deduplicate_lines(documents, ["doc_id", "text", "position"], least=10).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = kept_lines(rows, 10)
    assert len(found) == len(rows)
    for r in found:
        stays = line_dedup.stays_of(r["n_lines"], r["bitmap"])
        assert line_dedup.kept_text(r["text"] or "", stays) == "\n".join(want[r["doc_id"], r["text"]])
        assert stays.sum() == len(want[r["doc_id"], r["text"]])


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.deduplicate_lines(nothing, ["doc_id"]).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_documents(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    want = [
        (i, (t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(k), sha256("\n".join(k).encode()).hexdigest())
        for (i, t), k in kept_lines(rows, 10).items()
    ]
    found = set(map(tuple, jobs.unshared_lines(spark, tables).collect()))
    assert found == set(want) and sum(r[2] for r in found) > 0
