"""Whitened embeddings against numpy on one machine."""

import math
import os

import numpy as np
import pytest

from kinemetrics.llm import jobs, whitening


def expected(rows, components=4):
    """rows: (id, vector); returns id -> (n, deviation, components up to their sign, explained)."""
    usable = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    whole = [(i, tuple(math.floor(256 * c) for c in v)) for i, v in usable]
    fit = sorted({x for _, x in whole})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    data = np.array(fit, float)
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    order = np.argsort(-values)[:components]
    out = {}
    for i, x in whole:
        y = (np.array(x) - np.array(sums) / n) @ vectors[:, order] / np.sqrt(values[order])
        out[i] = (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)), y, values[order] / values.sum())
    return out


def compare(found, rows):
    want, got = expected(rows), {}
    for r in found.collect():
        got.setdefault(r["vec_id"], {}).setdefault(r["component"], []).append(r)
    assert set(got) == set(want)
    signs = {}
    for vec_id, (n, deviation, y, explained) in want.items():
        assert sorted(got[vec_id]) == list(range(1, len(y) + 1))
        for k, copies in got[vec_id].items():
            for r in copies:
                assert (r["n"], r["deviation"]) == (n, deviation)
                assert r["explained"] == pytest.approx(explained[k - 1], rel=1e-9) and r["identity_error"] < 1e-9
                if abs(y[k - 1]) > 1e-6:
                    signs.setdefault(k, np.sign(y[k - 1] * r["whitened"]))
                assert r["whitened"] == pytest.approx(y[k - 1] * signs.get(k, 1), abs=1e-8)


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(3)
    data = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 5
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    rows += [(1000 + i, rows[0][1]) for i in range(90)]
    rows += [(2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, part int").repartition(5)
    compare(whitening.whiten(table, "vec_id", "embedding"), rows)


def test_vectors_without_variance_or_of_other_lengths(spark):
    schema = "vec_id string, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema), "vec_id", "embedding").collect() == []
    rows = [("a", [1.0, 2.0]), (None, [1.0, 2.0]), ("c", [1.0])]
    found = whitening.whiten(spark.createDataFrame(rows, schema), "vec_id", "embedding").collect()
    assert sorted((r["vec_id"] or "", r["component"], r["whitened"]) for r in found) == [
        ("", 1, 0.0), ("", 2, 0.0), ("a", 1, 0.0), ("a", 2, 0.0)
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_embeddings(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    compare(jobs.whitened_embeddings(spark, tables), rows)
