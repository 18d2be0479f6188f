"""The jobs over stored tables: every column, digests included, against plain versions.

All texts, credentials among them, are made up for these tests.
"""

import base64
import os
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from kinemetrics.llm import byte_bpe, jobs, secret_scan
from tests.llm import brute

WORDS = "river stone garden the of and Morning letter naïve 東京 42 bread, window. music".split()
PASSAGE = "which of these rivers is the longest one that ends in the northern sea today"


def made_texts():
    rng = random.Random(11)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 200))) for _ in range(40)]
    made += [made[0], made[1] + " end", None, "", " \n", f"oh {PASSAGE.upper()}!", f"{PASSAGE} " + made[2] * 5]
    made += ["password=hunter22 " + "0123456789abcdef" * 2 + " AKIA" + "Q7" * 9, "word " * 2500, "blargface " * 60]
    return made


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i * 3, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(made_texts())]
    items = [("b10", PASSAGE), ("b9", PASSAGE + " or yesterday"), ("b1", "blargface"), ("b2", None), ("b3", "zebra quagga")]
    labels = [(i, 1, int(i % 5 == 0)) for i, *_ in docs]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", items, "item_id string, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder, [(i, t or "") for i, t, *_ in docs], items


def found(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def remainder(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def test_token_counts(spark, tables):
    from tokenizers import Tokenizer

    folder, docs, _ = tables
    library = Tokenizer.from_file(jobs.tokenizer_path("word_bpe_49k.json"))
    want = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in docs]
    got = found(jobs.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert got == Counter((*w, w[2] > 2048) for w in want) and any(w[2] > 2048 for w in want)


def test_benchmark_contamination(spark, tables):
    folder, docs, items = tables
    want = []
    for doc_id, text in docs:
        n_words, n_hit, ids = brute.contamination(text, items)
        digest = brute.digest(",".join(sorted(ids)))
        want.append((doc_id, n_words, n_hit, len(ids), digest, n_hit > 0 and 20 * n_hit >= n_words))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found(jobs.benchmark_contamination(spark, folder), *columns) == Counter(want)
    assert {w[3] for w in want} >= {0, 1} and {w[5] for w in want} == {True, False}


def test_quality(spark, tables):
    folder, docs, _ = tables
    rows = {r["doc_id"]: r for r in jobs.document_quality(spark, folder).collect()}
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        r, measures = rows[doc_id], brute.quality_measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measures
        assert r["base_failed"] == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0])
        assert not (r["base_failed"] and r["kept"])


def test_secrets(spark, tables):
    folder, docs, _ = tables
    names = [k.name for k in secret_scan.BASE_KINDS]
    want = []
    for doc_id, text in docs:
        spans = brute.secrets(text)
        want.append((doc_id, *[spans.count(f"{n}:") for n in names], brute.digest(spans)))
    columns = ("doc_id", *[f"n_{n}" for n in names], "base_sha256")
    assert found(jobs.document_secrets(spark, folder), *columns) == Counter(want)
    assert any(w[1:4] == (1, 1, 1) for w in want)


def test_near_duplicates(spark, tables):
    folder, docs, _ = tables
    prints = {i: brute.fingerprint(t) for i, t in docs}
    groups = brute.components(prints)
    want = Counter((i, f"{p:016x}", groups[i]) for i, p in prints.items())
    assert found(jobs.near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == want


def test_byte_bpe(spark, tables):
    import tiktoken

    folder, docs, _ = tables
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for doc_id, text in docs:
        ids = library.encode_ordinary(text)
        want.append((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), brute.digest(text)))
    columns = ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert found(jobs.byte_bpe_round_trip(spark, folder), *columns) == Counter(want)


def test_folds_of_learned_scores(spark, tables):
    folder, docs, _ = tables
    rows = jobs.document_toxicity(spark, folder).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in rows) == Counter((i, remainder(i, 5) == 0) for i, _ in docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    learned = Counter()
    for doc_id, text in docs:
        if remainder(doc_id, 7) != 2:
            learned.update([*brute.SPACE_WORDS.findall(brute.lower_ascii(text)), ""])
    rows = jobs.language_model_scores(spark, folder).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in rows) == Counter((i, remainder(i, 7) == 2) for i, _ in docs)
    assert {r["train_tokens"] for r in rows} == {sum(learned.values())}
