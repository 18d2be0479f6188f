"""Results that have one right answer, compared with plain versions written from the definitions.

All texts, credentials among them, are made up for these tests.
"""

import base64
import math
import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinemetrics.llm import byte_bpe, class_lm, decontamination, jobs, quality, secret_scan, simhash, token_counts
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, word string, n long"
WORDS = "the a of Über café naïve река 東京 don't it's x1 42 3.14 -- % & word Word, <|endoftext|>".split()


def texts():
    rng = random.Random(3)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 300))) for _ in range(25)]
    copy = " ".join(rng.choices(WORDS, k=400))
    made += [copy, copy, copy + " end", copy.replace(" ", "\n"), copy.upper()]
    made += [None, "", " ", "\n\n \t", "a", "a b", "\x00\x01 b\x0bc\x0cd e f", "😀 é ‍", "  two  spaces \n\n x"]
    made += ["word " * 30_000, "z" * 20_000, "line one\nline one\n \nline one", "!" * 500]
    made += [
        "password = hunter22x; API-key: no, api_key='AbCdEf123' token:short",
        "AKIA" + "Q7" * 9 + " AKIASHORT " + "0123456789abcdef" * 3 + " 😀 secret: " + "deadbeef" * 4,
        "PassWord:=x passwd: 'abcdefgh' " + "q9w8e7r6t5y4u3i2o1p0Z",
    ]
    return made


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, with a repeated row, null ids and columns named like those that jobs add."""
    rows = [(i, t, "en", f"s{i % 3}", "x", "y", 7) for i, t in enumerate(texts())]
    rows += [rows[0], (None, "no id " * 20, None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def plain(documents):
    return [(r["doc_id"], r["text"] or "") for r in documents.collect()]


def rows(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    found = token_counts.count_tokens(documents, ["doc_id"], file("word_bpe_49k.json"))
    want = [
        (i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in plain(documents)
    ]
    assert rows(found, "doc_id", "n_bytes", "n_tokens") == Counter(want)


def test_byte_bpe_equals_the_library_and_decodes_exactly(documents):
    import tiktoken

    with open(file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.encode_texts(documents, ["doc_id"], file("byte_bpe_50k.tiktoken")).collect()
    got = Counter((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in found)
    want = [
        (i, np.array(library.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in plain(documents)
    ]
    assert got == Counter(want)


def test_benchmark_passages(spark, documents):
    known = [t for t in texts() if t and len(t.split()) > 60]
    items = [
        ("q1", " ".join(known[0].split()[5:40])),
        ("q2", known[1].upper()[:150]),
        ("q2", "nothing of this is in any document at all, or so one hopes for the sake of it"),
        ("short", "naïve   река!"),
        ("absent", "zebra quagga"),
        ("none", None),
        ("empty", " .. "),
        (None, "café 42"),
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark_text(documents, benchmark, ["doc_id"])
    want = []
    for doc_id, text in plain(documents):
        n_words, n_hit, ids = brute.contamination(text, items)
        want.append((doc_id, n_words, n_hit, ",".join(sorted(ids - {None}))))
    assert rows(found, "doc_id", "n_words", "n_hit", F.concat_ws(",", "items")) == Counter(want)
    assert any(n_hit for _, _, n_hit, _ in want)
    nothing = decontamination.find_benchmark_text(documents, benchmark.limit(0), ["doc_id"])
    assert {r["n_hit"] for r in nothing.collect()} == {0}


def test_benchmark_spans_point_into_the_original(spark):
    documents = spark.createDataFrame([(1, "Oh, <b>What IS</b>\n the… answer? 42")], "doc_id int, text string")
    benchmark = spark.createDataFrame([("q", "is the answer")], "item_id string, text string")
    row = decontamination.find_benchmark_text(documents, benchmark, ["doc_id"]).first()
    # An ellipsis is no ASCII sign, so it belongs to its word and hides the passage.
    assert row["spans"] == []
    benchmark = spark.createDataFrame([("q", "what b is")], "item_id string, text string")
    benchmark = benchmark.union(spark.createDataFrame([("r", "what is")], "item_id string, text string"))
    row = decontamination.find_benchmark_text(documents, benchmark, ["doc_id"]).first()
    assert [(s["start"], s["end"]) for s in row["spans"]] == [(7, 14)] and row["items"] == ["r"]


def test_quality_measures(documents):
    found = quality.measure_quality(documents, ["doc_id"])
    want = [(i, *brute.quality_measures(t)) for i, t in plain(documents)]
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows(found, *columns) == Counter(want)


def test_secrets(documents):
    found = secret_scan.scan_secrets(documents, ["doc_id"])
    names = [k.name for k in secret_scan.BASE_KINDS]
    base = F.filter("spans", lambda x: x["kind"].isin(names))
    want = [(i, brute.secrets(t)) for i, t in plain(documents)]
    assert rows(found, "doc_id", secret_scan.spans_text(base)) == Counter(want)
    assert sum(bool(s) for _, s in want) >= 3


def test_values_of_one_owner_are_live_and_copied_ones_are_not(spark):
    own, copied = "Zx81Qp27Lm93Vt45Kd60", "Ab12Cd34Ef56Gh78Ij90"
    made = [(1, f"use {own} here", "a"), (2, f"use {copied} here", "a"), (3, copied, "b"), (4, f"{own}\n{own}", "a")]
    made += [(5, "password: changeme1", "a"), (6, "password: changeme1", "b"), (7, None, None)]
    documents = spark.createDataFrame(made, "doc_id int, text string, source string")
    found = secret_scan.scan_secrets(documents, ["doc_id"], repository=("source",))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["live"], s["owners"]) for s in r["spans"]] for r in found.collect()}
    assert got == {
        1: [("owned", 4, True, 1)],
        2: [],
        3: [],
        4: [("owned", 0, True, 1), ("owned", 21, True, 1)],
        5: [("assign", 0, False, 2)],
        6: [("assign", 0, False, 2)],
        7: [],
    }


def test_links_and_long_words_are_no_secrets(spark):
    """The keys are made up."""
    key = "Zx81Qp27Lm93Vt45Kd60"
    cases = {
        "see https://site.org/news/2024-05-article now": [],
        f"(https://site.org/p/{key}/a)": [],
        "docs/releases/2024-05/notes_for_version_12": [],
        "a state-of-the-art-2024-model": [],
        f"https://site.org/a?key={key}": [key],
        f"https://user:{key}@site.org/a": [key],
        f"https://site.org/a {key}": [key],
    }
    documents = spark.createDataFrame([(t, "a") for t in cases], "text string, source string")
    found = secret_scan.scan_secrets(documents, ["text"], repository=("source",)).collect()
    got = {r["text"]: [r["text"][s["start"] : s["end"]] for s in r["spans"]] for r in found}
    assert {t: [key in v for v in values] for t, values in got.items()} == {t: [True] * len(v) for t, v in cases.items()}


def test_redaction_covers_overlapping_spans(spark):
    text = "😀 token: " + "0123456789abcdef" * 2 + " and password=abc123 end"
    documents = spark.createDataFrame([(1, text, "a")], "doc_id int, text string, source string")
    found = secret_scan.scan_secrets(documents, ["doc_id", "text"], repository=("source",))
    assert found.select(secret_scan.redact(F.col("text"), F.col("spans"))).first()[0] == "😀 [secret] and [secret] end"


def test_near_duplicate_groups(documents):
    own = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    prints = {i: brute.fingerprint(t) for i, t in plain(own)}
    groups = brute.components(prints)
    found = simhash.near_duplicate_groups(own)
    want = Counter((i, f"{prints[i]:X}", groups[i]) for i in prints)
    assert rows(found, "doc_id", F.hex("fingerprint"), "component_id") == want
    assert len(set(groups.values())) < len(groups)
    again = simhash.near_duplicate_groups(documents)
    assert again.count() == documents.count()


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_close_pair_of_fingerprints_is_linked(spark, radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(30)]
    for value in values[:20] + [0]:
        for _ in range(4):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, radius + 1)))
            values.append(value)
    prints = dict(enumerate(sorted(set(values))))
    signed = {i: v - (1 << 64) if v >> 63 else v for i, v in prints.items()}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    links = simhash.link_fingerprints(frame, radius)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    want = brute.components(prints, radius)
    lowest = {c: min(signed[i] for i in want if want[i] == c) for c in set(want.values())}
    assert {i: roots.get(v, v) for i, v in signed.items()} == {i: lowest[c] for i, c in want.items()}


def test_long_chains_end_at_their_lowest_member(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    chain = [tuple(sorted(pair)) for pair in zip(order, order[1:])]
    links = spark.createDataFrame(chain, "low long, high long")
    assert {tuple(r) for r in simhash.connected_components(links).select("node", "root").collect()} == {
        (i, 0) for i in order
    }


def test_word_frequency_scores(documents):
    held_out = class_lm.fold(F.col("doc_id"), 3) == 2
    model, counts = class_lm.fit(documents.where(~held_out).select("text"))
    found = class_lm.score(documents, model, counts, "doc_id").collect()
    learned = Counter()
    for r in documents.where(~held_out).select("text").collect():
        learned.update(words(r[0]))
    total = sum(learned.values())
    want = []
    for doc_id, text in plain(documents):
        base = sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in words(text))
        want.append((doc_id, len(words(text)), sum(w in learned for w in words(text)), round(base, 5)))
    got = [(r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 5)) for r in found]
    assert Counter(got) == Counter(want)
    assert all(r["score"] < 0 for r in found)


def words(text):
    return [*brute.SPACE_WORDS.findall(brute.lower_ascii(text)), ""]


def test_scores_do_not_depend_on_which_words_every_worker_knows(documents, monkeypatch):
    texts = documents.select("text")
    first = rows_by_text(*class_lm.fit(texts), documents)
    monkeypatch.setattr(class_lm.frequent_words, "__defaults__", (5,))
    second = rows_by_text(*class_lm.fit(texts), documents)
    assert first == second


def rows_by_text(model, counts, documents):
    found = class_lm.score(documents, model, counts, "doc_id").collect()
    return Counter((r["doc_id"], r["n_known"], round(r["base_score"], 5)) for r in found)


def test_secrets_beside_columns_of_any_name(spark):
    # The credential is made up for this test.
    schema = "_row long, _owner string, _repository string, source string, lang string, text string"
    rows = spark.createDataFrame([(7, "a", "b", "s", "en", "password=hunter22"), (8, None, None, None, None, None)], schema)
    found = secret_scan.scan_secrets(rows, ["_row", "_owner", "text"]).collect()
    assert {(r["_row"], r["_owner"], r["text"], len(r["spans"])) for r in found} == {
        (7, "a", "password=hunter22", 1), (8, None, None, 0)
    }


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    model, counts = class_lm.fit(none.select("text"))
    fitted = quality.fit_quality_model(quality.measure_quality(none, []))
    benchmark = none.select(F.col("lang").alias("item_id"), "text")
    for frame in (
        token_counts.count_tokens(none, ["doc_id"], file("word_bpe_49k.json")),
        byte_bpe.encode_texts(none, ["doc_id"], file("byte_bpe_50k.tiktoken")),
        decontamination.find_benchmark_text(none, benchmark, ["doc_id"]),
        quality.judge_quality(quality.measure_quality(none, ["doc_id"]), fitted),
        secret_scan.scan_secrets(none, ["doc_id"]),
        simhash.near_duplicate_groups(none),
        class_lm.score(none, model, counts, "doc_id"),
    ):
        assert frame.count() == 0
    assert class_lm.score(documents, model, counts, "doc_id").count() == documents.count()


def test_digests_of_token_ids():
    assert jobs._digest("a", b"\1\0\0\0", b"a") == (1, sha256(b"\1\0\0\0").hexdigest(), sha256(b"a").hexdigest())


def test_texts_with_very_many_secrets(spark):
    """The values are made up."""
    hexes = [f"é {i:032x}" for i in range(25_000)]
    mixed = [f"password=hunter{i}x.Zx81Qp27Lm93Vt45Kd{i}" if i % 2 else f"Zx81Qp27Lm93Vt45Kd{i:05}" for i in range(25_000)]
    made = [(1, " ".join(hexes), "a"), (2, " ".join(mixed), "a"), (3, " ".join(h + m for h, m in zip(hexes, mixed)), "b")]
    documents = spark.createDataFrame(made, "doc_id int, text string, source string").repartition(3)
    found = secret_scan.scan_secrets(documents, ["doc_id", "text"], repository=("source",))
    names = [k.name for k in secret_scan.BASE_KINDS]
    base = F.filter("spans", lambda x: x["kind"].isin(names))
    clean = secret_scan.redact(F.col("text"), F.col("spans")).alias("clean")
    for row in found.select("doc_id", "text", secret_scan.spans_text(base).alias("base"), "spans", clean).collect():
        assert row["base"] == brute.secrets(row["text"])
        at, pieces = 0, []
        for span in row["spans"]:
            if span["start"] >= at:
                pieces += [row["text"][at : span["start"]], "[secret]"]
            at = max(at, span["end"])
        assert row["clean"] == "".join(pieces) + row["text"][at:]


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_windows_of_few_different_words(window):
    """So few words that passages begin, end and repeat everywhere."""
    rng = random.Random(window)
    letters = "ab" if window > 2 else "abcdefghijk"
    for _ in range(150):
        items = [(rng.choice("pqr"), " ".join(rng.choices(letters, k=rng.randint(0, 3 * window)))) for _ in range(4)]
        cut = items[0][1].split()[rng.randrange(3) :]
        text = " ".join(rng.choices(letters, k=rng.randint(0, 20)) + cut + rng.choices(letters + "x", k=20))
        scanner = decontamination.BenchmarkScanner(items, window)
        n_words, n_hit, ids, spans = scanner.scan(text)
        want = brute.contamination(text, items, window)
        assert (n_words, n_hit, set(ids)) == want
        assert sum(len(text[a:b].split()) for a, b in spans) == n_hit


def test_token_counts_start_a_fixed_number_of_jobs(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat('some words here ', 9) text").repartition(40)
    context = spark.sparkContext
    context.setJobGroup("counts", "")
    token_counts.count_tokens(rows, ["doc_id"], file("word_bpe_49k.json")).count()
    jobs_started = len(context.statusTracker().getJobIdsForGroup("counts"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs_started < 12
