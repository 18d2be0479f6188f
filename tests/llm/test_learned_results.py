"""Operators that learn: held-out accuracy on texts, pages and addresses made up for these tests."""

import random
import resource

import numpy as np
import pytest

from kinemetrics.llm import class_lm, html_text, jobs, quality, toxicity, url_filter

PLAIN = "river stone garden morning letter window music bread winter harbour lamp field teacher".split()
RUDE = "blargface blargson snotwit snotling".split()


def prose(rng, n):
    return " ".join(rng.choices(PLAIN, k=n))


def labelled_texts(seed, n=200):
    rng = random.Random(seed)
    made = []
    for i in range(n):
        words = prose(rng, rng.randint(30, 200)).split() + [f"w{rng.randrange(10**6)}" for _ in range(30)]
        rng.shuffle(words)
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        made.append((i, " ".join(words), int(i % 4 == 0)))
    return made


def test_toxic_texts_and_their_offsets(spark):
    schema = "doc_id int, text string, toxic int"
    known = spark.createDataFrame(labelled_texts(1), schema)
    model = toxicity.fit_toxicity_model(known.drop("toxic"), known.drop("text"))
    unseen = labelled_texts(2)
    odd = [(1000, None, 0), (1001, "", 0), (1002, "river " * 20_000, 0), (1002, "river", 0)]
    documents = spark.createDataFrame(unseen + odd, schema)
    found = toxicity.score_toxicity(documents, model, ["doc_id", "text", "toxic"]).collect()
    assert len(found) == len(unseen) + len(odd)
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)
    marked = [r["text"][s["start"] : s["end"]] for r in found for s in r["spans"]]
    assert np.mean([word in RUDE for word in marked]) > 0.95 and len(marked) > 150


def test_word_probabilities_by_every_labelling():
    """Texts around the length of a stretch, against sums over all labellings of the text."""
    rng = np.random.default_rng(5)
    moves, size = rng.normal(size=(2, 2)), toxicity.STRETCH
    lengths = np.array([3, 0, size - 1, size, 3 * size + 5])
    scores = rng.normal(size=lengths.sum())
    found = np.split(toxicity.word_probabilities(scores, lengths, moves), np.cumsum(lengths)[:-1])
    for given, got in zip(np.split(scores, np.cumsum(lengths)[:-1]), found):
        given = np.concatenate([given, np.full(-len(given) % size, -30.0)])
        ahead, back = [np.zeros(2)], [np.zeros(2)]
        for x in given:
            ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + moves * (len(ahead) > 1) + [0, x], axis=0))
        for x in given[:0:-1]:
            back.append(np.logaddexp.reduce(moves + [0, x] + back[-1], axis=1))
        both = np.array(ahead[1:]) + np.array(back[::-1]) if len(given) else np.zeros((0, 2))
        want = 1 / (1 + np.exp(both[:, 0] - both[:, 1]))
        np.testing.assert_allclose(got, want[: len(got)], atol=1e-9)


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_toxicity_without_both_classes(labels):
    model = toxicity.train(["some words"] * len(labels), labels)
    assert 0 < model.probability(np.zeros(1), np.ones(1))[0] < 1


def page(rng):
    main = [prose(rng, rng.randint(5, 40)) for _ in range(rng.randint(1, 8))]
    menu = "".join(f"<li><a href=/x>{prose(rng, 2)}</a>" for _ in range(5))
    body = "".join(f"<p>{p}" for p in main)
    return (
        f"<html><nav><ul>{menu}</ul></nav><div class='ad'>{prose(rng, 9)}</div><article>{body}</article>"
        f"<footer><p>{prose(rng, 8)}</footer>",
        main,
    )


def test_main_text_of_unseen_pages(spark):
    rng = random.Random(4)
    labelled = spark.createDataFrame([page(rng) for _ in range(250)], "html string, main array<string>")
    model = html_text.fit_block_model(labelled)
    unseen = [(i, *page(rng)) for i in range(60)] + [(60, None, []), (61, "", []), (62, "<!-- open", [])]
    pages = spark.createDataFrame(unseen, "page_id int, html string, main array<string>")
    found = html_text.extract_main_text(pages, model, ["page_id", "main"]).collect()
    assert np.mean([r["text"] == "\n".join(r["main"]) for r in found]) > 0.95
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_blocks_of_untidy_pages():
    untidy = "a&amp;b <B>c</b>d<br>e<p>one<p> two\n\t words <script>x='</p>'</script>&#233;<ul><li>i<li>j</ul><style>p"
    assert [b.text for b in html_text.blocks_of(untidy)] == ["a&b cd e", "one", "two words é", "i", "j"]


def test_scripts_with_comparisons_end_at_their_own_tag():
    script = "<script>for(i=0;i<n;i++){}</script><p>Text</p><SCRIPT>a<b;'</p>'</Script ><p>more<script>i<n"
    assert [b.text for b in html_text.blocks_of(script)] == ["Text", "more"]


def test_addresses(spark):
    def urls(seed):
        rng = random.Random(seed)
        rows = []
        for _ in range(150):
            blocked = rng.random() < 0.5
            name = rng.choice(["casino", "poker"] if blocked else ["museum", "school"])
            rows.append((f"https://{name}{rng.randrange(99)}.org/{rng.choice('abc')}?q=1", int(blocked)))
        return spark.createDataFrame(rows, "url string, blocked int")

    model = url_filter.fit_url_model(urls(1))
    judged = url_filter.judge_urls(urls(2), ["blocked"], jobs.URL_RULES, model).collect()
    assert np.mean([(r["verdict"] == "block") == r["blocked"] for r in judged]) > 0.95

    cases = {
        "http://Example.COM/en/a?b#c": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "x://a.net/ES/": ("a.net", "/ES/", None, None),
        "http://com": ("com", "", None, None),
        "http://a.com#/x://b.net/es/": ("a.com", "", None, None),
        "no address": ("", "", None, None),
        "": ("", "", None, None),
    }
    table = spark.createDataFrame([(u,) for u in cases] + [(None,), ("",)], "url string")
    rows = url_filter.judge_urls(table, ["url"], jobs.URL_RULES, model).collect()
    assert len(rows) == len(cases) + 2
    for r in rows:
        host, path, rule, verdict = cases[r["url"] or ""]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")


def test_votes_find_bad_texts_without_labels():
    counts = {"ggggggg": 900, "gg-gggg": 100, "bggggbg": 50, "bg-ggbg": 15, "gbggggg": 3}
    model = quality.fit_votes(counts)
    kept = dict(zip(sorted(counts), model.posterior(sorted(counts)) >= 0.5))
    assert kept == {"ggggggg": True, "gg-gggg": True, "bggggbg": False, "bg-ggbg": False, "gbggggg": True}


def test_clean_texts_of_other_languages_are_kept(spark):
    rng = random.Random(7)
    polish = "rzeka kamień ogród ranek list okno muzyka chleb zima lampa pole nauczyciel jest nie się na".split()
    japanese = ["".join(rng.choices("川の近くに古い庭があります朝鳥声先生手紙を書", k=16)) for _ in range(90)]
    english = "the river of stones and a garden in morning for that letter with music it is bread".split()
    junk = "qwe rty uio asd fgh jkl zxc vbn mnb poi".split()
    kinds = [("en", english, 60), ("pl", polish, 40), ("ja", japanese, 40), ("en", [f"{w}#$%" for w in junk], 10)]
    rows = [
        (kind, lang, " ".join(f"{rng.choice(words)}" + (f" x{i}" if lang == "en" else "") for i in range(80)))
        for kind, (lang, words, n) in enumerate(kinds)
        for _ in range(n)
    ]
    measured = quality.measure_quality(spark.createDataFrame(rows, "kind int, lang string, text string"), ["kind"])
    judged = quality.judge_quality(measured, quality.fit_quality_model(measured)).where("not base_failed")
    assert {(r["kind"], r["kept"]) for r in judged.collect()} == {(0, True), (1, True), (2, True), (3, False)}


def test_classes_predict_word_order(spark):
    rng = random.Random(6)
    nouns, verbs = [f"noun{i}" for i in range(30)], [f"do{i}" for i in range(30)]
    texts = [(i, " ".join(rng.choice(k) for _ in range(20) for k in (nouns, verbs))) for i in range(300)]
    model, counts = class_lm.fit(spark.createDataFrame(texts[:200], "doc_id int, text string").select("text"))
    found = class_lm.score(spark.createDataFrame(texts[200:], "doc_id int, text string"), model, counts, "doc_id")
    for r in found.collect():
        assert r["score"] > r["base_score"] * 0.9


def test_very_long_pages_are_read_in_pieces(monkeypatch):
    rng = random.Random(8)
    made = [page(rng) for _ in range(120)]
    blocks, places = [html_text.blocks_of(h) for h, _ in made], html_text.WordPlaces()
    labels = [np.array([b.text in main for b in found]) for found, (_, main) in zip(blocks, made)]
    model = html_text.train([html_text.features(b, places) for b in blocks], labels, rounds=5)
    whole = model.main_blocks(blocks, places)
    monkeypatch.setattr(html_text, "BLOCKS_AT_ONCE", 7)
    for a, b in zip(whole, model.main_blocks(blocks, places)):
        assert a.tolist() == b.tolist()
    monkeypatch.undo()

    # Neither 100,000 blocks nor as many open elements may take memory or time that others feel.
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    for tag in ("<p>", "<div>"):
        found = html_text.blocks_of("".join(f"{tag}w{i}" for i in range(100_000)))
        assert [b.text for b in found[-2:]] == ["w99998", "w99999"]
        assert len(model.main_blocks([found, *blocks[:63]], places)[0]) == 100_000
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000


def test_pages_without_any_labels(spark):
    none = spark.createDataFrame([], "html string, main array<string>")
    model = html_text.fit_block_model(none)
    assert html_text.extract_main_text(none, model, ["main"]).count() == 0
    pages = spark.createDataFrame([("<p>a<p>b", 1)], "html string, text int")
    assert html_text.extract_main_text(pages, model, ["html"]).first()["text"] == "a\nb"
