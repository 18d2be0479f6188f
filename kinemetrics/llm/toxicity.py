"""Toxic spans by a linear-chain conditional random field.

Documents carry labels, words don't. Word labels are derived first: a word in a toxic
document is toxic if its form or beginning practically never occurs in clean documents. A
two-label chain is then trained on such words. Forward-backward marginals give every word of
a text its probability of being toxic; their sum gives the document's score, and the words
above a threshold the offending offsets.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.llm.decontamination import normal_words
from kinemetrics.llm.rows import map_texts

#: Labelled documents of each class that training looks at, and the longest text it takes.
SAMPLE = 2_500
SAMPLE_CHARS = 20_000
#: Words are read in stretches of this many, side by side; messages cross their borders.
STRETCH = 64
FEATURES = 1 << 18
MAX_REMEMBERED = 500_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_features(word: bytes) -> list[bytes]:
    """The word, its beginnings and its end."""
    return [b"=" + word, b"^" + word[:3], b"^" + word[:4], b"^" + word[:5], b"$" + word[-3:]]


def hashed(features: list[bytes]) -> list[int]:
    return [crc32(f) % FEATURES for f in features]


def _without_copies(texts: list[list[bytes]]) -> list[int]:
    """Indexes of texts that don't mostly repeat earlier ones."""
    seen: set[int] = set()
    kept = []
    for at, words in enumerate(texts):
        shingles = set(map(hash, zip(words, words[1:], words[2:])))
        if len(shingles & seen) <= 0.2 * len(shingles):
            kept.append(at)
        seen |= shingles
    return kept


def label_words(toxic: list[list[bytes]], clean: list[list[bytes]], chance: float = 2e-4) -> set[bytes]:
    """Forms and beginnings that mark toxic documents: fifty times less often in clean ones,
    and in so many toxic ones that a word of no meaning would hardly miss all clean ones."""

    def spread(texts: list[list[bytes]]) -> Counter[bytes]:
        return Counter(f for words in texts for f in {f for w in set(words) for f in word_features(w)[:4]})

    bad, good = spread(toxic), spread(clean)
    least = np.log(chance) / np.log(len(toxic) / (len(toxic) + len(clean)))
    ratio = len(toxic) / max(1, len(clean))
    return {f for f, n in bad.items() if n >= least and good[f] * ratio * 50 <= n}


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each hashed feature adds to "toxic" against "clean"; ``moves``: scores
    of label pairs; ``document``: turns the expected number of toxic words and the length of a
    text into a probability."""

    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def probability(self, expected: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_document_features(expected, lengths) @ self.document, -30, 30)))


def _document_features(expected: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One toxic word says less in a long text, where one may be found by mistake."""
    return np.stack([np.log(expected + 1e-3), np.log1p(lengths) * (expected > 0), np.ones(len(lengths))], axis=1)


def marginals(
    scores: np.ndarray, moves: np.ndarray, enter: np.ndarray | None = None, leave: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (one per row): every word's probability of being toxic,
    and the expected number of each label pair. ``enter`` and ``leave`` are the messages that
    reach each chain's first and last word from outside; without them a chain stands alone."""
    chains, length = scores.shape
    emit = _emissions(scores)
    step = np.exp(moves)
    ahead = np.empty((length, chains, 2))
    x = emit[:, 0] if enter is None else emit[:, 0] * enter
    ahead[0] = x / x.sum(1, keepdims=True)
    for t in range(1, length):
        x = ahead[t - 1] @ step * emit[:, t]
        ahead[t] = x / x.sum(1, keepdims=True)
    back, pairs = np.ones((chains, 2)) if leave is None else leave, np.zeros((2, 2))
    toxic = np.empty_like(scores)
    x = ahead[-1] * back
    toxic[:, -1] = x[:, 1] / x.sum(1)
    for t in range(length - 1, 0, -1):
        later = back * emit[:, t]
        both = later @ step.T
        joint = ahead[t - 1][:, :, None] * step * later[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back = both / both.sum(1, keepdims=True)
        x = ahead[t - 1] * back
        toxic[:, t - 1] = x[:, 1] / x.sum(1)
    return toxic, pairs


def _emissions(scores: np.ndarray) -> np.ndarray:
    return np.stack([1 / (1 + np.exp(scores)), 1 / (1 + np.exp(-scores))], axis=-1)


def _messages(scores: np.ndarray, moves: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each stretch from the stretches before and after it in its text.

    ``at`` is a stretch's place in its text. A whole stretch acts on a message as one 2 x 2
    matrix, so a message crosses it in one step, in all texts at once."""
    emit, step = _emissions(scores), np.exp(moves)
    through = emit[:, 0, :, None] * np.eye(2)
    for t in range(1, scores.shape[1]):
        through = through @ step * emit[:, t, None, :]
        through /= through.sum((1, 2), keepdims=True)
    enter, leave = np.ones((len(scores), 2)), np.ones((len(scores), 2))
    order = np.argsort(at, kind="stable")
    rounds = np.split(order, np.cumsum(np.bincount(at))[:-1])[1:]
    for rows in rounds:
        x = (enter[rows - 1, None] @ through[rows - 1] @ step)[:, 0]
        enter[rows] = x / x.sum(1, keepdims=True)
    for rows in reversed(rounds):
        x = (step @ (through[rows] @ leave[rows, :, None]))[:, :, 0]
        leave[rows - 1] = x / x.sum(1, keepdims=True)
    return enter, leave


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Where each word of texts laid end to end goes in rows of one stretch each."""
    rows = -(-lengths // STRETCH)
    first = np.concatenate([[0], np.cumsum(rows)])
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first[:-1] * STRETCH, lengths) + at, int(first[-1])


#: The score of the empty places that fill up a text's last stretch.
_CLEAN = -30.0


def word_probabilities(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Marginals of the words of texts laid end to end; every text is one chain."""
    at, rows = _chains(lengths)
    if not rows:
        return scores
    filled = np.full(rows * STRETCH, _CLEAN)
    filled[at] = scores
    filled = filled.reshape(-1, STRETCH)
    of_text = -(-lengths // STRETCH)
    place = np.arange(rows) - np.repeat(np.cumsum(of_text) - of_text, of_text)
    return marginals(filled, moves, *_messages(filled, moves, place))[0].reshape(-1)[at]


def toxic_words(found: np.ndarray, lengths: np.ndarray, least: float = 0.5) -> np.ndarray:
    """Per text, the expected number of toxic words among those more likely toxic than not.
    The others are left out: in a long text their small probabilities would add up."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(found >= least, found, 0.0))])
    ends = np.cumsum(lengths)
    return np.maximum(sums[ends] - sums[ends - lengths], 0)


def train(texts: list[str], labels: list[int], rounds: int = 60) -> ToxicityModel:
    """Fit the chain by gradient ascent on the words' likelihood, then the document score.

    Without documents of both classes every text gets a score near the share of toxic ones.
    """
    words = [normal_words(t) for t in texts]
    kept = [i for i in _without_copies(words) if words[i]]
    toxic, clean = ([words[i] for i in kept if labels[i] == x] for x in (1, 0))
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    if not toxic or not clean:
        share = (len(toxic) + 0.5) / (len(kept) + 1)
        return ToxicityModel(weights, moves, np.array([0.0, 0.0, np.log(share / (1 - share))]))
    marks = label_words(toxic, clean)
    documents = toxic + clean
    ids: dict[bytes, int] = {}
    flat = np.array([ids.setdefault(w, len(ids)) for d in documents for w in d])
    features = np.array([hashed(word_features(w)) for w in ids])
    marked = np.array([not marks.isdisjoint(word_features(w)[:4]) for w in ids])
    lengths = np.array([len(d) for d in documents])
    target = marked[flat] & (np.repeat(np.arange(len(documents)), lengths) < len(toxic))
    at, rows = _chains(lengths)
    truth = np.zeros(rows * STRETCH, bool)
    truth[at] = target
    # Most stretches have no toxic word; a tenth of those is enough to learn from.
    chains = truth.reshape(-1, STRETCH)
    chosen = chains.any(1) | (np.arange(rows) % 10 == 0)
    place = np.full(rows * STRETCH, -1)
    place[at] = flat
    place, truth = place.reshape(-1, STRETCH)[chosen], chains[chosen]
    real = place >= 0
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (truth[:, :-1].astype(int), truth[:, 1:].astype(int)), 1)
    squares, move_squares = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        word_scores = weights[features].sum(1)
        scores = np.where(real, word_scores[place], _CLEAN)
        guess, pairs = marginals(scores, moves)
        error = np.bincount(place[real], (truth - guess)[real], len(ids))
        slope = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), FEATURES) - 0.01 * weights
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        slope = seen_pairs - pairs - 0.01 * moves
        move_squares += slope**2
        moves += 0.2 * slope / np.sqrt(move_squares)
    found = word_probabilities(weights[features].sum(1)[flat], lengths, moves)
    rows = _document_features(toxic_words(found, lengths), lengths)
    document = _calibrate(rows, np.arange(len(documents)) < len(toxic))
    return ToxicityModel(weights.astype(np.float32), moves, document)


def _calibrate(rows: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised."""
    w = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(w))
        w += np.linalg.solve(bend, rows.T @ (y - p) - 0.1 * w)
    return w


class WordScores(dict):
    """What each word adds to "toxic"; computed on first sight."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[word] = score = float(self.weights[hashed(word_features(word))].sum())
        return score


def choose_sample(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", toxic: str = "toxic") -> DataFrame:
    """The ``id`` and ``label`` of about ``SAMPLE`` labelled documents of each class, or of all
    where there are fewer, picked by a hash of their id. Only ids and labels are read."""
    labelled = labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(toxic).alias("label"))
    known = labelled.join(documents.select(F.col(doc_id).alias("id")), "id", "left_semi").distinct()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    pick = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    shares = F.when(F.col("label") == 1, SAMPLE / max(1, sizes.get(1, 0))).otherwise(SAMPLE / max(1, sizes.get(0, 0)))
    return known.where(pick < shares)


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", doc_id: str = "doc_id"
) -> ToxicityModel:
    """Train on the documents of ``choose_sample`` that have up to ``SAMPLE_CHARS`` characters.

    Both tables have ``doc_id``. The chosen ids, of which there are about 2 x ``SAMPLE``, go to
    the texts, so that no other text leaves its place. Null labels and texts are left out.
    """
    chosen = choose_sample(documents, labels, doc_id, toxic)
    texts = documents.where(F.length(text) <= SAMPLE_CHARS).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text", F.xxhash64("id").alias("pick")).collect()
    rows.sort(key=lambda r: (r["label"], r["pick"], r["text"]))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", least: float = 0.5
) -> DataFrame:
    """Per document: the kept columns, ``score`` (probability of a toxic document) and
    ``spans`` (code point offsets of the words that are toxic with probability ``least``).

    A null or empty text has no toxic words, hence the lowest score.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = sent.value
        scores = WordScores(model.weights)

        def read(texts: list[str]) -> list[tuple]:
            words = [normal_words(t) for t in texts]
            lengths = np.array([len(w) for w in words])
            flat = np.fromiter((scores[w] for text in words for w in text), float, lengths.sum())
            found = word_probabilities(flat, lengths, model.moves)
            ends = np.cumsum(lengths)
            probability = model.probability(toxic_words(found, lengths), lengths)
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            hits = np.flatnonzero(found >= least)
            owners = np.searchsorted(ends, hits, side="right")
            for owner in np.unique(owners).tolist():
                places = [m.span() for m in _WORD.finditer(texts[owner])]
                first = ends[owner] - lengths[owner]
                spans[owner] = [places[i] for i in (hits[owners == owner] - first).tolist()]
            return list(zip(probability.tolist(), spans))

        return read

    return map_texts(documents, keep, text, start, "score double, spans array<struct<start: int, end: int>>")
