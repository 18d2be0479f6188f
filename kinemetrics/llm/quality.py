"""Document quality by weak supervision.

Simple rules each vote that a text is good, vote that it is bad, or abstain. No rule has to
be right: expectation-maximisation over the votes of the whole corpus estimates how often
each rule votes either way for good and for bad texts, and a text is judged by its posterior
probability of being good. Only the counts of distinct vote patterns leave the executors,
at most three to the power of the number of rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.llm.rows import map_texts

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish, and what those languages'
#: codes look like (``en``, ``en-GB``). Texts in other languages get no vote from these words.
KNOWN_LANGUAGES = "(?i)^(en|de|fr|es)(?![a-z])"
FUNCTION_WORDS = frozenset(
    "the of and to in is that it for with der die das und ist ein von mit nicht zu "
    "le la les et des un une que est pour el los las y en por con se del".encode().split()
)
#: Letters of scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, kana, Han.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_LETTER = bytes(b for b in range(128) if not (65 <= b <= 90 or 97 <= b <= 122))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
)
RULES = (
    "symbols",
    "repeated_words",
    "repeated_lines",
    "upper_case",
    "exclamations",
    "function_words",
    "word_length",
)


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in windows of ``size`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for at, window in enumerate(windows):
        seen = first.setdefault(window, at)
        if seen != at:
            inside[at : at + size] = inside[seen : seen + size] = b"\1" * size
    return sum(inside)


def _vote(value: float, good_to: float, bad_from: float) -> str:
    return "g" if value <= good_to else "b" if value >= bad_from else "-"


def _length_vote(text: str, chars: int, n: int) -> str:
    """Words of usual length are good; no vote on texts whose script doesn't part words."""
    vote = _vote(abs(chars / n - 6.5), 3, 6)
    return "-" if vote == "b" and len(_UNSPACED.findall(text)) * 2 > chars else vote


def measure(text: str) -> tuple:
    """The measures of one text and its votes, a letter per rule: g, b or - (abstains)."""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_window_words(words)
    if not n:
        return 0, 0, 0, 0, 0, "-" * len(RULES)
    letters = len(data.translate(None, _NOT_LETTER))
    upper = len(data.translate(None, _NOT_UPPER))
    known = sum(map(FUNCTION_WORDS.__contains__, words))
    votes = (
        _vote(symbols / n, 0.05, 0.2)
        + _vote(repeats / n, 0.15, 0.3)
        + (_vote(dup_lines / len(lines), 0.1, 0.3) if len(lines) > 3 else "-")
        + (_vote(upper / letters, 0.2, 0.5) if letters else "-")
        + _vote(text.count("!") / n, 0.05, 0.3)
        + _vote(-known / n, -0.1, -0.03)
        + _length_vote(text, chars, n)
    )
    return n, chars, symbols, dup_lines, repeats, votes


def measure_quality(documents: DataFrame, keep: list[str], text: str = "text", lang: str = "lang") -> DataFrame:
    """The kept columns, the measures and the rules' ``votes`` of every document.

    A null or empty text has no words and no votes. The rule on function words abstains where
    ``lang`` names none of the languages it knows.
    """
    known = F.coalesce(F.col(lang).rlike(KNOWN_LANGUAGES), F.lit(False))
    measured = map_texts(
        documents.withColumn("_known_language", known),
        [*keep, "_known_language"],
        text,
        lambda: lambda texts: [measure(t) for t in texts],
        f"{MEASURES}, votes string",
    )
    abstained = F.overlay("votes", F.lit("-"), RULES.index("function_words") + 1)
    votes = F.when(F.col("_known_language"), F.col("votes")).otherwise(abstained)
    return measured.withColumn("votes", votes).drop("_known_language")


@dataclass(frozen=True)
class VoteModel:
    """``good``: share of good texts; ``votes_good[rule][class]``: how often a rule that
    votes says good, for bad (0) and good (1) texts."""

    good: float
    votes_good: np.ndarray

    def posterior(self, patterns: list[str]) -> np.ndarray:
        """Probability that a text with this vote pattern is good."""
        votes = _votes(patterns)
        log = np.log(np.stack([1 - self.votes_good, self.votes_good]))
        by_class = (votes == 1) @ log[1] + (votes == 0) @ log[0]
        by_class = by_class + np.log([1 - self.good, self.good])
        return 1 / (1 + np.exp(np.clip(by_class[:, 0] - by_class[:, 1], -700, 700)))


def _votes(patterns: list[str]) -> np.ndarray:
    return np.array([["b-g".index(v) / 2 for v in p] for p in patterns]).reshape(-1, len(RULES))


def fit_votes(counts: dict[str, int], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over the counts of vote patterns.

    It starts from "any bad vote means a bad text" and keeps a weak prior belief that rules
    are better than chance, so that the two classes can't change places and an empty
    corpus gives a usable model.
    """
    patterns = sorted(counts)
    votes, n = _votes(patterns), np.array([counts[p] for p in patterns], float)
    good = (votes != 0).all(axis=1) * 0.98 + 0.01
    for _ in range(rounds):
        weight = np.stack([n * (1 - good), n * good])
        yes = weight @ (votes == 1) + np.array([[1.0], [9.0]])
        no = weight @ (votes == 0) + np.array([[1.0], [1.0]])
        rate = np.clip(yes / (yes + no), 1e-4, 1 - 1e-4)
        rate[0] = np.minimum(rate[0], rate[1])
        share = np.clip((weight[1].sum() + 9) / (n.sum() + 10), 0.01, 0.99)
        model = VoteModel(float(share), rate.T)
        good = model.posterior(patterns)
    return model


def fit_quality_model(measured: DataFrame) -> VoteModel:
    """Estimate the rules' reliability from the votes of all documents that the base rules
    leave to be judged."""
    counts = measured.where(~base_failed()).groupBy("votes").count().collect()
    return fit_votes({r["votes"]: r["count"] for r in counts})


def base_failed() -> F.Column:
    """Too short (under 50 words), or more than half of the words lie in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def judge_quality(measured: DataFrame, model: VoteModel, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability of being good) and ``kept``."""
    odds = F.lit(float(np.log(model.good / (1 - model.good))))
    for at, (bad, good) in enumerate(model.votes_good.tolist()):
        vote = F.substring("votes", at + 1, 1)
        odds += (
            F.when(vote == "g", float(np.log(good / bad)))
            .when(vote == "b", float(np.log((1 - good) / (1 - bad))))
            .otherwise(0.0)
        )
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )
