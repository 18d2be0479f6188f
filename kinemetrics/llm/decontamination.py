"""Find benchmark questions and answers inside documents.

A document word counts as hit if it lies in a window of consecutive words that a benchmark
item has too. Every such window holds a whole anchor: the items are cut into consecutive
anchors of about half a window. One Aho-Corasick automaton over all anchors reads each
document once; only windows around an anchor are then compared with the items. Text is
normalised by lower-casing A-Z and keeping runs of letters, digits and non-ASCII characters
as words, so punctuation, markup and line breaks don't hide a passage. Hits are mapped back
to character offsets of the original text.
"""

from __future__ import annotations

import re
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.llm.rows import map_texts

#: Benchmarks up to this many bytes of text are sent to every worker, each of which needs some
#: 55 times as much memory for the automaton and the windows: 0.9 GB at this limit.
MAX_BENCHMARK_BYTES = 16_000_000

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32
    for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split()


def _joined(words: list[bytes]) -> str:
    """Words between single spaces; one character per byte, as the automaton reads it."""
    return f" {b' '.join(words).decode('latin-1')} "


class BenchmarkScanner:
    """Finds the windows of benchmark items, given as (id, text), in documents.

    Only the items are sent to the workers. Each worker process builds the rest when it
    first needs it and keeps it for its later tasks.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self.items, self.window = items, window
        self.anchor = (window + 1) // 2

    @cached_property
    def _built(self) -> tuple[ahocorasick.Automaton, dict[bytes, int]]:
        """The automaton and a number for every benchmark word. Matches carry their length in
        words, whether they are an anchor, and the ids of the short items that they are."""
        anchors: set[str] = set()
        short: dict[str, tuple[int, set]] = {}
        numbers: dict[bytes, int] = {}
        text, places, owners, at = [], [], [], 0
        for item_id, item in self.items:
            words = normal_words(item)
            if not words:
                continue
            if len(words) < self.window:
                short.setdefault(_joined(words), (len(words), set()))[1].add(item_id)
                continue
            anchors.update(
                _joined(words[i : i + self.anchor]) for i in range(0, len(words) - self.anchor + 1, self.anchor)
            )
            text.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
            windows = len(words) - self.window + 1
            places.append(np.arange(at, at + windows))
            owners.append((item_id, windows))
            at += len(words)
        automaton = ahocorasick.Automaton()
        only_anchor = (self.anchor, True, frozenset())
        for key in anchors - short.keys():
            automaton.add_word(key, only_anchor)
        for key, (length, ids) in short.items():
            automaton.add_word(key, (length, key in anchors, ids))
        if len(automaton):
            automaton.make_automaton()
        self._ids = [item_id for item_id, _ in owners]
        if text:
            self._text, starts = np.concatenate(text), np.concatenate(places)
            keys = self._keys(self._text, starts)
            order = np.argsort(keys, kind="stable")
            self._window_keys, self._window_starts = keys[order], starts[order]
            self._window_owners = np.repeat(np.arange(len(owners)), [n for _, n in owners])[order]
        return automaton, numbers

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A 64-bit hash for each window; equal ones are compared word by word later."""
        keys = np.zeros(len(starts), np.uint64)
        for i in range(self.window):
            keys = (keys ^ words[starts + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return keys

    def _windows(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, set]:
        """Which of a document's windows are in the benchmark, and the ids of their items."""
        keys = self._keys(words, starts)
        low, high = (np.searchsorted(self._window_keys, keys, side) for side in ("left", "right"))
        found, owners = np.zeros(len(starts), bool), set()
        steps = np.arange(self.window)
        # Windows that a document repeats need only one look at their items.
        seen: dict[bytes, bool] = {}
        for i in np.flatnonzero(high > low):
            own = words[starts[i] + steps]
            if (known := seen.get(own.tobytes())) is None:
                theirs = self._text[self._window_starts[low[i] : high[i], None] + steps]
                same = (theirs == own).all(axis=1)
                owners.update(self._window_owners[low[i] : high[i]][same].tolist())
                known = seen[own.tobytes()] = bool(same.any())
            found[i] = known
        return starts[found], {self._ids[i] for i in owners}

    def scan(self, text: str) -> tuple:
        """Words, hit words, sorted ids of the items found and hit stretches of a text."""
        automaton, numbers = self._built
        words = normal_words(text)
        matches = list(automaton.iter(_joined(words))) if words and len(automaton) else []
        if not matches:
            return len(words), 0, [], []
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last = np.searchsorted(ends, [end for end, _ in matches])
        ids: set = set()
        change = np.zeros(len(words) + 1, np.int64)
        for end, (_, (length, _, items)) in zip(last.tolist(), matches):
            if items:
                ids |= items
                change[end + 1 - length] += 1
                change[end + 1] -= 1
        first = last[[anchor for _, (_, anchor, _) in matches]] + 1 - self.anchor
        if len(first) and len(words) >= self.window:
            near = np.unique(first[:, None] - np.arange(self.window - self.anchor + 1))
            near = near[(near >= 0) & (near <= len(words) - self.window)]
            own = np.fromiter((numbers.get(w, -1) for w in words), np.int32, len(words))
            starts, found = self._windows(own, near)
            ids |= found
            change[starts] += 1
            change[starts + self.window] -= 1
        inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        if not inside.any():
            return len(words), 0, [], []
        edges = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
        places = [m.span() for m in _WORD.finditer(text)]
        spans = [(places[a][0], places[b - 1][1]) for a, b in zip(edges[::2], edges[1::2])]
        return len(words), int(inside.sum()), sorted(ids - {None}), spans


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
) -> DataFrame:
    """Per document: the kept columns, ``n_words``, ``n_hit`` (words inside any occurrence of
    a benchmark window), ``items`` (ids of the items found, sorted as strings) and ``spans``
    (the hit stretches as code point offsets of the original text, end exclusive).

    An item of fewer words than the window is one window of its own; an item without words
    never matches. Items with a null id count as hits but aren't listed, repeated ids are
    listed once. A null document text has no words. The benchmark must stay below
    ``MAX_BENCHMARK_BYTES``: its text is sent to every worker.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text")
    ).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into several runs")
    rows = sorted((tuple(r) for r in items.collect()), key=lambda r: (r[0] or "", r[1]))
    sent = documents.sparkSession.sparkContext.broadcast(BenchmarkScanner(rows, window))
    return map_texts(
        documents,
        keep,
        text,
        lambda: lambda texts: [sent.value.scan(t) for t in texts],
        "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>",
    )


def contaminated() -> F.Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
