"""Main text of web pages by a recurrent block labeller.

A page is a sequence of blocks: the texts between block-level tags. Each block is described
by hashed features of its tag path (element names, classes and ids of all open elements), by
its hashed words, its length and its share of link text. A small bidirectional LSTM reads the
whole sequence both ways, so every block is judged in the context of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.llm.rows import map_texts

#: Elements that don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "meter q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't page text.
HIDDEN = frozenset("script style noscript template title textarea select iframe svg".split())

#: Open elements that a new block ends, and those that rows and items of a list end besides.
ENDS_PARAGRAPH = frozenset(["p"])
ENDS_OPEN = {
    "li": frozenset(["p", "li"]),
    "dt": frozenset(["p", "dt", "dd"]),
    "dd": frozenset(["p", "dt", "dd"]),
    "td": frozenset(["p", "td", "th"]),
    "th": frozenset(["p", "td", "th"]),
    "tr": frozenset(["p", "td", "th", "tr"]),
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S
)
#: What ends a hidden element: only its own end tag, since scripts may hold any other text.
_END = {name: re.compile(rf"</{name}(?:[\s/][^>]*)?>", re.I) for name in HIDDEN}
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")

PATH, WORDS = 256, 32
WIDTH = PATH + WORDS + 2
HIDDEN_SIZE = 16
#: Labelled pages that training looks at.
MAX_TRAINING_PAGES = 5_000
#: Blocks that the network reads at a time, padding included; longer pages are read in pieces.
BLOCKS_AT_ONCE = 8_192


@dataclass
class Block:
    path: frozenset[int]
    text: str
    linked: int


def _path_features(name: str, attributes: str) -> tuple[int, ...]:
    """Places of an element's name and of the words in its class, id and role."""
    marks = " ".join("".join(m) for m in _MARKS.findall(attributes)).lower() if attributes else ""
    return tuple(crc32(x.encode()) % PATH for x in (f"<{name}", *_NAME.findall(marks)))


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order: character references decoded, runs of white space one
    space, trimmed, empty ones left out. Unclosed paragraphs, items and
    cells end where a browser would end them; an unclosed comment or hidden element reaches to the end."""
    found: list[Block] = []
    open_names: list[str] = []
    open_count: Counter[str] = Counter()
    #: For every open element, the features of its own and all outer marks.
    paths: list[frozenset[int]] = [frozenset()]
    texts: list[str] = []
    linked = 0
    at = 0

    def close(name: str) -> None:
        while open_count[name]:
            last = open_names.pop()
            paths.pop()
            open_count[last] -= 1
            if last == name:
                break

    def end_open(names: frozenset[str]) -> None:
        """Close what a new block ends without saying so, up to the element that holds it."""
        at = len(open_names) - 1
        while at >= 0 and (open_names[at] in names or open_names[at] in INLINE):
            if open_names[at] in names:
                close(open_names[at])
            at -= 1

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append(Block(paths[-1], text, linked))
        texts.clear()
        linked = 0

    while tag := _TAG.search(page, at):
        ends, name, attributes = tag.groups()
        name = name.lower() if name else ""
        text = page[at : tag.start()]
        if text:
            texts.append(text)
            linked += len(text) if open_count["a"] else 0
        at = tag.end()
        if not name:
            continue
        elif name in HIDDEN:
            if not ends and not attributes.endswith("/"):
                end = _END[name].search(page, at)
                at = end.end() if end else len(page)
        elif name == "br":
            texts.append(" ")
        else:
            if name not in INLINE:
                end_block()
            if ends:
                close(name)
            elif name not in VOID:
                if name not in INLINE:
                    end_open(ENDS_OPEN.get(name, ENDS_PARAGRAPH))
                open_names.append(name)
                open_count[name] += 1
                paths.append(paths[-1].union(_path_features(name, attributes)))
    texts.append(page[at:])
    end_block()
    return found


class WordPlaces(dict):
    """The feature of each word; computed on first sight."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = place = crc32(word.lower().encode()) % WORDS
        return place


def features(blocks: Sequence[Block], places: WordPlaces) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for row, block in zip(out, blocks):
        row[list(block.path)] = 1
        words = block.text.split()
        counts = np.bincount([places[w] for w in words], minlength=WORDS)
        row[PATH : PATH + WORDS] = counts / len(words)
        row[-2] = np.log1p(len(words)) / 5
        row[-1] = min(1.0, block.linked / len(block.text))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


State = tuple[np.ndarray, np.ndarray]


def _read(
    x: np.ndarray, real: np.ndarray, w: np.ndarray, start: State | None = None, kept: list | None = None
) -> tuple[np.ndarray, State]:
    """An LSTM over (step, page, feature); padding leaves the state as it is.

    Returns the states after every step and what reading goes on from. What learning needs
    of every step is added to ``kept``, if given.
    """
    steps, pages, width = x.shape
    size = w.shape[1] // 4
    state, cell = start or (np.zeros((pages, size), np.float32),) * 2
    given = x.reshape(-1, width) @ w[:width] + w[-1]
    given = given.reshape(steps, pages, -1)
    out = np.empty((steps, pages, size), np.float32)
    for t in range(steps):
        z = given[t] + state @ w[width:-1]
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        keep, take, show = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        after = keep * cell + take * new
        seen = np.tanh(after)
        on = real[t][:, None]
        if kept is not None:
            kept.append((state, cell, keep, take, show, new, seen))
        cell = np.where(on, after, cell)
        state = np.where(on, show * seen, state)
        out[t] = state
    return out, (state, cell)


def _learn(x: np.ndarray, real: np.ndarray, w: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
    """The gradient of an LSTM's weights, from that of its states."""
    steps, pages, width = x.shape
    total = np.zeros_like(w)
    state = cell = np.zeros_like(kept[0][0])
    for t in range(steps - 1, -1, -1):
        before, old, keep, take, show, new, seen = kept[t]
        on = real[t][:, None]
        state = state + slope[t]
        up = cell + state * show * (1 - seen**2)
        z = np.concatenate(
            [
                up * old * keep * (1 - keep),
                up * new * take * (1 - take),
                state * seen * show * (1 - show),
                up * take * (1 - new**2),
            ],
            axis=1,
        ) * on
        total[:width] += x[t].T @ z
        total[width:-1] += before.T @ z
        total[-1] += z.sum(0)
        cell = np.where(on, up * keep, cell)
        state = np.where(on, z @ w[width:-1].T, state)
    return total


@dataclass(frozen=True)
class BlockModel:
    """Weights of the two reading directions and of the label."""

    ahead: np.ndarray
    back: np.ndarray
    label: np.ndarray

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """For learning: the blocks' probabilities, both directions' states and what they kept."""
        kept, kept_back = [], []
        first, _ = _read(x, real, self.ahead, kept=kept)
        second, _ = _read(x[::-1], real[::-1], self.back, kept=kept_back)
        both = np.concatenate([first, second[::-1]], axis=2)
        return _sigmoid(both @ self.label[:-1] + self.label[-1]), both, kept, kept_back

    def main_blocks(self, pages: list[list[Block]], places: WordPlaces) -> list[np.ndarray]:
        """Per page, which of its blocks belong to the main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        for part in _alike([len(p) for p in pages], 64):
            found = self._scores([pages[i] for i in part], places) >= 0
            for column, i in enumerate(part):
                out[i] = found[: len(pages[i]), column]
        return out

    def _scores(self, pages: list[list[Block]], places: WordPlaces) -> np.ndarray:
        """Log odds of (block, page). Long pages are read in pieces, from which each direction
        goes on with the state it had, so that only one piece's features are held."""
        steps, size = max(map(len, pages)), len(self.label) // 2
        length = max(1, BLOCKS_AT_ONCE // len(pages))

        @lru_cache(maxsize=1)
        def piece(at: int) -> tuple[np.ndarray, np.ndarray]:
            return _padded([features(p[at : at + length], places) for p in pages])

        score = np.full((steps, len(pages)), self.label[-1], np.float32)
        state = None
        for at in range(0, steps, length):
            x, real = piece(at)
            states, state = _read(x, real, self.ahead, state)
            score[at : at + length] += states @ self.label[:size]
        state = None
        for at in reversed(range(0, steps, length)):
            x, real = piece(at)
            states, state = _read(x[::-1], real[::-1], self.back, state)
            score[at : at + length] += (states @ self.label[size:-1])[::-1]
        return score


def _alike(lengths: Sequence[int], most: int) -> list[list[int]]:
    """Places of the pages with blocks, put together by length: at most so many pages and,
    unless a page is longer on its own, ``BLOCKS_AT_ONCE`` blocks with padding."""
    groups: list[list[int]] = []
    for i in sorted((i for i, n in enumerate(lengths) if n), key=lengths.__getitem__):
        if groups and len(groups[-1]) < most and (len(groups[-1]) + 1) * lengths[i] <= BLOCKS_AT_ONCE:
            groups[-1].append(i)
        else:
            groups.append([i])
    return groups


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, real = np.zeros((steps, len(pages), WIDTH), np.float32), np.zeros((steps, len(pages)), bool)
    for column, page in enumerate(pages):
        x[: len(page), column] = page
        real[: len(page), column] = True
    return x, real


def train(pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 20, seed: int = 1) -> BlockModel:
    """Fit the weights by Adam on the blocks' cross-entropy, with steps that get smaller and
    weights that decay, so that words which say nothing are not learned by heart.

    Without any labelled block, the model takes every block for main text.
    """
    rng = np.random.default_rng(seed)
    shape = (WIDTH + HIDDEN_SIZE + 1, 4 * HIDDEN_SIZE)
    weights = [rng.normal(0, 0.15, shape), rng.normal(0, 0.15, shape), rng.normal(0, 0.15, 2 * HIDDEN_SIZE + 1)]
    weights = [w.astype(np.float32) for w in weights]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    batches = _alike([len(p) for p in pages], 32)
    if not batches:
        return BlockModel(*[np.zeros_like(w) for w in weights])
    step = 0
    for done in range(rounds):
        rate = 0.01 * (1 - done / rounds)
        for batch in rng.permutation(len(batches)):
            part = batches[batch]
            x, real = _padded([pages[i] for i in part])
            truth = np.zeros(real.shape, np.float32)
            for column, i in enumerate(part):
                truth[: len(labels[i]), column] = labels[i]
            model = BlockModel(*weights)
            guess, both, kept, kept_back = model.forward(x, real)
            error = ((guess - truth) * real / real.sum()).astype(np.float32)
            slope = error[:, :, None] * model.label[:-1]
            slopes = [
                _learn(x, real, model.ahead, kept, slope[:, :, :HIDDEN_SIZE]),
                _learn(x[::-1], real[::-1], model.back, kept_back, slope[::-1, :, HIDDEN_SIZE:]),
                np.append(np.einsum("tp,tph->h", error, both), error.sum()),
            ]
            step += 1
            for w, m, s, g in zip(weights, means, squares, slopes):
                m += 0.1 * (g - m)
                s += 0.01 * (g**2 - s)
                w -= rate * ((m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8) + 0.02 * w)
    return BlockModel(*weights)


def fit_block_model(labelled: DataFrame, page: str = "html", main: str = "main") -> BlockModel:
    """Train on pages whose main blocks are known: ``main`` is the array of their texts.

    At most ``MAX_TRAINING_PAGES`` pages are used, picked by a hash of the page.
    """
    chosen = labelled.select(F.col(page).alias("html"), F.col(main).alias("main")).where(
        "html is not null and main is not null"
    )
    rows = chosen.orderBy(F.xxhash64("html"), "html").limit(MAX_TRAINING_PAGES).collect()
    blocks, places = [blocks_of(r["html"]) for r in rows], WordPlaces()
    mains = [set(r["main"]) for r in rows]
    labels = [np.array([b.text in main for b in found]) for found, main in zip(blocks, mains)]
    return train([features(b, places) for b in blocks], labels)


def extract_main_text(pages: DataFrame, model: BlockModel, keep: list[str], page: str = "html") -> DataFrame:
    """Per page: the kept columns, its main ``text`` (blocks joined by line ends) and ``n_chars``.

    A null or empty page, and one without main text, has an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def start():
        model, places = sent.value, WordPlaces()

        def read(texts: list[str]) -> list[tuple]:
            blocks = [blocks_of(t) for t in texts]
            main = model.main_blocks(blocks, places)
            out = ["\n".join(b.text for b, yes in zip(found, m) if yes) for found, m in zip(blocks, main)]
            return [(text, len(text)) for text in out]

        return read

    return map_texts(pages, keep, page, start, "text string, n_chars long")
