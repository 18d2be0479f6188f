"""Token counts of whole texts without moving a word between machines.

A text's count is the sum over its pre-tokens, here the stretches between spaces. A compact
table of the frequent ones, with their lengths in tokens, is sent to every worker; rarer
ones are encoded where they occur and remembered there. Nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinemetrics.llm.rows import map_texts

#: Texts looked at to learn which pre-tokens are frequent, and the bytes up to which one is
#: looked at. Both only affect speed: other pre-tokens are encoded by the workers.
FREQUENT_FROM_TEXTS = 2_000
FREQUENT_FROM_BYTES = 100_000
FREQUENT = 50_000
#: Rare pre-tokens that a worker remembers before it starts anew.
MAX_REMEMBERED = 700_000


def pre_tokens(text: str) -> list[str]:
    """Stretches between spaces and line ends. Other white space stays inside them, where
    the tokenizer handles it itself."""
    return text.replace("\n", " ").split(" ")


class TokenLengths(dict):
    """Tokens per pre-token; unknown ones are encoded on first sight."""

    def __init__(self, tokenizer: str, frequent: tuple[str, bytes] = ("", b"\0")) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.frequent = dict(zip(frequent[0].split(" "), frequent[1]))
        super().__init__(self.frequent)

    def __missing__(self, part: str) -> int:
        if len(self) > MAX_REMEMBERED:
            self.clear()
            self.update(self.frequent)
        self[part] = n = len(self.tokenizer.encode(part, add_special_tokens=False).ids)
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


def frequent_lengths(documents: DataFrame, text: str, tokenizer: str) -> tuple[str, bytes]:
    """The most frequent pre-tokens of some texts, space-separated, and a byte for each
    one's length. Pre-tokens of more than 255 tokens are left to the workers."""
    share = min(1.0, FREQUENT_FROM_TEXTS / max(documents.count(), 1))
    some = documents.select(F.col(text).cast("string").alias("text")).sample(share, seed=7)
    found: Counter[str] = Counter()
    for row in some.where(F.octet_length("text") <= FREQUENT_FROM_BYTES).collect():
        found.update(pre_tokens(row["text"]))
    lengths = TokenLengths(tokenizer)
    table = {p: n for p, _ in found.most_common(FREQUENT) if (n := lengths[p]) < 256}
    return " ".join(table), bytes(table.values())


def count_tokens(
    documents: DataFrame, keep: list[str], tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Per document: the kept columns, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal those of the tokenizers library for the whole text without added begin or
    end tokens, truncation or padding. Its special strings inside a text count as the special
    tokens they name, as the library does by default. The tokenizer has to treat white space
    as a separator that never becomes part of a token. A null text is an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    context = documents.sparkSession.sparkContext
    sent = context.broadcast((tokenizer, frequent_lengths(documents, text, tokenizer)))

    def start() -> Callable[[list[str]], list[tuple]]:
        lengths = TokenLengths(*sent.value)
        return lambda texts: [(len(t.encode()), lengths.count(t)) for t in texts]

    return map_texts(documents, keep, text, start, "n_bytes long, n_tokens long")
