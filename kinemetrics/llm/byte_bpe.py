"""Byte-level BPE encoding and decoding with a sentencepiece model built from rank files.

A rank file lists a vocabulary of byte strings in merge order. It is written out as a
sentencepiece BPE model: every byte stands for one printable character, a piece's score is
its negative rank, and text isn't normalised. Such a model merges exactly the pairs that the
ranks prescribe. Texts are split by the vocabulary's pattern first, and the ids of distinct
pieces are remembered by each worker.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Callable
from itertools import chain, filterfalse, islice

import regex
import sentencepiece
from pyspark.sql import DataFrame

from kinemetrics.llm.rows import map_texts

#: How text is cut before merging: contractions, words, numbers and signs, each with one
#: space before it, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Pieces that a worker remembers before it starts anew.
MAX_REMEMBERED = 700_000

#: One printable character for every byte; none is white space or special to sentencepiece.
BYTE_CHARACTERS = [chr(0x100 + b) for b in range(256)]

#: A stretch that the split pattern never joins with its neighbours.
_SEPARATE = re.compile(r"\n| ?[^\s]+")


def parse_ranks(lines: bytes) -> list[bytes]:
    """The vocabulary of a rank file (base64 piece, space, rank per line), by rank."""
    pairs = [line.split() for line in lines.splitlines() if line]
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in pairs}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, an integer or a 32-bit float."""

    def varint(x: int) -> bytes:
        out = bytearray()
        while x > 127:
            out.append(x & 127 | 128)
            x >>= 7
        return bytes([*out, x])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    Fields follow sentencepiece's published model format: pieces (1) with text (1), score (2)
    and type (3), trainer settings (2) with the BPE model type (3), normaliser settings (3)
    with name (1) and the three white space switches (3 to 5) off. The last id is the unknown
    piece that the format demands; every byte has a piece, so it is never produced.
    """
    pieces = [
        _field(1, _field(1, _characters(piece).encode()) + _field(2, float(-rank)))
        for rank, piece in enumerate(vocabulary)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(vocabulary)))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join([*pieces, unknown, trainer, normaliser])


def _characters(data: bytes) -> str:
    return "".join(map(BYTE_CHARACTERS.__getitem__, data))


class ByteBpe:
    """Encodes texts to ids (little-endian unsigned 32-bit integers) and decodes them."""

    def __init__(self, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = vocabulary
        self.model = sentencepiece.SentencePieceProcessor()
        self.model.LoadFromSerializedProto(sentencepiece_model(vocabulary))
        self.pieces = regex.compile(pattern).findall
        self.common_pattern = pattern == SPLIT_PATTERN
        self.stretches: dict[str, bytes] = {}
        self.odd_pieces: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], parts: list[str]) -> None:
        pieces = [self.pieces(part) for part in parts]
        coded = [_characters(piece.encode()) for found in pieces for piece in found]
        ids = iter(self.model.Encode(coded, num_threads=1))
        for part, found in zip(parts, pieces):
            known[part] = array("I", chain.from_iterable(islice(ids, len(found)))).tobytes()

    def _stretches(self, text: str) -> list[str] | None:
        """The text cut before spaces and around line ends, if the pattern cuts there too:
        those have to stand alone between words."""
        if not self.common_pattern or "\0" in text:
            return None
        parts = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        new = filterfalse(self.stretches.__contains__, parts)
        return parts if all(map(_SEPARATE.fullmatch, new)) else None

    def encode(self, texts: list[str]) -> list[bytes]:
        for known in (self.stretches, self.odd_pieces):
            if len(known) > MAX_REMEMBERED:
                known.clear()
        cut = []
        for text in texts:
            parts = self._stretches(text)
            cut.append((self.odd_pieces, self.pieces(text)) if parts is None else (self.stretches, parts))
        for known in (self.stretches, self.odd_pieces):
            parts = set(chain.from_iterable(p for k, p in cut if k is known))
            self._learn(known, list(parts.difference(known)))
        return [b"".join(map(known.__getitem__, parts)) for known, parts in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, array("I", ids)))


def encode_texts(
    documents: DataFrame,
    keep: list[str],
    rank_file: str,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    digest: Callable[[str, bytes, bytes], tuple] | None = None,
    values: str = "ids binary, decoded binary",
) -> DataFrame:
    """Per document: the kept columns, the token ids as little-endian unsigned 32-bit
    integers, and the UTF-8 bytes that they decode to.

    ``digest`` may replace the two by other ``values``, computed from the text and them. A null text is
    an empty one; strings that look like special tokens are ordinary text. The rank file is
    read once and sent to the workers.
    """
    with open(rank_file, "rb") as lines:
        vocabulary = documents.sparkSession.sparkContext.broadcast(parse_ranks(lines.read()))

    def start() -> Callable[[list[str]], list[tuple]]:
        bpe = ByteBpe(vocabulary.value, pattern)

        def both(texts: list[str]) -> list[tuple]:
            pairs = ((ids, bpe.decode(ids)) for ids in bpe.encode(texts))
            return [digest(text, *pair) if digest else pair for text, pair in zip(texts, pairs)]

        return both

    return map_texts(documents, keep, text, start, values)
