"""Token ids and token counts of whole texts, by the ``tokenizers`` library.

Byte-level BPE never merges across the space before a word, so a text may be cut
there and each piece encoded on its own. Most pieces recur; their results are
remembered, and only new ones go through the library's merges.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

REMEMBERED = 600_000  # pieces remembered per worker; beyond that the memory starts afresh
_WORD_GAP = re.compile(r" (?=\S)")
_LINE_GAP = re.compile(r"(?<=\S)\n(?=\S)")
_TAIL_MARKS = ",.;:!?"


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, which tasks receive along with their code."""
    return Path(path).read_text(encoding="utf-8")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Ids of a piece that is one word, perhaps after a space.

    Letters alone are never split further before the merges, so with a plain
    byte-level tokenizer they go to the merges directly, written in its byte
    alphabet. Everything else takes the usual way.
    """
    tokenizer, layout = load(vocabulary), json.loads(vocabulary)
    plain = layout.get("normalizer") is None and (layout.get("pre_tokenizer") or {}).get("type") == "ByteLevel"
    plain = plain and not layout["pre_tokenizer"].get("add_prefix_space")
    merge = tokenizer.model.tokenize
    # bytes without a printable character of their own are written as characters from 256 on
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    alphabet = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}

    def ids(piece: str) -> list[int]:
        word = piece[1:] if piece[:1] == " " else piece
        if plain and word.isalpha() and max(word) < "ɐ":
            return [t.id for t in merge(piece.encode().decode("latin-1").translate(alphabet))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return ids


class _SpaceFirst(Exception):
    """A piece that starts with white space or is empty: the cut before it is not a safe one."""


class _Pieces(dict):
    """Remembered values of text pieces that follow a space (``lead`` " ") or start a text or line ("")."""

    def __init__(self, measure: Callable[[str], object], total: Callable, lead: str):
        super().__init__()
        self.measure, self.total, self.lead = measure, total, lead
        self.line_start = self if not lead else _Pieces(measure, total, "")

    def __missing__(self, piece: str):
        if not piece or piece[0].isspace():
            raise _SpaceFirst
        value = self._parts(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = value
        return value

    def _parts(self, piece: str):
        """A line break between words, and marks after a Latin letter, are always cut off first."""
        first, *lines = _LINE_GAP.split(piece) if "\n" in piece else (piece,)
        if lines:
            newline = self.measure("\n")
            return self[first] + self.total(part for line in lines for part in (newline, self.line_start[line]))
        word = piece.rstrip(_TAIL_MARKS)
        if word and word != piece and word[-1].isalpha() and word[-1] < "ɐ":
            return self[word] + self.line_start[piece[len(word) :]]
        return self.measure(self.lead + piece)


class TextMeasure:
    """Adds up ``measure`` over the pieces of a text exactly as over the whole text."""

    def __init__(self, vocabulary: str, measure: Callable[[str], object], total: Callable):
        tokenizer = load(vocabulary)
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.measure, self.total = measure, total
        self.pieces = _Pieces(measure, total, " ")

    def __call__(self, text: str | None):
        if not text:
            return self.total(())
        if any(s in text for s in self.specials):  # looks ahead differently around special strings
            return self.measure(text)
        first, *rest = text.split(" ")
        try:
            return self.pieces.line_start[first] + self.total(map(self.pieces.__getitem__, rest))
        except _SpaceFirst:
            first, *rest = _WORD_GAP.split(text)
            start = self.measure(first) if first else self.total(())
            return start + self.total(map(self.pieces.__getitem__, rest))


@lru_cache(maxsize=2)
def id_encoder(vocabulary: str) -> TextMeasure:
    """Encodes a text to its ids as little-endian unsigned 32-bit integers, without special tokens."""
    encode = word_encoder(vocabulary)

    def ids(piece: str) -> bytes:
        return array("I", encode(piece)).tobytes()

    return TextMeasure(vocabulary, ids, b"".join)
