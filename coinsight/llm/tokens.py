"""Fast encoding of whole texts with a byte-level BPE vocabulary file.

A byte-level BPE splits a text before every single space that stands in front of
another character, so the ids of a text are the ids of its pieces in a row.
Pieces repeat, and a worker encodes a frequent one once; the ids equal those of one
``encode`` call on the whole text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import attrgetter
from pathlib import Path

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from coinsight.llm.arrays import slices, text_bytes
from coinsight.llm.recent import Recent

PIECE_CACHE = 500_000  # pieces in each half of a Python worker's memory; others are encoded again
_SPLIT = re.compile(r" (?=\S)")
_SPACES = re.compile(r" (?:\s|\Z)")

# The split pattern of byte-level BPE vocabularies.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PARTS = regex.compile(PARTS)
# Texts of Latin letters and no special token; all others go through the whole library.
_PLAIN = re.compile(r"[^<\u0250-\U0010ffff]*\Z")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(others)}


_CHARACTERS = "".join(map(chr, range(256))).translate(byte_letters())
_ID = attrgetter("id")


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.pieces = Recent(self._piece, PIECE_CACHE)
        self.marks = {mark: self._part(mark) for mark in string.punctuation}

    def _piece(self, piece: str) -> bytes:
        """The ids of a space and the piece behind it."""
        if piece.isascii() and piece.isalpha():
            return self._part("\u0120" + piece)
        if not _PLAIN.match(piece):
            return _pack(self.tokenizer.encode(" " + piece, add_special_tokens=False).ids)
        if piece.isalpha():
            return self._part(_letters(" " + piece))
        if piece[-1:] in self.marks and piece[:-1].isalpha():
            return self.pieces[piece[:-1]] + self.marks[piece[-1]]
        return b"".join([self._part(_letters(part)) for part in _PARTS.findall(" " + piece)])

    def _part(self, letters: str) -> bytes:
        return _pack([*map(_ID, self.model.tokenize(letters))])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without an end marker."""
        split = [_SPLIT.split(t) if _SPACES.search(t) else t.split(" ") for t in texts]
        known = self.pieces
        heads = self.tokenizer.encode_batch_fast([pieces[0] for pieces in split], add_special_tokens=False)
        ids = [_pack(head.ids) + b"".join(map(known.__getitem__, pieces[1:])) for head, pieces in zip(heads, split)]
        known.trim()
        return ids


def _letters(part: str) -> str:
    """A part of a text as byte-level vocabularies write it."""
    return part if part.isascii() and part.isalpha() else charmap_decode(part.encode(), "strict", _CHARACTERS)[0]


def _pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> PieceEncoder:
    """The encoder of this worker for the text of a vocabulary file."""
    return PieceEncoder(vocabulary)


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file's text; the folder defaults to the environment's TOKENIZER_DIR.

    Tasks get this text (about 1.5 MB) with their code, so executors need no copy of the file.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def read_model(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A binary model file from the same folder."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encoded(batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches of a few megabytes with the ids of their ``text``, each closed by the end id."""
    coder, end = encoder(vocabulary), end_id.to_bytes(4, "little")
    for batch in batches:
        offsets = text_bytes(batch.column("text"))[1]
        for first, last in slices(offsets, 4 << 20):
            part = batch.slice(first, last - first)
            yield part, [ids + end for ids in coder.encode(part.column("text").to_pylist())]
