"""Byte-pair encoding and decoding with a deterministic automaton.

The automaton reads tokens and accepts exactly the token sequences that the merges
of a vocabulary produce.  It starts as one state with an arc for every single letter.
Each merge of ``u`` and ``v`` then adds a gadget: the state behind ``u`` is copied
without its arc ``v``, ``u`` leads to the copy from now on, and wherever ``u`` could be
read, the joined token can be read too and leads to the state that was behind ``v``.

A copy differs from its original by one arc, so only that arc and the step of the merge
are stored: a vocabulary of 50,000 merges takes one table of 50,000 entries, and an arc
is resolved by going back through the merges that made the two tokens around it.

Every beginning of an accepted sequence is accepted, and each string has one accepted
sequence.  So a word is encoded from left to right, one arc per place, without trying
merges in order.  Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from coinsight.llm.arrays import small_batches
from coinsight.llm.recent import Recent
from coinsight.llm.scratch import documents
from coinsight.llm.tokens import byte_letters

WORD_CACHE = 200_000  # words in each half of a Python worker's memory; others are encoded again
ARC_CACHE = 500_000  # arcs looked up before, per Python worker

# Latin texts: Python's own lower-casing and patterns treat them as the library does.
_PLAIN = re.compile(r"[^\u0130\u0250-\U0010ffff]*\Z")


def _latin(kind: str) -> str:
    """The Latin characters of a general category, as part of a character class."""
    return "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind)


class TokenAutomaton:
    """The automaton of a vocabulary whose tokens may mark the end of a word."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = ""):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        size = max(vocab.values(), default=0) + 1
        self.left, self.right, self.born = [-1] * size, [-1] * size, [0] * size
        self.cut: dict[int, int] = {}  # (u, v) -> the merge that took arc v from the state behind u
        self.arcs: dict[int, bool] = {}
        self.inner: dict[str, int] = {}  # spelled letters -> token inside a word
        self.last: dict[str, int] = {}  # spelled letters -> token that ends a word
        made = {a + b for a, b in pairs}
        spelled: dict[int, tuple[str, bool]] = {}
        unused: set[int] = set()
        for text, token in vocab.items():
            if text not in made:
                ends = bool(word_end) and len(text) > len(word_end) and text.endswith(word_end)
                spelled[token] = (text.removesuffix(word_end) if ends else text, ends)
        for step, (a, b) in enumerate(pairs, 1):
            u, v, joined = vocab[a], vocab[b], vocab[a + b]
            if {u, v} & unused or u in spelled and v in spelled and (spelled[u][1] or not self._resolve(u, v)):
                unused.add(joined)  # its parts never stand side by side
                continue
            if u not in spelled or v not in spelled or joined in spelled:
                raise ValueError(f"the merge of {a!r} and {b!r} is not made of earlier tokens")
            self.left[joined], self.right[joined], self.born[joined] = u, v, step
            self.cut[u << 32 | v] = step
            spelled[joined] = (spelled[u][0] + spelled[v][0], spelled[v][1])
        for token, (letters, ends) in spelled.items():
            (self.last if ends else self.inner)[letters] = token
        if not word_end:
            self.last = self.inner
        self.longest = max((len(letters) for letters, _ in spelled.values()), default=0)

    def has_arc(self, behind: int, token: int) -> bool:
        """Whether ``token`` can be read in the state behind the token ``behind``."""
        key = behind << 32 | token
        found = self.arcs.get(key)
        if found is None:
            found = self._resolve(behind, token)
            if len(self.arcs) >= ARC_CACHE:
                self.arcs.clear()
            self.arcs[key] = found
        return found

    def _resolve(self, u: int, v: int) -> bool:
        left, right, born, cut = self.left, self.right, self.born, self.cut
        step = len(born)  # the state as it was after this merge
        while True:
            if cut.get(u << 32 | v, step + 1) <= step:
                return False
            if born[v] and born[v] >= born[u]:  # v came where its left part could be read
                step, v = min(step, born[v]), left[v]
            elif born[u]:  # the state behind u was the one behind its right part
                step, u = min(step, born[u] - 1), right[u]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The tokens of one word, given in the vocabulary's letters.

        Long tokens are tried first.  A place is reached by one path only, so one from
        which the word's end can't be reached is never tried again.
        """
        size, tokens, places, dead = len(word), [], [0], set()
        end = min(size, self.longest)
        while places[-1] < size:
            start = places[-1]
            while end > start:
                token = (self.last if end == size else self.inner).get(word[start:end])
                if token is not None and end not in dead and (not tokens or self.has_arc(tokens[-1], token)):
                    tokens.append(token)
                    places.append(end)
                    end = min(size, end + self.longest)
                    break
                end -= 1
            else:
                if not tokens:
                    raise ValueError("the vocabulary lacks a letter of the word")
                dead.add(start)
                tokens.pop()
                places.pop()
                end = start - 1
        return tokens


class WordCoder:
    """Encodes texts as a vocabulary file's own library does."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.library = Tokenizer.from_str(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]) or spec["decoder"]:
            raise ValueError("only plain special tokens and decoding without rules are supported")
        self.special_pattern = re.compile("|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, members in ((r"\p{L}", _latin("L")), (r"\p{N}", _latin("N")), (r"\s", r"\t-\r \x85\xa0")):
            words = words.replace(name, members)
        self.split = re.compile(words)
        self.automaton = TokenAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.letters = byte_letters()
        self.words = Recent(self._ids, WORD_CACHE)

    def _ids(self, word: str) -> bytes:
        return self._pack(word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters))

    def _pack(self, letters: str) -> bytes:
        return np.array(self.automaton.encode(letters), dtype="<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        if _PLAIN.match(text):
            known = self.words
            return b"".join([known[word] for word in self.split.findall(text.lower())])
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return b"".join([self._pack(letters) for letters, _ in pieces])

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        parts, place = [], 0
        for match in self.special_pattern.finditer(text):
            parts += [self._plain(text[place : match.start()]), self.special[match[0]].to_bytes(4, "little")]
            place = match.end()
        return b"".join([*parts, self._plain(text[place:])])


@lru_cache(maxsize=1)
def coder(vocabulary: str) -> WordCoder:
    """The coder of this worker for the text of a vocabulary file."""
    return WordCoder(vocabulary)


@lru_cache(maxsize=1)
def labels(vocabulary: str) -> np.ndarray:
    """The label of each token's arcs, special tokens included."""
    spec = json.loads(vocabulary)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    found = np.full(max(tokens.values()) + 1, "", dtype=object)
    found[list(tokens.values())] = list(tokens)
    return found


def decode(ids: bytes, vocabulary: str) -> str:
    """The labels of the tokens with spaces between them, as a vocabulary without a decoder writes them."""
    return " ".join(labels(vocabulary)[np.frombuffer(ids, dtype="<u4")].tolist())


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every whole text.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts have no
    tokens, repeated rows stay, and extra columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = coder(vocabulary)
        for batch in small_batches(batches, "text"):
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            encoder.words.trim()
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return documents(docs).mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary")


def decode_documents(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of :func:`encode_documents` with ``decoded``, the text that the ids stand for."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                texts = pa.array([decode(ids, vocabulary) for ids in part.column("ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    tokens = tokens.select("doc_id", "n_tokens", "ids")
    return tokens.mapInArrow(write, "doc_id bigint, n_tokens bigint, ids binary, decoded string")
