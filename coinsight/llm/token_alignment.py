"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers encode every whole text.  Where the two give the same bytes, places at
which both end a token and both start the next one with a space cut the text into short
windows of token ids.  A window is aligned once and remembered by its ids; the same
words need no further work anywhere.  Inside a window, byte offsets at which tokens of
both end form groups, and tokens whose bytes overlap are linked.

Counts of linked id pairs cover the whole corpus.  Texts are handled in slices of a few
megabytes: each slice sends every id pair once to be counted, and gets its pairs' totals
back, so no text is sent to be joined with them.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsight.llm.arrays import small_batches
from coinsight.llm.recent import Recent
from coinsight.llm.scratch import Scratch, documents
from coinsight.llm.tokens import PARTS, byte_letters

SLICE_BYTES = 4 << 20
WINDOW_CACHE = 300_000  # windows in each half of a Python worker's memory; others are aligned again
WORD_CACHE = 300_000  # the same for words split into pieces
TEXTS = 256  # texts encoded together
CHANGED = b"\xff" * 4  # in place of ids: larger than any of them
SECOND = 1 << 31  # added to the second tokenizer's ids within a window
NO_IDS = np.zeros(0, dtype=np.uint32)


class Aligner:
    """Encodes texts with both tokenizers and aligns their windows."""

    def __init__(self, vocabulary: str, model: bytes):
        spell = {chr(b): b for b in range(256)} | {letter: b for b, letter in byte_letters().items()}
        spec = json.loads(vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        # Ids of byte-level vocabularies ascend in the order of their merges, so they serve as ranks.
        ranks = {bytes(map(spell.get, text)): token for text, token in spec["model"]["vocab"].items() if text not in special}
        self.a = tiktoken.Encoding("a", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for text, token in ranks.items():
            a_bytes[token] = text
        self.pieces = b_bytes
        self.lengths = [list(map(len, table)) for table in (a_bytes, b_bytes)]
        self.names = [list(map(str, range(len(table)))) for table in (a_bytes, b_bytes)]
        self.sizes = [np.array(lengths, dtype=np.int64) for lengths in self.lengths]
        self.spaced = [np.array([t[:1] == b" " for t in table]) for table in (a_bytes, b_bytes)]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces with inner spaces are not supported")
        self.words = Recent(self._word, WORD_CACHE)
        self.windows = Recent(self._align, WINDOW_CACHE)
        self.aligned = 0

    def _align(self, key: bytes) -> tuple[str, bytes, int]:
        """The groups of a window as text, its linked ids as pairs of 32-bit integers, and a new number."""
        ids = array("I", key)
        (size_a, size_b), (name_a, name_b) = self.lengths, self.names
        rest_a, rest_b = iter([i for i in ids if i < SECOND]), iter([i - SECOND for i in ids if i >= SECOND])
        x, y = next(rest_a), next(rest_b)
        text, names, links = name_a[x], name_b[y], [y, x]
        ahead = size_a[x] - size_b[y]  # bytes by which the tokens of a lead
        while True:
            if ahead > 0:
                y = next(rest_b)
                ahead -= size_b[y]
                names += "," + name_b[y]
            elif ahead < 0:
                x = next(rest_a)
                ahead += size_a[x]
                text += "," + name_a[x]
            else:
                text += "|" + names
                x = next(rest_a, None)
                if x is None:
                    self.aligned += 1
                    return text, array("I", links).tobytes(), self.aligned
                y = next(rest_b)
                ahead = size_a[x] - size_b[y]
                text, names = text + ";" + name_a[x], name_b[y]
            links += (y, x)

    def _word(self, word: str, ids: list[int] | None = None) -> bytes:
        """The piece ids of a space and a word, or a mark where they stand for other bytes."""
        ids = self.b.encode(word) if ids is None else ids
        same = b"".join([self.pieces[i] for i in ids]) == b" " + word.encode()
        return array("I", ids).tobytes() if same else CHANGED

    def _learn(self, words: set[str]) -> None:
        """Encode all new words in one call, which is faster than one by one."""
        new = [w for w in words if w not in self.words and w not in self.words.old]
        self.words.update((word, self._word(word, ids)) for word, ids in zip(new, self.b.encode(new, num_threads=1)))

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both tokenizers for a space and each text; none unless both stand for its bytes.

        A byte-level vocabulary keeps all bytes, so only the pieces are compared with the text.
        No piece goes on after a space, so words between single spaces have the same pieces anywhere.
        """
        split = [[t] if "  " in t or t[:1] == " " or t[-1:] == " " else t.split(" ") for t in texts]
        self._learn(set().union(*split))
        known, found = self.words, []
        for text, words in zip(texts, split):
            ids = b"".join([known[word] for word in words]) if text else b""
            if not text or CHANGED in ids:
                found.append((NO_IDS, NO_IDS))
            else:
                found.append((np.frombuffer(array("I", self.a.encode_ordinary(" " + text)), dtype=np.uint32), np.frombuffer(ids, dtype=np.uint32)))
        self.words.trim()
        return found

    def cut(self, a: np.ndarray, b: np.ndarray) -> list[bytes]:
        """The windows of one text between shared ends that stand before a space in both.

        A window is given by the ids of the first tokenizer, then those of the second, marked.
        """
        if not len(a):
            return []
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        spaced = np.zeros(ends_a[-1] + 1, dtype=np.int8)
        spaced[ends_a[:-1][self.spaced[0][a[1:]]]] = 1
        spaced[ends_b[:-1][self.spaced[1][b[1:]]]] += 1
        spaced[-1] = 2
        cuts_a, cuts_b = (np.flatnonzero(spaced[ends] == 2) + 1 for ends in (ends_a, ends_b))
        counts_a, counts_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        both = np.empty(len(a) + len(b), dtype=np.uint32)
        both[np.arange(len(a)) + np.repeat(cuts_b - counts_b, counts_a)] = a
        both[np.arange(len(b)) + np.repeat(cuts_a, counts_b)] = b + np.uint32(SECOND)
        data, ends = both.tobytes(), (4 * (cuts_a + cuts_b)).tolist()
        return [data[i:j] for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of this worker for two tokenizer files."""
    return Aligner(vocabulary, model)


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers as compressed bytes, equal places of all numbers together."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


SLICE_SCHEMA = (
    "slice bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, windows binary, "
    "pairs array<bigint>, links array<bigint>, window_pairs binary, window_sizes binary"
)


def _align_slices(docs: DataFrame, vocabulary: str, model: bytes, with_groups: bool) -> DataFrame:
    """A row for each text with the numbers of its windows, counted within its slice.

    The first row of a slice also has the slice's linked id pairs with their number of
    links, and each window's pairs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = aligner(vocabulary, model)
        for number, batch in enumerate(small_batches(batches, "text", SLICE_BYTES)):
            known, texts, counts, n_groups, windows = worker.windows, [], [], [], []
            groups_of_texts = (batch.column("text").slice(first, TEXTS).to_pylist() for first in range(0, len(batch), TEXTS))
            for ids_a, ids_b in chain.from_iterable(map(worker.tokens, groups_of_texts)):
                counts.append((len(ids_a), len(ids_b)))
                found = [known[key] for key in worker.cut(ids_a, ids_b)]
                groups = ";".join([window[0] for window in found])
                n_groups.append(groups.count("|"))
                texts.append(groups if with_groups or not groups else hashlib.sha256(groups.encode()).hexdigest())
                windows.append(np.array([window[2] for window in found], dtype=np.int64))
            used = np.zeros(worker.aligned + 1, dtype=bool)
            used[np.concatenate(windows)] = True
            places = np.cumsum(used) - 1
            windows = [places[w] for w in windows]
            links = [window[1] for window in sorted([w for w in known.values() if used[w[2]]], key=itemgetter(2))]
            sizes = np.array([len(x) // 8 for x in links], dtype=np.int64)
            pairs, places = np.unique(np.frombuffer(b"".join(links), dtype="<i8"), return_inverse=True)
            uses = np.bincount(np.concatenate(windows), minlength=len(links))
            totals = np.bincount(places, np.repeat(uses, sizes), len(pairs)).astype(np.int64)
            n_a, n_b = np.array(counts, dtype=np.int64).T
            n_groups = np.array(n_groups, dtype=np.int64)
            rest = [None] * (len(batch) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(batch), TaskContext.get().partitionId() << 32 | number)),
                    batch.column("doc_id"),
                    *map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups)),
                    pa.array(texts, pa.string()),
                    pa.array(map(_pack, windows), pa.binary()),
                    pa.array([pairs, *rest], pa.list_(pa.int64())),
                    pa.array([totals, *rest], pa.list_(pa.int64())),
                    pa.array([_pack(places), *rest], pa.binary()),
                    pa.array([_pack(sizes), *rest], pa.binary()),
                ],
                [field.split()[0] for field in SLICE_SCHEMA.split(", ")],
            )
            worker.windows.trim()

    return documents(docs).mapInArrow(align, SLICE_SCHEMA)


def _slice_pairs(slices: DataFrame) -> DataFrame:
    """A row for each linked id pair of a slice, with its number of links there."""
    each = slices.where("pairs is not null").select("slice", F.explode(F.arrays_zip("pairs", "links")).alias("p"))
    return each.select("slice", F.col("p.pairs").alias("pair"), "p.links")


def linked_ids(slices: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair: ``a``, ``b``, ``links``, and whether no id has more with this ``b``."""
    totals = _slice_pairs(slices).groupBy("pair").agg(F.sum("links").alias("links"))
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    most = F.max("links").over(Window.partitionBy(b))
    return totals.select("pair", F.shiftright("pair", 32).alias("a"), b.alias("b"), "links", (F.col("links") == most).alias("best"))


def align_documents(docs: DataFrame, vocabulary: str, model: bytes, with_groups: bool = True) -> DataFrame:
    """The aligned tokens of every whole text under a byte-level vocabulary (a) and a piece model (b).

    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of links;
    ``n_best``, the links whose id pair is linked at least as often as any other with the same
    b id; ``count_sum``, the sum over links of how often their id pair is linked in the corpus;
    and ``groups``, the ids of each group as text (``a1,a2|b1;a3|b2``), or with
    ``with_groups=False`` only its SHA-256 as ``groups_sha256``.

    Null and empty texts have no tokens, nor have texts of which a tokenizer drops or changes
    bytes: their numbers are 0 and their groups ''.  Repeated rows count like any others; extra
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "token_alignment")
    slices = scratch.store(_align_slices(docs, vocabulary, model, with_groups), "slices")
    totals = linked_ids(slices).select("pair", F.col("links").alias("total"), "best")
    weights = _slice_pairs(slices).select(F.col("slice").alias("of_slice"), "pair").join(totals, "pair")
    groups = "groups" if with_groups else "groups_sha256"

    def add(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs.column("pair").to_numpy())
        found = []
        first = next((i for i, x in enumerate(texts.column("window_pairs")) if x.is_valid), 0)
        places, sizes = (_unpack(texts.column(c)[first].as_py()).astype(np.int64) for c in ("window_pairs", "window_sizes"))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        for name in ("total", "best"):
            values = pairs.column(name).to_numpy()[order].astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(values[places])]) if len(values) else np.zeros(1, dtype=np.int64)
            each = ends[starts[1:]] - ends[starts[:-1]]
            found.append(pa.array([int(each[_unpack(x.as_py())].sum()) for x in texts.column("windows")], pa.int64()))
        columns = [texts.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        return pa.table([*columns, found[1], found[0], texts.column("groups")], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups])

    texts = slices.drop("pairs", "links")
    schema = f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, {groups} string"
    return texts.groupBy("slice").cogroup(weights.groupBy("of_slice")).applyInArrow(add, schema)
