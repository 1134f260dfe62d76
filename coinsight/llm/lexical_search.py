"""Exact ranked search by terms, with hashed max-sketches as upper bounds.

A document's impact for a term grows with the term's count and falls with the
document's length.  Impacts of all terms of a document are folded into a sketch of
fixed width: each coordinate keeps the highest impact of the terms that hash to it.
Looking up the terms of a query there can only overrate a document, so documents are
rescored exactly in the order of these bounds until the next bound is below the k-th
best score.  Only query terms are looked up, for all queries of a block in one matrix
product.

Documents are read where they are; a task sends on at most k documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsight.llm.arrays import LOWER, prefix_hash, small_batches, span_hash, text_bytes, words
from coinsight.llm.scratch import documents

WIDTH = 2048  # coordinates of a sketch
ROWS = 2048  # documents whose sketches are held at a time
STEP = 32  # documents per query rescored at a time
QUERY_BLOCK = 1000  # queries that are sent to the tasks together

# ASCII letters and digits and all bytes of other characters make up terms.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every term; only A to Z are lower-cased."""
    data, offsets = text_bytes(column)
    starts, ends, texts = words(data, offsets, BREAKS)
    return texts, span_hash(prefix_hash(LOWER[data]), starts, ends)


class Queries:
    """A block of queries: their distinct terms, and which query has which."""

    def __init__(self, rows: pa.Table):
        texts, hashes = terms(rows.column("text").combine_chunks())
        ids = rows.column("item_id").to_pylist()
        self.items = sorted(set(ids), key=lambda i: (i is None, i or 0))
        number = {item: i for i, item in enumerate(self.items)}
        owner = np.array([number[i] for i in ids], dtype=np.int64)[texts]
        self.vocabulary, places = np.unique(hashes, return_inverse=True)
        pairs = np.unique(np.stack([owner, places]), axis=1) if len(hashes) else np.zeros((2, 0), dtype=np.int64)
        self.terms = pairs[1]
        self.starts = np.searchsorted(pairs[0], np.arange(len(self.items) + 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each term in the vocabulary, or -1."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1, dtype=np.int64)
        places = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[places] == hashes, places, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        for first in range(0, len(batch), ROWS):
            yield batch.slice(first, ROWS)


def corpus_statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and the number of documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.vocabulary)
        found = np.zeros(size + 2, dtype=np.int64)
        for batch in _blocks(batches):
            texts, hashes = terms(batch.column("text"))
            places = queries.find(hashes)
            held = np.unique(texts[places >= 0] * size + places[places >= 0])
            found[:size] += np.bincount(held % max(size, 1), minlength=size)
            found[size:] += len(np.unique(texts)), len(texts)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["place", "n"])

    totals = np.zeros(len(queries.vocabulary) + 2, dtype=np.int64)
    for row in docs.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.place] = row.n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Search:
    """Keeps the best ``k`` documents of each query while blocks of documents pass."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, length: int, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.documents, self.length = documents, length
        items = len(queries.items)
        self.best = np.zeros((items, k), dtype=np.int64)  # highest scores so far, highest first
        self.found = np.zeros((4, 0), dtype=np.int64)  # query, score, whether the id is null, id
        self.lookup = np.zeros((WIDTH, items))
        owner = np.repeat(np.arange(items), np.diff(queries.starts))
        np.add.at(self.lookup, ((queries.vocabulary[queries.terms] % np.uint64(WIDTH)).astype(np.int64), owner), weights[queries.terms])

    def impacts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and impact of each document's distinct terms."""
        texts, hashes = terms(column)
        keys = texts.astype(np.uint64) << np.uint64(52) | hashes >> np.uint64(12)
        _, first, count = np.unique(keys, return_index=True, return_counts=True)
        share = 10 + 90 * np.bincount(texts, minlength=len(column)) * self.documents // max(self.length, 1)
        return texts[first], hashes[first], 1_000_000_000 * count // (1000 * count + 8 * share[texts[first]])

    def add(self, ids: pa.Array, column: pa.Array) -> None:
        """Rank a block of documents."""
        texts, hashes, impacts = self.impacts(column)
        sketch = np.zeros((len(column), WIDTH))
        np.maximum.at(sketch, (texts, (hashes % np.uint64(WIDTH)).astype(np.int64)), impacts)
        bounds = (sketch @ self.lookup).T
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)
        places = self.queries.find(hashes)
        size = max(len(self.queries.vocabulary), 1)
        keys = texts[places >= 0] * size + places[places >= 0]
        by_key = np.argsort(keys)
        exact = keys[by_key], impacts[places >= 0][by_key]
        active, hits = np.arange(len(bounds)), [self.found]
        for first in range(0, len(column), STEP):
            limit = np.maximum(self.best[active, -1], 1)
            active = active[bounds[active, first] >= limit]
            if not len(active):
                break
            rows, columns = np.nonzero(bounds[active, first : first + STEP] >= np.maximum(self.best[active, -1], 1)[:, None])
            docs = order[active[rows], first + columns]
            scores = self._score(active[rows], docs, size, *exact)
            table = np.zeros((len(active), STEP), dtype=np.int64)
            table[rows, columns] = scores
            self.best[active] = -np.sort(-np.hstack([self.best[active], table]), axis=1)[:, : self.k]
            good = scores >= np.maximum(self.best[active[rows], -1], 1)
            missing = ids.is_null().to_numpy(zero_copy_only=False)[docs[good]]
            hits.append(np.stack([active[rows][good], scores[good], missing, ids.fill_null(0).to_numpy()[docs[good]]]))
        self.found = self._cut(np.hstack(hits))

    def _score(self, items: np.ndarray, docs: np.ndarray, size: int, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """The exact score of each pair of a query and a document."""
        counts = np.diff(self.queries.starts)[items]
        ends = np.cumsum(counts)
        pair = np.repeat(np.arange(len(items)), counts)
        place = self.queries.terms[np.arange(len(pair)) - (ends - counts)[pair] + self.queries.starts[items][pair]]
        wanted = docs[pair] * size + place
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        parts = np.where(keys[at] == wanted, self.weights[place] * impacts[at], 0) if len(keys) else np.zeros(len(pair), dtype=np.int64)
        sums = np.concatenate([[0], np.cumsum(parts)])
        return sums[ends] - sums[ends - counts]

    def _cut(self, found: np.ndarray) -> np.ndarray:
        """The best ``k`` of each query; ties go to the smaller id, null last."""
        item, score, missing, doc = found
        found = found[:, np.lexsort((doc, missing, -score, item))]
        first = np.searchsorted(found[0], found[0])
        return found[:, np.arange(found.shape[1]) - first < self.k]

    def results(self) -> pa.RecordBatch:
        item, score, missing, doc = self.found
        ids = pa.array([self.queries.items[i] for i in item], pa.int64())
        return pa.RecordBatch.from_arrays([ids, pa.array(doc, mask=missing.astype(bool)), pa.array(score)], ["item_id", "doc_id", "score"])


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    n, length, holders = corpus_statistics(docs, queries)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(queries, weights, n, length, k)
        for batch in _blocks(batches):
            state.add(batch.column("doc_id"), batch.column("text"))
        yield state.results()

    return docs.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``; ``queries`` has ``item_id`` and ``text``.  Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, ties to the smaller ``doc_id``, null last.
    Null and empty texts have no terms.  Repeated documents rank one by one; query rows with the
    same id are one query with the terms of all.  Extra columns are ignored.

    A score sums, over the query's distinct terms, the weight ``floor(1000 ln((2N+2)/(2df+1)))`` times
    the impact ``10^9 tf div (1000 tf + 8 m)`` with ``m = 10 + 90 n N div L``: N documents with a term
    have L terms in all, the document n, and df of them hold the term.
    """
    docs = documents(docs)
    asked = queries.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    blocks = asked.count() // QUERY_BLOCK + 1
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, Queries(asked.where(bucket == i).toArrow()), k) for i in range(blocks)]
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
