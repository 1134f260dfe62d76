"""Best-fit-decreasing packing of documents into fixed-length training sequences.

Best fit only looks at lengths, so the driver packs the histogram of piece
lengths (at most one entry per length up to the capacity) and gets, for every
length, which run of its pieces goes to which run of sequences.  The plan's size
depends on the capacity alone.  Tasks then number the pieces of each length and
look up their places.
"""

from __future__ import annotations

import zlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsight.llm.scratch import Scratch, documents
from coinsight.llm.tokens import encoded

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenBins:
    """Open sequences by remaining capacity; a segment tree finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.bins: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, used: bool) -> None:
        node = room + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on with ``room`` tokens left each."""
        if room and count:
            self.bins.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove a run of the tightest sequences that hold ``length``: room, first, count."""
        node = length + self.leaves
        while not self.used[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.bins[room].pop()
        if not self.bins[room]:
            self._mark(room, False)
        return room, first, count


def best_fit_plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Placements of all pieces, given the number of pieces of each length.

    Rows are (length, rank, per_bin, first_bin, offset): pieces of ``length`` from
    number ``rank`` on go ``per_bin`` to a sequence, starting at ``first_bin`` and
    ``offset``.  Equal pieces are placed together: the sequence that just took one
    is the tightest for the next one until it is too full.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            found = bins.take(length)
            if found is None:
                new = -(-left // (capacity // length))
                bins.add(capacity, opened, new)
                opened += new
                continue
            room, first, count = found
            fit = room // length
            full = min(count, left // fit)
            partly = 1 if full < count and left > full * fit else 0
            rest = left - full * fit if partly else 0
            plan.append((length, rank, fit, first, capacity - room))
            bins.add(room - fit * length, first, full)
            bins.add(room - rest * length, first + full, partly)
            bins.add(room, first + full + partly, count - full - partly)
            rank, left = rank + full * fit + rest, left - full * fit - rest
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document as pieces of at most ``capacity`` ids with their checksums.

    Only documents longer than the capacity are cut; all but their first piece are full.
    """

    def cut(batches):
        for part, texts in encoded(batches, vocabulary, end_id):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts):
                size = len(ids) // 4
                ends = range((size - 1) % capacity + 1, size + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents(docs).mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read several times and should be a stored table.  Pieces of one
    length are numbered in buckets, so that a length which most pieces share is
    spread over tasks; buckets grow with the square root of the table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(histogram, capacity)
    buckets = isqrt(sum(histogram.values())) + 1
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "start")
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_base")).select(*pieces.columns, "_rank")
    key = (plan[:, 0] << 44) + plan[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "_rank"))
            row = plan[np.searchsorted(key, (length << 44) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = [*batch.columns[:-1], pa.array(row[:, 3] + nth // row[:, 2]), pa.array(row[:, 4] + nth % row[:, 2] * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as best fit finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Null and
    empty texts are an end id alone; repeated rows are packed once each; an empty
    table gives an empty result; extra columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    return pack_pieces(scratch.store(token_pieces(docs, vocabulary, capacity, end_id), "pieces"), capacity)
