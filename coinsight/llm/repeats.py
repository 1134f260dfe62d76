"""Removes byte strings that already stand earlier in the corpus, by sorted suffixes.

Two equal strings of ``LENGTH`` bytes have the same anchor: the place of the smallest
hash among their ``GRAM``-byte grams.  So only suffixes that start at anchors are
sorted, and only those whose first gram occurs in another place.

* Tasks sort the suffixes of their texts and front-code them: the length of the
  prefix shared with the suffix before, then the rest.
* Each partition merges its sorted runs with a loser tree.  It keeps the known common
  prefix of every waiting suffix and compares only behind it.
* Suffixes that share their first gram come out together; there the strings around
  them are compared, and all but the earliest of equal strings are marked.

A gram in a crowd of places would give one task too many suffixes.  Its strings
are hashed instead, and a partly pre-aggregated count finds the earliest place of each.

Exact copies of a text are found by checksum and removed whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsight.llm.arrays import mix, prefix_hash, slices, span_hash, text_bytes
from coinsight.llm.scratch import Scratch, documents

LENGTH = 100
GRAM = 24
SUFFIXES_A_TASK = 100_000
CROWD = 5_000
PIECE = 1 << 20
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last string start, and gram hash of each run of strings with one anchor."""
    size = len(data) - LENGTH + 1
    if size <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    if size > 2 * PIECE:
        found = []
        for at in range(0, size, PIECE):
            piece = data[at : at + PIECE + LENGTH - 1]
            *places, gram = anchors(piece, np.clip(offsets - at, 0, len(piece)))
            found.append((*(x + at for x in places), gram))
        return tuple(np.concatenate(x) for x in zip(*found))
    place = np.arange(len(data) - GRAM + 1)
    grams = span_hash(prefix_hash(data), place, place + GRAM)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    count, width = LENGTH - GRAM + 1, 1
    while width * 2 <= count:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:size], low[count - width : count - width + size])
    whole = np.flatnonzero(np.arange(size) + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[:size])
    anchor = (low[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(whole) + 1, dtype=bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1] + 1)
    cut = np.flatnonzero(new)
    anchor = anchor[cut[:-1]]
    return anchor, whole[cut[:-1]], whole[cut[1:] - 1], grams[anchor]


def _grams(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in slices(offsets):
            anchor, _, _, gram = anchors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            owner = np.searchsorted(offsets, anchor + offsets[a], side="right") - 1
            both = mix(gram ^ mix(owner.astype(np.uint64)))
            _, at, count = np.unique(both, return_index=True, return_counts=True)
            rows = pa.array(owner[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram[at].view(np.int64)), batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(count)],
                ["gram", "doc_id", "text_hash", "places"],
            )


def _starts(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every string start of the runs, and the number of its run."""
    count = last - first + 1
    owner = np.repeat(np.arange(len(first)), count)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count), owner


def _crowded_strings(batches):
    """Hash and earliest place of the strings around crowded grams, once per slice of texts."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        for a, b in slices(offsets):
            part = data[offsets[a] : offsets[b]]
            _, first, last, gram = anchors(part, offsets[a : b + 1] - offsets[a])
            keep = np.isin(gram, batch.column("crowded").slice(a, b - a).flatten().to_numpy().view(np.uint64))
            start, run = _starts(first[keep], last[keep])
            string, gram = span_hash(prefix_hash(part), start, start + LENGTH), gram[keep][run]
            owner = np.searchsorted(offsets, start + offsets[a], side="right") - 1
            start = start + offsets[a] - offsets[owner]
            order = np.lexsort((start, ids[owner], string, gram))
            string, gram = string[order], gram[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (string[1:] != string[:-1]) | (gram[1:] != gram[:-1])
            at = order[new]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram[new].view(np.int64), string[new].view(np.int64), ids[owner[at]], start[at])], ["gram", "string", "doc_id", "start"])


def _front_coded(parts: int):
    """Sorted, front-coded runs of the suffixes at repeated anchors, one row for each target partition."""

    def code(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            wanted = batch.column("grams")
            for a, b in slices(offsets, 2 << 20):
                known = np.unique(wanted.slice(a, b - a).flatten().to_numpy().view(np.uint64))
                found = []
                for c, d in slices(offsets[a : b + 1]):
                    c, d = a + c, a + d
                    anchor, first, last, gram = anchors(data[offsets[c] : offsets[d]], offsets[c : d + 1] - offsets[c])
                    keep = np.isin(gram, known)
                    found.append((*(x[keep] + offsets[c] for x in (anchor, first, last)), gram[keep]))
                anchor, first, last, gram = (np.concatenate(x) for x in zip(*found))
                if not len(anchor):
                    continue
                owner = np.searchsorted(offsets, anchor, side="right") - 1
                size = np.minimum(LENGTH, offsets[owner + 1] - anchor)
                spots = anchor.astype(np.int32)[:, None] + np.arange(LENGTH, dtype=np.int32)
                text = data[np.minimum(spots, len(data) - 1, out=spots)]
                del spots
                text[np.arange(LENGTH) >= size[:, None]] = 0
                part = (gram % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((np.argsort(np.argsort(text.view(f"S{LENGTH}").ravel(), kind="stable")), part))
                meta = np.stack([ids[owner], anchor - offsets[owner], anchor - first, last - first, size], axis=1)[order]
                text, part, size = text[order], part[order], size[order]
                shared = np.zeros(len(text), dtype=np.int64)
                differs = text[1:] != text[:-1]
                shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
                cut = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
                shared[cut] = 0
                shared = np.minimum(shared, size)
                tails = (np.arange(LENGTH) >= shared[:, None]) & (np.arange(LENGTH) < size[:, None])
                rows = []
                for x, y in zip(cut, [*cut[1:], len(text)]):
                    before = b"".join([data[p : p + n].tobytes() for p, n in zip(first[order[x:y]], meta[x:y, 2])])
                    rows.append((int(part[x]), shared[x:y].astype(np.uint8).tobytes(), text[x:y][tails[x:y]].tobytes(), before, meta[x:y].astype("<i8").tobytes()))
                names = ["part", "shared", "tails", "before", "meta"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "part" else pa.binary()) for n, c in zip(names, zip(*rows))], names)

    return code


class SuffixRun:
    """Reads one front-coded run in order."""

    def __init__(self, shared: bytes, tails: bytes, sizes: list[int]):
        self.shared, self.tails, self.sizes = shared, tails, sizes
        self.next, self.at, self.text = 0, 0, b""

    def advance(self) -> tuple[bytes | None, int]:
        """The next suffix and what it shares with the one before; None at the end."""
        if self.next == len(self.shared):
            return None, 0
        shared = self.shared[self.next]
        end = self.at + self.sizes[self.next] - shared
        self.text = self.text[:shared] + self.tails[self.at : end]
        self.at, self.next = end, self.next + 1
        return self.text, shared


def merge_runs(runs: list[SuffixRun]) -> tuple[list[int], list[int]]:
    """Merge sorted runs with a loser tree that knows common prefixes.

    Returns the run of every suffix in sorted order, and what it shares with the one before.
    A waiting suffix keeps its common prefix with the last winner.  The longer prefix wins
    unseen; only equal prefixes are compared, from their end on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads = [run.advance()[0] for run in runs] + [None] * (leaves - len(runs))
    shared = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        known = shared[a]
        if known != shared[b]:
            return (a, b) if known > shared[b] else (b, a)
        if x[known:] == y[known:]:
            shared[b] = len(y)
            return a, b
        end = min(len(x), len(y))
        while known < end and x[known] == y[known]:
            known += 1
        if known == len(x) or known < end and x[known] < y[known]:
            shared[b] = known
            return a, b
        shared[a] = known
        return b, a

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best, order, prefixes = winners[1], [], []
    while heads[best] is not None:
        order.append(best)
        prefixes.append(shared[best])
        heads[best], shared[best] = runs[best].advance()
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, prefixes


def _repeated(context: np.ndarray, begin: np.ndarray, meta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the spans whose strings stand earlier among these suffixes."""
    order = np.lexsort((meta[:, 1], meta[:, 0]))
    meta, begin = meta[order], begin[order]
    start, owner = _starts(begin, begin + meta[:, 3])
    step = start - begin[owner]
    strings = span_hash(prefix_hash(context), start, start + LENGTH)
    place = meta[owner, 1] - meta[owner, 2] + step
    sort = np.argsort(strings, kind="stable")
    same = np.concatenate([[False], strings[sort][1:] == strings[sort][:-1]])
    first = sort[np.maximum.accumulate(np.where(same, 0, np.arange(len(sort))))]
    later = np.zeros(len(sort), dtype=bool)
    later[sort] = (meta[owner[sort], 0] != meta[owner[first], 0]) | (place[sort] != place[first])
    hits = np.flatnonzero(later)
    new = np.ones(len(hits) + 1, dtype=bool)
    new[1:-1] = (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)
    cut = np.flatnonzero(new)
    return meta[owner[hits[cut[:-1]]], 0], place[hits[cut[:-1]]], place[hits[cut[1:] - 1]] + LENGTH


def _merge(table: pa.Table) -> pa.Table:
    """Merge the runs of one partition and return its repeated spans."""
    metas = [np.frombuffer(m, dtype="<i8").reshape(-1, 5) for m in table.column("meta").to_pylist()]
    befores = table.column("before").to_pylist()
    tables = zip(table.column("shared").to_pylist(), table.column("tails").to_pylist(), metas)
    runs = [SuffixRun(s, t, m[:, 4].tolist()) for s, t, m in tables]
    order, prefixes = merge_runs(runs)
    run = np.array(order, dtype=np.int64)
    # The n-th suffix taken from a run is the run's n-th row.
    by_run = np.argsort(run, kind="stable")
    firsts = np.concatenate([[0], np.cumsum([len(m) for m in metas])])
    row = np.empty(len(run), dtype=np.int64)
    row[by_run] = np.arange(len(run))
    meta = np.concatenate(metas)
    texts = [_suffixes(s, t, m[:, 4]) for s, t, m in zip(table.column("shared").to_pylist(), table.column("tails").to_pylist(), metas)]
    text = np.concatenate(texts)
    left = np.frombuffer(b"".join(befores), dtype=np.uint8)
    left_at = np.concatenate([[0], np.cumsum(meta[:, 2])])
    groups = np.flatnonzero(np.array([*prefixes, 0]) < GRAM)
    found, begin = [], 0
    while begin < len(row):
        end = int(groups[min(np.searchsorted(groups, begin + CROWD), len(groups) - 1)])
        rows = row[begin:end]
        part = meta[rows]
        size = part[:, 2] + part[:, 4]
        at = np.cumsum(size) - size
        context = np.zeros(int(size.sum()), dtype=np.uint8)
        within = np.arange(len(context)) - np.repeat(at, size)
        owner = np.repeat(np.arange(len(rows)), size)
        is_left = within < part[owner, 2]
        context[is_left] = left[left_at[rows[owner[is_left]]] + within[is_left]]
        context[~is_left] = text[rows[owner[~is_left]], within[~is_left] - part[owner[~is_left], 2]]
        found.append(_repeated(context, at, part))
        begin = end
    doc, start, end = (np.concatenate(x) for x in zip(*found))
    return pa.table({"doc_id": doc, "start": start, "end": end})


def _suffixes(shared: bytes, tails: bytes, sizes: np.ndarray) -> np.ndarray:
    """All suffixes of a front-coded run as rows of bytes."""
    known = np.frombuffer(shared, dtype=np.uint8).astype(np.int64)
    columns = np.arange(LENGTH)
    new = (columns >= known[:, None]) & (columns < sizes[:, None])
    text = np.zeros(new.shape, dtype=np.uint8)
    text[new] = np.frombuffer(tails, dtype=np.uint8)
    source = np.maximum.accumulate(np.where(columns >= known[:, None], np.arange(len(known))[:, None], 0), axis=0)
    return np.where(columns < sizes[:, None], text[source, columns], 0).astype(np.uint8)


def _cut(with_text: bool):
    """Take the marked spans out of every text, and the strings around crowded grams but for their earliest places."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_text]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets, 4 << 20):
                part, rows = batch.slice(a, b - a), []
                crowded, earliest = part.column("crowded"), part.column("earliest")
                for i, (doc_id, copied, spans) in enumerate(zip(*(part.column(c).to_pylist() for c in ("doc_id", "copied", "spans"))), a):
                    text = data[offsets[i] : offsets[i + 1]]
                    marks = np.zeros(len(text) + 1, dtype=np.int32)
                    if copied and len(text) >= LENGTH:
                        marks[[0, -1]] = 1, -1
                    elif spans or crowded[i - a].is_valid:
                        edges = np.array([(s["start"], s["end"]) for s in spans or ()], dtype=np.int64).reshape(-1, 2)
                        np.add.at(marks, edges[:, 0], 1)
                        np.add.at(marks, edges[:, 1], -1)
                        if crowded[i - a].is_valid and len(crowded[i - a]):
                            _, first, last, gram = anchors(text, np.array([0, len(text)]))
                            keep = np.isin(gram, crowded[i - a].values.to_numpy().view(np.uint64))
                            later = np.zeros(len(text) + 1, dtype=bool)
                            later[_starts(first[keep], last[keep])[0]] = True
                            if earliest[i - a].is_valid:
                                later[earliest[i - a].values.to_numpy()] = False
                            start = np.flatnonzero(later)
                            marks[start] += 1
                            marks[start + LENGTH] -= 1
                    gone = np.cumsum(marks)[:-1] > 0
                    kept = text[~gone].tobytes()
                    n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                    rows.append((doc_id, len(text), len(text) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept)[: len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return cut


def remove_repeats(docs: DataFrame, with_text: bool = True, crowd: int = CROWD) -> DataFrame:
    """Every text without the bytes of 100-byte strings that start earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and, if asked for, ``kept`` (the
    remaining bytes; a cut may fall inside a character).  Null texts are empty.  ``doc_id``
    names a text: repeated rows get the same result.  Rows without a ``doc_id`` stay whole
    and are not compared.  Grams in more than ``crowd`` places are handled by hashes.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "repeats")
    texts = documents(docs)
    hashed = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)).withColumn("text_hash", F.xxhash64("text"))
    sums = hashed.select("doc_id", F.md5("text").alias("sum"))
    first = sums.groupBy("sum").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    copies = scratch.store(sums.join(first, "sum").where("doc_id > first_id").select("doc_id").distinct(), "copies")

    grams = hashed.mapInArrow(_grams, "gram bigint, doc_id bigint, text_hash bigint, places bigint")
    often = grams.groupBy("gram").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b"), F.max("places").alias("most"), F.sum("places").alias("places"))
    often = often.where("a <> b or most > 1").select("gram", (F.col("places") > crowd).alias("crowd"))
    repeated = grams.select("gram", "doc_id").join(often, "gram").groupBy("doc_id")
    repeated = repeated.agg(F.collect_set(F.expr("if(crowd, null, gram)")).alias("grams"), F.collect_set(F.expr("if(crowd, gram, null)")).alias("crowded"))
    repeated = scratch.store(repeated.join(copies, "doc_id", "left_anti"), "grams")

    suffixes = repeated.agg(F.sum(F.size("grams"))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) + suffixes // SUFFIXES_A_TASK
    runs = texts.join(repeated.where(F.size("grams") > 0), "doc_id").select("doc_id", "text", "grams")
    runs = runs.mapInArrow(_front_coded(parts), "part bigint, shared binary, tails binary, before binary, meta binary")
    spans = runs.groupBy("part").applyInArrow(_merge, "doc_id bigint, start bigint, end bigint")
    spans = spans.select("doc_id", F.struct("start", "end").alias("span"))

    crowded = repeated.where(F.size("crowded") > 0).select("doc_id", "crowded")
    strings = texts.join(crowded, "doc_id").mapInArrow(_crowded_strings, "gram bigint, string bigint, doc_id bigint, start bigint")
    earliest = strings.groupBy("gram", "string").agg(F.min(F.struct("doc_id", "start")).alias("place")).select("place.doc_id", F.col("place.start").alias("place"))

    marks = spans.unionByName(earliest, True).unionByName(crowded, True).unionByName(copies.withColumn("copied", F.lit(True)), True)
    marks = marks.groupBy("doc_id").agg(
        F.collect_list("span").alias("spans"), F.collect_list("place").alias("earliest"), F.first("crowded", True).alias("crowded"), F.max("copied").alias("copied")
    )
    marks = scratch.store(marks, "marks")
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", *marks.columns[1:]).mapInArrow(_cut(with_text), RESULT_SCHEMA + ", kept binary" * with_text)
