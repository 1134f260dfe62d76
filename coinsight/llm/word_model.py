"""Log-probabilities of texts under a hierarchical Pitman-Yor word model.

Every previous word is a restaurant whose dishes are the words behind it; all of them
share one parent restaurant, which falls back to a uniform word.  Customers are the
training tokens.  Tables are sampled by Gibbs sweeps: each sweep draws how many
tables serve a dish given everything else.  Predictions are linear in the tables, so
their average over sweeps comes from the average table counts.

Pairs of words are counted in each task and dealt by their first word, whose restaurant
is seated there.  They then move to their second word.  With P(w) a word's probability
in the parent, a pair's probability is (own / spare + P(w)) * spare / customers, where the
last factor belongs to the first word alone.  As that word is a token of the same text too, a
token travels once: it adds the first factor for its pair and the second one for itself.

Common words and pairs, of which only a bounded number can exist, are scored where the texts are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinsight.llm.arrays import LOWER, mix, prefix_hash, slices, span_hash, text_bytes, words
from coinsight.llm.scratch import Scratch, documents

SWEEPS, BURN_IN = 6, 2
STRENGTH = 1.0
EXACT = 64  # up to so many customers the number of tables is drawn exactly
COMMON = 50_000  # words with at least this share (1 / COMMON) of all tokens are known to every task
COMMON_PAIRS = 500_000  # the same for pairs of words
FREQUENT = 2000  # previous words with this share may have too many followers for one partition,
SPREAD = 100_000  # if they occur so often; their pairs are spread over all partitions
CONTEXTS = FREQUENT + 1  # restaurants of such words; 0 stands for all other words
PART_BYTES = 2_500_000  # text for one partition at least: all of them send rows to each other
CHUNK = 1 << 18  # tokens that are sorted at once while pairs are counted, about
HASH = 7  # bytes of a word's hash
WORD, PAIR = 6, 5  # bytes that tell words and pairs apart within a partition, which the higher bits choose
_END = np.uint64(0x656E64)


def pack(values: np.ndarray, size: int | None = None) -> bytes:
    """The lowest ``size`` bytes of every value (all by default): first bytes first, so that equal ones compress."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize)[:, :size].T.tobytes()


def unpack(data: bytes, kind: type, size: int | None = None) -> np.ndarray:
    """The values of ``pack``; bytes that were left out are zero."""
    full = np.dtype(kind).itemsize
    values = np.zeros((len(data) // (size or full), full), dtype=np.uint8)
    values[:, :size] = np.frombuffer(data, dtype=np.uint8).reshape(size or full, -1).T
    return values.view(kind).ravel()


def find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in the sorted ``known`` ones, and which of them are there."""
    if not len(known):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def token_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word of every token and its text number; each text closes with an end token."""
    data = LOWER[data]
    begin, end, owner = words(data, offsets)
    n = len(offsets) - 1
    hashes = np.full(len(begin) + n, _END, dtype=np.uint64)
    if len(begin):
        hashes[np.arange(len(begin)) + owner] = span_hash(prefix_hash(data), begin, end) >> np.uint64(64 - 8 * HASH)
    return hashes, np.repeat(np.arange(n), np.bincount(owner, minlength=n) + 1)


def words_before(tokens: np.ndarray) -> np.ndarray:
    """The previous word of every token of whole texts; a text starts behind an end token."""
    return np.roll(tokens, 1)


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A key for each token together with the word before it."""
    return mix(mix(before) + tokens)


def _part(words: np.ndarray, pairs: np.ndarray, by_pair: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each word, or of its pair."""
    return (np.where(by_pair, pairs >> np.uint64(8 * PAIR), words >> np.uint64(8 * (HASH - 2))) % np.uint64(parts)).astype(np.int64)


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    return values & np.uint64((1 << 8 * size) - 1)


def _tokens(column: pa.Array, size: int):
    """Ranges of whole texts with about ``size`` bytes, with the words and text numbers of their tokens."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets, size):
        tokens, texts = [], []
        for c, d in slices(offsets[a : b + 1]):
            found = token_keys(data[offsets[a + c] : offsets[a + d]], offsets[a + c : a + d + 1] - offsets[a + c])
            tokens.append(found[0])
            texts.append((found[1] + c).astype(np.uint32))
        tokens, texts = [np.concatenate(tokens)], [np.concatenate(texts)]
        yield a, b, tokens.pop(), texts.pop()  # kept by the caller only


def _deal(part: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """Each part that occurs in the sorted ``part``, with its first and last place."""
    cut = np.searchsorted(part, np.arange(parts + 1))
    return [(p, x, y) for p, (x, y) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())) if y > x]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(schema.types)], schema=schema)


def _schema(**kinds: str) -> tuple[str, pa.Schema]:
    """Columns for Spark and for Arrow."""
    arrow = {"bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
    return ", ".join(f"{n} {k}" for n, k in kinds.items()), pa.schema([(n, arrow[k]) for n, k in kinds.items()])


def _often(share: int):
    """Words with at least ``1 / share`` of the tokens of a slice; a null word has the number of all tokens."""

    def often(batches):
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch.column("text"), 8 << 20):
                keys, counts = np.unique(tokens, return_counts=True)
                many = counts * share >= len(tokens)
                yield pa.RecordBatch.from_arrays([pa.array([None, *keys[many].tolist()], pa.int64()), pa.array([len(tokens), *counts[many].tolist()], pa.int64())], ["word", "n"])

    return often


COUNT_SCHEMA, _COUNTS = _schema(part="bigint", before="binary", followers="binary", words="binary", counts="binary")


def _followers(before: np.ndarray, tokens: np.ndarray, part: np.ndarray, parts: int) -> list[tuple]:
    """For each partition its previous words, with the words behind them and how often each follows."""
    _, at, counts = np.unique(pair_keys(before, tokens), return_index=True, return_counts=True)
    order = np.lexsort((before[at], part[at]))
    at, counts = at[order], counts[order].astype(np.uint32)
    part, before, tokens, rows = part[at], before[at], tokens[at], []
    for p, x, y in _deal(part, parts):
        firsts = np.flatnonzero(np.append(True, before[x + 1 : y] != before[x : y - 1]))
        followers = np.diff(np.append(firsts, y - x)).astype(np.uint32)
        rows.append((p, pack(before[x:y][firsts], HASH), pack(followers), pack(tokens[x:y], HASH), pack(counts[x:y])))
    return rows


def _count(parts: int, spread: np.ndarray):
    """Count the pairs of words and deal them by their first word, those of ``spread`` words by the pair."""

    def home(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return _part(before, pair_keys(before, tokens), find(before, spread)[1], parts).astype(np.int32)

    def count(batches):
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch.column("text"), 16 << 20):
                before = words_before(tokens)
                part = np.concatenate([home(before[i : i + CHUNK], tokens[i : i + CHUNK]) for i in range(0, len(tokens), CHUNK)])
                # The pairs of a few partitions at a time, as sorting takes many times the memory of the tokens.
                step = -(-parts * CHUNK // len(tokens))
                for first in range(0, parts, step):
                    mine = np.flatnonzero((part >= first) & (part < first + step))
                    if len(mine):
                        yield _batch(_followers(before[mine], tokens[mine], part[mine], parts), _COUNTS)

    return count


@lru_cache(maxsize=8)
def _seatings(discount: float) -> np.ndarray:
    """Log weights of seating n customers at t tables (generalised Stirling numbers)."""
    table = np.full((EXACT + 1, EXACT + 1), -np.inf)
    table[1, 1] = 0.0
    for n in range(1, EXACT):
        t = np.arange(1, n + 1)
        table[n + 1, 1 : n + 1] = table[n, 1 : n + 1] + np.log(n - discount * t)
        table[n + 1, 1 : n + 2] = np.logaddexp(table[n + 1, 1 : n + 2], table[n, :n + 1])
    return table


def draw_tables(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables for each dish, given its customers and the weight of a new table."""
    tables = np.minimum(customers, 1).astype(np.float64)
    weights = _seatings(discount)
    for n in np.unique(customers[(customers > 1) & (customers <= EXACT)]):
        for rows in np.array_split(np.flatnonzero(customers == n), 1 + n * np.count_nonzero(customers == n) // 500_000):
            t = np.arange(1, n + 1)
            logs = weights[n, 1 : n + 1] + np.log(new_table[rows])[:, None] * t
            total = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
            tables[rows] = 1 + np.argmax(total >= rng.random(len(rows))[:, None] * total[:, -1:], axis=1)
    # Larger parties are seated in the order of arrival, a few hundredths at a time.
    rows = np.flatnonzero(customers > EXACT)
    seated = np.ones(len(rows))
    while len(rows):
        more = np.minimum(np.ceil(seated / 32), customers[rows] - seated)
        chance = (new_table[rows] + 0.0) / (new_table[rows] + seated - discount * tables[rows])
        tables[rows] += rng.binomial(more.astype(np.int64), np.clip(chance, 0, 1))
        seated += more
        rows, seated = rows[seated < customers[rows]], seated[seated < customers[rows]]
    return tables


def _discount(customers: np.ndarray) -> float:
    once, twice = np.count_nonzero(customers == 1), np.count_nonzero(customers == 2)
    return round(min(0.95, max(0.05, once / max(1, once + 2 * twice))), 2)


SEAT_SCHEMA, _SEATS = _schema(part="bigint", words="binary", customers="binary", discounts="binary", guests="binary", pairs="binary", own="binary", contexts="binary", common="binary")


def _seat(parts: int, common: np.ndarray, spread: np.ndarray, least: float):
    """Merge the counts of one partition's previous words, sample their tables and deal the pairs by their second word.

    Pairs with a ``common`` second word are dealt by the pair.  The other guests of a word in the parent are
    estimated from this partition, which has a random share of all pairs, and so are the tables of ``spread`` words.
    """

    def seat(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        before = np.concatenate([np.repeat(unpack(r["before"], np.uint64, HASH), unpack(r["followers"], np.uint32)) for r in rows])
        tokens = np.concatenate([unpack(r["words"], np.uint64, HASH) for r in rows])
        counts = np.concatenate([unpack(r["counts"], np.uint32) for r in rows])
        part = rows[0]["part"]
        del rows
        pairs, at, row = np.unique(pair_keys(before, tokens), return_index=True, return_inverse=True)
        counts = np.bincount(row, weights=counts).astype(np.int64)
        firsts, context = np.unique(before[at], return_inverse=True)
        seconds, dish = np.unique(tokens[at], return_inverse=True)
        del before, tokens, row, at
        place, wide = find(firsts, spread)
        rng = np.random.default_rng([part, len(pairs)])
        low, share = _discount(counts), np.where(wide, parts, 1)
        again = np.flatnonzero(counts > 1)
        tables, mean = np.ones(len(pairs)), np.ones(len(pairs))
        mean[again] = 0
        for sweep in range(SWEEPS):
            guests = np.bincount(dish, weights=tables)
            chance = (tables[again] + parts * (guests[dish[again]] - tables[again])) / (parts * guests.sum())
            opened = STRENGTH + low * share * np.bincount(context, weights=tables)
            tables[again] = draw_tables(counts[again], opened[context[again]] * chance, low, rng)
            if sweep >= BURN_IN:
                mean[again] += tables[again] / (SWEEPS - BURN_IN)
        discounts = low * np.bincount(context, weights=mean)
        own = (counts - low * mean) / np.where(wide, 1, STRENGTH + discounts)[context]
        number = np.where(wide, place + 1, 0).astype(np.uint16)[context]

        keys, none = np.concatenate([firsts, seconds]), np.zeros(len(seconds))
        home = _part(keys, keys, np.zeros(len(keys), dtype=bool), parts)
        order = np.argsort(home, kind="stable")
        columns = [np.append(np.bincount(context, weights=counts), none), np.append(discounts, none).astype(np.float32), np.append(np.zeros(len(firsts)), np.bincount(dish, weights=mean)).astype(np.float32)]
        keys, columns = keys[order], [c[order] for c in columns]
        found = [(p, pack(keys[x:y], HASH), *(pack(c[x:y]) for c in columns), b"", b"", b"", b"") for p, x, y in _deal(home[order], parts)]
        home = _part(seconds[dish], pairs, find(seconds, common)[1][dish], parts)
        own, often = own.astype(np.float32), (counts >= least).astype(np.uint8)
        order = np.lexsort((own, number, home))
        columns = [c[order] for c in (own, number, often)]
        pairs = pairs[order]
        found += [(p, b"", b"", b"", b"", pack(pairs[x:y], PAIR), *(pack(c[x:y]) for c in columns)) for p, x, y in _deal(home[order], parts)]
        return pa.Table.from_batches([_batch(found, _SEATS)])

    return seat


STATE_SCHEMA, _STATE = _schema(part="bigint", words="binary", customers="binary", discounts="binary", guests="binary", pairs="binary", own="binary", contexts="binary", common="binary", totals="array<double>")
_KINDS = {"words": np.uint64, "pairs": np.uint64, "customers": np.float64, "discounts": np.float32, "guests": np.float32, "own": np.float32, "contexts": np.uint16, "common": np.uint8}
_SIZES = {"words": HASH, "pairs": PAIR}


def _arrays(row: dict) -> dict[str, np.ndarray]:
    return {name: unpack(row[name], kind, _SIZES.get(name)) for name, kind in _KINDS.items()}


def _join(found: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([np.zeros(0, dtype=kind), *(f[name] for f in found)]) for name, kind in _KINDS.items()}


def _merge(parts: int):
    """Add up what all restaurants say about one partition's words, and sample their tables in the parent."""

    def merge(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        rows = _join([_arrays(row) for row in table.to_pylist()])
        keys, row = np.unique(rows["words"], return_inverse=True)
        customers, discounts, guests = (np.bincount(row, weights=rows[n], minlength=len(keys)) for n in ("customers", "discounts", "guests"))
        seated, rng = np.rint(guests).astype(np.int64), np.random.default_rng([part, len(keys)])
        high, size = _discount(seated), len(keys) * parts + 1
        tables, mean = np.ones(len(keys)), np.zeros(len(keys))
        for sweep in range(SWEEPS):
            spare = STRENGTH + high * tables.sum() * parts
            tables = draw_tables(seated, np.full(len(keys), spare / size), high, rng)
            if sweep >= BURN_IN:
                mean += np.minimum(tables, guests) / (SWEEPS - BURN_IN)
        order = np.lexsort((rows["own"], rows["contexts"]))
        state = (
            part, pack(keys, HASH), pack(customers), pack(discounts.astype(np.float32)), pack((guests - high * mean).astype(np.float32)),
            pack(rows["pairs"][order], PAIR), *(pack(rows[n][order]) for n in ("own", "contexts", "common")),
            [customers.sum(), len(keys), guests.sum(), high * mean.sum()],
        )
        return pa.Table.from_batches([_batch([state], _STATE)])

    return merge


class Restaurants:
    """Totals over all words: enough to turn a word's own counts into probabilities."""

    def __init__(self, contexts: np.ndarray, totals: np.ndarray):
        self.customers, self.discounts = contexts
        self.tokens, self.vocabulary, self.guests, self.spare = totals

    def parent(self, guests: np.ndarray | float) -> np.ndarray:
        """Probability of words in the shared parent, 0 ``guests`` for unknown words."""
        return (guests + (STRENGTH + self.spare) / (self.vocabulary + 1)) / (STRENGTH + self.guests)

    def log10(self, context: np.ndarray, own: np.ndarray, guests: np.ndarray) -> np.ndarray:
        """Predictive log-probability, given the discounted count of the pair and the word's parent guests."""
        spare = (STRENGTH + self.discounts[context]) * self.parent(guests)
        return np.log10((own + spare) / (STRENGTH + self.customers[context]))

    def base_log10(self, counts: np.ndarray) -> np.ndarray:
        """Add-one unigram log-probability."""
        return np.log10((counts + 1) / (self.tokens + self.vocabulary + 1))


def fallback_log10(customers: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Log-probability that a previous word leaves the choice to the parent."""
    return np.log10((STRENGTH + discounts) / (STRENGTH + customers))


class WordTable:
    """Words and pairs for looking up tokens."""

    def __init__(self, found: dict[str, np.ndarray]):
        order = np.argsort(found["pairs"])
        self.pairs, self.own, self.contexts = (found[n][order] for n in ("pairs", "own", "contexts"))
        order = np.argsort(found["words"])
        self.words, self.counts, self.discounts, self.guests = (found[n][order] for n in ("words", "customers", "discounts", "guests"))
        self.fallback = fallback_log10(self.counts, self.discounts)

    def score_words(self, at: np.ndarray, known: np.ndarray, model: Restaurants) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Base score, score as a previous word and parent guests of tokens found at these places."""
        if not len(self.words):
            return model.base_log10(np.zeros(len(at))), np.zeros(len(at)), np.zeros(len(at))
        return model.base_log10(np.where(known, self.counts[at], 0)), np.where(known, self.fallback[at], 0), np.where(known, self.guests[at], 0)

    def score_pairs(self, pairs: np.ndarray, guests: np.ndarray, model: Restaurants) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs stand here, and the score of each beyond that of its first word."""
        at, known = find(pairs, self.pairs)
        context, own = (np.where(known, c[at], 0) if len(c) else np.zeros(len(at), np.int64) for c in (self.contexts, self.own))
        return known, model.log10(context, own, guests) - fallback_log10(model.customers, model.discounts)[context]


def _pick(common: np.ndarray):
    """The entries of common words and pairs in full size, pairs with their partition."""

    def pick(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = _arrays(row)
                here, often = find(found["words"], common)[1], found["common"] > 0
                for name in found:
                    found[name] = found[name][here if name in ("words", "customers", "discounts", "guests") else often]
                found["pairs"] = found["pairs"] | np.uint64(row["part"] << 8 * PAIR)
                yield _batch([(row["part"], *(pack(found[n]) for n in _SEATS.names[1:]))], _SEATS)

    return pick


SENT_SCHEMA, _SENT = _schema(slice="bigint", part="bigint", words="binary", ranks="binary", pairs="binary", texts="binary", ids="array<bigint>", known="binary", base="binary", score="binary")
SUMS_SCHEMA, _SUMS = _schema(slice="bigint", texts="binary", ids="array<bigint>", known="binary", base="binary", score="binary")


def _steps(texts: np.ndarray) -> bytes:
    """Text numbers as differences, which are mostly small."""
    return pack(np.diff(texts, prepend=np.uint32(0)))


def _numbers(steps: bytes) -> np.ndarray:
    return np.cumsum(unpack(steps, np.uint32), dtype=np.uint32)


def _split(parts: int, common: WordTable, model: Restaurants):
    """Score common words and pairs in place and send all other tokens to their partitions.

    A slice of texts gives one row with its ids and sums, and one row of tokens for each partition.
    """

    def split(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b, tokens, texts in _tokens(batch.column("text"), 4 << 20):
                number += 1
                pairs, n = pair_keys(words_before(tokens), tokens), b - a
                at, here = find(tokens, common.words)
                base, score, guests = common.score_words(at[here], here[here], model)
                part = _part(tokens, pairs, here, parts)
                done, more = common.score_pairs(_lowest(pairs[here], PAIR) | part[here].astype(np.uint64) << np.uint64(8 * PAIR), guests, model)
                sums = [np.bincount(texts[here], weights=w, minlength=n) for w in (base, score + np.where(done, more, 0))]
                known = np.bincount(texts[here], minlength=n).astype(np.uint32)
                ids = batch.column("doc_id").slice(a, n).to_pylist()
                counts = np.bincount(texts, minlength=n).astype(np.uint32)
                rows = [(number, number % parts, None, None, None, pack(counts), ids, pack(known), *(pack(s) for s in sums))]
                left = np.ones(len(tokens), dtype=bool)
                left[np.flatnonzero(here)[done]] = False
                tokens, pairs, texts, at, here, part = tokens[left], pairs[left], texts[left], at[left].astype(np.uint16), here[left], part[left]
                order = np.argsort(2 * part + here, kind="stable")
                tokens, pairs, texts, at, here = tokens[order], pairs[order], texts[order], at[order], here[order]
                for p, x, y in _deal(part[order], parts):
                    z = y - int(np.count_nonzero(here[x:y]))
                    rows.append((number, p, pack(tokens[x:z], WORD), pack(at[z:y]), pack(pairs[x:y], PAIR), _steps(texts[x:y]), None, None, None, None))
                yield _batch(rows, _SENT)

    return split


def _look_up(common_guests: np.ndarray, model: Restaurants):
    """Score the tokens of one partition; every row of tokens gives a row of texts and sums."""

    def look_up(tokens: pa.Table, state: pa.Table) -> pa.Table:
        stored = _join([_arrays(row) for row in state.to_pylist()])
        table, found = WordTable(stored | {"words": _lowest(stored["words"], WORD)}), []
        for batch in tokens.to_batches(max_chunksize=64):
            for row in batch.to_pylist():
                if row["ids"] is not None:
                    found.append(tuple(row[n] for n in _SUMS.names))
                    continue
                at, known = find(unpack(row["words"], np.uint64, WORD), table.words)
                base, score, guests = table.score_words(at, known, model)
                guests = np.append(guests, common_guests[unpack(row["ranks"], np.uint16)])
                more = table.score_pairs(unpack(row["pairs"], np.uint64, PAIR), guests, model)[1]
                more[: len(at)] += score
                texts, place = np.unique(_numbers(row["texts"]), return_inverse=True)
                known, base = (np.bincount(place[: len(at)], weights=w, minlength=len(texts)) for w in (known, base))
                score = np.bincount(place, weights=more).astype(np.float32)
                found.append((row["slice"], _steps(texts), None, pack(known.astype(np.uint32)), pack(base), pack(score)))
        return pa.Table.from_batches([_batch(found, _SUMS)])

    return look_up


def _add_up(table: pa.Table) -> pa.Table:
    """Add the sums of a slice's texts from all partitions."""
    rows = sorted(table.to_pylist(), key=lambda r: r["ids"] is None)
    ids, counts = rows[0]["ids"], unpack(rows[0]["texts"], np.uint32)
    known, base, score = unpack(rows[0]["known"], np.uint32).astype(np.int64), unpack(rows[0]["base"], np.float64), unpack(rows[0]["score"], np.float64)
    for row in rows[1:]:
        texts = _numbers(row["texts"])
        known[texts] += unpack(row["known"], np.uint32)
        base[texts] += unpack(row["base"], np.float64)
        score[texts] += unpack(row["score"], np.float32)
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": counts.astype(np.int64), "n_known": known, "base_score": base, "score": score})


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a model of those for which ``training`` holds.

    Words end at ASCII white space and are compared without ASCII case; an end token closes
    each text.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (an add-one unigram model) and ``score``, both as log10 of the whole text's
    probability.  Null texts are empty.  Every row is scored by itself, also where ``doc_id``
    is null or repeated.  Without training texts every word is equally likely.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "word-model")
    # A partition's words are seated at once, so it holds less than a usual shuffle partition.
    size = documents(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // PART_BYTES)
    learned = documents(docs.where(training))
    often = learned.mapInArrow(_often(COMMON), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    often = [(r.word, r.n) for r in often.orderBy(F.col("word").isNotNull(), F.desc("n")).limit(COMMON + 1).collect()]
    tokens = often[0][1] if often else 0
    common = np.sort(np.array([w for w, n in often[1:] if n * COMMON >= tokens], dtype=np.uint64))
    spread = np.sort(np.array([w for w, n in often[1:] if n * FREQUENT >= tokens and n >= SPREAD], dtype=np.uint64))

    counts = learned.mapInArrow(_count(parts, spread), COUNT_SCHEMA)
    seated = counts.groupBy("part").applyInArrow(_seat(parts, common, spread, tokens / COMMON_PAIRS), SEAT_SCHEMA)
    state = scratch.store(seated.groupBy("part").applyInArrow(_merge(parts), STATE_SCHEMA), "state")
    totals = np.sum([r.totals for r in state.select("totals").toLocalIterator()] or [np.zeros(4)], axis=0)
    small = state.mapInArrow(_pick(common), SEAT_SCHEMA).toLocalIterator()
    table = WordTable(_join([{name: unpack(row[name], kind) for name, kind in _KINDS.items()} for row in small]))
    contexts, at = np.zeros((2, CONTEXTS)), find(spread, table.words)[0]
    contexts[:, 1 : len(spread) + 1] = table.counts[at], table.discounts[at]
    model = Restaurants(contexts, totals)

    sent = documents(docs).mapInArrow(_split(parts, table, model), SENT_SCHEMA).groupBy("part")
    looked = sent.cogroup(state.groupBy("part")).applyInArrow(_look_up(table.guests, model), SUMS_SCHEMA)
    scored = looked.groupBy("slice").applyInArrow(_add_up, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(int(totals[0])).cast("bigint"))
