"""Finds benchmark items in documents, also with changed numbers, names or units.

Both sides are brought to a template: words in lower case without punctuation,
numbers, names and units as typed placeholders.  Windows of template words are
joined by hash.  An item counts as leaked if enough of its windows stand in one
place of the document in the item's own order and each placeholder value was replaced
consistently there: one value of the item by one value of the document.

A capitalised word at the start of a sentence may be a name or not.  Windows are
joined under both readings; then it counts as a name if the item also has it
capitalised inside a sentence.  A single other word between found ones may differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsight.llm.arrays import LOWER, prefix_hash, slices, span_hash, text_bytes, window_hash
from coinsight.llm.scratch import documents

# Units of measure that become a placeholder behind a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degrees mph"
).split()
LEAK_SCHEMA = "doc_id bigint, item_id bigint, coverage double, first_word bigint, n_words bigint, same_values boolean"
BLOCK_BYTES = 16 << 20  # benchmark text sent to the tasks at a time

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_WORD = _DIGIT | _CAPITAL
_WORD[97:123] = True
_WORD[128:] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, 13, *b".!?:;\"|"]] = True
NUMBER, NAME, UNIT = (np.uint64(x) for x in (0x6E756D626572, 0x6E616D65, 0x756E6974))


def _unit_hashes() -> np.ndarray:
    text = " ".join(UNITS).encode()
    data, ends = np.frombuffer(text, dtype=np.uint8), np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return np.sort(span_hash(prefix_hash(data), np.concatenate([[0], ends[:-1] + 1]), ends))


_UNITS = _unit_hashes()


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes, the words' own hashes, the text number of every word, and which may be names.

    A name is a capitalised word inside a sentence with a lower-case letter after it; such
    words at the start of a sentence keep their own hash and may be names.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _WORD[data]
    digit = np.zeros(len(data) + 2, dtype=bool)
    digit[1:-1] = _DIGIT[data]
    inside[1:-1] |= ((data == 46) | (data == 44)) & digit[:-2] & digit[2:]  # a point or comma inside a number
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    owner = np.searchsorted(offsets, begin, side="right") - 1
    own = span_hash(prefix_hash(LOWER[data]), begin, end)
    words = own.copy()
    number = _DIGIT[data[begin]]
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    first = np.ones(len(begin), dtype=bool)
    first[1:] = (stops[begin[1:]] > stops[end[:-1]]) | (owner[1:] != owner[:-1])
    second = data[np.minimum(begin + 1, len(data) - 1)] if len(data) else data
    capital = _CAPITAL[data[begin]] & (end - begin > 1) & ~_CAPITAL[second]
    words[capital & ~first] = NAME
    behind = np.zeros(len(begin), dtype=bool)
    behind[1:] = number[:-1] & (owner[1:] == owner[:-1])
    words[behind & (_UNITS[np.minimum(np.searchsorted(_UNITS, own), len(_UNITS) - 1)] == own)] = UNIT
    words[number] = NUMBER
    return words, own, owner, capital & first & (words == own)


class TemplateIndex:
    """Window hashes of benchmark items, ready to be joined with documents."""

    def __init__(self, ids: list[int], texts: list[str], window: int, least: int):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        self.ids, self.window = np.array(ids, dtype=np.int64), window
        self.words, self.own, owner, opening = template(data, offsets)
        self.first = np.searchsorted(owner, np.arange(len(texts) + 1))
        named = np.where(opening, NAME, self.words)
        parts = [np.zeros((4, 0), dtype=np.uint64)]
        for item, (a, b) in enumerate(zip(self.first[:-1], self.first[1:])):
            if b - a < least:
                continue
            size = self._joined(b - a)
            hashes, other = window_hash(self.words[a:b], size), window_hash(named[a:b], size)
            places = np.concatenate([np.arange(len(hashes)), np.flatnonzero(other != hashes)]).astype(np.uint64)
            hashes = np.concatenate([hashes, other[other != hashes]])
            parts.append(np.stack([hashes, np.full(len(hashes), item, np.uint64), places, np.full(len(hashes), size, np.uint64)]))
            names = self.own[a:b][self.words[a:b] == NAME]
            self.words[a:b][opening[a:b] & np.isin(self.own[a:b], names)] = NAME
        table = np.concatenate(parts, axis=1)
        self.sizes = {}
        for size in np.unique(table[3]):
            part = table[:3, table[3] == size]
            self.sizes[int(size)] = part[:, np.argsort(part[0], kind="stable")]

    def _joined(self, n: int) -> int:
        """Words per joined window of an item of ``n`` words: one changed word always leaves a window whole."""
        return n if n <= self.window else min(self.window, (n - 1) // 2)

    def matches(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Hash join: places in ``words``, items and places in the items of equal windows."""
        for size, (hashes, items, places) in self.sizes.items():
            found = window_hash(words, size)
            at = np.searchsorted(hashes, found)
            hit = np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == found)
            low, high = at[hit], np.searchsorted(hashes, found[hit], side="right")
            count = high - low
            rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            yield np.repeat(hit, count), items[rows].astype(np.int64), places[rows].astype(np.int64), size

    def leaks(self, words: np.ndarray, own: np.ndarray, owner: np.ndarray, opening: np.ndarray, coverage: float) -> Iterator[tuple]:
        """Text number, item, coverage, first word, words and whether all values are the item's own."""
        named = np.where(opening, NAME, words)
        for (at, item, place, size), more in zip(self.matches(words), self.matches(named)):
            at, item, place = (np.concatenate(x) for x in zip((at, item, place), more))
            keep = owner[at] == owner[at + size - 1]
            at, item, place = at[keep], item[keep], place[keep]
            order = np.lexsort((place, at - place, item, owner[at]))
            at, item, place = at[order], item[order], place[order]
            group = np.flatnonzero(np.concatenate([[True], (np.diff(owner[at]) != 0) | (np.diff(item) != 0)])) if len(at) else []
            for a, b in zip(group, [*group[1:], len(at)]):
                text = np.searchsorted(owner, [owner[at[a]], owner[at[a]] + 1])
                share, used, same = self._best_occurrence(at[a:b] - place[a:b], place[a:b], item[a], named, own, text, coverage)
                if share >= coverage and len(used):
                    yield owner[at[a]], self.ids[item[a]], share, used.min(), used.max() + 1 - used.min(), same

    def _best_occurrence(self, shift: np.ndarray, place: np.ndarray, item: int, words: np.ndarray, own: np.ndarray, text: np.ndarray, coverage: float) -> tuple[float, np.ndarray, bool]:
        """Coverage, words and sameness of the occurrence that holds most of an item.

        A text may hold an item several times with different values.  Windows belong to one
        occurrence if their ``shift``, the distance from the item's place to the text's, is about the same.
        """
        n = self.first[item + 1] - self.first[item]
        size = min(self.window, n)
        shifts, counts = np.unique(shift, return_counts=True)
        best = (0.0, place[:0], False)
        for middle in shifts[np.argsort(-counts, kind="stable")]:
            a, b = np.searchsorted(shift, [middle - n // 2, middle + n // 2 + 1])
            spots = self._align(shift[a:b], place[a:b], middle, item, words, own, text)
            values = self._values(item)
            good = self._found_windows(spots >= 0, values, size)
            if good.mean() < max(coverage, best[0]):
                continue
            agree = _consistent(self._own(item), own[spots], values & (spots >= 0))
            good = self._found_windows((spots >= 0) & agree, values, size)
            if good.mean() > best[0]:
                inside = np.convolve(good, np.ones(size, dtype=int)) > 0
                used = inside & (spots >= 0)
                same = bool((own[spots] == self._own(item))[used & values].all())
                best = (float(good.mean()), spots[used], same)
            if best[0] == 1:
                break
        return best

    def _own(self, item: int) -> np.ndarray:
        return self.own[self.first[item] : self.first[item + 1]]

    def _values(self, item: int) -> np.ndarray:
        """Which words of an item are numbers, names or units."""
        return np.isin(self.words[self.first[item] : self.first[item + 1]], (NUMBER, NAME, UNIT))

    def _align(self, shift: np.ndarray, place: np.ndarray, middle: int, item: int, words: np.ndarray, own: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The text's word for every word of an item, -1 where it has none; no word of the text counts twice.

        Words between two windows are looked for at the distance of either.
        """
        order = np.lexsort((np.abs(shift - middle), place))
        place, shift = place[order], shift[order]
        new = np.concatenate([[True], np.diff(place) != 0])
        place, shift = place[new], shift[new]
        theirs = np.arange(self.first[item + 1] - self.first[item])
        before = np.searchsorted(place, theirs, side="right") - 1
        spots = np.full(len(theirs), -1)
        for near in (np.minimum(before + 1, len(place) - 1), np.maximum(before, 0)):
            spot = theirs + shift[near]
            fits = (spot >= text[0]) & (spot < text[1])
            fits[fits] = self._matches(item, theirs[fits], words, own, spot[fits])
            spots[fits] = spot[fits]
        once = np.unique(spots, return_index=True)[1]
        return np.where(np.isin(theirs, once), spots, -1)

    def _matches(self, item: int, theirs: np.ndarray, words: np.ndarray, own: np.ndarray, spots: np.ndarray) -> np.ndarray:
        """Whether words are the item's own, or values of the same kind."""
        theirs = self.first[item] + theirs
        return (self.own[theirs] == own[spots]) | (np.isin(self.words[theirs], (NUMBER, NAME, UNIT)) & (self.words[theirs] == words[spots]))

    def _found_windows(self, found: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """Which windows of an item were found, up to one changed word between found ones that is no value.

        Items of a single window must be found with all their words.
        """
        beside = np.concatenate([[True], found, [True]])
        changed = ~found & ~values & beside[:-2] & beside[2:] & (len(found) > size)
        ones = np.ones(size, dtype=int)
        return (np.convolve(found | changed, ones, "valid") == size) & (np.convolve(changed, ones, "valid") <= 1)


def _consistent(theirs: np.ndarray, own: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for values replaced otherwise than usual in this occurrence; of equally frequent ones the first counts."""
    good = np.ones(len(theirs), dtype=bool)
    for source, target in ((theirs, own), (own, theirs)):
        for value in np.unique(source[values]):
            same = np.flatnonzero(values & (source == value))
            kinds, first, counts = np.unique(target[same], return_index=True, return_counts=True)
            good[same] &= target[same] == kinds[np.lexsort((first, -counts))[0]]
    return good


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """Documents that contain benchmark items: one row per document row and item.

    ``coverage`` is the share of the item's windows that must be found; a window may have
    one changed word besides its values.  Items shorter
    than ``window`` words are matched as a whole; items under ``least`` words, null and
    empty texts never match.  The benchmark is sent to the tasks in blocks of bounded
    size, one pass over the documents for each, so it may be of any size.  ``same_values``
    is false where numbers, names or units were changed.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text")).alias("size")).first().size or 0
    blocks = size * 2 // BLOCK_BYTES + 1
    texts, found = documents(docs), None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        part = texts.mapInArrow(_scan([r.item_id for r in rows], [r.text for r in rows], window, least, coverage), LEAK_SCHEMA)
        found = part if found is None else found.union(part)
    return found


def _scan(ids: list[int], texts: list[str], window: int, least: int, coverage: float):
    def scan(batches):
        index = TemplateIndex(ids, texts, window, least)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            names, rows = batch.column("doc_id"), []
            for a, b in slices(offsets):
                words, own, owner, opening = template(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                starts = np.searchsorted(owner, np.arange(b - a))
                for text, item, share, first, count, same in index.leaks(words, own, owner, opening, coverage):
                    rows.append((names[a + int(text)].as_py(), int(item), float(share), int(first - starts[text]), int(count), same))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.bool_())
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "coverage", "first_word", "n_words", "same_values"])

    return scan
