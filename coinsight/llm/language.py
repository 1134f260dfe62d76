"""Language identification for whole and mixed-language texts.

The model holds, for every learned language, the log-probability of hashed 4-byte
grams and the scripts its letters come from.  A word's script narrows the
candidates, its grams score them, and a Viterbi pass over the words with a penalty
for each switch labels spans of one language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinsight.llm.arrays import IS_SPACE, LOWER, slices, small_batches, text_bytes, words

BUCKETS = 1 << 16
NOTHING = BUCKETS  # bucket of bytes that say nothing about the language
SWITCH_PENALTY = 25.0
WRONG_SCRIPT = 50.0
UNKNOWN = "und"

# Ranges of UTF-8 lead bytes and the scripts whose letters start with them.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCB)], "greek": [(0xCD, 0xCF)], "cyrillic": [(0xD0, 0xD4)],
    "armenian": [(0xD5, 0xD5)], "hebrew": [(0xD6, 0xD7)], "arabic": [(0xD8, 0xDD)], "indic and thai": [(0xE0, 0xE0)],
    "kana": [(0xE3, 0xE3)], "han": [(0xE4, 0xE9)], "hangul": [(0xEA, 0xED)],
}
_SCRIPT = np.zeros(256, dtype=np.uint8)
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _low, _high in _ranges:
        _SCRIPT[_low : _high + 1] = _number
_LETTER = (_SCRIPT > 0) | (np.arange(256) >= 0x80)


@dataclass
class LanguageModel:
    """Learned languages, their gram scores and which scripts they use."""

    languages: list[str]
    scores: np.ndarray  # (BUCKETS + 1, languages)
    scripts: np.ndarray  # (scripts + 1, languages), true where a language uses a script
    common: np.ndarray  # (BUCKETS + 1,), what the scores leave out of each gram's log-probability
    usual: np.ndarray  # (languages,), mean log-probability of a gram in text of a language


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the gram that ends one byte behind each byte; NOTHING outside of letters."""
    text = np.full(len(data) + 3, 32, dtype=np.uint32)
    text[2:-1] = np.where(IS_SPACE[data], 32, LOWER[data])
    code = text[:-3] | text[1:-2] << np.uint32(8) | text[2:-1] << np.uint32(16) | text[3:] << np.uint32(24)
    return np.where(_LETTER[data], (code * np.uint32(2654435761)) >> np.uint32(16), NOTHING)


def learn(docs: DataFrame, per_language: int = 7_500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``per_language`` rows of each language, drawn evenly by text hash.

    Rows with a null text or language are left out.  The result's size depends on the
    number of languages alone.
    """
    labelled = docs.where("text is not null and lang is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    # One row per language.
    shares = F.broadcast(labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share")))
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    drawn = labelled.join(shares, "lang").where(place < F.col("share")).select("lang", "text")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for lang, a, b in zip(batch.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS + 1 + len(SCRIPTS) + 1, dtype=np.int64)
                totals[lang][: BUCKETS + 1] += np.bincount(_grams(data[a:b]), minlength=BUCKETS + 1)
                totals[lang][BUCKETS + 1 :] += np.bincount(_SCRIPT[data[a:b]], minlength=len(SCRIPTS) + 1)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    counted = drawn.repartition(8).mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, row = np.unique(np.array(counted.column("lang").to_pylist(), dtype=str), return_inverse=True)
    table = np.zeros((BUCKETS + 2 + len(SCRIPTS), len(names)))
    table[counted.column("bucket").to_numpy(), row] = counted.column("n").to_numpy()
    grams = table[:BUCKETS] + 0.5
    chance = grams / grams.sum(axis=0)
    common = np.log(chance).mean(axis=1) if len(names) else np.zeros(BUCKETS)
    scores = np.vstack([np.log(chance) - common[:, None], np.zeros(len(names))])
    usual = (table[:BUCKETS] * np.log(chance)).sum(axis=0) / np.maximum(table[:BUCKETS].sum(axis=0), 1)
    scripts = table[BUCKETS + 1 :]
    scripts[0] = 0
    common = np.append(common, 0).astype(np.float32)
    return LanguageModel(names.tolist(), scores.astype(np.float32), scripts > 0.01 * scripts.sum(axis=0), common, usual)


def word_scores(model: LanguageModel, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Score of every word for every language, from its grams and its script."""
    scores = np.add.reduceat(model.scores[_grams(data)], begin, axis=0)
    fits = model.scripts[np.maximum.reduceat(_SCRIPT[data], begin)]
    return scores - WRONG_SCRIPT * (~fits & fits.any(axis=1, keepdims=True))


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language number of every word on each text's best path (Viterbi).

    ``first`` holds where each text's words begin, and the number of words at its end.  All texts
    advance together, word by word, so long and short texts share the vector operations.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    best, jumped = np.zeros(len(scores), dtype=np.int16), np.zeros(scores.shape, dtype=bool)
    value = None
    for step in range(longest):
        at = begin[: active[step]] + step
        if value is None:
            value = scores[at].astype(np.float64)
        else:
            value = value[: active[step]]
            switch = value.max(axis=1, keepdims=True) - penalty
            jumped[at] = switch > value
            value = np.maximum(value, switch) + scores[at]
        best[at] = value.argmax(axis=1)
    label = np.zeros(len(scores), dtype=np.int16)
    state = np.zeros(len(lengths), dtype=np.int16)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        ended = active[step + 1] if step + 1 < longest else 0
        state[ended:n] = best[at[ended:]]
        label[at] = state[:n]
        if step:
            state[:n] = np.where(jumped[at, state[:n]], best[at - 1], state[:n])
    return label


def predict(column: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Main language, its share of the word bytes, the surprise and the language spans of every text.

    The surprise is how much less likely the text's grams are than is usual in its languages, as
    mean difference of natural logarithms.
    """
    data, offsets = text_bytes(column)
    parts, sizes, owners, grams = [], [], [], []
    known = np.zeros(len(column), dtype=bool)
    for a, b in slices(offsets) if model.languages else ():
        part, borders = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        letters = np.flatnonzero((part < 128) & _LETTER[part])
        known[a:b] = np.diff(np.searchsorted(letters, borders)) > 0
        begin, end, owner = words(part, borders)
        if len(begin):
            parts.append(word_scores(model, part, begin))
            found = _grams(part)
            grams.append((np.add.reduceat(model.common[found], begin), np.add.reduceat((found != NOTHING).astype(np.int32), begin)))
            sizes.append(end - begin)
            owners.append(owner + a)
    n = len(column)
    owner = size = path = np.zeros(0, dtype=np.int64)
    first, surprise = np.zeros(n + 1, dtype=np.int64), np.zeros(n)
    if parts:
        owner, size = np.concatenate(owners), np.concatenate(sizes)
        first = np.searchsorted(owner, np.arange(n + 1))
        scores = np.concatenate(parts)
        path = best_path(scores, first)
        common, counts = map(np.concatenate, zip(*grams))
        missing = model.usual[path] * counts - common - scores[np.arange(len(path)), path]
        surprise = np.bincount(owner, missing, n) / np.maximum(np.bincount(owner, counts, n), 1)
    mass = np.zeros((n, max(1, len(model.languages))))
    np.add.at(mass, (owner, path), size)
    for row in np.flatnonzero(~known & (np.diff(offsets) > 0)):
        known[row] = any(map(str.isalpha, column[int(row)].as_py()))
    known &= mass.sum(axis=1) > 0
    score = np.where(known, mass.max(axis=1) / np.maximum(mass.sum(axis=1), 1), 0.0)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    new = np.ones(len(owner) + 1, dtype=bool)
    new[1:-1] = (np.diff(owner) != 0) | (np.diff(path) != 0)
    cut = np.flatnonzero(new)
    cut, lengths = cut[:-1], np.diff(cut)
    spans = pa.StructArray.from_arrays(
        [pa.array(names[path[cut]], pa.string()), pa.array((cut - first[owner[cut]]).astype(np.int32)), pa.array(lengths.astype(np.int32))],
        ["lang", "first_word", "n_words"],
    )
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[cut], np.arange(n + 1)).astype(np.int32)), spans)
    return pa.array(names[np.where(known, mass.argmax(axis=1), -1)], pa.string()), pa.array(score), pa.array(surprise), spans


def classify(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """The main language of every text and its language spans.

    Returns ``key``, ``lang_pred``, ``score`` (the share of the text's word bytes in that
    language), ``surprise`` (how unlike its languages the text is, see :func:`predict`) and
    ``spans`` (language, first word, number of words).  ``lang_pred`` is
    ``und`` with score 0 for null texts, texts without a letter, and if nothing was
    learned.  Every row of ``docs`` gives one row; other columns are not used.
    """

    def label(batches):
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), *predict(batch.column(1), model)], [key, "lang_pred", "score", "surprise", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("string").alias("text")).mapInArrow(label, f"`{key}` {kind}, lang_pred string, score double, surprise double, spans array<struct<lang: string, first_word: int, n_words: int>>")


def unlearned_script(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """The share of each text's letters in scripts that no learned language uses; 0 without letters."""
    data, offsets = text_bytes(column)
    learned = model.scripts.any(axis=1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags[data], dtype=np.int32)])[offsets])

    letters = _SCRIPT > 0
    return per_text(letters & ~learned[_SCRIPT]) / np.maximum(per_text(letters), 1)


def keep_recognised(docs: DataFrame, model: LanguageModel, least: float = 0.5, surprise: float = 4.0) -> DataFrame:
    """The documents whose main language covers at least ``least`` of their words.

    Null texts, texts without a letter and texts mostly in a script that no learned language uses
    go.  All columns stay; ``lang`` becomes the recognised language.  A text more surprising than
    ``surprise`` may be in a related language that was not learned, or on an unusual subject: it
    stays, and keeps its ``lang`` if it has one.
    """
    names = docs.columns

    def keep(batches):
        for batch in small_batches(batches, "text"):
            text = batch.column(names.index("text"))
            lang, score, strange, _ = predict(text, model)
            good = (score.to_numpy() >= least) & (np.array(lang.to_pylist(), dtype=object) != UNKNOWN)
            good &= unlearned_script(text, model) <= 0.5
            columns = batch.columns
            if "lang" in names:
                at = names.index("lang")
                old = columns[at].cast(pa.string())
                columns[at] = pc.if_else(pc.and_(pc.greater(strange, surprise), pc.is_valid(old)), old, lang)
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models may not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
