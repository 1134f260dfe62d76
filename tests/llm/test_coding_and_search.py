"""Word coding, token alignment and ranked search against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import sys

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinsight.llm import bpe_automaton, lexical_search, token_alignment
from coinsight.llm.recent import Recent
from coinsight.llm.tokens import byte_letters, read_model, read_vocabulary

SCHEMA = "doc_id bigint, text string, ids int, pairs string, slice int, score double, rank int"
MARKS = [
    " ", "  ", "\n", "a", "aa", "Bc", "é", "É", "é", "日本", "Σ", "ΑΣ ", "İ", "5", "1.5", "'s", "'LL", "!", "!!", "<|endoftext|>", "<|start", "|>", "</w>",
    "\x1c", "\x85", "\xa0", "ß", "the", "ing", " the", " of", "​", "😀", "½", "ª", "▁", "</s>", "\x00",
]


def _mixed(seed: int, n: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(MARKS, k=rng.randint(0, size))) for _ in range(n)]


def _rows() -> list[tuple]:
    texts = _mixed(3, 60, 14) + ["the cat's whiskers", None, "", "x" * 5000, "ab " * 3000, " ", "a b", "a b"]
    return [*enumerate(texts), (None, "no id here"), (7, "the same id again"), (66, "a b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "p", 2, 1.0, 3) for i, t in _rows()], SCHEMA).repartition(3)


def _brute_tokens(merges: list[tuple[str, str]], letters: list[str]) -> list[str]:
    for a, b in merges:
        i = 0
        while i < len(letters) - 1:
            if letters[i] == a and letters[i + 1] == b:
                letters[i : i + 2] = [a + b]
            i += 1
    return letters


def test_automaton_equals_merging_in_order():
    rng = random.Random(4)
    for _ in range(60):
        tokens, merges = list("abc"), []
        for _ in range(rng.randint(0, 25)):
            a, b = rng.choices(tokens, k=2)
            if a + b not in tokens:
                merges.append((a, b))
                tokens.append(a + b)
        automaton = bpe_automaton.TokenAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(100):
            word = "".join(rng.choices("abc", k=rng.randint(1, 14)))
            assert [tokens[i] for i in automaton.encode(word)] == _brute_tokens(merges, list(word)), (merges, word)


def test_words_are_coded_like_the_library(spark, docs):
    vocabulary = read_vocabulary(name="word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    coder = bpe_automaton.WordCoder(vocabulary)
    for text in _mixed(1, 3000, 12):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), dtype="<u4").tolist() == ids, repr(text)
        assert bpe_automaton.decode(coder.encode(text), vocabulary) == library.decode(ids, skip_special_tokens=False)
    tokens = bpe_automaton.encode_documents(docs, vocabulary)
    got = bpe_automaton.decode_documents(tokens, vocabulary).collect()
    expected = []
    for i, text in _rows():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), np.array(ids, dtype="<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert collections.Counter((r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in got) == collections.Counter(expected)
    assert bpe_automaton.decode_documents(bpe_automaton.encode_documents(docs.limit(0), vocabulary), vocabulary).count() == 0


def _brute_alignment(vocabulary: str, model: bytes) -> list[tuple]:
    a_model, b_model = Tokenizer.from_str(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
    a_model.encode_special_tokens = True
    letters = {chr(b): b for b in range(256)} | {c: b for b, c in byte_letters().items()}
    counts, texts = collections.Counter(), []
    for i, text in _rows():
        spans = []
        if text:
            a = a_model.encode(" " + text, add_special_tokens=False).ids
            b = b_model.encode(text)
            bytes_a = [bytes(letters[c] for c in a_model.id_to_token(t)) for t in a]
            pieces = [b_model.id_to_piece(t) for t in b]
            bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                for ids, parts in ((a, bytes_a), (b, bytes_b)):
                    ends = np.cumsum([len(p) for p in parts]).tolist()
                    spans.append(list(zip(ids, [0, *ends], ends)))
        links = [(x, y) for x, p, q in spans[0] for y, r, s in spans[1] if p < s and r < q] if spans and len(spans[0]) < 4000 else []
        if spans and not links:  # a long text of one repeated word: walk both lists
            j = 0
            for x, p, q in spans[0]:
                while spans[1][j][2] <= p:
                    j += 1
                k = j
                while k < len(spans[1]) and spans[1][k][1] < q:
                    links.append((x, spans[1][k][0]))
                    k += 1
        groups, shared = [], sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}) if spans else []
        for low, high in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(t) for t, _, e in side if low < e <= high) for side in spans))
        counts.update(links)
        texts.append((i, [len(s) for s in spans] or [0, 0], groups, links))
    most = collections.Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(i, *n, len(g), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(g)) for i, n, g, links in texts]


def test_aligned_tokens_equal_all_overlaps(docs):
    vocabulary, model = read_vocabulary(), read_model("piece_bpe_32k.model")
    expected = _brute_alignment(vocabulary, model)
    assert any(row[1] == 0 and text for row, (_, text) in zip(expected, _rows()))  # some text whose bytes change
    got = token_alignment.align_documents(docs, vocabulary, model)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(expected)
    digests = token_alignment.align_documents(docs, vocabulary, model, with_groups=False)
    hashed = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in expected]
    assert collections.Counter(map(tuple, digests.collect())) == collections.Counter(hashed)
    assert token_alignment.align_documents(docs.limit(0), vocabulary, model).count() == 0


def test_windows_hold_all_tokens_and_start_with_a_space():
    aligner = token_alignment.Aligner(read_vocabulary(), read_model("piece_bpe_32k.model"))
    whole = Tokenizer.from_str(read_vocabulary())
    whole.encode_special_tokens = True
    texts = _mixed(8, 2000, 10)
    for text, (a, b) in zip(texts, aligner.tokens(texts)):
        assert not len(b) or b.tolist() == aligner.b.encode(text), repr(text)
        assert not len(a) or a.tolist() == whole.encode(" " + text, add_special_tokens=False).ids, repr(text)
        windows = [np.frombuffer(w, dtype="<u4") for w in aligner.cut(a, b)]
        ids = np.concatenate([*windows, a[:0]])
        assert ids[ids < token_alignment.SECOND].tolist() == a.tolist()
        assert (ids[ids >= token_alignment.SECOND] - token_alignment.SECOND).tolist() == b.tolist()
        assert all(aligner.spaced[0][w[0]] for w in windows)


def _brute_ranks(documents: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    counted = [(i, collections.Counter(split(t))) for i, t in documents]
    n = sum(1 for _, c in counted if c)
    length = sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    asked = collections.defaultdict(set)
    for item, text in queries:
        asked[item] |= set(split(text))
    found = set()
    for item, wanted in asked.items():
        scores = []
        for i, c in counted:
            m = 100 - 90 + (90 * sum(c.values()) * n) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        found |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)}
    return found


@pytest.mark.parametrize("rows, blocks", [(700, 1), (700, 3), (3, 1)])
def test_ranks_equal_scoring_every_document(spark, docs, monkeypatch, rows, blocks):
    rng = random.Random(rows)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 4000}" for _ in range(3000)] + ["Été", "ÉTÉ", "co-op", "x2", "日本"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(rows)]
    documents = [*enumerate(texts), (9001, texts[0]), (9000, texts[0]), (None, texts[0]), (9002, None), (9003, ""), (9004, "?!"), (9005, "w1 " * 5000), (1, texts[1])]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 20)))) for i in range(40)]
    queries += [(50, texts[0]), (51, None), (52, ""), (53, "nowhere"), (54, "w1"), (54, "W2 w1"), (None, "w1 w3")]
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", len(queries) // blocks + 1)
    frame = spark.createDataFrame([(i, t, 1, "p", 2, 1.0, 3) for i, t in documents], SCHEMA).repartition(4)
    got = lexical_search.rank_documents(frame, spark.createDataFrame(queries, "item_id bigint, text string"), 5).collect()
    expected = _brute_ranks(documents, queries, 5)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_search_of_empty_tables(spark, docs):
    queries = spark.createDataFrame([(1, "the cat")], "item_id bigint, text string")
    assert lexical_search.rank_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(docs, queries.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs.where(F.col("text").isNull()), queries).count() == 0


def test_recent_values_are_kept_and_rare_ones_computed_again():
    made = []
    memory = Recent(lambda key: made.append(key) or key * 2, 2)
    for key in (1, 2, 1, 3, 1, 4, 1, 5, 2):
        assert memory[key] == key * 2
        memory.trim()
    assert made == [1, 2, 3, 4, 5, 2]


def test_remembered_arcs_take_little_memory():
    arcs = {u << 32: True for u in range(1, bpe_automaton.ARC_CACHE + 1)}  # made-up arcs
    assert sys.getsizeof(arcs) + sum(map(sys.getsizeof, arcs)) < 64 << 20
