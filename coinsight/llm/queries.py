"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsight.llm import (
    benchmark_leaks,
    bpe_automaton,
    language,
    lexical_search,
    packing,
    pseudonyms,
    repeats,
    token_alignment,
    token_files,
    top_k,
    url_reputation,
    word_model,
)
from coinsight.llm.scratch import Scratch
from coinsight.llm.tokens import read_model, read_vocabulary

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Values are linked across all runs that use the same secret key; without one, within this process.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), read_vocabulary())


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, then read back: place, size and checksum of each."""
    path = Scratch(spark, "tokens").path("ids")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, read_vocabulary())
    return token_files.token_digests(spark, path)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page by URL rules and host reputation."""
    return url_reputation.judge_pages(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "labels"), URL_RULES)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    vectors = top_k.integer_vectors(_table(spark, tables_dir, "embeddings"))
    return top_k.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with changed numbers, names or units."""
    return benchmark_leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    out = language.held_out(F.col("doc_id"), 3, 1)
    found = language.classify(docs, language.learn(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "spans")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand earlier in the corpus."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"), with_text=False)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word model of six sevenths of them."""
    out = language.held_out(F.col("doc_id"), 7, 2)
    scores = word_model.score_texts(_table(spark, tables_dir, "documents"), ~out)
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of two tokenizers aligned over every document, with digests of their groups."""
    docs = _table(spark, tables_dir, "documents")
    return token_alignment.align_documents(docs, read_vocabulary(), read_model("piece_bpe_32k.model"), with_groups=False)


def coded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to word-piece ids and decoded again, as digests of both."""
    vocabulary = read_vocabulary(name="word_bpe_49k.json")
    tokens = bpe_automaton.encode_documents(_table(spark, tables_dir, "documents"), vocabulary)
    decoded = bpe_automaton.decode_documents(tokens, vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 10)
