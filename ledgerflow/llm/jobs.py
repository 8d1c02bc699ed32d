"""Jobs over a folder of corpus tables: `documents`, `labels`, `pages` and `embeddings` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (byte_bpe, exact_dedup, html_text, language_id, ngram_join, packing, quality,
                            secret_scan, substring_dedup, url_filter, vector_search)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one of each stays."""
    return exact_dedup.exact_copies(_table(spark, tables_dir, "documents"))


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of documents of similar length."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without passages that an earlier document has."""
    return (substring_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents"))
            .select("row.doc_id", F.col("clean_text").alias("text"), "removed_words"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes.

    `tokenizer_dir` holds the rank file; by default it is the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = file.read()
    return byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), ranks, with_ids=False)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vector_search.search_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return (url_filter.judge_urls(_table(spark, tables_dir, "pages"))
            .select("page_id", "host", "path", "rule", "verdict", "block_chance"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return (language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles)
            .select("row.doc_id", "row.held_out", "lang_pred", "score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, and whether it is good enough for training."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return (quality.rate_documents(docs.select("doc_id", "text"), model)
            .select("row.doc_id", "expected_grade", "p_harmless", "p_good", "kept"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.describe_secrets(_table(spark, tables_dir, "documents"))
