"""Corpus jobs over a folder of landed tables, one per operator.

Each takes (spark, folder) and returns one row per document, page or query with
the figures that tell what the operator did.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import (bpe, class_lm, decontaminate, exact_dedup, licenses, line_dedup, near_dedup, neighbours,
                           resampling, toxicity, url_filter, warc)

RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, action)
"""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, which of its lines and sentences repeat an earlier one within two edits."""
    return line_dedup.line_report(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_dedup.near_duplicates(_table(spark, root, "documents"), words=2)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back from them."""
    archives = warc.write_archives(_table(spark, root, "pages"))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents encoded to token ids and decoded again, as digests of both."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = bpe.decode_tokens(bpe.encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("tokens").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages of ten words from benchmark items."""
    found = decontaminate.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the crawl's URL rules allow."""
    return url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), spark.sql(RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """How likely a class-based language model finds each document; a seventh of
    the documents is held out of its training."""
    docs = _table(spark, root, "documents")
    held = _fold(7) == 2
    return class_lm.score_texts(docs, docs.where(~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license that each document holds or names."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    held = _fold(5) == 0
    found = toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels").where(~held))
    return found.select("doc_id", held.alias("held_out"), "score", "predicted")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much they read like the benchmark."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))
