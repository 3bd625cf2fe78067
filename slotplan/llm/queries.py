"""The operators of this package applied to a folder of tables.

Each function takes the session and the folder, reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm import (
    byte_pairs, nearest, packing, quality_embeddings, quality_trees, ranked_search, secrets, shingle_join,
    substring_index, token_files, toxicity, warc,
)
from slotplan.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by subword embeddings."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality_embeddings.score_quality(docs, quality_embeddings.train(docs, labels))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    encoded = byte_pairs.encode_documents(_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality_trees.quality_rules(docs, quality_trees.train(docs, labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by the clause grammar."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    base = secrets.span_list(F.filter("secrets", lambda s: s["rank"] < 3))
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to seekable archives, copies as revisits, and read back."""
    return warc.archive_pages(_table(spark, tables_dir, "pages")).drop("payload")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return shingle_join.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have: word counts and a digest of what is kept."""
    kept = substring_index.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from compressed files."""
    return token_files.store_token_ids(_table(spark, tables_dir, "documents"))
