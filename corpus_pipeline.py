"""A training corpus from raw documents: drop toxic texts and near copies, cut repeated passages, hide secrets, pack.

``run`` applies all stages to the documents of a folder of tables. Each stage's result is written to the shared
folder and read again, so a lost executor never costs more than one stage.

Documents with a null or empty text are harmless and like nothing else, so every stage keeps them. Rows are judged one by
one, repeated ones too; of rows that share a doc_id, all stay or all go as near duplicates. Columns other than doc_id and
text pass unchanged, but for n_chars, which follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm import packing, secrets, shingle_join, substring_index, toxicity
from slotplan.sources.sinks import fresh_dir
from slotplan.sources.tables import table_path


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date with the text, where the table has it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted on the labelled ones, does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    groups = shingle_join.near_duplicates(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return _with_length(substring_index.cut_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets replaced by a mark."""
    return _with_length(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: token ids of every piece of a document, with its place."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed training sequences of the folder's documents."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for place, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return STAGES[-1][1](spark, docs, tables_dir)
