"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never used in training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HELD_OUT_FOLDS)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """(doc_id, text, target) of at most ``rows_per_class`` training documents of either class.

    Documents are taken in the order of a hash of their id, so the sample does not depend on
    partitioning. Rows without an id, or whose label is neither 0 nor 1, are left out.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("target")).where(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [
        known.where(F.col("target") == target).dropDuplicates(["doc_id"]).orderBy(*order).limit(rows_per_class)
        for target in (0, 1)
    ]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * rows_per_class rows
    return docs.select("doc_id", "text").join(picked, "doc_id")
