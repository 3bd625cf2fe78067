"""Writers for result tables and the shared work folder.

Results are written as Parquet with Spark's commit protocol, so readers never see files of
failed tasks. A whole-table write replaces the previous run; because every job is deterministic,
a rerun after a stop writes the same table again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slotplan.sources.tables import CSV_TEXT

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Raises when it is unset: a machine-local folder would
    not survive the loss of an executor on a cluster.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/slotplan/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed now and kept in a new folder under the shared one, for work that reads them repeatedly."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each query at its end, for jobs that write several tables one after another.

    Otherwise these files stay until the driver collects garbage, so a job would need the disk of all its steps together.
    Holds for DataFrames that are both made and run inside; the session's setting is restored at the end.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a whole table, replacing any previous version at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Deliver a result table as Parquet or CSV (with a header; texts come back unchanged)."""
    if fmt == "parquet":
        write_table(df, path)
    elif fmt == "csv":
        df.write.mode("overwrite").options(**CSV_TEXT).option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
