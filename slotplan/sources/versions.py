"""Tables that grow by versions and never lose what they hold.

A versioned table is a folder of complete Parquet tables, numbered in the order in which they were written. A version
counts once Spark has marked it as finished, so a stop at any point leaves the table as it was before. A *full* version
holds everything, and readers start from the last one; the others hold only what changed. Older versions may be removed at
any time; this library doesn't do it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"
FULL, CHANGE = "full", "change"


def versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Finished versions from the last full one on: (number, folder), in order."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    found = []
    for status in store.listStatus(root):
        number, _, kind = status.getPath().getName().partition("-")
        if kind in (FULL, CHANGE) and store.exists(hadoop.Path(status.getPath(), "_SUCCESS")):
            found.append((int(number), kind))
    start = max((number for number, kind in found if kind == FULL), default=0)
    return [(n, f"{path.rstrip('/')}/{n:010d}-{kind}") for n, kind in sorted(found) if n > start or (n, kind) == (start, FULL)]


def write_version(df: DataFrame, path: str, number: int, kind: str = CHANGE) -> None:
    """Write one version. An unfinished one of that number is replaced."""
    df.withColumn(VERSION, F.lit(number)).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{number:010d}-{kind}")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all versions that ``versions`` lists, each with its version."""
    return spark.read.parquet(*[folder for _, folder in versions(spark, path)])
