"""Structured Streaming over the eligibility change feed.

The feed is read as a file stream in arrival order. Progress lives in the query's checkpoint
folder, so a restarted query resumes after the last committed micro-batch; the micro-batch that
was running at the stop is replayed, and each sink below is written so that a replay changes
nothing:

* ``run_eligibility_stream`` adds each micro-batch's changes to the eligibility store's log
  (``plans.jobs.log_changes``). Only the last change of a customer product counts, so late arrivals
  never overwrite newer changes, and redeliveries and replays have no further effect.
* ``run_schedule_stream`` writes new rows for the customers whose eligibility the micro-batch
  changed, and then logs its changes. A replay after a stop before that redoes both steps; after it,
  finds no customer changed.
* ``run_hourly_counts`` keeps exact per-hour change counts: duplicates are dropped by change_id in
  the query's state and the hourly counts are re-emitted in complete mode, each micro-batch
  replacing the stored result. No watermark is set because late changes must still count; the
  counts are small (hours x operations), while the seen-id state grows with the feed, so the state
  store should be RocksDB-backed for long-running feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.operators.eligibility import eligibility
from slotplan.plans.jobs import (
    DEFAULT_BUCKETS,
    apply_updates,
    exists,
    has_store,
    init_store,
    log_changes,
    read_raw,
    read_schedule,
    read_store,
    start_tables,
)
from slotplan.sources.sinks import fresh_dir, shared_dir, write_table
from slotplan.sources.tables import UPDATE_SCHEMA, table_path

UPDATES_FILE_GLOB = "offer_day_updates*.parquet"


def updates_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = UPDATES_FILE_GLOB, max_files: int | None = None
) -> DataFrame:
    """The change feed under ``source_dir`` as a stream (oldest file first).

    A name that ``file_glob`` matches may be a single file or a folder of part files.
    """
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}" if file_glob else source_dir)


def _run(stream: DataFrame, checkpoint: str, handle, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_eligibility_stream(
    spark: SparkSession,
    offer_days_path: str,
    source_dir: str,
    work_dir: str,
    n_buckets: int = DEFAULT_BUCKETS,
    file_glob: str | None = UPDATES_FILE_GLOB,
    max_files: int | None = None,
) -> str:
    """Apply every available feed file to the eligibility store; returns the store path."""
    shared_dir(spark)
    store, checkpoint = f"{work_dir}/eligibility", f"{work_dir}/_checkpoints/eligibility"
    if not has_store(spark, store):
        init_store(spark, eligibility(read_raw(spark, offer_days_path)), store, n_buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log_changes(spark, store, batch)

    _run(updates_stream(spark, source_dir, file_glob, max_files), checkpoint, handle)
    return store


def run_schedule_stream(
    spark: SparkSession,
    offer_days_path: str,
    source_dir: str,
    work_dir: str,
    n_buckets: int = DEFAULT_BUCKETS,
    file_glob: str | None = UPDATES_FILE_GLOB,
    max_files: int | None = None,
) -> str:
    """Keep the eligibility store and the schedule table current; returns the schedule path."""
    store, schedule = f"{work_dir}/eligibility", f"{work_dir}/schedule"
    checkpoint = f"{work_dir}/_checkpoints/schedule"
    start_tables(spark, offer_days_path, store, schedule, n_buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_updates(spark, store, schedule, batch, n_buckets)

    _run(updates_stream(spark, source_dir, file_glob, max_files), checkpoint, handle)
    return schedule


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct changes per whole UTC hour of changed_at and operation."""
    return (
        stream.dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", "1 hour").alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), "op", "changes")
    )


def run_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    file_glob: str | None = UPDATES_FILE_GLOB,
    max_files: int | None = None,
) -> str:
    """Maintain the hourly change counts table; returns its path."""
    shared_dir(spark)
    out, checkpoint = f"{work_dir}/hourly_counts", f"{work_dir}/_checkpoints/hourly_counts"
    if not exists(spark, out):  # an empty feed has no micro-batch that would write the table
        write_table(spark.createDataFrame([], "window_start timestamp, op string, changes bigint"), out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out)

    _run(hourly_counts(updates_stream(spark, source_dir, file_glob, max_files)), checkpoint, handle, "complete")
    return out


# --- named queries: run the stream over a folder of tables to completion, then read the result ---

def eligibility_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligibility after streaming the whole feed (same rows as the batch merge)."""
    work = fresh_dir(spark, "eligibility-stream")
    store = run_eligibility_stream(spark, table_path(tables_dir, "offer_days"), tables_dir, work)
    return read_store(spark, store)


def schedule_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule kept current while streaming the whole feed."""
    work = fresh_dir(spark, "schedule-stream")
    schedule = run_schedule_stream(spark, table_path(tables_dir, "offer_days"), tables_dir, work)
    return read_schedule(spark, schedule)


def update_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly change counts after streaming the whole feed."""
    work = fresh_dir(spark, "hourly-counts")
    return spark.read.parquet(run_hourly_counts(spark, tables_dir, work))
