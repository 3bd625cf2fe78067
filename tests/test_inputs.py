"""Inputs in every layout they arrive in: the change feed as files or folders, CSV with quoted text."""

from datetime import datetime

import pytest

from slotplan import catalog
from slotplan.functions.parsing import parse_flag
from slotplan.operators.changes import merge_eligibility
from slotplan.operators.eligibility import eligibility
from slotplan.sources.sinks import export
from slotplan.sources.tables import UPDATE_SCHEMA, read_offer_days_csv
from slotplan.streaming import jobs as streaming
from tests.conftest import raw_frame


def _tables(spark, folder, parts, changes):
    """A small folder of tables whose feed is a folder of part files."""
    raw_frame(spark, [(str(c), f"{p}", "1", "1", "0", "0", "0", "1") for c in (1, 2) for p in range(5)]).write.parquet(f"{folder}/offer_days.parquet")
    at = [datetime(2026, 11, 3, h) for h in range(24)]
    rows = [(i, 1 + i % 2, str(i), "upsert", 0, 1, 0, 0, 0, 0, at[i % 24], at[i % 24]) for i in range(changes)]
    spark.createDataFrame(rows, UPDATE_SCHEMA).repartition(parts).write.parquet(f"{folder}/offer_day_updates.parquet")


@pytest.mark.parametrize("changes", [0, 8])
def test_streams_read_a_feed_of_part_files(spark, scratch, changes):
    _tables(spark, scratch, 3, changes)
    merged = catalog.eligibility_merge(spark, scratch)
    streamed = streaming.eligibility_stream(spark, scratch).select(merged.columns)
    assert sorted(streamed.collect()) == sorted(merged.collect())
    counted = streaming.update_counts_hourly(spark, scratch).collect()
    assert sum(r.changes for r in counted) == changes


def test_quoted_product_text_survives_csv(spark, scratch):
    product = 'UL-1 12" pipe, long'
    rows = raw_frame(spark, [("7", product, "1", "0", "0", "1", "0", "0"), ("8", "55", "1", "1", "1", "1", "1", "1")])
    export(rows, f"{scratch}/csv", "csv")
    assert sorted(read_offer_days_csv(spark, f"{scratch}/csv").collect()) == sorted(rows.collect())


def test_moment_is_read_as_utc(spark):
    rows = eligibility(raw_frame(spark, [("1", "5", "1", "0", "0", "0", "0", "0")]))
    change = (1, 1, "5", "delete", None, None, None, None, None, None)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    updates = spark.createDataFrame([change], ", ".join(UPDATE_SCHEMA.split(", ")[:10])).selectExpr(
        "*", "timestamp '2026-11-16 03:00:00Z' AS changed_at", "timestamp '2026-11-16 03:00:00Z' AS received_at"
    )
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert merge_eligibility(rows, updates, as_of="2026-11-16 02:00:00").count() == 1
            assert merge_eligibility(rows, updates, as_of="2026-11-16 04:00:00").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_flag_with_a_line_break_is_not_one(spark):
    from pyspark.sql import functions as F

    flags = spark.createDataFrame([("1",), ("01",), ("1\n",), ("1\r",)], "flag string")
    assert [r[0] for r in flags.select(parse_flag(F.col("flag"))).collect()] == [1, 1, 0, 0]
