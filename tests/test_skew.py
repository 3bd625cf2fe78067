"""The balanced join really spreads a hot customer, and splitting changes no result."""

from collections import Counter

from pyspark.sql import functions as F

from slotplan import catalog
from slotplan.operators import compare as cmp
from slotplan.operators import eligibility as el
from slotplan.operators import profile as pf
from slotplan.plans.schedule import build_schedule
from slotplan.plans.skew import attach_per_customer, mark_rows

# The largest account of the test tables (a chain with its own item codes).
CHAIN = 4000000007


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_shuffle_on_customer_and_part(spark, sf_small):
    plan = executed_plan(catalog.offer_schedule(spark, sf_small))
    assert "SortMergeJoin [customer_id" in plan
    assert plan.count("_part") > 0
    for line in plan.splitlines():
        if "SortMergeJoin" in line:
            assert "_part" in line.split("],")[0], line


def test_schedule_moves_the_lines_once(spark, sf_small):
    schedule = build_schedule(el.eligibility(catalog.raw_offer_days(spark, sf_small)))
    schedule.collect()
    plan = schedule._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in plan and "ExistingRDD" not in plan
    # The balanced key deals out the lines and the facts they meet; the window needs no exchange.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "_part" in line]
    assert len(exchanges) == 2 and plan.count("Window [") == 1


def test_hot_customer_lines_spread_over_partitions(spark, sf_small):
    elig = el.eligibility(catalog.raw_offer_days(spark, sf_small))
    n_chain = elig.where(F.col("customer_id") == CHAIN).count()
    joined = attach_per_customer(elig, pf.roulette_profile(pf.supply(elig)), rows_per_task=50)
    chain = joined.where(F.col("customer_id") == CHAIN)
    assert n_chain > 200
    # Lines of the hot customer carry many join parts; customers within one task carry part 0.
    assert chain.select("_part").distinct().count() > 5
    assert joined.where((F.col("n_lines") <= 50) & (F.col("_part") != 0)).count() == 0
    assert joined.where((F.col("n_lines") > 50) & (F.col("_part") == 0)).count() == 0
    # Without AQE folding the tiny test shuffle into one partition, the parts land in many tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Tag the task before filtering, so the filter is not pushed below the join.
        tagged = joined.select("customer_id", F.spark_partition_id().alias("p"))
        parts = tagged.where(F.col("customer_id") == CHAIN).groupBy("p").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 1
    assert max(r["count"] for r in parts) < n_chain


def test_split_results_equal_unsplit(spark, sf_small):
    elig = el.eligibility(catalog.raw_offer_days(spark, sf_small))
    assert Counter(build_schedule(elig, rows_per_task=50).collect()) == Counter(build_schedule(elig).collect())
    runs = [("a", "assign", 75, 42), ("r", "random", 75, 42)]
    assert Counter(cmp.fitness_by_run(elig, runs, rows_per_task=50).collect()) == Counter(
        cmp.fitness_by_run(elig, runs).collect()
    )


def test_large_group_of_copies_is_spread_and_merged_alike(spark):
    from datetime import datetime

    from slotplan.operators import changes as ch
    from slotplan.plans.skew import customer_line_counts
    from tests.conftest import raw_frame

    # Made-up lines: one customer product repeated 400 times, read from four partitions.
    copies = [("7", "A", "1", "0", "1", "0", "0", "0")] * 400
    others = [("7", f"p{i}", "0", "1", "0", "0", "0", "1") for i in range(30)]
    raw = raw_frame(spark, copies + others).repartition(4)
    elig = el.eligibility(raw)
    keys = ["customer_id", "product"]
    joined = attach_per_customer(elig, customer_line_counts(elig, keys), rows_per_task=50, keys=keys)
    assert joined.where(F.col("product") == "A").select("_part").distinct().count() > 1
    change = [(1, 7, "p3", "delete", None, None, None, None, None, None, datetime(2026, 11, 3), datetime(2026, 11, 3))]
    updates = spark.createDataFrame(
        change,
        "change_id bigint, customer_id bigint, product string, op string, monday int, tuesday int, "
        "wednesday int, thursday int, friday int, saturday int, changed_at timestamp, received_at timestamp",
    )
    split = Counter(ch.merge_eligibility(elig, updates, rows_per_task=50).collect())
    plain = Counter(ch.merge_eligibility(elig, updates).collect())
    assert split == plain and sum(split.values()) == 429


def test_marking_moves_no_facts_of_rows_without_a_partner(spark):
    rows = spark.createDataFrame([(i, "a") for i in range(20)] + [(1, "a"), (None, "a")], "customer_id long, product string")
    marked = spark.createDataFrame([(1,), (1,), (50,), (None,)], "customer_id long")
    for limit in (1, 100):
        found = mark_rows(rows, marked, ["customer_id"], limit)
        assert sorted(r.customer_id for r in found.where("_marked").collect()) == [1, 1] and found.count() == 22
    joins = found._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins == 2  # one for large keys, one for the others
