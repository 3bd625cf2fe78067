"""Bring an existing plan up to date with current eligibility, disturbing customers as little as needed.

Both operators schedule each customer product once. Its valid days are the union over its eligibility rows, and its
planned days are those that the plan names and that are still valid.

* ``repair_plan`` narrows the valid days of planned products to their planned days, and spreads what is left to choose.
* ``least_change_schedule`` may use all valid days, makes every busiest day as light as possible, and among such
  schedules keeps as many products as possible on a planned day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import day_id_of_name, day_mask
from slotplan.operators.changes import PAIR
from slotplan.operators.optimal import schedule_rows
from slotplan.operators.placement import hand_out_lightest
from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK


def planned_pairs(elig: DataFrame, plan: DataFrame) -> DataFrame:
    """Eligible customer products with their valid and their planned days.

    ``plan`` is a cleaned plan (CustomerId, product, day). Returns customer_id, product, valid (mask), planned (mask of
    planned days, valid or not; 0 if the plan lacks the product).
    """
    valid = elig.groupBy(*PAIR).agg(F.bit_or(day_mask()).alias("valid"))
    day = F.call_function("shiftleft", F.lit(1), day_id_of_name(F.col("day")) - 1)
    planned = plan.groupBy(F.col("CustomerId").alias("customer_id"), "product").agg(F.bit_or(day).alias("planned"))
    # Both sides have one row for each customer product, so no key is large.
    return valid.join(planned, PAIR, "left").select(*PAIR, "valid", F.coalesce("planned", F.lit(0)).alias("planned"))


def repair_plan(elig: DataFrame, plan: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The plan for current eligibility, moving only products whose planned days are no longer valid.

    Returns CustomerId, product, day, fitness (the lowest busiest day that these limits allow) and change: ``kept``,
    ``moved`` or ``added``. Planned products that are no longer eligible are dropped.
    """
    still = F.col("valid").bitwiseAND(F.col("planned"))
    change = F.when(still > 0, "kept").when(F.col("planned") > 0, "moved").otherwise("added")
    lines = planned_pairs(elig, plan).select(
        *PAIR,
        F.when(still > 0, still).otherwise(F.col("valid")).alias("mask"),
        F.lit(0).alias("prefer"),
        F.lit(1).cast("long").alias("copies"),
        change.alias("change"),
    )
    return schedule_rows(hand_out_lightest(lines, rows_per_task), "change")


def least_change_schedule(elig: DataFrame, plan: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The schedule with the lightest busiest days that keeps most products on a planned day.

    Returns CustomerId, product, day, fitness and kept: whether the day is one that the plan has for the product.
    """
    lines = planned_pairs(elig, plan).select(
        *PAIR,
        F.col("valid").alias("mask"),
        F.col("valid").bitwiseAND(F.col("planned")).alias("prefer"),
        F.lit(1).cast("long").alias("copies"),
    )
    placed = hand_out_lightest(lines, rows_per_task)
    kept = F.col("prefer").bitwiseAND(F.call_function("shiftleft", F.lit(1), F.col("day_id") - 1)) > 0
    return schedule_rows(placed.withColumn("kept", kept), "kept")
