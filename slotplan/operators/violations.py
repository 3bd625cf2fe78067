"""Check a plan against eligibility: every eligible product offered once, on a valid day.

A *pair* is (customer id, exact product text). An eligible pair's valid days are the union over
its eligibility rows. Reasons, one output row per pair and reason that holds:

* ``missing``: eligible pair with no plan row;
* ``duplicate``: pair with more than one plan row;
* ``not_eligible``: planned pair absent from eligibility;
* ``invalid_day``: eligible pair with a plan row whose day is unrecognised or not valid for it.

Both sides are aggregated to one row per pair before a single full outer join on the pair, so a
customer with many products spreads over many join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import day_mask

VIOLATION_REASONS = ["missing", "duplicate", "not_eligible", "invalid_day"]


def plan_violations(elig: DataFrame, plan: DataFrame) -> DataFrame:
    """Violations of ``plan`` (customer_id, product, day_id; NULL day_id = unrecognised day)."""
    eligible = elig.groupBy("customer_id", "product").agg(F.bit_or(day_mask()).alias("_valid"))
    bit = F.call_function("shiftleft", F.lit(1), F.col("day_id") - 1)
    planned = plan.groupBy("customer_id", "product").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.bit_or(F.when(F.col("day_id").isNotNull(), bit)), F.lit(0)).alias("_days"),
        F.count_if(F.col("day_id").isNull()).alias("_unknown"),
    )
    pairs = eligible.join(planned, ["customer_id", "product"], "full")
    is_eligible = F.col("_valid").isNotNull()
    is_planned = F.col("_n").isNotNull()
    wrong_day = ((F.col("_days").bitwiseAND(F.bitwise_not(F.col("_valid")))) != 0) | (F.col("_unknown") > 0)
    reasons = F.array(
        F.when(is_eligible & ~is_planned, F.lit("missing")),
        F.when(is_planned & (F.col("_n") > 1), F.lit("duplicate")),
        F.when(is_planned & ~is_eligible, F.lit("not_eligible")),
        F.when(is_eligible & is_planned & wrong_day, F.lit("invalid_day")),
    )
    return pairs.select("customer_id", "product", F.explode(F.array_compact(reasons)).alias("reason"))


def schedule_violations(elig: DataFrame, schedule: DataFrame) -> DataFrame:
    """Violations of a built schedule (CustomerId, product, day name)."""
    from slotplan.functions.days import day_id_of_name

    plan = schedule.select(
        F.col("CustomerId").alias("customer_id"), "product", day_id_of_name(F.col("day")).alias("day_id")
    )
    return plan_violations(elig, plan)


# DuckDB statements: violations of ``plan(customer_id, product, day_id)`` against
# ``eligibility``.
PLAN_VIOLATIONS_SQL = """
WITH e AS (
  SELECT customer_id, product,
         bit_or(monday + 2 * tuesday + 4 * wednesday + 8 * thursday + 16 * friday + 32 * saturday) AS valid
  FROM eligibility GROUP BY ALL),
p AS (
  SELECT customer_id, product, count(*) AS n,
         coalesce(bit_or(CASE WHEN day_id IS NOT NULL THEN 1 << (day_id - 1) END), 0) AS days,
         count(*) FILTER (WHERE day_id IS NULL) AS unknown
  FROM plan GROUP BY ALL),
j AS (
  SELECT coalesce(e.customer_id, p.customer_id) AS customer_id, coalesce(e.product, p.product) AS product,
         valid, n, days, unknown
  FROM e FULL JOIN p ON e.customer_id = p.customer_id AND e.product = p.product)
SELECT customer_id, product, 'missing' AS reason FROM j WHERE valid IS NOT NULL AND n IS NULL
UNION ALL SELECT customer_id, product, 'duplicate' FROM j WHERE n > 1
UNION ALL SELECT customer_id, product, 'not_eligible' FROM j WHERE n IS NOT NULL AND valid IS NULL
UNION ALL SELECT customer_id, product, 'invalid_day' FROM j
  WHERE valid IS NOT NULL AND n IS NOT NULL AND ((days & ~valid) <> 0 OR unknown > 0)
"""
