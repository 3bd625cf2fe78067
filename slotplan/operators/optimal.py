"""The best possible schedule, for comparison with the heuristic.

**Optimal fitness.** Rows valid on the same set of days are interchangeable, so a customer is
described by at most 63 *types* (a 6-bit day mask and a row count). By Hall's theorem a schedule
with busiest day at most f exists exactly when, for every non-empty day set X, the rows whose
valid days all lie in X fit: N_X <= f * |X|. The optimum is therefore
max over X of ceil(N_X / |X|). One pass over a customer's rows counts all 63 N_X, so nothing is multiplied
by the number of sets.

**Optimal schedule.** ``placement`` finds how many rows of each type go to each day and hands the
rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import day_mask, day_name
from slotplan.operators.placement import hand_out_lightest
from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK

ALL_DAYS_MASK = 63
COPIES_AT_ONCE = 10_000


def optimal_fitness(elig: DataFrame) -> DataFrame:
    """Lowest reachable busiest-day load per customer (the Hall bound)."""
    # A customer's lines are brought together first, split where they are too many for one task. So a task counts few
    # customers, however the lines are ordered and however many it reads.
    lines = elig.select("customer_id", day_mask().alias("mask")).hint("rebalance", "customer_id")
    sets = range(1, ALL_DAYS_MASK + 1)
    counts = lines.groupBy("customer_id").agg(*[F.count_if(F.col("mask").bitwiseOR(x) == x).alias(f"n_{x}") for x in sets])
    need = [F.expr(f"(n_{x} + {x.bit_count() - 1}) div {x.bit_count()}") for x in sets]
    return counts.select("customer_id", F.greatest(*need).cast("int").alias("optimal_fitness"))


def schedule_rows(placed: DataFrame, *more: str) -> DataFrame:
    """Placed rows as a schedule: CustomerId, product, day, fitness and ``more`` columns, copies written out."""
    # Copies come in runs of bounded length, so no array grows with their number.
    runs = placed.withColumn("_done", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES_AT_ONCE))))
    run = F.least(F.col("n") - F.col("_done"), F.lit(COPIES_AT_ONCE)).cast("int")
    return runs.select(
        F.col("customer_id").alias("CustomerId"),
        "product",
        F.explode(F.array_repeat(day_name(F.col("day_id")), run)).alias("day"),
        "fitness",
        *more,
    )


def counted_lines(elig: DataFrame) -> DataFrame:
    """Eligibility rows with equal product and valid days, counted, for placement without preferred days."""
    lines = elig.groupBy("customer_id", "product", day_mask().alias("mask")).agg(F.count(F.lit(1)).alias("copies"))
    return lines.withColumn("prefer", F.lit(0))


def optimal_schedule(elig: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """A schedule reaching every customer's optimal fitness: CustomerId, product, day, fitness."""
    lines = counted_lines(elig)
    return schedule_rows(hand_out_lightest(lines, rows_per_task))


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the typed ``eligibility`` relation.

OPTIMAL_FITNESS_SQL = """
WITH types AS (
  SELECT customer_id,
         (monday + 2 * tuesday + 4 * wednesday + 8 * thursday + 16 * friday + 32 * saturday) AS mask,
         count(*) AS n
  FROM eligibility GROUP BY ALL),
sets AS (SELECT unnest(range(1, 64)) AS x),
per_set AS (
  SELECT customer_id, x, sum(n) AS n_x
  FROM types JOIN sets ON (mask & x) = mask
  GROUP BY customer_id, x)
SELECT customer_id, max((n_x + bit_count(x::INTEGER) - 1) // bit_count(x::INTEGER))::INTEGER AS optimal_fitness
FROM per_set GROUP BY customer_id
"""
