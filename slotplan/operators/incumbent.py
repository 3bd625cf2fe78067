"""Import and score the company's existing plan.

The plan names days as free text. A day is recognised when, trimmed of spaces and compared without
case, it is one of Monday..Saturday; it then counts under its canonical name. NULL, Sunday and any
other text are not recognised: such rows are set aside with the reason ``bad_day`` and take no
part in loads or fitness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_NAMES, day_id_of_name, recognized_day
from slotplan.operators.calendar import weekly_calendar
from slotplan.operators.metrics import customer_fitness, day_load, score
from slotplan.operators.violations import plan_violations

BAD_DAY = "bad_day"


def with_day_id(plan: DataFrame) -> DataFrame:
    """Plan rows with day_id 1..6 for recognised days and NULL otherwise."""
    return plan.select("customer_id", "product", day_id_of_name(recognized_day(F.col("day"))).alias("day_id"))


def clean_plan(plan: DataFrame) -> DataFrame:
    """Rows with a recognised day: CustomerId, product, canonical day name."""
    return plan.select(
        F.col("customer_id").alias("CustomerId"), "product", recognized_day(F.col("day")).alias("day")
    ).where(F.col("day").isNotNull())


def plan_quarantine(plan: DataFrame) -> DataFrame:
    """Rows whose day is not recognised, unchanged, with reason ``bad_day``."""
    return plan.where(recognized_day(F.col("day")).isNull()).select(
        "customer_id", "product", "day", F.lit(BAD_DAY).alias("reason")
    )


def incumbent_fitness(plan: DataFrame) -> DataFrame:
    """Busiest-day load per customer, counting recognised rows only (repeats count again)."""
    assigned = with_day_id(plan).where(F.col("day_id").isNotNull())
    return customer_fitness(day_load(assigned))


def incumbent_score(plan: DataFrame) -> DataFrame:
    """Mean incumbent fitness over its customers."""
    return score(incumbent_fitness(plan), "incumbent_score")


def incumbent_violations(plan: DataFrame, elig: DataFrame) -> DataFrame:
    """Missing, repeated, ineligible and wrong-day offers of the existing plan."""
    return plan_violations(elig, with_day_id(plan))


def incumbent_calendar(plan: DataFrame) -> DataFrame:
    """Calendar of the recognised plan rows; fitness is the largest day count."""
    return weekly_calendar(clean_plan(plan))


# DuckDB statements over ``incumbent_plan``.
_RECOGNIZED_SQL = (
    "CASE lower(trim(day)) "
    + " ".join(f"WHEN '{d.lower()}' THEN '{d}'" for d in DAY_NAMES)
    + " END"
)
INCUMBENT_PLAN_CLEAN_SQL = f"""
SELECT customer_id AS CustomerId, product, {_RECOGNIZED_SQL} AS day
FROM incumbent_plan WHERE {_RECOGNIZED_SQL} IS NOT NULL
"""
INCUMBENT_FITNESS_SQL = f"""
SELECT customer_id, max(n)::INTEGER AS fitness FROM (
  SELECT customer_id, {_RECOGNIZED_SQL} AS d, count(*) AS n
  FROM incumbent_plan WHERE {_RECOGNIZED_SQL} IS NOT NULL GROUP BY ALL) t
GROUP BY customer_id
"""
INCUMBENT_SCORE_SQL = f"SELECT avg(fitness)::DOUBLE AS incumbent_score FROM ({INCUMBENT_FITNESS_SQL}) f"
INCUMBENT_PLAN_SQL = f"""
SELECT customer_id, product,
       CASE {_RECOGNIZED_SQL} """ + " ".join(f"WHEN '{d}' THEN {i}" for i, d in enumerate(DAY_NAMES, 1)) + """ END AS day_id
FROM incumbent_plan
"""
