"""The schedule pipeline: eligibility in, schedule and fitness out.

Plan shape for the default rule:

1. ``supply`` / ``roulette_profile``: one partially aggregated group-by per customer.
2. Lines and profile meet in a join on a balanced key, which shuffles the lines. Hot
   customers' profiles are broadcast and their lines spread over several keys (``plans.skew``).
3. Day picks are narrow column arithmetic on each joined line.
4. A schedule's fitness comes from a window over the same key, so the lines stay where they are.
   Hot customers' loads are aggregated on their own and broadcast. Queries that need only the
   fitness take it from one partial aggregation per customer.

Nothing is collected, cached or checkpointed. Each result is independent of partitioning and line
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_NAMES, day_name
from slotplan.operators.assign import DEFAULT_RANDOM_SEED, DEFAULT_ROULETTE_SEED, pick, with_draws
from slotplan.operators.metrics import assigned_fitness
from slotplan.operators.profile import roulette_profile, supply
from slotplan.plans.skew import (
    DEFAULT_ROWS_PER_TASK,
    KEY,
    attach_per_customer,
    customer_line_counts,
    hot_lines,
)


def _facts(elig: DataFrame, method: str, keys: list[str] | None = None) -> DataFrame:
    """What a pick needs to know of each customer (or ``keys``), with its line count."""
    return roulette_profile(supply(elig, keys), keys) if method == "assign" else customer_line_counts(elig, keys)


def _picked(rows: DataFrame, keep: list[str], method: str, random_seed: int, roulette_seed: int) -> DataFrame:
    """Lines with their customer's facts, each on its day: ``keep`` and day_id."""
    rows = with_draws(rows, method, random_seed, roulette_seed)
    return rows.select(*keep, pick(method, random_seed, roulette_seed, drawn=True).alias("day_id"))


def assigned_lines(
    elig: DataFrame,
    method: str = "assign",
    random_seed: int = DEFAULT_RANDOM_SEED,
    roulette_seed: int = DEFAULT_ROULETTE_SEED,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    keys: list[str] | None = None,
) -> DataFrame:
    """Assigned lines: customer_id (or ``keys``), _key (the balanced join key), product, day_id."""
    rows = attach_per_customer(elig, _facts(elig, method, keys), rows_per_task, keys=keys)
    return _picked(rows, [*(keys or ["customer_id"]), KEY, "product"], method, random_seed, roulette_seed)


def assign_days(elig: DataFrame, method: str = "assign", **options) -> DataFrame:
    """One day id per eligible row: customer_id, product, day_id."""
    return assigned_lines(elig, method, **options).drop(KEY)


def fitness_of(elig: DataFrame, method: str = "assign", keys: list[str] | None = None, **options) -> DataFrame:
    """Per-customer fitness of a pick method, without materialising the schedule rows.

    With ``keys``, customer_id among them, each of their values is a schedule of its own, for instance a customer's at
    one of several dates.
    """
    return assigned_fitness(assigned_lines(elig, method, keys=keys, **options), keys).drop("n_lines")


def schedule_days(elig: DataFrame, method: str = "assign", **options) -> DataFrame:
    """CustomerId, product, day (name): the schedule without its fitness column.

    Reports that only count or list days need no fitness join-back, so they start here and save
    the load aggregation and the second join.
    """
    assigned = assigned_lines(elig, method, **options)
    return assigned.select(
        F.col("customer_id").alias("CustomerId"), "product", day_name(F.col("day_id")).alias("day")
    )


def build_schedule(
    elig: DataFrame,
    method: str = "assign",
    random_seed: int = DEFAULT_RANDOM_SEED,
    roulette_seed: int = DEFAULT_ROULETTE_SEED,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """The schedule: CustomerId, product, day (name), fitness, one row per eligible row."""
    facts, seeds = _facts(elig, method), (random_seed, roulette_seed)
    rows = _picked(attach_per_customer(elig, facts, rows_per_task), ["customer_id", KEY, "product"], method, *seeds)
    # All lines of an ordinary customer share one key and so one window. A hot customer's lines are
    # spread over several; its fitness is the broadcast one.
    together = Window.partitionBy("customer_id", KEY)
    loads = [F.count_if(F.col("day_id") == i).over(together) for i in range(1, len(DAY_NAMES) + 1)]
    rows = rows.select("customer_id", "product", "day_id", F.greatest(*loads).cast("int").alias("_near"))
    hot = assigned_fitness(_picked(hot_lines(elig, facts, rows_per_task), ["customer_id"], method, *seeds))
    return rows.join(F.broadcast(hot.drop("n_lines")), "customer_id", "left").select(
        F.col("customer_id").alias("CustomerId"),
        "product",
        day_name(F.col("day_id")).alias("day"),
        F.coalesce("fitness", "_near").alias("fitness"),
    )


def roulette_days(
    elig: DataFrame,
    seed: int = DEFAULT_ROULETTE_SEED,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Roulette day for rows valid on all of their customer's m > 1 open days."""
    from slotplan.functions.days import flag_sum
    from slotplan.functions.draws import draw_units
    from slotplan.operators.profile import roulette_pick

    rows = attach_per_customer(elig, roulette_profile(supply(elig)), rows_per_task)
    rows = rows.select("*", draw_units(seed, F.col("customer_id"), F.col("product")).alias("_n"))
    wheel = roulette_pick(F.col("_n"))
    return rows.where((flag_sum() == F.col("m")) & (F.col("m") > 1)).select(
        "customer_id", "product", wheel.alias("day_id")
    )
