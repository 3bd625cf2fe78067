"""Eligibility over time, and the schedule's score on every day of it.

``eligibility_history`` turns the drop and the change feed into periods of validity. Changes may arrive in any order and
more than once; only their own times count.

``daily_score`` follows the schedule's score without scheduling everyone again for each day. A customer's schedule depends
on its own rows alone, so it is computed once for the drop and once for each date on which the customer's rows changed.
A row moves once, to the day profiles of all these dates, and is placed for each of them there. What the schedule adds to
or takes from the company's totals is then summed by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotplan.functions.days import DAY_COLUMNS, flag_sum
from slotplan.functions.draws import draw_units
from slotplan.operators.assign import DEFAULT_RANDOM_SEED, DEFAULT_ROULETTE_SEED, RANDOM_UNITS, ROULETTE_UNITS, pick
from slotplan.operators.changes import PAIR
from slotplan.operators.eligibility import ELIGIBILITY_COLUMNS
from slotplan.operators.metrics import assigned_fitness
from slotplan.operators.profile import CUT_COLUMNS, SUPPLY_COLUMNS, roulette_profile
from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK, attach_known, attach_per_customer
from slotplan.sources.sinks import stored

BEFORE_ALL = -(1 << 31)  # day number of the state that the drop describes


def utc_day(moment: Column) -> Column:
    """Days from 1970-01-01 to a moment's date in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")


def changes_with_next(updates: DataFrame) -> DataFrame:
    """The change that counts at each moment of a customer product, with ``until``, the moment of the next one.

    Changes are split by date, and only those of one date are sorted together, so a product that changes all the time is
    not sorted in one task.
    """
    state = F.struct("change_id", "op", *DAY_COLUMNS)
    changes = updates.groupBy(*PAIR, "changed_at").agg(F.max(state).alias("_state"))
    changes = changes.withColumn("_day", utc_day(F.col("changed_at")))
    days = changes.groupBy(*PAIR, "_day").agg(F.min("changed_at").alias("_first"))
    later = days.select(*PAIR, "_day", F.lead("_first").over(Window.partitionBy(*PAIR).orderBy("_day")).alias("_later"))
    same_day = Window.partitionBy(*PAIR, "_day").orderBy("changed_at")
    changes = changes.withColumn("_next", F.lead("changed_at").over(same_day)).join(later, [*PAIR, "_day"])
    return changes.select(*PAIR, "_state.*", "changed_at", F.coalesce("_next", "_later").alias("until"))


def eligibility_history(elig: DataFrame, updates: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Eligibility rows with the period in which they held: valid_from (included) and valid_to (excluded).

    Rows of the drop have no valid_from. A period without valid_to still lasts. An upsert that repeats the flags starts a
    new period.
    """
    changes = changes_with_next(updates)
    flags = [F.when(F.col(c) == 1, F.lit(1)).otherwise(F.lit(0)).alias(c) for c in DAY_COLUMNS]
    upserts = changes.where(F.col("op") == "upsert").select(
        *PAIR, *flags, F.col("changed_at").alias("valid_from"), F.col("until").alias("valid_to")
    )
    first = updates.groupBy(*PAIR).agg(F.min("changed_at").alias("valid_to"))
    dropped = attach_known(elig, first, "valid_to", PAIR, rows_per_task)
    dropped = dropped.select(*ELIGIBILITY_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return dropped.unionByName(upserts.where(flag_sum() > 0))


def supply_by_day(history: DataFrame) -> DataFrame:
    """Each customer's supply, as ``profile.supply`` gives it, on every day number on which rows begin or end.

    ``history`` has eligibility rows with ``_from`` and ``_to``, the first day on which a row holds and on which it no longer
    does. Only beginnings and ends are counted, not the days between.
    """
    turns = F.array(*[F.struct(F.col(c).alias("day"), F.lit(sign).alias("sign")) for c, sign in (("_from", 1), ("_to", -1))])
    turns = history.select("customer_id", *DAY_COLUMNS, F.inline(turns)).where(F.col("day").isNotNull())
    steps = turns.groupBy("customer_id", "day").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(s) for c, s in zip(DAY_COLUMNS, SUPPLY_COLUMNS)],
        F.sum("sign").alias("n_lines"),
    )
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(c).over(so_far).alias(c) for c in (*SUPPLY_COLUMNS, "n_lines")]
    return steps.select("customer_id", "day", *sums).withColumn("total", F.expr(" + ".join(SUPPLY_COLUMNS)))


def daily_score(elig: DataFrame, updates: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The schedule's score at the end of each UTC date with changes: date, customers, total_fitness, score.

    All changes before the midnight that ends a date apply, whenever they arrived. The score is null without customers.
    Needs ``spark.checkpoint.dir``.
    """
    history = eligibility_history(elig, updates, rows_per_task)
    starts = F.coalesce(utc_day(F.col("valid_from")), F.lit(BEFORE_ALL))
    history = history.select(*ELIGIBILITY_COLUMNS, starts.alias("_from"), utc_day(F.col("valid_to")).alias("_to"))
    history = history.where(F.col("_to").isNull() | (F.col("_from") < F.col("_to")))  # else gone by midnight
    history = stored(history.where(F.col("customer_id").isNotNull()), "day-history")

    keys = ["customer_id", "day"]
    states = supply_by_day(history)
    # At most one entry for each date of the feed. A customer's size is the number of rows to place on all its dates.
    wheels = F.collect_list(F.struct("day", "m", *CUT_COLUMNS)).alias("_wheels")
    facts = roulette_profile(states, keys).groupBy("customer_id").agg(F.sum("n_lines").alias("n_lines"), wheels)
    facts = stored(facts, "day-wheels")
    # A row's draws are the same on all dates, and it is only repeated after it has moved.
    draws = [
        F.when(flag_sum() > 1, draw_units(seed, F.col("customer_id"), F.col("product"))).alias(units)
        for seed, units in ((DEFAULT_RANDOM_SEED, RANDOM_UNITS), (DEFAULT_ROULETTE_SEED, ROULETTE_UNITS))
    ]
    rows = attach_per_customer(history, facts, rows_per_task).select("*", *draws)
    rows = rows.select("customer_id", *DAY_COLUMNS, RANDOM_UNITS, ROULETTE_UNITS, "_from", "_to", F.inline("_wheels"))
    rows = rows.where((F.col("day") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("day") < F.col("_to"))))
    picked = pick("assign", DEFAULT_RANDOM_SEED, DEFAULT_ROULETTE_SEED, drawn=True)
    fitness = assigned_fitness(rows.select(*keys, picked.alias("day_id")), keys)

    # A change can leave a customer without rows.
    gone = states.where("n_lines = 0").select(*keys, F.lit(0).alias("here"), F.lit(0).alias("fitness"))
    steps = fitness.select(*keys, F.lit(1).alias("here"), "fitness").unionByName(gone)
    steps = steps.select(*keys, *[F.col(c).cast("long").alias(c) for c in ("here", "fitness")])
    previous = Window.partitionBy("customer_id").orderBy("day")
    steps = steps.select("day", *[(F.col(c) - F.lag(c, 1, 0).over(previous)).alias(c) for c in ("here", "fitness")])
    # Dates whose changes alter nothing count too.
    dates = updates.select(utc_day(F.col("changed_at")).alias("day")).where("day is not null").distinct()
    steps = steps.unionByName(dates.select("day", *[F.lit(0).cast("long").alias(c) for c in ("here", "fitness")]))
    steps = steps.groupBy("day").agg(F.sum("here").alias("here"), F.sum("fitness").alias("fitness"))

    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a date
    totals = steps.select(
        "day", F.sum("here").over(so_far).alias("customers"), F.sum("fitness").over(so_far).alias("total_fitness")
    )
    return totals.where(F.col("day") > BEFORE_ALL).select(
        F.date_from_unix_date("day").alias("date"),
        "customers",
        "total_fitness",
        F.try_divide(F.col("total_fitness").cast("double"), F.col("customers")).alias("score"),
    )
