"""Spread a company's offers evenly over the weekdays without making any customer's busiest day heavier.

For one customer, the loads of the six days that its rows allow within its daily limit are described by one number for
each set of days: the fewest rows that must lie on these days. Loads are possible exactly when they sum to the number of
rows and no set of days has fewer than it must. The same holds for any group of customers with the sums of these
numbers, and possible loads of a group can always be divided among its members, in whole rows.

So the work is done in three steps. Each bucket of customers adds up its 64 numbers. From their sums follow the most level
loads for the company, which are divided among the buckets. Each bucket divides its loads among its customers, and each
customer places its rows. Only 64 numbers of a bucket ever leave it, and the result reaches the lowest possible load of
the busiest weekday.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.operators import placement
from slotplan.operators.optimal import counted_lines, schedule_rows
from slotplan.operators.placement import (
    ENDS_SCHEMA, N_DAYS, N_SETS, SET_SIZES, allocate, hand_out, lightest, numbered, row_types, rows_within,
)
from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK

CUSTOMERS_PER_BUCKET = 50_000  # a bucket needs about 1 KB a customer in one task


def least_rows(inside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each set of days, the fewest rows that must lie on them when no day takes more than ``limits``.

    ``inside`` has, for each customer (or group) and set, the rows that can't lie elsewhere.
    """
    least = inside.copy()
    for day in range(N_DAYS):
        pairs = least.reshape(len(least), -1, 2, 1 << day)
        # What the set with this day must hold, less what the day itself can take.
        np.maximum(pairs[:, :, 0], pairs[:, :, 1] - limits[:, None, None], out=pairs[:, :, 0])
    return least


def between(least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Day loads whose sum over each set of days lies between the two bounds of that set.

    Exists in whole numbers because the lower bounds are supermodular and the upper ones submodular. One day after the
    other gets the middle of what leaves the other days a choice.
    """
    loads = np.zeros((len(least), N_DAYS), np.int64)
    for day in reversed(range(N_DAYS)):
        (low, low_with), (high, high_with) = np.split(least, 2, axis=1), np.split(most, 2, axis=1)
        from_, to = (low_with - high).max(axis=1), (high_with - low).min(axis=1)
        load = (from_ + to) // 2
        loads[:, day] = load
        least, most = np.maximum(low, low_with - load[:, None]), np.minimum(high, high_with - load[:, None])
    return loads


def over_sets(loads: np.ndarray) -> np.ndarray:
    """Sum of the loads over each set of days."""
    return loads @ (np.arange(N_SETS) >> np.arange(N_DAYS)[:, None] & 1)


def most_level(least: np.ndarray) -> np.ndarray:
    """Possible loads of a group with the lightest busiest day."""
    total = least[-1]
    busiest = int((-(-least[1:] // SET_SIZES[1:])).max())
    least = least_rows(least[None], np.array([busiest]))
    return between(least, total - least[:, ::-1])[0]


def divide(loads: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Divide a group's loads among its members, whose fewest rows by set of days are the rows of ``least``.

    Members are joined in pairs, pairs in pairs and so on; then the loads are split on the way back.
    """
    levels = [least]
    while len(levels[-1]) > 1:
        last = levels[-1]
        if len(last) % 2:
            last = levels[-1] = np.vstack([last, np.zeros((1, N_SETS), np.int64)])
        levels.append(last[::2] + last[1::2])
    loads = loads[None]
    for members in reversed(levels[:-1]):
        loads = loads[: len(members) // 2]  # without the loads of a member that was made up for a pair
        left = between(members[::2], over_sets(loads) - members[1::2])
        loads = np.stack([left, loads - left], axis=1).reshape(-1, N_DAYS)
    return loads[: len(least)]


def _customers(frame: pd.DataFrame) -> tuple[pd.DataFrame, tuple, np.ndarray, np.ndarray]:
    frame = frame.sort_values(placement.TYPE, ignore_index=True)
    types = numbered(frame)
    inside = rows_within(types[0], types[1], types[3])
    fitness = lightest(inside)
    return frame, types, fitness, least_rows(inside, fitness)


def _bucket_least(frame: pd.DataFrame) -> pd.DataFrame:
    least = _customers(frame)[3].sum(axis=0)
    return pd.DataFrame({"bucket": frame["bucket"].iloc[:1], "least": [least.tolist()]})


def levelled_placement(types: DataFrame, customers_per_bucket: int = CUSTOMERS_PER_BUCKET) -> DataFrame:
    """For each type, how many rows go to which day when weekdays are as level as the lightest schedules allow."""
    for module in (placement, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    spark = types.sparkSession
    customers = types.agg(F.count_distinct("customer_id")).first()[0]
    buckets = max(1, -(-customers // customers_per_bucket))
    types = types.withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int"))
    sums = types.groupBy("bucket").applyInPandas(_bucket_least, "bucket int, least array<long>")
    sums = sums.orderBy("bucket").toPandas()  # 64 numbers for each bucket
    if sums.empty:
        return spark.createDataFrame([], ENDS_SCHEMA)
    least = np.array(sums["least"].tolist(), np.int64)
    loads = divide(most_level(least.sum(axis=0)), least)
    shared = spark.sparkContext.broadcast(dict(zip(sums["bucket"].tolist(), loads.tolist())))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame, (owner, mask, prefer, n), fitness, least = _customers(frame)
        limits = divide(np.array(shared.value[int(frame["bucket"].iloc[0])]), least)
        out = frame[placement.TYPE].assign(fitness=fitness[owner])
        out[placement.END_COLUMNS] = np.cumsum(allocate(owner, mask, prefer, n, limits), axis=1)
        return out

    return types.groupBy("bucket").applyInPandas(place, ENDS_SCHEMA)


def staff_levelled_schedule(
    elig: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK, customers_per_bucket: int = CUSTOMERS_PER_BUCKET
) -> DataFrame:
    """A schedule with the lightest busiest day for every customer and, among such, for the company.

    Returns CustomerId, product, day and fitness, one row for each eligibility row.
    """
    lines = counted_lines(elig)
    return schedule_rows(hand_out(lines, levelled_placement(row_types(lines), customers_per_bucket), rows_per_task))
