"""Weekly calendar view of a schedule: one row per customer, one column per weekday.

Each day column lists that day's products sorted by Unicode code point (Spark compares strings by
their UTF-8 bytes, which orders code points the same way) and joined by ',' without spaces, or
'-' when the day is empty. Everything is one aggregation per customer; its output row is
inherently as large as the customer's product list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotplan.functions.days import DAY_NAMES
from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK

EMPTY_DAY = "-"
RANGE_SAMPLES = 100


def weekly_calendar(schedule: DataFrame) -> DataFrame:
    """CustomerId, Monday..Saturday product lists and fitness.

    ``schedule`` has CustomerId, product and day (canonical name). When it has a fitness column
    that value is reported; otherwise fitness is the largest day count of the customer's rows.
    """
    lists = [
        F.array_sort(F.collect_list(F.when(F.col("day") == d, F.col("product")))).alias(d) for d in DAY_NAMES
    ]
    counts = [F.count(F.when(F.col("day") == d, F.lit(1))).alias(f"_n{i}") for i, d in enumerate(DAY_NAMES)]
    has_fitness = "fitness" in schedule.columns
    extra = [F.max("fitness").cast("int").alias("fitness")] if has_fitness else counts
    agg = schedule.groupBy("CustomerId").agg(*lists, *extra)
    fitness = (
        F.col("fitness")
        if has_fitness
        else reduce(lambda a, b: F.greatest(a, b), [F.col(f"_n{i}") for i in range(6)]).cast("int")
    )
    return agg.select(
        "CustomerId",
        *[
            F.when(F.size(F.col(d)) == 0, F.lit(EMPTY_DAY)).otherwise(F.array_join(F.col(d), ",")).alias(d)
            for d in DAY_NAMES
        ],
        fitness.alias("fitness"),
    )


def _product_ranges(schedule: DataFrame, rows_per_task: int) -> DataFrame:
    """For customers with more rows than one task should sort: CustomerId and the products at which ranges begin.

    The limits are every hundredth product of a sample by hash, about one for each ``rows_per_task`` rows. They depend on
    the products alone, so every reading of the schedule is cut alike.
    """
    hot = schedule.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task)
    every = max(1, rows_per_task // RANGE_SAMPLES)
    sampled = schedule.join(F.broadcast(hot), "CustomerId", "left_semi").where(F.pmod(F.xxhash64("product"), F.lit(every)) == 0)
    products = sampled.groupBy("CustomerId").agg(F.array_sort(F.collect_set("product")).alias("_products"))
    limits = F.filter("_products", lambda _, i: i % RANGE_SAMPLES == RANGE_SAMPLES - 1)
    return products.select("CustomerId", limits.alias("_limits"))


def calendar_entries(schedule: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The calendar as one row per entry, numbered by product within the customer's day.

    No row holds more than one product, and the products of a very large account are sorted in ranges by several tasks,
    so accounts of any size fit.
    """
    # Few customers are that large: at most total_rows / rows_per_task, with as many ranges. Both tables are broadcast.
    cut = schedule.join(F.broadcast(_product_ranges(schedule, rows_per_task)), "CustomerId", "left")
    place = F.size(F.filter(F.coalesce("_limits", F.array().cast("array<string>")), lambda limit: limit <= F.col("product")))
    cut = cut.select("CustomerId", "day", "product", "fitness", place.alias("_range"))
    sizes = cut.groupBy("CustomerId", "day", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("CustomerId", "day").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.sum("_n").over(before)).where(F.col("_before") > 0).drop("_n")
    in_range = F.row_number().over(Window.partitionBy("CustomerId", "day", "_range").orderBy("product"))
    numbered = cut.withColumn("_position", in_range).join(F.broadcast(offsets), ["CustomerId", "day", "_range"], "left")
    position = (F.col("_position") + F.coalesce("_before", F.lit(0))).cast("bigint").alias("position")
    return numbered.select("CustomerId", "day", position, "product", "fitness")


# DuckDB statement: calendar entries of a relation ``sched(CustomerId, product, day, fitness)``.
CALENDAR_ENTRIES_SQL = (
    "SELECT CustomerId, day, row_number() OVER (PARTITION BY CustomerId, day ORDER BY product COLLATE \"binary\") "
    "AS position, product, fitness FROM sched"
)

# DuckDB statements: calendar of a relation ``sched(CustomerId, product, day, fitness)``.
WEEKLY_CALENDAR_SQL = (
    "SELECT CustomerId, "
    + ", ".join(
        f"coalesce(string_agg(CASE WHEN day = '{d}' THEN product END, ',' ORDER BY CASE WHEN day = '{d}' "
        f"THEN product END COLLATE \"binary\"), '-') AS {d}"
        for d in DAY_NAMES
    )
    + ", max(fitness)::INTEGER AS fitness FROM sched GROUP BY CustomerId"
)
