"""Check results: a schedule against the eligibility it was built from, and stored tables against what they should hold.

Unlike ``violations``, these checks count repeated lines: a product on three lines is due three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_NAMES, day_id_of_name, day_mask
from slotplan.sources.sinks import fresh_dir

ALL_SETS = 63


def _misplaced() -> Column:
    """Rows of a product that have no line of their own valid on their day.

    Rows and lines can be matched up to the largest excess of rows on some set of days over the lines valid on any of
    them. Only days with rows matter, and nearly all products have one. Uses ``placed`` (rows by day), ``done`` (all of
    them) and ``valid`` (lines by set of days, at most 63).
    """
    touching = "aggregate({}, 0L, (total, c) -> total + if((c.mask & {}) > 0, c.n, 0L))"
    excess = lambda days: f"{touching.format('placed', days)} - {touching.format('valid', days)}"
    several = F.expr(f"array_max(transform(sequence(1, {ALL_SETS}), x -> {excess('x')}))")
    one = F.expr(f"done - {touching.format('valid', 'placed[0].mask')}")
    return F.when(F.size("placed") == 0, 0).otherwise(F.greatest(F.lit(0), F.when(F.size("placed") == 1, one).otherwise(several)))


def schedule_check(elig: DataFrame, schedule: DataFrame, optimum: DataFrame) -> DataFrame:
    """Per customer of either table, what keeps the schedule from being complete, valid and as light as possible.

    ``optimum`` has customer_id and optimal_fitness. Returns customer_id, lines, missing (lines without a row on a day of
    the week), misplaced (rows without a line of their own that is valid on their day), busiest_load, optimal_fitness and
    wrong_fitness (rows that state another fitness). All is well when the three counts are 0 and busiest_load equals
    optimal_fitness. Needs ``spark.checkpoint.dir``.
    """
    pair, n = ["customer_id", "product"], F.count(F.lit(1)).alias("n")
    rows = schedule.select(
        F.col("CustomerId").alias("customer_id"), "product", day_id_of_name(F.col("day")).alias("day_id"), "fitness"
    )
    # The schedule is counted once and stored, so that its plan isn't part of every branch below.
    stored = fresh_dir(schedule.sparkSession, "checked-rows")
    rows.groupBy(*pair, "day_id", "fitness").agg(n).write.parquet(stored)
    rows = schedule.sparkSession.read.schema("customer_id long, product string, day_id int, fitness int, n long").parquet(stored)

    # Copies are counted before anything is collected, so lists have at most one entry for each set of days.
    lines = elig.groupBy(*pair, day_mask().alias("mask")).agg(n)
    both = lines.select(*pair, "mask", F.lit(None).cast("int").alias("day_id"), "n").unionByName(
        rows.where(F.col("day_id").isNotNull()).select(*pair, F.lit(None).cast("int").alias("mask"), "day_id", "n")
    )
    days = range(1, len(DAY_NAMES) + 1)
    products = both.groupBy(*pair).agg(
        F.coalesce(F.sum(F.when(F.col("mask").isNotNull(), F.col("n"))), F.lit(0)).alias("lines"),
        F.collect_list(F.when(F.col("mask").isNotNull(), F.struct("mask", "n"))).alias("valid"),
        *[F.coalesce(F.sum(F.when(F.col("day_id") == i, F.col("n"))), F.lit(0)).alias(f"on{i}") for i in days],
    )
    placed = F.array(*[F.struct(F.lit(1 << i - 1).alias("mask"), F.col(f"on{i}").alias("n")) for i in days])
    products = products.select("*", F.filter(placed, lambda d: d["n"] > 0).alias("placed"), F.expr("on1 + on2 + on3 + on4 + on5 + on6").alias("done"))
    products = products.select(
        "customer_id", "lines", F.greatest(F.lit(0), F.col("lines") - F.col("done")).alias("missing"),
        _misplaced().alias("misplaced"), *[f"on{i}" for i in days],
    )
    customers = products.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("lines", "missing", "misplaced")],
        F.greatest(*[F.sum(f"on{i}") for i in days]).alias("busiest_load"),
    )
    # A customer whose rows all lack a day is in ``stated`` alone.
    stated = rows.groupBy("customer_id", "fitness").agg(F.sum("n").alias("n"))
    wrong = F.when(F.col("fitness").eqNullSafe(F.col("optimal_fitness")) & F.col("fitness").isNotNull(), 0).otherwise(F.col("n"))
    checked = customers.join(stated, "customer_id", "full").join(optimum, "customer_id", "left")
    once = lambda name: F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name)
    return checked.groupBy("customer_id").agg(
        *map(once, ["lines", "missing", "misplaced", "busiest_load"]),
        F.max("optimal_fitness").alias("optimal_fitness"),
        F.coalesce(F.sum(wrong), F.lit(0)).cast("long").alias("wrong_fitness"),
    )


def compare_rows(name: str, stored: DataFrame, due: DataFrame) -> DataFrame:
    """One row: output (``name``), stored_rows, and how many rows of ``due`` are missing or extra in ``stored``.

    Rows are equal when all columns of ``due`` are, nulls included; repeated rows count by their number.
    """
    sides = [df.select(*due.columns, F.lit(sign).alias("_sign")) for df, sign in ((stored, 1), (due, -1))]
    counts = sides[0].unionByName(sides[1]).groupBy(*due.columns).agg(
        F.sum("_sign").alias("_more"), F.count_if(F.col("_sign") == 1).alias("_stored")
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return counts.agg(
        total(F.col("_stored")).alias("stored_rows"),
        total(F.greatest(F.lit(0), -F.col("_more"))).alias("missing"),
        total(F.greatest(F.lit(0), F.col("_more"))).alias("extra"),
    ).select(F.lit(name).alias("output"), "*")
