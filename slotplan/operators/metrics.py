"""Loads, fitness, scores and schedule reports.

A customer's *fitness* is the number of its products on its busiest day; the *overall
performance* of a schedule is the mean fitness over customers, each counted once (lower is better).
Every operator here is a partially aggregated group-by, so a very large customer reaches the
shuffle as a few partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotplan.functions.days import DAY_NAMES

PERCENTILES = [0.5, 0.9, 0.99]
# Relative accuracy knob of percentile_approx: rank error at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ sketch used for approximate visit counts.
VISITS_RSD = 0.005

# Grade bands for the gap between a schedule's score and the incumbent's: (upper bound, band),
# tested in order with a strict "<"; a gap at or below 0 scores 100 and 40 or more scores 60.
SCORE_BANDS = [(5, 95), (10, 90), (20, 85), (30, 80), (40, 70)]


def day_load(assigned: DataFrame) -> DataFrame:
    """Rows per customer and assigned day: customer_id, day_id, load."""
    return assigned.groupBy("customer_id", "day_id").agg(F.count(F.lit(1)).alias("load"))


def customer_fitness(load: DataFrame) -> DataFrame:
    """Largest daily load per customer: customer_id, fitness."""
    return load.groupBy("customer_id").agg(F.max("load").cast("int").alias("fitness"))


def assigned_fitness(assigned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Largest daily load and line count per customer (or ``keys``) of assigned lines: keys, fitness, n_lines.

    Counts all six days in one group-by, so the lines' partial counts are shuffled once.
    """
    loads = [F.count_if(F.col("day_id") == i) for i in range(1, len(DAY_NAMES) + 1)]
    return assigned.groupBy(*(keys or ["customer_id"])).agg(
        F.greatest(*loads).cast("int").alias("fitness"), F.count(F.lit(1)).alias("n_lines")
    )


def schedule_fitness(schedule: DataFrame) -> DataFrame:
    """One (customer_id, fitness) per customer of a schedule table."""
    return schedule.groupBy(F.col("CustomerId").alias("customer_id")).agg(
        F.max("fitness").cast("int").alias("fitness")
    )


def score(fitness: DataFrame, name: str = "overall_performance") -> DataFrame:
    """Mean fitness over one-row-per-customer fitness; NULL when empty."""
    return fitness.agg(F.avg(F.col("fitness").cast("double")).alias(name))


def overall_performance(schedule: DataFrame) -> DataFrame:
    """Mean busiest-day load of a schedule, each customer counted once."""
    return (
        schedule.select("CustomerId", "fitness")
        .distinct()
        .agg(F.avg(F.col("fitness").cast("double")).alias("overall_performance"))
    )


def fitness_distribution(fitness: DataFrame) -> DataFrame:
    """Customers per fitness value."""
    return fitness.groupBy("fitness").agg(F.count(F.lit(1)).alias("customers"))


def _all_days(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(d, i) for i, d in enumerate(DAY_NAMES, start=1)], "day string, _order int")


def weekday_workload(schedule: DataFrame) -> DataFrame:
    """Per weekday: offers (rows) and visits (distinct customers); all six days, zeros included."""
    per_customer_day = schedule.groupBy("day", "CustomerId").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_customer_day.groupBy("day").agg(
        F.sum("n").alias("offers"), F.count(F.lit(1)).alias("visits")
    )
    return (
        _all_days(schedule.sparkSession)
        .join(F.broadcast(per_day), "day", "left")
        .select(
            "day",
            F.coalesce(F.col("offers"), F.lit(0)).cast("bigint").alias("offers"),
            F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        )
    )


def approx_weekday_visits(schedule: DataFrame, rsd: float = VISITS_RSD) -> DataFrame:
    """Per weekday, a HyperLogLog++ estimate of distinct customers visited; 0 for empty days."""
    per_day = schedule.groupBy("day").agg(F.approx_count_distinct("CustomerId", rsd).alias("visits"))
    return (
        _all_days(schedule.sparkSession)
        .join(F.broadcast(per_day), "day", "left")
        .select("day", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"))
    )


def product_day_mix(schedule: DataFrame) -> DataFrame:
    """Per exact product text and day: offers (rows) and distinct customers."""
    per_customer = schedule.groupBy("product", "day", "CustomerId").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("product", "day").agg(
        F.sum("n").cast("bigint").alias("offers"), F.count(F.lit(1)).alias("customers")
    )


def top_fitness_customers(fitness: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the highest fitness (ties: smaller id first), ranked 1..n.

    ``fitness`` has one row per customer, as ``assigned_fitness`` gives it.

    Spark plans the ordered limit as a per-partition top-n followed by one merge of at most
    n rows per partition, so nothing larger than n rows meets in one task.
    """
    per_customer = fitness.select(F.col("customer_id").alias("CustomerId"), "fitness", F.col("n_lines").alias("products"))
    top = per_customer.orderBy(F.col("fitness").desc(), F.col("CustomerId").asc()).limit(n)
    order = Window.orderBy(F.col("fitness").desc(), F.col("CustomerId").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "CustomerId", "fitness", "products"
    )


def approx_fitness_percentiles(
    fitness: DataFrame, percentiles: list[float] = PERCENTILES, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate percentiles of customer fitness: one row per percentile."""
    values = fitness.agg(
        F.percentile_approx("fitness", [float(p) for p in percentiles], accuracy).alias("v")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"),
        F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("int") for _ in percentiles])).alias("fitness"),
    )
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.percentile").alias("percentile"), F.col("p.fitness").cast("int").alias("fitness")
    )


def band(gap_col: Column) -> Column:
    """Grade band of a score gap (candidate minus incumbent)."""
    expr = F.when(gap_col <= 0, F.lit(100))
    for bound, value in SCORE_BANDS:
        expr = expr.when(gap_col < bound, F.lit(value))
    return F.when(gap_col.isNotNull(), expr.otherwise(F.lit(60)))


def score_band(candidate_fitness: DataFrame, incumbent_fitness: DataFrame) -> DataFrame:
    """Compare two plans by score and band the gap; one row.

    Both fitness tables are tagged and scored in one aggregation, so no join is needed.
    """
    tagged = candidate_fitness.select(F.lit(True).alias("_cand"), "fitness").unionByName(
        incumbent_fitness.select(F.lit(False).alias("_cand"), "fitness")
    )
    scores = tagged.agg(
        F.avg(F.when(F.col("_cand"), F.col("fitness").cast("double"))).alias("score"),
        F.avg(F.when(~F.col("_cand"), F.col("fitness").cast("double"))).alias("incumbent_score"),
    )
    gap = F.col("score") - F.col("incumbent_score")
    return scores.select("score", "incumbent_score", gap.alias("gap"), band(gap).cast("int").alias("band"))
