"""Compare schedules: against the incumbent, against the optimum, across methods and seeds.

Several assignments of the same lines differ only in the day column, so ``fitness_by_run`` joins
the lines to their customer profile once and evaluates every run's pick on the joined line. One
group-by on the customer then counts the days of all runs, so the lines are shuffled once and
never multiplied, however many runs are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_NAMES, day_id_of_name, recognized_day
from slotplan.functions.days import flag_sum
from slotplan.functions.draws import draw_units
from slotplan.operators.assign import (
    DEFAULT_RANDOM_SEED,
    DEFAULT_ROULETTE_SEED,
    assign_pick,
    random_pick,
    uniform_pick,
)
from slotplan.operators.profile import roulette_profile, supply
from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK, attach_per_customer

HEURISTIC_METHODS = ("assign", "random", "uniform")


def fitness_by_run(
    elig: DataFrame, runs: list[tuple[str, str, int, int]], rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Per run and customer, the fitness of that run's assignment.

    ``runs`` holds (label, method, random_seed, roulette_seed). Output: run, customer_id, fitness.
    """
    joined = attach_per_customer(elig, roulette_profile(supply(elig)), rows_per_task)
    # Each run's draws get columns of their own, so every MD5 is computed once per line, and
    # only for the lines whose rule uses it.
    k = flag_sum()
    on_wheel = (k == F.col("m")) & (F.col("m") > 1)
    draws = []
    for i, (_, method, rs, ws) in enumerate(runs):
        needs_random = (k > 1) & ~on_wheel if method == "assign" else k > 1
        draws.append(F.when(needs_random, draw_units(rs, F.col("customer_id"), F.col("product"))).alias(f"_r{i}"))
        if method == "assign":
            draws.append(F.when(on_wheel, draw_units(ws, F.col("customer_id"), F.col("product"))).alias(f"_w{i}"))
    drawn = joined.select("*", *draws)

    def run_pick(i: int, method: str):
        if method == "assign":
            return assign_pick(random_units=F.col(f"_r{i}"), roulette_units=F.col(f"_w{i}"))
        if method == "random":
            return random_pick(units=F.col(f"_r{i}"))
        return uniform_pick(units=F.col(f"_r{i}"))

    picks = drawn.select("customer_id", *[run_pick(i, run[1]).alias(f"_d{i}") for i, run in enumerate(runs)])
    busiest = [
        F.greatest(*[F.count_if(F.col(f"_d{i}") == day) for day in range(1, 7)]).cast("int").alias(f"_f{i}")
        for i in range(len(runs))
    ]
    by_run = F.array(*[F.struct(F.lit(run[0]).alias("run"), F.col(f"_f{i}").alias("fitness")) for i, run in enumerate(runs)])
    per_customer = picks.groupBy("customer_id").agg(*busiest)
    return per_customer.select("customer_id", F.explode(by_run).alias("r")).select("r.run", "customer_id", "r.fitness")


def method_comparison(elig: DataFrame, optimal: DataFrame) -> DataFrame:
    """Customers, total fitness and score of the assign, random, uniform and optimal methods."""
    runs = [(m, m, DEFAULT_RANDOM_SEED, DEFAULT_ROULETTE_SEED) for m in HEURISTIC_METHODS]
    per_customer = fitness_by_run(elig, runs).unionByName(
        optimal.select(F.lit("optimal").alias("run"), "customer_id", F.col("optimal_fitness").alias("fitness"))
    )
    totals = per_customer.groupBy(F.col("run").alias("method")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("fitness").cast("bigint").alias("total_fitness")
    )
    methods = elig.sparkSession.createDataFrame([(m,) for m in (*HEURISTIC_METHODS, "optimal")], "method string")
    out = methods.join(F.broadcast(totals), "method", "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total_fitness"), F.lit(0)).cast("bigint")
    return out.select(
        "method",
        customers.alias("customers"),
        total.alias("total_fitness"),
        F.when(customers > 0, total / customers).alias("score"),
    )


def seed_sweep(
    elig: DataFrame,
    n: int = 10,
    random_seed: int = DEFAULT_RANDOM_SEED,
    roulette_seed: int = DEFAULT_ROULETTE_SEED,
) -> DataFrame:
    """Overall score of the default assignment under seeds (random_seed + i, roulette_seed + i)."""
    runs = [(str(i), "assign", random_seed + i, roulette_seed + i) for i in range(n)]
    scores = fitness_by_run(elig, runs).groupBy("run").agg(F.avg(F.col("fitness").cast("double")).alias("score"))
    grid = elig.sparkSession.createDataFrame(
        [(i, random_seed + i, roulette_seed + i) for i in range(n)], "run int, random_seed int, roulette_seed int"
    )
    return grid.join(F.broadcast(scores.withColumn("run", F.col("run").cast("int"))), "run", "left").select(
        "run", "random_seed", "roulette_seed", "score"
    )


def fitness_comparison(candidate: DataFrame, incumbent: DataFrame) -> DataFrame:
    """Per customer in either plan: candidate_fitness, incumbent_fitness and their change."""
    c = candidate.select("customer_id", F.col("fitness").alias("candidate_fitness"))
    i = incumbent.select("customer_id", F.col("fitness").alias("incumbent_fitness"))
    j = c.join(i, "customer_id", "full")
    return j.select(
        "customer_id",
        "candidate_fitness",
        "incumbent_fitness",
        (F.col("candidate_fitness") - F.col("incumbent_fitness")).cast("int").alias("change"),
    )


def fitness_gap(fitness: DataFrame, optimal: DataFrame) -> DataFrame:
    """Per customer: heuristic fitness, optimal fitness and the gap between them."""
    j = fitness.join(optimal, "customer_id")
    return j.select(
        "customer_id",
        "fitness",
        "optimal_fitness",
        (F.col("fitness") - F.col("optimal_fitness")).cast("int").alias("gap"),
    )


def fitness_by_offer_count(offers: DataFrame, fitness: DataFrame, optimal: DataFrame) -> DataFrame:
    """Mean heuristic and optimal fitness of customers grouped by their number of rows.

    ``offers`` holds customer_id and n_offers; all three inputs are one row per customer.
    """
    j = offers.join(fitness, "customer_id").join(optimal, "customer_id")
    return j.groupBy("n_offers").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("fitness").cast("double")).alias("mean_fitness"),
        F.avg(F.col("optimal_fitness").cast("double")).alias("mean_optimal"),
    )


def _days_of(mask):
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.filter(names, lambda _, i: F.call_function("shiftright", mask, i).bitwiseAND(1) == 1)


def _bit(day_id):
    return F.call_function("shiftleft", F.lit(1), day_id - 1)


def plan_diff(schedule: DataFrame, plan: DataFrame) -> DataFrame:
    """Pairs whose distinct offer days differ between a schedule and the incumbent plan."""
    cand = schedule.groupBy(F.col("CustomerId").alias("customer_id"), "product").agg(
        F.bit_or(_bit(day_id_of_name(F.col("day")))).alias("_c")
    )
    inc_day = day_id_of_name(recognized_day(F.col("day")))
    inc = plan.groupBy("customer_id", "product").agg(
        F.coalesce(F.bit_or(F.when(inc_day.isNotNull(), _bit(inc_day))), F.lit(0)).alias("_i")
    )
    j = cand.join(inc, ["customer_id", "product"], "full")
    c = F.coalesce(F.col("_c"), F.lit(0))
    i = F.coalesce(F.col("_i"), F.lit(0))
    return j.where(c != i).select(
        "customer_id", "product", _days_of(c).alias("candidate_days"), _days_of(i).alias("incumbent_days")
    )
