"""Per-customer day profile: supply, scarcity, weights and the roulette wheel.

For one customer, c_d is the number of its eligible rows valid on day d, S the sum of the c_d,
a day is *open* when c_d > 0 and m is the number of open days. An open day's weight is
(S - c_d) / T with T = S * (m - 1): days fewer products can use weigh more. With one open day it
weighs 1.

The roulette needs the running sums R_i of the numerators S - c_d over open days. A draw N in
[0, 2^52) picks the first open day with N * T < R_i * 2^52. That test is exact in integers, and
equivalent to N < ceil(R_i * 2^52 / T), so the profile stores those *cut points* once per customer
and every line compares plain longs.

All of it is one partially aggregated group-by per customer, then per-customer arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_COLUMNS
from slotplan.functions.draws import DRAW_SCALE

SUPPLY_COLUMNS = [f"c{i}" for i in range(1, 7)]
CUT_COLUMNS = [f"cut{i}" for i in range(1, 6)]


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def supply(elig: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per customer (or ``keys``): c1..c6 (rows valid per day), total S and n_lines (rows)."""
    counts = elig.groupBy(*(keys or ["customer_id"])).agg(
        *[F.sum(F.col(c).cast("long")).alias(s) for c, s in zip(DAY_COLUMNS, SUPPLY_COLUMNS)],
        F.count(F.lit(1)).alias("n_lines"),
    )
    return counts.withColumn("total", _sum([F.col(s) for s in SUPPLY_COLUMNS]))


def day_supply(elig: DataFrame) -> DataFrame:
    """Per customer, eligible rows valid on each weekday and their total."""
    s = supply(elig)
    return s.select(
        "customer_id",
        *[F.col(sc).alias(dc) for sc, dc in zip(SUPPLY_COLUMNS, DAY_COLUMNS)],
        F.col("total"),
    )


def _open(i: int) -> Column:
    return F.col(SUPPLY_COLUMNS[i]) > 0


def open_count() -> Column:
    """m: number of open days of a supply row."""
    return _sum([_open(i).cast("int") for i in range(6)])


def _numerators() -> list[Column]:
    """S - c_d for open days, 0 for closed days."""
    return [F.when(_open(i), F.col("total") - F.col(SUPPLY_COLUMNS[i])).otherwise(F.lit(0)) for i in range(6)]


def day_scarcity(supply_df: DataFrame) -> DataFrame:
    """(S - c_d) / S for open days, 0 for closed days."""
    return supply_df.select(
        "customer_id",
        *[
            F.when(_open(i), (F.col("total") - F.col(s)) / F.col("total")).otherwise(F.lit(0.0)).alias(d)
            for i, (s, d) in enumerate(zip(SUPPLY_COLUMNS, DAY_COLUMNS))
        ],
    )


def day_weights(supply_df: DataFrame) -> DataFrame:
    """Normalised weights: (S - c_d) / (S * (m - 1)) on open days; 1 for a lone open day."""
    m = open_count()
    t = F.col("total") * (m - 1)
    nums = _numerators()
    return supply_df.select(
        "customer_id",
        *[
            F.when(~_open(i), F.lit(0.0))
            .when(m == 1, F.lit(1.0))
            .otherwise(nums[i] / t)
            .alias(d)
            for i, d in enumerate(DAY_COLUMNS)
        ],
    )


def cumulative_weights(supply_df: DataFrame) -> DataFrame:
    """One row per customer and open day: its position, day id and the running weight (bound)."""
    m = open_count()
    t = F.col("total") * (m - 1)
    nums = _numerators()
    running = []
    acc = F.lit(0).cast("long")
    for i in range(6):
        acc = acc + nums[i]
        running.append(acc)
    opened = [_open(i).cast("int") for i in range(6)]
    positions = []
    pos = F.lit(0)
    for i in range(6):
        pos = pos + opened[i]
        positions.append(pos)
    entries = F.array(
        *[
            F.struct(
                _open(i).alias("open"),
                positions[i].cast("int").alias("position"),
                F.lit(i + 1).alias("day_id"),
                F.when(m == 1, F.lit(1.0)).otherwise(running[i] / t).alias("bound"),
            )
            for i in range(6)
        ]
    )
    return (
        supply_df.select("customer_id", F.explode(entries).alias("e"))
        .where(F.col("e.open"))
        .select("customer_id", "e.position", "e.day_id", "e.bound")
    )


def roulette_profile(supply_df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per customer (or ``keys``, as in ``supply``): m (open days), n_lines and the five roulette cut points cut1..cut5.

    cut_i = ceil(R_i * 2^52 / T), computed exactly with 38-digit decimals and integral division,
    for customers with m > 1 (NULL otherwise). A draw N picks day i for the first i with
    N < cut_i, else Saturday. Closed days repeat the previous cut, so they are never picked first.
    """
    m = open_count()
    nums = _numerators()
    running = []
    acc = F.lit(0).cast("long")
    for i in range(5):
        acc = acc + nums[i]
        running.append(acc.alias(f"_r{i + 1}"))
    keys = keys or ["customer_id"]
    staged = supply_df.select(
        *keys,
        "n_lines",
        m.cast("int").alias("m"),
        (F.col("total") * (m - 1)).alias("_t"),
        *running,
    )
    scale = f"CAST({DRAW_SCALE} AS DECIMAL(38,0))"
    cuts = [
        F.expr(
            f"CASE WHEN m > 1 THEN (CAST(_r{i} AS DECIMAL(38,0)) * {scale} + CAST(_t - 1 AS DECIMAL(38,0)))"
            f" div CAST(_t AS DECIMAL(38,0)) END"
        ).alias(CUT_COLUMNS[i - 1])
        for i in range(1, 6)
    ]
    return staged.select(*keys, "n_lines", "m", *cuts)


def roulette_pick(n: Column) -> Column:
    """Day id for draw units n against the row's cut1..cut5 (see ``roulette_profile``)."""
    expr = F.lit(6)
    for i in reversed(range(5)):
        expr = F.when(n < F.col(CUT_COLUMNS[i]), F.lit(i + 1)).otherwise(expr)
    return expr


# ---------------------------------------------------------------------------------------------
# DuckDB statements. ``eligibility`` is the typed eligibility relation.

SUPPLY_SQL = """
SELECT customer_id,
       sum(monday)::BIGINT AS monday, sum(tuesday)::BIGINT AS tuesday,
       sum(wednesday)::BIGINT AS wednesday, sum(thursday)::BIGINT AS thursday,
       sum(friday)::BIGINT AS friday, sum(saturday)::BIGINT AS saturday,
       (sum(monday) + sum(tuesday) + sum(wednesday) + sum(thursday) + sum(friday) + sum(saturday))::BIGINT AS total
FROM eligibility GROUP BY customer_id
"""

SCARCITY_SQL = """
SELECT customer_id,
""" + ",\n".join(
    f"       CASE WHEN {d} > 0 THEN (total - {d})::DOUBLE / total::DOUBLE ELSE 0.0 END AS {d}"
    for d in DAY_COLUMNS
) + " FROM supply"

WEIGHTS_SQL = """
SELECT customer_id,
""" + ",\n".join(
    f"       CASE WHEN {d} = 0 THEN 0.0 WHEN m = 1 THEN 1.0 "
    f"ELSE (total - {d})::DOUBLE / (total * (m - 1))::DOUBLE END AS {d}"
    for d in DAY_COLUMNS
) + """
FROM (SELECT *, (""" + " + ".join(f"({d} > 0)::INT" for d in DAY_COLUMNS) + """) AS m FROM supply) s
"""

CUMULATIVE_SQL = """
SELECT customer_id, position::INTEGER AS position, day_id::INTEGER AS day_id,
       CASE WHEN m = 1 THEN 1.0 ELSE running::DOUBLE / (total * (m - 1))::DOUBLE END AS bound
FROM (
  SELECT customer_id, day_id, c, total, m,
         sum(CASE WHEN c > 0 THEN total - c ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY day_id) AS running,
         sum(CASE WHEN c > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY day_id) AS position
  FROM (
    SELECT s.customer_id, d.day_id, total,
           (""" + " + ".join(f"({d} > 0)::INT" for d in DAY_COLUMNS) + """) AS m,
           CASE d.day_id """ + " ".join(f"WHEN {i} THEN {d}" for i, d in enumerate(DAY_COLUMNS, 1)) + """ END AS c
    FROM supply s CROSS JOIN (SELECT unnest(range(1, 7)) AS day_id) d
  ) x
) y WHERE c > 0
"""
