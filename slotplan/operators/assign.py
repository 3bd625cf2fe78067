"""Pick one valid day for every eligible row.

Three pick rules, all driven by the keyed draws of ``functions.draws`` so that a row's day depends
only on its seed, customer id and product text:

* **random** (end-weighted): index floor(u*(k-1) + 1.5) into the row's k valid days. The first and
  last valid days get half the chance of inner ones; one valid day is always picked.
* **uniform**: index floor(u*k) + 1; every valid day has chance 1/k.
* **roulette**: for a row valid on all of its customer's m > 1 open days, a weighted pick that
  favours days fewer of the customer's products can use (see ``operators.profile``).

``assign`` (the default rule) uses the roulette when k = m > 1 and the random pick otherwise.
Identical lines share a key and therefore a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import flag_sum, nth_valid_day
from slotplan.functions.draws import draw_units, end_weighted_index, uniform_index
from slotplan.operators.profile import roulette_pick

DEFAULT_RANDOM_SEED = 75
DEFAULT_ROULETTE_SEED = 42
METHODS = ("assign", "random", "uniform")


RANDOM_UNITS = "_n_random"
ROULETTE_UNITS = "_n_roulette"


def _on_wheel() -> Column:
    """True for rows the roulette places: valid on all of their customer's m > 1 open days."""
    return (flag_sum() == F.col("m")) & (F.col("m") > 1)


def with_draws(rows: DataFrame, method: str, random_seed, roulette_seed) -> DataFrame:
    """Rows plus the integer draws a pick method needs, as columns of their own.

    A pick refers to its draw several times; a separate projection makes Spark compute each MD5
    once per row instead of once per reference. Each draw is computed only for the rows whose
    rule uses it: a row with one valid day needs no draw, and only roulette rows need the
    roulette draw.
    """
    needs_random = flag_sum() > 1
    if method == "assign":
        needs_random = needs_random & ~_on_wheel()
    draws = [F.when(needs_random, draw_units(random_seed, F.col("customer_id"), F.col("product"))).alias(RANDOM_UNITS)]
    if method == "assign":
        wheel = draw_units(roulette_seed, F.col("customer_id"), F.col("product"))
        draws.append(F.when(_on_wheel(), wheel).alias(ROULETTE_UNITS))
    return rows.select("*", *draws)


def random_pick(seed: int | Column = DEFAULT_RANDOM_SEED, units: Column | None = None) -> Column:
    """End-weighted random day id of a typed eligibility row."""
    n = units if units is not None else draw_units(seed, F.col("customer_id"), F.col("product"))
    k = flag_sum()
    return nth_valid_day(F.when(k == 1, F.lit(1)).otherwise(end_weighted_index(n, k)))


def uniform_pick(seed: int | Column = DEFAULT_RANDOM_SEED, units: Column | None = None) -> Column:
    """Equal-chance day id of a typed eligibility row."""
    n = units if units is not None else draw_units(seed, F.col("customer_id"), F.col("product"))
    k = flag_sum()
    return nth_valid_day(F.when(k == 1, F.lit(1)).otherwise(uniform_index(n, k)))


def assign_pick(
    random_seed: int | Column = DEFAULT_RANDOM_SEED,
    roulette_seed: int | Column = DEFAULT_ROULETTE_SEED,
    random_units: Column | None = None,
    roulette_units: Column | None = None,
) -> Column:
    """Default rule for a row joined to its customer's roulette profile (m, cut1..cut5)."""
    n = roulette_units if roulette_units is not None else draw_units(roulette_seed, F.col("customer_id"), F.col("product"))
    wheel = roulette_pick(n)
    return F.when(_on_wheel(), wheel).otherwise(random_pick(random_seed, random_units))


def pick(method: str, random_seed: int | Column, roulette_seed: int | Column, drawn: bool = False) -> Column:
    """Day id column for a pick method; ``assign`` needs the roulette profile columns.

    With ``drawn`` the draws are read from the columns added by ``with_draws``.
    """
    ru = F.col(RANDOM_UNITS) if drawn else None
    wu = F.col(ROULETTE_UNITS) if drawn else None
    if method == "assign":
        return assign_pick(random_seed, roulette_seed, ru, wu)
    if method == "random":
        return random_pick(random_seed, ru)
    if method == "uniform":
        return uniform_pick(random_seed, ru)
    raise ValueError(f"unknown method {method!r}; expected one of {METHODS}")


def random_day(elig: DataFrame, seed: int = DEFAULT_RANDOM_SEED) -> DataFrame:
    """customer_id, product, day_id by the end-weighted random pick (narrow, no shuffle)."""
    return elig.select("customer_id", "product", random_pick(seed).alias("day_id"))


def uniform_day(elig: DataFrame, seed: int = DEFAULT_RANDOM_SEED) -> DataFrame:
    """customer_id, product, day_id by the equal-chance pick (narrow, no shuffle)."""
    return elig.select("customer_id", "product", uniform_pick(seed).alias("day_id"))


# ---------------------------------------------------------------------------------------------
# DuckDB statements. ``eligibility`` is the typed eligibility relation and ``supply`` the
# per-customer day supply. Large products use HUGEINT so every comparison is exact.

_DRAW_SQL = "('0x' || substr(md5(concat_ws('|', {seed}, customer_id::VARCHAR, product)), 1, 13))::BIGINT"


def _seed_sql(seed) -> str:
    """SQL text of a seed: an int becomes a string literal, other values are SQL expressions."""
    return f"'{seed}'" if isinstance(seed, int) else str(seed)
_VALID_LIST_SQL = (
    "list_filter([CASE WHEN monday = 1 THEN 1 END, CASE WHEN tuesday = 1 THEN 2 END, "
    "CASE WHEN wednesday = 1 THEN 3 END, CASE WHEN thursday = 1 THEN 4 END, "
    "CASE WHEN friday = 1 THEN 5 END, CASE WHEN saturday = 1 THEN 6 END], lambda x: x IS NOT NULL)"
)
_K_SQL = "(monday + tuesday + wednesday + thursday + friday + saturday)"


def random_day_sql(seed: int = DEFAULT_RANDOM_SEED) -> str:
    """DuckDB: end-weighted pick over ``eligibility``."""
    n = _DRAW_SQL.format(seed=_seed_sql(seed))
    return f"""
SELECT customer_id, product,
       {_VALID_LIST_SQL}[((({n})::HUGEINT * ({_K_SQL} - 1) + 6755399441055744::HUGEINT) // 4503599627370496::HUGEINT)::INTEGER]::INTEGER AS day_id
FROM eligibility
"""


def uniform_day_sql(seed: int = DEFAULT_RANDOM_SEED) -> str:
    """DuckDB: equal-chance pick over ``eligibility``."""
    n = _DRAW_SQL.format(seed=_seed_sql(seed))
    return f"""
SELECT customer_id, product,
       {_VALID_LIST_SQL}[((({n})::HUGEINT * {_K_SQL}) // 4503599627370496::HUGEINT + 1)::INTEGER]::INTEGER AS day_id
FROM eligibility
"""


def _roulette_rows_sql(seed: int) -> str:
    n = _DRAW_SQL.format(seed=_seed_sql(seed))
    m = " + ".join(f"(s.{d} > 0)::INT" for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday"))
    nums = [
        f"CASE WHEN s.{d} > 0 THEN s.total - s.{d} ELSE 0 END"
        for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
    ]
    running = [" + ".join(nums[: i + 1]) for i in range(6)]
    cases = " ".join(
        f"WHEN ({n})::HUGEINT * (s.total * ({m} - 1))::HUGEINT < ({running[i]})::HUGEINT * 4503599627370496::HUGEINT THEN {i + 1}"
        for i in range(6)
    )
    return f"""
SELECT customer_id, e.product, e.monday, e.tuesday, e.wednesday, e.thursday, e.friday, e.saturday,
       ({m}) AS m, CASE {cases} END AS wheel_day
FROM eligibility e JOIN supply s USING (customer_id)
"""


def roulette_day_sql(seed: int = DEFAULT_ROULETTE_SEED) -> str:
    """DuckDB: roulette pick for rows valid on all open days of a customer with m > 1."""
    return f"""
SELECT customer_id, product, wheel_day::INTEGER AS day_id
FROM ({_roulette_rows_sql(seed)}) r
WHERE {_K_SQL} = m AND m > 1
"""


def assign_days_sql(random_seed: int = DEFAULT_RANDOM_SEED, roulette_seed: int = DEFAULT_ROULETTE_SEED) -> str:
    """DuckDB: the default rule over ``eligibility`` (roulette when k = m > 1, else random)."""
    n = _DRAW_SQL.format(seed=_seed_sql(random_seed))
    random_expr = (
        f"{_VALID_LIST_SQL}[((({n})::HUGEINT * ({_K_SQL} - 1) + 6755399441055744::HUGEINT) // 4503599627370496::HUGEINT)::INTEGER]"
    )
    return f"""
SELECT customer_id, product,
       (CASE WHEN {_K_SQL} = m AND m > 1 THEN wheel_day ELSE {random_expr} END)::INTEGER AS day_id
FROM ({_roulette_rows_sql(roulette_seed)}) r
"""
