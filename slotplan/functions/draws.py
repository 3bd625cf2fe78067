"""Keyed pseudo-random draws.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another cluster size would give a
different schedule. Instead every draw is derived from the row's key: the first 13 hex digits of
MD5 over ``'seed|customer_id|product'`` give an integer N in [0, 2^52), and the draw is
u = N / 2^52. All pick rules below work on N with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^52: the draw N is uniform on [0, DRAW_SCALE).
DRAW_SCALE = 1 << 52


def draw_units(seed: int | Column, customer_id: Column, product: Column) -> Column:
    """Integer draw N in [0, 2^52) keyed by seed, customer id and product text."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    key = F.concat_ws("|", seed_col.cast("string"), customer_id.cast("string"), product)
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint")


def draw(seed: int | Column, customer_id: Column, product: Column) -> Column:
    """Keyed uniform draw u in [0, 1) as a double (exact: N / 2^52)."""
    return draw_units(seed, customer_id, product) / F.lit(float(DRAW_SCALE))


def end_weighted_index(n: Column, k: Column) -> Column:
    """floor(u*(k-1) + 1.5) for u = n / 2^52, exactly: a 1-based index into k valid days.

    The first and last of k >= 3 days get half the chance of the inner ones; k = 1 gives 1.
    """
    return F.shiftright(n * (k - 1) + F.lit(3 << 51), 52).cast("int")


def uniform_index(n: Column, k: Column) -> Column:
    """floor(u*k) + 1 for u = n / 2^52, exactly: each of k days has chance 1/k."""
    return (F.shiftright(n * k, 52) + 1).cast("int")
