"""Weekday constants and column helpers.

Days are numbered Monday = 1 .. Saturday = 6; Sunday is never a valid offer day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag column names of the eligibility tables, Monday first.
DAY_COLUMNS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]
# Day names as they appear in schedules, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def day_name(day_id: Column) -> Column:
    """Day id 1..6 to its name; NULL outside that range."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(day_id.between(1, 6), F.element_at(names, day_id.cast("int")))


def day_id_of_name(name: Column) -> Column:
    """Canonical day name (exact text) to its id 1..6, NULL for anything else."""
    expr = F.lit(None).cast("int")
    for i, n in reversed(list(enumerate(DAY_NAMES, start=1))):
        expr = F.when(name == F.lit(n), F.lit(i)).otherwise(expr)
    return expr


def recognized_day(text: Column) -> Column:
    """Canonical day name of free text: trimmed of spaces, compared without case.

    Returns NULL for NULL, Sunday or any text that is not one of Monday..Saturday.
    """
    t = F.lower(F.trim(text))
    expr = F.lit(None).cast("string")
    for n in reversed(DAY_NAMES):
        expr = F.when(t == F.lit(n.lower()), F.lit(n)).otherwise(expr)
    return expr


def flag_sum(prefix: str = "") -> Column:
    """Number of the six 0/1 flag columns that are 1."""
    return reduce(lambda a, b: a + b, [F.col(prefix + c) for c in DAY_COLUMNS])


def valid_day_array(prefix: str = "") -> Column:
    """Ascending array of the day ids whose flag is 1."""
    return F.array_compact(
        F.array(*[F.when(F.col(prefix + c) == 1, F.lit(i)) for i, c in enumerate(DAY_COLUMNS, start=1)])
    )


def day_mask(prefix: str = "") -> Column:
    """Valid days as a 6-bit mask: bit d-1 set when day d is valid (Monday is bit 0)."""
    return reduce(
        lambda a, b: a + b,
        [F.col(prefix + c) * F.lit(1 << i) for i, c in enumerate(DAY_COLUMNS)],
    ).cast("int")


def nth_valid_day(index: Column, prefix: str = "") -> Column:
    """Day id of the index-th (1-based) flag equal to 1, scanning Monday to Saturday.

    ``index`` is referenced once, so an expensive index expression is evaluated once per row.
    """
    return F.element_at(valid_day_array(prefix), index)
