"""Apply the eligibility change feed.

The drop is the eligibility at a fixed moment; the feed carries later ``upsert`` and ``delete``
changes per pair (customer_id, exact product text). Changes can arrive late and out of order, and
some are delivered twice (identical rows with the same change_id). Only the *last* change of a
pair by (changed_at, change_id) decides its state, whatever the arrival order:

* ``delete`` leaves no row;
* ``upsert`` leaves one row with its flags (anything other than 1, NULL included, reads as 0),
  or no row when no flag is 1.

Pairs the feed never mentions keep their rows, repeats included. Picking the last change is a
``max`` over a (changed_at, change_id, ...) struct: a partially aggregated group-by, so
redeliveries and heavily changed pairs collapse map-side. Applying changes joins each row to its
pair's change flag (a balanced join, see ``plans.skew``) and unions the surviving rows with the
upserts, so re-applying the same feed gives the same table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotplan.functions.days import DAY_COLUMNS, day_mask, flag_sum
from slotplan.operators.eligibility import ELIGIBILITY_COLUMNS

UPDATE_COLUMNS = [
    "change_id", "customer_id", "product", "op", *DAY_COLUMNS, "changed_at", "received_at",
]
PAIR = ["customer_id", "product"]
IN_FEED = "in_feed"


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical, so any copy will do)."""
    return updates.dropDuplicates(["change_id"])


def latest_changes(updates: DataFrame, as_of=None) -> DataFrame:
    """The last change of every pair by (changed_at, change_id), all feed columns unchanged.

    ``as_of`` (a timestamp, its text in UTC, or a Column) keeps only changes with changed_at <= as_of.
    """
    if isinstance(as_of, str):  # the session's time zone must not shift the moment
        moment = datetime.fromisoformat(as_of)
        as_of = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    feed = updates if as_of is None else updates.where(F.col("changed_at") <= F.lit(as_of))
    rest = [c for c in UPDATE_COLUMNS if c not in ("changed_at", "change_id", "received_at", *PAIR)]
    last = feed.groupBy(*PAIR).agg(
        F.max(F.struct("changed_at", "change_id", *rest, "received_at")).alias("_last")
    )
    return last.select(*[F.col(f"_last.{c}").alias(c) if c not in PAIR else F.col(c) for c in UPDATE_COLUMNS])


def upsert_rows(last: DataFrame) -> DataFrame:
    """Eligibility rows left by the last changes: upserts with at least one flag equal to 1."""
    rows = last.where(F.col("op") == "upsert").select(
        *PAIR, *[F.when(F.col(c) == 1, F.lit(1)).otherwise(F.lit(0)).alias(c) for c in DAY_COLUMNS]
    )
    return rows.where(flag_sum() > 0)


def with_feed_marked(elig: DataFrame, updates: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Eligibility rows with ``in_feed``: does the feed have a change for their pair?

    Operators that get these rows as ``elig``, with the same whole feed, don't match the two again. So where several of
    them follow, the rows are stored once.
    """
    from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK, mark_rows

    marked = mark_rows(elig.select(*ELIGIBILITY_COLUMNS), updates, PAIR, rows_per_task or DEFAULT_ROWS_PER_TASK)
    return marked.withColumnRenamed("_marked", IN_FEED)


def _rows_by_change(elig: DataFrame, last: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Eligibility rows with a ``_changed`` flag: does the feed have a change for their pair?

    A balanced join (``plans.skew.mark_rows``): a pair with very many identical lines is spread
    over several tasks rather than sent to one.
    """
    marked = elig if IN_FEED in elig.columns else with_feed_marked(elig, last, rows_per_task)
    return marked.select(*ELIGIBILITY_COLUMNS, F.col(IN_FEED).alias("_changed"))


def apply_changes(elig: DataFrame, last: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Eligibility with every changed pair replaced by its last change."""
    kept = _rows_by_change(elig, last, rows_per_task).where(~F.col("_changed")).drop("_changed")
    return kept.select(*ELIGIBILITY_COLUMNS).unionByName(upsert_rows(last))


def merge_eligibility(
    elig: DataFrame, updates: DataFrame, as_of=None, rows_per_task: int | None = None
) -> DataFrame:
    """Eligibility brought up to date by the feed (optionally only changes up to ``as_of``)."""
    if as_of is not None:  # marks of the whole feed don't hold for a part of it
        elig = elig.select(*ELIGIBILITY_COLUMNS)
    return apply_changes(elig, latest_changes(updates, as_of), rows_per_task)


def _before_after(elig: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of changed pairs before (from eligibility) and after (from the last changes)."""
    before = _rows_by_change(elig, last).where(F.col("_changed")).drop("_changed")
    return before, upsert_rows(last)


def changed_customers(elig: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers whose multiset of (product, flags) rows the feed altered, with row counts.

    Only changed pairs can differ, so the comparison runs on their rows alone; rows_after is
    rows_before plus the change in row count over the customer's changed pairs.
    """
    last = latest_changes(updates)
    before, after = _before_after(elig, last)
    key = [*PAIR, *DAY_COLUMNS]
    nb = before.groupBy(*key).agg(F.count(F.lit(1)).alias("_nb"))
    na = after.groupBy(*key).agg(F.count(F.lit(1)).alias("_na"))
    per_row = nb.join(na, key, "full").select(
        "customer_id",
        F.coalesce(F.col("_nb"), F.lit(0)).alias("_nb"),
        F.coalesce(F.col("_na"), F.lit(0)).alias("_na"),
    )
    delta = (
        per_row.groupBy("customer_id")
        .agg(
            F.sum(F.col("_na") - F.col("_nb")).alias("_delta"),
            F.max((F.col("_na") != F.col("_nb")).cast("int")).alias("_changed"),
        )
        .where(F.col("_changed") == 1)
    )
    totals = elig.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows_before"))
    joined = delta.join(totals, "customer_id", "left")
    rows_before = F.coalesce(F.col("rows_before"), F.lit(0))
    return joined.select(
        "customer_id",
        rows_before.cast("bigint").alias("rows_before"),
        (rows_before + F.col("_delta")).cast("bigint").alias("rows_after"),
    )


def _mask_days(mask: Column) -> Column:
    """Ascending day numbers 1..6 whose bit is set in a 6-bit mask."""
    return F.filter(F.sequence(F.lit(1), F.lit(6)), lambda d: F.call_function("shiftright", mask, d - 1).bitwiseAND(1) == 1)


def eligibility_diff(elig: DataFrame, updates: DataFrame) -> DataFrame:
    """Pairs whose valid days (union over rows) differ before and after the feed."""
    last = latest_changes(updates)
    before, after = _before_after(elig, last)
    mb = before.groupBy(*PAIR).agg(F.bit_or(day_mask()).alias("_mb"))
    ma = after.select(*PAIR, day_mask().alias("_ma"))
    pairs = last.select(*PAIR).join(mb, PAIR, "left").join(ma, PAIR, "left")
    b = F.coalesce(F.col("_mb"), F.lit(0))
    a = F.coalesce(F.col("_ma"), F.lit(0))
    change = F.when(b == 0, F.lit("added")).when(a == 0, F.lit("removed")).otherwise(F.lit("modified"))
    return pairs.where(b != a).select(
        *PAIR,
        _mask_days(b).alias("days_before"),
        _mask_days(a).alias("days_after"),
        change.alias("change"),
    )


def out_of_order_updates(updates: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change (by changed_at, change_id) of the same pair.

    A change c qualifies when its received_at is later than the earliest arrival among the
    pair's newer changes. Changes are grouped by the hour of changed_at: every change of a later
    hour is newer, so the earliest arrival of later hours comes from a small per-(pair, hour)
    table, and only changes within the same hour need a running minimum. A pair that changes all
    the time is thus split by hour instead of being sorted in one task.
    """
    changes = distinct_changes(updates).withColumn("_hour", F.date_trunc("hour", "changed_at"))
    per_hour = changes.groupBy(*PAIR, "_hour").agg(F.min("received_at").alias("_first"))
    later_hours = Window.partitionBy(*PAIR).orderBy(F.col("_hour").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_hour = per_hour.select(*PAIR, "_hour", F.min("_first").over(later_hours).alias("_after_hour"))
    newer_in_hour = (
        Window.partitionBy(*PAIR, "_hour")
        .orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = changes.withColumn("_after_in_hour", F.min("received_at").over(newer_in_hour))
    joined = ranked.join(after_hour, [*PAIR, "_hour"])
    earliest_newer = F.least(F.col("_after_in_hour"), F.col("_after_hour"))
    return joined.where(F.col("received_at") > earliest_newer).select(
        "change_id", "customer_id", "product", "changed_at", "received_at"
    )


# ---------------------------------------------------------------------------------------------
# DuckDB statements over ``offer_day_updates`` and the typed ``eligibility`` relation.

LATEST_CHANGE_SQL = """
SELECT change_id, customer_id, product, op, monday, tuesday, wednesday, thursday, friday, saturday,
       changed_at, received_at
FROM (SELECT DISTINCT * FROM offer_day_updates {where})
QUALIFY row_number() OVER (PARTITION BY customer_id, product ORDER BY changed_at DESC, change_id DESC) = 1
"""

def merge_sql(where: str = "") -> str:
    """DuckDB: eligibility after applying the feed (``where`` filters the feed)."""
    last = LATEST_CHANGE_SQL.format(where=where)
    flags = ", ".join(f"CASE WHEN {c} = 1 THEN 1 ELSE 0 END AS {c}" for c in DAY_COLUMNS)
    return f"""
WITH last AS ({last})
SELECT e.customer_id, e.product, e.monday, e.tuesday, e.wednesday, e.thursday, e.friday, e.saturday
FROM eligibility e ANTI JOIN last l ON e.customer_id = l.customer_id AND e.product = l.product
UNION ALL
SELECT * FROM (SELECT customer_id, product, {flags} FROM last WHERE op = 'upsert')
WHERE monday + tuesday + wednesday + thursday + friday + saturday > 0
"""

OUT_OF_ORDER_SQL = """
SELECT change_id, customer_id, product, changed_at, received_at FROM (
  SELECT *, min(received_at) OVER (PARTITION BY customer_id, product ORDER BY changed_at DESC, change_id DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earliest_newer
  FROM (SELECT DISTINCT * FROM offer_day_updates) d) t
WHERE received_at > earliest_newer
"""

CHANGED_CUSTOMERS_SQL = """
WITH b AS (SELECT customer_id, product, monday, tuesday, wednesday, thursday, friday, saturday, count(*) AS n
           FROM eligibility GROUP BY ALL),
a AS (SELECT customer_id, product, monday, tuesday, wednesday, thursday, friday, saturday, count(*) AS n
      FROM merged GROUP BY ALL),
d AS (SELECT DISTINCT coalesce(b.customer_id, a.customer_id) AS customer_id
      FROM b FULL JOIN a USING (customer_id, product, monday, tuesday, wednesday, thursday, friday, saturday)
      WHERE coalesce(b.n, 0) <> coalesce(a.n, 0))
SELECT d.customer_id,
       (SELECT count(*) FROM eligibility e WHERE e.customer_id = d.customer_id)::BIGINT AS rows_before,
       (SELECT count(*) FROM merged m WHERE m.customer_id = d.customer_id)::BIGINT AS rows_after
FROM d
"""

ELIGIBILITY_DIFF_SQL = """
WITH b AS (SELECT customer_id, product,
                  bit_or(monday + 2*tuesday + 4*wednesday + 8*thursday + 16*friday + 32*saturday) AS m
           FROM eligibility GROUP BY ALL),
a AS (SELECT customer_id, product,
             bit_or(monday + 2*tuesday + 4*wednesday + 8*thursday + 16*friday + 32*saturday) AS m
      FROM merged GROUP BY ALL),
j AS (SELECT customer_id, product, coalesce(b.m, 0) AS mb, coalesce(a.m, 0) AS ma
      FROM b FULL JOIN a USING (customer_id, product))
SELECT customer_id, product,
       [d FOR d IN range(1, 7) IF (mb >> (d - 1)) & 1 = 1]::INTEGER[] AS days_before,
       [d FOR d IN range(1, 7) IF (ma >> (d - 1)) & 1 = 1]::INTEGER[] AS days_after,
       CASE WHEN mb = 0 THEN 'added' WHEN ma = 0 THEN 'removed' ELSE 'modified' END AS change
FROM j WHERE mb <> ma
"""
