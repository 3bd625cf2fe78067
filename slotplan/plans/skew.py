"""Joins of per-customer facts back onto lines, balanced when one customer is very large.

Most customers have a handful of products, but one account may hold a large share of all lines
(a chain with its own item codes). Aggregations are safe: Spark combines map-side, so a hot key
reaches the shuffle as one partial row per input partition. A join of per-customer facts back
onto the lines is not: hashing on the customer alone sends every line of the hot account to one
task.

``attach_per_customer`` splits the facts by size. The facts carry ``n_lines``, the customer's
line count. Customers with more than ``rows_per_task`` lines are *hot*; there are at most
total_lines / rows_per_task of them, which bounds the hot facts, so they are broadcast and their
lines pick them up without moving. All other customers join by shuffle on the key
(customer_id, _part): ``_part`` is 0 for ordinary lines and 1 + spread for hot lines, where the
spread mixes the line's content with the index of the partition it was read from (so identical
copies spread too, and a task retry recomputes the same key). Hot lines therefore scatter over
``ceil(n_lines / rows_per_task)`` keys instead of one, and find no partner on the shuffled side.
Both key columns are primitive, so the sort-merge join sorts on a binary prefix.

Both fact subsets come from the same per-customer table, so Spark reads that table's aggregation
once. The lines keep their key column, so a window over the key sees all lines of an ordinary
customer without another shuffle; ``hot_lines`` gives the other customers' lines for aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_COLUMNS

# Lines one task should take for a single customer before that customer is split.
DEFAULT_ROWS_PER_TASK = 1_000_000
# Keys are counted in so many slots where counting each would take too long; fewer than MOST_LARGE of them can be large.
SLOTS, MOST_LARGE = 65_536, 1_024
KEY = "_part"
_SPLIT = "_n_split"


def customer_line_counts(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key (default: customer), the number of lines (a partially aggregated count)."""
    return rows.groupBy(*(keys or ["customer_id"])).agg(F.count(F.lit(1)).alias("n_lines"))


def split_report(rows: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Per customer, its lines and into how many parts the joins of this module split them.

    Returns customer_id, lines, split (whether there is more than one part) and parts.
    """
    _check(rows_per_task)
    return customer_line_counts(rows).select(
        "customer_id",
        F.col("n_lines").alias("lines"),
        _is_hot(rows_per_task).alias("split"),
        _split(rows_per_task).alias("parts"),
    )


def _check(rows_per_task: int) -> None:
    if rows_per_task < 1:
        raise ValueError("rows_per_task must be positive")


def _is_hot(rows_per_task: int) -> Column:
    return F.col("n_lines") > F.lit(rows_per_task)


def _split(rows_per_task: int) -> Column:
    return F.ceil(F.col("n_lines") / F.lit(rows_per_task)).cast("int")


def _part(split: Column, spread: Column) -> Column:
    """Join part: 0 for an ordinary customer (no split), 1 + spread for a hot one."""
    return F.when(split.isNull(), F.lit(0)).otherwise(spread + 1).cast("int")


def _line_part(rows: DataFrame) -> Column:
    content = [F.col(c) for c in ("product", *DAY_COLUMNS) if c in rows.columns]
    spread = F.pmod(F.xxhash64(*content, F.spark_partition_id()), F.col(_SPLIT))
    return _part(F.col(_SPLIT), spread)


def _split_facts(
    facts: DataFrame, rows_per_task: int, keep: list[str], keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """(hot facts by key with _n_split, ordinary facts by key and _part), fact columns prefixed."""
    split = F.when(_is_hot(rows_per_task), _split(rows_per_task))
    hot = facts.where(_is_hot(rows_per_task)).select(
        *keys, split.alias(_SPLIT), *[F.col(c).alias("_h_" + c) for c in keep]
    )
    # The part is computed from the data rather than written as the literal 0: Spark would
    # propagate a literal into the join condition and shuffle on the key alone, which would
    # put every line of a hot key back into one task.
    cold = facts.where(~_is_hot(rows_per_task)).select(
        *keys, _part(split, F.lit(0)).alias(KEY), *[F.col(c).alias("_c_" + c) for c in keep]
    )
    return hot, cold


def attach_per_customer(
    rows: DataFrame,
    facts: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    how: str = "inner",
    keys: list[str] | None = None,
) -> DataFrame:
    """Join one-row-per-key ``facts`` (with ``n_lines``) onto lines; adds ``_part``.

    ``keys`` defaults to the customer id; (customer_id, product) balances joins on customer
    products, where a group of identical copies may be the large one. ``how`` is ``inner``
    (lines without facts are dropped) or ``left`` (they keep NULL facts).
    """
    _check(rows_per_task)
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keys = keys or ["customer_id"]
    keep = [c for c in facts.columns if c not in keys]
    hot, cold = _split_facts(facts, rows_per_task, keep, keys)
    keyed = rows.join(F.broadcast(hot), keys, "left").withColumn(KEY, _line_part(rows))
    # The shuffled side has one row per ordinary key: it grows with the data and has no size
    # bound that would make broadcasting it safe, so it is joined by sort-merge.
    joined = keyed.join(cold.hint("shuffle_merge"), [*keys, KEY], "left")
    out = joined.select(
        *rows.columns, KEY, *[F.coalesce(F.col("_h_" + c), F.col("_c_" + c)).alias(c) for c in keep]
    )
    return out.where(F.col("n_lines").isNotNull()) if how == "inner" else out


def hot_lines(rows: DataFrame, facts: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The lines of hot customers with their facts; nothing but the few hot facts moves."""
    _check(rows_per_task)
    return rows.join(F.broadcast(facts.where(_is_hot(rows_per_task))), "customer_id")


def _large_slots(rows: DataFrame, slot: Column, rows_per_task: int) -> Column:
    """A map from the slots of keys that hold too many rows for one task to the number of parts they need.

    The counts take the same small space however many keys there are. A slot also counts as large only beyond a share of
    all rows, so fewer than MOST_LARGE are.
    """
    counts = rows.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n_lines"))
    every = counts.agg(F.sum("n_lines").alias("total"), F.collect_list(F.struct("slot", "n_lines")).alias("slots"))
    limit = F.greatest(F.lit(rows_per_task), F.col("total") / MOST_LARGE)
    large = F.filter("slots", lambda s: s["n_lines"] > limit)
    parts = F.transform(large, lambda s: F.struct(s["slot"], F.ceil(s["n_lines"] / F.lit(rows_per_task)).cast("int")))
    return every.select(F.map_from_entries(parts)).scalar()


def in_large_slot(rows: DataFrame, keys: list[str], rows_per_task: int) -> Column:
    """Whether a row's key may hold too many rows for one task: true for all keys that do, and for few others."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")
    return F.try_element_at(_large_slots(rows, slot, rows_per_task), slot).isNotNull()


def attach_known(
    rows: DataFrame, known: DataFrame, fact: str, keys: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Rows plus the column ``fact`` of their key in ``known``, null for keys without one (a balanced left join).

    ``known`` may repeat a key; its largest value counts. Made for facts that few keys have: rows are not grouped by key.
    Keys are counted by slot instead, and those of a large slot are joined like hot customers.
    """
    _check(rows_per_task)
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")
    split = F.try_element_at(_large_slots(rows, slot, rows_per_task), slot)
    facts = known.groupBy(*keys).agg(F.max(fact).alias("_fact")).where(F.col("_fact").isNotNull()).withColumn(_SPLIT, split)
    hot = facts.where(F.col(_SPLIT).isNotNull()).select(*keys, F.col("_fact").alias("_h_fact"))
    cold = facts.where(F.col(_SPLIT).isNull()).select(
        *keys, _part(F.col(_SPLIT), F.lit(0)).alias(KEY), F.col("_fact").alias("_c_fact")
    )
    keyed = rows.withColumn(_SPLIT, split).join(F.broadcast(hot), keys, "left").withColumn(KEY, _line_part(rows))
    joined = keyed.join(cold.hint("shuffle_merge"), [*keys, KEY], "left")
    return joined.select(*[c for c in rows.columns if c != fact], F.coalesce("_h_fact", "_c_fact").alias(fact))


def mark_rows(
    rows: DataFrame, marked: DataFrame, keys: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Rows plus ``_marked``: whether their key occurs in ``marked`` (a balanced semi/anti join).

    Filtering on ``_marked`` gives a semi join, on its negation an anti join; either way a key
    with very many rows is spread over several tasks instead of one.
    """
    joined = attach_known(rows, marked.select(*keys, F.lit(True).alias("_hit")), "_hit", keys, rows_per_task)
    return joined.select(*rows.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias("_marked"))
