"""Validate the raw eligibility drop.

A line is usable when its customer id is an integer in the signed 64-bit range, its product text
is not blank and at least one of its six flags is 1. Usable lines become typed eligibility rows;
the others go to a quarantine with the first reason they fail. All of it is narrow (one scan, no
shuffle) except the reports that count or compare lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_COLUMNS, day_mask, flag_sum, valid_day_array
from slotplan.functions.parsing import is_plain_flag, parse_customer_id, parse_flag, product_present
from slotplan.sources.tables import OFFER_DAY_COLUMNS

ELIGIBILITY_COLUMNS = ["customer_id", "product", *DAY_COLUMNS]

# Quarantine reasons, in the order they are tested.
REASONS = ["bad_customer_id", "missing_product", "no_valid_day"]


def _checked(raw: DataFrame) -> DataFrame:
    """Raw lines plus parsed id, product check and 0/1 flags (prefixed ``_``)."""
    return raw.select(
        *OFFER_DAY_COLUMNS,
        parse_customer_id(F.col("customer_id")).alias("_customer_id"),
        product_present(F.col("product")).alias("_product_ok"),
        *[parse_flag(F.col(c)).alias("_" + c) for c in DAY_COLUMNS],
    )


def eligibility(raw: DataFrame) -> DataFrame:
    """Typed eligibility: one row per usable raw line, repeated lines kept.

    Columns: customer_id bigint, product string (text kept exactly), monday..saturday int (0/1).
    """
    typed = raw.select(
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        F.col("product"),
        *[parse_flag(F.col(c)).alias(c) for c in DAY_COLUMNS],
    )
    return typed.where(
        F.col("customer_id").isNotNull() & product_present(F.col("product")) & (flag_sum() > 0)
    )


def keep_valid(typed: DataFrame) -> DataFrame:
    """Typed rows with at least one flag equal to 1; flags other than 1 read as 0.

    Used for eligibility that comes from elsewhere than the raw drop (a derived table or a
    merged state): a flag counts as valid only when it is exactly 1.
    """
    return typed.select(
        "customer_id",
        "product",
        *[F.when(F.col(c) == 1, F.lit(1)).otherwise(F.lit(0)).alias(c) for c in DAY_COLUMNS],
    ).where(F.col("customer_id").isNotNull() & F.col("product").isNotNull() & (flag_sum() > 0))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw lines that eligibility drops, texts unchanged, with the first failing reason."""
    checked = _checked(raw)
    reason = (
        F.when(F.col("_customer_id").isNull(), F.lit(REASONS[0]))
        .when(~F.col("_product_ok"), F.lit(REASONS[1]))
        .when(flag_sum("_") == 0, F.lit(REASONS[2]))
    )
    return checked.select(*OFFER_DAY_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_days(elig: DataFrame) -> DataFrame:
    """Each eligible row's valid day ids, ascending, and their count (1..6)."""
    return elig.select(
        "customer_id",
        "product",
        valid_day_array().alias("valid_days"),
        flag_sum().cast("int").alias("n_valid"),
    )


def quality_summary(raw: DataFrame) -> DataFrame:
    """Counts of raw lines by validation outcome and kind of dirt, one row per measure.

    Measures: lines, kept, the three quarantine reasons, odd_flag_text (a flag other than exactly
    '0' or '1'), repeated_line (lines minus distinct lines) and repeated_pair (kept rows whose
    customer and product occur on another kept row). Line-level measures are one aggregation; the
    two repeat measures each shuffle the lines.
    """
    checked = _checked(raw)
    reason = (
        F.when(F.col("_customer_id").isNull(), F.lit(REASONS[0]))
        .when(~F.col("_product_ok"), F.lit(REASONS[1]))
        .when(flag_sum("_") == 0, F.lit(REASONS[2]))
    )
    odd = ~(is_plain_flag(F.col(DAY_COLUMNS[0])))
    for c in DAY_COLUMNS[1:]:
        odd = odd | ~is_plain_flag(F.col(c))
    line_counts = checked.select(reason.alias("reason"), odd.alias("odd")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS],
        F.count_if(F.col("odd")).alias("odd_flag_text"),
    )
    # Nearly all lines differ, so they are brought together before they are counted: a task that counted what it reads
    # would hold all of it. The flags, six texts, become one of six digits, unless any is odd.
    line = ["customer_id", "product", "plain_flags", "odd_flags"]
    flags = [F.when(~odd, F.concat(*DAY_COLUMNS)).alias(line[2]), F.when(odd, F.struct(*DAY_COLUMNS)).alias(line[3])]
    # Lines minus distinct lines = sum over groups of identical lines of (copies - 1).
    repeated_lines = (
        raw.select("customer_id", "product", *flags)
        .hint("rebalance", *line)
        .groupBy(*line)
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_line"))
    )
    repeated_pairs = (
        eligibility(raw)
        .select("customer_id", "product")
        .hint("rebalance", "customer_id", "product")
        .groupBy("customer_id", "product")
        .count()
        .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("repeated_pair"))
    )
    # Each one-row aggregate is unpivoted to (measure, rows) and the three are stacked.
    parts = []
    for table in (line_counts, repeated_lines, repeated_pairs):
        names = table.columns
        stack = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in names)
        parts.append(table.selectExpr(f"stack({len(names)}, {stack}) as (measure, rows)"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_offers(elig: DataFrame) -> DataFrame:
    """(customer, exact product) pairs on more than one eligible row, and whether copies disagree."""
    return (
        elig.groupBy("customer_id", "product")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(day_mask()).alias("_lo"),
            F.max(day_mask()).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("customer_id", "product", "copies", (F.col("_lo") != F.col("_hi")).alias("conflicting"))
    )


def unscheduled_customers(raw: DataFrame) -> DataFrame:
    """Customers whose id parses on some line but who have no eligible row; with their line count."""
    checked = _checked(raw).select(
        F.col("_customer_id").alias("customer_id"),
        (F.col("_product_ok") & (flag_sum("_") > 0)).alias("_usable"),
    ).where(F.col("customer_id").isNotNull())
    return (
        checked.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.max(F.col("_usable").cast("int")).alias("_any"))
        .where(F.col("_any") == 0)
        .select("customer_id", "lines")
    )


def open_day_counts(elig: DataFrame) -> DataFrame:
    """Per customer, m = the number of days valid on at least one of its eligible rows."""
    agg = elig.groupBy("customer_id").agg(*[F.max(c).alias(c) for c in DAY_COLUMNS])
    return agg.select("customer_id", flag_sum().cast("int").alias("m"))


def pick_path_counts(raw: DataFrame) -> DataFrame:
    """Lines with a usable id and product, counted by the rule that will place them.

    Paths: no_valid_day (k = 0), single_day (k = 1), roulette (k = m > 1), random (1 < k < m),
    where k is the line's number of valid days and m its customer's open-day count. The
    customer-level m is joined back by customer id; see ``plans.skew`` for why this join stays
    balanced when one customer holds a large share of lines.
    """
    from slotplan.plans.skew import attach_per_customer

    lines = raw.select(
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        F.col("product"),
        *[parse_flag(F.col(c)).alias(c) for c in DAY_COLUMNS],
    ).where(F.col("customer_id").isNotNull() & product_present(F.col("product")))
    # Lines without a valid day have all flags 0, so the per-day maximum over all lines equals
    # the maximum over eligible rows: m comes from the same aggregation as the line count.
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.max(c).alias(c) for c in DAY_COLUMNS]
    ).select("customer_id", "n_lines", flag_sum().cast("int").alias("m"))
    lines = lines.select("customer_id", "product", *DAY_COLUMNS, flag_sum().cast("int").alias("k"))
    joined = attach_per_customer(lines, per_customer, how="left")
    path = (
        F.when(F.col("k") == 0, F.lit("no_valid_day"))
        .when(F.col("k") == 1, F.lit("single_day"))
        .when(F.col("k") == F.col("m"), F.lit("roulette"))
        .otherwise(F.lit("random"))
    )
    counts = joined.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    paths = lines.sparkSession.createDataFrame(
        [(p,) for p in ["no_valid_day", "single_day", "roulette", "random"]], "path string"
    )
    return paths.join(F.broadcast(counts), "path", "left").select(
        "path", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the raw table ``offer_days``, used by the tests as an independent
# statement of what each operator returns.

_FLAG_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+]?0*1') THEN 1 ELSE 0 END"
_ID_SQL = "CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END"

CHECKED_LINES_SQL = f"""
SELECT customer_id AS raw_customer_id, product, monday AS raw_monday, tuesday AS raw_tuesday,
       wednesday AS raw_wednesday, thursday AS raw_thursday, friday AS raw_friday,
       saturday AS raw_saturday,
       {_ID_SQL} AS customer_id,
       (product IS NOT NULL AND length(trim(product)) > 0) AS product_ok,
       {", ".join(_FLAG_SQL.format(c=c) + " AS " + c for c in DAY_COLUMNS)}
FROM offer_days
"""

ELIGIBILITY_SQL = f"""
SELECT customer_id, product, {", ".join(DAY_COLUMNS)}
FROM ({CHECKED_LINES_SQL}) l
WHERE customer_id IS NOT NULL AND product_ok
  AND monday + tuesday + wednesday + thursday + friday + saturday > 0
"""

VALID_DAYS_SQL = f"""
SELECT customer_id, product,
       list_filter([CASE WHEN monday = 1 THEN 1 END, CASE WHEN tuesday = 1 THEN 2 END,
                    CASE WHEN wednesday = 1 THEN 3 END, CASE WHEN thursday = 1 THEN 4 END,
                    CASE WHEN friday = 1 THEN 5 END, CASE WHEN saturday = 1 THEN 6 END],
                   lambda x: x IS NOT NULL)::INTEGER[] AS valid_days,
       (monday + tuesday + wednesday + thursday + friday + saturday)::INTEGER AS n_valid
FROM ({ELIGIBILITY_SQL}) e
"""

QUARANTINE_SQL = f"""
SELECT raw_customer_id AS customer_id, product, raw_monday AS monday, raw_tuesday AS tuesday,
       raw_wednesday AS wednesday, raw_thursday AS thursday, raw_friday AS friday,
       raw_saturday AS saturday,
       CASE WHEN customer_id IS NULL THEN 'bad_customer_id'
            WHEN NOT product_ok THEN 'missing_product'
            ELSE 'no_valid_day' END AS reason
FROM ({CHECKED_LINES_SQL}) l
WHERE customer_id IS NULL OR NOT product_ok
   OR monday + tuesday + wednesday + thursday + friday + saturday = 0
"""

DUPLICATE_OFFERS_SQL = f"""
SELECT customer_id, product, count(*)::BIGINT AS copies,
       count(DISTINCT (monday, tuesday, wednesday, thursday, friday, saturday)) > 1 AS conflicting
FROM ({ELIGIBILITY_SQL}) e
GROUP BY customer_id, product
HAVING count(*) > 1
"""

UNSCHEDULED_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS lines
FROM ({CHECKED_LINES_SQL}) l
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING max(CASE WHEN product_ok AND monday + tuesday + wednesday + thursday + friday + saturday > 0
                THEN 1 ELSE 0 END) = 0
"""

OFFER_QUALITY_SUMMARY_SQL = f"""
WITH l AS ({CHECKED_LINES_SQL}),
r AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'bad_customer_id'
                 WHEN NOT product_ok THEN 'missing_product'
                 WHEN monday + tuesday + wednesday + thursday + friday + saturday = 0 THEN 'no_valid_day'
            END AS reason,
            NOT (coalesce(raw_monday IN ('0','1'), false) AND coalesce(raw_tuesday IN ('0','1'), false)
             AND coalesce(raw_wednesday IN ('0','1'), false) AND coalesce(raw_thursday IN ('0','1'), false)
             AND coalesce(raw_friday IN ('0','1'), false) AND coalesce(raw_saturday IN ('0','1'), false)) AS odd
  FROM l),
e AS ({ELIGIBILITY_SQL}),
pairs AS (SELECT count(*) AS c FROM e GROUP BY customer_id, product),
dist AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM offer_days))
SELECT measure, rows::BIGINT AS rows FROM (
  SELECT 'lines' AS measure, (SELECT count(*) FROM offer_days) AS rows
  UNION ALL SELECT 'kept', (SELECT count(*) FROM r WHERE reason IS NULL)
  UNION ALL SELECT 'bad_customer_id', (SELECT count(*) FROM r WHERE reason = 'bad_customer_id')
  UNION ALL SELECT 'missing_product', (SELECT count(*) FROM r WHERE reason = 'missing_product')
  UNION ALL SELECT 'no_valid_day', (SELECT count(*) FROM r WHERE reason = 'no_valid_day')
  UNION ALL SELECT 'odd_flag_text', (SELECT count(*) FROM r WHERE odd)
  UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM offer_days) - (SELECT c FROM dist)
  UNION ALL SELECT 'repeated_pair', (SELECT coalesce(sum(c), 0) FROM pairs WHERE c > 1)
) t
"""
