"""DuckDB statements of what the named queries return, over the raw tables as views.

Each constant is a complete query over the views ``offer_days``, ``offer_day_updates`` and
``incumbent_plan``. They are an independent, single-node statement of the same rules, used by the
tests to check the Spark plans; queries whose output is approximate or whose day choice is open
have no statement here.
"""

from __future__ import annotations

from slotplan.functions.days import DAY_COLUMNS, DAY_NAMES
from slotplan.operators.assign import assign_days_sql, random_day_sql, roulette_day_sql, uniform_day_sql
from slotplan.operators.calendar import CALENDAR_ENTRIES_SQL, WEEKLY_CALENDAR_SQL
from slotplan.operators.changes import (
    CHANGED_CUSTOMERS_SQL,
    ELIGIBILITY_DIFF_SQL,
    LATEST_CHANGE_SQL,
    OUT_OF_ORDER_SQL,
    merge_sql,
)
from slotplan.operators.eligibility import (
    DUPLICATE_OFFERS_SQL,
    ELIGIBILITY_SQL,
    OFFER_QUALITY_SUMMARY_SQL,
    QUARANTINE_SQL,
    UNSCHEDULED_CUSTOMERS_SQL,
    VALID_DAYS_SQL,
)
from slotplan.operators.incumbent import (
    INCUMBENT_FITNESS_SQL,
    INCUMBENT_PLAN_CLEAN_SQL,
    INCUMBENT_PLAN_SQL,
    INCUMBENT_SCORE_SQL,
)
from slotplan.operators.optimal import OPTIMAL_FITNESS_SQL
from slotplan.operators.profile import CUMULATIVE_SQL, SCARCITY_SQL, SUPPLY_SQL, WEIGHTS_SQL
from slotplan.operators.violations import PLAN_VIOLATIONS_SQL

_NAMES = "[" + ", ".join(f"'{d}'" for d in DAY_NAMES) + "]"
_BASE = f"eligibility AS ({ELIGIBILITY_SQL}), supply AS ({SUPPLY_SQL})"


def _fitness_cte(assigned_sql: str, prefix: str = "") -> str:
    return (
        f"{prefix}assigned AS ({assigned_sql}), "
        f"{prefix}fit AS (SELECT customer_id, max(n)::INTEGER AS fitness FROM "
        f"(SELECT customer_id, day_id, count(*) AS n FROM {prefix}assigned GROUP BY ALL) l GROUP BY customer_id)"
    )


def _schedule_sql(assigned_sql: str) -> str:
    return f"""
WITH {_BASE}, {_fitness_cte(assigned_sql)}
SELECT a.customer_id AS CustomerId, a.product, {_NAMES}[a.day_id] AS day, f.fitness
FROM assigned a JOIN fit f USING (customer_id)
"""


def schedule_over(eligibility_sql: str) -> str:
    """The default schedule over any statement of typed eligibility (flags other than 1 read as 0)."""
    flags = ", ".join(f"CASE WHEN {c} = 1 THEN 1 ELSE 0 END AS {c}" for c in DAY_COLUMNS)
    return f"""
WITH typed AS (SELECT customer_id, product, {flags} FROM ({eligibility_sql}) x),
eligibility AS (SELECT * FROM typed WHERE customer_id IS NOT NULL AND product IS NOT NULL
                AND monday + tuesday + wednesday + thursday + friday + saturday > 0),
supply AS ({SUPPLY_SQL}), {_fitness_cte(assign_days_sql())}
SELECT a.customer_id AS CustomerId, a.product, {_NAMES}[a.day_id] AS day, f.fitness
FROM assigned a JOIN fit f USING (customer_id)
"""


def score_over(schedule_sql: str) -> str:
    """Overall performance of a schedule statement."""
    return (
        "SELECT avg(fitness)::DOUBLE AS overall_performance "
        f"FROM (SELECT DISTINCT CustomerId, fitness FROM ({schedule_sql}) s) d"
    )


def _with_schedule(body: str, extra_ctes: str = "") -> str:
    """``body`` over a CTE ``sched`` holding the default schedule (plus ``extra_ctes``)."""
    extra = f", {extra_ctes}" if extra_ctes else ""
    return f"""
WITH {_BASE}, {_fitness_cte(assign_days_sql())},
sched AS (SELECT a.customer_id AS CustomerId, a.product, {_NAMES}[a.day_id] AS day, f.fitness
          FROM assigned a JOIN fit f USING (customer_id)){extra}
{body}
"""


ELIGIBILITY = ELIGIBILITY_SQL
VALID_DAYS = VALID_DAYS_SQL
OFFER_QUARANTINE = QUARANTINE_SQL
OFFER_QUALITY_SUMMARY = OFFER_QUALITY_SUMMARY_SQL
DUPLICATE_OFFERS = DUPLICATE_OFFERS_SQL
UNSCHEDULED_CUSTOMERS = UNSCHEDULED_CUSTOMERS_SQL

DAY_SUPPLY = f"WITH {_BASE} SELECT * FROM supply"
DAY_SCARCITY = f"WITH {_BASE} {SCARCITY_SQL}"
DAY_WEIGHTS = f"WITH {_BASE} {WEIGHTS_SQL}"
CUMULATIVE_WEIGHTS = f"WITH {_BASE} {CUMULATIVE_SQL}"
RANDOM_DAY = f"WITH {_BASE} {random_day_sql()}"
UNIFORM_DAY = f"WITH {_BASE} {uniform_day_sql()}"
ROULETTE_DAY = f"WITH {_BASE} {roulette_day_sql()}"
ASSIGN_DAYS = f"WITH {_BASE} {assign_days_sql()}"
DAY_LOAD = f"WITH {_BASE}, assigned AS ({assign_days_sql()}) SELECT customer_id, day_id, count(*)::BIGINT AS load FROM assigned GROUP BY ALL"
CUSTOMER_FITNESS = f"WITH {_BASE}, {_fitness_cte(assign_days_sql())} SELECT * FROM fit"

OFFER_SCHEDULE = _schedule_sql(assign_days_sql())
RANDOM_PICK_SCHEDULE = _schedule_sql(random_day_sql())
UNIFORM_SCHEDULE = _schedule_sql(uniform_day_sql())
OVERALL_PERFORMANCE = _with_schedule(
    "SELECT avg(fitness)::DOUBLE AS overall_performance FROM (SELECT DISTINCT CustomerId, fitness FROM sched) d"
)
FITNESS_DISTRIBUTION = _with_schedule(
    "SELECT fitness, count(DISTINCT CustomerId)::BIGINT AS customers FROM sched GROUP BY fitness"
)
WEEKDAY_WORKLOAD = _with_schedule(
    f"""SELECT d.day, count(s.CustomerId)::BIGINT AS offers, count(DISTINCT s.CustomerId)::BIGINT AS visits
FROM (SELECT unnest({_NAMES}) AS day) d LEFT JOIN sched s ON s.day = d.day GROUP BY d.day"""
)
PRODUCT_DAY_MIX = _with_schedule(
    "SELECT product, day, count(*)::BIGINT AS offers, count(DISTINCT CustomerId)::BIGINT AS customers "
    "FROM sched GROUP BY product, day"
)
TOP_FITNESS_CUSTOMERS = _with_schedule(
    """SELECT row_number() OVER (ORDER BY fitness DESC, CustomerId)::INTEGER AS rank, CustomerId, fitness, products
FROM (SELECT CustomerId, max(fitness) AS fitness, count(*)::BIGINT AS products FROM sched GROUP BY CustomerId) c
ORDER BY fitness DESC, CustomerId LIMIT 100"""
)
WEEKLY_CALENDAR = _with_schedule(WEEKLY_CALENDAR_SQL)
CALENDAR_ENTRIES = _with_schedule(CALENDAR_ENTRIES_SQL)
SCHEDULE_VIOLATIONS = _with_schedule(
    f"SELECT * FROM ({PLAN_VIOLATIONS_SQL}) v",
    f"plan AS (SELECT CustomerId AS customer_id, product, list_position({_NAMES}, day) AS day_id FROM sched)",
)

OPTIMAL_FITNESS = f"WITH {_BASE} SELECT * FROM ({OPTIMAL_FITNESS_SQL}) q"
FITNESS_GAP = f"""
WITH {_BASE}, {_fitness_cte(assign_days_sql())}, opt AS ({OPTIMAL_FITNESS_SQL})
SELECT customer_id, fitness, optimal_fitness, (fitness - optimal_fitness)::INTEGER AS gap
FROM fit JOIN opt USING (customer_id)
"""
FITNESS_BY_OFFER_COUNT = f"""
WITH {_BASE}, {_fitness_cte(assign_days_sql())}, opt AS ({OPTIMAL_FITNESS_SQL}),
offers AS (SELECT customer_id, count(*)::BIGINT AS n_offers FROM eligibility GROUP BY customer_id)
SELECT n_offers, count(*)::BIGINT AS customers, avg(fitness)::DOUBLE AS mean_fitness,
       avg(optimal_fitness)::DOUBLE AS mean_optimal
FROM offers JOIN fit USING (customer_id) JOIN opt USING (customer_id) GROUP BY n_offers
"""
METHOD_COMPARISON = f"""
WITH {_BASE}, {_fitness_cte(assign_days_sql(), "a_")}, {_fitness_cte(random_day_sql(), "r_")},
{_fitness_cte(uniform_day_sql(), "u_")}, opt AS ({OPTIMAL_FITNESS_SQL}),
per AS (SELECT 'assign' AS method, fitness FROM a_fit UNION ALL SELECT 'random', fitness FROM r_fit
        UNION ALL SELECT 'uniform', fitness FROM u_fit UNION ALL SELECT 'optimal', optimal_fitness FROM opt),
methods AS (SELECT unnest(['assign', 'random', 'uniform', 'optimal']) AS method)
SELECT m.method, count(p.fitness)::BIGINT AS customers, coalesce(sum(p.fitness), 0)::BIGINT AS total_fitness,
       CASE WHEN count(p.fitness) > 0 THEN sum(p.fitness)::DOUBLE / count(p.fitness)::DOUBLE END AS score
FROM methods m LEFT JOIN per p USING (method) GROUP BY m.method
"""
SEED_SWEEP = (
    f"WITH {_BASE}, "
    + ", ".join(_fitness_cte(assign_days_sql(75 + i, 42 + i), f"s{i}_") for i in range(10))
    + " "
    + " UNION ALL ".join(
        f"SELECT {i}::INTEGER AS run, {75 + i}::INTEGER AS random_seed, {42 + i}::INTEGER AS roulette_seed, "
        f"(SELECT avg(fitness)::DOUBLE FROM s{i}_fit) AS score"
        for i in range(10)
    )
)

PICK_PATH_COUNTS = f"""
WITH l AS (SELECT * FROM ({ELIGIBILITY_SQL.replace(
    "AND monday + tuesday + wednesday + thursday + friday + saturday > 0", "")}) x),
eligibility AS ({ELIGIBILITY_SQL}),
open AS (SELECT customer_id, (max(monday) + max(tuesday) + max(wednesday) + max(thursday) + max(friday)
                              + max(saturday)) AS m FROM eligibility GROUP BY customer_id),
p AS (SELECT CASE WHEN k = 0 THEN 'no_valid_day' WHEN k = 1 THEN 'single_day'
                  WHEN k = m THEN 'roulette' ELSE 'random' END AS path
      FROM (SELECT l.customer_id, monday + tuesday + wednesday + thursday + friday + saturday AS k
            FROM l) l2 LEFT JOIN open USING (customer_id)),
paths AS (SELECT unnest(['no_valid_day', 'single_day', 'roulette', 'random']) AS path)
SELECT paths.path, count(p.path)::BIGINT AS rows FROM paths LEFT JOIN p USING (path) GROUP BY paths.path
"""

INCUMBENT_PLAN_CLEAN = INCUMBENT_PLAN_CLEAN_SQL
INCUMBENT_FITNESS = INCUMBENT_FITNESS_SQL
INCUMBENT_SCORE = INCUMBENT_SCORE_SQL
INCUMBENT_VIOLATIONS = f"""
WITH {_BASE}, plan AS ({INCUMBENT_PLAN_SQL})
SELECT * FROM ({PLAN_VIOLATIONS_SQL}) q
"""
INCUMBENT_CALENDAR = f"""
WITH inc AS ({INCUMBENT_FITNESS_SQL}),
sched AS (SELECT c.CustomerId, c.product, c.day, inc.fitness
          FROM ({INCUMBENT_PLAN_CLEAN_SQL}) c JOIN inc ON inc.customer_id = c.CustomerId)
{WEEKLY_CALENDAR_SQL}
"""
SCORE_BAND = f"""
WITH {_BASE}, {_fitness_cte(assign_days_sql())}, inc AS ({INCUMBENT_FITNESS_SQL}),
s AS (SELECT (SELECT avg(fitness)::DOUBLE FROM fit) AS score, (SELECT avg(fitness)::DOUBLE FROM inc) AS incumbent_score)
SELECT score, incumbent_score, score - incumbent_score AS gap,
       (CASE WHEN score - incumbent_score IS NULL THEN NULL
             WHEN score - incumbent_score <= 0 THEN 100 WHEN score - incumbent_score < 5 THEN 95
             WHEN score - incumbent_score < 10 THEN 90 WHEN score - incumbent_score < 20 THEN 85
             WHEN score - incumbent_score < 30 THEN 80 WHEN score - incumbent_score < 40 THEN 70
             ELSE 60 END)::INTEGER AS band
FROM s
"""
CUSTOMER_FITNESS_COMPARISON = f"""
WITH {_BASE}, {_fitness_cte(assign_days_sql())}, inc AS ({INCUMBENT_FITNESS_SQL})
SELECT coalesce(fit.customer_id, inc.customer_id) AS customer_id, fit.fitness AS candidate_fitness,
       inc.fitness AS incumbent_fitness, (fit.fitness - inc.fitness)::INTEGER AS change
FROM fit FULL JOIN inc ON fit.customer_id = inc.customer_id
"""
PLAN_DIFF = _with_schedule(
    f"""
SELECT customer_id, product,
       [{_NAMES}[d] FOR d IN range(1, 7) IF (cm >> (d - 1)) & 1 = 1] AS candidate_days,
       [{_NAMES}[d] FOR d IN range(1, 7) IF (im >> (d - 1)) & 1 = 1] AS incumbent_days
FROM j WHERE cm <> im
""",
    f"""c AS (SELECT CustomerId AS customer_id, product, bit_or(1 << (list_position({_NAMES}, day) - 1)) AS m
        FROM sched GROUP BY ALL),
i AS (SELECT customer_id, product, coalesce(bit_or(CASE WHEN day_id IS NOT NULL THEN 1 << (day_id - 1) END), 0) AS m
      FROM ({INCUMBENT_PLAN_SQL}) p GROUP BY ALL),
j AS (SELECT coalesce(c.customer_id, i.customer_id) AS customer_id, coalesce(c.product, i.product) AS product,
             coalesce(c.m, 0) AS cm, coalesce(i.m, 0) AS im
      FROM c FULL JOIN i ON c.customer_id = i.customer_id AND c.product = i.product)""",
)

LATEST_CHANGE_PER_OFFER = LATEST_CHANGE_SQL.format(where="")
OUT_OF_ORDER_UPDATES = OUT_OF_ORDER_SQL
ELIGIBILITY_MERGE = f"WITH eligibility AS ({ELIGIBILITY_SQL}) SELECT * FROM ({merge_sql()}) q"
ELIGIBILITY_AS_OF = (
    f"WITH eligibility AS ({ELIGIBILITY_SQL}) SELECT * FROM ("
    + merge_sql("WHERE changed_at <= TIMESTAMPTZ '2026-11-16 00:00:00+00'")
    + ") q"
)
CHANGED_CUSTOMERS = f"WITH eligibility AS ({ELIGIBILITY_SQL}), merged AS ({merge_sql()}) SELECT * FROM ({CHANGED_CUSTOMERS_SQL}) q"
ELIGIBILITY_DIFF = f"WITH eligibility AS ({ELIGIBILITY_SQL}), merged AS ({merge_sql()}) SELECT * FROM ({ELIGIBILITY_DIFF_SQL}) q"
SCHEDULE_AFTER_UPDATES = f"""
WITH base AS ({ELIGIBILITY_SQL}), eligibility AS ({merge_sql().replace("FROM eligibility e", "FROM base e")}),
supply AS ({SUPPLY_SQL}), {_fitness_cte(assign_days_sql())}
SELECT a.customer_id AS CustomerId, a.product, {_NAMES}[a.day_id] AS day, f.fitness
FROM assigned a JOIN fit f USING (customer_id)
"""
FITNESS_CHANGE_AFTER_UPDATES = f"""
WITH {_BASE}, {_fitness_cte(assign_days_sql(), "b_")},
merged AS ({merge_sql()}),
changed AS ({CHANGED_CUSTOMERS_SQL}),
after AS (
  WITH eligibility AS (SELECT * FROM merged), supply AS ({SUPPLY_SQL}), {_fitness_cte(assign_days_sql())}
  SELECT * FROM fit)
SELECT c.customer_id, b.fitness AS fitness_before, a.fitness AS fitness_after,
       (a.fitness - b.fitness)::INTEGER AS change
FROM changed c LEFT JOIN b_fit b USING (customer_id) LEFT JOIN after a USING (customer_id)
"""
UPDATE_COUNTS_HOURLY = """
SELECT date_trunc('hour', changed_at) AS window_start, op, count(DISTINCT change_id)::BIGINT AS changes
FROM offer_day_updates GROUP BY ALL
"""
