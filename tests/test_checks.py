"""Checks of schedules and stored tables, CSV delivery and the split report, on rows made up for the tests."""

import csv
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_COLUMNS, DAY_NAMES
from slotplan.operators.calendar import _product_ranges, calendar_entries
from slotplan.operators.checks import compare_rows, schedule_check
from slotplan.operators.eligibility import eligibility
from slotplan.operators.optimal import optimal_fitness, optimal_schedule
from slotplan.plans.schedule import build_schedule
from slotplan.plans.skew import KEY, attach_per_customer, customer_line_counts, split_report

ELIG = "customer_id long, product string, " + ", ".join(f"{c} int" for c in DAY_COLUMNS)
SCHEDULE = "CustomerId long, product string, day string, fitness int"


def unmatched(days, masks):
    """Rows left over when each takes a line of its own that is valid on its day (augmenting paths)."""
    taken = {}

    def place(row, seen):
        for line, mask in enumerate(masks):
            if mask >> days[row] & 1 and line not in seen:
                seen.add(line)
                if line not in taken or place(taken[line], seen):
                    taken[line] = row
                    return True
        return False

    return sum(not place(row, set()) for row in range(len(days)))


def test_broken_schedules_are_counted(spark):
    pick, lines, rows = random.Random(6), [], []
    for customer in range(14):
        lines += [(customer, f"p{pick.randint(1, 3)}", pick.randint(1, 63)) for _ in range(pick.randint(0, 8))]
        days = [*DAY_NAMES, *DAY_NAMES, "Sunday", None]
        rows += [(customer, f"p{pick.randint(1, 4)}", pick.choice(days), pick.choice([1, 2, None])) for _ in range(pick.randint(0, 8))]
    lines.append((99, "only eligible", 1))
    rows.append((98, "only scheduled", None, 1))
    elig = spark.createDataFrame([(c, p, *[m >> d & 1 for d in range(6)]) for c, p, m in lines], ELIG)
    found = {r.customer_id: r for r in schedule_check(elig, spark.createDataFrame(rows, SCHEDULE), optimal_fitness(elig)).collect()}
    best = dict(optimal_fitness(elig).collect())
    due, done = defaultdict(list), defaultdict(list)
    for c, p, m in lines:
        due[c, p].append(m)
    for c, p, day, _ in rows:
        if day in DAY_NAMES:
            done[c, p].append(DAY_NAMES.index(day))
    assert set(found) == {c for c, *_ in lines + rows}
    for c, r in found.items():
        products = {p for x, p in [*due, *done] if x == c}
        loads = Counter(d for p in products for d in done[c, p])
        assert r.lines == sum(x == c for x, _, _ in lines)
        assert r.missing == sum(max(0, len(due[c, p]) - len(done[c, p])) for p in products)
        assert r.misplaced == sum(unmatched(done[c, p], due[c, p]) for p in products)
        assert r.busiest_load == max(loads.values(), default=0)
        assert r.optimal_fitness == best.get(c)
        assert r.wrong_fitness == sum(x == c and (f is None or f != best.get(c)) for x, _, _, f in rows)
    good = schedule_check(elig, optimal_schedule(elig), optimal_fitness(elig))
    assert good.where("missing + misplaced + wrong_fitness > 0 or busiest_load != optimal_fitness").count() == 0
    assert good.count() == len(best)


def test_rows_are_compared_as_multisets(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a string, b int")
    due = frame([("x", 1), ("x", 1), (None, 2), ("", 2), ("y", None)])
    stored = frame([("x", 1), (None, 2), (None, 2), ("y", None), ("z", 1)])
    assert tuple(compare_rows("t", stored, due).first()) == ("t", 5, 2, 2)
    assert tuple(compare_rows("t", due, due).first()) == ("t", 5, 0, 0)
    assert tuple(compare_rows("t", due.limit(0), due.limit(0)).first()) == ("t", 0, 0, 0)


PRODUCTS = [
    "plain", "  lead", "trail  ", "a,b", 'say "hi"', '"', '""', "back\\slash", "end\\", '\\"', "two\nlines", "cr\r\nlf", "\ttab\t",
    "Ünïcode 東京", "#note", "'q'", "a,\"b\"\n,c", "UL-906", "ul-906",
]


@pytest.mark.parametrize("limit", [50, 400])
def test_joins_split_customers_as_reported(spark, limit):
    rows = [(1, f"p{i}", 1, 0, 0, 0, 0, 0) for i in range(400)] + [(2, "a", 1, 0, 0, 0, 0, 0)] * 3
    elig = spark.createDataFrame(rows, ELIG).repartition(4)
    report = {r.customer_id: (r.lines, r.split, r.parts) for r in split_report(elig, limit).collect()}
    assert report == {1: (400, limit < 400, -(-400 // limit)), 2: (3, False, 1)}
    joined = attach_per_customer(elig, customer_line_counts(elig), limit)
    parts = dict(joined.groupBy("customer_id").agg(F.count_distinct(KEY)).collect())
    assert parts == {c: n for c, (_, _, n) in report.items()}


def test_calendar_numbers_a_large_customer_in_ranges(spark):
    pick = random.Random(8)
    rows = [(c, f"{pick.choice('aé東Z')}{pick.randint(0, 900)}", pick.choice(DAY_NAMES[:3]), 1) for c in [1] * 3_000 + [2] * 40]
    schedule = spark.createDataFrame(rows, SCHEDULE).repartition(5)
    want = set()
    for customer, day in {(c, d) for c, _, d, _ in rows}:
        products = sorted((p for c, p, d, _ in rows if (c, d) == (customer, day)), key=str.encode)
        want |= {(customer, day, i, p, 1) for i, p in enumerate(products, 1)}
    assert _product_ranges(schedule, 200).first()["_limits"]
    for rows_per_task in (200, 1_000_000):
        found = calendar_entries(schedule, rows_per_task).collect()
        assert len(found) == len(rows) and set(map(tuple, found)) == want


def test_the_schedule_is_built_once_and_days_are_not_multiplied(spark):
    elig = spark.createDataFrame([(1, "a", 1, 0, 0, 0, 0, 1)], ELIG)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan(optimal_fitness(elig))
    assert "MapInPandas" not in plan(schedule_check(elig, optimal_schedule(elig), optimal_fitness(elig)))
