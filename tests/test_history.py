"""Eligibility over time and the daily score against plain versions, on rows made up for the tests."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from slotplan.functions.days import DAY_COLUMNS
from slotplan.operators.changes import merge_eligibility
from slotplan.operators.history import daily_score, eligibility_history, supply_by_day
from slotplan.plans.schedule import build_schedule
from slotplan.sources.tables import UPDATE_SCHEMA

START = datetime(2026, 11, 2, tzinfo=timezone.utc)
ELIG = "customer_id long, product string, " + ", ".join(f"{c} int" for c in DAY_COLUMNS)


def flags(pick):
    return [pick.randint(0, 1) for _ in range(6)]


@pytest.fixture(scope="module")
def drop():
    pick = random.Random(1)
    rows = [(c, f"p{pick.randint(1, 5)}", *flags(pick)) for c in range(8) for _ in range(pick.randint(1, 6))]
    rows = [r for r in rows if any(r[2:])]
    return rows + rows[:2] + [rows[0]] * 9


@pytest.fixture(scope="module")
def feed():
    pick, rows = random.Random(2), []
    for i in range(110):
        moment = START + timedelta(hours=pick.choice([0, 24, pick.randint(0, 140)]), microseconds=pick.choice([0, 0, 1]))
        op = pick.choice(["upsert", "upsert", "delete"])
        days = [None] * 6 if op == "delete" else pick.choice([flags(pick), [0] * 6, [None, 1, 0, 0, 0, 0]])
        rows.append((i, pick.randint(0, 9), f"p{pick.randint(1, 5)}", op, *days, moment, moment))
    rows += rows[:9]  # delivered twice
    pick.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def tables(spark, drop, feed):
    return spark.createDataFrame(drop, ELIG).repartition(3), spark.createDataFrame(feed, UPDATE_SCHEMA).repartition(3)


def plain_history(drop, feed):
    last = {}
    for change_id, customer, product, op, *days, moment, _ in sorted(feed):
        last[customer, product, moment] = (op, [int(d == 1) for d in days])
    times = {}
    for customer, product, moment in last:
        times.setdefault((customer, product), []).append(moment)
    rows = [(*r, None, min(times.get(r[:2], [None]), default=None)) for r in drop]
    for (customer, product, moment), (op, days) in last.items():
        if op == "upsert" and any(days):
            rows.append((customer, product, *days, moment, min((t for t in times[customer, product] if t > moment), default=None)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("rows_per_task", [4, 1_000_000])
def test_history_matches_a_plain_version(tables, drop, feed, rows_per_task):
    found = eligibility_history(*tables, rows_per_task)
    moments = [F.unix_micros(c).alias(c) for c in ("valid_from", "valid_to")]
    rows = found.select("customer_id", "product", *DAY_COLUMNS, *moments).collect()
    micros = lambda t: None if t is None else round((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    want = [(*r[:8], micros(r[8]), micros(r[9])) for r in plain_history(drop, feed)]
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_history_cut_at_a_moment_is_eligibility_then(tables):
    history = eligibility_history(*tables)
    for hours in (-1, 0, 24, 77, 500):
        moment = F.lit(START + timedelta(hours=hours))
        held = (F.col("valid_from").isNull() | (F.col("valid_from") <= moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
        then = merge_eligibility(*tables, as_of=START + timedelta(hours=hours))
        assert sorted(map(tuple, history.where(held).drop("valid_from", "valid_to").collect())) == sorted(map(tuple, then.collect()))


@pytest.mark.parametrize("rows_per_task", [4, 1_000_000])
def test_daily_score_matches_a_schedule_for_each_date(tables, feed, rows_per_task):
    elig, updates = tables
    found = {r.date: r for r in daily_score(elig, updates, rows_per_task).collect()}
    dates = sorted({row[-2].date() for row in feed})
    assert sorted(found) == dates
    for day in dates:
        midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)
        state = merge_eligibility(elig, updates, as_of=midnight - timedelta(microseconds=1))
        fitness = dict(build_schedule(state).select("CustomerId", "fitness").collect())
        assert (found[day].customers, found[day].total_fitness) == (len(fitness), sum(fitness.values()))
        assert found[day].score == sum(fitness.values()) / len(fitness)


def test_score_of_days_without_customers(spark, tables):
    elig = spark.createDataFrame([(1, "a", 1, 0, 0, 0, 0, 0)], ELIG)
    gone = [(1, 1, "a", "delete", *[None] * 6, START, START)]
    rows = daily_score(elig, spark.createDataFrame(gone, UPDATE_SCHEMA)).collect()
    assert list(map(tuple, rows)) == [(date(2026, 11, 2), 0, 0, None)]
    assert daily_score(elig, tables[1].limit(0)).count() == 0


def test_supply_follows_rows_that_begin_and_end(spark):
    rows = [(1, *[1, 1, 0, 0, 0, 0], 0, 5), (1, *[1, 0, 0, 0, 0, 0], 3, None), (2, *[0, 0, 0, 0, 0, 1], 0, 3)]
    history = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} int" for c in DAY_COLUMNS) + ", _from int, _to int")
    found = {(r.customer_id, r.day): (r.n_lines, r.c1, r.c2, r.c6, r.total) for r in supply_by_day(history).collect()}
    assert found == {(1, 0): (1, 1, 1, 0, 2), (1, 3): (2, 2, 1, 0, 3), (1, 5): (1, 1, 0, 0, 1), (2, 0): (1, 0, 0, 1, 1), (2, 3): (0,) * 5}
