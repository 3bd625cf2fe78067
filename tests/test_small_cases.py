"""Worked examples with hand-checked results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotplan.operators import eligibility as el
from slotplan.operators import metrics as mt
from slotplan.operators import profile as pf
from slotplan.operators.calendar import weekly_calendar
from slotplan.operators.optimal import optimal_schedule
from slotplan.operators.violations import schedule_violations
from slotplan.plans.schedule import build_schedule, assigned_lines
from tests.conftest import raw_frame


def schedule_of(spark, rows, **options):
    return build_schedule(el.eligibility(raw_frame(spark, rows)), **options)


def test_four_product_example(spark):
    rows = [
        ("505", "A", "0", "1", "0", "1", "0", "0"),
        ("505", "B", "1", "0", "0", "1", "0", "0"),
        ("505", "C", "0", "1", "1", "0", "0", "0"),
        ("505", "D", "0", "0", "0", "0", "1", "0"),
    ]
    got = {(r.product, r.day, r.fitness) for r in schedule_of(spark, rows).collect()}
    assert got == {("A", "Tuesday", 2), ("B", "Thursday", 2), ("C", "Tuesday", 2), ("D", "Friday", 2)}
    elig = el.eligibility(raw_frame(spark, rows))
    supply = pf.supply(elig).collect()[0]
    assert [supply[c] for c in pf.SUPPLY_COLUMNS] == [1, 2, 1, 2, 1, 0] and supply.total == 7
    bounds = [r.bound for r in pf.cumulative_weights(pf.supply(elig)).orderBy("position").collect()]
    assert bounds == [6 / 28, 11 / 28, 17 / 28, 22 / 28, 1.0]


def test_roulette_example(spark):
    rows = [
        ("1", "10", "1", "0", "1", "0", "1", "0"),
        ("1", "11", "1", "0", "0", "0", "0", "0"),
        ("1", "12", "1", "0", "1", "0", "0", "0"),
    ]
    got = {(r.product, r.day, r.fitness) for r in schedule_of(spark, rows).collect()}
    assert got == {("10", "Monday", 2), ("11", "Monday", 2), ("12", "Wednesday", 2)}


@pytest.mark.parametrize(
    "n,expected",
    [(0, 1), (int(0.25 * 2**52), 3), (int(0.6 * 2**52), 5), (2**52 - 1, 5), (2**50 - 1, 1), (2**50, 3), (7 * 2**52 // 12, 3), (7 * 2**52 // 12 + 1, 5)],
)
def test_roulette_with_injected_draws(spark, n, expected):
    # Supply [3,0,2,0,1,0]: bounds 3/12, 7/12, 12/12 over Monday, Wednesday, Friday.
    rows = [("1", "10", "1", "0", "1", "0", "1", "0"), ("1", "11", "1", "0", "0", "0", "0", "0"),
            ("1", "12", "1", "0", "1", "0", "0", "0")]
    prof = pf.roulette_profile(pf.supply(el.eligibility(raw_frame(spark, rows))))
    got = prof.select(pf.roulette_pick(F.lit(n).cast("bigint")).alias("d")).collect()[0].d
    assert got == expected


def test_edge_cases(spark):
    rows = [
        ("2", "1", "0", "0", "0", "0", "0", "0"),
        ("3", "1", "0", "0", "1", "0", "0", "0"),
        ("3", "2", "0", "0", "1", "0", "0", "0"),
        ("-1071167120", "7", "0", "0", "0", "0", "0", "1"),
        ("3000000000", "007", "1", "0", "0", "0", "0", "0"),
        (None, "1", "1", "0", "0", "0", "0", "0"),
        ("4", "1", "", "x", "0", "1", "0", "0"),
        ("5", "1", "2", "0", "0", "0", "0", "0"),
        ("6", "1", "1", "0", "0", "0", "0", "0"),
        ("6", "1", "1", "0", "0", "0", "0", "0"),
    ]
    got = Counter((r.CustomerId, r.product, r.day, r.fitness) for r in schedule_of(spark, rows).collect())
    assert got == Counter({
        (3, "1", "Wednesday", 2): 1, (3, "2", "Wednesday", 2): 1,
        (-1071167120, "7", "Saturday", 1): 1, (3000000000, "007", "Monday", 1): 1,
        (4, "1", "Thursday", 1): 1, (6, "1", "Monday", 2): 2,
    })
    elig = el.eligibility(raw_frame(spark, rows))
    weights = pf.day_weights(pf.supply(elig)).where("customer_id = 3").collect()[0]
    assert weights.wednesday == 1.0 and weights.monday == 0.0
    viol = schedule_violations(elig, build_schedule(elig)).collect()
    assert [(r.customer_id, r.product, r.reason) for r in viol] == [(6, "1", "duplicate")]
    reasons = Counter(r.reason for r in el.quarantine(raw_frame(spark, rows)).collect())
    assert reasons == Counter({"no_valid_day": 2, "bad_customer_id": 1})


def test_empty_input(spark):
    empty = el.eligibility(raw_frame(spark, []))
    sched = build_schedule(empty)
    assert sched.count() == 0
    assert mt.overall_performance(sched).collect()[0].overall_performance is None


def test_scoring_counts_customers_once(spark):
    # Two hand-made schedules of 4 and 7 products with fitness 2 and 3.
    rows = [(505, "B", "Monday", 2), (505, "A", "Tuesday", 2), (505, "C", "Tuesday", 2), (505, "D", "Friday", 2),
            (6780, "A", "Monday", 3), (6780, "P", "Tuesday", 3), (6780, "J", "Wednesday", 3),
            (6780, "E", "Thursday", 3), (6780, "B", "Friday", 3), (6780, "K", "Friday", 3), (6780, "Y", "Friday", 3)]
    sched = spark.createDataFrame(rows, "CustomerId bigint, product string, day string, fitness int")
    assert mt.overall_performance(sched).collect()[0].overall_performance == 2.5
    cal = {r.CustomerId: r for r in weekly_calendar(sched).collect()}
    assert (cal[505].Monday, cal[505].Tuesday, cal[505].Wednesday, cal[505].Friday) == ("B", "A,C", "-", "D")
    assert (cal[6780].Friday, cal[6780].Saturday, cal[6780].fitness) == ("B,K,Y", "-", 3)


@pytest.mark.parametrize(
    "gap,band", [(-1, 100), (0, 100), (4.9, 95), (5, 90), (10, 85), (20, 80), (30, 70), (40, 60), (41, 60)]
)
def test_score_bands(spark, gap, band):
    df = spark.createDataFrame([(float(gap),)], "g double")
    assert df.select(mt.band(F.col("g")).alias("b")).collect()[0].b == band


def test_day_load_and_fitness(spark):
    rows = [("1", p, "1", "0", "0", "0", "0", "0") for p in "abc"] + [("1", "d", "0", "1", "0", "0", "0", "0")]
    assigned = assigned_lines(el.eligibility(raw_frame(spark, rows)))
    load = {(r.day_id, r.load) for r in mt.day_load(assigned).collect()}
    assert load == {(1, 3), (2, 1)}
    assert mt.customer_fitness(mt.day_load(assigned)).collect()[0].fitness == 3


def test_optimal_schedule_does_not_depend_on_splitting_or_partitions(spark):
    lines = [("7", f"P{i % 40}", "1", "1", "0", "1", "0", str(i % 2)) for i in range(120)]
    lines += [("7", "SAME", "1", "0", "1", "0", "0", "0")] * 50 + [("8", "A", "0", "0", "0", "0", "0", "1")]
    elig = el.eligibility(raw_frame(spark, lines))
    whole = Counter(optimal_schedule(elig.repartition(3)).collect())
    assert sum(whole.values()) == 171
    assert Counter(optimal_schedule(elig.repartition(5), rows_per_task=10).collect()) == whole


def test_busiest_customers_by_hand(spark):
    days = [("1", 1), ("1", 1), ("1", 2), ("2", 6), ("3", 3), ("3", 3), ("3", 3)]
    assigned = spark.createDataFrame([(int(c), d) for c, d in days], "customer_id long, day_id int")
    top = mt.top_fitness_customers(mt.assigned_fitness(assigned), 2).collect()
    assert [tuple(r) for r in top] == [(1, 3, 3, 3), (2, 1, 2, 3)]
