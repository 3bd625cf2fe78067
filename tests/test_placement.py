"""Placement, plan repair and levelling against exhaustive searches, on rows made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from slotplan.functions.days import DAY_COLUMNS, DAY_NAMES
from slotplan.operators import levelling, placement, replan
from slotplan.operators.optimal import counted_lines, optimal_schedule
from slotplan.operators.placement import lightest_placement, row_types

ELIG = "customer_id long, product string, " + ", ".join(f"{c} int" for c in DAY_COLUMNS)


def bits(mask):
    return [mask >> d & 1 for d in range(6)]


def fewest_unwanted(rows, limit):
    """Fewest rows off their preferred days with at most ``limit`` on a day; None if they don't fit. Tries everything."""
    best = {(0,) * 6: 0}
    for mask, prefer in rows:
        new = {}
        for loads, cost in best.items():
            for d in range(6):
                if mask >> d & 1 and loads[d] < limit:
                    to = (*loads[:d], loads[d] + 1, *loads[d + 1 :])
                    new[to] = min(new.get(to, 99), cost + (prefer > 0 and not prefer >> d & 1))
        best = new
    return min(best.values(), default=None)


def lightest_load(masks):
    return next(f for f in range(1, len(masks) + 1) if fewest_unwanted([(m, 0) for m in masks], f) is not None)


@pytest.fixture(scope="module")
def lines():
    """Customers with up to nine lines, some repeated or with other days for the same product."""
    pick, rows = random.Random(4), []
    for customer in range(-5, 25):
        for _ in range(pick.randint(1, 7)):
            rows.append((customer, f"p{pick.randint(1, 6)} ", pick.choice([1, 2, 3, 32, pick.randint(1, 63)])))
        rows += pick.sample(rows[-1:], pick.randint(0, 1))
    return rows


@pytest.fixture(scope="module")
def elig(spark, lines):
    return spark.createDataFrame([(c, p, *bits(m)) for c, p, m in lines], ELIG).repartition(4)


@pytest.fixture(scope="module")
def plan():
    pick = random.Random(9)
    rows = [(pick.randint(-7, 26), f"p{pick.randint(1, 7)} ", pick.choice(DAY_NAMES)) for _ in range(170)]
    return rows + rows[:3]


@pytest.fixture(scope="module")
def pairs(lines, plan):
    """Per eligible customer product: valid days and planned days."""
    valid, planned = defaultdict(int), defaultdict(int)
    for c, p, m in lines:
        valid[c, p] |= m
    for c, p, day in plan:
        planned[c, p] |= 1 << DAY_NAMES.index(day)
    return {pair: (mask, planned[pair]) for pair, mask in valid.items()}


def by_customer(rows):
    found = defaultdict(list)
    for row in rows:
        found[row.CustomerId].append(row)
    return found


def test_solver_matches_exhaustive_search():
    pick = random.Random(3)
    customers = []
    for _ in range(150):
        customers.append([(m := pick.randint(1, 63), pick.randint(0, 63) & m) for _ in range(pick.randint(1, 9))])
    types = [(i, *key, n) for i, rows in enumerate(customers) for key, n in Counter(rows).items()]
    owner, mask, prefer, n = np.array(types).T
    limit = placement.lightest(placement.rows_within(owner, mask, n))
    assert limit.tolist() == [lightest_load([m for m, _ in rows]) for rows in customers]
    given = placement.allocate(owner, mask, prefer, n, np.repeat(limit[:, None], 6, axis=1))
    assert (given.sum(axis=1) == n).all() and not given[~placement.day_bits(mask)].any()
    unwanted = np.where((prefer > 0)[:, None] & ~placement.day_bits(prefer), given, 0).sum(axis=1)
    assert np.bincount(owner, unwanted).tolist() == [fewest_unwanted(r, f) for r, f in zip(customers, limit)]
    loads = np.zeros((len(customers), 6), int)
    np.add.at(loads, owner, given)
    assert (loads.max(axis=1) == limit).all()


def test_solver_refuses_what_does_not_fit():
    with pytest.raises(ValueError, match="daily limits"):
        placement.allocate(np.array([0]), np.array([1]), np.array([0]), np.array([3]), np.full((1, 6), 2))


@pytest.mark.parametrize("rows_per_task", [2, 1_000_000])
def test_least_change_keeps_as_many_as_possible(spark, elig, plan, pairs, rows_per_task):
    planned = spark.createDataFrame(plan, "CustomerId long, product string, day string")
    rows = replan.least_change_schedule(elig, planned, rows_per_task).collect()
    assert sorted((r.CustomerId, r.product) for r in rows) == sorted(pairs)
    kept_any = 0
    for customer, own in by_customer(rows).items():
        types = [(m, m & was) for (c, _), (m, was) in pairs.items() if c == customer]
        limit = lightest_load([m for m, _ in types])
        assert {r.fitness for r in own} == {limit} == {max(Counter(r.day for r in own).values())}
        for r in own:
            day, (valid, was) = 1 << DAY_NAMES.index(r.day), pairs[customer, r.product]
            assert day & valid and r.kept == bool(day & was)
        wanted = sum(prefer > 0 for _, prefer in types)
        assert sum(r.kept for r in own) == wanted - fewest_unwanted(types, limit)
        kept_any += sum(r.kept for r in own)
    assert 10 < kept_any < len(rows)


def test_repair_moves_only_what_it_must(spark, elig, plan, pairs):
    planned = spark.createDataFrame(plan, "CustomerId long, product string, day string")
    rows = replan.repair_plan(elig, planned).collect()
    assert sorted((r.CustomerId, r.product) for r in rows) == sorted(pairs)
    assert {r.change for r in rows} == {"kept", "moved", "added"}
    for customer, own in by_customer(rows).items():
        allowed = {p: (m & was) or m for (c, p), (m, was) in pairs.items() if c == customer}
        assert {r.fitness for r in own} == {lightest_load(list(allowed.values()))} == {max(Counter(r.day for r in own).values())}
        for r in own:
            valid, was = pairs[customer, r.product]
            assert 1 << DAY_NAMES.index(r.day) & allowed[r.product]
            assert r.change == ("kept" if valid & was else "moved" if was else "added")


def least_busiest_weekday(lines):
    """Lower bound of the company's busiest weekday, from the fewest rows each customer must have on a set of days."""
    must = Counter()
    for customer in {c for c, _, _ in lines}:
        masks = [m for c, _, m in lines if c == customer]
        limit = lightest_load(masks)
        within = [sum(m & u == m for m in masks) for u in range(64)]
        for x in range(1, 64):
            must[x] += max(within[u] - limit * (u & ~x).bit_count() for u in range(64) if u & x == x)
    return max(-(-n // x.bit_count()) for x, n in must.items())


@pytest.mark.parametrize("customers_per_bucket", [4, 50_000])
def test_levelled_schedule_reaches_the_lowest_busiest_weekday(elig, lines, customers_per_bucket):
    rows = levelling.staff_levelled_schedule(elig, customers_per_bucket=customers_per_bucket).collect()
    best = {r.CustomerId: r.fitness for r in optimal_schedule(elig).collect()}
    assert Counter((r.CustomerId, r.product) for r in rows) == Counter((c, p) for c, p, _ in lines)
    for customer, own in by_customer(rows).items():
        assert {r.fitness for r in own} == {best[customer]} == {max(Counter(r.day for r in own).values())}
    for (customer, product, day), n in Counter((r.CustomerId, r.product, r.day) for r in rows).items():
        assert n <= sum((c, p) == (customer, product) and m >> DAY_NAMES.index(day) & 1 for c, p, m in lines)
    assert max(Counter(r.day for r in rows).values()) == least_busiest_weekday(lines)


def test_empty_tables_give_empty_schedules(spark, elig):
    empty, no_plan = elig.limit(0), spark.createDataFrame([], "CustomerId long, product string, day string")
    assert replan.repair_plan(empty, no_plan).count() == 0
    assert levelling.staff_levelled_schedule(empty).count() == 0
    assert {r.change for r in replan.repair_plan(elig, no_plan).select("change").distinct().collect()} == {"added"}


def test_batches_never_split_a_customer(elig):
    types = row_types(counted_lines(elig)).toPandas().sort_values("customer_id", ignore_index=True)
    batches = [types[i : i + 3] for i in range(0, len(types), 3)]
    solved = list(placement.by_whole_customers(iter(batches), placement._place_lightest))
    key = ["customer_id", "mask"]
    want = lightest_placement(row_types(counted_lines(elig))).select(*key, "fitness", "end6").toPandas()
    found = pd.concat(solved)[[*key, "fitness", "end6"]]
    assert sorted(map(tuple, found.to_numpy())) == sorted(map(tuple, want.to_numpy()))


def test_lines_are_computed_once_and_customers_stay_whole(spark, elig, monkeypatch):
    lines = counted_lines(elig)
    kept = [*lines.columns, "fitness", "day_id", "n"]
    want = placement.hand_out(lines, lightest_placement(row_types(lines))).select(*kept)
    for rows_per_task in (1, 1_000_000):  # large customers' way and the ordinary one
        found = placement.hand_out_lightest(lines, rows_per_task).select(*kept)
        assert Counter(found.collect()) == Counter(want.collect())
        assert "LogicalRDD" not in found._jdf.queryExecution().optimizedPlan().toString()  # only the stored lines are read
    types = row_types(lines).toPandas().sort_values("customer_id", ignore_index=True)
    monkeypatch.setattr(placement, "ROWS_AT_ONCE", 4)
    frames = list(placement.by_whole_customers((types[i : i + 3] for i in range(0, len(types), 3)), lambda frame: frame))
    assert len(frames) > 1 and sum(frame["customer_id"].nunique() for frame in frames) == types["customer_id"].nunique()
    assert sum(map(len, frames)) == len(types)


def test_a_repaired_plan_reads_its_sources_once(spark, elig):
    plan = spark.createDataFrame([(1, "a", "Monday")], "CustomerId long, product string, day string")
    assert "LogicalRDD" not in replan.repair_plan(elig, plan)._jdf.queryExecution().optimizedPlan().toString()
