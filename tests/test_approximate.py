"""Approximate reports stay within their stated error of the exact answers."""

import os

import pytest

from slotplan import catalog
from slotplan.operators import metrics as mt


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_weekday_visits_within_two_percent(spark, tables):
    approx = {r.day: r.visits for r in catalog.approx_weekday_visits(spark, tables).collect()}
    exact = {r.day: r.visits for r in catalog.weekday_workload(spark, tables).collect()}
    assert set(approx) == set(exact) and len(exact) == 6
    for day, n in exact.items():
        if n == 0:
            assert approx[day] == 0
        else:
            assert abs(approx[day] - n) <= 0.02 * n


def test_fitness_percentiles_within_rank_tolerance(spark, tables):
    fitness = sorted(r.fitness for r in catalog.customer_fitness(spark, tables).collect())
    n = len(fitness)
    got = {r.percentile: r.fitness for r in catalog.approx_fitness_percentiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, f in got.items():
        assert f in fitness
        assert sum(1 for x in fitness if x <= f) >= (p - 0.01) * n
        assert sum(1 for x in fitness if x < f) <= (p + 0.01) * n


def test_percentiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "customer_id bigint, fitness int")
    rows = mt.approx_fitness_percentiles(empty).collect()
    assert [(r.percentile, r.fitness) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]
