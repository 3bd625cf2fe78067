"""Nearest neighbours against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from slotplan.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_neighbours_are_exact(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:1100] = vectors[50]  # a third of all rows are equal
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5050, [0.0] * 16, "x"), (5100, [float("nan")] * 16, "x"), (5150, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    found = {}
    result = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    for row in result.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    exact = vectors.astype(float)
    lengths = np.sqrt((exact * exact).sum(axis=1))
    assert set(found) == set(range(0, 3000, 50))
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1) / (lengths * lengths[query])
        scores[query] = -np.inf
        order = np.lexsort((np.arange(3000), -scores))[:5]
        assert [i for i, _ in near] == order.tolist()
        assert np.allclose([s for _, s in near], scores[order], rtol=0, atol=1e-12)


def test_repeated_rows_count_once(spark):
    vectors = np.random.default_rng(4).normal(size=(40, 8))
    vectors[:, 0] = 0.0
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    again = [(i, [-0.0, *v[1:]], "") for i, v, _ in rows]
    once, twice, signed = (
        nearest_neighbours(spark.createDataFrame(r, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
        for r in (rows, rows + rows, rows + again)
    )
    assert len(once) == 4 * 5
    assert once == twice == signed


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [1.0], "")]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
