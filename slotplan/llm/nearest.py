"""Nearest neighbours by cosine, as a block matrix join.

Queries and candidates are dealt to tiles of bounded size, and every tile of queries meets every tile of
candidates once. Inside, vectors are rounded to 8-bit integers. Integer products give each similarity within
a known error; only pairs that may still be among the nearest are computed in double precision. Heaps keep
each query's best. The result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_CANDIDATES = 8192
TILE_QUERIES = 4096
BLOCK = 2048


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null, NaN or infinite component, and not all 0."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and the length of what rounding took away."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    units = vectors / largest
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(units - whole * scale[:, None], axis=1) + 1e-9


def _distinct(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows to search, without repeated ones: of equal vectors, only the ``count`` smallest ids can be among the nearest."""
    vectors = np.ascontiguousarray(vectors + 0.0)  # turns -0.0 into 0.0
    _, group = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    new = np.ones(len(order), bool)
    new[1:] = (group[order[1:]] != group[order[:-1]]) | (ids[order[1:]] != ids[order[:-1]])
    order = order[new]
    begin = np.searchsorted(group[order], np.arange(group.max() + 1))
    return order[np.arange(len(order)) - begin[group[order]] < count]


def search_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> list[list[tuple[float, int]]]:
    """The ``count`` nearest candidates of each query as (cosine, -id), best first."""
    keep = _distinct(ids, vectors, count + 1)
    ids, vectors = ids[keep], vectors[keep]
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    whole, scale, error = _rounded(queries)
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    lengths = np.sqrt((queries * queries).sum(axis=1))
    for at in range(0, len(ids), BLOCK):
        part, part_ids = vectors[at : at + BLOCK], ids[at : at + BLOCK]
        part_whole, part_scale, part_error = _rounded(part)
        part_lengths = np.sqrt((part * part).sum(axis=1))
        for first in range(0, len(query_ids), BLOCK):
            rows = slice(first, first + BLOCK)
            product = whole[rows].astype(exact) @ part_whole.astype(exact).T
            near = product * scale[rows, None] * part_scale
            slack = error[rows, None] * (1 + part_error) + (1 + error[rows, None]) * part_error
            slack = slack + 1e-6
            near[query_ids[rows, None] == part_ids] = -np.inf
            low = near - slack
            place = max(0, low.shape[1] - count)
            limit = np.partition(low, place, axis=1)[:, place] if low.shape[1] >= count else np.full(len(low), -np.inf)
            for i in range(len(near)):
                heap = best[first + i]
                least = max(limit[i], heap[0][0] if len(heap) == count else -np.inf)
                chosen = np.flatnonzero((near[i] + slack[i] >= least) & (near[i] > -np.inf))
                dots = (part[chosen] * queries[first + i]).sum(axis=1)
                scores = dots / (part_lengths[chosen] * lengths[first + i])
                for pair in zip(scores.tolist(), (-part_ids[chosen]).tolist(), strict=True):
                    if len(heap) < count:
                        heapq.heappush(heap, pair)
                    elif pair > heap[0]:
                        heapq.heapreplace(heap, pair)
    return [sorted(heap, reverse=True) for heap in best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest other rows of each row for which ``is_query`` holds.

    ``vectors`` has vec_id (an integer) and embedding (an array of numbers). Returns query_id, rank (from 1),
    vec_id and score (cosine in double precision), ties to the smaller vec_id. Vectors without a direction and
    rows without an id take no part; vectors are only compared with those of the same length. Rows that
    repeat an id and a vector count once. Other columns of ``vectors`` are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, query_tiles = 1 + total // TILE_CANDIDATES, 1 + asked // TILE_QUERIES
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "vector", F.lit(False).alias("asks"), place(tiles).alias("tile"), every(query_tiles).alias("query_tile"))
    queries = rows.where("is_query").select("vec_id", "vector", F.lit(True).alias("asks"), every(tiles).alias("tile"), place(query_tiles).alias("query_tile"))
    both = candidates.unionByName(queries).withColumn("length", F.size("vector"))

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, asks = rows["vec_id"].to_numpy(), rows["asks"].to_numpy()
        matrix = pa.concat_arrays(rows["vector"].chunks).flatten().to_numpy().reshape(len(ids), -1)
        found = [], [], []
        if asks.any() and not asks.all():
            asked_ids = ids[asks]
            for query, best in zip(asked_ids, search_tile(asked_ids, matrix[asks], ids[~asks], matrix[~asks], count), strict=True):
                for score, other in best:
                    for column, value in zip(found, (query, -other, score), strict=True):
                        column.append(value)
        types = pa.int64(), pa.int64(), pa.float64()
        return pa.table([pa.array(c, t) for c, t in zip(found, types, strict=True)], ["query_id", "vec_id", "score"])

    groups = both.groupBy("length", "tile", "query_tile")
    found = groups.applyInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return found.select("query_id", "rank", "vec_id", "score")
