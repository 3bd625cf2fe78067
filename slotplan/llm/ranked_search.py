"""Ranked search for many queries at once, with shared subexpressions.

A document's score for a query is a sum over the query's terms. Queries share terms, often the same ones together, so
their sums share parts. A plan of additions is mined from the queries: the pair of summands that most queries contain
becomes a sum of its own, again and again, until no pair is left in two queries. For each document every such partial
sum is computed once and used by all queries, and other partial sums, that contain it.

Tasks keep the best documents of each query, so only these are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from slotplan.llm.words import WordCoder, text_slices
from slotplan.sources.sinks import fresh_dir

BLOCK_TERMS = 20_000  # terms, repeats included, of the queries that are answered together
PART_TERMS = 256  # a longer query is a sum of parts of this size
DOCS_AT_ONCE = 256
POOL_ROWS = 1 << 18


class Plan(NamedTuple):
    """Sums to compute for a document, in this order.

    The first values are the terms' own. ``repeats`` adds (term, times), ``pairs`` adds sums of two earlier values, and
    ``queries`` lists the values whose sum is each query's score.
    """

    codes: np.ndarray
    repeats: list[tuple[int, int]]
    pairs: list[tuple[int, int]]
    queries: list[list[int]]


def _term_coder() -> WordCoder:
    """Terms are runs of letters, digits and all characters beyond ASCII."""
    coder = WordCoder(lower=True)
    coder.is_space[:128] = [not chr(c).isalnum() for c in range(128)]
    return coder


def share_sums(sums: list[set[int]], first: int) -> list[tuple[int, int]]:
    """Replace pairs of summands that several sums contain by new ones, numbered from ``first``; returns the pairs."""
    where: dict[int, set[int]] = defaultdict(set)
    for i, summands in enumerate(sums):
        for value in summands:
            where[value].add(i)
    shared = {value for value, members in where.items() if len(members) > 1}
    counts = Counter(pair for summands in sums for pair in combinations(sorted(summands & shared), 2))
    heap = [(-n, pair) for pair, n in counts.items() if n > 1]
    heapq.heapify(heap)
    pairs = []
    while heap:
        n, (a, b) = heapq.heappop(heap)
        members = where[a] & where[b]
        if len(members) < 2:
            continue
        if len(members) < -n:  # fewer than when the pair was counted
            heapq.heappush(heap, (-len(members), (a, b)))
            continue
        new = first + len(pairs)
        pairs.append((a, b))
        beside: Counter[int] = Counter()
        for i in members:
            sums[i] -= {a, b}
            beside.update(sums[i])
            sums[i].add(new)
        where[a] -= members
        where[b] -= members
        where[new] = members
        for value, n in beside.items():
            if n > 1:
                heapq.heappush(heap, (-n, (value, new)))
    return pairs


def plan_queries(texts: list[str]) -> Plan:
    """The terms of the queries and the additions that give their scores."""
    found = [np.zeros(0, np.uint64)] * len(texts)
    coder = _term_coder()
    for part in text_slices(pa.array(texts, pa.string())):
        words = coder.words(part)
        for i in np.unique(words.text):
            found[part.first + i] = words.code[words.text == i]
    codes = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    repeats: dict[tuple[int, int], int] = {}
    parts, part_of = [], []
    for query, terms in enumerate(found):
        terms, times = np.unique(np.searchsorted(codes, terms), return_counts=True)
        values = [
            term if n == 1 else repeats.setdefault((term, n), len(codes) + len(repeats))
            for term, n in zip(terms.tolist(), times.tolist())
        ]
        for at in range(0, len(values), PART_TERMS):
            parts.append(set(values[at : at + PART_TERMS]))
            part_of.append(query)
    pairs = share_sums(parts, len(codes) + len(repeats))
    queries: list[list[int]] = [[] for _ in texts]
    for query, values in zip(part_of, parts):
        queries[query] += sorted(values)
    return Plan(codes, list(repeats), pairs, queries)


def count_terms(docs: DataFrame, codes: np.ndarray) -> DataFrame:
    """Of every document: doc_id, its number of terms ``n``, and which of ``codes`` it has, how often."""
    known = docs.sparkSession.sparkContext.broadcast(codes)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _term_coder()
        for batch in batches:
            for texts in text_slices(batch["text"]):
                size = len(texts.offsets) - 1
                words = coder.words(texts)
                place = np.minimum(np.searchsorted(known.value, words.code), len(known.value) - 1)
                hit = known.value[place] == words.code
                key, times = np.unique(words.text[hit] * len(known.value) + place[hit], return_counts=True)
                text, term = np.divmod(key, len(known.value))
                offsets = pa.array(np.searchsorted(text, np.arange(size + 1)).astype(np.int32))
                columns = [
                    batch["doc_id"].slice(texts.first, size),
                    pa.array(np.bincount(words.text, minlength=size)),
                    pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {ids}, n long, terms array<int>, times array<int>")


def _best(pool: pa.Table, top: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The first ``top`` rows of each query, the queries that have so many, and their lowest scores."""
    order = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    pool = pool.take(pc.sort_indices(pool, sort_keys=order, null_placement="at_start"))
    query, score = pool["query"].to_numpy(), pool["score"].to_numpy()
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    last = rank == top - 1
    return pool.filter(pa.array(rank < top)), query[last], score[last]


def _score_block(counted: DataFrame, plan: Plan, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The best documents of each query in each task: query, doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast((tuple(plan), weights))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = Plan(*shared.value[0]), shared.value[1]
        first_pair = len(plan.codes) + len(plan.repeats)
        values = np.zeros((first_pair + len(plan.pairs), DOCS_AT_ONCE), np.int64)
        scores = np.zeros((len(plan.queries), DOCS_AT_ONCE), np.int64)
        least = np.ones((len(plan.queries), 1), np.int64)
        pool, rows = [], 0
        for whole in batches:
            for at in range(0, len(whole), DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                terms = batch["terms"].flatten().to_numpy()
                times = batch["times"].flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["terms"]).to_numpy())
                damping = 75 + 25 * batch["n"].to_numpy() * n_docs // n_terms
                values[:first_pair] = 0
                values[terms, doc] = weights[terms] * (1_000_000_000 * times // (1_000 * times + 12 * damping[doc]))
                for i, (term, n) in enumerate(plan.repeats, len(plan.codes)):
                    np.multiply(values[term], n, out=values[i])
                for i, (a, b) in enumerate(plan.pairs, first_pair):
                    np.add(values[a], values[b], out=values[i])
                for i, summands in enumerate(plan.queries):
                    values[summands].sum(axis=0, out=scores[i])
                query, found = np.nonzero(scores[:, : len(batch)] >= least)
                columns = [pa.array(query), batch["doc_id"].take(pa.array(found)), pa.array(scores[query, found])]
                pool.append(pa.table(columns, ["query", "doc_id", "score"]))
                rows += len(query)
                if rows > POOL_ROWS:
                    best, full, lowest = _best(pa.concat_tables(pool), top)
                    pool, rows, least[full, 0] = [best], 0, lowest
        if pool:
            yield from _best(pa.concat_tables(pool), top)[0].combine_chunks().to_batches()

    ids = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(score, f"query long, doc_id {ids}, score long")


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The queries in blocks of about BLOCK_TERMS terms."""
    block, size = [], 0
    for item in items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        terms = len(item.text.split())
        if block and size + terms > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append(item)
        size += terms
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id and score, best first.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of letters, digits and non-ASCII characters,
    with A to Z lower-cased. With N documents that have a term, L terms in all, n in a document, df documents with a term
    and tf of it in this one, a term counts w * (10**9 tf div (1000 tf + 12 m)), where w = floor(1000 ln((2N + 2) /
    (2df + 1))) and m = 75 + 25 n N div L. Repeated terms of an item count again. Scores of 0 are left out; of equal ones
    the smaller doc_id comes first.

    Null and empty texts have no terms. Repeated rows are documents, or items, of their own. Other columns are ignored.
    Items are answered in blocks, each with a pass over the documents. Needs ``spark.checkpoint.dir``.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "search")
    item_type, doc_type = items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score long")
    for number, block in enumerate(_blocks(items)):
        plan = plan_queries([item.text for item in block])
        if len(plan.codes) == 0:
            continue
        count_terms(docs, plan.codes).write.parquet(f"{folder}/{number}")
        counted = spark.read.parquet(f"{folder}/{number}")
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        having = np.zeros(len(plan.codes), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            having[row["term"]] = row["count"]
        weights = np.array([math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()])
        best = _score_block(counted, plan, weights, n_docs, n_terms, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(block)], f"query long, item_id {item_type}")
        found = found.unionByName(best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return found
