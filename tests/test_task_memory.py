"""Tasks hold little, however many lines they read, and the results stay whole."""

from collections import Counter

import pyarrow as pa

from slotplan.llm.words import text_slices
from slotplan.operators import eligibility as el
from slotplan.operators import optimal as opt
from slotplan.plans.skew import attach_known
from tests.conftest import raw_frame


def lowest_aggregates(df):
    """The lines below each aggregate of the plan that has no other aggregate below it."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    starts = [i for i, line in enumerate(lines) if "Aggregate [" in line]
    return [lines[i + 1 : j] for i, j in zip(starts, [*starts[1:], len(lines)], strict=True)]


def test_lines_are_brought_together_before_optimal_fitness_counts_them(spark):
    lines = [("1", f"p{i}", "1", "1", "0", "0", "0", "0") for i in range(5)] + [("1", "q", "0", "0", "1", "0", "0", "0")] * 4
    found = opt.optimal_fitness(el.eligibility(raw_frame(spark, lines + [("2", "p", "1", "1", "1", "1", "1", "1")])))
    assert {r.customer_id: r.optimal_fitness for r in found.collect()} == {1: 4, 2: 1}
    assert "RebalancePartitions" in "".join(lowest_aggregates(found)[-1])


def test_lines_are_brought_together_before_repeats_are_counted(spark):
    plain, odd = ("1", "a", "1", "0", "0", "0", "0", "0"), ("1", "a", "1", None, "0", "0", "0", " 0")
    others = [("1", "a", "1", "0", None, "0", "0", " 0"), ("1", None, "10", "", "0", "0", "0", "0"), ("1", None, "1", "0", "0", "0", "0", "0")]
    found = el.quality_summary(raw_frame(spark, [plain] * 3 + [odd] * 2 + others))
    counts = {r.measure: r.rows for r in found.collect()}
    assert (counts["lines"], counts["repeated_line"], counts["repeated_pair"]) == (8, 3, 6)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RebalancePartitions") == 2


def test_known_facts_are_attached_without_grouping_the_rows_by_key(spark):
    keys = [(i % 40, "a") for i in range(80)] + [(7, "b")] * 300 + [(8, "b")] * 300 + [(None, "a")]
    rows = spark.createDataFrame(keys, "customer_id long, product string").repartition(4)
    known = spark.createDataFrame([(7, "b", 1), (7, "b", 3), (5, "a", 2), (6, "a", None), (99, "a", 4)], "customer_id long, product string, fact int")
    expected = Counter((*key, {(7, "b"): 3, (5, "a"): 2}.get(key)) for key in keys)
    for rows_per_task in (1, 50, 1_000):
        found = attach_known(rows, known, "fact", ["customer_id", "product"], rows_per_task)
        assert Counter(tuple(r) for r in found.collect()) == expected
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "Union" not in plan and plan.count("Aggregate [customer_id") == plan.count("Join ")


def test_texts_are_handled_in_small_slices():
    texts = pa.array(["word " * 1_000] * 2_000)
    slices = list(text_slices(texts))
    assert max(len(part.data) for part in slices) <= 1 << 20
    assert sum(len(part.offsets) - 1 for part in slices) == len(texts)
