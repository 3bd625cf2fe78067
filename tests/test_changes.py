"""Change-feed operators against brute force on generated feeds."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slotplan.operators import changes as ch

SCHEMA = (
    "change_id bigint, customer_id bigint, product string, op string, monday int, tuesday int, "
    "wednesday int, thursday int, friday int, saturday int, changed_at timestamp, received_at timestamp"
)
START = datetime(2026, 11, 2)

# Made-up changes: a few pairs, times in 20-minute steps so that several share an hour or a moment.
change = st.tuples(
    st.sampled_from([(1, "a"), (1, "b"), (2, "a")]),
    st.integers(min_value=0, max_value=12),
    st.integers(min_value=0, max_value=12),
    st.sampled_from(["upsert", "delete"]),
    st.lists(st.sampled_from([0, 1, None]), min_size=6, max_size=6),
)


def build(generated):
    rows = []
    for i, ((cust, prod), t_changed, delay, op, flags) in enumerate(generated):
        changed = START + timedelta(minutes=20 * t_changed)
        received = changed + timedelta(minutes=20 * delay)
        fl = [None] * 6 if op == "delete" else flags
        rows.append((1000 + i, cust, prod, op, *fl, changed, received))
    return rows


def brute_out_of_order(rows):
    out = set()
    for c in rows:
        for d in rows:
            same = (c[1], c[2]) == (d[1], d[2])
            newer = (d[10], d[0]) > (c[10], c[0])
            if same and newer and d[11] < c[11]:
                out.add(c[0])
    return out


def brute_latest(rows):
    last = {}
    for r in rows:
        key = (r[1], r[2])
        if key not in last or (r[10], r[0]) > (last[key][10], last[key][0]):
            last[key] = r
    return last


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(change, min_size=1, max_size=25))
def test_out_of_order_and_latest(spark, generated):
    rows = build(generated)
    # Redeliver the first change as an identical copy.
    feed = spark.createDataFrame(rows + rows[:1], SCHEMA)
    got = {r.change_id for r in ch.out_of_order_updates(feed).collect()}
    assert got == brute_out_of_order(rows)
    latest = {(r.customer_id, r.product): r.change_id for r in ch.latest_changes(feed).collect()}
    assert latest == {k: v[0] for k, v in brute_latest(rows).items()}


def test_marked_rows_are_not_matched_with_the_feed_again(spark):
    elig = spark.createDataFrame(
        [(1, "a", 1, 0, 0, 0, 0, 0)] * 2 + [(1, "b", 1, 1, 0, 0, 0, 0), (2, "a", 0, 0, 1, 0, 0, 0)],
        "customer_id long, product string, monday int, tuesday int, wednesday int, thursday int, friday int, saturday int",
    )
    feed = [(1, 1, "a", "upsert", 0, 1, 0, 0, 0, 0, START, START), (2, 2, "c", "delete", *[None] * 6, START, START)]
    updates = spark.createDataFrame(feed, SCHEMA)
    marked = ch.with_feed_marked(elig, updates)
    stored = spark.createDataFrame(marked.collect(), marked.schema)
    for operator in (ch.merge_eligibility, ch.changed_customers, ch.eligibility_diff):
        assert sorted(operator(stored, updates).collect()) == sorted(operator(elig, updates).collect())
    assert "Join" not in ch.merge_eligibility(stored, updates)._jdf.queryExecution().optimizedPlan().toString()
