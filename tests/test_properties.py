"""Laws of the schedule on generated eligibility."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slotplan.functions.days import DAY_NAMES
from slotplan.operators import eligibility as el
from slotplan.operators import optimal as opt
from slotplan.operators import profile as pf
from slotplan.operators.violations import schedule_violations
from slotplan.plans.schedule import build_schedule
from tests.conftest import raw_frame

flags = st.lists(st.sampled_from(["0", "1"]), min_size=6, max_size=6)
line = st.tuples(st.sampled_from(["1", "2", "-3", "4000000007"]), st.sampled_from(["a", "B", "c ", "ü", "07"]), flags)
lines = st.lists(line, min_size=1, max_size=40)


def to_rows(generated):
    return [(c, p, *f) for c, p, f in generated]


def valid_days(row):
    return {DAY_NAMES[i] for i, f in enumerate(row[2:]) if f == "1"}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lines)
def test_schedule_laws(spark, generated):
    rows = to_rows(generated)
    elig = el.eligibility(raw_frame(spark, rows))
    sched = build_schedule(elig).collect()
    kept = [r for r in rows if "1" in r[2:]]
    # One output row per eligible line, each on one of its valid days.
    assert Counter((int(r[0]), r[1]) for r in kept) == Counter((r.CustomerId, r.product) for r in sched)
    valid = {}
    for r in kept:
        valid.setdefault((int(r[0]), r[1]), set()).update(valid_days(r))
    for r in sched:
        assert r.day in valid[(r.CustomerId, r.product)]
    # Fitness is the largest day load of the customer.
    loads = Counter((r.CustomerId, r.day) for r in sched)
    for r in sched:
        assert r.fitness == max(n for (c, _), n in loads.items() if c == r.CustomerId)
    # Only repeated pairs can violate the rule.
    for v in schedule_violations(elig, build_schedule(elig)).collect():
        assert v.reason == "duplicate"


@SETTINGS
@given(lines, st.integers(min_value=1, max_value=7))
def test_independent_of_order_partitioning_and_other_customers(spark, generated, parts):
    rows = to_rows(generated)
    base = Counter(build_schedule(el.eligibility(raw_frame(spark, rows))).collect())
    shuffled = raw_frame(spark, list(reversed(rows))).repartition(parts)
    assert Counter(build_schedule(el.eligibility(shuffled)).collect()) == base
    other = [("999", "zz", "1", "1", "0", "0", "0", "0"), ("999", "yy", "0", "1", "0", "0", "0", "0")]
    with_other = Counter(build_schedule(el.eligibility(raw_frame(spark, rows + other))).collect())
    assert Counter({k: v for k, v in with_other.items() if k.CustomerId != 999}) == base


@SETTINGS
@given(lines)
def test_hot_customer_split_gives_same_schedule(spark, generated):
    rows = to_rows(generated)
    elig = el.eligibility(raw_frame(spark, rows).repartition(3))
    normal = Counter(build_schedule(elig).collect())
    split = Counter(build_schedule(elig, rows_per_task=2).collect())
    assert normal == split


@SETTINGS
@given(lines)
def test_weights_and_bounds(spark, generated):
    supply = pf.supply(el.eligibility(raw_frame(spark, to_rows(generated))))
    for w in pf.day_weights(supply).collect():
        assert abs(sum(w[c] for c in ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]) - 1) < 1e-12
    bounds = {}
    for b in pf.cumulative_weights(supply).orderBy("customer_id", "position").collect():
        bounds.setdefault(b.customer_id, []).append(b.bound)
    for seq in bounds.values():
        assert all(a < b for a, b in zip(seq, seq[1:])) and seq[-1] == 1.0


@SETTINGS
@given(lines)
def test_optimal_schedule_reaches_the_bound(spark, generated):
    rows = to_rows(generated)
    elig = el.eligibility(raw_frame(spark, rows))
    best = {r.customer_id: r.optimal_fitness for r in opt.optimal_fitness(elig).collect()}
    sched = opt.optimal_schedule(elig, rows_per_task=2).collect()
    kept = [r for r in rows if "1" in r[2:]]
    assert Counter((int(r[0]), r[1]) for r in kept) == Counter((r.CustomerId, r.product) for r in sched)
    loads = Counter((r.CustomerId, r.day) for r in sched)
    for (c, _), n in loads.items():
        assert n <= best[c]
    for c, f in best.items():
        assert max(n for (cc, _), n in loads.items() if cc == c) == f
    heuristic = {r.CustomerId: r.fitness for r in build_schedule(elig).collect()}
    assert all(heuristic[c] >= f for c, f in best.items())
    for r in sched:
        pair_days = set()
        for k in kept:
            if (int(k[0]), k[1]) == (r.CustomerId, r.product):
                pair_days |= valid_days(k)
        assert r.day in pair_days


def test_optimal_fitness_against_brute_force(spark):
    # Every assignment of five small products enumerated by hand.
    import itertools

    masks = [0b000011, 0b000011, 0b000011, 0b000110, 0b100000, 0b100000]
    rows = [("1", f"p{i}", *[str(m >> d & 1) for d in range(6)]) for i, m in enumerate(masks)]
    choices = [[d for d in range(6) if m >> d & 1] for m in masks]
    brute = min(max(Counter(a).values()) for a in itertools.product(*choices))
    got = opt.optimal_fitness(el.eligibility(raw_frame(spark, rows))).collect()[0].optimal_fitness
    assert got == brute == 2
