"""Place rows on days within daily limits, keeping as many as possible on preferred days.

Rows of a customer that are valid on the same days and prefer the same ones are interchangeable: they form a *type*. How
many rows of each type go to each day is a minimum-cost flow from a customer's types to the six days, where a row on a
day it doesn't prefer costs one. The flow has a handful of numbers for each customer, whatever its size, and numpy
solves it for thousands of customers together: first rows go straight to free preferred days, then every customer that
has rows left takes its cheapest chain of moves, all at the same time, until none has any.

Rows are then numbered within their type and handed out day by day. An ordinary customer's rows meet in one task, which
places and hands them out at once. Large types are numbered in ranges of a hash, so no task has to rank a very large
customer's rows alone.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotplan.plans.skew import DEFAULT_ROWS_PER_TASK, in_large_slot
from slotplan.sources.sinks import stored

TYPE = ["customer_id", "mask", "prefer"]
END_COLUMNS = [f"end{i}" for i in range(1, 7)]
ENDS_SCHEMA = "customer_id bigint, mask int, prefer int, fitness int, " + ", ".join(f"{c} bigint" for c in END_COLUMNS)
N_DAYS = 6
N_SETS = 1 << N_DAYS
SET_SIZES = np.array([bin(x).count("1") for x in range(N_SETS)])
FAR = 1 << 20  # more than any chain of moves costs
# Customers are solved together in frames of about so many rows, and handed out in one task up to so many lines.
ROWS_AT_ONCE, WHOLE_CUSTOMER = 50_000, 200_000


def day_bits(masks: np.ndarray) -> np.ndarray:
    """A column for each day: whether the mask has it."""
    return masks[:, None] >> np.arange(N_DAYS) & 1 == 1


def rows_within(owner: np.ndarray, mask: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per customer and set of days, the rows whose valid days all lie in the set."""
    inside = np.zeros((int(owner[-1]) + 1, N_SETS), np.int64)
    np.add.at(inside, (owner, mask), n)
    for day in range(N_DAYS):
        pairs = inside.reshape(len(inside), -1, 2, 1 << day)
        pairs[:, :, 1] += pairs[:, :, 0]
    return inside


def lightest(inside: np.ndarray) -> np.ndarray:
    """The lowest busiest-day load that each customer can reach (Hall's bound over all sets of days)."""
    return (-(-inside[:, 1:] // SET_SIZES[1:])).max(axis=1)


def allocate(owner: np.ndarray, mask: np.ndarray, prefer: np.ndarray, n: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Rows of each type for each day.

    ``owner`` numbers the types' customers in ascending order; ``limits`` has a row for each customer and a column for
    each day. As many rows as possible lie on preferred days; a type without any doesn't mind. Raises ValueError when
    the rows don't fit.
    """
    can = day_bits(mask)
    cost = np.where((prefer > 0)[:, None], ~day_bits(prefer), False).astype(np.int64)
    given, left, free = np.zeros(can.shape, np.int64), n.astype(np.int64), limits.astype(np.int64)
    # Types with few days choose first. This only saves moves later.
    order = np.lexsort([SET_SIZES[mask], owner])
    for day in range(N_DAYS):
        want = np.where(can[order, day] & (cost[order, day] == 0), left[order], 0)
        before = np.cumsum(want) - want
        first = np.searchsorted(owner, owner[order])
        before -= before[first]
        taken = np.clip(free[owner[order], day] - before, 0, want)
        given[order, day] = taken
        left[order] -= taken
        np.subtract.at(free[:, day], owner[order], taken)
    while (left > 0).any():
        some = np.isin(owner, owner[left > 0])
        _move_along_chains(np.flatnonzero(some), owner, can, cost, given, left, free)
    return given


def _move_along_chains(
    types: np.ndarray, owner: np.ndarray, can: np.ndarray, cost: np.ndarray, given: np.ndarray, left: np.ndarray, free: np.ndarray
) -> None:
    """One step for every customer of ``types``: its cheapest way to bring in rows that are left."""
    customers, first = np.unique(owner[types], return_index=True)
    each, place = np.arange(len(customers)), np.arange(len(types))
    spare = len(types)

    def cheapest(costs: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest cost among each customer's types, and the type that has it."""
        by_place = place.reshape(-1, *[1] * (costs.ndim - 1))
        key = np.minimum.reduceat(np.where(allowed, costs, FAR) * spare + by_place, first, axis=0)
        return key // spare, types[key % spare]

    # Cost of moving a row from one day to another, then of the cheapest chain from each day to a free one.
    here, there = cost[types][:, :, None], cost[types][:, None, :]
    step, mover = cheapest(there - here, (given[types] > 0)[:, :, None] & can[types][:, None, :])
    far = np.where(free[customers] > 0, 0, FAR)
    onward = np.full(far.shape, -1)
    for _ in range(N_DAYS - 1):
        through = step + far[:, None, :]
        best = through.argmin(axis=2)
        reach = np.take_along_axis(through, best[:, :, None], 2)[:, :, 0]
        shorter = reach < far
        far, onward = np.where(shorter, reach, far), np.where(shorter, best, onward)

    entry, entrant = cheapest(cost[types] + far[each.repeat(np.diff([*first, len(types)]))], can[types] & (left[types] > 0)[:, None])
    day = entry.argmin(axis=1)
    if (entry[each, day] >= FAR // 2).any():
        raise ValueError("the rows don't fit within the daily limits")
    entrant = entrant[each, day]
    amount, start, hops = left[entrant].copy(), day, []
    while (onward[each, day] >= 0).any():
        going = onward[each, day] >= 0
        to = np.where(going, onward[each, day], day)
        row = mover[each, day, to]
        amount = np.where(going, np.minimum(amount, given[row, day]), amount)
        hops.append((going, row, day, to))
        day = to
    amount = np.minimum(amount, free[customers, day])
    for going, row, at, to in hops:
        given[row[going], at[going]] -= amount[going]
        given[row[going], to[going]] += amount[going]
    given[entrant, start] += amount
    left[entrant] -= amount
    free[customers, day] -= amount


def _ends(frame: pd.DataFrame, fitness: np.ndarray, given: np.ndarray) -> pd.DataFrame:
    """Types with their customer's fitness and the running number of rows handed out by the end of each day."""
    out = frame[TYPE].assign(fitness=fitness)
    out[END_COLUMNS] = np.cumsum(given, axis=1)
    return out


def numbered(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, mask, preferred days and size of the types of a frame sorted by customer."""
    ids = frame["customer_id"].to_numpy()
    owner = np.cumsum(np.concatenate([[False], ids[1:] != ids[:-1]]))
    return owner, frame["mask"].to_numpy().astype(np.int64), frame["prefer"].to_numpy().astype(np.int64), frame["n"].to_numpy()


def _place_lightest(frame: pd.DataFrame) -> pd.DataFrame:
    owner, mask, prefer, n = numbered(frame)
    fitness = lightest(rows_within(owner, mask, n))
    given = allocate(owner, mask, prefer, n, np.repeat(fitness[:, None], N_DAYS, axis=1))
    return _ends(frame, fitness[owner], given)


def by_whole_customers(
    batches: Iterator[pd.DataFrame], solve: Callable[[pd.DataFrame], pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Apply ``solve`` to batches sorted by customer, cut so that no customer is split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        last = batch["customer_id"].iloc[-1]
        if sum(map(len, held)) < ROWS_AT_ONCE or held[0]["customer_id"].iloc[0] == last:
            continue
        frame = pd.concat(held, ignore_index=True)
        begun = frame["customer_id"] == last
        yield solve(frame[~begun])
        held = [frame[begun]]
    if held:
        yield solve(pd.concat(held, ignore_index=True))


def row_types(lines: DataFrame) -> DataFrame:
    """customer_id, mask, prefer and n, the number of rows, of lines with a number of copies."""
    return lines.groupBy(*TYPE).agg(F.sum("copies").alias("n"))


def lightest_placement(types: DataFrame) -> DataFrame:
    """For each type, how many rows go to which day when every busiest day is as light as possible."""
    # The solver's code travels with the task, so Python workers need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    staged = types.repartition("customer_id").sortWithinPartitions("customer_id", "mask", "prefer")
    return staged.mapInPandas(lambda batches: by_whole_customers(batches, _place_lightest), ENDS_SCHEMA)


def _rank_hash() -> Column:
    """Products of a type are ranked by this hash, and by their text where it is equal."""
    return F.shiftrightunsigned(F.xxhash64("product"), 33)


def _place_and_hand_out(frame: pd.DataFrame) -> pd.DataFrame:
    """Whole customers' lines, sorted by type and rank, as ``hand_out`` returns them."""
    keys, copies = frame[TYPE].to_numpy(), frame["copies"].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    ends = _place_lightest(frame.iloc[first][TYPE].assign(n=np.add.reduceat(copies, first)))
    of = np.repeat(np.arange(len(first)), np.diff([*first, len(frame)]))
    last = np.cumsum(copies)
    last -= (last[first] - copies[first])[of]
    until = ends[END_COLUMNS].to_numpy()
    since = np.concatenate([np.zeros((len(until), 1), until.dtype), until[:, :-1]], axis=1)
    n = np.minimum(last[:, None], until[of]) - np.maximum((last - copies)[:, None], since[of])
    row, day = np.nonzero(n > 0)
    out = frame.drop(columns="_hash").iloc[row]
    return out.assign(fitness=ends["fitness"].to_numpy()[of[row]], day_id=day + 1, n=n[row, day])


def hand_out_lightest(lines: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``lines`` handed out by their lightest placement, as ``hand_out`` does it. Needs ``spark.checkpoint.dir``.

    The lines are computed once and stored. Those of an ordinary customer then move once.
    """
    lines = stored(lines.where(F.col("customer_id").isNotNull()), "lines-to-place")
    large = in_large_slot(lines, ["customer_id"], min(rows_per_task, WHOLE_CUSTOMER))
    spread = lines.where(large)
    spread = hand_out(spread, lightest_placement(row_types(spread)), rows_per_task)
    whole = lines.where(~large).withColumn("_hash", _rank_hash()).repartition("customer_id")
    kinds = {field.name: field.dataType.simpleString() for field in spread.schema}
    placed = whole.sortWithinPartitions(*TYPE, "_hash", "product").mapInPandas(
        lambda batches: by_whole_customers(batches, _place_and_hand_out), ", ".join(f"{c} {kind}" for c, kind in kinds.items())
    )
    return placed.unionByName(spread)


def hand_out(lines: DataFrame, ends: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The columns of ``lines`` with those of ``ends`` but the numbers of rows, day_id, and n, the copies on that day.

    ``lines`` has customer_id, product, mask, prefer and copies, each product once in a type.
    """
    # Products are ranked by a hash, and types larger than one task are split into ranges of that hash, so splitting
    # never changes a rank. At most total_rows / rows_per_task types are split: broadcast.
    big = ends.where(F.col("end6") > rows_per_task).select(
        *TYPE, F.ceil(F.col("end6") / F.lit(rows_per_task)).cast("int").alias("_nb")
    )
    ranked = lines.withColumn("_hash", _rank_hash())
    ranked = ranked.join(F.broadcast(big), TYPE, "left").withColumn(
        "_bucket", F.shiftright(F.col("_hash") * F.coalesce(F.col("_nb"), F.lit(1)), 31)
    )
    in_bucket = Window.partitionBy(*TYPE, "_bucket").orderBy("_hash", "product")
    ranked = ranked.withColumn("_to", F.sum("copies").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))

    sizes = ranked.groupBy(*TYPE, "_bucket").agg(F.sum("copies").alias("_size"))
    before = Window.partitionBy(*TYPE).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*TYPE, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    placed = ranked.join(offsets.join(ends, TYPE), [*TYPE, "_bucket"])

    # A product's copies take the ranks [first, last); each day takes the part that lies in its range.
    last = F.col("_offset") + F.col("_to")
    first = last - F.col("copies")
    starts = [F.lit(0), *map(F.col, END_COLUMNS[:-1])]
    shares = F.array(
        *[
            F.struct(F.lit(i).alias("day_id"), (F.least(last, F.col(end)) - F.greatest(first, start)).alias("n"))
            for i, (start, end) in enumerate(zip(starts, END_COLUMNS), start=1)
        ]
    )
    facts = [c for c in ends.columns if c not in TYPE + END_COLUMNS]
    return placed.select(*lines.columns, *facts, F.inline(shares)).where("n > 0")
