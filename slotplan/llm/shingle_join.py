"""Near-duplicate documents: a self-join on the Jaccard similarity of word shingles.

Two sets can only reach the similarity if they share one of their first tokens under *every* total
order of all tokens (prefix filtering). Candidates come from an order that puts rare shingles
first; a candidate must then share first tokens under two further, independent orders before the
sets are compared in full. Rarity is read from a count sketch of fixed size over all documents: any
order gives whole results, a good one few candidates.

Every set also has a signature of 512 parity bits, one for each class of shingles. Sets that differ
in d shingles have signatures that differ in at most d bits, so pairs are turned away inside the
joins that would make them, before any text is fetched. That many bits say little about a large set,
which therefore has a second signature of at least one bit a shingle.

The join looks for connected groups, not for all pairs. Copies are folded first. Every shingle
then links its documents to the smallest of them, and only pairs that this leaves in different
groups are compared one by one, so a group of near copies costs about one comparison a document.
A passage that documents share gives them many shingles in common; shingles with the same documents
are folded into one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotplan.llm.components import components
from slotplan.llm.words import Texts, WordCoder, mix, text_slices, windows
from slotplan.sources.sinks import fresh_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: The sketch has SLICES * SLICE_SLOTS counters, whatever the size of the corpus. Shingles that fall on one counter by
#: chance hide how rare each of them is; the noise grows with the root of the corpus, a common passage's count in proportion.
SLICES, SLICE_SLOTS = 64, 16_384
SLOT_SHIFT = 64 - 20
#: A shingle estimated to be in more documents than this is dealt out to several tasks.
HOT_DOCUMENTS = 50_000
#: Documents of a block and pairs of a task when candidates are compared.
BLOCK_DOCUMENTS, TASK_PAIRS = 64, 2_000
BITMAPS, BITMAP_BITS = 512, 32_768
#: Tokens of a document that are remembered with each next one, to make a pair at its first common token only.
TOKENS_BEFORE = 8
#: Parity bits of a set, in columns of 64.
SIGNATURE = [f"parity_{i}" for i in range(8)]
ORDER_SEEDS = (0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93)


def within_texts(text: np.ndarray, ranks: np.ndarray, size: int) -> np.ndarray:
    """Sort keys for tokens of ``size`` texts: by text, then by the leading bits of the rank."""
    bits = np.uint64(max(size.bit_length(), 1))
    return (text.astype(np.uint64) << (np.uint64(64) - bits)) | (ranks >> bits)


def shingle_sets(texts: Texts, coder: WordCoder) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as (text, code), in that order.

    A text with fewer words than a shingle has its whole word sequence as its only one.
    """
    words = coder.words(texts)
    start, codes = windows(words, SHINGLE_WORDS)
    text = words.text[start]
    n_words = np.bincount(words.text, minlength=len(texts.offsets) - 1)
    for length in range(1, SHINGLE_WORDS):
        start, short = windows(words, length)
        only = n_words[words.text[start]] == length
        text = np.concatenate([text, words.text[start[only]]])
        codes = np.concatenate([codes, mix(short[only] + np.uint64(length))])
    order = np.argsort(within_texts(text, codes, len(texts.offsets) - 1))
    text, codes = text[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return text[new], codes[new]


def set_keys(text: np.ndarray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and a 128-bit fingerprint of the set of every text."""
    counts = np.bincount(text, minlength=size)
    ends = np.concatenate([[0], np.cumsum(counts)])
    keys = []
    for seed in ORDER_SEEDS:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes ^ np.uint64(seed)))])
        keys.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
    return counts, *keys


def signatures(text: np.ndarray, codes: np.ndarray, size: int) -> list[np.ndarray]:
    """For every text and class of shingles, the parity of their number, 64 classes to a column."""
    spread = mix(codes)
    place, bit = spread >> np.uint64(61), np.uint64(1) << (spread & np.uint64(63))
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    columns = []
    for i in range(len(SIGNATURE)):
        column = np.zeros(size, np.uint64)
        if len(starts):
            column[text[starts]] = np.bitwise_xor.reduceat(np.where(place == i, bit, np.uint64(0)), starts)
        columns.append(column.view(np.int64))
    return columns


def wide_signature(codes: np.ndarray) -> bytes | None:
    """Parities of one set over as many classes as it has shingles, or up to twice as many; None for small sets.

    The number of classes is a power of two, so folding a signature in half gives that of half as many classes.
    """
    if len(codes) <= 64 * len(SIGNATURE):
        return None
    classes = 1 << (len(codes) - 1).bit_length()
    numbers = np.bincount((mix(codes) & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.packbits((numbers & 1).astype(np.uint8), bitorder="little").tobytes()


def wide_difference(left: bytes | None, right: bytes | None) -> int:
    """Classes in which two wide signatures differ: at most the number of shingles that only one set has."""
    if left is None or right is None:
        return 0
    short, long = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return int(np.bitwise_count(short ^ long).sum())


def first_tokens(codes: np.ndarray, seed: int) -> np.ndarray:
    """The first tokens of one set under the order that ``seed`` gives."""
    ranked = mix(codes ^ np.uint64(seed))
    last = len(codes) * (100 - MIN_PERCENT) // 100
    return np.partition(ranked, last)[: last + 1]


def _profiles(docs: DataFrame, id_type: str) -> DataFrame:
    """Set size, fingerprint and signature of every document, and slices of shingle counts of every task."""

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, sketch = WordCoder(lower=True), np.zeros(SLICES * SLICE_SLOTS, np.int32)
        names = ["doc_id", "n_shingles", "key_1", "key_2", *SIGNATURE, "wide", "slice", "counts"]
        ids = None
        for batch in batches:
            ids = batch["doc_id"]
            for texts in text_slices(batch["text"]):
                size = len(texts.offsets) - 1
                text, codes = shingle_sets(texts, coder)
                sketch += np.bincount((codes >> np.uint64(SLOT_SHIFT)).astype(np.int64), minlength=len(sketch)).astype(np.int32)
                none = [pa.nulls(size, pa.int32()), pa.nulls(size, pa.binary())]
                sizes, *keys = set_keys(text, codes, size)
                columns = [pa.array(sizes), *map(pa.array, keys)]
                columns += map(pa.array, signatures(text, codes, size))
                ends = np.cumsum(sizes)
                columns.append(pa.array([wide_signature(codes[end - n : end]) for n, end in zip(sizes, ends, strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays([ids.slice(texts.first, size), *columns, *none], names)
        if ids is not None:
            none = [pa.nulls(SLICES, ids.type), *[pa.nulls(SLICES, pa.int64())] * (3 + len(SIGNATURE)), pa.nulls(SLICES, pa.binary())]
            counts = pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True) for part in sketch.reshape(SLICES, -1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(SLICES), pa.int32()), counts], names)

    schema = f"doc_id {id_type}, n_shingles long, key_1 long, key_2 long, "
    schema += "".join(f"{name} long, " for name in SIGNATURE) + "wide binary, slice int, counts binary"
    return docs.mapInArrow(profile, schema)


def _shingle_counts(profiles: DataFrame) -> np.ndarray:
    """The sketch over all documents: how often shingles fall on each counter."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                counts = pa.decompress(counts.as_buffer(), 4 * SLICE_SLOTS, "zstd")
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        if sums:
            totals = [np.minimum(s, np.iinfo(np.int32).max).astype(np.int32).tobytes() for s in sums.values()]
            values = [pa.array(sums, pa.int32()), pa.array(totals, pa.binary())]
            yield pa.RecordBatch.from_arrays(values, ["slice", "counts"])

    parts = profiles.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
    total = np.zeros((SLICES, SLICE_SLOTS), np.int32)
    for row in parts.mapInArrow(add, "slice int, counts binary").collect():  # SLICES rows
        total[row["slice"]] = np.frombuffer(row["counts"], np.int32)
    return total.ravel()


def _prefix_tokens(docs: DataFrame, id_type: str, counts: np.ndarray) -> DataFrame:
    """(token, part, hot, doc_id): the first tokens of every document, rare shingles first."""
    by_chance = counts.mean() + 6 * np.sqrt(counts.mean())

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, seen = WordCoder(lower=True), set()
        for batch in batches:
            for texts in text_slices(batch["text"]):
                size = len(texts.offsets) - 1
                text, codes = shingle_sets(texts, coder)
                n, key_1, key_2 = set_keys(text, codes, size)
                fresh = np.zeros(size, bool)
                for i, key in enumerate(zip(key_1.tolist(), key_2.tolist(), strict=True)):
                    if n[i] and key not in seen:  # one of the copies that a task meets is enough
                        seen.add(key)
                        fresh[i] = True
                seen_in = counts[(codes >> np.uint64(SLOT_SHIFT)).astype(np.int64)]
                rank = np.minimum(seen_in, (1 << 24) - 1).astype(np.uint64)
                # Tokens that tie with the last one needed are all kept, so ties need no order.
                keys = within_texts(text, (rank << np.uint64(40)) | (codes >> np.uint64(24)), size)
                order = np.argsort(keys)
                last = (np.cumsum(n) - n + n * (100 - MIN_PERCENT) // 100)[text]
                first = fresh[text]
                first[first] = keys[order[first]] <= keys[order[last[first]]]
                text, order = text[first], order[first]
                part = 1 + np.maximum(seen_in[order] - by_chance, 0).astype(np.int64) // HOT_DOCUMENTS
                columns = [
                    pa.array(codes[order].view(np.int64)),
                    pa.array(mix(text.astype(np.uint64) + codes[order]) % part.astype(np.uint64), pa.int32()),
                    pa.array(part > 1),
                    batch["doc_id"].slice(texts.first, size).take(pa.array(text)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["token", "part", "hot", "doc_id"])

    return docs.mapInArrow(tokens, f"token long, part int, hot boolean, doc_id {id_type}")


def _described(rows: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """``rows`` with the size and signature of the documents in column ``name``, as a struct."""
    facts = sets.select(F.col("node").alias(name), F.struct("n_shingles", *SIGNATURE).alias(f"set_{name}"))
    return rows.join(facts, name)


def _may_link(x: Column, y: Column) -> Column:
    """False where the sizes or signatures of two sets show that they can't reach the similarity."""
    n, m = x["n_shingles"], y["n_shingles"]
    differ = sum((F.bit_count(x[name].bitwiseXOR(y[name])) for name in SIGNATURE), F.lit(0))
    return (100 * F.least(n, m) >= MIN_PERCENT * F.greatest(n, m)) & (
        (100 + MIN_PERCENT) * differ <= (100 - MIN_PERCENT) * (n + m)
    )


def _compatible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (home, a, b) that sizes and signatures don't rule out."""
    b = sets.select(F.col("node").alias("node_b"), F.struct("n_shingles", *SIGNATURE).alias("set_b"))
    met = _described(pairs, sets, "a").join(b, (F.col("b") == F.col("node_b")) & _may_link(F.col("set_a"), F.col("set_b")))
    return met.select("home", "a", "b").distinct()


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, id_type: str) -> DataFrame:
    """The pairs (home, a, b) that wide signatures don't rule out either."""

    def sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([wide_difference(x, y) for x, y in zip(*(batch[c].to_pylist() for c in ("wide_a", "wide_b")), strict=True)], np.int64)
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            keep = (100 + MIN_PERCENT) * differ <= (100 - MIN_PERCENT) * sizes
            yield batch.select(["home", "a", "b"]).filter(pa.array(keep, pa.bool_()))

    for name in ("b", "a"):
        facts = sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("wide").alias(f"wide_{name}"))
        pairs = pairs.join(facts, name)
    return pairs.mapInArrow(sift, f"home long, a {id_type}, b {id_type}").distinct()


def _across_groups(placed: DataFrame) -> DataFrame:
    """(home, a, b): pairs of different groups that share a token and may be similar.

    ``placed`` has token, node, component and set_node. A document first meets each other group of its token
    as a whole: by its range of sizes and, for a group of one, its signature.

    Long documents that are alike, but not enough, share thousands of tokens. Such a pair is made at the first of
    them. At any later one, both documents nearly always have a common token among the last few before it.
    """
    last_few = Window.partitionBy("node").orderBy("token").rowsBetween(-TOKENS_BEFORE, -1)
    placed = placed.withColumn("set_node", F.struct("set_node.*", F.collect_list("token").over(last_few).alias("before")))
    first_common = lambda x, y: ~F.arrays_overlap(x["before"], y["before"])
    sizes = F.col("set_node.n_shingles")
    groups = placed.groupBy(F.col("token").alias("t"), F.col("component").alias("other")).agg(
        F.min(sizes).alias("least"), F.max(sizes).alias("most"), F.count("*").alias("members"), F.min("set_node").alias("set_other")
    )
    size = F.col("set_node.n_shingles")
    near = (100 * F.col("most") >= MIN_PERCENT * size) & (MIN_PERCENT * F.col("least") <= 100 * size)
    alone = _may_link(F.col("set_node"), F.col("set_other")) & first_common(F.col("set_node"), F.col("set_other"))
    near &= (F.col("members") > 1) | alone
    met = placed.join(groups, (F.col("token") == F.col("t")) & (F.col("other") > F.col("component")) & near)
    met = met.select("t", "other", F.col("node").alias("x"), F.col("set_node").alias("set_x"))
    same = (F.col("t") == F.col("token")) & (F.col("other") == F.col("component"))
    both = _may_link(F.col("set_x"), F.col("set_node")) & first_common(F.col("set_x"), F.col("set_node"))
    pairs = met.join(placed, same & both)
    pairs = pairs.select("token", F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))
    return pairs.groupBy("a", "b").agg(F.min("token").alias("home"))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id may be in ``ids``: all that are, and few others.

    A bitmap of hashed ids, 2 MB whatever their number, keeps most other texts out of the shuffle.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAPS * BITMAP_BITS))
    place, bit = F.floor(slot / BITMAP_BITS), F.pmod(slot, F.lit(BITMAP_BITS))
    marks = ids.groupBy(place.alias("place")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    known = docs.withColumns({"place": place, "bit": bit}).join(F.broadcast(marks), "place")
    return known.where(F.call_function("getbit", byte, F.expr("int(bit % 8)")) == 1).select("doc_id", "text")


def _similar(pairs: DataFrame, docs: DataFrame, id_type: str) -> DataFrame:
    """The pairs (a, b) of a written table (home, a, b) whose shingle sets reach the similarity.

    Pairs with a common home have documents in common. They are compared in blocks, so that a text is
    sent once for each block and not for each pair.
    """
    side = lambda name: F.ceil(F.approx_count_distinct(name) / BLOCK_DOCUMENTS).alias(f"blocks_{name}")
    blocks = pairs.groupBy("home").agg(side("a"), side("b"))
    part = lambda name: F.pmod(F.xxhash64(name), F.col(f"blocks_{name}"))
    task = F.pmod(F.xxhash64("home", part("a"), part("b")), F.lit(1 + pairs.count() // TASK_PAIRS)).alias("task")
    dealt = pairs.join(blocks, "home").select(task, "a", "b").distinct()
    wanted = dealt.select("task", F.col("a").alias("doc_id")).unionAll(dealt.select("task", "b")).distinct()
    texts = wanted.join(_texts_of(docs, wanted), "doc_id").select("task", F.col("doc_id").alias("a"), F.lit(None).cast(id_type).alias("b"), "text")
    rows = texts.unionAll(dealt.select("task", "a", "b", F.lit(None).cast("string")))

    def compare(rows: pa.Table) -> pa.Table:
        coder, sets = WordCoder(lower=True), {}
        asked = pc.is_valid(rows["b"])
        texts, pairs = rows.filter(pc.invert(asked)).combine_chunks(), rows.filter(asked).select(["a", "b"])
        ids = texts["a"].to_pylist()
        for chunk in texts["text"].chunks:
            for part in text_slices(chunk):
                text, codes = shingle_sets(part, coder)
                for i, codes in enumerate(np.split(codes, np.searchsorted(text, np.arange(1, len(part.offsets) - 1)))):
                    if len(codes):
                        sets.setdefault(ids[part.first + i], []).append((codes, *(first_tokens(codes, seed) for seed in ORDER_SEEDS)))
        found = [
            any(linked(x, y) for x in sets.get(a, []) for y in sets.get(b, []))
            for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True)
        ]
        return pairs.filter(pa.array(found, pa.bool_()))

    def linked(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> bool:
        (x, *x_first), (y, *y_first) = left, right
        if 100 * min(len(x), len(y)) < MIN_PERCENT * max(len(x), len(y)):
            return False
        if not all(len(np.intersect1d(p, q, assume_unique=True)) for p, q in zip(x_first, y_first, strict=True)):
            return False
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= MIN_PERCENT * (len(x) + len(y) - common)

    return rows.groupBy("task").applyInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are connected by links of at least 75 % shingle similarity.

    Returns doc_id, n_shingles (size of the document's set) and component_id (the smallest doc_id
    of its group, or its own). Null and empty texts have no shingles and are linked with nothing. Rows
    that share a doc_id count as one document with several texts; rows without one get no group.
    Other columns of ``docs`` are ignored. Needs ``spark.checkpoint.dir``.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    folder = fresh_dir(spark, "near-duplicates")
    _profiles(docs, id_type).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    counts = _shingle_counts(profiles)

    # Copies: the smallest document of each set stands for all of them.
    known = profiles.where("n_shingles > 0 and doc_id is not null")
    firsts = known.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("first"))
    member = known.select("doc_id", "key_1", "key_2").join(firsts, ["key_1", "key_2"]).select("doc_id", "first").distinct()
    member.write.parquet(f"{folder}/members")
    member = spark.read.parquet(f"{folder}/members")
    sets = known.select(F.col("doc_id").alias("node"), "n_shingles", *SIGNATURE, "wide")
    first_of = member.groupBy("doc_id").agg(F.min("first").alias("first"))
    same_id = member.select("doc_id", F.col("first").alias("a")).join(first_of, "doc_id")
    same_id = same_id.where("a != first").select("a", F.col("first").alias("b"))

    # Documents that share a prefix token, each beside the smallest of them.
    group = Window.partitionBy("token", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = _prefix_tokens(docs.where("doc_id is not null"), id_type, counts)
    shared = tokens.withColumns({
        "pivot": F.first("doc_id").over(group), "members": F.count("*").over(group), "who": F.bit_xor(F.xxhash64("doc_id")).over(group),
    }).where("hot or members > 1")
    # Tokens with the same documents make the same pairs: one name for all of them.
    name = F.when(F.col("hot"), F.col("token")).otherwise(F.xxhash64("pivot", "members", "who"))
    shared = shared.select(name.alias("token"), "hot", "pivot", "doc_id").distinct()
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    pivots = shared.where("hot").select("token", "pivot").distinct()
    tops = pivots.groupBy("token").agg(F.min("pivot").alias("top"))
    pairs = shared.select(F.col("pivot").alias("x"), F.col("doc_id").alias("y"))
    pairs = pairs.unionAll(pivots.join(tops, "token").select("top", "pivot")).where("x != y").distinct()
    x_first = first_of.select(F.col("doc_id").alias("x"), F.col("first").alias("a"))
    y_first = first_of.select(F.col("doc_id").alias("y"), F.col("first").alias("b"))
    pairs = pairs.join(x_first, "x").join(y_first, "y").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    pairs = pairs.distinct().withColumn("home", F.xxhash64("a"))
    _not_ruled_out(_compatible(pairs, sets), sets, id_type).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    links = _similar(pairs, docs, id_type).unionAll(same_id)
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = components(links)

    # Pairs with a common token that are still in different groups are compared one by one.
    placed = shared.select("token", "doc_id").join(first_of, "doc_id").select("token", F.col("first").alias("node")).distinct()
    placed = placed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_tokens = placed.groupBy("token").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c != d")
    placed = placed.join(open_tokens.select("token"), "token", "left_semi")
    _described(placed, sets, "node").write.parquet(f"{folder}/open")
    rest = _across_groups(spark.read.parquet(f"{folder}/open")).join(pairs, ["a", "b"], "left_anti")
    _not_ruled_out(rest.select("home", "a", "b"), sets, id_type).write.parquet(f"{folder}/rest")
    rest = spark.read.parquet(f"{folder}/rest")
    groups = components(links.unionAll(_similar(rest, docs, id_type)))

    rows = profiles.where("slice is null").select("doc_id", "n_shingles").join(first_of, "doc_id", "left")
    rows = rows.join(groups.withColumnRenamed("node", "first"), "first", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
