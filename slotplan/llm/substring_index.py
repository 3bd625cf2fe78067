"""Repeated passages across documents, found with compressed FM-indexes.

A passage window is a run of 13 words. Windows are dealt to shards by content: the smallest code
among a window's 4-word groups is its anchor, so equal windows meet in one shard, and anchors that
only one document has need no further work. Each shard builds an FM-index (a wavelet matrix over the
Burrows-Wheeler transform of its word sequences) and runs a backward search for every window. The
index gives the smallest document that holds the window; later documents lose the covered words.

An anchor with more passages than a shard may hold, such as that of a common line, is not indexed: its
windows are grouped by their own codes instead, so that no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotplan.llm.words import BASE, Texts, WordCoder, Words, mix, text_slices, windows
from slotplan.sources.sinks import fresh_dir

WINDOW = 13
ANCHOR_WORDS = 4
CODE_BYTES = 6  # of a word's code kept in a shard
SHARD_WORDS = 2_000_000
WHOLE = -1  # marks a text that repeats a smaller document from first to last word


class FMIndex:
    """Counts and locates runs of up to ``depth`` symbols in a sequence of integers of 0 or more."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        rank, span = symbols.astype(np.int64), 1
        while span < depth:  # prefix doubling
            after = np.concatenate([rank[span:], np.zeros(min(span, len(rank)), np.int64)])
            _, rank = np.unique(rank * (after.max() + 1) + after, return_inverse=True)
            span *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        column = symbols[self.suffixes - 1]
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (column >> bit) & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, int((~ones).sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.origin = self._descend(np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block, offset = position >> 6, (position & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << offset) - np.uint64(1)))
            position = np.where((symbol >> bit) & 1 == 1, zeros + ones, position - ones)
        return position

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of the backward search: put ``symbol`` before the runs in rows low to high."""
        shift = self.starts[symbol] - self.origin[symbol]
        return shift + self._descend(symbol, low), shift + self._descend(symbol, high)


def passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first window's word position, windows, anchor code."""
    begin, _ = windows(words, WINDOW)
    if len(begin) == 0:
        return begin, begin, begin.astype(np.uint64)
    start, codes = windows(words, ANCHOR_WORDS)
    value = np.full(len(words.code) + WINDOW, np.iinfo(np.uint64).max)
    value[start] = codes

    def least(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(value[b] < value[a], b, a)

    groups = WINDOW - ANCHOR_WORDS + 1
    place, span = np.arange(len(value)), 1
    while 2 * span <= groups:
        place = least(place[: len(place) - span], place[span:])
        span *= 2
    anchor = least(place[begin], place[begin + groups - span])
    new = np.ones(len(begin), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(new)
    return begin[first], np.diff(np.append(first, len(begin))), value[anchor[first]]


def text_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word count of every text and a 128-bit fingerprint of its word sequence."""
    counts = np.bincount(words.text, minlength=size)
    ends = np.concatenate([[0], np.cumsum(counts)])
    place = (np.arange(len(words.code)) - ends[words.text]).astype(np.uint64)
    keys = []
    for seed in (1, 2):
        sums = np.cumsum(mix(words.code + mix(place * np.uint64(BASE) + np.uint64(seed))))
        sums = np.concatenate([np.zeros(1, np.uint64), sums])
        keys.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
    return counts, *keys


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = WordCoder()
    for batch in batches:
        for texts in text_slices(batch["text"]):
            size = len(texts.offsets) - 1
            columns = [pa.array(c) for c in text_keys(coder.words(texts), size)]
            ids = batch["doc_id"].slice(texts.first, size)
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_words", "key_1", "key_2"])


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, part, known, doc_id): one row for each anchor of each text.

    Anchors that several texts of a task have are known to be shared. Only one row of them has to meet
    the rows of other tasks, in part 0; the rest are spread. Of whole copies, the one with the smallest
    doc_id stands for all, whatever their order.
    """
    coder, seen, ids, parts, copied = WordCoder(), {}, [], [], []
    rows = 0
    for batch in batches:
        ids.append(batch["doc_id"])
        for texts in text_slices(batch["text"]):
            words = coder.words(texts)
            n, key_1, key_2 = text_keys(words, len(texts.offsets) - 1)
            own = np.arange(len(n)) + texts.first + rows
            first = own.copy()  # row of the first copy met
            for i, key in enumerate(zip(key_1.tolist(), key_2.tolist(), strict=True)):
                if n[i] >= WINDOW:
                    first[i] = seen.setdefault(key, first[i])
            copied.append(first)
            fresh = first == own
            begin, _, anchor = passages(words)
            text = words.text[begin]
            parts.append((anchor[fresh[text]], text[fresh[text]] + texts.first + rows))
        rows += len(batch)
    if not parts:
        return
    anchor, row = (np.concatenate(p) for p in zip(*parts, strict=True))
    ids, copied = pa.chunked_array(ids), np.concatenate(copied)
    falling = pc.sort_indices(ids).to_numpy()[::-1]
    smallest = np.empty(len(ids), np.int64)
    smallest[copied[falling]] = falling  # the last one written, with the smallest doc_id, stays
    row = smallest[row]
    order = np.lexsort((row, anchor))
    anchor, row = anchor[order], row[order]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    anchor, row = anchor[new], row[new]
    same = np.append(anchor[1:] == anchor[:-1], False)
    later = np.concatenate([[False], same[:-1]])[: len(anchor)]
    part = np.where(later, 1 + row % 1000, 0)
    ids = ids.take(pa.array(row)).combine_chunks()
    columns = [pa.array(anchor.view(np.int64)), pa.array(part, pa.int32()), pa.array(same | later), ids]
    for at in range(0, len(row), 100_000):
        yield pa.RecordBatch.from_arrays([c.slice(at, 100_000) for c in columns], ["anchor", "part", "known", "doc_id"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages whose anchor other documents have too; of equal ones in a slice, one holds the words."""
    coder = WordCoder()
    names = ["doc_id", "key", "start", "anchor", "passage", "words"]
    for batch in batches:
        place = np.empty(len(batch), np.int64)
        place[pc.sort_indices(batch["doc_id"]).to_numpy()] = np.arange(len(batch))
        for texts in text_slices(batch["text"]):
            size = len(texts.offsets) - 1
            words = coder.words(texts)
            n, key, _ = text_keys(words, size)
            begin, count, anchor = passages(words)
            text = words.text[begin]
            shared = batch["anchors"].slice(texts.first, size)
            owner = pc.list_parent_indices(shared).to_numpy()
            wanted = mix(shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)) + mix(owner.astype(np.uint64))
            keep = np.isin(mix(anchor) + mix(text.astype(np.uint64)), wanted)
            begin, count, anchor, text = begin[keep], count[keep], anchor[keep], text[keep]
            code = count.astype(np.uint64)
            length = count + WINDOW - 1
            for k in range(length.max(initial=0)):
                inside = k < length
                code[inside] = mix(code[inside] * np.uint64(BASE) + words.code[begin[inside] + k])
            order = np.argsort(place[text + texts.first], kind="stable")
            _, first = np.unique(code[order], return_index=True)
            holds = np.zeros(len(code), bool)
            holds[order[first]] = True
            data = words.code.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
            values = [data[b : b + m].tobytes() if h else None for b, m, h in zip(begin, length, holds, strict=True)]
            starts = begin - np.concatenate([[0], np.cumsum(n)])[text]
            columns = [
                batch["doc_id"].slice(texts.first, size).take(pa.array(text)), pa.array(key[text]), pa.array(starts),
                pa.array(anchor.view(np.int64)), pa.array(code.view(np.int64)), pa.array(values, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


def _frequent(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """(anchor, n): how often each anchor occurs in a task, if ``least`` times or more."""
    anchors = [batch["anchor"].to_numpy() for batch in batches]
    if anchors:
        anchor, n = np.unique(np.concatenate(anchors), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchor[n >= least]), pa.array(n[n >= least])], ["anchor", "n"])


def _common_anchors(shards: DataFrame, limit: int) -> list[int]:
    """All anchors of more than ``limit`` passages, and none of fewer than half as many.

    Tasks leave out anchors that are rare among their own rows; together they leave out at most half of ``limit``.
    """
    anchors = shards.select("anchor")
    least = limit / 2 / max(1, anchors.rdd.getNumPartitions())
    counts = anchors.mapInArrow(lambda batches: _frequent(batches, least), "anchor long, n long")
    return [row.anchor for row in counts.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= limit / 2).collect()]


def _single_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each passage with its place in the passage and a code of its words."""
    for batch in batches:
        length = pc.binary_length(batch["words"]).to_numpy() // CODE_BYTES
        codes = np.zeros((length.sum(), 8), np.uint8)
        codes[:, :CODE_BYTES] = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint8).reshape(-1, CODE_BYTES)
        passage = np.repeat(np.arange(len(length)), length)
        start, window = windows(Words(passage, codes.view(np.uint64).ravel(), passage, passage), WINDOW)
        row = passage[start]
        offset = start - (np.cumsum(length) - length)[row]
        columns = [batch[c].take(pa.array(row)) for c in ("doc_id", "anchor", "passage")]
        columns += [pa.array(offset, pa.int32()), pa.array(window.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "passage", "offset", "window"])


def _group_windows(shards: DataFrame) -> DataFrame:
    """What ``_search`` finds, by grouping equal windows: a common window spreads over all tasks."""
    id_type = shards.schema["doc_id"].dataType.simpleString()
    single = shards.mapInArrow(_single_windows, f"doc_id {id_type}, anchor long, passage long, offset int, window long")
    first = single.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"))
    found = single.select("anchor", "passage", "offset", "window").join(first, ["anchor", "window"])
    found = found.groupBy("anchor", "passage").agg(F.array_sort(F.collect_set(F.struct("offset", "first"))).alias("firsts"))
    return found.select("anchor", "passage", F.col("firsts")["first"].alias("firsts"))


def _search_shard(rows: pa.Table) -> pa.Table:
    """For each passage, the smallest document that holds each of its windows."""
    length = pc.binary_length(rows["words"]).to_numpy() // CODE_BYTES
    packed = np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint8).reshape(-1, CODE_BYTES)
    codes = np.zeros((len(packed), 8), np.uint8)
    codes[:, :CODE_BYTES] = packed
    _, symbols = np.unique(codes.view(np.uint64).ravel(), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(length + 1)])  # a 0 after each passage
    text = np.zeros(begin[-1], np.int64)
    passage = np.repeat(np.arange(len(length)), length + 1)
    inside = np.ones(len(text), bool)
    inside[begin[1:] - 1] = False
    text[inside] = symbols + 1
    index = FMIndex(text, WINDOW)

    ids = rows["doc_id"].combine_chunks()
    by_id = pc.sort_indices(ids).to_numpy()
    place = np.empty(len(ids), np.int64)
    place[by_id] = np.arange(len(ids))

    counts = length - WINDOW + 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(ends[-1]) + np.repeat(begin[:-1] - ends[:-1], counts)
    smallest = place[passage[start]]
    left = np.arange(len(start))  # windows that still match more than their own place
    last = text[start + WINDOW - 1]
    low, high = index.starts[last], index.starts[last + 1]
    for k in range(WINDOW - 2, -1, -1):
        many = high - low > 1
        left, low, high = left[many], low[many], high[many]
        low, high = index.extend(text[start[left] + k], low, high)
    if len(left):
        held = np.append(place[passage[index.suffixes]], 0)
        lows, which = np.unique(low, return_inverse=True)
        highs = np.empty(len(lows), np.int64)
        highs[which] = high
        smallest[left] = np.minimum.reduceat(held, np.stack([lows, highs], axis=1).ravel())[::2][which]
    firsts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(pa.array(by_id[smallest])))
    return pa.table([rows["anchor"], rows["passage"], firsts], ["anchor", "passage", "firsts"])


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the rows of a task, sorted by anchor, into shards of bounded size and search each."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        if len(batch) == 0:
            continue
        waiting.append(batch)
        held += batch["words"].nbytes // CODE_BYTES
        if held >= SHARD_WORDS:
            rows = pa.Table.from_batches(waiting)
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield from _search_shard(rows.slice(0, cut)).combine_chunks().to_batches()
                waiting = rows.slice(cut).to_batches()
                held = sum(b["words"].nbytes for b in waiting) // CODE_BYTES
    if waiting:
        yield from _search_shard(pa.Table.from_batches(waiting)).combine_chunks().to_batches()


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    coder = WordCoder()
    names = ["row", "n_words", "n_removed", "kept_text"]
    for batch in batches:
        for texts in text_slices(batch["text"]):
            size = len(texts.offsets) - 1
            n, keys, _ = text_keys(coder.words(texts), size)
            marks = batch["marks"].slice(texts.first, size)
            removed, kept = [], []
            for i in range(size):
                words = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().split()
                if marks[i].is_valid:
                    own = marks[i].values
                    start = own.field("start").to_numpy()[own.field("key").to_numpy() == keys[i]]
                    steps = np.zeros(n[i] + 1, np.int64)
                    if (start == WHOLE).any():
                        steps[0] = 1
                    else:
                        np.add.at(steps, start, 1)
                        np.add.at(steps, start + WINDOW, -1)
                    stay = np.cumsum(steps[:-1]) == 0
                    words = list(compress(words, stay))
                removed.append(n[i] - len(words))
                kept.append(b" ".join(words))
            columns = [pa.array(n), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["row"].slice(texts.first, size), *columns], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove passages of 13 words or more that a document with a smaller doc_id already has.

    Returns doc_id, n_words, n_removed and kept_text (the words left, joined by single spaces). A
    null text counts as empty. Rows that share a doc_id count as one document and keep what they
    repeat of each other; rows without a doc_id are kept whole and take part in no comparison.
    Other columns of ``docs`` are ignored. Needs ``spark.checkpoint.dir``.
    """
    return _without_repeats(docs.select("doc_id", "text", F.col("doc_id").alias("row"))).withColumnRenamed("row", "doc_id")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, its texts cut as ``remove_repeats`` does; texts without repeats stay as they are."""
    found = _without_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row")["text"]).alias("text")
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _without_repeats(docs: DataFrame) -> DataFrame:
    """(row, n_words, n_removed, kept_text) of rows of (doc_id, text, row)."""
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", "text").where("doc_id is not null")
    folder = fresh_dir(spark, "passages")

    # Whole copies lose every word; they need no search.
    profiles = named.mapInArrow(_profile, f"doc_id {id_type}, n_words long, key_1 long, key_2 long")
    profiles.where(f"n_words >= {WINDOW}").write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    firsts = profiles.groupBy("key_1", "key_2").agg(F.min("doc_id").alias("first"))
    copies = profiles.join(firsts, ["key_1", "key_2"]).withColumn("copy", F.col("first") < F.col("doc_id"))
    only_copies = copies.groupBy("doc_id").agg(F.min("copy").alias("copy")).where("copy").select("doc_id")

    group = Window.partitionBy("anchor", "part").orderBy("doc_id")
    anchors = named.mapInArrow(_anchors, f"anchor long, part int, known boolean, doc_id {id_type}")
    anchors = anchors.withColumns({"low": F.first("doc_id").over(group), "next": F.lead("doc_id").over(group)})
    anchors = anchors.where("known or low != doc_id or next is not null")
    anchors = anchors.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    anchors = anchors.join(only_copies, "doc_id", "left_anti")
    schema = f"doc_id {id_type}, key long, start long, anchor long, passage long, words binary"
    named.join(anchors, "doc_id").mapInArrow(_cut, schema).write.parquet(f"{folder}/passages")
    places = spark.read.parquet(f"{folder}/passages")

    shards = places.where("words is not null").select("doc_id", "anchor", "passage", "words")
    common = _common_anchors(shards, SHARD_WORDS // (2 * WINDOW))  # a passage has fewer than 2 * WINDOW words
    rare = shards
    if common:
        anchors = F.broadcast(spark.createDataFrame([(a,) for a in common], "anchor long"))
        rare, crowded = shards.join(anchors, "anchor", "left_anti"), shards.join(anchors, "anchor", "left_semi")
    rare = rare.select("doc_id", "anchor", "passage", "words").repartition("anchor").sortWithinPartitions("anchor")
    found = rare.mapInArrow(_search, f"anchor long, passage long, firsts array<{id_type}>")
    # Several tasks may have sent the words of one passage; all of them got the same answer.
    found = found.groupBy("anchor", "passage").agg(F.first("firsts").alias("firsts"))
    if common:
        found = found.unionAll(_group_windows(crowded))
    hits = places.select("doc_id", "key", "start", "anchor", "passage").join(found, ["anchor", "passage"])
    hits = hits.select("doc_id", "key", "start", F.posexplode("firsts").alias("offset", "first")).where("first < doc_id")
    marks = hits.select("doc_id", "key", (F.col("start") + F.col("offset")).alias("start"))
    marks = marks.unionAll(copies.where("copy").select("doc_id", F.col("key_1").alias("key"), F.lit(WHOLE).cast("long").alias("start")))
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start")).alias("marks"))
    row_type = docs.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, n_words long, n_removed long, kept_text string"
    return docs.join(marks, "doc_id", "left").mapInArrow(_remove, schema)
