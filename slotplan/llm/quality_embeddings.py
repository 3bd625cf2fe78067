"""Quality classifier: supervised subword embeddings.

Every word and every run of 3 and 4 bytes inside a word (its borders count as a byte) has a learned
vector, found by hashing. A document is the mean of its vectors; a softmax layer turns it into the
probability of good quality. A word that repeats the one before it is read as a token of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.llm.labelled import held_out, labelled_sample
from slotplan.llm.words import BASE, Texts, WordCoder, mix, text_slices

BUCKET_BITS = 16
GRAM_BYTES = (3, 4)
SLICE_BYTES = 1 << 20


def features(texts: Texts, coder: WordCoder) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash bucket of every word and byte run."""
    words = coder.words(texts)
    codes = words.code.copy()
    codes[1:][(words.code[1:] == words.code[:-1]) & (words.text[1:] == words.text[:-1])] = 0
    found = [(words.text, mix(codes))]
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    space = coder.is_space[texts.data]
    values = coder.byte_codes[np.where(space, 32, texts.data)]
    for length in GRAM_BYTES:
        count = len(values) - length + 1
        if count <= 0:
            continue
        whole = text[:count] == text[length - 1 :]
        for k in range(1, length - 1):
            whole &= ~space[k : count + k]
        start = np.flatnonzero(whole)
        gram = np.full(len(start), length, np.uint64)
        for k in range(length):
            gram = gram * np.uint64(BASE) + values[start + k]
        found.append((text[start], mix(gram)))
    text, codes = (np.concatenate(part) for part in zip(*found, strict=True))
    return text, (codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fit_embeddings(
    rows: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, epochs: int = 8, rate: float = 4.0, seed: int = 0
) -> tuple[np.ndarray, float]:
    """Train on (buckets, shares, label) of each document by stochastic gradient descent.

    Softmax over two classes needs only the difference of their outputs, and the mean is linear, so the
    trained vectors and output layer are returned as one score per bucket, and a bias.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size))
    output, bias = np.zeros((size, 2)), np.zeros(2)
    steps, done = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            buckets, shares, label = rows[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = shares @ vectors[buckets]
            odds = np.exp((z := mean @ output + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            change = output @ error
            output -= step * np.outer(mean, error)
            bias -= 0.05 * step * error
            vectors[buckets] -= step * len(buckets) ** 0.5 * np.outer(shares, change)
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1_500) -> tuple[np.ndarray, float]:
    """Fit on ``labels.quality`` of at most ``rows_per_class`` documents of either class."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for texts in text_slices(batch["text"], SLICE_BYTES):
                size = len(texts.offsets) - 1
                text, bucket = features(texts, coder)
                key, times = np.unique((text << BUCKET_BITS) | bucket, return_counts=True)
                cuts = np.searchsorted(key, np.arange(1, size) << BUCKET_BITS)
                buckets = np.split((key & ((1 << BUCKET_BITS) - 1)).astype(np.int32), cuts)
                columns = [
                    batch["doc_id"].slice(texts.first, size), batch["target"].slice(texts.first, size),
                    pa.array([b.tobytes() for b in buckets], pa.binary()),
                    pa.array([t.astype(np.int32).tobytes() for t in np.split(times, cuts)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "target", "buckets", "times"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    sample = labelled_sample(docs, labels, "quality", rows_per_class)
    counted = sample.mapInArrow(count, f"doc_id {ids}, target int, buckets binary, times binary")
    rows = []
    for row in sorted(counted.collect(), key=lambda r: (r.doc_id, r.buckets)):  # 2 * rows_per_class rows
        times = np.frombuffer(row.times, np.int32)
        if len(times):
            rows.append((np.frombuffer(row.buckets, np.int32), times / times.sum(), row.target))
    return fit_embeddings(rows)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.3) -> DataFrame:
    """Quality score of every document.

    Returns doc_id, held_out (never used in training), score (0 to 1, higher is better) and predicted (1 if
    the score reaches ``threshold``). A null or empty text has no vectors and gets the score of the
    bias alone. Repeated rows are scored one by one; other columns of ``docs`` are ignored.
    """
    weights, bias = model

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for texts in text_slices(batch["text"], SLICE_BYTES):
                size = len(texts.offsets) - 1
                text, bucket = features(texts, coder)
                total = np.bincount(text, weights[bucket], size) / np.maximum(np.bincount(text, minlength=size), 1)
                value = 1 / (1 + np.exp(-np.clip(total + bias, -500, 500)))
                ids = batch["doc_id"].slice(texts.first, size)
                yield pa.RecordBatch.from_arrays([ids, pa.array(value)], ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {ids}, score double")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", predicted)
