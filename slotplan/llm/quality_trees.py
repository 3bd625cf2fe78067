"""Quality rules: gradient-boosted trees over document statistics.

Trees are flattened into numpy node arrays, so a batch of documents is scored by a few indexing
steps per tree. Chosen statistics are constrained to be monotonic: more symbols, repeated words or
repeated lines can only lower a document's quality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotplan.llm.labelled import labelled_sample
from slotplan.llm.words import Texts, WordCoder, mix, per_text, text_slices, windows

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics that trees see, and how quality may depend on each: -1 falling, 1 rising, 0 freely.
MONOTONE = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "same_as_previous": -1,
    "upper_case": -1,
    "digits": 0,
    "punctuation": 0,
    "distinct_words": 0,
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def statistics(texts: Texts, coder: WordCoder) -> tuple[np.ndarray, np.ndarray]:
    """Counts named in COUNTS (as rows) and statistics named in MONOTONE (as columns) of each text."""
    size = len(texts.offsets) - 1
    words, lines = coder.words(texts), coder.lines(texts)
    data = texts.data
    n_words = np.bincount(words.text, minlength=size)
    chars = per_text(~coder.is_space[data] & ((data & 0xC0) != 0x80), texts.offsets)
    symbols = per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), texts.offsets)
    upper = per_text((data >= 65) & (data <= 90), texts.offsets)
    digits = per_text((data >= 48) & (data <= 57), texts.offsets)
    marks = per_text(np.isin(data, np.frombuffer(b".,;:!?", np.uint8)), texts.offsets)

    def own(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return mix(codes + mix(text.astype(np.uint64)))

    def distinct(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
        _, first = np.unique(own(text, codes), return_index=True)
        return np.bincount(text[first], minlength=size)

    n_lines = np.bincount(lines.text, minlength=size)
    dup_lines = n_lines - distinct(lines.text, lines.code)

    start, codes = windows(words, 3)
    _, which, times = np.unique(own(words.text[start], codes), return_inverse=True, return_counts=True)
    again = start[times[which] >= 2]
    covered = np.zeros(len(words.code), bool)
    for k in range(3):
        covered[again + k] = True
    repeats = np.bincount(words.text[covered], minlength=size)

    same = np.flatnonzero((words.code[1:] == words.code[:-1]) & (words.text[1:] == words.text[:-1]))
    same = np.bincount(words.text[same], minlength=size)
    counts = np.stack([n_words, chars, symbols, dup_lines, repeats]).astype(np.int64)
    some, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = [
        np.log1p(n_words), chars / some, symbols / some, repeats / some, dup_lines / np.maximum(n_lines, 1),
        same / some, upper / letters, digits / letters, marks / some, distinct(words.text, words.code) / some,
    ]
    return counts, np.stack(features, axis=1)


class Trees(NamedTuple):
    """All trees' nodes in flat arrays; a leaf is its own child. ``roots`` has each tree's first node."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.limit[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
    bins: int = 32, ridge: float = 5.0,
) -> Trees:
    """Boost depth-limited trees on the logistic loss; splits that break ``monotone`` are not made."""
    nodes: list[list[float]] = []  # feature, limit, left, right, value
    if len(y) == 0:
        return Trees(*(np.zeros(0, int),) * 6, depth, 0.0)
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(l, column) for l, column in zip(limits, x.T, strict=True)], axis=1)
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(y), start)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        at = len(nodes)
        g, h = gradient[rows], curvature[rows]
        value = float(np.clip(-g.sum() / (h.sum() + ridge), low, high))
        nodes.append([0, 0.0, at, at, rate * value])
        best = (1e-6, 0, 0, 0.0, 0.0)
        if level < depth:
            for f in range(x.shape[1]):
                gs = np.cumsum(np.bincount(binned[rows, f], g, len(limits[f]) + 1))
                hs = np.cumsum(np.bincount(binned[rows, f], h, len(limits[f]) + 1))
                gl, hl, gr, hr = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
                gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - gs[-1] ** 2 / (hs[-1] + ridge)
                left, right = np.clip(-gl / (hl + ridge), low, high), np.clip(-gr / (hr + ridge), low, high)
                gain[(hl < 1) | (hr < 1) | (monotone[f] * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (float(gain[k]), f, k, float(left[k]), float(right[k]))
        if best[0] > 1e-6:
            _, f, k, left, right = best
            goes_left, middle = binned[rows, f] <= k, (left + right) / 2
            bounds = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}
            a, b, c, d = bounds[int(monotone[f])]
            nodes[at][:2] = f, limits[f][k]
            nodes[at][2] = grow(rows[goes_left], level + 1, a, b)
            nodes[at][3] = grow(rows[~goes_left], level + 1, c, d)
        else:
            total[rows] += rate * value
        return at

    roots = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    feature, limit, left, right, value = np.array(nodes).T
    return Trees(np.array(roots), feature.astype(int), limit, left.astype(int), right.astype(int), value, depth, start)


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 10_000) -> Trees:
    """Fit the trees on ``labels.quality`` of at most ``rows_per_class`` documents of either class."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for texts in text_slices(batch["text"]):
                _, features = statistics(texts, coder)
                target = batch["target"].slice(texts.first, len(features))
                yield pa.RecordBatch.from_arrays([target, pa.array(list(features))], ["target", "x"])

    sample = labelled_sample(docs, labels, "quality", rows_per_class)
    rows = sorted((tuple(r.x), r.target) for r in sample.mapInArrow(measure, "target int, x array<double>").collect())
    x = np.array([r[0] for r in rows]).reshape(len(rows), len(MONOTONE))
    return fit_trees(x, np.array([r[1] for r in rows], float), np.array(list(MONOTONE.values())))


def quality_rules(docs: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """Counts and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept
    and score. A null text counts as empty: all counts are 0 and base_failed is true. Repeated
    rows are judged one by one; other columns of ``docs`` are ignored.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            for texts in text_slices(batch["text"]):
                counts, features = statistics(texts, coder)
                words, repeats = counts[0], counts[4]
                failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)
                score = trees.score(features)
                ids = batch["doc_id"].slice(texts.first, len(words))
                values = [ids, *counts, failed, ~failed & (score >= threshold), score]
                names = ["doc_id", *COUNTS, "base_failed", "kept", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names)

    ids = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    schema = f"doc_id {ids}, {columns}, base_failed boolean, kept boolean, score double"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)
