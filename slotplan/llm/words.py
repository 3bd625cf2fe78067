"""Words of a column of texts as 64-bit codes, computed with numpy over whole Arrow batches.

A word is a maximal run of characters other than space and the control characters 0x09 to 0x0D.
Its code is a random-table polynomial hash of its UTF-8 bytes: equal words have equal codes, and
two different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts handled at once, in some 100 times the memory; one longer text is a slice of its own
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
WORD_MASK = (1 << 64) - 1
NEWLINE = 10


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in reading order: the text each belongs to, its code and its byte span."""

    text: np.ndarray
    code: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (the finaliser of splitmix64)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of ``size`` bytes or less, or of one text.

    A null counts as an empty text.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class WordCoder:
    """Finds words and gives them codes; with ``lower``, A to Z count as a to z."""

    def __init__(self, lower: bool = False) -> None:
        self.byte_codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if lower:
            self.byte_codes[65:91] = self.byte_codes[97:123]
        self.is_space = np.zeros(256, bool)
        self.is_space[[32, 9, 10, 11, 12, 13]] = True
        self.powers = self._powers(BASE)
        self.inverses = self._powers(pow(BASE, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        factors = np.full(BLOCK_BYTES + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    def _long_code(self, data: np.ndarray) -> np.uint64:
        total = 0
        for at in range(0, len(data), BLOCK_BYTES):
            part = data[at : at + BLOCK_BYTES]
            total += int((self.byte_codes[part] * self.powers[: len(part)]).sum()) * pow(BASE, at, 1 << 64)
        return np.uint64(total & WORD_MASK)

    def span_codes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Codes of ascending byte spans that do not overlap."""
        codes = np.zeros(len(start), np.uint64)
        at = 0
        while at < len(start):
            base = int(start[at])
            stop = int(np.searchsorted(end, base + BLOCK_BYTES, "right"))
            if stop <= at:
                codes[at] = self._long_code(data[base : int(end[at])])
                at += 1
                continue
            size = int(end[stop - 1]) - base
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self.byte_codes[data[base : base + size]] * self.powers[:size], out=sums[1:])
            left, right = start[at:stop] - base, end[at:stop] - base
            codes[at:stop] = (sums[right] - sums[left]) * self.inverses[left]
            at = stop
        return mix(codes)

    def words(self, texts: Texts) -> Words:
        inside = ~self.is_space[texts.data]
        if not inside.any():
            none = np.zeros(0, np.int64)
            return Words(none, none.astype(np.uint64), none, none)
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
        begins[borders] = inside[borders]
        ends[borders - 1] = inside[borders - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        text = np.searchsorted(texts.offsets, start, "right") - 1
        return Words(text, self.span_codes(texts.data, start, end), start, end)

    def lines(self, texts: Texts) -> Words:
        """Lines (split at line feeds) that hold at least one word."""
        breaks = np.flatnonzero(texts.data == NEWLINE)
        start = np.union1d(texts.offsets[:-1], breaks + 1)
        start = start[start < len(texts.data)]
        end = np.append(start[1:], len(texts.data))
        end = end - ((end > start) & (texts.data[end - 1] == NEWLINE))
        words = np.concatenate([[0], np.cumsum(~self.is_space[texts.data])])
        full = words[end] > words[start]
        start, end = start[full], end[full]
        text = np.searchsorted(texts.offsets, start, "right") - 1
        return Words(text, self.span_codes(texts.data, start, end), start, end)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions (in ``words``) of all runs of ``length`` words of one text, and their codes."""
    count = len(words.code) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(words.text[:count] == words.text[length - 1 :])
    codes = words.code[start]
    for k in range(1, length):
        codes = mix(codes * np.uint64(BASE) + words.code[start + k])
    return start, codes


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per byte) for every text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
