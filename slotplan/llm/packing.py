"""Sum-of-squares packing of token sequences into windows of fixed size.

Documents arrive one by one. Full windows are cut off first; the rest of a document goes where it makes
the sum of squares of the counts of partly filled windows, by fill level, as small as possible. That keeps
windows of all levels at hand, so later pieces find exact fits. What is open when a task's input ends is
closed by cutting: the emptiest windows fill up the fullest, and the last one is split at powers of two,
which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from slotplan.llm.byte_pairs import read_definition
from slotplan.llm.text_encoder import TextEncoder

WINDOW_TOKENS = 2048
END_TOKEN = 1
TASK_BITS = 33  # sequence ids of one task


class Piece(NamedTuple):
    """A run of one document's tokens."""

    row: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[:size], self.ids[size:]
        return self._replace(ids=head), self._replace(start=self.start + size, ids=tail)


class Packer:
    """Places pieces into windows; ``place`` and ``close`` return the windows that are complete."""

    def __init__(self, size: int = WINDOW_TOKENS) -> None:
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)  # partly filled windows by fill level
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[list[Piece]]:
        full = []
        while len(piece.ids) >= self.size:
            head, piece = piece.cut(self.size)
            full.append([head])
        length = len(piece.ids)
        if length == 0:
            return full
        # Change of the sum of squares when the piece goes to each level; level 0 is a new window.
        fits = self.levels[: self.size - length + 1]
        after = self.levels[length:].copy()
        after[-1] = 0
        change = 2 * (after - fits) + 2
        change[-1] = 1 - 2 * fits[-1]
        change[0] = 2 * after[0] + 1
        change[1:][fits[1:] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())  # of equal choices, the fullest window
        window = self._take(level) if level else []
        window.append(piece)
        if level + length == self.size:
            full.append(window)
        else:
            self._put(level + length, window)
        return full

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        self.levels[level] += 1
        self.open.setdefault(level, []).append(window)

    def close(self) -> list[list[Piece]]:
        """Complete every open window, cutting pieces where needed."""
        left = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        self.open, self.levels[:] = {}, 0
        done, first, last = [], 0, len(left) - 1
        while first <= last:
            window = left[first]
            free = self.size - sum(len(p.ids) for p in window)
            while free and first < last:
                piece = left[last].pop()
                if len(piece.ids) > free:
                    piece, rest = piece.cut(free)
                    left[last].append(rest)
                window.append(piece)
                free -= len(piece.ids)
                if not left[last]:
                    last -= 1
            if free:
                done += self._split(window)
            else:
                done.append(window)
            first += 1
        return done

    @staticmethod
    def _split(window: list[Piece]) -> list[list[Piece]]:
        """Deal a window's pieces to windows whose sizes are powers of two."""
        total, parts, waiting = sum(len(p.ids) for p in window), [], window[::-1]
        for bit in reversed(range(total.bit_length())):
            free, part = total & (1 << bit), []
            while free:
                piece = waiting.pop()
                if len(piece.ids) > free:
                    piece, rest = piece.cut(free)
                    waiting.append(rest)
                part.append(piece)
                free -= len(piece.ids)
            if part:
                parts.append(part)
        return parts


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize every text, end it with token 1 and pack the tokens into sequences of at most 2048.

    Returns a row per piece of a document: doc_id, start (tokens of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset (place
    in the sequence), and the ids. A null text counts as empty: its only token is the last one. Repeated rows
    are packed one by one; other columns of ``docs`` are ignored. Each task packs its own input, so nothing is
    shuffled. ``vocabulary`` is the path of a byte-level vocabulary in JSON.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, vocabulary))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        packer, sequence = Packer(), TaskContext.get().partitionId() << TASK_BITS
        ids_of: dict[int, pa.Scalar] = {}
        row = 0

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in names]
            for window in windows:
                offset = 0
                for p in window:
                    data = p.ids.tobytes()
                    values = (
                        ids_of[p.row], p.start, len(p.ids), zlib.crc32(data), p.doc_tokens, sequence, offset, data,
                    )
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                    offset += len(p.ids)
                sequence += 1
            arrays = [pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.int64()] * 6, pa.binary()], strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for at in range(0, len(batch), 500):
                windows = []
                for doc_id, text in zip(batch["doc_id"][at : at + 500], batch["text"][at : at + 500], strict=True):
                    ids = encoder.encode(text.as_py() or "")
                    ids = np.append(ids, END_TOKEN).astype("<u4")
                    ids_of[row] = doc_id.as_py()
                    windows += packer.place(Piece(row, 0, ids, len(ids)))
                    row += 1
                yield rows(windows)
                ids_of = {p.row: ids_of[p.row] for group in packer.open.values() for w in group for p in w}
        if id_type is not None:
            yield rows(packer.close())

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, {', '.join(f'{c} long' for c in names[1:-1])}, ids binary"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
