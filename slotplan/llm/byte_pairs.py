"""Byte-pair encoding and decoding with a public vocabulary file.

Texts are split by the vocabulary's pattern; each distinct word is encoded once per task. A short word
is a row of a contiguous array of part boundaries with the merge ranks of neighbouring parts beside
it. All new words of one length are encoded together: find each row's lowest rank, delete the boundary,
refresh the ranks on both sides, and repeat until no row has a merge left. Long words use a heap.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = "byte_bpe_50k.json"
#: Splits a text into words: English endings, letters, numbers, other signs and white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SHORT_BYTES = 64
CACHED_WORDS = 500_000
NO_MERGE = np.iinfo(np.int32).max


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encodes texts to ids and ids to texts. ``definition`` is the JSON text of the vocabulary file."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        model, as_byte = content["model"], printable_bytes()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.pieces = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.pieces[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in as_byte.items():
            self.byte_ids[byte] = ids[character]
        self.words = regex.compile(PATTERN)
        self.specials = regex.compile("(%s)" % "|".join(map(regex.escape, self.special)) if self.special else "(?!)")
        self.cache: dict[str, bytes] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_MERGE)

    def _encode_short(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of words of one length."""
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)].reshape(len(words), -1)
        ranks = self._pair_ranks(parts[:, :-1], parts[:, 1:])
        result, row = [None] * len(words), np.arange(len(words))
        while len(row):
            done = np.full(len(row), True) if ranks.shape[1] == 0 else ranks.min(axis=1) == NO_MERGE
            for i in np.flatnonzero(done):
                result[row[i]] = parts[i]
            row, parts, ranks = row[~done], parts[~done], ranks[~done]
            if len(row) == 0:
                break
            rows, at = np.arange(len(row)), ranks.argmin(axis=1)
            parts[rows, at] = self.merged[ranks[rows, at]]
            stay = np.ones(parts.shape, bool)
            stay[rows, at + 1] = False
            parts = parts[stay].reshape(len(row), -1)
            stay = np.ones(ranks.shape, bool)
            stay[rows, at] = False
            ranks = ranks[stay].reshape(len(row), -1)
            for place in (at - 1, at):
                ok = (place >= 0) & (place < ranks.shape[1])
                r, p = rows[ok], place[ok]
                ranks[r, p] = self._pair_ranks(parts[r, p], parts[r, p + 1])
        yield from result

    def _encode_long(self, word: bytes) -> np.ndarray:
        """Ids of one word of any length, with a heap of possible merges over linked parts."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self._pair_ranks(parts[:-1], parts[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NO_MERGE)]
        heapq.heapify(heap)
        ids, after, before = parts.tolist(), [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        rank_at = ranks.tolist() + [NO_MERGE]

        def refresh(i: int) -> None:
            rank_at[i] = NO_MERGE
            if after[i] != -1:
                rank_at[i] = int(self._pair_ranks(np.array([ids[i]]), np.array([ids[after[i]]]))[0])
                if rank_at[i] != NO_MERGE:
                    heapq.heappush(heap, (rank_at[i], i))

        while heap:
            rank, i = heapq.heappop(heap)
            if rank_at[i] != rank:
                continue
            gone = after[i]
            ids[i], after[i], ids[gone], rank_at[gone] = int(self.merged[rank]), after[gone], -1, NO_MERGE
            if after[i] != -1:
                before[after[i]] = i
            refresh(i)
            if before[i] != -1:
                refresh(before[i])
        return np.array([i for i in ids if i != -1])

    def _learn(self, words: set[str]) -> None:
        by_length = sorted(((w.encode(), w) for w in words), key=lambda pair: len(pair[0]))
        for length, group in groupby(by_length, key=lambda pair: len(pair[0])):
            pairs = list(group)
            if length <= SHORT_BYTES:
                encoded = self._encode_short([data for data, _ in pairs])
            else:
                encoded = map(self._encode_long, [data for data, _ in pairs])
            for (_, word), ids in zip(pairs, encoded, strict=True):
                self.cache[word] = ids.astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers. Special tokens are recognised."""
        for at in range(0, len(texts), 256):
            split = []
            for text in texts[at : at + 256]:
                words = []
                for i, part in enumerate(self.specials.split(text)):
                    words.extend([part] if i % 2 else self.words.findall(part))
                split.append(words)
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            self.cache |= {token: np.array(i, "<u4").tobytes() for token, i in self.special.items()}
            self._learn({word for words in split for word in words} - self.cache.keys())
            for words in split:
                yield b"".join(map(self.cache.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_definition(spark: SparkSession, path: str | None = None) -> str:
    """The content of a vocabulary file (a few MB), read by the session so that any store works."""
    path = path or default_vocabulary()
    path = path if "://" in path else f"file://{os.path.abspath(path)}"
    if path.startswith("file://"):
        with open(path.removeprefix("file://"), encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded. A null text counts as
    empty and has no ids. Repeated rows are encoded one by one; other columns of ``docs`` are ignored.
    ``vocabulary`` is the path of a byte-level vocabulary in JSON; see ``default_vocabulary``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, vocabulary))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = list(coder.encode([t.as_py() or "" for t in part["text"]]))
                columns = [
                    part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(map(coder.decode, ids), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {ids}, n_tokens long, ids binary, decoded string")
