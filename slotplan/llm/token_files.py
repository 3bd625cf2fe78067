"""Compressed files of token ids: an adaptive context-mixing range coder over blocks that can be read on their own.

Three orders predict the next id. The two ids before it, and the one before it, each name the id that followed them last
time (orders 2 and 1). Without context (order 0), an id belongs to one of a few classes by how often the file has it.
How often each order was right lately, for each state of confidence, is the mixed prediction that drives the range coder;
within a class ids are coded by their frequency. All of this starts afresh in every block.

Blocks of a section are coded side by side, one id of each at a time, with numpy. Each has a checksum. A file
ends with a table of its documents, so its ids need no marks that could be mistaken for text.

File: magic, sections, 8 zero bytes, table of documents (an Arrow stream), its length (8 bytes). Section: its length
(8 bytes), then 32-bit numbers: how many ids it has and how many different ones, these and their frequencies, each block's
checksum and length, and the blocks. Numbers are little-endian.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotplan.llm.byte_pairs import read_definition
from slotplan.llm.text_encoder import TextEncoder
from slotplan.sources.sinks import fresh_dir

MAGIC = b"IDSMIX01"
BLOCK_IDS = 4_096
SECTION_BLOCKS = 2_048  # coded side by side
END_ID = 0

CLASSES = 5
CLASS_BITS = 16
SLOTS = 256  # of the tables of contexts, for each block
SURE = 3  # highest confidence
STATES = (SURE + 1) ** 2
OUTCOMES = CLASSES + 2  # order 2 right, order 1 right, or a class of order 0
WEIGHT_BITS = 14
RATE = 5  # a prediction moves by 1 / 2**RATE of the way to what came
LEAST = 1 << RATE
SHARE_BITS = WEIGHT_BITS + CLASS_BITS
WORD = 32
#: A row of running sums of weights is moved as one number of 16 bytes.
ROW = np.dtype(np.complex128)


class Frequencies:
    """Ids of a section by class, and each one's share of its class, in 2**CLASS_BITS parts.

    Classes have about the same number of occurrences; class 0 has the most frequent ids. After the last id comes an
    entry that has a class to itself, for ids that orders 1 and 2 predicted.
    """

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(-counts, kind="stable")
        before = np.cumsum(counts[order]) - counts[order]
        class_of = before * CLASSES // counts.sum()
        self.predicted = int(ids.max()) + 1
        self.outcome = np.zeros(self.predicted, np.int64)
        self.start, self.share = np.zeros(self.predicted + 1, np.int64), np.zeros(self.predicted + 1, np.int64)
        self.share[-1] = 1 << CLASS_BITS
        self.id_at = np.zeros(OUTCOMES << CLASS_BITS, np.int32)
        for c in np.unique(class_of):
            members, outcome = order[class_of == c], c + 2
            spare = (1 << CLASS_BITS) - len(members)  # every id has one part at least
            ends = np.cumsum(counts[members]) * spare // counts[members].sum() + np.arange(1, len(members) + 1)
            share = np.diff(ends, prepend=0)
            self.outcome[ids[members]] = outcome
            self.start[ids[members]], self.share[ids[members]] = ends - share, share
            self.id_at[outcome << CLASS_BITS : (outcome + 1) << CLASS_BITS] = np.repeat(ids[members], share)


def _targets() -> np.ndarray:
    """For each outcome, the running sums of weights if it were all but certain."""
    low = np.arange(OUTCOMES + 1) * LEAST
    high = (1 << WEIGHT_BITS) - low[::-1]
    return np.array([np.where(np.arange(OUTCOMES + 1) <= o, low, high) for o in range(OUTCOMES)], np.int16)


class Model:
    """What every block has learnt so far; all blocks take each step together. Rows of two are for orders 1 and 2."""

    def __init__(self, blocks: int) -> None:
        lanes = np.arange(blocks)
        self.slots, self.states = np.stack([lanes, lanes + blocks]) * SLOTS, lanes * STATES
        self.followed = np.zeros(2 * blocks * SLOTS, np.int32)  # id << 2 | confidence
        even = np.linspace(0, 1 << WEIGHT_BITS, OUTCOMES + 1).astype(np.int16)
        self.sums = np.tile(even, (blocks * STATES, 1)).view(ROW).reshape(-1)
        self.targets = _targets().view(ROW).reshape(-1)
        self.row_starts = lanes * (OUTCOMES + 1)
        self.context = np.zeros((2, blocks), np.int64)

    def predict(self) -> None:
        """Find what both orders expect, and the weights of the outcomes."""
        self.at = self.slots + (self.context & SLOTS - 1)
        self.entry = self.followed.take(self.at)
        self.expected = self.entry >> 2
        sure = self.entry & SURE
        self.state = self.states + (sure[1] * (SURE + 1) + sure[0])
        self.row = self.sums.take(self.state).view(np.int16)

    def weights(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each block's outcome begins among the weights, and its weight."""
        at = self.row_starts + outcome
        start = self.row.take(at)
        return start.astype(np.int64), self.row.take(at + 1) - start

    def learn(self, ids: np.ndarray, right: np.ndarray, outcome: np.ndarray) -> None:
        """Take in the ids that came, whether the orders expected them, and the outcomes."""
        self.row += self.targets.take(outcome).view(np.int16) - self.row >> RATE
        self.sums[self.state] = self.row.view(ROW)
        surer = np.minimum(self.entry + 1, self.entry | SURE)
        self.followed[self.at] = np.where(right, surer, (ids << 2).astype(np.int32))
        np.add(self.context[0] * 0x9E3B, ids * 0x2545, out=self.context[1])
        self.context[1] >>= 3
        self.context[0] = ids


def encode_blocks(ids: np.ndarray, frequencies: Frequencies) -> list[np.ndarray]:
    """Code every row of ``ids``; returns each one's words of 32 bits."""
    blocks = len(ids)
    model = Model(blocks)
    low, width = np.zeros(blocks, np.int64), np.full(blocks, 1 << SHARE_BITS + WORD, np.int64)
    moved, movers = [], []
    for column in np.ascontiguousarray(ids.T).astype(np.int64):
        model.predict()
        right = model.expected == column
        outcome = np.where(right[1], 0, np.where(right[0], 1, frequencies.outcome.take(column)))
        start, weight = model.weights(outcome)
        key = np.where(outcome < 2, frequencies.predicted, column)
        part = width >> SHARE_BITS
        low += part * ((start << CLASS_BITS) + weight * frequencies.start.take(key))
        width = part * (weight * frequencies.share.take(key))
        small = np.flatnonzero(width < 1 << SHARE_BITS)
        ready = low[small]
        moved.append(ready >> SHARE_BITS)  # may carry into the word before; settled at the end
        movers.append(small)
        low[small] = (ready & (1 << SHARE_BITS) - 1) << WORD
        width[small] <<= WORD
        model.learn(column, right, outcome)
    every = np.arange(blocks)
    moved += [low >> SHARE_BITS, (low & (1 << SHARE_BITS) - 1) << WORD - SHARE_BITS]
    movers += [every, every]
    movers = np.concatenate(movers).astype(np.int16)
    words = np.concatenate(moved)[np.argsort(movers, kind="stable")]
    while (carry := words >> WORD).any():
        words &= (1 << WORD) - 1
        words[:-1] += carry[1:]
    return np.split(words.astype("<u4"), np.cumsum(np.bincount(movers))[:-1])


def decode_blocks(words: list[np.ndarray], length: int, frequencies: Frequencies) -> np.ndarray:
    """The ids of blocks of ``length`` ids each."""
    blocks = len(words)
    model = Model(blocks)
    flat = np.concatenate([*words, np.zeros(2, "<u4")])
    at = np.cumsum([0, *map(len, words[:-1])])
    width = np.full(blocks, 1 << SHARE_BITS + WORD, np.int64)
    ahead = flat[at].astype(np.int64) << SHARE_BITS | flat[at + 1] >> WORD - SHARE_BITS
    # The bits of a word that did not fit above are the first of those that follow.
    at += 1
    spare = WORD - SHARE_BITS
    out = np.zeros((length, blocks), np.int32)
    for step in range(length):
        model.predict()
        part = width >> SHARE_BITS
        place = (ahead.view(np.uint64) // part.view(np.uint64)).view(np.int64)
        below = model.row.reshape(blocks, -1) <= (place >> CLASS_BITS).astype(np.int16)[:, None]
        outcome = (below.view(np.uint64).reshape(-1) * np.uint64(0x0101010101010101) >> np.uint64(56)).view(np.int64) - 1
        start, weight = model.weights(outcome)
        inside = ((place - (start << CLASS_BITS)) / weight).astype(np.int64)
        by_class = outcome > 1
        ids = np.where(outcome == 0, model.expected[1], model.expected[0])
        ids = np.where(by_class, frequencies.id_at.take((outcome << CLASS_BITS) + inside), ids).astype(np.int64)
        key = np.where(by_class, ids, frequencies.predicted)
        ahead -= part * ((start << CLASS_BITS) + weight * frequencies.start.take(key))
        width = part * (weight * frequencies.share.take(key))
        small = np.flatnonzero(width < 1 << SHARE_BITS)
        here = at[small]
        kept = flat[here].astype(np.int64) & (1 << spare) - 1
        ahead[small] = ahead[small] << WORD | kept << SHARE_BITS | flat[here + 1] >> spare
        at[small] = here + 1
        width[small] <<= WORD
        model.learn(ids, model.expected == ids, outcome)
        out[step] = ids
    return out.T


def _shape(n_ids: int) -> tuple[int, int]:
    """Number and length of the blocks of a section; the last may be filled up with its last id."""
    blocks = -(-n_ids // BLOCK_IDS)
    return blocks, -(-n_ids // blocks)


def pack_section(ids: np.ndarray) -> bytes:
    """One section of a file."""
    blocks, length = _shape(len(ids))
    present, counts = np.unique(ids, return_counts=True)
    table = np.pad(ids, (0, blocks * length - len(ids)), "edge").reshape(blocks, length)
    words = encode_blocks(table, Frequencies(present, counts))
    head = np.concatenate([[len(ids), len(present)], present, counts]).astype("<u4").tobytes()
    checksum = zlib.crc32(head)
    sums = np.array([[zlib.crc32(w.tobytes(), checksum) for w in words], [len(w) for w in words]], "<u4")
    return b"".join([head, sums.tobytes(), *(w.tobytes() for w in words)])


def unpack_section(data: bytes) -> np.ndarray:
    """The ids of a section; a block that does not match its checksum is an error."""
    numbers = np.frombuffer(data, "<u4")
    n_ids, n_present = numbers[:2].tolist()
    blocks, length = _shape(n_ids)
    ends = np.cumsum([2, n_present, n_present, blocks, blocks])
    _, present, counts, sums, lengths, words = np.split(numbers, ends)
    words = np.split(words, np.cumsum(lengths)[:-1])
    checksum = zlib.crc32(numbers[: ends[2]].tobytes())
    for i, (block, expected) in enumerate(zip(words, sums.tolist(), strict=True)):
        if zlib.crc32(block.tobytes(), checksum) != expected:
            raise ValueError(f"block {i} does not match its checksum")
    frequencies = Frequencies(present.astype(np.int64), counts.astype(np.int64))
    return decode_blocks(words, length, frequencies).astype("<u4").reshape(-1)[:n_ids]


class Writer:
    """Writes documents' ids to a file, section by section."""

    def __init__(self, out: IO[bytes]) -> None:
        self.out, self.waiting, self.size = out, [], 0
        out.write(MAGIC)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= SECTION_BLOCKS * BLOCK_IDS:
            ids, step = np.concatenate(self.waiting), SECTION_BLOCKS * BLOCK_IDS
            whole = len(ids) // step * step
            for at in range(0, whole, step):
                self._section(ids[at : at + step])
            self.waiting, self.size = [ids[whole:]], len(ids) - whole

    def _section(self, ids: np.ndarray) -> None:
        data = pack_section(ids)
        self.out.write(len(data).to_bytes(8, "little"))
        self.out.write(data)

    def close(self, documents: pa.Table) -> None:
        if self.size:
            self._section(np.concatenate(self.waiting))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        data = sink.getvalue().to_pybytes()
        self.out.write(bytes(8) + data + len(data).to_bytes(8, "little"))


def read_documents(source: pa.NativeFile) -> pa.Table:
    """The table of documents at a file's end."""
    size = source.size()
    length = int.from_bytes(source.read_at(8, size - 8), "little")
    return pa.ipc.open_stream(source.read_at(length, size - 8 - length)).read_all()


def read_sections(source: pa.NativeFile) -> Iterator[np.ndarray]:
    """The ids of a file, section by section."""
    source.seek(0)
    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token ids")
    while length := int.from_bytes(source.read(8), "little"):
        yield unpack_section(source.read(length))


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    store, path = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return store, path


def write_ids(docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode texts and write their ids to files in ascending order of doc_id; returns (part, name, n_ids).

    Each attempt of a task writes a file of its own; only files of finished tasks are listed.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, vocabulary))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, names, sizes = TextEncoder(definition.value), None, [], []
        for batch in batches:
            if out is None:
                store, path = _store(folder)
                name = f"{uuid.uuid4().hex}.ids"
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                writer = Writer(out)
            names.append(batch["doc_id"])
            for text in batch["text"]:
                ids = np.append(encoder.encode(text.as_py() or ""), END_ID).astype("<u4")
                sizes.append(len(ids))
                writer.add(ids)
        if out is not None:
            writer.close(pa.table([pa.chunked_array(names), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"]))
            out.close()
            row = [[TaskContext.get().partitionId()], [name], [sum(sizes)]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["part", "name", "n_ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part long, name string, n_ids long").write.parquet(f"{folder}/written")
    return docs.sparkSession.read.parquet(f"{folder}/written")


def read_ids(files: DataFrame, folder: str, id_type: str) -> DataFrame:
    """Documents of listed files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    documents = read_documents(source)
                    sizes = documents["n_tokens"].to_numpy()
                    ends = np.cumsum(sizes)
                    sums, document, done, checksum = np.zeros(len(sizes), np.int64), 0, 0, 0
                    for ids in read_sections(source):
                        data, at = memoryview(ids.tobytes()), done
                        done += len(ids)
                        while at < done:  # a document may go on in the next section
                            end = min(int(ends[document]), done)
                            checksum = zlib.crc32(data[4 * (at - done) :][: 4 * (end - at)], checksum)
                            at = end
                            if end == ends[document]:
                                sums[document], checksum = checksum, 0
                                document += 1
                columns = [documents["doc_id"], pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums)]
                yield from pa.table(columns, ["doc_id", "start", "n_tokens", "ids_crc32"]).combine_chunks().to_batches()

    # One row a file: their number is that of the tasks that wrote them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    placed = placed.repartition(max(1, files.count()))
    return placed.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def store_token_ids(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of every text, each ended by id 0, to compressed files and read them back.

    Files, and documents within them, are in ascending order of doc_id. Returns what the files hold of each document:
    doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers). A null text counts as empty; rows without a doc_id come first, and repeated rows are stored one by one,
    in the order of their texts. Other columns are ignored. Needs ``spark.checkpoint.dir``. ``vocabulary`` is the path
    of a byte-level vocabulary in JSON.
    """
    folder = fresh_dir(docs.sparkSession, "token-ids")
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1)
    return read_ids(write_ids(docs, folder, vocabulary), folder, docs.schema["doc_id"].dataType.simpleString())
