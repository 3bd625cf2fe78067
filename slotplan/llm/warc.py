"""Web archives (WARC): write pages, make whole-file gzip archives seekable, and read them back.

Writers stream each task's records into one gzip stream, as many tools do. Such a file can only be read
from its start. The normaliser inflates it once, writes every record again as a gzip member of its own, and
puts an index of offsets beside the archive, so that readers can fetch single records.

Files go to a folder all executors share. Each attempt of a task writes files of its own, and only those of
finished tasks are listed, so lost executors and repeated attempts do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import IO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.sources.sinks import fresh_dir

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 16 + zlib.MAX_WBITS
CHUNK = 1 << 20
READ_ROWS = 200
LEVEL = 3  # of compression


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """One WARC record of a page. A revisit has no payload; it names the record that has it."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name, first = page["page_id"], page["refers_to"]
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or f"urn:page:{name}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if first is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": SAME_PAYLOAD}
    block = http if first is not None else http + payload
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version.encode() != VERSION:
        raise ValueError(f"not a record of {VERSION.decode()}: {version[:40]!r}")
    headers = dict(line.split(": ", 1) for line in lines)
    return headers, rest[: int(headers["Content-Length"])]


def split_records(source: IO[bytes]) -> Iterator[bytes]:
    """Inflate a gzip stream of any number of members once, and cut it into records."""
    inflate, data = zlib.decompressobj(GZIP), bytearray()
    need = 0
    while chunk := source.read(CHUNK):
        while chunk:
            data += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(GZIP)
        at = 0
        while len(data) - at >= max(need, 1):
            end = data.find(b"\r\n\r\n", at)
            if end < 0:
                break
            length = next(int(x[15:]) for x in data[at:end].split(b"\r\n") if x.lower().startswith(b"content-length:"))
            need = end + 4 + length + 4 - at
            if len(data) - at < need:
                break
            yield bytes(data[at : at + need])
            at, need = at + need, 0
        del data[:at]
    if data or not inflate.eof and inflate.decompress(b"", 1):
        raise ValueError("the archive ends inside a record")


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    store, path = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return store, path


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write pages (page_id, url, html, refers_to) as one gzip stream a task; returns the files' paths."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, count = None, 0
        for batch in batches:
            for at in range(0, len(batch), READ_ROWS):
                for page in batch.slice(at, READ_ROWS).to_pylist():
                    if out is None:
                        store, path = _store(folder)
                        path = f"{path}/{uuid.uuid4().hex}.warc.gz"
                        out, gzip = store.open_output_stream(path, compression=None), zlib.compressobj(LEVEL, wbits=GZIP)
                    out.write(gzip.compress(record(page, date)))
                    count += 1
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path.rsplit("/", 1)[1]]), pa.array([count])], ["name", "records"])

    pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "name string, records long").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def normalise_archives(archives: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrite archives of ``source`` with a gzip member a record and an index beside each; returns their names."""

    def normalise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                store, path = _store(source)
                target_store, target = _store(folder)
                new, offset = uuid.uuid4().hex, 0
                with (
                    store.open_input_stream(f"{path}/{name}", compression=None) as old,
                    target_store.open_output_stream(f"{target}/{new}.warc.gz", compression=None) as out,
                    target_store.open_output_stream(f"{target}/{new}.index", compression=None) as index,
                ):
                    for data in split_records(old):
                        gzip = zlib.compressobj(LEVEL, wbits=GZIP)
                        member = gzip.compress(data) + gzip.flush()
                        out.write(member)
                        entry = {"record": parse(data)[0]["WARC-Record-ID"], "offset": offset, "length": len(member)}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([new])], ["name"])

    spread = archives.select("name").repartition(max(1, archives.count()))
    spread.mapInArrow(normalise, "name string").write.parquet(f"{folder}/normalised")
    return archives.sparkSession.read.parquet(f"{folder}/normalised")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of normalised archives: headers as a map, and the payload (null for revisits).

    Each record is fetched by its place in the index. A payload that does not match its digest is an error.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with (
                    store.open_input_stream(f"{path}/{name}.index", compression=None) as index,
                    store.open_input_file(f"{path}/{name}.warc.gz") as archive,
                ):
                    entries = [json.loads(line) for line in index.read().splitlines()]
                    for at in range(0, len(entries), READ_ROWS):
                        headers, payloads = [], []
                        for entry in entries[at : at + READ_ROWS]:
                            member = archive.read_at(entry["length"], entry["offset"])
                            fields, block = parse(zlib.decompress(member, GZIP))
                            payload = None if fields["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
                            if payload is not None and fields["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
                                raise ValueError(f"damaged payload of {entry['record']} in {name}")
                            http = block.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
                            fields["HTTP-Content-Length"] = dict(line.split(": ", 1) for line in http)["Content-Length"]
                            headers.append(list(fields.items()))
                            payloads.append(payload)
                        columns = [pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(payloads, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["headers", "payload"])

    spread = archives.select("name").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "headers map<string,string>, payload binary")


def archive_pages(pages: DataFrame, min_payload_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write pages to web archives and read the records back.

    Of pages with the same payload of at least ``min_payload_bytes``, the one with the largest page_id
    is stored and the others refer to it. Returns page_id, payload_bytes, payload_digest (SHA-1 in base 32),
    record_type (response or revisit), refers_to and payload (null for revisits). A null html counts as empty;
    pages without an id are stored in full. Of rows that share the largest page_id, all are stored.
    Other columns of ``pages`` are ignored. Needs ``spark.checkpoint.dir``.
    """
    folder = fresh_dir(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1)
    ids = pages.schema["page_id"].dataType.simpleString()
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"))
    large = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_payload_bytes)
    stored = large.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("pages")).where("pages > 1")
    refers = F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to")
    typed = pages.join(stored, "digest", "left").select("page_id", "url", "html", refers)

    written = write_archives(typed, f"{folder}/streams", date)
    records = read_archives(normalise_archives(written, f"{folder}/streams", f"{folder}/records"), f"{folder}/records")
    header = lambda name: F.col("headers")[name]
    page = lambda name: F.nullif(F.regexp_extract(header(name), "^<urn:page:(.*)>$", 1), F.lit("None")).cast(ids)
    return records.select(
        page("WARC-Record-ID").alias("page_id"), header("HTTP-Content-Length").cast("long").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"), "payload",
    )
