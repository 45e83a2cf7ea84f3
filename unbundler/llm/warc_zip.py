"""Web archives packed in ZIP files: write pages as WARC records, and read them without extraction.

A ZIP archive holds, uncompressed, WARC files whose records are gzip members of their own, and
beside each an index of where its records begin. A reader parses the ZIP's central directory
(with its ZIP64 forms), finds the stored members, reads the indexes and then fetches
ranges of records, so several tasks can share one large archive.

Archives are written by the tasks under names of their own attempt and only count once listed in
the manifest, so a lost or repeated task leaves no half archive behind. The target folder is a
URI that every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbundler.operators.joins import checked_broadcast

# Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 100
# Compressed bytes in one WARC member, and fetched at once, about.
MEMBER_BYTES = 16_000_000
RANGE_BYTES = 4_000_000
# Compressed bytes that one task reads, about, once every core has work.
TASK_BYTES = 128_000_000
_URN = "urn:page:"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) with the page that each repeats, if any (refers_to), and its payload as bytes.

    NULL html is an empty payload. Only digests that repeat are joined back. Up to the broadcast limit this shuffles
    no payload; beyond it each payload is shuffled once.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    digest = F.sha2("payload", 256)
    repeated = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first_id")
    )
    joined = rows.withColumn("own", digest).join(checked_broadcast(repeated), F.col("own") == F.col("digest"), "left")
    refers = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    return joined.select("page_id", "url", "payload", refers.alias("refers_to"))


def warc_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header with the full length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]+', '%20', url)}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_URN}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(stream: io.IOBase, records: Iterator[bytes], member_bytes: int = MEMBER_BYTES) -> int:
    """Pack records into one ZIP archive on ``stream``; returns their number."""
    number, total = 0, 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive:
        body, starts = io.BytesIO(), []

        def close_member() -> None:
            archive.writestr(f"{number:06d}.warc.gz", body.getvalue())
            archive.writestr(f"{number:06d}.index", json.dumps([*starts, body.tell()]))

        for record in records:
            starts.append(body.tell())
            body.write(gzip.compress(record, 1, mtime=0))
            total += 1
            if body.tell() >= member_bytes:
                close_member()
                number, body, starts = number + 1, io.BytesIO(), []
        if starts:
            close_member()
    return total


def write_warcs(pages: DataFrame, folder: str, date: dt.datetime) -> DataFrame:
    """Write one archive from each partition of ``pages`` into ``folder``; returns the manifest (archive, records, bytes)."""
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    yield warc_record(page_id, url, payload, refers_to, stamp)

        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        with files.open_output_stream(f"{root}/{name}") as stream:
            total = write_archive(stream, records())
            size = stream.tell()
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([total], pa.int64()), pa.array([size], pa.int64())],
                                         names=["archive", "records", "bytes"])

    with_revisits(pages).mapInArrow(write, "archive string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


@dataclass(frozen=True)
class Member:
    """A stored file inside a ZIP archive: its name, and where its local header and its bytes are."""

    name: str
    header: int
    size: int


def central_directory(file: pa.NativeFile) -> list[Member]:
    """The uncompressed members of a ZIP archive, read from its end; ZIP64 sizes and offsets included."""
    length = file.size()
    tail = file.read_at(min(length, 65_557), max(0, length - 65_557))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP archive")
    size, offset = struct.unpack_from("<II", tail, at + 12)
    if tail[at - 20 : at - 16] == b"PK\x06\x07":
        wide = struct.unpack_from("<Q", tail, at - 12)[0]
        size, offset = struct.unpack_from("<QQ", file.read_at(56, wide), 40)
    directory = file.read_at(size, offset)
    members, at = [], 0
    while directory[at : at + 4] == b"PK\x01\x02":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # 64-bit values stand here for those fields that are full, in this order.
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            members.append(Member(name, header, packed))
        at += 46 + n_name + n_extra + n_comment
    return members


def data_start(file: pa.NativeFile, member: Member) -> int:
    n_name, n_extra = struct.unpack_from("<HH", file.read_at(30, member.header), 26)
    return member.header + 30 + n_name + n_extra


def record_ranges(file: pa.NativeFile, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of the archive that hold whole records, of about ``range_bytes`` each."""
    members = {m.name: m for m in central_directory(file)}
    for name, member in members.items():
        if not name.endswith(".warc.gz"):
            continue
        index = members[name.removesuffix(".warc.gz") + ".index"]
        bounds = json.loads(file.read_at(index.size, data_start(file, index)))
        base, start = data_start(file, member), bounds[0]
        for end in bounds[1:]:
            if end - start >= range_bytes or end == bounds[-1]:
                yield base + start, base + end
                start = end


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of each gzipped record."""
    while data:
        unpack = zlib.decompressobj(31)
        record = unpack.decompress(data)
        data = unpack.unused_data
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
        yield fields, rest[: int(fields["content-length"])]


def _page(urn: str | None) -> int | None:
    digits = urn[len(_URN) + 1 : -1] if urn else ""
    return int(digits) if digits else None


def read_warcs(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)`` for every record in ``folder``.

    Length and digest are those of the full payload: worked out from the payload of a response, taken from
    the header of a revisit, whose own payload is NULL.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_file(f"{root}/{name}") as file:
                    rows = [(name, a, b) for a, b in record_ranges(file)]
                names, starts, ends = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                                 names=["archive", "start", "end"])

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(f"{root}/{name}") as file:
                    data = file.read_at(end - start, start)
                rows = []
                for fields, block in parse_records(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    kind = fields["warc-type"]
                    if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
                        raise ValueError(f"damaged record {fields['warc-record-id']} in {name}")
                    rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"], size, digest, kind,
                                 _page(fields.get("warc-refers-to")), payload if kind == "response" else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    listed = spark.read.parquet(f"{folder}/manifest").where("records > 0")
    # The rows that name the ranges are tiny, so their number of tasks is set by the bytes behind them.
    tasks = max((listed.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES, spark.sparkContext.defaultParallelism)
    found = listed.select("archive").mapInArrow(ranges, "archive string, start long, end long").repartition(tasks, "archive", "start")
    return found.mapInArrow(records, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
