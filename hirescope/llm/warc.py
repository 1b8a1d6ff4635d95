"""Web archives (WARC 1.1) with a record index.

Pages are written as gzip-compressed WARC records, one compressed member each.
The index, a Parquet table beside the archives, is written first and holds
every record's file, offset, length, URL and payload digest. Records are read
by selecting index rows: they are sorted by place, and neighbouring ones are
fetched in one read. A page whose payload equals another's becomes a revisit
record, which names that page instead of repeating the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 << 20
# Records at most this far apart are fetched together, up to READ_BYTES at a time.
GAP_BYTES = 64 << 10
READ_BYTES = 4 << 20
# Archive bytes that one reading task takes, once every task of a shuffle has some.
TASK_BYTES = 256 << 20

INDEX_DDL = (
    "page_id long, url string, payload_digest string, record_type string, refers_to long, "
    "file string, offset long, length long"
)
RECORD_DDL = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary"
)


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (file, hdfs, s3, gs) or an absolute local path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload's digest; with `refers_to`, a revisit without payload.

    A revisit keeps the HTTP header, whose Content-Length tells the payload's size.
    """
    digest = payload_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += payload
    else:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """Fields of one uncompressed record. Raises ValueError if a payload doesn't match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2])
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": None if response else number("WARC-Refers-To"),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, captured_at: dt.datetime | None = None) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives below `folder`; return their index.

    Among pages with equal payloads of at least `min_revisit_bytes`, the one
    with the largest page_id is kept as a response and the others refer to it.
    A null html is an empty payload, a null url is left out of the record, and
    rows without a page_id are not archived. Repeated rows give repeated
    records. A task that is run again writes new files; the index names only
    those of finished tasks.
    """
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    narrow = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    kept = narrow.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"))
    marked = narrow.join(kept, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record, digest = format_record(**row, date=date)
                member = gzip.compress(record, 6, mtime=0)
                out.write(member)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((row["page_id"], row["url"], digest, kind, row["refers_to"], name, offset, len(member)))
                offset += len(member)
            columns = list(zip(*index)) or [()] * 8
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = [part.split()[0] for part in INDEX_DDL.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if out is not None:
            out.close()

    marked.mapInArrow(write, INDEX_DDL).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_DDL).parquet(f"{folder}/index")


def coalesce(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (file, offset, length) places to reads: file, start, end and the places inside."""
    held: list[tuple[int, int]] = []
    file, start, end = "", 0, 0
    for name, offset, length in places:
        if held and (name != file or offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield file, start, end, held
            held = []
        if not held:
            file, start = name, offset
        end = offset + length
        held.append((offset, length))
    if held:
        yield file, start, end, held


def read_records(selected: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the selected index rows, read from the archives below `folder`.

    Every response's payload is checked against its digest. Revisits have no
    payload of their own; `refers_to` names the page that has it.
    `with_payload=False` leaves the payload column null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [part.split()[0] for part in RECORD_DDL.split(", ")]
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for file, start, end, held in coalesce(places):
                with store.open_input_file(f"{root}/{file}") as source:
                    data = source.read_at(end - start, start)
                records = [parse_record(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in held]
                if not with_payload:
                    for r in records:
                        r["payload"] = None
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], k) for n, k in zip(names, kinds)], names)

    # The index is tiny next to the archives, so its own size says nothing about the work.
    places, spark = selected.select("file", "offset", "length"), selected.sparkSession
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_BYTES)
    places = places.repartitionByRange(tasks, "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_DDL)
