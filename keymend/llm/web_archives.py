"""Web archives: WARC files with one gzip member per record.

Spark's writers and readers move the files, so archives can be in any store that Spark reaches.
A file is written as one value of a text table and ends with a zero byte, which gzip readers skip.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import read, stored
from keymend.sources.workspace import new_work_dir

ARCHIVE_BYTES = 16 << 20
READ_BYTES = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, digest_ok boolean, payload binary"
)


def digest(payload: bytes) -> str:
    """The bare SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and "".join(c if c > " " else f"%{ord(c):02X}" for c in uri),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


class Members:
    """Reads the gzip members of a file one after another, inflating no more than is asked for."""

    def __init__(self, file: BinaryIO):
        self.file, self.packed, self.inflate, self.plain = file, b"", None, bytearray()

    def open_next(self) -> bool:
        """Go to the next member; False at the end of the file.  Zero bytes between members are skipped."""
        while not self.packed.lstrip(b"\0"):
            self.packed = self.file.read(READ_BYTES)
            if not self.packed:
                return False
        self.packed = self.packed.lstrip(b"\0")
        self.inflate, self.plain = zlib.decompressobj(wbits=31), bytearray()
        return True

    def more(self) -> bool:
        """Inflate another piece of the current member; False at its end."""
        if self.inflate.eof:
            return False
        self.packed = self.packed or self.file.read(READ_BYTES)
        if not self.packed:
            raise ValueError("the archive ends within a record")
        self.plain += self.inflate.decompress(self.packed, READ_BYTES)
        self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        """The bytes before ``mark``, which is skipped."""
        seen = 0
        while (at := self.plain.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.plain)
            if not self.more():
                raise ValueError("a record's head has no end")
        found = bytes(self.plain[:at])
        del self.plain[: at + len(mark)]
        return found

    def exactly(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        while len(self.plain) < size:
            if not self.more():
                raise ValueError("a record is shorter than its Content-Length")
        found = bytes(self.plain[:size])
        del self.plain[:size]
        return found


def fields_of(head: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """The records of one archive in order, as rows of ``FIELDS``.  A damaged file raises an error;
    a payload that doesn't match its digest is returned with ``digest_ok`` false.
    """
    members = Members(file)
    while members.open_next():
        warc = fields_of(members.until(b"\r\n\r\n"))
        block = members.exactly(int(warc["content-length"]))
        if members.exactly(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        while members.more():
            pass
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = warc["warc-type"] == "revisit"
        claimed = warc.get("warc-payload-digest", "").removeprefix("sha1:")
        size = int(fields_of(head).get("content-length", len(payload))) if revisit else len(payload)
        ref = warc.get("warc-refers-to")
        yield (
            warc["warc-record-id"].strip("<>"), warc["warc-type"], warc.get("warc-target-uri"), ref and ref.strip("<>"),
            size, claimed, None if revisit else digest(payload) == claimed, None if revisit else payload,
        )


def write_archives(records: DataFrame, path: str, date: str | None = None) -> None:
    """Write rows (record_id, uri, payload, refers_to) as archives of about ``ARCHIVE_BYTES``.

    A null payload is empty.  Rows with ``refers_to`` become revisits.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        one = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["value"])
        for batch in batches:
            for row in zip(*(batch[c] for c in ("record_id", "uri", "payload", "refers_to"))):
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                members.append(build_record(record_id, uri, payload or b"", refers_to, date))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield one()
                    members, size = [], 0
        if members:
            yield one()

    packed = records.select("record_id", "uri", "payload", "refers_to").mapInArrow(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, as rows of ``FIELDS``.

    Each file is read by one task, from its beginning to its end.
    """
    names = [f.split(" ")[0] for f in FIELDS.split(", ")]
    kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(n, kinds[f.split(" ")[1]]) for n, f in zip(names, FIELDS.split(", "))])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in read_records(io.BytesIO(memoryview(content.as_buffer()))):
                    rows.append(dict(zip(names, row)))
                    size += len(row[-1] or b"")
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, FIELDS)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Archive (page_id, url, html).  Of pages with the same html, the one with the largest id is
    kept whole and the others refer to it.  Rows that repeat the largest id are all kept whole.
    """
    page = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("sha", F.unhex(F.sha1("payload")))
    shared = page.groupBy("sha").agg(F.max("page_id").alias("whole"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    write_archives(
        page.join(stored(shared, "shared-pages"), "sha", "left").select(
            name("page_id").alias("record_id"),
            F.col("url").alias("uri"),
            "payload",
            F.when(~F.col("page_id").eqNullSafe(F.col("whole")) & F.col("whole").isNotNull(), name("whole")).alias("refers_to"),
        ),
        path,
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    path = new_work_dir(spark, "archives")
    archive_pages(read(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("bigint")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "digest_ok",
    )
