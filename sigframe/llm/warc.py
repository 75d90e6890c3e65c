"""Web archives (WARC 1.1): write one per task, read them back record by record.

Every record is a gzip member of its own, so a reader can start at any member
and a damaged one costs only itself.  A page whose payload another page
already carries is stored as a revisit record, which names that page and
leaves the payload out.

Archives go through Spark's text writer, which reaches any store Spark can
write to.  It ends every row with a separator.  A gzip member ends with its
length as four little-endian bytes, of which the last is zero below 16 MiB;
that zero byte is the separator.  After a longer record an empty member
follows, whose last byte is zero again; readers skip it.

The writer begins a new file after a fixed number of rows.  So that this limits
an archive's bytes, a row holds several records up to a fixed size, and a
longer record is followed by as many rows with an empty member as it has
taken room.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import urllib.parse
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.sources.sinks import new_work_dir

PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CHUNK = 1 << 16
ROWS_PER_ARCHIVE = 64
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, intact boolean")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<{PAGE_URN}{'unknown' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number.lstrip("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool,
           date: str) -> bytes:
    """One uncompressed record: an HTTP response, or only its head for a revisit."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _urn(refers_to) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _as_rows(date: str, row_bytes: int):
    """Compress the records into rows of at most ``row_bytes``; empty rows make up for a longer one."""

    def bundled(members: list[bytes]) -> pa.RecordBatch:
        data = b"".join(members)
        rows = [data[:-1]] + [EMPTY_MEMBER[:-1]] * ((len(data) - 1) // row_bytes)
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["members"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    member = gzip.compress(record(row["page_id"], row["url"], row["payload"], row["first_id"],
                                                  row["is_revisit"], date), mtime=0)
                    member += EMPTY_MEMBER if member[-1] else b""
                    if members and size + len(member) > row_bytes:
                        yield bundled(members)
                        members, size = [], 0
                    members.append(member)
                    size += len(member)
        if members:
            yield bundled(members)

    return write


def write_archives(pages: DataFrame, path: str, revisit_from_bytes: int = 0, archive_bytes: int = 128 << 20) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into archives under ``path``.

    The payload is the html in UTF-8, empty for null.  Of the rows with equal
    payloads of at least ``revisit_from_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it; shorter
    payloads are always responses.  Rows that share that smallest page_id are
    all responses.  A null page_id counts as larger than any other.

    An archive is at most ``archive_bytes`` long, or exceeds that by its last record.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")).withColumn("bytes", F.length("payload")))
    keys = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(payload).alias("digest"),
                        F.length(payload).alias("bytes"))
    firsts = (keys.where(F.col("bytes") >= revisit_from_bytes).groupBy("digest", "bytes")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1 AND first_id IS NOT NULL").drop("n"))
    records = rows.join(firsts, ["digest", "bytes"], "left").select(
        "page_id", "url", "payload", "first_id",
        (F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))).alias("is_revisit"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (records.mapInArrow(_as_rows(now, max(1, archive_bytes // ROWS_PER_ARCHIVE)), "members binary")
     .select(F.col("members").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", ROWS_PER_ARCHIVE).text(path))


def members(data: bytes) -> Iterator[bytes]:
    """The content of each gzip member of ``data``, decompressed piece by piece."""
    view, at = memoryview(data), 0
    while at < len(view):
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            piece = view[at:at + CHUNK]
            if not piece:
                raise ValueError("the archive ends inside a record")
            parts.append(unzip.decompress(piece))
            at += len(piece)
        at -= len(unzip.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(content: bytes) -> dict:
    """The fields of a record, its payload framed by the stated lengths, and whether its digests hold."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http_head, _, payload = block.partition(b"\r\n\r\n")
    http = _fields(http_head)
    is_revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    intact = (len(block) == int(fields["content-length"])
              and fields["warc-block-digest"] == f"sha1:{sha1_base32(block)}"
              and (is_revisit or (sha1_base32(payload) == digest and len(payload) == int(http["content-length"]))))
    uri = fields.get("warc-target-uri")
    return {"page_id": _page_id(fields["warc-record-id"]), "url": uri and urllib.parse.unquote(uri),
            "record_type": fields["warc-type"], "refers_to": _page_id(fields.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]), "payload_digest": digest, "intact": intact,
            "payload": None if is_revisit else payload}


def _read_files(with_payload: bool):
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")] + ["payload"] * with_payload
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for content in members(data.as_buffer()):
                    if content:
                        rows.append(read_record(content))
                    if len(rows) == 256:
                        yield as_batch(rows)
                        rows = []
                yield as_batch(rows)

    return read


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """A row per record of the archives under ``path``.

    ``intact`` is false where a digest or a length doesn't hold; revisit
    records have a null payload.  An archive that breaks off inside a record
    fails the job.
    """
    schema = RECORD_SCHEMA + (", payload binary" if with_payload else "")
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read_files(with_payload), schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the session's shared folder and list the records read back."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
