"""Web archives: writes pages as WARC records and reads archives back record by record."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Equal payloads of at least this size are stored once.
MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 20_000
_CHUNK = 1 << 16
_BATCH_BYTES = 1 << 22
_CAPTURED = "1970-01-01T00:00:00Z"

_RECORD_SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, payload_bytes long, "
                  "payload_digest string, digest_valid boolean, payload binary")


def write_archives(pages: DataFrame, out_dir: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   captured_at: str = _CAPTURED) -> None:
    """Write one gzip member per row of ``pages`` (page_id, url, html) into ``*.warc.gz`` files.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads
    of at least ``min_revisit_bytes``, the one with the smallest id is stored as a
    response (each of its rows, if repeated) and the others as revisits that refer
    to it. A null id gives a record without a page number. ``out_dir`` must not
    exist yet.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    records = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))
    members = records.mapInArrow(lambda batches: _members(batches, captured_at), "member binary")
    # Spark's text writer puts a separator after each value. A gzip member ends in the
    # high byte of its length, zero below 16 MiB: that byte is left to the writer. After
    # a longer member the zero is padding between members, which gzip readers skip.
    (members.select(F.col("member").cast("string")).write.option("lineSep", "\0")
     .option("compression", "none").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(out_dir))
    _name_archives(spark, out_dir)


def _name_archives(spark: SparkSession, folder: str) -> None:
    """Give the files that the text writer just made the extension of web archives."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(path, name[:-4] + ".warc.gz"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ``*.warc.gz`` files of a folder, one row each.

    Each archive is read by one task from front to back, a chunk at a time. Besides
    the record's headers a row has its payload (null for revisits), the size and
    digest of the full payload, and ``digest_valid``: whether the payload read has
    that digest (null for revisits).
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
            .select("content").mapInArrow(_read_batches, _RECORD_SCHEMA))


def page_number(record_id: str) -> Column:
    """The page id inside a record id column."""
    return F.nullif(F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("long")


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _members(batches: Iterator[pa.RecordBatch], captured_at: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = []
        for page_id, url, payload, digest, refers_to in zip(*(c for c in batch.columns)):
            member = warc_member(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(),
                                 refers_to.as_py(), captured_at)
            members.append(member[:-1] if member.endswith(b"\0") else member)
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def warc_member(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                captured_at: str = _CAPTURED) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP headers only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode("ascii")
    block = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else _record_name(page_id)[1:-1]
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_name(page_id)}", f"WARC-Date: {captured_at}", f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {_record_name(refers_to)}"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = "\r\n".join(headers).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"
    return squeeze.compress(record) + squeeze.flush()


def warc_records(archive: memoryview) -> Iterator[dict]:
    """The records of one archive, in order; damaged framing raises ValueError."""
    at = 0
    while at < len(archive):
        if archive[at] == 0:  # padding between members
            at += 1
            continue
        inflate, record = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            chunk = archive[at: at + _CHUNK]
            if not chunk:
                raise ValueError("archive ends inside a record")
            record += inflate.decompress(chunk)
            at += len(chunk) - len(inflate.unused_data)
        yield _parsed(bytes(record))


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(record: bytes) -> dict:
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or not gap:
        raise ValueError("a member does not hold a WARC record")
    headers = _headers(head)
    length = int(headers["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')} does not end where its length says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    return {
        "record_type": headers["warc-type"], "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
        "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest,
        "digest_valid": None if revisit else hashlib.sha256(payload).hexdigest() == digest,
        "payload": None if revisit else payload,
    }


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                      ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("digest_valid", pa.bool_()), ("payload", pa.binary())])
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for record in warc_records(memoryview(archive.as_buffer())):
                rows.append(record)
                size += len(record["payload"] or b"") + 500
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kind)
