"""Web archives: writing pages as WARC records and assembling captures from them.

A capture leaves a request, a response and a metadata record. Each has an id, and the request
and metadata name the response in ``WARC-Concurrent-To``. Reading joins them through these
identifiers into one nested row per capture. A page whose payload equals that of another page is
written as a revisit that refers to it and holds no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_PAGES = 5000  # pages of an archive file, at most
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Concurrent-To": "concurrent_to",
           "WARC-Target-URI": "url", "WARC-Date": "date", "WARC-Refers-To": "refers_to",
           "WARC-Payload-Digest": "payload_digest"}
_BY_NAME = {k.lower(): v for k, v in _FIELDS.items()}


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of bytes in upper-case base32, as web archives state it."""
    digits = F.sha1(data)
    five = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*five), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """A record up to its block; fields that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: "), record_id, F.lit("\r\n"),
                    F.concat_ws("", *lines), F.lit("Content-Length: "), F.octet_length(block).cast("string"),
                    F.lit("\r\n\r\n"), block)


def _record_id(kind: str, key: Column) -> Column:
    return F.regexp_replace(F.md5(F.concat(F.lit(f"{kind} "), key)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$",
                            "<urn:uuid:$1-$2-$3-$4-$5>")


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes one request, response or revisit, and metadata record per page into gzipped archives.

    Of pages with equal payloads, the one with the largest id is a response and the others are
    revisits. A NULL payload is empty. Pages without an id are responses. Record ids follow from page
    ids, so pages that share one are read back as one capture.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("page_id"), F.col(id_col).alias("_order"),
                        F.regexp_replace(F.col(url_col), r"\s", "%20").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload").cast("binary")))
    small = rows.where("page_id IS NOT NULL").select("_order", "digest")
    newest = small.groupBy("digest").agg(F.max("_order").alias("newest")).where("newest IS NOT NULL")
    # only ids cross the network for this, so a payload that many pages share weighs nothing
    revisits = small.join(newest, "digest").where("_order != newest").select("_order", "newest").distinct()
    rows = rows.join(revisits, "_order", "left")
    key = F.coalesce("page_id", F.concat_ws(" ", F.lit("no id"), "url", "digest"))
    main = _record_id("response", key)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    about = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    digest = about | {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                      "Content-Type": F.lit("application/http; msgtype=response")}
    host = F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1)
    answer = F.when(F.col("newest").isNull(), _record("response", main, digest, F.concat(http, "payload"))).otherwise(
        _record("revisit", main, digest | {
            "WARC-Refers-To": _record_id("response", F.col("newest").cast("string")), "WARC-Profile": F.lit(PROFILE)}, http))
    beside = about | {"WARC-Concurrent-To": main}
    request = _record("request", _record_id("request", key), beside | {
        "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")))
    metadata = _record("metadata", _record_id("metadata", key), beside | {"Content-Type": F.lit("application/warc-fields")},
                       F.concat_ws("", F.concat(F.lit("page-id: "), "page_id", F.lit("\r\n")),
                                   F.concat(F.lit("refers-to-page: "), F.col("newest").cast("string"), F.lit("\r\n"))))
    end = "\r\n\r\n"  # ends every record; the writer puts it after the last one of a page
    (rows.select(F.concat_ws(end, request, answer, metadata).alias("value"))
     .write.option("lineSep", end).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_PAGES).text(folder))


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of an archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:80]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def _parsed(fields: dict[str, str], block: bytes, keep_payload: bool) -> dict:
    row = {column: fields.get(name) for name, column in _BY_NAME.items()}
    head, _, body = block.partition(b"\r\n\r\n")
    row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
    if row["type"] == "metadata":
        row["fields"] = [tuple(x.strip() for x in line.split(":", 1)) for line in block.decode("utf-8", "replace").split("\r\n") if ":" in line]
    elif row["type"] == "response":
        found = base64.b32encode(hashlib.sha1(body).digest()).decode()
        row |= {"payload_bytes": len(body), "intact": row["payload_digest"] in (None, found), "payload_digest": found,
                "payload": body if keep_payload else None}
    elif row["type"] == "revisit":
        stated = [line.split(b":")[1] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        row["payload_bytes"] = int(stated[0]) if stated else None
    return row


_SCHEMA = pa.schema([*[(c, pa.string()) for c in _FIELDS.values()], ("payload_bytes", pa.int64()), ("intact", pa.bool_()),
                     ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])


def _reader(keep_payload: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_buffer()
                archive = pa.BufferReader(data)
                if data.slice(0, 2).to_pybytes() == b"\x1f\x8b":
                    archive = gzip.GzipFile(fileobj=archive)
                rows, held = [], 0
                for fields, block in read_records(io.BufferedReader(archive)):
                    rows.append(_parsed(fields, block, keep_payload))
                    held += len(block) if keep_payload else 0
                    if len(rows) == 5000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
    return run


def read_captures(spark: SparkSession, folder: str, *, keep_payload: bool = True) -> DataFrame:
    """One row per capture of a folder of archives, with ``request``, ``response`` and ``metadata`` structs.

    A record belongs to the capture of the record that it names as concurrent, or else to its
    own. ``response`` is a response or revisit record; parts that an archive lacks are NULL. A
    record that occurs several times counts once. ``intact`` says whether a payload has the digest
    that its record states. Without ``keep_payload``, only sizes and digests are returned.
    """
    columns = ", ".join(f"{c} string" for c in _FIELDS.values())
    records = (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        _reader(keep_payload),
        f"{columns}, payload_bytes long, intact boolean, payload binary, fields map<string, string>"))
    record = F.struct(*[c for c in records.columns])
    part = {name: F.first(F.when(F.col("type").isin(*kinds), record), ignorenulls=True).alias(name)
            for name, kinds in (("request", ["request"]), ("response", ["response", "revisit"]), ("metadata", ["metadata"]))}
    return (records.where("type IN ('request', 'response', 'revisit', 'metadata')")
            .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*part.values()))


def remove_archives(spark: SparkSession, folder: str) -> None:
    """Removes a folder that ``write_archives`` made in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
