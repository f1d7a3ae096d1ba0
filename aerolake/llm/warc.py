"""WARC archives whose repeated payloads are stored once.

A crawl fetches many pages whose payload did not change.  The headers of all
records are shuffled by payload digest; of each group of equal payloads one
record stays a response and the others become ``revisit`` records, which hold
no payload but name the response they refer to.  The archive is written anew,
each record under a fresh header.

A record is one string ending in the two line breaks that WARC puts after
each record, so Spark's text writer lays records into files, compressed,
committed by Spark and without any file handling here.  Reading goes by
Content-Length and so takes payloads that contain line breaks or WARC
headers themselves.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerolake.session import new_work_dir
from aerolake.sources.tables import read_table

END = "\r\n\r\n"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
           "refers_to string, payload_bytes long, payload binary")
#: Records a file holds at most, so that each file is read by one task with little memory.
RECORDS_PER_FILE = 5_000


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _one_line(value: Column) -> Column:
    """A header value: line breaks would end the field, so they become spaces."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"[\r\n]+", " ")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0, salts: int = 16) -> DataFrame:
    """The headers (record long, page_id long, payload_digest, payload_bytes)
    that repeat a payload, with ``refers_to``: page_id and record that keep it.

    The largest page_id of a digest keeps the payload, of equal ones the
    largest record; a null page_id ranks lowest.  Payloads under
    ``least_bytes`` are never shared.  Only headers are shuffled.  The keeper
    of a digest is found by an aggregate that each task begins on its own
    rows, and is joined back with the digest split over ``salts``, so a
    payload that a third of all records share does not meet in one task.
    """
    shared = headers.where(F.col("payload_bytes") >= least_bytes)
    keepers = (shared.groupBy("payload_digest").agg(F.max(F.struct("page_id", "record")).alias("refers_to"), F.count("*").alias("n"))
               .where("n > 1").select("payload_digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    salted = shared.withColumn("salt", F.pmod(F.xxhash64("record"), F.lit(salts)).cast("int"))
    found = salted.join(keepers, ["payload_digest", "salt"]).where("refers_to.record <> record")
    return found.select(*headers.columns, "refers_to")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id long, url, html) as WARC files below ``path``.

    Each row gives one record, repeated rows too.  A null html is an empty
    payload, a null url an empty target, a null page_id an empty number in
    the record's URN.  Other columns are ignored.
    """
    with steady_splits(pages.sparkSession):
        _write_records(pages, path, least_bytes, date)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Rows are numbered by their place in a scan.  Several scans agree on it
    only if files are split alike, also on a cluster that grows in between."""
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, before or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _write_records(pages: DataFrame, path: str, least_bytes: int, date: str) -> None:
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("record"), "page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("payload_digest", base32_sha1(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload"))
    headers = rows.select("record", "page_id", "payload_digest", "payload_bytes")
    known = rows.join(resolve_revisits(headers, least_bytes).select("record", "refers_to"), "record", "left")

    def urn(page_id: str, record: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col(record).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    fields = [
        F.lit(VERSION),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id", "record")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("refers_to.page_id", "refers_to.record"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *fields), F.lit(END), F.when(revisit, "").otherwise(F.col("payload")))
    (known.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def records_in(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and payload of each record of a file."""
    at = 0
    while at < len(data):
        until = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:until].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = until + 4, int(fields["content-length"])
        if data[start + size:start + size + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} is cut short")
        yield fields, data[start:start + size]
        at = start + size + 4


def _unzipped(data: bytes) -> bytes:
    """A file's bytes, whether plain, gzipped whole or record by record."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below ``path`` (columns ``RECORDS``)."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    field_of = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
                "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                size = 0
                for fields, payload in records_in(_unzipped(content.as_py())):
                    rows.append((*(fields.get(f) for f in field_of.values()), int(fields.get("x-payload-length", len(payload))), payload))
                    size += len(payload)
                    if size > 4 << 20:
                        yield _records(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _records(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, RECORDS)


def _records(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def check_payloads(records: DataFrame) -> DataFrame:
    """``records`` without payload; fails if a response's payload does not have the digest that its header states."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, digest, payload in zip(*(batch.column(c).to_pylist() for c in ("record_type", "payload_digest", "payload"))):
                if kind == "response" and digest != "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"a payload does not match its digest {digest}")
            yield batch.drop_columns(["payload"])

    return records.mapInArrow(check, records.drop("payload").schema)


def run_warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and report each record as read back."""
    path = new_work_dir(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)

    def number(urn: str) -> Column:
        return F.regexp_extract(urn, r"^<urn:page:(-?\d*):\d+>$", 1).try_cast("long")

    return check_payloads(read_archive(spark, path)).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
