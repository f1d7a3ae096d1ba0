"""WARC archives: revisits against a plain count, odd payloads, read back whole."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from aerolake.llm.warc import check_payloads, read_archive, records_in, run_warc_revisits, write_archive

# Made-up pages: equal payloads, empty and null ones, and payloads that look like WARC themselves.
PAGES = [(1, "http://a/1", "same"), (2, "http://a/2\r\nX: y", "same"), (9, None, "same"), (3, "u", None), (4, "u", ""),
         (5, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "é\r\n\r\n"), (7, "u", "x" * 300_000),
         (8, "u", "twice"), (8, "u", "twice"), (None, "u", "same")]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    frame = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string")
    frame.repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder


def test_report_read_back_from_the_archive(spark, archive):
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in run_warc_revisits(spark, archive).collect())
    keeper = {}
    for n, _, html in PAGES:
        keeper[digest(html)] = max(keeper.get(digest(html), 0), n or 0)
    seen, expected = set(), []
    for n, _, html in PAGES:
        d = digest(html)
        response = keeper[d] == (n or 0) and d not in seen
        seen |= {d} if response else set()
        expected.append((n or 0, len((html or "").encode()), d, "response" if response else "revisit", None if response else keeper[d]))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_short_payloads_are_not_shared(spark, archive, tmp_path):
    write_archive(spark.read.parquet(f"{archive}/pages.parquet"), f"{tmp_path}/w", least_bytes=5)
    records = read_archive(spark, f"{tmp_path}/w")
    assert records.where("record_type = 'revisit'").count() == 1
    texts = {bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
    assert texts == {html or "" for _, _, html in PAGES}


def test_a_wrong_payload_or_a_cut_record_fails(spark, archive, tmp_path):
    write_archive(spark.read.parquet(f"{archive}/pages.parquet"), f"{tmp_path}/w")
    wrong = read_archive(spark, f"{tmp_path}/w").withColumn("payload", F.lit("no").cast("binary"))
    with pytest.raises(Exception, match="does not match its digest"):
        check_payloads(wrong).collect()
    file = next(p for p in (tmp_path / "w").glob("*.gz"))
    with pytest.raises(ValueError):
        list(records_in(gzip.decompress(file.read_bytes())[:-6]))


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/w")
    assert read_archive(spark, f"{tmp_path}/w").count() == 0
