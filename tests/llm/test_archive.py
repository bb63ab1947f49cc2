"""Test that WARC records round-trip exactly through files and the content-addressed archive."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from holdfast.llm import jobs, warc
from holdfast.llm.archive import ContentArchive
from holdfast.sources.tables import create_small_table
from tests.support import rows

# The pages and third-party crawler records are synthetic test data.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
PAGES = [
    (1, "http://a.example/", "same"),
    (7, "http://b.example/ x\r\n\r\nWARC-Type: revisit", "same"),
    (-3, None, "same"),
    (4, "http://é.example/", None),
    (5, "", ""),
    (6, "http://c.example/", WARC_LIKE_PAYLOAD),
    (6, "http://c.example/", WARC_LIKE_PAYLOAD),
    (None, "http://d.example/", WARC_LIKE_PAYLOAD),
    (8, "http://e.example/", "long " * 300_000),
]
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length: 4\r\n\r\nsame",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 7\r\n\r\n\xff\xfe\r\n\r\n\x80",
    b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 5\r\n\r\nGET /",
]


@pytest.fixture(scope="module")
def pages(spark):
    pages_df = create_small_table(spark, PAGES, "page_id long, url string, html string")
    return pages_df.selectExpr("*", "1 AS payload", "2 AS key", "3 AS record")


@pytest.fixture(scope="module")
def records(spark, pages):
    return warc.build_page_records(pages).union(
        create_small_table(spark, zip(THIRD_PARTY_RECORDS), "record binary")
    )


@pytest.fixture(scope="module")
def archive(records, tmp_path_factory):
    return ContentArchive.write(records, str(tmp_path_factory.mktemp("archive")))


def test_records_are_rebuilt_exactly_from_deduplicated_payloads(records, archive):
    assert rows(archive.records().select("record")) == rows(records)
    payloads = {
        bytes(row.digest): bytes(row.payload) for row in archive.payloads.collect()
    }
    assert archive.payloads.count() == len(payloads) == 5
    assert all(
        hashlib.sha256(payload).digest() == digest
        for digest, payload in payloads.items()
    )


def test_detects_corrupt_archive(archive):
    headers_df = archive.heads
    payloads_df = archive.payloads
    for corrupt_archive in (
        ContentArchive(headers_df, payloads_df.withColumn("payload", lit(b"other"))),
        ContentArchive(headers_df, payloads_df.filter("octet_length(payload) != 4")),
        ContentArchive(headers_df.withColumn("head", lit(b"other")), payloads_df),
    ):
        with pytest.raises(PySparkException, match="damaged"):
            corrupt_archive.records().select("record").collect()


def test_files_round_trip_plain_and_gzipped(spark, records, tmp_path):
    warc.write_files(records, str(tmp_path / "files"))
    gzip_members = b"".join(
        gzip.compress(record + b"\r\n\r\n") for record in THIRD_PARTY_RECORDS
    )
    (tmp_path / "files" / "other.warc.gz").write_bytes(gzip_members)
    actual_df = warc.read_files(spark, str(tmp_path / "files"))
    assert rows(actual_df.select("record")) == sorted(
        [*rows(records), *zip(THIRD_PARTY_RECORDS)]
    )


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(THIRD_PARTY_RECORDS[0][:-1])
    with pytest.raises(PySparkException, match="short.warc is cut short"):
        warc.read_files(spark, str(tmp_path)).collect()


def test_revisit_records_report_original_response_payload(
    spark, pages, tmp_path, as_if_huge
):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    refers_to = {1: 7, -3: 7, 4: 5, None: 6}
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_type = "revisit" if page_id in refers_to else "response"
        expected.append(
            (page_id, len(payload), digest, warc_type, refers_to.get(page_id))
        )
    report = jobs.archive_pages(spark, str(tmp_path))
    assert sorted(rows(report), key=repr) == sorted(expected, key=repr)
