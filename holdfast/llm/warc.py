"""Build and parse WARC 1.1 records as Spark columns, and read and write WARC files.

A *record* is the header and content block bytes, excluding the two trailing CRLFs in a file.
"""

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    least,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from holdfast.operators.joins import join_lookup
from holdfast.sources.scratch import materialize

_BLANK_LINE = "\r\n\r\n"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Alphabets for translating the base-32 digits from F.conv to RFC 4648 Base32.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 2**23


def build_page_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one WARC ``record`` per page, captured at ``date``, with the UTF-8 HTML as payload.

    Payloads are deduplicated: the page with the largest ``page_id`` gets a response record, and
    its duplicates get revisit records. Null html is treated as empty, a null url becomes
    ``about:blank``, and whitespace in a url is percent-encoded. Null ids sort lowest. Duplicate
    rows produce duplicate records, and other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha256(payload).alias("key")
    )
    agg_exprs = F.max("page_id").alias("response"), count("*").alias("pages")
    duplicates_df = materialize(
        pages.groupBy("key").agg(*agg_exprs).filter("pages > 1")
    )
    pages = join_lookup(pages, duplicates_df, ["key"], frequency="pages")

    is_revisit = col("response").isNotNull() & ~col("response").eqNullSafe(
        col("page_id")
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("payload"))),
        "WARC-Profile": when(is_revisit, _SAME_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("response")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return pages.select(
        concat(_build_header("WARC/1.1", warc_fields), http_header, body).alias(
            "record"
        )
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a :func:`build_page_records` record id; null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def get_header_field(record: Column, name: str) -> Column:
    """Look up a WARC header field by case-insensitive name; null if it is missing or empty."""
    header = substring_index(record.cast("string"), _BLANK_LINE, 1)
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def header_length(record: Column) -> Column:
    """Return the byte length of the WARC header plus the HTTP header, if present."""

    def get_end_offset(num_headers: int) -> Column:
        prefix = substring_index(record.cast("string"), _BLANK_LINE, num_headers)
        return octet_length(prefix) + len(_BLANK_LINE)

    is_http = lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    return least(
        when(is_http, get_end_offset(2)).otherwise(get_end_offset(1)),
        octet_length(record),
    )


def sha256(data: Column) -> Column:
    """Return the 32-byte SHA-256 digest used as a content key."""
    return unhex(sha2(data, 256))


def base32_sha1(data: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 40, 10)
        )
        digits = concat(*(lpad(group, 8, "0") for group in groups))
        return translate(digits, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)

    # Bind the digest to a lambda variable so it is evaluated once instead of per digit group.
    return transform(array(sha1(data)), hex_to_base32)[0]


def write_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory of uncompressed WARC files, one per task."""
    records.select(col("record").cast("string")).write.text(path, lineSep=_BLANK_LINE)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files (under 2 GB each) into ``file``, ``position`` and ``record``.

    A truncated or non-WARC file fails the job with an error that names the file.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, position long, record binary")


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit(first_line), *lines)
    return concat(header, lit(_BLANK_LINE)).cast("binary")


def _record_id(page_id_col: str) -> Column:
    return concat_ws("", lit("<urn:page:"), col(page_id_col).cast("string"), lit(">"))


def _target_uri(url_col: str) -> Column:
    uri = coalesce(url_col, lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            rows, buffered_bytes = [], 0
            for position, record in enumerate(_iter_records(stream, path)):
                rows.append({"file": path, "position": position, "record": record})
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        lines, content_length = [version_line], None
        while version_line.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
            key, _, value = lines[-1].partition(b":")
            if key.lower() == b"content-length" and value.strip().isdigit():
                content_length = int(value)
        block = stream.read(content_length or 0)
        if len(block) != content_length:
            raise ValueError(f"{path} is cut short or is not a WARC file")
        yield b"".join(lines) + block
