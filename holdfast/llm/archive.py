"""A content-addressed web archive that deduplicates payloads by SHA-256 digest.

An archive is a directory with two Parquet tables. ``payloads`` stores the payload bytes keyed by
digest. ``heads`` stores each record's raw header (all bytes before the payload) and payload digest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    first,
    lit,
    octet_length,
    raise_error,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from holdfast.llm.warc import base32_sha1, get_header_field, header_length, sha256
from holdfast.operators.joins import join_lookup, salted_join
from holdfast.sources.folders import escape_glob
from holdfast.sources.scratch import materialize


@dataclass(frozen=True)
class ContentArchive:
    """The header and payload tables of an archive."""

    heads: DataFrame
    payloads: DataFrame

    @classmethod
    def write(cls, records: DataFrame, path: str) -> "ContentArchive":
        """Write the ``record`` column to a new directory, dropping nulls and keeping duplicates.

        Payloads are deduplicated map-side before the shuffle. The write fails on a hash collision,
        which is detected with a second, independent checksum.
        """
        record = col("record")
        with_offset = records.select(record, header_length(record).alias("cut")).dropna(
            subset="record"
        )
        parts = with_offset.select(
            substring(record, 1, col("cut")).alias("head"),
            substr(record, col("cut") + 1).alias("payload"),
            xxhash64(record).alias("checksum"),
        ).withColumn("digest", sha256(col("payload")))
        checksums_match = F.min(xxhash64("payload")) == F.max(xxhash64("payload"))
        payload = _assert_or_raise(
            first("payload"), checksums_match, "Different payloads share the digest "
        )
        tables = {
            "payloads": parts.groupBy("digest").agg(payload.alias("payload")),
            "heads": parts.select("head", "digest", "checksum"),
        }
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}", compression="zstd")
        return cls.read(records.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ContentArchive":
        """Read the archive at ``path``."""
        folder = escape_glob(path)
        return cls(
            spark.read.parquet(f"{folder}/heads"),
            spark.read.parquet(f"{folder}/payloads"),
        )

    def records(self) -> DataFrame:
        """Reconstruct every ``record`` byte for byte, along with its ``head`` and ``payload``.

        The job fails if a payload is missing or does not match its digest, or if a record does not
        match its checksum. The join is salted to avoid skew when many records share a payload.
        """
        joined = salted_join(self.heads, self.payloads, ["digest"])
        record = concat("head", "payload")
        is_valid = (sha256(col("payload")) == col("digest")) & (
            xxhash64(record) == col("checksum")
        )
        payload = _assert_or_raise(
            col("payload"), is_valid, "The archive is damaged at the digest "
        )
        return joined.select("head", payload.alias("payload")).withColumn(
            "record", record
        )

    def index(self) -> DataFrame:
        """Build an index with one row per record, computing payload metadata from the stored bytes.

        The columns are ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes``
        and ``payload_digest`` (base-32 SHA-1). A revisit record gets the payload size and digest
        of the response it refers to, or nulls if that response is not in the archive.
        """
        head, payload = col("head"), col("payload")
        payload_metadata = struct(
            octet_length(payload).cast("long").alias("payload_bytes"),
            base32_sha1(payload).alias("payload_digest"),
        )
        entries = materialize(
            self.records().select(
                get_header_field(head, "WARC-Record-ID").alias("record_id"),
                get_header_field(head, "WARC-Type").alias("record_type"),
                get_header_field(head, "WARC-Target-URI").alias("url"),
                get_header_field(head, "WARC-Refers-To").alias("refers_to"),
                payload_metadata.alias("figures"),
            )
        )
        is_revisit = col("record_type").eqNullSafe("revisit")
        originals = entries.filter(~is_revisit)
        revisits = entries.filter(is_revisit).drop("figures")
        responses = originals.select(
            col("record_id").alias("refers_to"), "figures"
        ).dropna()
        resolved = join_lookup(
            revisits, responses.dropDuplicates(["refers_to"]), ["refers_to"]
        )
        return originals.unionByName(resolved).select(*revisits.columns, "figures.*")


def _assert_or_raise(value: Column, condition: Column, message: str) -> Column:
    error = raise_error(concat(lit(message), F.hex("digest")))
    return when(condition, value).otherwise(error)
