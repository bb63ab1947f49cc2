"""A hash-bucketed Parquet table with one row per key, updated by upserting loads."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from holdfast.operators.skew import reduce_crowded
from holdfast.sources import folders
from holdfast.sources.scratch import create_scratch_folder, scratch_scope
from holdfast.sources.tables import write_table

# Sorting rows takes many times their Parquet size, so each bucket is split across several tasks.
SLICES_PER_BUCKET = 8


class _Manifest(NamedTuple):
    """Metadata for one table version: its load ID and each bucket's path and size."""

    version: int
    load: str
    paths: list[str | None]
    sizes: list[int]


@dataclass(frozen=True)
class MergedTable:
    """A persisted table that uses ``resolve`` to deduplicate rows with the same ``keys``.

    ``resolve`` must be associative, commutative and idempotent, as "latest version" and "lowest id"
    are. This makes late-arriving rows and replays safe.

    Rows are bucketed by key hash. A merge rewrites only the buckets affected by its load and
    commits by adding a manifest of the live files, so a read is a plain scan. The bucket count
    doubles whenever the average size exceeds ``bucket_bytes``. Only one writer may merge at a time.

    A merge shuffles once to deduplicate and again to repartition by bucket. ``single_shuffle``
    combines the two, but requires ``resolve`` to treat any extra column as part of the key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    bucket_bytes: int = 64 * 2**20
    single_shuffle: bool = False

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of this call."""
        return self._scan(self._latest().paths)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Return the current snapshot, pruned to buckets that could contain the keys in ``df``."""
        paths = self._latest().paths
        return self._scan(paths[bucket] for bucket in self._touched(df, len(paths)))

    @scratch_scope()
    def merge(self, updates_df: DataFrame, load_id: str) -> bool:
        """Atomically upsert a load. Skip it and return False if ``load_id`` was already merged."""
        if not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(
                f"A load is named with letters, digits, '_', '.' and '-': {load_id!r}"
            )
        spark, current = self.spark, self._latest()
        if load_id == current.load or folders.exists(
            spark, f"{self.path}/loads/{load_id}"
        ):
            return False

        staging_path = f"{create_scratch_folder(spark)}/load"
        updates_df = write_table(updates_df.to(self.schema.toNullable()), staging_path)
        num_buckets = len(current.paths)
        total_bytes = sum(current.sizes) + folders.size_in_bytes(spark, staging_path)
        while total_bytes > num_buckets * self.bucket_bytes:
            num_buckets *= 2
        if num_buckets == len(current.paths):
            paths, sizes, affected_buckets = (
                list(current.paths),
                list(current.sizes),
                self._touched(updates_df, num_buckets),
            )
            replaced_paths = [paths[bucket] for bucket in affected_buckets]
        else:
            paths, sizes, affected_buckets, replaced_paths = (
                [None] * num_buckets,
                [0] * num_buckets,
                range(num_buckets),
                current.paths,
            )

        folder = f"data/{current.version + 1:08}-{uuid.uuid4().hex}"
        if self.single_shuffle:
            merged_df = self._resolve_in_slices(
                self._scan(replaced_paths),
                updates_df,
                num_buckets,
                len(affected_buckets),
            )
        else:
            merged_df = self.resolve(self._scan(replaced_paths).unionByName(updates_df))
            merged_df = merged_df.withColumn(
                "_bucket", self._bucket(num_buckets)
            ).repartition("_bucket")
        merged_df.write.parquet(f"{self.path}/{folder}", partitionBy="_bucket")
        for bucket in affected_buckets:
            if folders.exists(spark, f"{self.path}/{folder}/_bucket={bucket}"):
                paths[bucket] = f"{folder}/_bucket={bucket}"
                sizes[bucket] = folders.size_in_bytes(
                    spark, f"{self.path}/{paths[bucket]}"
                )
        self._commit(current, _Manifest(current.version + 1, load_id, paths, sizes))
        return True

    def superseded_folders(self) -> list[str]:
        """List bucket folders that are not live. They remain for active readers until deleted."""
        live_paths = set(self._latest().paths)
        all_paths = folders.glob_paths(
            self.spark, f"{folders.escape_glob(self.path)}/data/*/*=*"
        )
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-3:]) not in live_paths
        ]

    def _resolve_in_slices(
        self,
        existing_df: DataFrame,
        updates_df: DataFrame,
        num_buckets: int,
        num_affected: int,
    ) -> DataFrame:
        """Deduplicate one bucket slice per task and add the ``_bucket`` partition column."""
        sub_bucket = self._bucket(num_buckets * SLICES_PER_BUCKET)
        # Consecutive IDs put a bucket's slices in separate partitions, even if few buckets change.
        slice_id = (
            sub_bucket % num_buckets * SLICES_PER_BUCKET
            + floor(sub_bucket / num_buckets)
        ).cast("int")
        sliced_df = (
            existing_df.unionByName(
                reduce_crowded(updates_df, sub_bucket, self.keys, self.resolve)
            )
            .withColumn("_slice", slice_id)
            .repartitionById(max(num_affected, 1) * SLICES_PER_BUCKET, "_slice")
        )
        bucket = floor(col("_slice") / SLICES_PER_BUCKET)
        return self.resolve(sliced_df).withColumn("_bucket", bucket).drop("_slice")

    def _bucket(self, num_buckets: int) -> Column:
        key_cols = (col(name).cast(self.schema[name].dataType) for name in self.keys)
        return pmod(xxhash64(*key_cols), lit(num_buckets))

    def _touched(self, df: DataFrame, num_buckets: int) -> list[int]:
        if num_buckets == 1:
            return [0]
        return [
            row[0] for row in df.select(self._bucket(num_buckets)).distinct().collect()
        ]

    def _scan(self, paths: Iterable[str | None]) -> DataFrame:
        patterns = (
            folders.escape_glob(f"{self.path}/{path}") for path in paths if path
        )
        return self.spark.read.schema(self.schema).parquet(*patterns)

    def _commit(self, previous: _Manifest, manifest: _Manifest) -> None:
        """Write a marker for the previous load, then the manifest, which names only its own."""
        marker_path = f"{self.path}/loads/{previous.load}"
        if previous.version and not folders.exists(self.spark, marker_path):
            folders.write_text(self.spark, marker_path, "")
        folders.write_text(
            self.spark, self._manifest(manifest.version), json.dumps(manifest._asdict())
        )

    def _latest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        if not version:
            return _Manifest(0, "", [None], [0])
        return _Manifest(
            **json.loads(folders.read_text(self.spark, self._manifest(version)))
        )

    def _manifest(self, version: int) -> str:
        return f"{self.path}/versions/{version:08}.json"
