"""Tests for merged tables, committed folders and scratch storage."""

import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from holdfast.operators.ranking import latest_per_key
from holdfast.operators.sections import split_into_loads
from holdfast.plans.subscribers import upsert_status
from holdfast.plans.subscribers_sql import CURRENT_STATUS
from holdfast.session import run_concurrently
from holdfast.sources.folders import commit_once
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.scratch import (
    create_application_folder,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from holdfast.sources.tables import read_table, create_small_table
from tests.support import assert_same_table, get_physical_plan, query_duckdb, rows

SCHEMA = "key int, version int, value string"


@pytest.fixture
def table(spark, tmp_path):
    schema = create_small_table(spark, [], SCHEMA).schema
    path = str(tmp_path / "a [table], {odd}")
    keep_latest = partial(latest_per_key, keys=["key"], version=["version"])
    return MergedTable(spark, path, schema, ["key"], keep_latest, bucket_bytes=4000)


def list_paths_recursively(folder):
    return sorted(Path(folder).rglob("*"))


def test_new_table_is_empty(table):
    assert table.read().columns == ["key", "version", "value"]
    assert rows(table.read()) == []


def test_merge_replaces_entire_row_only_for_newer_version(spark, table):
    table.merge(
        create_small_table(spark, [(1, 5, "first"), (2, 5, "kept")], SCHEMA), "a"
    )
    table.merge(
        create_small_table(
            spark, [(1, 6, None), (2, 4, "late"), (3, 1, "new")], SCHEMA
        ),
        "b",
    )
    assert rows(table.read()) == [(1, 6, None), (2, 5, "kept"), (3, 1, "new")]


def test_merge_is_idempotent_regardless_of_load_name(spark, table):
    load_df = create_small_table(spark, [(1, 1, "x"), (1, 1, "x")], SCHEMA)
    assert table.merge(load_df, "a")
    paths_before = list_paths_recursively(table.path)
    assert not table.merge(load_df, "a")
    assert list_paths_recursively(table.path) == paths_before
    table.merge(load_df, "again")
    assert rows(table.read()) == [(1, 1, "x")]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.merge(create_small_table(spark, [(1, 1, "old")], SCHEMA), "a")
    load_df = create_small_table(spark, [(1, 2, "new")], SCHEMA)
    with pytest.raises(Exception, match="power cut"):
        table.merge(
            load_df.repartition(2).withColumn("value", raise_error("power cut")), "b"
        )
    assert rows(table.read()) == [(1, 1, "old")]
    table.merge(load_df, "b")
    assert rows(table.read()) == [(1, 2, "new")]


def test_active_files_hold_one_row_per_key_as_table_grows(spark, table):
    records = [
        (key, version, f"{key}.{version}") for key in range(600) for version in range(4)
    ]
    random.Random(0).shuffle(records)
    for load_index in range(6):
        table.merge(
            create_small_table(spark, records[load_index::6], SCHEMA),
            f"load-{load_index}",
        )
        assert table.read().groupBy("key").count().filter("count > 1").isEmpty()
    assert rows(table.read()) == [(key, 3, f"{key}.3") for key in range(600)]
    assert (
        "Exchange" not in get_physical_plan(table.read())
        and len(table.read().inputFiles()) >= 4
    )
    assert not table.merge(
        create_small_table(spark, [(0, 9, "replayed")], SCHEMA), "load-1"
    )


def test_small_load_reads_and_rewrites_only_affected_bucket(spark, table):
    table.merge(
        create_small_table(spark, [(key, 1, "old") for key in range(3000)], SCHEMA),
        "large",
    )
    files_before = set(table.read().inputFiles())
    load_df = create_small_table(spark, [(7, 2, "new")], SCHEMA)
    assert len(files_before) >= 4 and len(table.read_around(load_df).inputFiles()) == 1
    table.merge(load_df, "small")
    assert (
        len(files_before - set(table.read().inputFiles()))
        == len(table.superseded_folders())
        == 1
    )
    assert rows(table.read().filter("version = 2 OR key = 7")) == [(7, 2, "new")]


def test_merge_rejects_path_traversal_in_load_name(spark, table):
    with pytest.raises(ValueError):
        table.merge(create_small_table(spark, [], SCHEMA), "../elsewhere")


def test_split_into_loads_preserves_row_count(spark, small_dir):
    history_df = read_table(spark, small_dir, "subscriber_status")
    row_counts = [
        load_df.count() for load_df in split_into_loads(history_df, 3).values()
    ]
    assert (
        len(row_counts) == 3
        and min(row_counts) > 0
        and sum(row_counts) == history_df.count()
    )


def test_status_upsert_resumes_and_merges_late_arriving_rows(spark, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "subscriber_status")
    history_df.filter("cltv > 2500").write.parquet(
        str(tmp_path / "subscriber_status.parquet")
    )
    output_dir = str(tmp_path / "output")
    upsert_status(spark, str(tmp_path), output_dir)
    upsert_status(spark, odd_dir, output_dir)
    paths_before = list_paths_recursively(output_dir)
    assert_same_table(
        upsert_status(spark, odd_dir, output_dir), query_duckdb(CURRENT_STATUS, odd_dir)
    )
    assert list_paths_recursively(output_dir) == paths_before


def test_commit_once_retries_failed_write_and_reuses_committed_folder(spark, tmp_path):
    def write_and_fail(folder):
        Path(folder).mkdir()
        raise OSError("power cut")

    with pytest.raises(OSError):
        commit_once(spark, str(tmp_path), "model", write_and_fail)
    committed_dir = commit_once(spark, str(tmp_path), "model", lambda folder: None)
    assert (
        Path(commit_once(spark, str(tmp_path), "model", write_and_fail)).name
        == Path(committed_dir).name
    )


def test_scratch_tables_are_written_to_checkpoint_folder(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file_path


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    paths_before = set(checkpoint_dir.glob("holdfast-*"))
    with scratch_scope():
        materialize(unscoped_df)
        run_concurrently(spark, lambda: materialize(unscoped_df))
        app_dir = create_application_folder(spark)
        assert len(set(checkpoint_dir.glob("holdfast-*")) - paths_before) == 3
    assert (
        set(checkpoint_dir.glob("holdfast-*")) == paths_before | {Path(app_dir)}
        and unscoped_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
