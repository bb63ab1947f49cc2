"""Tests that streams match batch results regardless of row order, batching and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.models.scorer import ChurnScorer
from holdfast.plans import (
    ingest_sql,
    inputs,
    quality_sql,
    streams,
    streams_sql,
    subscribers_sql,
)
from holdfast.sources.csv_exports import CsvLayout, CsvLoad, stream_lines
from holdfast.sources.folders import committed_folders
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.tables import stream_table
from holdfast.streaming import customers
from holdfast.streaming.job import published_table
from tests.odd_tables import customer
from tests.support import assert_same_table, query_duckdb, rows

MERGING_STREAMS = {
    streams.stream_clean_customers: (inputs.EXTRACT, quality_sql.CLEAN_CUSTOMERS),
    streams.stream_churn_rate_by_city: (inputs.EXTRACT, streams_sql.CHURN_RATE_BY_CITY),
    streams.stream_quarterly_movement: (
        inputs.STATUS,
        subscribers_sql.QUARTERLY_MOVEMENT,
    ),
    streams.stream_daily_request_quality: (
        inputs.REQUESTS,
        streams_sql.DAILY_REQUEST_QUALITY,
    ),
}


class LandingZone:
    """A data folder in which one table arrives in three files, its rows in random order."""

    def __init__(self, source_dir, table, base_dir):
        self.data_dir = str(base_dir / "data")
        self.output = str(base_dir / "output")
        shutil.copytree(
            source_dir, self.data_dir, ignore=shutil.ignore_patterns(f"{table}.*")
        )
        self.folder = Path(self.data_dir, f"{table}.parquet")
        self.folder.mkdir()
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(source_table)), len(source_table)
        )
        self.pending = [
            source_table.take(shuffled_indices[part::3]) for part in range(3)
        ]

    def deliver(self):
        pq.write_table(self.pending.pop(), self.folder / f"{len(self.pending)}.parquet")

    def forget_commit(self, batch_id):
        """Delete a batch's commit log entry to simulate a crash between write and commit."""
        for commit_file in Path(self.output, "checkpoint", "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()


@pytest.mark.parametrize("job", MERGING_STREAMS)
def test_merging_stream_recovers_from_crashes_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    table_name, sql = MERGING_STREAMS[job]
    landing_zone = LandingZone(odd_dir, table_name, tmp_path)
    original_merge = MergedTable.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise OSError("power cut")

    landing_zone.deliver()
    initial_df = job(spark, landing_zone.data_dir, landing_zone.output)
    assert_same_table(initial_df, query_duckdb(sql, landing_zone.data_dir))

    landing_zone.forget_commit(0)
    job(spark, landing_zone.data_dir, landing_zone.output)

    landing_zone.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(MergedTable, "merge", merge_then_crash)
        job(spark, landing_zone.data_dir, landing_zone.output)

    landing_zone.deliver()
    assert_same_table(
        job(spark, landing_zone.data_dir, landing_zone.output),
        query_duckdb(sql, odd_dir),
    )


def run_with_a_replayed_batch(spark, job, landing_zone):
    landing_zone.deliver()
    job(spark, landing_zone.data_dir, landing_zone.output)
    landing_zone.forget_commit(0)
    landing_zone.deliver()
    landing_zone.deliver()
    return job(spark, landing_zone.data_dir, landing_zone.output)


def test_csv_lines_are_ingested_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    landing_zone = LandingZone(odd_dir, inputs.CSV_LINES, tmp_path)
    accepted_df = run_with_a_replayed_batch(
        spark, streams.stream_csv_ingest, landing_zone
    )
    assert_same_table(accepted_df, query_duckdb(ingest_sql.ACCEPTED_LINES, odd_dir))
    quarantine_df = CsvLoad(
        spark.read.parquet(f"{landing_zone.output}/table")
    ).quarantine
    assert_same_table(quarantine_df, query_duckdb(ingest_sql.REJECTED_LINES, odd_dir))


def test_requests_are_scored_exactly_once_by_single_saved_model(
    spark, odd_dir, tmp_path
):
    landing_zone = LandingZone(odd_dir, inputs.REQUESTS, tmp_path)
    scored_df = run_with_a_replayed_batch(
        spark, streams.stream_score_requests, landing_zone
    )
    assert len(list(Path(landing_zone.output).glob("scorer.*"))) == 1
    scorer = ChurnScorer.load(
        spark, committed_folders(spark, landing_zone.output)["scorer"]
    )
    assert_same_table(
        scored_df, scorer.score(inputs.deduplicated_requests(spark, odd_dir))
    )


def test_running_stream_publishes_only_changed_cities(spark, tmp_path):
    input_dir = tmp_path / "extract.parquet"
    input_dir.mkdir()

    def write_input_file(file_name, *records):
        table = pa.Table.from_pylist(
            [customer(n, city=city, churn_value=churn) for n, city, churn in records]
        )
        pq.write_table(
            table.select(["customer_id", "city", "churn_value"]), tmp_path / file_name
        )
        (tmp_path / file_name).rename(input_dir / file_name)

    write_input_file("first", (1, "Ash", 1), (2, "Elm", 0))
    extract_df = stream_table(spark, str(tmp_path), "extract")
    job = customers.track_churn_rate(extract_df, f"{tmp_path}/job")
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        write_input_file("second", (1, "Ash", 1), (3, "Elm", 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result()) == [("Ash", 1, 1, 1.0), ("Elm", 2, 1, 0.5)]
    published_df = published_table(
        spark, job.folder, job.result().schema, ["city"]
    ).read()
    assert rows(published_df.select("city", "batch_id")) == [("Ash", 0), ("Elm", 1)]
    assert any(
        "rocksdb" in key for key in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_csv_files_can_be_streamed_directly(spark, tmp_path):
    (tmp_path / "in").mkdir()
    layout = CsvLayout({"name": "string", "months": "int"}, ["Name", "Months"])
    job = customers.ingest_lines(
        stream_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/job", layout
    )
    assert rows(job.drain()) == []
    (tmp_path / "in" / "a.csv").write_text("Name,Months\nAl,3\nBo,three\n")
    load = CsvLoad(job.drain())
    assert rows(load.accepted) == [("a.csv", "Al", 3)]
    assert rows(load.quarantine) == [("a.csv", "Bo,three", "bad_number")]
