"""Test streaming counts of missing and unseen values. All requests are synthetic."""

import re
from datetime import date

import pytest

from holdfast.operators.categories import CategoryCodes
from holdfast.sources.tables import create_small_table, stream_table
from holdfast.streaming.requests import track_request_quality
from tests.support import rows

REQUEST_DATE = date(2026, 1, 2)
SCHEMA = "request_id bigint, requested_at date, city string, contract string"
REQUESTS = [
    (1, REQUEST_DATE, "Ash", "Yearly"),
    (2, REQUEST_DATE, " ", ""),
    (3, REQUEST_DATE, "Oak", None),
    (4, None, None, "yearly"),
    (None, REQUEST_DATE, "Elm", " "),
]


@pytest.fixture
def watch(spark, tmp_path, monkeypatch):
    """Return a job factory. Columns with more than ``inline_limit`` categories use a lookup join."""

    def create_job(requests, inline_limit):
        monkeypatch.setattr(
            "holdfast.operators.categories.INLINE_CATEGORIES", inline_limit
        )
        train_df = create_small_table(
            spark, [REQUESTS[0], (0, REQUEST_DATE, "Elm", "Yearly")], SCHEMA
        )
        codes = CategoryCodes.fit(train_df, ["city", "contract"])
        create_small_table(spark, requests, SCHEMA).write.parquet(
            f"{tmp_path}/requests.parquet"
        )
        stream_df = stream_table(spark, str(tmp_path), "requests")
        return track_request_quality(stream_df, codes, f"{tmp_path}/job")

    return create_job


@pytest.mark.parametrize("inline", [0, 1, 2])
def test_deduplicates_requests_and_counts_nulls_and_blanks_as_missing(watch, inline):
    assert rows(watch(REQUESTS * 2, inline).drain()) == [
        (None, "city", 1, 1, 0),
        (None, "contract", 1, 0, 1),
        (REQUEST_DATE, "city", 4, 1, 1),
        (REQUEST_DATE, "contract", 4, 2, 1),
    ]


def test_empty_stream_produces_no_rows(watch):
    assert rows(watch([], 1).drain()) == []


def test_low_cardinality_columns_are_validated_before_shuffle(watch, capsys):
    query = watch(REQUESTS, 1).start()
    query.awaitTermination()
    query.explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split(
        "Exchange hashpartitioning(request_id"
    )
    assert re.findall(r"unseen END AS (\w+)", before_shuffle) == ["contract"]
    assert re.findall(r"unseen END AS (\w+)", after_shuffle) == ["city"]
