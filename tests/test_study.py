"""End-to-end tests for the study pipeline and the CLI."""

import pandas as pd
import pytest

from holdfast import cli
from holdfast.models.scorer import ChurnScorer
from holdfast.plans import exploration_sql, ingest_sql, study
from holdfast.sources.csv_exports import csv_scan
from tests.odd_tables import csv_rows
from tests.support import assert_same_table, query_duckdb


def test_study_runs_end_to_end_from_csv_files(spark, odd_dir, tmp_path):
    (tmp_path / "csv").mkdir()
    for file_name, lines in pd.DataFrame(csv_rows()).groupby("file_name").line_text:
        (tmp_path / "csv" / file_name).write_text("\n".join(lines), encoding="utf-8")
    cli.main(
        ["study", "--csv", str(tmp_path / "csv"), "--output", str(tmp_path / "out")]
    )

    def read_output(name):
        return pd.read_parquet(tmp_path / "out" / name)

    summary = read_output("summary")
    clean_customers = read_output("customers")
    assert (
        len(summary.drop_duplicates(["model", "resampler", "tuned"]))
        == len(summary)
        == 14
    )
    assert set(summary.loaded_rows) == {
        len(query_duckdb(ingest_sql.LOADED_CUSTOMERS, odd_dir))
    }
    assert (
        (summary.tp + summary.fn).nunique() == (summary.fp + summary.tn).nunique() == 1
    )
    (test_row_count,) = set(summary.tp + summary.fp + summary.fn + summary.tn)
    baseline = summary[summary.resampler == "none"]
    assert (
        set(baseline.train_rows + test_row_count)
        == set(summary.clean_rows)
        == {len(clean_customers)}
    )

    counts_by_resampler = (
        read_output("comparison/class_balance").groupby("resampler").n_rows.sum()
    )
    assert (summary.train_rows == summary.resampler.map(counts_by_resampler)).all()
    expected_row_counts = {
        "charts/city_rate": 50,
        "missing_values": 33,
        "correlation": 625,
        "comparison/predictions": 12 * test_row_count,
        "tuning/predictions": 2 * test_row_count,
        "tuning/random_forest/candidates": 9,
        "tuning/winners": 2,
    }
    assert {
        name: len(read_output(name)) for name in expected_row_counts
    } == expected_row_counts


def test_header_study_accepts_any_layout_and_saves_usable_scorer(spark, tmp_path):
    # Synthetic export: customers on plan "b" churn, and Annual is perfectly correlated with Bill.
    customers = pd.DataFrame({"Key": range(600), "plan.`x`": list("abc") * 200})
    customers = customers.assign(
        Left=(customers["plan.`x`"] == "b").astype(int),
        Bill=(customers.Key * 37 % 101).astype(str).mask(customers.Key == 5, "n/a"),
        Annual=customers.Key * 37 % 101 * 12,
        features=[f"shop {key % 71}" for key in customers.Key],
        Reason="none",
    )
    customers[:250].to_csv(tmp_path / "one.csv", index=False)
    customers[250:].assign(More=1).iloc[:, ::-1].to_csv(
        tmp_path / "two.csv", index=False
    )
    column_args = (
        "--id Key --label Left --drop Reason --numeric Bill --prefer Bill".split()
    )
    path_args = ["--csv", f"{tmp_path}/*.csv", "--output", f"{tmp_path}/out"]
    cli.main(["study-by-header", *path_args, *column_args])

    summary = pd.read_parquet(tmp_path / "out" / "summary")
    first_row = summary.iloc[0]
    assert (len(summary), first_row.loaded_rows, first_row.clean_rows) == (14, 600, 599)
    assert list(first_row.feature_names) == ["Bill", "features", "plan.`x`"]
    assert list(first_row.categorical_names) == ["features", "plan.`x`"]
    assert summary[summary.tuned].f1.min() == 1
    scorer = ChurnScorer.load(spark, f"{tmp_path}/out/tuning/decision_tree/scorer")
    scored = scorer.score(csv_scan(spark, f"{tmp_path}/one.csv")).toPandas()
    assert (
        (scored.prediction == scored.Left).sum()
        == (scored.outcome == "ok").sum()
        == 249
    )


def test_header_study_returns_null_scores_for_empty_input(result, empty_dir):
    summary = result(study.study_by_header, empty_dir)
    assert not summary.loaded_rows.any() and summary.f1.isna().all()


def test_cli_runs_job_and_saves_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        ["run", "top_cities", "--data", small_dir, "--result", str(tmp_path / "rows")]
    )
    assert "city_rank" in capsys.readouterr().out
    saved_df = spark.read.parquet(str(tmp_path / "rows"))
    assert_same_table(saved_df, query_duckdb(exploration_sql.TOP_CITIES, small_dir))


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["no_such_job"], "no job is called"),
        (["top_cities", "--output", "x"], "use --result"),
    ],
)
def test_cli_reports_error_for_invalid_arguments(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "anywhere"])
    assert message in capsys.readouterr().err
