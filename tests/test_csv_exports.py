"""Tests for loading CSV files from disk. All data, including malformed lines, is synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from holdfast.operators.profiling import schema_profile
from holdfast.sources.csv_exports import (
    CsvLayout,
    csv_scan,
    infer_schema,
    load_files,
    read_lines,
    restore_files,
    unexpected_headers,
)
from holdfast.sources.csv_headers import load_by_header, with_inferred_types
from holdfast.sources.tables import read_table
from tests.support import assert_same_table, get_physical_plan, get_physical_plan, rows

HEADER = ["Name", "Months", "Charge"]
LAYOUT = CsvLayout({"name": "string", "months": "int", "charge": "double"}, HEADER)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    header = ",".join(HEADER)
    windows_lines = [
        "\ufeff" + header,
        '"Ames, A",1,2.5',
        "",
        "Bo,12 mo,1",
        " ,,",
        "Cy,1,2,3",
    ]
    (export_dir / "north east+1.csv").write_bytes("\r\n".join(windows_lines).encode())
    unix_lines = [header, '"Di,1', "Év,3,4", "Év,3,4"]
    (export_dir / "south.csv.gz").write_bytes(
        gzip.compress("\n".join(unix_lines).encode())
    )
    return str(export_dir)


def test_load_parses_valid_lines_and_quarantines_malformed_lines(
    spark, exports, tmp_path
):
    load_result = load_files(spark, exports, str(tmp_path / "load"), LAYOUT)
    assert rows(load_result.accepted) == [
        ("north east+1.csv", " ", None, None),
        ("north east+1.csv", "Ames, A", 1, 2.5),
        ("south.csv.gz", "Év", 3, 4.0),
        ("south.csv.gz", "Év", 3, 4.0),
    ]
    assert rows(load_result.quarantine) == [
        ("north east+1.csv", "Bo,12 mo,1", "bad_number"),
        ("north east+1.csv", "Cy,1,2,3", "wrong_field_count"),
        ("south.csv.gz", '"Di,1', "wrong_field_count"),
    ]
    assert "PartitionFilters: [isnotnull(verdict" in get_physical_plan(
        load_result.accepted
    )


def test_load_fails_if_output_table_exists(spark, exports, tmp_path):
    load_files(spark, exports, str(tmp_path / "load"), LAYOUT)
    with pytest.raises(AnalysisException, match="already exists"):
        load_files(spark, exports, str(tmp_path / "load"), LAYOUT)


def test_column_with_one_non_numeric_value_is_inferred_as_string(spark, exports):
    assert rows(infer_schema(read_lines(spark, exports), LAYOUT)) == [
        (1, "Name", "string", True),
        (2, "Months", "string", True),
        (3, "Charge", "double", False),
    ]


def test_archived_lines_round_trip_through_restored_files(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, "churn_csv_lines")
    restore_files(archive_df, str(tmp_path / "files"))
    assert_same_table(
        read_lines(spark, str(tmp_path / "files")), archive_df.drop("line_no")
    )


def test_restore_preserves_file_names_and_line_order(spark, tmp_path, as_if_huge):
    archive_df = (
        spark.range(400)
        .repartition(5)
        .selectExpr(
            "if(id % 2 = 0, '007', '010') AS file_name",
            "id AS line_no",
            "string(id) AS line_text",
        )
    )
    restore_files(archive_df, str(tmp_path / "files"))
    parts = sorted((tmp_path / "files" / "file_name=007").glob("part-*"))
    assert len(parts) > 1
    assert [int(line) for part in parts for line in part.read_text().split()] == [
        *range(0, 400, 2)
    ]
    load_result = load_files(
        spark, str(tmp_path / "files"), str(tmp_path / "load"), LAYOUT
    )
    assert rows(load_result.quarantine.select("file_name").distinct()) == [
        ("007",),
        ("010",),
    ]
    mismatches_df = unexpected_headers(spark, str(tmp_path / "files"), LAYOUT)
    assert rows(mismatches_df) == [("007", "0"), ("010", "1")]


def test_swapped_headers_are_reported(spark, exports, tmp_path):
    (tmp_path / "exports" / "swapped.csv").write_text("Name,Charge,Months\nAl,1,2")
    (row,) = unexpected_headers(spark, exports, LAYOUT).collect()
    assert (
        row.file_name.endswith("/swapped.csv") and row.line_text == "Name,Charge,Months"
    )


def test_load_by_header_resolves_columns_per_file(spark, tmp_path):
    files = {
        "a": "Id,Size,Note\n1,10,x\nId,Size,Note\n\n2,20\n3,,007",
        "b": "Id,Size,Note\n4,40,y",
        "c": 'Note,Extra,"Size",Id\nz,!,3000000000,5',
        "d": "Size,Note\n60,w",
        "e": "Id,Size,Size\n7,70,70",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    load_result = load_by_header(
        spark, f"{tmp_path}/*.csv", str(tmp_path / "load"), required=["Id"]
    )
    assert load_result.names == ["Id", "Note", "Size"]
    assert [row[2:] for row in rows(load_result.files)] == [
        ("accepted", [], False),
        ("accepted", [], False),
        ("accepted", ["Extra"], True),
        ("missing_column", [], True),
        ("repeated_name", [], True),
    ]
    df = load_result.table({"Id": "id", "Size": "size", "Note": "note"})
    assert rows(with_inferred_types(df, ["size", "note"])) == [
        ("1", 10, "x"),
        ("3", None, "007"),
        ("4", 40, "y"),
        ("5", 3_000_000_000, "z"),
    ]
    rejected_df = load_result.lines.filter("verdict = 'wrong_field_count'")
    assert rows(rejected_df.select("line_text")) == [("2,20",)]


def test_csv_scan_infers_schema_of_well_formed_file(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text('Zip Code,Total Charges,Reason\n1, ,"a ""b"", c"\n2,3.5,\n')
    df = csv_scan(spark, str(path))
    assert rows(df) == [(1, " ", 'a "b", c'), (2, "3.5", None)]
    assert rows(schema_profile(df)) == [
        (1, "Zip Code", "int", False),
        (2, "Total Charges", "string", True),
        (3, "Reason", "string", True),
    ]


def test_selecting_one_column_prunes_other_nested_fields(spark, tmp_path):
    (tmp_path / "one.csv").write_text("Id,Plan,Bill\n1,a,5\nId,b,\nId,Plan,Bill\n")
    load_result = load_by_header(
        spark, f"{tmp_path}/*.csv", str(tmp_path / "load"), required=["Id"]
    )
    plans_df = load_result.table({"Plan": "plan"})
    assert rows(plans_df) == [("a",), ("b",)]
    assert "ReadSchema: struct<fields:struct<_2:string>>" in get_physical_plan(plans_df)
