"""Tests that type inference on string columns avoids unnecessary scans."""

from pyspark.sql.functions import expr, udf

from holdfast.sources.csv_headers import with_inferred_types


def test_inference_short_circuits_text_columns_and_fully_scans_numeric_columns(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_plan_name(row_id):
        udf_calls.add(1)
        return f"plan {row_id}"

    raw_df = spark.range(20_000, numPartitions=10).select(
        make_plan_name("id").alias("plan"),
        expr("string(id) AS whole"),
        expr("if(id < 19999, string(id), '0.5') AS late_fraction"),
        expr("if(id < 19999, string(id), 'none') AS late_word"),
        expr("if(id < 19999, NULL, '7') AS late_value"),
    )
    typed_df = with_inferred_types(raw_df, raw_df.columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "int",
        "double",
        "string",
        "int",
    ]
    assert udf_calls.value <= 10_000
