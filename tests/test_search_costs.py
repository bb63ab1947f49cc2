"""Test the cost of per-row and per-block operations in hyperparameter search."""

from unittest.mock import Mock

from holdfast.models import forests
from holdfast.models.examples import Examples
from holdfast.operators.cleaning import CleaningRules, clean_table
from tests.support import get_physical_plan, rows
from tests.test_packed_trees import make_noisy_training_data


def test_blocks_are_coalesced_without_changing_fitted_tree(spark, monkeypatch):
    monkeypatch.setattr("holdfast.models.examples.MERGED_PARTITION", 500)
    monkeypatch.setattr(forests, "_split_level", Mock(wraps=forests._split_level))
    examples = Examples.compact(
        make_noisy_training_data(spark, 3000), nominal=True, merge_above=0
    )
    tree = forests.fit_tree(examples, 3, 20, seed=42)
    assert examples.blocks.rdd.getNumPartitions() == 6
    assert forests._split_level.call_args.args[0].getNumPartitions() == 2

    monkeypatch.setattr(forests, "MOST_BLOCKS", 1)
    assert forests.fit_tree(examples, 3, 20, seed=42) == tree


def test_cleaning_parses_amount_column_once(spark):
    df = spark.range(4).selectExpr(
        "id", "1 AS left", "if(id < 3, string(id % 2), ' ') AS bill"
    )
    cleaned_df = clean_table(df, CleaningRules("id", "left", (), ("bill",)))
    assert get_physical_plan(cleaned_df).count("RLIKE") == 1
    assert rows(cleaned_df) == [(0, 1, 0.0), (1, 1, 1.0)]
