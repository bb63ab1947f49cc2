"""Test train/test splits, cross-validation folds, undersampling, oversampling and SMOTE."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from holdfast.operators import sampling
from holdfast.operators.ranking import sample_one_per_group
from holdfast.operators.rebalancing import resample
from holdfast.operators.smote import Smote
from holdfast.plans import features, quality, resampling
from holdfast.schema import CATEGORICAL_FEATURES
from holdfast.sources.tables import create_small_table
from tests.support import distance_matrix, rows


def assert_binomial_proportion(outcomes, probability):
    """Assert that the success count is within five standard deviations of its expected value."""
    n = len(outcomes)
    assert n and abs(sum(outcomes) - n * probability) <= 5 * math.sqrt(
        n * probability * (1 - probability)
    )


def split_in_half(pdf):
    sorted_pdf = pdf.sort_values("customer_id")
    return sorted_pdf[: len(pdf) // 2], sorted_pdf[len(pdf) // 2 :]


def get_distinct_anchors(pdf, id_col):
    """Return the distinct feature vectors, each indexed by its lowest ID."""
    return pdf.set_index(id_col).features.map(tuple).sort_index().drop_duplicates()


def assert_smote_rows(synthetic, anchors, id_col, sign):
    """Assert that each anchor yields two rows, offset by ``sign * gap`` toward a near neighbor."""
    assert sorted(zip(synthetic[id_col], synthetic.batch)) == [
        (anchor_id, batch) for anchor_id in anchors.index for batch in (1, 2)
    ]
    a = np.stack(anchors[synthetic[id_col]])
    b = np.stack(anchors[synthetic.neighbor_id])
    gap = synthetic.gap.to_numpy()
    assert np.allclose(np.stack(synthetic.features), a + sign * gap[:, None] * (b - a))
    assert 0 <= gap.min() and gap.max() < 1 and len(set(gap)) == len(gap)
    assert abs(gap.mean() - 0.5) <= 5 / math.sqrt(12 * len(gap))
    kth_distances = np.sort(distance_matrix(a, np.stack(anchors)), axis=1)[:, 4]
    neighbor_distances = np.linalg.norm(a - b, axis=1)
    assert (
        neighbor_distances.min() > 0
        and (neighbor_distances <= kth_distances + 1e-9).mean() >= 0.8
    )


def test_split_and_folds_have_expected_proportions(result, medium_dir):
    split = result(resampling.train_test_split, medium_dir)
    folds = result(resampling.cross_validation_folds, medium_dir)
    assert (
        len(folds.merge(split))
        == len(split)
        == len(result(quality.clean_customers, medium_dir))
    )
    for subset in (
        split,
        *split_in_half(split),
        *(group for _, group in split.groupby("churn_value")),
    ):
        assert_binomial_proportion(subset.split == "train", 0.7)
    assert (folds.fold.isna() == (folds.split == "test")).all()
    for fold in (1, 2, 3):
        assert_binomial_proportion(folds.fold.dropna() == fold, 1 / 3)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.train_test_split(df).test,
        lambda df: df.withColumn("fold", sampling.assign_fold()),
        sampling.undersample,
        lambda df: sample_one_per_group(df, ["churn_value"], "customer_id"),
        Smote().enlarge,
    ],
    ids=["split", "folds", "undersample", "pick", "smote"],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, draw):
    df = spark.range(400).selectExpr(
        "string(id) AS customer_id",
        "array(id % 7D, id % 11D) AS features",
        "int(id % 4 = 0) AS churn_value",
    )
    assert rows(draw(df)) == rows(draw(df.orderBy(desc("customer_id")).repartition(5)))


@pytest.mark.parametrize(
    "stayers, churners, ratio",
    [(5, 2, 2), (7, 2, 4), (6, 2, 3), (1, 9, 1), (3, 0, 1), (0, 0, 1)],
)
def test_imbalance_ratio_rounds_half_to_even(stayers, churners, ratio):
    assert sampling.ClassSizes(stayers, churners).imbalance_ratio == ratio


def test_undersampling_keeps_all_churners_and_samples_stayers(result, medium_dir):
    prepared = result(features.prepare_features, medium_dir)
    sample = result(resampling.undersample_stayers, medium_dir)
    prepared = prepared.assign(kept=prepared.customer_id.isin(sample.customer_id))
    stayers, churners = (prepared[prepared.churn_value == label] for label in (0, 1))
    assert set(sample.ratio) == {round(len(stayers) / len(churners))}
    assert churners.kept.all() and prepared.kept.sum() == len(sample)
    for subset in (stayers, *split_in_half(stayers)):
        assert_binomial_proportion(subset.kept, 1 / sample.ratio[0])


def test_sample_one_per_group_is_uniform_with_duplicate_ids(spark):
    df = spark.range(20_000).selectExpr(
        "id div 10 AS city", "least(id % 10, 3) AS customer"
    )
    sample = sample_one_per_group(df, ["city"], "customer").toPandas()
    assert len(sample) == 2000 and set(sample.choices) == {4}
    for customer in range(4):
        assert_binomial_proportion(sample.customer == customer, 1 / 4)


def test_samples_one_churner_from_each_city(result, odd_dir):
    extract = pd.read_parquet(f"{odd_dir}/churn_extract.parquet")
    churners = extract[extract.churn_value == 1][
        ["city", "customer_id"]
    ].drop_duplicates()
    sample = result(resampling.random_churner_per_city, odd_dir)
    assert (
        len(sample.merge(churners))
        == len(sample)
        == churners.city.nunique(dropna=False)
    )
    assert sample.churners.sum() == len(churners)


def test_smote_on_customers_extrapolates_away_from_neighbor(result, small_dir):
    prepared = result(features.prepare_features, small_dir)
    oversampled = result(resampling.smote_extrapolate, small_dir)
    originals = oversampled[oversampled.batch == 0]
    synthetic = oversampled[oversampled.batch > 0]
    assert sorted(originals.customer_id) == sorted(prepared.customer_id)
    assert originals[["neighbor_id", "gap"]].isna().all(axis=None)
    assert set(synthetic.churn_value) == {1}
    anchors = get_distinct_anchors(prepared[prepared.churn_value == 1], "customer_id")
    assert_smote_rows(synthetic, anchors, "customer_id", sign=-1)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_smote_on_embeddings_interpolates_toward_neighbor(result, request, tables):
    oversampled = result(resampling.smote_interpolate, request.getfixturevalue(tables))
    originals = oversampled[oversampled.batch == 0]
    synthetic = oversampled[oversampled.batch > 0]
    minority_label = originals.label.value_counts().sort_index().idxmin()
    assert set(synthetic.label) == {minority_label}
    anchors = get_distinct_anchors(
        originals[originals.label == minority_label], "vec_id"
    )
    assert_smote_rows(synthetic, anchors, "vec_id", sign=1)


@pytest.mark.parametrize("method, width", [("cells", 4), ("pivots", 64)])
def test_smote_invariants_hold_across_multiple_tiles(spark, monkeypatch, method, width):
    monkeypatch.setattr("holdfast.operators.neighbors.cells.LARGEST_CELL", 150)
    monkeypatch.setattr("holdfast.operators.joins.BROADCAST_ROWS", -1)
    vectors = np.random.default_rng(0).normal(size=(600, width)).tolist()
    df = create_small_table(
        spark, enumerate(vectors), "id long, features array<double>"
    )
    synthetic = Smote("id", method=method).synthesize(df).toPandas()
    assert_smote_rows(
        synthetic, get_distinct_anchors(df.toPandas(), "id"), "id", sign=1
    )


def test_smote_copies_each_category_from_anchor_or_neighbor_uniformly(
    result, small_dir
):
    def add_feature_vectors(pdf):
        return pdf.assign(
            features=list(pdf[list(resampling.AMOUNT_COLUMNS)].to_numpy(float))
        )

    cleaned = add_feature_vectors(result(quality.clean_customers, small_dir))
    synthetic = add_feature_vectors(result(resampling.smote_mixed_columns, small_dir))
    anchors = get_distinct_anchors(cleaned[cleaned.churn_value == 1], "customer_id")
    assert_smote_rows(synthetic, anchors, "anchor_id", sign=1)

    categories = cleaned.set_index("customer_id")[list(CATEGORICAL_FEATURES)]
    anchor_values, neighbor_values = (
        categories.loc[synthetic[id_col]].to_numpy()
        for id_col in ("anchor_id", "neighbor_id")
    )
    actual = synthetic[list(CATEGORICAL_FEATURES)].to_numpy()
    assert ((actual == anchor_values) | (actual == neighbor_values)).all()
    assert_binomial_proportion(
        (actual == anchor_values)[anchor_values != neighbor_values], 0.5
    )
    assert (
        (actual != anchor_values).any(axis=1) & (actual != neighbor_values).any(axis=1)
    ).any()


@pytest.mark.parametrize(
    "vectors, made",
    [
        ([[0, 0], [0, 0], [1, 0], [0, 2]], 6),
        ([[0, 0], [1, 1]], 4),
        ([[0, 0]] * 3, 0),
        ([], 0),
    ],
)
def test_smote_generates_two_rows_per_distinct_vector_with_duplicate_ids(
    spark, vectors, made
):
    customers = [("same", vector, 1) for vector in vectors] + [("stayer", [5, 5], 0)]
    schema = "customer_id string, features array<double>, churn_value int"
    df = create_small_table(spark, customers, schema)
    assert resample(df, "smote", ratio=1).count() == len(customers) + made


def test_smote_samples_four_nearest_neighbors_uniformly(spark):
    collinear_df = spark.range(1000).selectExpr("id", "array(double(id)) AS features")
    synthetic = Smote("id").synthesize(collinear_df).toPandas()
    offsets = (synthetic.neighbor_id - synthetic.id)[synthetic.id.between(2, 997)]
    assert set(offsets) == {-2, -1, 1, 2}
    for offset in set(offsets):
        assert_binomial_proportion(offsets == offset, 1 / 4)


def test_smote_rejects_invalid_direction():
    with pytest.raises(ValueError, match="direction"):
        Smote(direction="sideways")


def test_training_sets_have_expected_class_counts_and_no_test_leakage(
    spark, small_dir, tmp_path
):
    report = resampling.rebalance_training_sets(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    datasets = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    test = datasets.pop("test")
    train = datasets["none"]
    for name, training_set in datasets.items():
        assert not training_set.customer_id.isin(test.customer_id).any(), name

    class_counts = report.set_index(["resampler", "churn_value"]).n_rows.to_dict()
    stayers = (train.churn_value == 0).sum()
    churners = (train.churn_value == 1).sum()
    (ratio,) = set(report.ratio)
    assert ratio == round(stayers / churners)
    assert rows(resampling.imbalance_ratio(spark, small_dir)) == [
        (stayers, churners, ratio)
    ]
    assert_binomial_proportion(
        np.arange(stayers) < class_counts.pop(("undersample", 0)), 1 / ratio
    )
    assert class_counts == {
        ("none", 0): stayers,
        ("none", 1): churners,
        ("oversample", 0): stayers,
        ("oversample", 1): ratio * churners,
        ("undersample", 1): churners,
        ("smote", 0): stayers,
        ("smote", 1): churners
        + 2 * len(get_distinct_anchors(train[train.churn_value == 1], "customer_id")),
    }
