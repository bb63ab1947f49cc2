"""Jobs that find customers with similar profiles.

A churner profile is a distinct vector of the 16 encoded features among churners, identified by the
lowest ``customer_id`` with that vector.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from holdfast.operators.encoding import assemble_features
from holdfast.operators.joins import join_lookup
from holdfast.operators.neighbors import search
from holdfast.operators.neighbors.projections import lsh_buckets
from holdfast.operators.reshape import feature_names
from holdfast.operators.sampling import filter_class
from holdfast.plans.inputs import (
    coded_customers,
    labelled_embeddings,
    labelled_vectors,
    output_folder,
)
from holdfast.schema import CHURNER, CUSTOMER_ID, FEATURES, LABEL, STAYER
from holdfast.session import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import write_table

# Profiles below this distance differ by 1 in at most two encoded features.
SIMILAR_DISTANCE = 1.5
# Profiles at or below this distance differ by 1 in at most one encoded feature.
LOOKALIKE_DISTANCE = 1.0

logger = logging.getLogger(__name__)


def projection_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash churners with one random projection (LSH), so similar ones tend to share a bucket."""
    churners = filter_class(coded_customers(spark, data_dir), CHURNER)
    features = feature_names(churners, LABEL, exclude=[CUSTOMER_ID])
    hashed = lsh_buckets(assemble_features(churners, features), len(features))
    return hashed.select(CUSTOMER_ID, "direction", "projection", "bucket")


def churner_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of churner profiles with a Euclidean distance below 1.5."""
    return search.close_pairs(_churner_profiles(spark, data_dir), SIMILAR_DISTANCE)


def churner_similarity_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar churner profile pairs at lower cost, with 90% recall and no false positives."""
    profiles = _churner_profiles(spark, data_dir)
    return search.close_pairs(profiles, SIMILAR_DISTANCE, recall=search.RECALL)


def churner_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact four nearest neighbours of each churner profile, excluding itself."""
    edges = search.nearest_neighbors(_churner_profiles(spark, data_dir))
    return edges.select("anchor_id", "neighbor_rank", "neighbor_id", "distance")


def churner_neighbors_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find four approximate nearest neighbours per churner profile and report unmatched ones."""
    output = output_folder(spark, output)
    profiles = _churner_profiles(spark, data_dir)
    edges = search.nearest_neighbors(profiles, method=search.PIVOTS)
    edges = write_table(edges, f"{output}/neighbors")
    unmatched = write_table(
        search.anchors_without_neighbor(profiles, edges), f"{output}/no_neighbor"
    )
    if count := unmatched.count():
        logger.warning("%d churner profiles have no neighbour.", count)
    return edges.select("anchor_id", "neighbor_id", "neighbor_rank", "distance")


def neighbor_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of approximate nearest-neighbour search against exact search."""
    profiles = _churner_profiles(spark, data_dir)
    exact, approximate = run_concurrently(
        spark,
        lambda: search.nearest_neighbors(profiles),
        lambda: search.nearest_neighbors(profiles, method=search.PIVOTS),
    )
    return search.search_recall(profiles, exact, approximate)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact four nearest neighbours of each embedding within its class."""
    embeddings = labelled_embeddings(spark, data_dir)
    return search.nearest_rows(
        embeddings, "vec_id", FEATURES, method=search.BLOCKS, group="label"
    )


def stayers_near_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stayers whose profile is identical or nearly identical to a churner's.

    The similarity join runs on distinct profiles, and the results are joined back to customers.
    """
    customers = labelled_vectors(spark, data_dir)
    stayers, churners = (
        filter_class(customers, label).drop(LABEL) for label in (STAYER, CHURNER)
    )
    stayer_profiles, churner_profiles = run_concurrently(
        spark,
        lambda: search.distinct_vectors(stayers),
        lambda: search.distinct_vectors(churners),
    )
    nearest = F.min(struct("distance", "neighbor_id"))
    matches = (
        search.similarity_join(stayer_profiles, churner_profiles, LOOKALIKE_DISTANCE)
        .join(
            churner_profiles.withColumnRenamed(CUSTOMER_ID, "neighbor_id"),
            "neighbor_id",
        )
        .groupBy(col("anchor_id").alias(CUSTOMER_ID))
        .agg(
            F.sum("copies").alias("near_churners"),
            nearest["neighbor_id"].alias("nearest_id"),
            nearest["distance"].alias("distance"),
        )
    )
    lookup = materialize(
        matches.join(stayer_profiles, CUSTOMER_ID).drop(CUSTOMER_ID, "copies")
    )
    matched_stayers = join_lookup(stayers, lookup, [FEATURES], "inner")
    return matched_stayers.select(
        CUSTOMER_ID, "near_churners", "nearest_id", "distance"
    )


def _churner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    churners = filter_class(labelled_vectors(spark, data_dir), CHURNER)
    return search.distinct_vectors(churners.drop(LABEL))
