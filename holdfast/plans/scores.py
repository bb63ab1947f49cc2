"""Jobs that evaluate the external model's ``churn_score`` against observed churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from holdfast.functions.numbers import finite_or_null, bucket_label
from holdfast.operators.cleaning import cast_columns
from holdfast.operators.evaluation import evaluate, ranking_auc, roc_curve
from holdfast.operators.joins import null_safe_join
from holdfast.operators.rates import churn_measures
from holdfast.operators.reshape import unpivot_columns, add_missing_keys
from holdfast.operators.sections import SCORE_EDGES
from holdfast.plans.inputs import labelled_customers
from holdfast.schema import CHURNER, LABEL

SCORE = "churn_score"
# A score above this threshold predicts churn.
SCORE_CUTOFF = 50
RANKED_COLUMNS = (SCORE, "cltv", "tenure_months", "monthly_charges", "total_charges")


def churn_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, accuracy and weighted F1 for the prediction ``churn_score > 50``."""
    return evaluate(_score_predictions(spark, data_dir))


def churn_score_metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the churn score per city to show where it performs poorly."""
    customers = _score_predictions(spark, data_dir, "city")
    city_auc = ranking_auc(customers, SCORE, ["city"])
    city_auc = city_auc.select("city", col("auc").alias("ranking_auc"))
    return null_safe_join(evaluate(customers, ["city"]), city_auc, ["city"])


def churn_score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score's ROC curve, with accuracy and F1 at each point, for threshold tuning."""
    return roc_curve(labelled_customers(spark, data_dir, SCORE), SCORE)


def ranking_auc_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric column as a standalone churn predictor."""
    customers = labelled_customers(spark, data_dir, *RANKED_COLUMNS)
    parsed = cast_columns(customers, dict.fromkeys(RANKED_COLUMNS, "double"))
    values = {name: finite_or_null(col(name)) for name in RANKED_COLUMNS}
    unpivoted = unpivot_columns(parsed, [LABEL], values, "score_name", "score")
    aucs = ranking_auc(unpivoted, "score", ["score_name"])
    report = add_missing_keys(aucs, "score_name", RANKED_COLUMNS)
    return report.fillna(0, ["churners", "stayers"])


def churn_rate_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per 10-point score band, to check that it rises with the score."""
    return (
        labelled_customers(spark, data_dir, SCORE)
        .groupBy(bucket_label(col(SCORE), SCORE_EDGES).alias("score_band"))
        .agg(*churn_measures(col(LABEL) == CHURNER), avg(SCORE).alias("mean_score"))
    )


def _score_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    scored = labelled_customers(spark, data_dir, SCORE, *columns).filter(
        col(SCORE).isNotNull()
    )
    return scored.withColumn("prediction", (col(SCORE) > SCORE_CUTOFF).cast("int"))
