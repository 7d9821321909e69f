"""Model monitoring queries: latest predictions, drift, and accuracy against delayed labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.functions.times import year_month
from churnmill.operators import drift, history, sketches
from churnmill.plans.upkeep import refresh_dashboard
from churnmill.queries import inputs
from churnmill.schema import KEY, PREDICTION, PROBABILITY
from churnmill.sources.scratch import ScratchSpace


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous prediction for each customer."""
    return history.get_latest_predictions(inputs.read_prediction_log(spark, data_dir))


def churn_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted churners and revenue at risk by month, contract and internet service."""
    encoder = inputs.load_frozen_encoder(spark, data_dir)
    return refresh_dashboard(
        inputs.read_prediction_log(spark, data_dir), encoder, ScratchSpace(spark).folder
    )


def delayed_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly accuracy against labels from later customer updates."""
    return history.compute_delayed_accuracy(
        inputs.read_prediction_log(spark, data_dir),
        inputs.read_updates(spark, data_dir),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the feature table."""
    bins = drift.baseline_bins(
        inputs.features(spark, data_dir), inputs.load_frozen_encoder(spark, data_dir)
    )
    return drift.population_stability(inputs.read_updates(spark, data_dir), bins)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each model's predicted probabilities."""
    return drift.score_shift(
        inputs.read_prediction_log(spark, data_dir).filter(inputs.HAS_PROBABILITY),
        ["model_id"],
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values in customer updates that are unknown to the frozen encoder."""
    return drift.unseen_categories(
        inputs.read_updates(spark, data_dir),
        inputs.load_frozen_encoder(spark, data_dir),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of tenure, charges and churn probability in the prediction log."""
    predictions_df = inputs.read_prediction_log(spark, data_dir).select(
        "*", year_month("scored_at")
    )
    columns = ["tenure", "monthlycharges", "totalcharges", PROBABILITY]
    return sketches.approximate_quantiles(
        predictions_df, ["year_month"], columns, percents=[1, 25, 50, 75, 99]
    )


def approx_customers_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers each model scored and flagged, per month and in total."""
    predictions_df = history.get_customer_predictions(
        inputs.read_prediction_log(spark, data_dir)
    ).select("*", year_month("scored_at"))
    distinct_exprs = {
        "customers_scored": F.col(KEY),
        "customers_flagged": F.when(F.col(PREDICTION) == 1, F.col(KEY)),
    }
    return sketches.approximate_distinct(
        predictions_df, ["model_id", "year_month"], distinct_exprs
    )
