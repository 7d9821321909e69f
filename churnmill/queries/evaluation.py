"""Evaluation queries for the model versions in the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from churnmill.functions.times import year_month
from churnmill.operators import curves, evaluation, slices
from churnmill.queries import inputs
from churnmill.schema import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    PROBABILITY,
    SLICE_COLUMNS,
)
from churnmill.sources.registry import ModelRegistry

BY_MODEL = ["model_id"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall, F1 and log loss for each model."""
    return evaluation.classification_metrics(
        inputs.read_distinct_labelled_predictions(spark, data_dir, PROBABILITY),
        BY_MODEL,
    )


def bootstrap_f1_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 with a 95% bootstrap confidence interval, to separate real differences from noise."""
    return evaluation.f1_interval(
        inputs.read_distinct_labelled_predictions(spark, data_dir), BY_MODEL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted churn probabilities with the observed churn rates."""
    return evaluation.calibration(
        inputs.read_distinct_labelled_probabilities(spark, data_dir), BY_MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each model."""
    return curves.roc_auc(
        inputs.read_labelled_probabilities(spark, data_dir), BY_MODEL, "prediction_id"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves, flagging the best threshold."""
    return curves.threshold_curve(
        inputs.read_labelled_probabilities(spark, data_dir), BY_MODEL, "prediction_id"
    )


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many churners each model captures per score decile."""
    return curves.lift_deciles(
        inputs.read_labelled_probabilities(spark, data_dir), BY_MODEL, "prediction_id"
    )


def approx_slice_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model, month and demographic slice."""
    labelled_df = inputs.read_distinct_labelled_probabilities(
        spark, data_dir, year_month("scored_at"), *SLICE_COLUMNS
    )
    return curves.approximate_auc(
        labelled_df, [*BY_MODEL, "year_month", *SLICE_COLUMNS]
    )


def slice_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model meets the accuracy threshold on all of its demographic slices."""
    log_df = inputs.read_prediction_log(spark, data_dir)
    feature_cols = [*NUMERIC_COLUMNS, *_indicators(log_df)]
    versions = ModelRegistry(spark, data_dir).versions()
    slices_by_model = {
        version.model_id: columns
        for version in versions
        if (columns := version.slice_columns(feature_cols))
    }
    return slices.slice_gate(log_df, slices_by_model)


def slice_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's selection, true positive and false positive rates across demographic slices."""
    return slices.slice_error_rates(
        inputs.read_distinct_labelled_predictions(spark, data_dir, *SLICE_COLUMNS),
        "model_id",
        SLICE_COLUMNS,
    )


def weak_slice_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer slices with the lowest accuracy for each model."""
    labelled_df = inputs.read_prediction_log(spark, data_dir).filter(
        f"{LABEL} IS NOT NULL"
    )
    return slices.weakest_slices(
        labelled_df, ["seniorcitizen", *_indicators(labelled_df)]
    )


def _indicators(log_df: DataFrame) -> list[str]:
    prefixes = tuple(f"{name}_" for name in CATEGORICAL_COLUMNS)
    return [
        field.name
        for field in log_df.schema
        if field.name.startswith(prefixes) and field.dataType == LongType()
    ]
