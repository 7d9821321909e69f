"""Data quality reports to review before training."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.operators import profiling
from churnmill.operators.encoding import model_inputs, with_label
from churnmill.operators.keys import audit_keys
from churnmill.queries import inputs
from churnmill.schema import CATEGORICAL_COLUMNS, KEY, LABEL, REQUIRED_COLUMNS


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts and summary statistics for every bronze column."""
    return profiling.profile_columns(inputs.read_bronze(spark, data_dir))


def feature_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting customer keys that would violate a primary key constraint."""
    return audit_keys(inputs.read_bronze(spark, data_dir), [KEY])


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows dropped per missing-value pattern and compare their churn rate with the rest."""
    return profiling.profile_missing_patterns(
        with_label(inputs.read_bronze(spark, data_dir)), REQUIRED_COLUMNS, LABEL
    )


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indicator column name for each category and flag name collisions."""
    return profiling.build_indicator_names(
        inputs.read_bronze(spark, data_dir), CATEGORICAL_COLUMNS
    )


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate of each category value relative to the overall rate."""
    return profiling.compute_rate_by_category(
        with_label(inputs.read_bronze(spark, data_dir)), CATEGORICAL_COLUMNS, LABEL
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to reveal redundancy or target leakage."""
    features_df = inputs.features(spark, data_dir)
    return profiling.compute_correlations(
        features_df, [*model_inputs(features_df), LABEL]
    )
