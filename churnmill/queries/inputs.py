"""Shared helpers for loading query inputs from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from churnmill.operators.encoding import SPEC_SCHEMA, FeatureEncoder
from churnmill.operators.imputation import Filler, MeanImputer
from churnmill.operators.keys import deduplicate_wide_rows, deduplicate_by_id
from churnmill.schema import LABEL, PREDICTION, PROBABILITY
from churnmill.sources.dataset import read_table, table_path
from churnmill.sources.scratch import ScratchSpace

HAS_PROBABILITY = f"{PROBABILITY} IS NOT NULL AND NOT isnan({PROBABILITY})"


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published feature table."""
    return read_table(spark, data_dir, "customer_features")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned customer export."""
    return read_table(spark, data_dir, "bronze_customers")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer update feed, including duplicate deliveries."""
    return read_table(spark, data_dir, "customer_updates")


def read_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer update feed, deduplicated by ``update_id``."""
    return deduplicate_wide_rows(read_updates(spark, data_dir), "update_id")


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log, including duplicates from reruns."""
    return read_table(spark, data_dir, "prediction_log")


def register_feature_table(scratch: ScratchSpace, data_dir: str) -> str:
    """Register the feature table in the catalog and return its name, for jobs that take a table name."""
    return scratch.attach(
        "customer_features", table_path(data_dir, "customer_features")
    )


def load_frozen_encoder(spark: SparkSession, data_dir: str) -> FeatureEncoder:
    """Load the encoder that the registered models were trained with."""
    return FeatureEncoder.from_table(
        spark.read.schema(SPEC_SCHEMA).parquet(table_path(data_dir, "feature_specs"))
    )


def load_frozen_preprocessing(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureEncoder, Filler]:
    """Return the frozen encoder and a mean imputer for its numeric columns, fitted on the feature table."""
    encoder = load_frozen_encoder(spark, data_dir)
    return encoder, MeanImputer(encoder.numbers).fit(features(spark, data_dir))


def read_distinct_labelled_predictions(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Read logged predictions that have a label and a predicted class, deduplicated by ``prediction_id``."""
    labelled_df = read_prediction_log(spark, data_dir).filter(
        f"{LABEL} IS NOT NULL AND {PREDICTION} IS NOT NULL"
    )
    return deduplicate_by_id(
        labelled_df, "prediction_id", "model_id", LABEL, PREDICTION, *extra_cols
    )


def read_labelled_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged predictions that have a label and a probability, including duplicates."""
    return read_prediction_log(spark, data_dir).filter(
        f"{LABEL} IS NOT NULL AND {HAS_PROBABILITY}"
    )


def read_distinct_labelled_probabilities(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Read logged predictions that have a label and a probability, deduplicated by ``prediction_id``."""
    return deduplicate_by_id(
        read_labelled_probabilities(spark, data_dir),
        "prediction_id",
        "model_id",
        LABEL,
        PROBABILITY,
        *extra_cols,
    )
