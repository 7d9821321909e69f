"""Queries that read, write and register tables."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.operators.frames import columns_except
from churnmill.plans.featurization import DESCRIPTION
from churnmill.plans.ingestion import BRONZE_TABLE, FEATURE_TABLE, quarantine_lines
from churnmill.plans.upkeep import deduplicate_log
from churnmill.queries import inputs
from churnmill.schema import KEY, LABEL
from churnmill.sources.catalog import overwrite_folder, register_table, reset_database
from churnmill.sources.dataset import read_table, table_path
from churnmill.sources.feature_table import FeatureTable
from churnmill.sources.scratch import ScratchSpace


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training snapshot directly from its Parquet files."""
    return inputs.features(spark, data_dir)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table by its catalog name."""
    return spark.table(inputs.register_feature_table(ScratchSpace(spark), data_dir))


def table_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bronze files as an external table without copying them."""
    return spark.table(
        ScratchSpace(spark).attach(
            BRONZE_TABLE, table_path(data_dir, "bronze_customers")
        )
    )


def database_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the database, then re-register the bronze table, whose files are preserved."""
    scratch = ScratchSpace(spark)
    path = table_path(data_dir, "bronze_customers")
    table_name = scratch.attach(BRONZE_TABLE, path)
    reset_database(spark, scratch.database, scratch.folder)
    register_table(spark, table_name, path)
    return spark.table(table_name)


def bronze_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a folder with the bronze rows and read them back."""
    return overwrite_folder(
        inputs.read_bronze(spark, data_dir), ScratchSpace(spark).path(BRONZE_TABLE)
    )


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary key, then publish the feature table with its key and description."""
    scratch = ScratchSpace(spark)
    table = FeatureTable(
        spark, scratch.table(FEATURE_TABLE), scratch.path(FEATURE_TABLE)
    )
    return table.overwrite(inputs.features(spark, data_dir), [KEY], DESCRIPTION)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training columns: the features followed by the label, excluding the key."""
    features_df = inputs.features(spark, data_dir)
    return features_df.select(*columns_except(features_df, KEY, LABEL), LABEL)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five customers in the feature table, ordered by key."""
    return inputs.features(spark, data_dir).orderBy(KEY).limit(5)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that violate the declared schema, recording each line's location and rejection reason."""
    return quarantine_lines(
        read_table(spark, data_dir, "customer_csv"), ScratchSpace(spark).folder
    )


def predictions_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prediction log and report the rows removed per model and month."""
    return deduplicate_log(
        inputs.read_prediction_log(spark, data_dir),
        ScratchSpace(spark).path("prediction_log"),
    )
