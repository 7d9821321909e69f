"""Ingest raw CSV exports into the bronze table and build the feature table from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnmill.operators.csv_lines import (
    validate_lines,
    invalid_lines,
    parse_valid_rows,
)
from churnmill.operators.frames import cached, repartition_by_size
from churnmill.plans.featurization import build_feature_table
from churnmill.schema import RAW_SCHEMA
from churnmill.sources import files
from churnmill.sources.catalog import (
    create_database,
    overwrite_folder,
    quote_table,
    register_table,
    reset_database,
)
from churnmill.sources.csv_files import read_csv
from churnmill.sources.feature_table import FeatureTable

BRONZE_TABLE = "bronze_customers"
FEATURE_TABLE = "churn_features"


def get_feature_table(
    spark: SparkSession, output_dir: str, database: str
) -> FeatureTable:
    """Return a handle to the feature table that ``ingest_and_featurize`` builds with these arguments."""
    return FeatureTable(
        spark, f"{database}.{FEATURE_TABLE}", files.join(output_dir, FEATURE_TABLE)
    )


def ingest_bronze(
    spark: SparkSession, input_dir: str, output_dir: str, database: str
) -> DataFrame:
    """Reset ``database``, load the CSV files under ``input_dir`` into its bronze table, and return that table.

    Data is written to ``<output_dir>/bronze_customers``, overwriting any previous run's files. A feature
    table built from the previous data is unpublished.
    """
    reset_database(spark, database, output_dir)
    get_feature_table(spark, output_dir, database).withdraw()
    return spark.table(
        quote_table(_load_bronze(spark, input_dir, output_dir, database))
    )


def ingest_and_featurize(
    spark: SparkSession, input_dir: str, output_dir: str, database: str
) -> DataFrame:
    """Load the bronze table, then build and return the feature table.

    Every step fully overwrites its output, so the job is safe to rerun after a failure at any point. The
    previous feature table stays readable until the new one is complete.
    """
    create_database(spark, database, output_dir)
    bronze_table = _load_bronze(spark, input_dir, output_dir, database)
    return build_feature_table(
        spark, bronze_table, f"{database}.{FEATURE_TABLE}", output_dir
    )


def quarantine_lines(
    lines_df: DataFrame, output_dir: str, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Write valid lines to ``accepted`` as typed rows and the rest to ``quarantine``; return the quarantined lines."""
    # Cache so that each line is parsed once rather than once per output.
    with cached(validate_lines(repartition_by_size(lines_df), schema)) as validated_df:
        overwrite_folder(
            parse_valid_rows(validated_df, schema), files.join(output_dir, "accepted")
        )
        return overwrite_folder(
            invalid_lines(validated_df), files.join(output_dir, "quarantine")
        )


def _load_bronze(
    spark: SparkSession, input_dir: str, output_dir: str, database: str
) -> str:
    table_name = f"{database}.{BRONZE_TABLE}"
    table_dir = files.join(output_dir, BRONZE_TABLE)
    overwrite_folder(read_csv(spark, input_dir, RAW_SCHEMA), table_dir)
    register_table(spark, table_name, table_dir, RAW_SCHEMA)
    return table_name
