"""Readers for a dataset stored as one Parquet file or folder, ``<name>.parquet``, per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnmill.sources import files

# Approximate input size per micro-batch when a stream processes a backlog.
BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's Parquet path under ``data_dir``."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    """Read a table as a stream."""
    # The streaming file source rejects a single file path but accepts a glob that matches one file.
    return stream_parquet(spark, table_path(data_dir, "{" + table_name + "}"), schema)
