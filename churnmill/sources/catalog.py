"""Catalog helpers for databases and tables. Tables are always external, so dropping one never deletes its files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnmill.functions.sql_text import quote, string_literal
from churnmill.sources import files

OWNER_COMMENT = "Created by churnmill"


def quote_table(table_name: str) -> str:
    """Quote each part of a ``database.table`` identifier for use in SQL."""
    return ".".join(map(quote, table_name.split(".")))


def table_location(output_dir: str, table_name: str) -> str:
    """Return the storage path of ``database.table`` under ``output_dir``."""
    return files.join(output_dir, table_name.rpartition(".")[2])


def create_database(spark: SparkSession, database: str, base_dir: str) -> None:
    """Create a database if it does not exist. Its location is an empty folder under ``base_dir``."""
    comment = string_literal(OWNER_COMMENT)
    location = string_literal(
        files.qualify_path(spark, files.join(base_dir, "_databases", database))
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(database)} COMMENT {comment} LOCATION {location}"
    )


def reset_database(spark: SparkSession, database: str, base_dir: str) -> None:
    """Drop and recreate a database so that a rerun starts without tables.

    Raises ``ValueError`` if this library did not create the database or if its location is not empty.
    """
    if spark.catalog.databaseExists(database):
        existing_db = spark.catalog.getDatabase(database)
        if existing_db.description != OWNER_COMMENT:
            raise ValueError(
                f"database {database} was created by someone else and is not reset"
            )
        if files.glob(spark, files.join(existing_db.locationUri, "*")):
            raise ValueError(
                f"database {database} holds managed tables and is not reset"
            )
        spark.sql(f"DROP DATABASE {quote(database)} CASCADE")
    create_database(spark, database, base_dir)


def column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return (lowercase name, type) pairs for case-insensitive schema comparison."""
    return [(field.name.lower(), field.dataType.simpleString()) for field in schema]


def register_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType | None = None,
    properties: Mapping[str, str] | None = None,
    file_format: str = "parquet",
) -> None:
    """Register the files at ``path`` as an external table. The ``comment`` property sets its description.

    If the table exists with the same schema, its location is updated atomically, so readers never find it missing.
    """
    quoted_name = quote_table(table_name)
    location = files.qualify_path(spark, path)
    table_exists = spark.catalog.tableExists(quoted_name)
    if table_exists and spark.catalog.getTable(quoted_name).tableType != "EXTERNAL":
        raise ValueError(f"{table_name} is not an external table and is not replaced")
    if (
        table_exists
        and schema is not None
        and column_types(spark.table(quoted_name).schema) == column_types(schema)
    ):
        spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION {string_literal(location)}")
        spark.catalog.refreshTable(quoted_name)
    else:
        if table_exists:
            spark.sql(f"DROP TABLE {quoted_name}")
        spark.catalog.createTable(quoted_name, location, file_format, schema)
    if properties:
        properties_sql = ", ".join(
            f"{string_literal(key)} = {string_literal(value)}"
            for key, value in properties.items()
        )
        spark.sql(f"ALTER TABLE {quoted_name} SET TBLPROPERTIES ({properties_sql})")


def register_partitioned_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    partition_column: str,
) -> None:
    """Create a Parquet table over existing and future ``<path>/<partition_column>=<integer>`` partitions."""
    files.make_folder(spark, path)
    quoted_name = quote_table(table_name)
    columns_ddl = ", ".join(
        f"{quote(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    spark.sql(
        f"CREATE TABLE {quoted_name} ({columns_ddl}) USING parquet "
        f"PARTITIONED BY ({quote(partition_column)} bigint) LOCATION {string_literal(files.qualify_path(spark, path))}"
    )
    spark.catalog.recoverPartitions(quoted_name)


def overwrite_folder(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    df.write.save(path, file_format, mode="overwrite")
    return df.sparkSession.read.load(path, file_format, df.schema)
