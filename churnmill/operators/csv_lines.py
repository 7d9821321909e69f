"""Schema validation for raw CSV lines with the columns ``file_name``, ``line_no`` and ``line_text``."""

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from churnmill.functions.csv_fields import is_plain_number, split_fields, typed_field

LOCATION_COLUMNS = ["file_name", "line_no"]


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header (its first non-blank line)."""
    non_blank_df = lines_df.filter(F.trim("line_text") != "")
    headers_df = non_blank_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    # Join on both file name and line number so that large files do not cause partition skew.
    return non_blank_df.join(headers_df, LOCATION_COLUMNS, "left_anti")


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each data line's location, ``n_fields`` and ``reason``, plus ``line_text`` if invalid, else ``fields``."""
    fields = F.col("fields")
    numeric_values = [
        F.get(fields, i)
        for i, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    ]
    bad_number_checks = [
        (F.trim(value) != "") & ~is_plain_number(value) for value in numeric_values
    ]
    reason = (
        F.when(F.lower(fields[0]) == schema[0].name.lower(), "stray_header")
        .when(F.size(fields) < len(schema), "too_few_fields")
        .when(F.size(fields) > len(schema), "too_many_fields")
        .when(
            functools.reduce(operator.or_, bad_number_checks, F.lit(False)),
            "bad_number",
        )
    )
    return (
        data_lines(lines_df)
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("reason", reason)
        .select(
            *LOCATION_COLUMNS,
            "reason",
            F.size(fields).alias("n_fields"),
            F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
            F.when(F.isnull("reason"), fields).alias("fields"),
        )
    )


def invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_df.filter("reason IS NOT NULL").drop("fields")


def parse_valid_rows(validated_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid lines into typed rows, keeping the file name and line number."""
    typed_columns = [
        typed_field(F.get("fields", i), field) for i, field in enumerate(schema)
    ]
    return validated_df.filter("reason IS NULL").select(
        *LOCATION_COLUMNS, *typed_columns
    )
