"""Read CSV files with a header row using a declared schema.

Empty and space-only lines are skipped. Each file's first remaining line is treated as its header and ignored.
Every other line produces a row, however wide or malformed: fields map by position, extra fields are dropped, and
missing, empty or unparseable fields become null. Spark's CSV reader cannot guarantee this, so files are read as text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnmill.functions.csv_fields import split_fields, typed_field
from churnmill.sources.dataset import BATCH_BYTES


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder of them recursively. Large files are split and read in parallel."""
    return _rows(spark.read.text(path, recursiveFileLookup=True), schema)


def stream_csv(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the CSV files that arrive under ``input_dir``, adding a ``file_name`` column."""
    lines_df = spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(
        input_dir, recursiveFileLookup=True
    )
    # Spark reports a URI-encoded file name. Escape plus signs so url_decode does not turn them into spaces.
    return _rows(
        lines_df,
        schema,
        file_name=F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))"),
    )


def _rows(
    lines_df: DataFrame, schema: StructType, **leading_columns: Column
) -> DataFrame:
    first_split_id = F.expr(
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    non_blank_df = lines_df.withColumns(
        leading_columns | {"opened_file": first_split_id}
    ).filter(F.trim("value") != "")
    data_lines_df = non_blank_df.mapInArrow(
        _drop_headers, non_blank_df.drop("opened_file").schema
    )
    typed_columns = [
        typed_field(F.get("fields", index), field) for index, field in enumerate(schema)
    ]
    return data_lines_df.withColumn("fields", split_fields(F.col("value"))).select(
        *leading_columns, *typed_columns
    )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split. ``opened_file`` is 0 for all later splits."""
    previous_id = 0
    for batch in batches:
        split_ids = np.append(previous_id, batch["opened_file"].to_numpy())
        previous_id = split_ids[-1]
        yield batch.drop_columns("opened_file").filter(
            (split_ids[1:] == 0) | (split_ids[1:] == split_ids[:-1])
        )
