"""DataFrame utilities shared by the operators."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from churnmill.functions.sql_text import quote
from churnmill.sources import files

# Target compressed input size per task, for CPU-heavy work (microseconds per row) and plain scans respectively.
TASK_BYTES = 350 * 1024
SCAN_TASK_BYTES = 128 * 1024**2

WIDE_ROW_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds with dozens of
    # columns. With this limit, those stages fall back to per-operator execution in compiled code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Rows that hold entire blocks never reach the Arrow batch row limit, so a Python worker would otherwise receive
    # up to 64 MB of its partition at once and hold several copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024**2),
}


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, such as model parameters, to the driver. Raise if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python task per partition."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost partitions are recomputed."""
    # Unlike the default level, this one is compressed, which shrinks arrays of indicators severalfold.
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config settings without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        spark.sparkContext.defaultParallelism,
        int(partitions) if partitions.isdigit() else 1,
    )


def repartition_by_size(rows: DataFrame, bytes_per_task: int = TASK_BYTES) -> DataFrame:
    """Repartition input read from a few small files to parallelize CPU-heavy work.

    Spark would read such files in one or two tasks; this targets about ``bytes_per_task`` per partition. Input
    that is already large enough to use all cores is not shuffled.
    """
    spark = rows.sparkSession
    # Keep the file list in the JVM: fetching a large table's paths one by one over Py4J would take minutes.
    cores = spark.sparkContext.defaultParallelism
    paths = rows._jdf.inputFiles()
    if len(paths) >= cores:
        return rows
    total_bytes = sum(files.size(spark, path) for path in paths)
    partitions = min(cores, total_bytes // bytes_per_task)
    return (
        rows.repartition(partitions)
        if partitions > len(paths) and total_bytes < cores * SCAN_TASK_BYTES
        else rows
    )


def get_fields(rows: DataFrame, names: Iterable[str]) -> list[StructField]:
    """Look up schema fields by case-insensitive name. Raise if any column is missing."""
    fields_by_name = {field.name.lower(): field for field in rows.schema}
    names = list(names)
    missing = [name for name in names if name.lower() not in fields_by_name]
    if missing:
        raise ValueError(f"the table lacks these columns: {', '.join(missing)}")
    return [fields_by_name[name.lower()] for name in names]


def columns_except(rows: DataFrame, *names: str) -> list[str]:
    """Return all column names except ``names``, e.g. to exclude the key and label from a model's inputs."""
    excluded = {field.name for field in get_fields(rows, names)}
    return [name for name in rows.columns if name not in excluded]


def posexplode_nonempty(array_col: str, position_col: str, value_col: str) -> Column:
    """Explode a computed array into one row per element, with its position. The array must not be null or empty.

    With a plain ``posexplode``, Spark would infer a filter on the array size and evaluate the array twice.
    """
    return F.posexplode_outer(array_col).alias(position_col, value_col)


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection, like ``withColumns`` but with SQL expression strings."""
    projection = {name.lower(): quote(name) for name in rows.columns}
    projection |= {
        name.lower(): f"{sql} AS {quote(name)}" for name, sql in expressions.items()
    }
    return rows.selectExpr(*projection.values())
