"""Run NumPy code on text inside Spark tasks, in slices of bounded byte size.

Individual texts are never split, so task memory is proportional to the slice size or to the longest text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1024**2
BATCH_BYTES = 4 * SLICE_BYTES

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array]


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions in operators. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row of each, is less than ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a record batch with the given schema from columns, for use inside tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[part]
            for part in slice_by_size(byte_lengths(batch["text"]), slice_bytes)
        )
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of ``df`` to the columns returned by ``func``. ``df`` must have a ``text`` column."""
    limit_arrow_batches(df.sparkSession)
    make_batch = make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (
            make_batch(func(part)) for part in slice_text_batches(batches)
        ),
        schema,
    )


def make_text_udf(
    func: Callable[..., np.ndarray | pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any additional columns."""
    limit_arrow_batches(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        parts = slice_by_size(byte_lengths(columns[0]), SLICE_BYTES)
        results = [
            pa.array(func(*(column[part] for column in columns))).cast(arrow_type)
            for part in parts
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark doesn't inline and re-evaluate it in every filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()
