"""Matrix operations on executors. Rows reach Python as one array of doubles, which NumPy reads without copying."""

import functools
import gc
import math
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

# Per-process merge limits: the number of partial states, and their approximate total element count.
MAX_FAN_IN = 64
MAX_FETCH_CELLS = 16_000_000

# Importing pandas or Arrow creates more objects than this threshold; running a task creates fewer.
_IMPORTED_OBJECTS_THRESHOLD = 20_000

State = TypeVar("State")
_STATE_SCHEMA = StructType().add("state", BinaryType())


def freeze_imports() -> None:
    """Exclude a Python worker's imported objects from garbage collection.

    Spark runs a full collection after every task, which otherwise takes longer than a short task itself.
    """
    if len(gc.get_objects()) > _IMPORTED_OBJECTS_THRESHOLD:
        gc.freeze()


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a batch of arrays, one per row. NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), pa.float64(), from_pandas=True)
    )


def map_matrix(func: Callable[[np.ndarray], np.ndarray], vectors: Column) -> Column:
    """Apply a matrix-to-matrix function to an array column. The function must preserve row order."""

    @F.arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        return to_vectors(func(to_matrix(batch)))

    return apply(vectors)


def sum_batches(
    rows: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    max_fetch_cells: int = MAX_FETCH_CELLS,
) -> np.ndarray:
    """Sum the results of ``batch_func`` over all batches. Each result is an array of the given shape."""
    total = aggregate_batches(
        rows, batch_func, np.add, math.prod(shape), max_fetch_cells
    )
    return np.zeros(shape) + (0 if total is None else total)


def aggregate_batches(
    rows: DataFrame,
    batch_func: Callable[[pa.RecordBatch], State],
    merge_func: Callable[[State, State], State],
    state_size: int,
    max_fetch_cells: int = MAX_FETCH_CELLS,
) -> State | None:
    """Tree-aggregate all record batches, returning None if there are none.

    ``batch_func`` maps a batch to a partial state of at most ``state_size`` elements. Each task merges its own batches,
    then additional stages merge up to a few dozen states per task until few enough remain. Regardless of input size,
    the driver collects at most ``max_fetch_cells`` elements, or else a single state.
    """

    def reduce_states(states: Iterator[State]) -> State | None:
        return functools.reduce(merge_func, states, next(states, None))

    def aggregate_partitions(
        df: DataFrame, to_state: Callable[[pa.RecordBatch], State]
    ) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            freeze_imports()
            if (state := reduce_states(map(to_state, batches))) is not None:
                yield pa.record_batch({"state": [pickle.dumps(state)]})

        return df.mapInArrow(run, _STATE_SCHEMA)

    def merge_serialized_states(states: pa.RecordBatch | pa.Table) -> State | None:
        return reduce_states(
            pickle.loads(state.as_buffer()) for state in states["state"]
        )

    fan_in = min(max(MAX_FETCH_CELLS // max(state_size, 1), 2), MAX_FAN_IN)
    states_df = aggregate_partitions(rows, batch_func)
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > fan_in or (
        n_partitions > 1 and n_partitions * state_size > max_fetch_cells
    ):
        n_partitions = math.ceil(n_partitions / fan_in)
        states_df = aggregate_partitions(
            states_df.repartition(n_partitions), merge_serialized_states
        )
    return merge_serialized_states(states_df.toArrow())
