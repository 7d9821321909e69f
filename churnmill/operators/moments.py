"""Single-pass counts, means and standard deviations for many columns.

The SQL implementation unpivots the columns and groups by position. This keeps the generated code small, whereas
separate aggregates for dozens of columns would exceed Spark's codegen limits.
"""

import functools
import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import double_array
from churnmill.operators.frames import get_fields
from churnmill.operators.matrices import aggregate_batches


class Moments(NamedTuple):
    """Summary statistics for a column's non-missing values."""

    n_rows: int = 0
    n_values: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    @property
    def is_flag(self) -> bool:
        """Whether every value is 0 or 1. Within [0, 1], only binary columns have variance ``mean * (1 - mean)``."""
        in_range = {self.min_value, self.max_value} <= {0, 1}
        return in_range and math.isclose(
            self.std_value**2, self.mean_value * (1 - self.mean_value), rel_tol=1e-7
        )

    @property
    def filled_std(self) -> float:
        """The column's standard deviation after mean imputation."""
        return (
            self.std_value * math.sqrt(self.n_values / self.n_rows)
            if self.n_values
            else 0.0
        )


def compute_vector_moments(
    df: DataFrame, vector_expr: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, min, max, mean and population standard deviation per group and ``position`` in a SQL array."""
    agg_exprs = (
        "count(*) AS n_rows",
        "count(value) AS n_values",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        # Floating-point error can give a constant column a tiny standard deviation, which scaling would amplify.
        "IF(min(value) = max(value), 0D, stddev_pop(value)) AS std_value",
    )
    return (
        df.selectExpr(*keys, f"posexplode({vector_expr}) AS (position, raw)")
        .withColumn("value", F.expr("nanvl(raw, NULL)"))
        .groupBy(*keys, "position")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``compute_vector_moments`` to a list of columns."""
    get_fields(df, columns)
    return compute_vector_moments(df, double_array(columns))


def collect_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's moments over all rows and collect them to the driver."""
    collected_rows = (
        compute_column_moments(df, columns)
        .select("position", *Moments._fields)
        .collect()
    )
    moments_by_position = {
        position: Moments(*moments) for position, *moments in collected_rows
    }
    return {
        name: moments_by_position.get(position, Moments())
        for position, name in enumerate(columns)
    }


def collect_grouped_moments(
    df: DataFrame,
    split_batch: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    n_cols: int,
    max_groups: int,
) -> dict[int, list[Moments]]:
    """Collect column moments for each group. ``split_batch`` maps a batch to ``(group_id, matrix)`` pairs.

    Whole batches are reduced in NumPy to avoid exploding rows by group or position. Raises an error if there are
    more than ``max_groups`` groups.
    """

    def check_group_limit(states: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        if len(states) > max_groups:
            raise ValueError(f"more than {max_groups} sets")
        return states

    def summarize_groups(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        return functools.reduce(
            merge,
            ({key: _summarize_batch(values)} for key, values in split_batch(batch)),
            {},
        )

    def merge(
        left: dict[int, np.ndarray], right: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        return check_group_limit(
            left
            | right
            | {
                key: _merge_summaries(left[key], right[key])
                for key in left.keys() & right
            }
        )

    states = (
        aggregate_batches(
            df, summarize_groups, merge, len(Moments._fields) * n_cols * max_groups
        )
        or {}
    )
    return {
        key: [_finalize_moments(*stats) for stats in states[key].T.tolist()]
        for key in sorted(states)
    }


def _summarize_batch(values: np.ndarray) -> np.ndarray:
    """Return each column's row count, non-missing count, mean, sum of squared deviations, min and max."""
    counts = np.count_nonzero(~np.isnan(values), axis=0)
    means = np.nansum(values, axis=0) / np.maximum(counts, 1)
    m2 = np.nansum((values - means) ** 2, axis=0)
    min_max = (np.fmin.reduce(values), np.fmax.reduce(values))
    return np.stack([np.full(len(counts), len(values)), counts, means, m2, *min_max])


def _merge_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two summaries using the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
    n_rows, counts, _, m2 = left[:4] + right[:4]
    delta = right[2] - left[2]
    weight = right[1] / np.maximum(counts, 1)
    min_max = np.fmin(left[4], right[4]), np.fmax(left[5], right[5])
    return np.stack(
        [
            n_rows,
            counts,
            left[2] + delta * weight,
            m2 + delta**2 * left[1] * weight,
            *min_max,
        ]
    )


def _finalize_moments(
    n_rows: float,
    n_values: float,
    mean: float,
    m2: float,
    min_value: float,
    max_value: float,
) -> Moments:
    if not n_values:
        return Moments(int(n_rows))
    std = math.sqrt(m2 / n_values) if min_value < max_value else 0.0
    return Moments(int(n_rows), int(n_values), mean, std, min_value, max_value)
