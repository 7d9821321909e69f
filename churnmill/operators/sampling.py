"""Exact-size random splits, folds and samples that are independent of partitioning and row order.

Each row gets a seeded hash of its key, and a split of a given size contains all hashes up to a cutoff. Cutoffs are
found by refining histograms of the hashes over a few cheap passes. The rows themselves are never sorted or shuffled,
and assignments are deterministic across task retries. Rows that share a key go to the same split, so sizes are
exact only if the key is unique.
"""

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import Scalar, literal, case_when
from churnmill.operators.frames import collect_bounded

VALIDATION_SEED = 520692802
TEST_SEED = 206

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Each pass subdivides a histogram bucket into 2**CELL_BITS smaller buckets.
CELL_BITS = 10
# Buckets with at most this many hashes are resolved to individual hashes in one pass.
FEW_DRAWS = 8_192
MAX_CELLS = 2_000_000

Quotas = Callable[[Mapping[Scalar, int]], Mapping[Scalar, list[int]]]


def draw(key: str | Column, seed: int) -> Column:
    """Return a deterministic pseudorandom 64-bit hash of the key and seed."""
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def sample_rows(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return rows.orderBy(draw(key, seed), key).limit(size)


def stratified_split(
    rows: DataFrame,
    key: str | Column,
    label_col: str,
    share: float = 0.25,
    seed: int = VALIDATION_SEED,
    per_class: bool = False,
    apply_to: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column assigning ``share`` of the rows (rounded up) to ``validation`` and the rest to ``train``.

    Validation rows are allocated proportionally across classes by the largest remainder method, with ties broken by
    the smaller label. With ``per_class``, each class's count is rounded up separately, so even the rarest is held out.
    If ``apply_to`` is given, it is returned instead, split by key and label using the cutoffs computed from ``rows``.
    """

    def compute_quotas(sizes: Mapping[Scalar, int]) -> dict[Scalar, list[int]]:
        if per_class:
            return {
                stratum: [_ceil_fraction(share, size)]
                for stratum, size in sizes.items()
            }
        allocations = _apportion(_ceil_fraction(share, sum(sizes.values())), sizes)
        return {stratum: [count] for stratum, count in allocations.items()}

    return _assign_splits(
        rows,
        draw(key, seed),
        F.col(label_col),
        compute_quotas,
        SPLIT,
        [VALIDATION, TRAIN],
        apply_to,
    )


def random_split(
    rows: DataFrame, key: str | Column, share: float = 0.3, seed: int = TEST_SEED
) -> DataFrame:
    """Add a ``split`` column assigning ``share`` of the rows (rounded up) to ``test`` and the rest to ``train``."""

    def compute_quotas(sizes: Mapping[Scalar, int]) -> dict[Scalar, list[int]]:
        return {
            stratum: [_ceil_fraction(share, size)] for stratum, size in sizes.items()
        }

    return _assign_splits(
        rows, draw(key, seed), F.lit(0), compute_quotas, SPLIT, [TEST, TRAIN]
    )


def with_folds(
    rows: DataFrame,
    key: str | Column,
    label_col: str,
    n_folds: int = 5,
    seed: int = VALIDATION_SEED,
) -> DataFrame:
    """Add a zero-based, stratified ``fold`` column. Within each class, fold sizes differ by at most one."""

    def compute_quotas(sizes: Mapping[Scalar, int]) -> dict[Scalar, list[int]]:
        return {
            stratum: [size * fold // n_folds for fold in range(1, n_folds)]
            for stratum, size in sizes.items()
        }

    return _assign_splits(
        rows,
        draw(key, seed),
        F.col(label_col),
        compute_quotas,
        "fold",
        list(range(n_folds)),
    )


def part(rows: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named split, without the ``split`` column."""
    return rows.filter(F.col(SPLIT) == name).drop(SPLIT)


def _ceil_fraction(share: float, size: int) -> int:
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return math.ceil(Fraction(str(share)) * size)


def _apportion(n_samples: int, sizes: Mapping[Scalar, int]) -> dict[Scalar, int]:
    """Allocate ``n_samples`` in proportion to stratum sizes using the largest remainder method."""
    total = sum(sizes.values())
    allocations = {
        stratum: n_samples * size // total for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (
            -(n_samples * sizes[stratum] % total),
            stratum is None,
            stratum,
        ),
    )
    for stratum in by_remainder[: n_samples - sum(allocations.values())]:
        allocations[stratum] += 1
    return allocations


@dataclass(frozen=True)
class _Cutoff:
    """Search state for a cutoff, which is the ``rank``-th smallest of the ``size`` hashes in bucket ``cell``."""

    stratum: Scalar
    rank: int
    cell: int = 0
    size: int = 0

    def narrowed(self, histogram: list[tuple[int, int]]) -> "_Cutoff":
        cumulative_counts = list(itertools.accumulate(size for _, size in histogram))
        index = bisect.bisect_left(cumulative_counts, self.rank)
        bucket, size = histogram[index]
        return _Cutoff(
            self.stratum, self.rank - (cumulative_counts[index] - size), bucket, size
        )


def _assign_splits(
    rows: DataFrame,
    hash_col: Column,
    stratum_col: Column,
    compute_quotas: Quotas,
    name: str,
    split_labels: list,
    apply_to: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with each row's split label. ``compute_quotas`` returns the cutoff ranks per stratum."""
    temp_cols = {"_draw": hash_col, "_stratum": stratum_col}
    hashed_df = rows.withColumns(temp_cols)
    shift = 64 - CELL_BITS
    histograms = _collect_histograms(hashed_df, shift)
    end_ranks = compute_quotas(
        {
            stratum: sum(size for _, size in buckets)
            for stratum, buckets in histograms.items()
        }
    )
    cutoffs = [
        _Cutoff(stratum, rank).narrowed(histograms[stratum])
        for stratum in end_ranks
        for rank in end_ranks[stratum]
        if rank
    ]

    while shift and cutoffs:
        next_shift = (
            max(shift - CELL_BITS, 0)
            if max(cutoff.size for cutoff in cutoffs) > FEW_DRAWS
            else 0
        )
        candidates_df = hashed_df.filter(
            F.shiftright("_draw", shift).isin([cutoff.cell for cutoff in cutoffs])
        )
        histograms = _collect_histograms(candidates_df, next_shift)
        cutoffs = [
            cutoff.narrowed(
                [
                    entry
                    for entry in histograms[cutoff.stratum]
                    if entry[0] >> (shift - next_shift) == cutoff.cell
                ]
            )
            for cutoff in cutoffs
        ]
        shift = next_shift

    index_exprs = {stratum: str(ranks.count(0)) for stratum, ranks in end_ranks.items()}
    for cutoff in cutoffs:
        index_exprs[cutoff.stratum] += f" + int(_draw > {cutoff.cell}L)"
    split_col = F.expr(
        f"array({', '.join(map(literal, split_labels))})[{case_when('_stratum', index_exprs, '0')}]"
    )
    return (
        (hashed_df if apply_to is None else apply_to.withColumns(temp_cols))
        .withColumn(name, split_col)
        .drop(*temp_cols)
    )


def _collect_histograms(
    hashed_df: DataFrame, shift: int
) -> dict[Scalar, list[tuple[int, int]]]:
    """Collect sorted ``(bucket, count)`` pairs per stratum, bucketing hashes by all but their lowest ``shift`` bits."""
    counts_df = hashed_df.groupBy("_stratum", F.shiftright("_draw", shift)).count()
    histograms = defaultdict(list)
    for stratum, bucket, size in collect_bounded(
        counts_df, MAX_CELLS, "cells; the label has too many classes"
    ):
        histograms[stratum].append((bucket, size))
    return {stratum: sorted(buckets) for stratum, buckets in histograms.items()}
