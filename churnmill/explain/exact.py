"""Exact Shapley values of a classifier's margin against a background dataset of any size.

For a given leaf, a row reduces to its *pattern*: a bitmask of the features on which it fails the leaf's path
conditions. A hybrid of an explained row and a background row reaches the leaf if every feature comes from a row
that passes, and the Shapley values of that game have a closed form (Lundberg et al., 2020). A single aggregation
counts the background patterns per leaf, the counts become a lookup table per leaf, and a projection looks up each
row. Explained rows are never joined to background rows, and the table sizes depend only on the model.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import double_array
from churnmill.models.classifier import BatchModel, Classifier
from churnmill.models.trees import Comparison, Split, Tree
from churnmill.operators.matrices import sum_batches, map_matrix, to_matrix

# A leaf with n distinct features on its path has 2**n patterns, so n is capped.
MAX_PATH_FEATURES = 12
# Lookup tables are precomputed and serialized up to this many doubles (32 MB). Tasks build the rest leaf by leaf.
MAX_SERIALIZED_TABLE_CELLS = 4_000_000


class _Leaf(NamedTuple):
    value: float
    features: tuple[str, ...]
    patterns: np.ndarray


def exact_shapley(
    model: Classifier, background_df: DataFrame, features: Sequence[str]
) -> Column:
    """Return an array column of Shapley values in the order of ``features``, which must include the model's inputs.

    Unless the model imputes missing values itself, impute them first, including in ``background_df``.
    ``ModeImputer`` is suitable for indicator columns.
    """
    features = list(features)
    batch_model = BatchModel(model, features)
    trees = model.trees
    input_indices = [features.index(name) for name in model.inputs]
    vector = F.expr(double_array(features))

    def prepare_batch(batch: np.ndarray) -> tuple[np.ndarray, Iterator[_Leaf]]:
        prepared = batch_model.prepared(np.asfortranarray(batch))
        return prepared, _iter_leaf_patterns(
            trees, batch_model.comparison(prepared), len(batch)
        )

    leaf_metadata = list(prepare_batch(np.empty((0, len(features))))[1])
    widths = np.array([len(leaf.features) for leaf in leaf_metadata], int)
    if widths.max(initial=0) > MAX_PATH_FEATURES:
        raise ValueError(
            "the model's trees are too deep for exact tables; use sampled_shapley"
        )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        prepared, leaves = prepare_batch(to_matrix(batch.column(0)))
        counts = (
            np.bincount(leaf.patterns, minlength=1 << len(leaf.features))
            for leaf in leaves
        )
        return np.concatenate([[len(batch)], prepared.sum(axis=0), *counts])

    end_offsets = np.cumsum([1, len(input_indices), *(1 << widths)])
    totals = sum_batches(
        background_df.select(vector), aggregate_batch, (end_offsets[-1],)
    )
    _, means, *freqs = np.split(totals / max(totals[0], 1), end_offsets[:-1])
    n_prebuilt = np.searchsorted(
        np.cumsum(widths << widths), MAX_SERIALIZED_TABLE_CELLS
    )
    leaf_values = [leaf.value for leaf in leaf_metadata]
    prebuilt_tables = list(_build_lookup_tables(leaf_values, freqs[:n_prebuilt]))
    remaining_freqs = freqs[n_prebuilt:]
    feature_to_index = {name: index for index, name in enumerate(features)}

    def compute_attributions(batch: np.ndarray) -> np.ndarray:
        prepared, leaves = prepare_batch(batch)
        phi = np.zeros((len(features), len(batch)))
        phi[input_indices] += ((prepared - means) * batch_model.weights).T
        tables = itertools.chain(
            prebuilt_tables,
            _build_lookup_tables(leaf_values[n_prebuilt:], remaining_freqs),
        )
        for leaf, table in zip(leaves, tables, strict=True):
            patterns = leaf.patterns.astype(np.intp)
            for name, contributions in zip(leaf.features, table, strict=True):
                phi[feature_to_index[name]] += contributions.take(patterns)
        return phi.T

    return map_matrix(compute_attributions, vector)


def _iter_leaf_patterns(
    trees: Sequence[Tree], goes_right: Comparison, n_rows: int
) -> Iterator[_Leaf]:
    """Yield each leaf with one pattern per row, where bit ``i`` is set if the row fails a split on ``features[i]``."""

    def traverse(
        node: Tree, features: tuple[str, ...], patterns: np.ndarray
    ) -> Iterator[_Leaf]:
        if not isinstance(node, Split):
            yield _Leaf(node, features, patterns)
            return
        if node.feature not in features:
            features += (node.feature,)
        bit = np.uint16(1 << features.index(node.feature))
        fails_left = goes_right(node.feature, node.threshold) * bit
        yield from traverse(node.left, features, patterns | fails_left)
        yield from traverse(node.right, features, patterns | (fails_left ^ bit))

    for tree in trees:
        yield from traverse(tree, (), np.zeros(n_rows, np.uint16))


def _build_lookup_tables(
    leaf_values: Sequence[float], pattern_freqs: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each leaf's feature contributions by explained-row pattern, given the background pattern frequencies."""
    get_weights = functools.cache(_build_shapley_weights)
    for value, freqs in zip(leaf_values, pattern_freqs):
        fail_bits, weights = get_weights(len(freqs).bit_length() - 1)
        yield value * (
            weights @ (freqs[:, None] * fail_bits)
            - fail_bits * (weights.T @ freqs)[:, None]
        ).T


def _build_shapley_weights(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of each pattern and the matrix of Shapley weights.

    ``weights[a, b]`` is the contribution of a feature that explained pattern ``a`` passes and background pattern
    ``b`` fails. It is the probability that, in a random permutation of the features on which they differ, this one
    is the last of ``b``'s failing features and precedes all of ``a``'s. By symmetry, a feature that only ``a`` fails
    contributes ``-weights[b, a]``.
    """
    patterns = np.arange(1 << width)
    fail_bits = patterns[:, None] >> np.arange(width) & 1
    n_failed = fail_bits.sum(axis=1)
    counts = range(width + 1)
    probabilities = np.array(
        [[1 / (b * math.comb(a + b, b)) if b else 0.0 for b in counts] for a in counts]
    )
    return fail_bits, np.where(
        patterns[:, None] & patterns, 0.0, probabilities[n_failed[:, None], n_failed]
    )
