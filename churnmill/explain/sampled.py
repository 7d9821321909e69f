"""Model-agnostic Shapley values, estimated by sampling feature permutations.

A walk starts from a background row and substitutes the explained row's features one at a time, recording each
feature's marginal contribution (Strumbelj and Kononenko, 2014). Every background row starts the same number of
walks, so a row's values sum exactly to its prediction minus the mean background prediction. Perturbed rows are
materialized only within a task's batch.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import double_array
from churnmill.models.classifier import Predictor
from churnmill.operators.frames import collect_bounded
from churnmill.operators.matrices import map_matrix

BACKGROUND_SIZE = 100
BACKGROUND_SEED = 42
MAX_BACKGROUND = 10_000

# Maximum perturbed rows per predictor call, sized to fit in the CPU cache.
MAX_PERTURBED_ROWS = 5_000
# Call overhead dominates up to this batch size, so all perturbations of a row are scored in one call.
SMALL_BATCH_ROWS = 16


def sampled_shapley(
    predictor: Predictor, background_df: DataFrame, walks: int = 100, seed: int = 0
) -> Column:
    """Return an array column of estimated Shapley values, in the order of the predictor's signature.

    ``walks`` is the number of permutations, rounded up to a multiple of the background size. The error shrinks
    with its square root.
    """
    vector = F.expr(double_array(predictor.signature))
    background_rows = collect_bounded(
        background_df.select(vector), MAX_BACKGROUND, "background rows"
    )
    # Sort so that each row gets the same permutations regardless of collection order.
    baselines = np.array(
        sorted((row[0] for row in background_rows), key=repr), dtype=float
    )
    baselines = baselines.repeat(math.ceil(walks / max(len(baselines), 1)), axis=0)
    perms = np.random.default_rng(seed).random(baselines.shape).argsort(axis=-1)

    def compute_attributions(batch: np.ndarray) -> np.ndarray:
        if len(batch) <= SMALL_BATCH_ROWS:
            return np.stack(
                [_attribute_row(predictor, row, baselines, perms) for row in batch]
            )
        chunks = map(
            np.asfortranarray,
            np.array_split(batch, math.ceil(len(batch) / MAX_PERTURBED_ROWS)),
        )
        return np.concatenate(
            [_attribute_batch(predictor, chunk, baselines, perms) for chunk in chunks]
        )

    return map_matrix(compute_attributions, vector)


def _attribute_batch(
    predictor: Predictor, batch: np.ndarray, baselines: np.ndarray, perms: np.ndarray
) -> np.ndarray:
    """Estimate Shapley values for a batch, substituting one feature across all rows per predictor call."""
    contributions = np.zeros_like(batch)
    perturbed = np.empty_like(batch)
    for baseline, perm in zip(baselines, perms, strict=True):
        perturbed[:] = baseline
        before = np.array(predictor.predict(perturbed), dtype=float)
        for feature in perm:
            perturbed[:, feature] = batch[:, feature]
            after = np.array(predictor.predict(perturbed), dtype=float)
            contributions[:, feature] += after - before
            before = after
    return contributions / len(baselines)


def _attribute_row(
    predictor: Predictor, row: np.ndarray, baselines: np.ndarray, perms: np.ndarray
) -> np.ndarray:
    """Estimate Shapley values for one row, scoring all of its perturbations in a single predictor call."""
    ranks = perms.argsort(axis=1)
    coalition_mask = ranks[:, None, :] < np.arange(len(row) + 1)[None, :, None]
    perturbed = np.where(coalition_mask, row, baselines[:, None, :]).reshape(
        -1, len(row)
    )
    predictions = np.array(predictor.predict(perturbed), dtype=float).reshape(
        len(baselines), -1
    )
    return np.take_along_axis(np.diff(predictions), ranks, axis=1).mean(axis=0)
