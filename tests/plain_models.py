"""Naive reference implementations used to verify the library's distributed computations."""

import math

import numpy as np
import pandas as pd
from churnmill.models.classifier import Classifier
from churnmill.models.trees import Split, Tree


def prepared(model: Classifier, record: dict) -> dict:
    """Return a record's features after applying the model's imputation and scaling."""
    values = {}
    for name in model.inputs:
        value = (
            model.fill_values.get(name, math.nan)
            if pd.isna(record[name])
            else record[name]
        )
        mean, std = model.scales.get(name, (0, 1))
        values[name] = (value - mean) / std if std else 0.0
    return values


def find_leaf(tree: Tree, values: dict) -> tuple[str, float]:
    """Return the path and value of the leaf that a record reaches."""
    path = ""
    while isinstance(tree, Split):
        path, tree = (
            (path + "L", tree.left)
            if values[tree.feature] <= tree.threshold
            else (path + "R", tree.right)
        )
    return path, tree


def reference_margin(model: Classifier, record: dict) -> float:
    """Compute the margin for one record, or NaN if a feature is still missing after imputation."""
    values = prepared(model, record)
    if any(map(math.isnan, values.values())):
        return math.nan
    linear = sum(weight * values[name] for name, weight in model.weights.items())
    return (
        model.intercept
        + linear
        + sum(find_leaf(tree, values)[1] for tree in model.trees)
    )


def reference_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, or NaN if there are no pairs."""
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else math.nan


def reference_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    """Compute the support-weighted F1 score over both classes."""
    total = 0.0
    for label in (0, 1):
        actual = labels == label
        predicted = predictions == label
        total += (
            actual.mean()
            * 2
            * (actual & predicted).sum()
            / max(actual.sum() + predicted.sum(), 1)
        )
    return total


def reference_tree_correct_count(
    features: np.ndarray, labels: np.ndarray, depth: int
) -> int:
    """Count the rows classified correctly by a decision tree that greedily minimizes Gini impurity."""

    def impurity(left_mask: np.ndarray) -> float:
        return sum(
            len(child) * child.var()
            for child in (labels[left_mask], labels[~left_mask])
        )

    splits = (
        [column <= value for column in features.T for value in np.unique(column)[:-1]]
        if depth
        else []
    )
    if not splits:
        return max(labels.sum(), len(labels) - labels.sum())
    left_mask = min(splits, key=impurity)
    return sum(
        reference_tree_correct_count(features[mask], labels[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )
