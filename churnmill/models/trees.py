"""Decision trees represented as nested tuples, with SQL and NumPy evaluators."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from churnmill.functions.sql_text import Scalar, literal


class Split(NamedTuple):
    """An internal node. Rows with ``feature <= threshold`` go left. Leaves are plain floats."""

    feature: str
    threshold: float
    left: "Split | float"
    right: "Split | float"


Tree = Split | float

# Maps a feature and threshold to a mask over the batch: 1 for rows that go right, otherwise 0.
Comparison = Callable[[str, float], np.ndarray]


def nodes(tree: Tree, path: str = "") -> Iterator[tuple[str, Tree]]:
    """Yield ``(path, node)`` pairs in preorder, encoding the path from the root as ``L`` and ``R`` steps."""
    yield path, tree
    if isinstance(tree, Split):
        yield from nodes(tree.left, path + "L")
        yield from nodes(tree.right, path + "R")


def iter_splits(tree: Tree) -> Iterator[Split]:
    """Iterate over the internal nodes."""
    return (node for _, node in nodes(tree) if isinstance(node, Split))


def tree_from_lists(tree: list | float) -> Tree:
    """Deserialize a tree from its nested-list JSON representation."""
    if not isinstance(tree, list):
        return tree
    feature, threshold, left, right = tree
    return Split(feature, threshold, tree_from_lists(left), tree_from_lists(right))


def tree_sql(
    tree: Tree,
    feature_exprs: Mapping[str, str],
    leaf_fn: Callable[[str, float], Scalar] = lambda path, value: value,
) -> str:
    """Compile a tree to SQL that returns ``leaf_fn(path, value)`` for each row's leaf, by default the leaf value."""

    def compile_node(node: Tree, path: str) -> str:
        if not isinstance(node, Split):
            return literal(leaf_fn(path, node))
        goes_left = f"{feature_exprs[node.feature]} <= {literal(node.threshold)}"
        return f"IF({goes_left}, {compile_node(node.left, path + 'L')}, {compile_node(node.right, path + 'R')})"

    return compile_node(tree, "")


def leaf_values(tree: Tree, goes_right: Comparison) -> np.ndarray:
    """Return the leaf value for each row in a batch.

    Evaluation is vectorized and branchless: each node combines its children's leaf indices using small-integer
    arithmetic over the whole batch, which is many times faster than per-row traversal.
    """
    leaves: list[float] = []
    leaf_indices = _assign_leaf_indices(tree, goes_right, leaves)
    return np.array(leaves).take(leaf_indices, mode="wrap")


def _assign_leaf_indices(
    node: Tree, goes_right: Comparison, leaves: list[float]
) -> np.ndarray:
    """Append the subtree's leaf values to ``leaves`` and return each row's index into that list.

    A recursive closure would create a reference cycle, retaining every scored batch until the next garbage collection.
    """
    if not isinstance(node, Split):
        leaves.append(node)
        return (np.uint8 if len(leaves) <= 256 else np.uint32)(len(leaves) - 1)
    feature, threshold, left, right = node
    left = _assign_leaf_indices(left, goes_right, leaves)
    return left + goes_right(feature, threshold) * (
        _assign_leaf_indices(right, goes_right, leaves) - left
    )
