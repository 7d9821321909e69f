"""Per-task block comparison for the Jaccard join: filter group pairs, expand them to members and verify those."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnmill.llm.batches import Columns
from churnmill.llm.ragged import run_indices

# Maximum number of columns (shingles) in the binary matrices that are multiplied to count overlaps.
MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Block:
    """Columnar prefix groups: a size and prefix per group, and a group index and shared shingles per member."""

    sizes: np.ndarray
    prefixes: pa.ListArray
    group_nos: np.ndarray
    nodes: np.ndarray
    copies: np.ndarray
    shingles: pa.ListArray

    @classmethod
    def of(cls, groups: pa.StructArray) -> "Block":
        """Build a block from (size, prefix, members) structs, where each member is (node, copies, shingles)."""
        sizes, prefixes, members = groups.flatten()
        nodes, copies, shingles = members.flatten().flatten()
        group_indices = run_indices(members.value_lengths().to_numpy())
        return cls(
            sizes.to_numpy(),
            prefixes,
            group_indices,
            nodes.to_numpy(),
            copies.to_numpy(),
            shingles,
        )


def link_blocks(left: Block, other: Block | None, threshold: Fraction) -> Columns:
    """Find the links between two blocks, or within ``left`` if ``other`` is None.

    For each linked member, returns its node, the minimum node these links connect it to, and the number of
    documents it links to directly.
    """
    right, (numerator, denominator) = other or left, threshold.as_integer_ratio()
    size_mask = (
        np.minimum.outer(left.sizes, right.sizes) * denominator
        >= np.maximum.outer(left.sizes, right.sizes) * numerator
    )
    group_pairs = size_mask & (_overlaps(left.prefixes, right.prefixes) > 0)

    candidates = group_pairs[left.group_nos][:, right.group_nos]
    if other is None:
        candidates = np.triu(candidates, 1)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    intersection = _overlaps(left.shingles.take(rows), right.shingles.take(columns))
    union = (
        np.add.outer(
            left.sizes[left.group_nos[rows]], right.sizes[right.group_nos[columns]]
        )
        - intersection
    )
    adjacency = candidates[rows][:, columns] & (
        intersection * denominator >= union * numerator
    )

    nodes = left.nodes[rows], right.nodes[columns]
    n_links = np.concatenate(
        [adjacency @ right.copies[columns], left.copies[rows] @ adjacency]
    )
    return [
        column[n_links > 0]
        for column in (
            np.concatenate(nodes),
            _component_roots(adjacency, *nodes),
            n_links,
        )
    ]


def _overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes between the sets in ``left`` and ``right``."""
    common = pc.unique(left.flatten().filter(pc.is_in(left.flatten(), right.flatten())))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _incidence_matrices(left, common), _incidence_matrices(right, common)
    ):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _incidence_matrices(sets: pa.ListArray, elements: pa.Array) -> Iterator[np.ndarray]:
    """Yield the binary set-by-element incidence matrix in chunks of at most ``MATRIX_COLUMNS`` columns."""
    rows = run_indices(sets.value_lengths().to_numpy())
    columns = pc.index_in(sets.flatten(), elements)
    chunk_indices, columns = np.divmod(columns.fill_null(-1).to_numpy(), MATRIX_COLUMNS)
    for chunk_index, start in enumerate(range(0, len(elements), MATRIX_COLUMNS)):
        matrix = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, len(elements) - start)), np.float32
        )
        matrix[
            rows[chunk_indices == chunk_index], columns[chunk_indices == chunk_index]
        ] = 1
        yield matrix


def _component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable label for each row, then each column, of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        updated_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(updated_left, left):
            return np.concatenate([left, right])
        left = updated_left
