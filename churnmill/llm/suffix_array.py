"""Find substrings shared by distinct pages, using a suffix array over their concatenated token streams."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from churnmill.llm.ragged import run_offsets, run_indices, concat_ranges
from churnmill.llm.words import mix64, rabin_karp


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` non-negative symbols, using prefix doubling (Manber and Myers, 1993).

    Returns the sorted start positions (ties broken by position) and a mask of the suffixes that share ``depth``
    symbols with their predecessor. No deeper sort is needed, as a longer repeat is a chain of overlapping shorter ones.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        prefix_length += step
        order = np.argsort(keys, stable=prefix_length == depth)
        is_tied = np.diff(keys[order], prepend=0) == 0
        if prefix_length == depth:
            return order, is_tied
        ranks[order] = np.cumsum(~is_tied)


def window_counts(
    tokens: np.ndarray, page_lengths: np.ndarray, width: int, is_counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct ``width``-token window's hash and how many counted pages contain it, even if 0 or 1."""
    ends = page_lengths.cumsum()
    # Append a unique separator to each page so that matches cannot cross page boundaries.
    stream = np.insert(pd.factorize(tokens)[0] + len(ends), ends, np.arange(len(ends)))
    order, is_tied = suffix_array(stream, width)

    window_idx = np.cumsum(~is_tied) - 1
    page_idx = run_indices(page_lengths + 1)[order]
    is_new_page = ~is_tied | (np.diff(page_idx, prepend=-1) != 0)
    starts = (order - page_idx)[~is_tied]
    is_full_window = starts + width <= ends[page_idx[~is_tied]]
    counts = np.bincount(
        window_idx[is_new_page & is_counted[page_idx]], minlength=len(starts)
    )
    return _window_hashes(tokens, starts[is_full_window], width), counts[is_full_window]


def count_sharing_pages(
    tokens: np.ndarray,
    page_lengths: np.ndarray,
    min_tokens: int,
    totals: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """For each token, return the maximum page count of any substring of at least ``min_tokens`` that covers it.

    For a subset of pages, pass the ``window_counts`` of all pages as ``totals``. Single-page windows may be omitted.
    """
    hashes, counts = totals or window_counts(
        tokens, page_lengths, min_tokens, np.ones(len(page_lengths), bool)
    )
    starts = concat_ranges(
        run_offsets(page_lengths)[:-1], np.maximum(page_lengths - min_tokens + 1, 0)
    )
    hash_idx = pc.index_in(
        _window_hashes(tokens, starts, min_tokens), pa.array(hashes)
    ).fill_null(len(counts))
    counts_by_start = np.ones(len(tokens), np.int64)
    counts_by_start[starts] = np.append(counts, 1)[hash_idx.to_numpy()]
    max_counts = counts_by_start.copy()
    for shift in range(1, min_tokens):
        np.maximum(max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:])
    return max_counts


def _window_hashes(tokens: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return rabin_karp(mix64(tokens), starts, starts + width).view(np.int64)
