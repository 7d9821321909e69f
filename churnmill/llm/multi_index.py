"""Learned binary codes and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from dataclasses import dataclass

import numpy as np

from churnmill.llm.ragged import run_offsets, concat_ranges

SUBSTRING_BITS = 16
ROTATION_STEPS = 20


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors as binary codes by subtracting ``centre``, applying ``rotation`` and taking the signs."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int = 0) -> "Quantizer":
        """Fit a quantizer using iterative quantisation (Gong and Lazebnik, 2011).

        Rotates the principal axes to minimise the quantisation error. With more bits than dimensions, the vectors
        are rotated into a space with one dimension per bit.
        """
        centre = np.median(sample, axis=0)
        centred = sample - centre
        centred /= np.maximum(
            np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -bits:]
        projected = centred @ principal_axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(principal_axes.shape[1], bits))
        )
        for _ in range(ROTATION_STEPS):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(centre, principal_axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.int64
        )


class SubstringTables:
    """One lookup table per 16-bit substring of the codes, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        substrings = codes.view(np.uint16)
        self._bases = np.arange(substrings.shape[1]) << SUBSTRING_BITS
        keys = (substrings + self._bases).ravel()
        self._rows = (np.argsort(keys) // len(self._bases)).astype(np.int32)
        self._counts = np.bincount(
            keys, minlength=len(self._bases) << SUBSTRING_BITS
        ).astype(np.int32)
        self._starts, self._is_filled = (
            run_offsets(self._counts).astype(np.int32),
            self._counts > 0,
        )
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._flips = [
            np.flatnonzero(popcounts == n_flips)
            for n_flips in range(SUBSTRING_BITS + 1)
        ]

    def nearest(self, code: np.ndarray, min_rows: int) -> np.ndarray:
        """Return the indices of all rows within the smallest Hamming radius containing at least ``min_rows`` rows.

        Returns every row if the index has fewer than ``min_rows``.

        Once all m tables have been probed with fewer than s bit flips, and t of them with s flips, any unseen code
        differs in at least m * s + t bits. Probing stops as soon as this lower bound exceeds the radius, which
        shrinks as codes are found.
        """
        keys = code.view(np.uint16) + self._bases
        kth = min(min_rows, len(self._codes)) - 1
        radius = SUBSTRING_BITS * len(keys)
        distances = np.full(len(self._codes), radius + 1, np.int32)
        is_seen = np.zeros(len(self._codes), bool)
        for n_flips, flip_masks in enumerate(self._flips):
            if radius < len(keys) * n_flips:
                break
            probes = (
                keys[: radius - len(keys) * n_flips + 1, None] ^ flip_masks
            ).ravel()
            probes = probes.compress(self._is_filled.take(probes))
            was_seen = is_seen.copy()
            is_seen[
                self._rows.take(
                    concat_ranges(self._starts.take(probes), self._counts.take(probes))
                )
            ] = True
            new_rows = np.flatnonzero(is_seen > was_seen)
            distances[new_rows] = hamming(self._codes.take(new_rows, axis=0), code)
            candidate_distances = distances[distances <= radius]
            if len(candidate_distances) > kth:
                radius = int(np.partition(candidate_distances, kth)[kth])
        return np.flatnonzero(distances <= radius)


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``code`` to each row of ``codes``."""
    word_distances = (
        np.bitwise_count((words ^ word).view(np.uint64))
        for words, word in zip(codes.T, code)
    )
    return sum(word_distances, np.zeros(len(codes), np.int32))


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
