"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) that stores the token ids of one shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The rank directory has one 32-bit count per block of this many bits: a sixteenth of the plane's size.
BLOCK_BITS = 512
# Sequences are reordered in chunks small enough to fit in the CPU cache.
CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class BitPlane:
    """A little-endian bit vector of ``length`` bits, padded to a block boundary with at least one zero."""

    data: bytes
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a bit plane."""
        n_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def _blocks(self) -> np.ndarray:
        return np.frombuffer(self.data, "<u8").reshape(-1, BLOCK_BITS // 64)

    @cached_property
    def _directory(self) -> np.ndarray:
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.uint32)
        return popcounts.cumsum(dtype=np.uint32) - popcounts

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(np.bitwise_count(self._blocks).sum())

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.data, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        widths = np.clip(offset[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64).astype(
            np.uint64
        )
        return self._directory[block] + np.bitwise_count(
            self._blocks[block] << 64 - widths
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        positions = np.zeros(len(ranks), np.int64)
        for shift in reversed(range(self.length.bit_length())):
            candidates = np.minimum(positions + (1 << shift), self.length)
            n_ones = self.rank(candidates)
            positions = np.where(
                (n_ones if bit else candidates - n_ones) <= ranks, candidates, positions
            )
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions to the next plane, which orders this plane's zeros before its ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.zeros + n_ones, positions - n_ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids stored as bit planes, most significant first. Each is stably sorted by the previous bit."""

    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        max_id, planes = int(ids.max(initial=1)), []
        ids = ids.astype(np.min_scalar_type(max_id))
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & 1 << shift) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                partitioned_ids = np.empty_like(ids)
                for chunk, positions, destination in _stable_partition_moves(bits):
                    ids[chunk].take(
                        positions, out=partitioned_ids[destination], mode="clip"
                    )
                ids = partitioned_ids
        return cls(planes)

    def to_array(self) -> np.ndarray:
        """Decode the whole sequence in linear time per plane."""
        ids = (
            self.planes[-1]
            .bits()
            .astype(np.min_scalar_type((1 << len(self.planes)) - 1))
        )
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            ids[plane.zeros :] |= 1 << shift
            restored_ids = np.empty_like(ids)
            for chunk, positions, source in _stable_partition_moves(plane.bits()):
                restored_ids[chunk][positions] = ids[source]
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = (
                np.frombuffer(plane.data, np.uint8)[positions >> 3] >> (positions & 7)
                & 1
            )
            ids = 2 * ids + bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of ``token_id``."""
        return len(self._bottom(token_id))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.array(self._bottom(token_id), np.int64)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom(self, token_id: int) -> range:
        """Return the contiguous range that ``token_id`` occupies after descending through every plane."""
        if token_id >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.planes[0].length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, token_id >> shift & 1)
        return range(*bounds)


def _stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source chunk, positions within the chunk, destination slice) for a stable partition by ``bits``."""
    cursors = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), CHUNK_SIZE):
        chunk = slice(start, start + CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            positions = mask.nonzero()[0]
            yield chunk, positions, slice(cursors[bit], cursors[bit] + len(positions))
            cursors[bit] += len(positions)
