"""Word tokenization for batches of text, and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from churnmill.llm.batches import byte_lengths
from churnmill.llm.ragged import run_offsets, concat_ranges, run_sums

SPACES = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_SPACE = bytes(chr(byte) not in SPACES for byte in range(256))

# Odd 64-bit constants: the increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, salts: np.ndarray | None = None) -> np.ndarray:
    """Mix the bits of 64-bit integers. Equal values give equal results only if their salts are equal."""
    mixed = values.astype(np.uint64)
    if salts is not None:
        mixed += salts.astype(np.uint64) * GOLDEN_RATIO_64
    for multiplier in MULTIPLIERS:
        mixed ^= mixed >> 30
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct values in order of appearance. Return each element's code and each code's first index."""
    codes = pd.factorize(hashes)[0]
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def concat_utf8(texts: pa.Array) -> bytes:
    """Concatenate the UTF-8 bytes of ``texts``, which must not contain nulls."""
    list_array = pa.LargeListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.large_binary())
    )
    return pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0].as_py()


def rabin_karp(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = MULTIPLIERS[0],
) -> np.ndarray:
    """Compute each word span's polynomial hash modulo 2**64, using prefix sums for constant time per span."""

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes), factor, np.uint64))

    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers(base), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers(pow(base, -1, 2**64))[
        starts
    ]


@dataclass(frozen=True)
class Words:
    """A tokenized batch: newline-terminated texts concatenated in ``data``, with the byte offsets of their words.

    ``text_starts`` has one more element than there are texts, ``starts`` and ``ends`` have one per word, and
    ``counts`` holds the word count of each text.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: bytes = NOT_SPACE) -> "Words":
        """Tokenize texts into runs of bytes that ``word_byte_mask`` maps to 1. A null text has no words."""
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data = concat_utf8(terminated_texts)
        text_starts = run_offsets(byte_lengths(terminated_texts))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_byte_mask), bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            text_starts,
            starts,
            ends,
            np.diff(np.searchsorted(starts, text_starts)),
        )

    @property
    def firsts(self) -> np.ndarray:
        """The word offset of each text within the batch."""
        return run_offsets(self.counts)[:-1]

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.span_hashes(self.starts, self.ends - self.starts)

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span of ``data``, reading eight bytes at a time."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)], lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = (
            blocks[starts[span_idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += run_sums(mix64(extra_blocks, -offsets), n_extra_blocks)
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word sliding window within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.firsts, counts), counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and their count per text. A text of 1 to ``width`` words forms a single shingle."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.firsts, counts)
        return (
            rabin_karp(
                self.hashes(),
                starts,
                starts + np.repeat(np.minimum(self.counts, width), counts),
            ),
            counts,
        )


def distinct_per_run(
    hashes: np.ndarray, run_ids: np.ndarray, n_runs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes deduplicated within each run, and their count per run. ``run_ids`` must be ascending."""
    first_indices = factorize(mix64(hashes, run_ids))[1]
    return hashes[first_indices], np.bincount(run_ids[first_indices], minlength=n_runs)
