"""BPE encoding by forced-boundary splitting, and decoding.

A merge cannot join two bytes that are never adjacent in any vocabulary token, so every such position is a safe
split point. The resulting fragments are merged independently, vectorized across the batch with one merge per
fragment per iteration. Concatenating their tokens is equivalent to encoding the whole text. No shuffle is needed.
"""

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnmill.llm.batches import (
    Columns,
    make_batch_builder,
    select_id_and_text,
    map_texts,
    slice_by_size,
)
from churnmill.llm.pretokenizer import BYTE_CHARS, UnitEncoder, distribute_tokenizer
from churnmill.llm.ragged import from_lists, run_offsets, run_sums, to_lists

# Longer fragments are merged individually with a heap, so that a single outlier cannot prolong the vectorized loop.
SHORT_FRAGMENT = 48
DECODE_SLICE_IDS = 500_000


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each ``text`` in full with the byte-level BPE tokenizer from a ``tokenizers`` JSON file.

    Returns one row per input row with ``doc_id`` and ``ids``, plus the round-tripped ``decoded`` text if
    ``with_decoded`` is set. The ids match the library's output without added special tokens, truncation or padding.
    A special token that appears in the text is encoded as its id. Among equal pairs, the leftmost merges first.

    Null text is treated as empty and produces no ids. Null and duplicate ``doc_id`` values pass through. Other
    columns are ignored, and empty input returns an empty result.
    """
    get_codec = distribute_tokenizer(docs.sparkSession, tokenizer_path, Codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = get_codec().encode(batch["text"])
        return (
            [batch["doc_id"], ids, get_codec().decode(ids)]
            if with_decoded
            else [batch["doc_id"], ids]
        )

    return map_texts(
        select_id_and_text(docs),
        encode_batch,
        "doc_id long, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, and return ``doc_id`` and the ``decoded`` text.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = distribute_tokenizer(df.sparkSession, tokenizer_path, Codec)
    schema = "doc_id long, decoded string"
    make_batch = make_batch_builder(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                from_lists(batch["ids"])[1], DECODE_SLICE_IDS
            ):
                yield make_batch(
                    [
                        batch["doc_id"][row_slice],
                        get_codec().decode(batch["ids"][row_slice]),
                    ]
                )

    ids_df = df.selectExpr("bigint(doc_id) AS doc_id", "array_compact(ids) AS ids")
    return ids_df.mapInArrow(decode_batches, schema)


class Codec:
    """Encoder and decoder built from the JSON contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode = UnitEncoder(
            tokenizer, Merges(json.loads(tokenizer_json)["model"]).encode
        ).encode
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self._is_byte_level = tokenizer.decoder is not None
        self._tokens = pa.array(
            map(_token_bytes if self._is_byte_level else str.encode, tokens),
            pa.binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, join the tokens with spaces."""
        ids, lengths = from_lists(id_lists)
        is_known = (ids >= 0) & (ids < len(self._tokens))
        tokens = to_lists(self._tokens.take(ids[is_known]), run_sums(is_known, lengths))
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ]
        )


class Merges:
    """The merge table of a BPE model, and the byte pairs that occur inside its tokens."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._byte_of = np.zeros(ord(max(BYTE_CHARS)) + 1, np.uint8)
        self._byte_of[[ord(char) for char in BYTE_CHARS]] = range(256)
        self._inner, self._final = (
            np.array([vocabulary[char + end] for char in BYTE_CHARS])
            for end in ("", suffix)
        )

        data, lengths = self._bytes(
            [token.removesuffix(suffix) for token in vocabulary]
        )
        right_indices = np.setdiff1d(np.arange(len(data)), run_offsets(lengths))
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[right_indices - 1], data[right_indices]] = True

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )
        self._pairs, self._ranks = pd.Index(list(self._rank_of)), np.array(
            [*self._rank_of.values(), len(pairs)]
        )

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each piece. Pieces must be non-empty."""
        data, lengths = self._bytes(pieces)
        offsets = run_offsets(lengths)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        sizes = np.diff(boundaries)
        for start, size in zip(
            boundaries[:-1][sizes > SHORT_FRAGMENT], sizes[sizes > SHORT_FRAGMENT]
        ):
            symbols[start : start + size] = self._merge_one(
                symbols[start : start + size].tolist()
            )
        self._merge_all(
            symbols,
            np.flatnonzero(np.repeat(sizes <= SHORT_FRAGMENT, sizes)),
            is_boundary,
        )
        return symbols[symbols >= 0], run_sums(symbols >= 0, lengths)

    def _bytes(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chars = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        return self._byte_of[chars], np.array(list(map(len, pieces)), np.int64)

    def _merge_all(
        self, symbols: np.ndarray, positions: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Merge all fragments at ``positions`` in place, vectorized. The right symbol of a merged pair becomes -1."""
        while len(positions):
            active = symbols[positions]
            starts = np.flatnonzero(is_boundary[positions])
            ranks = self._ranks[
                self._pairs.get_indexer(active << 32 | np.roll(active, -1))
            ]
            ranks[starts - 1] = len(self._merged)
            best_ranks, idx = np.divmod(
                np.minimum.reduceat(
                    ranks * len(active) + np.arange(len(active)), starts
                ),
                len(active),
            )
            can_merge = best_ranks < len(self._merged)
            best_ranks = best_ranks[can_merge]
            idx = idx[can_merge]
            symbols[positions[idx]], symbols[positions[idx + 1]] = (
                self._merged[best_ranks],
                -1,
            )
            is_active = np.repeat(can_merge, np.diff(starts, append=len(active)))
            is_active[idx + 1] = False
            positions = positions[is_active]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one fragment in O(n log n) time, marking removed symbols with -1 as ``_merge_all`` does."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if pos >= 0 and next_pos[pos] < end
                else None
            )

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            best_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == best_rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[best_rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return symbols


def _token_bytes(token: str) -> bytes:
    """Convert a token to raw bytes. Added tokens with characters outside ``BYTE_CHARS`` are encoded as UTF-8."""
    byte_values = [BYTE_CHARS.find(char) for char in token]
    return token.encode() if -1 in byte_values else bytes(byte_values)
