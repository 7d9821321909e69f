"""Normalisation and pre-tokenisation for byte-level BPE tokenizers: all the steps before the merges.

Texts are split into units at guaranteed piece boundaries. Most units recur, so their token ids are cached, and only
cache misses are normalised, split into pieces and passed to the piece encoder.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain, islice
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from churnmill.llm.batches import byte_lengths
from churnmill.llm.ragged import run_offsets, run_sums, to_lists
from churnmill.llm.words import SPACES, concat_utf8

MAX_REMEMBERED_UNITS = 500_000
MAX_CACHED_CHARS = 32

# Byte-to-character map of byte-level vocabularies: printable bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_CHARS = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

# The normalisers and pre-tokenisers for which splitting into units is known to be safe.
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_PRETOKENIZERS = (
    [_BYTES | {"use_regex": True}],
    [_WORD_SPLIT, _BYTES | {"use_regex": False}],
)

# With all of them, a run of Latin-1 letters is a single piece, and normalisation changes at most its case.
_PLAIN_WORD = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

PieceEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
Tool = TypeVar("Tool")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def distribute_tokenizer(
    spark: SparkSession, path: str, build: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Broadcast a tokenizer file and return a getter that calls ``build`` on its contents once per worker."""
    spec_json = Path(path).read_text(encoding="utf-8")
    _require_supported(json.loads(spec_json))
    broadcast_state = spark.sparkContext.broadcast({"text": spec_json})

    def get_or_build() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = build(state["text"])
        return state["tool"]

    return get_or_build


def _require_supported(spec: dict) -> None:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    model = spec["model"]
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            step not in _NORMALIZERS
            for step in get_steps(spec["normalizer"], "normalizers")
        )
        or get_steps(spec["pre_tokenizer"], "pretokenizers") not in _PRETOKENIZERS
        or any(
            token[option] for token in spec["added_tokens"] for option in match_options
        )
        or any(
            step["type"] != "ByteLevel"
            for step in get_steps(spec["decoder"], "decoders")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers, with or without word ends, are supported"
        )


class UnitEncoder:
    """Encodes texts with the given piece encoder, matching the tokenizer's output with no special tokens added."""

    def __init__(self, tokenizer: Tokenizer, encode_pieces: PieceEncoder):
        self._encode_pieces = encode_pieces
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._lowers, self._drops_space = self._normalize("A") == "a", not self._split(
            " "
        )
        self._is_plain = re.compile(
            (f"[{SPACES}]*" if self._drops_space else " ?") + _PLAIN_WORD
        ).fullmatch
        self._added = {
            token.content: id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known: dict[str, bytes] = {}

        # A unit boundary falls between two bytes whose masks in these lookup tables share a bit: 1 for whitespace
        # after a visible character, and 2 for punctuation after an ASCII letter.
        chars = [chr(byte) for byte in range(256)]
        token_tails = "".join(token[1:] for token in self._added)
        self._left = bytes(
            (char > " ") + 2 * (char.isascii() and char.isalpha()) for char in chars
        )
        self._right = bytes(
            (
                0
                if char in token_tails
                else (char in SPACES) + 2 * (char in '!"#$%&)*,.:;?')
            )
            for char in chars
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        units, units_per_text = self._cut(texts)
        distinct = units.dictionary_encode()
        encoded = self._recall(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(distinct.indices)
        lengths = run_sums(byte_lengths(encoded), units_per_text) // 4
        return to_lists(
            np.frombuffer(encoded.buffers()[2], np.int32, lengths.sum()), lengths
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data = concat_utf8(texts)
        text_starts = run_offsets(byte_lengths(texts))
        raw, left, right = (
            np.frombuffer(data.translate(table), np.uint8)
            for table in (None, self._left, self._right)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = left[:-1] & right[1:]
        for byte in _MULTIBYTE_SPACE_BYTES:
            is_boundary[2:-1] &= raw[:-2] != byte
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        units = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
        )
        return units, np.diff(np.searchsorted(offsets, text_starts))

    def _recall(self, units: list[str]) -> pa.Array:
        """Return each unit's token ids as packed int32 bytes, encoding only the cache misses."""
        if len(self._known) > MAX_REMEMBERED_UNITS:
            # Evict the newest entries, since the earliest ones include the frequent units.
            self._known = dict(islice(self._known.items(), MAX_REMEMBERED_UNITS // 2))
        encoded = list(map(self._known.get, units))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_units([units[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if len(units[i]) <= MAX_CACHED_CHARS:
                self._known[units[i]] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_units(self, units: list[str]) -> list[bytes]:
        pieces_by_unit = list(map(self._pieces, units))
        pieces = list(chain.from_iterable(pieces_by_unit))
        is_text = np.array([isinstance(piece, str) for piece in pieces], bool)
        lengths = np.ones(len(pieces), np.int64)
        text_ids, lengths[is_text] = self._encode_pieces(
            [piece for piece in pieces if isinstance(piece, str)]
        )
        ids = np.empty(lengths.sum(), np.int32)
        is_text_token = np.repeat(is_text, lengths)
        ids[is_text_token], ids[~is_text_token] = text_ids, [
            pieces[i] for i in np.flatnonzero(~is_text)
        ]
        bounds = (
            4 * run_offsets(lengths)[run_offsets(list(map(len, pieces_by_unit)))]
        ).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]

    def _pieces(self, unit: str) -> list[str | int]:
        """Split a unit into pieces in the byte-level alphabet. Added tokens are returned as their ids."""
        if self._is_plain(unit):
            word = unit.lstrip() if self._drops_space else unit
            word = word.lower() if self._lowers else word
            is_ascii_word = word.isascii() and word[0] != " "
            return [
                (
                    word
                    if is_ascii_word
                    else word.encode().decode("latin-1").translate(BYTE_CHARS)
                )
            ]
        pieces = []
        for i, part in enumerate(self._added_pattern.split(unit)):
            pieces += (
                [self._added[part]]
                if i % 2
                else [piece for piece, _ in self._split(self._normalize(part))]
            )
        return pieces
