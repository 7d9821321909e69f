"""Pack parsed pages into bounded-size shards, one per row, so later passes avoid re-parsing or shuffling the text."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.llm.batches import (
    Columns,
    make_batch_builder,
    byte_lengths,
    limit_arrow_batches,
    slice_by_size,
)
from churnmill.llm.html_blocks import read_blocks
from churnmill.llm.ragged import run_offsets, run_indices, run_sums
from churnmill.llm.words import Words, mix64

# Each page counts as at least this many bytes, so one limit caps both a shard's page count and its size.
PAGE_BYTES = 32 * 1024
# Consecutive shards share an address (bucket key) to avoid one file per shard. A task loads one address at a time.
SHARDS_PER_ADDRESS = 8

_BLOCK_DTYPE = np.dtype(
    [("slot", "<u4"), ("is_furniture", "?"), ("level", "i1")]
    + [(name, "<i4") for name in ("depth", "shared_depth", "n_words", "n_chars")]
)
_SHARD_SCHEMA = (
    "page_ids array<long>, urls array<string>, sites array<long>, contents array<binary>, per_page array<long>, "
    "layout binary, text binary"
)


class Shard:
    """A row from ``pack_pages``, together with the side input rows for its address (``sent``).

    Duplicate page indices come from the ``copies`` column of the side inputs or, without side inputs, of the row.
    ``blocks`` has one record per block. Slots and tokens are salted with the site, so they never match across hosts.
    """

    def __init__(self, row: pa.StructScalar, side_inputs: pa.Table | None = None):
        self.row = row
        self.sites = row["sites"].values.to_numpy()
        self.per_page = row["per_page"].values.to_numpy()
        self.blocks, self.page_nos = np.frombuffer(
            _decompress(row["layout"]), _BLOCK_DTYPE
        ), run_indices(self.per_page)
        self.slots = mix64(self.blocks["slot"], self.sites[self.page_nos]).view(
            np.int64
        )
        self.sent = side_inputs
        duplicate_indices = (
            (row["copies"].as_py() or [])
            if side_inputs is None
            else self.array("copies")
        )
        self.is_original = ~np.isin(np.arange(len(self.sites)), duplicate_indices)

    @classmethod
    def each(
        cls, batch: pa.RecordBatch | pa.Table, side_inputs: pa.Table | None = None
    ) -> Iterator["Shard"]:
        """Iterate over the shards in a batch, one per row."""
        return (cls(row, side_inputs) for row in batch.to_struct_array())

    def received(self, col_name: str) -> pa.ChunkedArray:
        """Flatten a list column across this shard's side input rows. Null lists are treated as empty."""
        matches_shard = pc.equal(self.sent["shard"], self.row["shard"]).fill_null(True)
        return pc.list_flatten(self.sent[col_name].filter(matches_shard))

    def array(self, col_name: str) -> np.ndarray:
        """Return the result of ``received`` as a NumPy array."""
        return self.received(col_name).to_numpy()

    def texts(self) -> list[str]:
        """Return the text of each block."""
        return _decompress(self.row["text"]).decode().split("\n")[:-1]

    def tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes of all words and block boundaries, the token count per page, and a mask of word tokens."""
        offsets = run_offsets(self.blocks["n_words"])
        boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        word_hashes = Words.of(pa.array([_decompress(self.row["text"])])).hashes()
        tokens = np.insert(
            word_hashes,
            boundaries,
            np.column_stack([self.slots, ~self.slots]).ravel().view(np.uint64),
        )
        lengths = run_sums(self.blocks["n_words"] + 2, self.per_page)
        is_word = np.insert(np.ones(len(word_hashes), bool), boundaries, False)
        return tokens ^ np.repeat(self.sites, lengths).view(np.uint64), lengths, is_word


def pack_pages(pages: DataFrame, shard_pages: int) -> DataFrame:
    """Parse rows of ``page_id``, ``url``, ``site`` and ``html`` into shards. Materialize them for stable shard ids."""
    limit_arrow_batches(pages.sparkSession)
    make_batch = make_batch_builder(_SHARD_SCHEMA)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                np.maximum(byte_lengths(batch["html"]), PAGE_BYTES),
                shard_pages * PAGE_BYTES,
            ):
                yield make_batch([[value] for value in _pack_shard(batch[row_slice])])

    return with_address(
        pages.mapInArrow(pack_batches, _SHARD_SCHEMA).withColumn(
            "shard", F.monotonically_increasing_id()
        )
    )


def with_address(df: DataFrame) -> DataFrame:
    """Add ``address``, the 32-bit bucket key derived from each row's ``shard``."""
    return df.withColumn(
        "address", F.expr(f"int(xxhash64(shard DIV {SHARDS_PER_ADDRESS}) >> 32)")
    )


def map_shards(
    shards: DataFrame,
    side_inputs: Sequence[DataFrame],
    func: Callable[[Shard], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup the shards with ``side_inputs`` by address and return the output of ``func`` for each shard.

    A side input row applies to one ``shard``, or to every shard at its ``address`` if its table has no ``shard``
    column. When the shards are bucketed by address, only the side inputs are shuffled.
    """
    make_batch = make_batch_builder(schema)
    combined_inputs = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        side_inputs,
    )

    def process_cogroup(shard_rows: pa.Table, side_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [make_batch(func(shard)) for shard in Shard.each(shard_rows, side_rows)]
        )

    return (
        shards.groupBy("address")
        .cogroup(combined_inputs.groupBy("address"))
        .applyInArrow(process_cogroup, schema)
    )


def _pack_shard(pages: pa.RecordBatch) -> tuple:
    content_hashes = []
    blocks_per_page = []
    layouts = []
    texts = []
    for blocks in map(read_blocks, pages["html"].to_pylist()):
        # Block text is trimmed and has a single space between words, so counting spaces gives the word count.
        records = [
            (*metadata, text.count(" ") + bool(text), len(text))
            for text, *metadata in blocks
        ]
        layouts.append(np.array(records, _BLOCK_DTYPE).tobytes())
        texts.append("".join(f"{block.text}\n" for block in blocks).encode())
        content_hashes.append(blake2b(layouts[-1] + texts[-1], digest_size=16).digest())
        blocks_per_page.append(len(blocks))
    keys = [pages[name].to_pylist() for name in ("page_id", "url", "site")]
    return (
        *keys,
        content_hashes,
        blocks_per_page,
        _compress(b"".join(layouts)),
        _compress(b"".join(texts)),
    )


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.Codec("zstd", 3).compress(data, asbytes=True)


def _decompress(compressed: pa.BinaryScalar) -> bytes:
    data = compressed.as_py()
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8]), asbytes=True)
