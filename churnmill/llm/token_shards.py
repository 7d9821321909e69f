"""Store a corpus as a single stream of token ids, in shards that can be queried without decoding them.

``<folder>/shards`` has one Zstandard-compressed Parquet file per shard. Its single row holds the shard's
``doc_ids``, their ``lengths`` and the bit ``planes`` of its wavelet matrix. ``<folder>/parts`` records the stream
offset of each write partition; it is written last, so a folder without it is incomplete. All I/O goes through
Spark, so any storage backend works and a failed task leaves no orphan files.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnmill.llm.batches import (
    Columns,
    make_batch_builder,
    select_id_and_text,
    slice_by_size,
    slice_text_batches,
)
from churnmill.llm.pretokenizer import UnitEncoder, distribute_tokenizer
from churnmill.llm.ragged import from_lists, run_offsets, to_lists
from churnmill.llm.wavelet import BitPlane, WaveletMatrix
from churnmill.sources import files

SHARD_TOKENS = 4 * 1024**2
WRITE_SLICE_BYTES = 4 * 1024**2
READ_SLICE_TOKENS = 1024**2

_SHARD_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<int>, planes array<binary>"
_PARTITION_SCHEMA = "part int, part_start long"


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    ids: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """Writes, reads and queries the token shards in a folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenShards":
        """Encode each full ``text``, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

        A shard is closed after the document that brings it to ``shard_tokens``. A null or empty text encodes to just
        ``end_id``. Every row is written: duplicate ids are ordered by text hash, and null ids sort last. Other
        columns are ignored, and empty input produces a folder that reads back as empty.
        """
        if not 0 <= end_id < 2**31:
            raise ValueError("the end id must be a non-negative 32-bit integer")
        spark = docs.sparkSession
        get_encoder = distribute_tokenizer(
            spark, tokenizer_path, _build_library_encoder
        )
        make_batch = make_batch_builder(_SHARD_SCHEMA)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = 0
            for doc_ids, lengths, ids in _group_into_shards(
                _encode_batches(batches, get_encoder(), end_id), shard_tokens
            ):
                planes = [plane.data for plane in WaveletMatrix.of(ids).planes]
                list_cols = [
                    to_lists(values, [len(values)])
                    for values in (doc_ids, lengths, pa.array(planes))
                ]
                yield make_batch(
                    [[TaskContext.get().partitionId()], [start], [len(ids)], *list_cols]
                )
                start += len(ids)

        # Sort before encoding: texts are no larger than their ids, and range sampling would encode everything twice.
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        writer = sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
            maxRecordsPerFile=1, compression="zstd"
        )
        writer.option("parquet.enable.dictionary", False).parquet(
            files.join(folder, "shards")
        )

        shards = cls(spark, folder)
        totals = (
            shards._read("shards", _SHARD_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        totals.select("part", part_start.alias("part_start")).write.parquet(
            files.join(folder, "parts")
        )
        return shards

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids``, including the end id.

        With ``as_bytes``, the ids are packed as little-endian uint32, the layout a training loader would memory-map.
        """

        def decode_shard(shard: _Shard) -> Iterator[Columns]:
            ids = shard.ids.to_array()
            lengths = np.diff(shard.offsets)
            for chunk in slice_by_size(lengths, READ_SLICE_TOKENS):
                bounds = shard.offsets[chunk.start : chunk.stop + 1]
                token_ids = ids[bounds[0] : bounds[-1]].astype("<i4")
                column = (
                    _to_binaries(token_ids, lengths[chunk])
                    if as_bytes
                    else to_lists(token_ids, lengths[chunk])
                )
                yield shard.doc_ids[chunk], shard.start + bounds[:-1], lengths[
                    chunk
                ], column

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
        return _map_shards(self._placed(), decode_shard, schema)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up the ``token`` at each given in-range ``position``, searching only the shards that contain one."""
        targets = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[Columns]:
            shard_targets = targets[
                slice(
                    *np.searchsorted(
                        targets, [shard.start, shard.start + shard.offsets[-1]]
                    )
                )
            ]
            yield shard_targets, shard.ids.access(shard_targets - shard.start)

        has_target = F.exists(
            F.lit(targets),
            lambda pos: pos.between(F.col("start"), F.expr("start + n_tokens - 1")),
        )
        shard_keys = (
            self._placed().filter(has_target).select("part", "start_in_part").collect()
        )
        # At most one shard matches each position. Unlike the filter above, these two push down to Parquet statistics.
        part_filter, start_filter = (
            F.col(key).isin({row[key] for row in shard_keys})
            for key in ("part", "start_in_part")
        )
        return _map_shards(
            self._placed().filter(part_filter & start_filter & has_target),
            lookup_tokens,
            "position long, token int",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the occurrences of each given ``token`` in the stream, using two rank queries per plane and shard."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Iterator[Columns]:
            yield unique_tokens, [shard.ids.count(token) for token in unique_tokens]

        shard_counts = _map_shards(
            self._placed(), count_tokens, "token int, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the stream ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""

        def find_occurrences(shard: _Shard) -> Iterator[Columns]:
            positions = shard.ids.occurrences(token)
            doc_idx = np.searchsorted(shard.offsets, positions, side="right") - 1
            yield shard.start + positions, shard.doc_ids.take(
                doc_idx
            ), positions - shard.offsets[doc_idx]

        return _map_shards(
            self._placed(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(files.join(self.folder, name))

    def _placed(self) -> DataFrame:
        # The parts table is small enough to broadcast: one row per shuffle partition of the write.
        shards = self._read("shards", _SHARD_SCHEMA).join(
            F.broadcast(self._read("parts", _PARTITION_SCHEMA)), "part"
        )
        return shards.withColumn("start", F.expr("part_start + start_in_part"))


def _build_library_encoder(spec: str) -> UnitEncoder:
    tokenizer = Tokenizer.from_str(spec)
    tokenize = tokenizer.model.tokenize

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], []
        for piece in pieces:
            ids += [token.id for token in tokenize(piece)]
            ends.append(len(ids))
        return np.array(ids, np.int32), np.diff(ends, prepend=0)

    return UnitEncoder(tokenizer, encode_pieces)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: UnitEncoder, end_id: int
) -> Iterator[Columns]:
    """Yield the document ids, token counts and flattened token ids for each slice of documents."""
    for chunk in slice_text_batches(batches, WRITE_SLICE_BYTES):
        ids, lengths = from_lists(encoder.encode(chunk["text"]))
        yield chunk["doc_id"], lengths + 1, np.insert(ids, lengths.cumsum(), end_id)


def _group_into_shards(
    encoded: Iterable[Columns], shard_tokens: int
) -> Iterator[Columns]:
    """Regroup slices of encoded documents into shards."""

    def concat_chunks(chunks: list[Columns]) -> Columns:
        doc_ids, lengths, ids = zip(*chunks)
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    chunks, capacity = [], shard_tokens
    for doc_ids, lengths, ids in encoded:
        while len(lengths):
            ends = lengths.cumsum()
            n_docs = min(int(np.searchsorted(ends, capacity)) + 1, len(ends))
            n_ids = int(ends[n_docs - 1])
            chunks.append((doc_ids[:n_docs], lengths[:n_docs], ids[:n_ids]))
            doc_ids, lengths, ids, capacity = (
                doc_ids[n_docs:],
                lengths[n_docs:],
                ids[n_ids:],
                capacity - n_ids,
            )
            if capacity <= 0:
                shard, chunks, capacity = concat_chunks(chunks), [], shard_tokens
                yield shard
    if chunks:
        yield concat_chunks(chunks)


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], Iterator[Columns]], schema: str
) -> DataFrame:
    make_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, planes in zip(*batch.columns):
                offsets = run_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix(
                    [BitPlane(plane, int(offsets[-1])) for plane in planes.as_py()]
                )
                yield from map(
                    make_batch,
                    func(_Shard(start.as_py(), doc_ids.values, offsets, matrix)),
                )

    return shards.select("start", "doc_ids", "lengths", "planes").mapInArrow(
        process_partition, schema
    )


def _to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = run_offsets(lengths) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
