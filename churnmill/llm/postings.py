"""Group the per-word postings of a corpus without the overhead of one Spark row per word.

A posting consists of a document id, an integer value and a boolean flag. As a Spark row it would be several times
larger than the word it represents. Instead, tasks pack the postings for each bucket into one row, Spark groups
those rows, and NumPy reduces each bucket. The bucket count scales with the corpus, so bucket size does not grow.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.llm.batches import (
    Columns,
    make_batch_builder,
    limit_arrow_batches,
    slice_text_batches,
)
from churnmill.llm.words import mix64

BUCKET_TEXT_BYTES = 6 * 1024**2
# Number of postings a task buffers before packing, so that packed rows stay large even with many buckets.
PACK_POSTINGS = 500_000

BLOCK_SCHEMA = "bucket long, lane long, n_postings int, packed binary, values binary"


class Postings(NamedTuple):
    """Parallel arrays of 64-bit document ids, fixed-width unsigned values and boolean flags."""

    doc_ids: np.ndarray
    values: np.ndarray
    marks: np.ndarray

    def take(self, indices: np.ndarray) -> "Postings":
        """Return the postings at the given indices."""
        return Postings(*(column[indices] for column in self))


@dataclass(frozen=True)
class Buckets:
    """Hash-partitions postings into ``count`` buckets, with at most ``fan_out`` destinations per task at a time.

    If ``count`` exceeds ``fan_out``, postings are first shuffled to bucket ranges and then repartitioned within
    each range, so that a row holds many postings regardless of corpus size.
    """

    count: int
    fan_out: int = 16_384

    @classmethod
    def for_texts(cls, docs: DataFrame) -> "Buckets":
        """Choose the bucket count so that each bucket holds the postings of about ``BUCKET_TEXT_BYTES`` of text."""
        return cls(
            (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            // BUCKET_TEXT_BYTES
            + 1
        )

    def post(
        self,
        texts: DataFrame,
        map_fn: Callable[[pa.RecordBatch], tuple[Postings, np.ndarray]],
    ) -> DataFrame:
        """Apply ``map_fn`` to each id-sorted slice of texts and ``pack`` the resulting postings and partition keys."""
        limit_arrow_batches(texts.sparkSession)
        make_batch = make_batch_builder(BLOCK_SCHEMA)

        def flush(buffer: list[Columns]) -> pa.RecordBatch:
            *columns, partition_keys = map(np.concatenate, zip(*buffer))
            buffer.clear()
            return make_batch(self.pack(Postings(*columns), partition_keys))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for postings, partition_keys in map(map_fn, slice_text_batches(batches)):
                buffer.append((*postings, partition_keys))
                if sum(len(chunk[0]) for chunk in buffer) >= PACK_POSTINGS:
                    yield flush(buffer)
            if buffer:
                yield flush(buffer)

        # Sort so that a retried task produces the same slices and therefore the same postings.
        return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            process_partition, BLOCK_SCHEMA
        )

    def pack(self, postings: Postings, partition_keys: np.ndarray) -> Columns:
        """Pack postings into ``BLOCK_SCHEMA`` rows, assigning equal ``partition_keys`` to the same bucket."""
        salt = int(mix64(postings.doc_ids).sum() >> 1)
        return _pack(
            postings,
            (mix64(partition_keys) % self.count).astype(np.int64),
            self._spans()[0],
            salt,
        )

    def reduce(
        self, blocks: DataFrame, reduce_fn: Callable[[Postings], Columns], schema: str
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each bucket's postings. The order of postings is not guaranteed."""
        for input_span, output_span in pairwise(self._spans()):
            blocks = _repartition_blocks(blocks, input_span, output_span)
        return _map_groups(
            blocks, lambda _, group: reduce_fn(_unpack(group)[0]), schema
        )

    def _spans(self) -> list[int]:
        """Return the number of buckets a row covers at each shuffle stage, ending with 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def _map_groups(
    blocks: DataFrame, group_fn: Callable[[list[int], pa.Table], Columns], schema: str
) -> DataFrame:
    make_batch = make_batch_builder(schema)

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [make_batch(group_fn([part.as_py() for part in key], group))]
        )

    return blocks.groupBy("bucket", "lane").applyInArrow(process_group, schema)


def _repartition_blocks(
    blocks: DataFrame, input_span: int, output_span: int
) -> DataFrame:
    def split_range(key: list[int], group: pa.Table) -> Columns:
        bucket_range, salt = key
        postings, offsets = _unpack(group)
        return _pack(postings, bucket_range * input_span + offsets, output_span, salt)

    return _map_groups(blocks, split_range, BLOCK_SCHEMA)


def _pack(postings: Postings, bucket_ids: np.ndarray, span: int, salt: int) -> Columns:
    """Pack postings into one row per range of ``span`` buckets.

    Each range is salted across ``span`` values of ``lane``, so each group holds about one bucket's worth of data.
    """
    range_ids, offsets = np.divmod(bucket_ids, span)
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    postings, range_ids, offsets = (
        postings.take(order),
        range_ids[order],
        offsets[order].astype(np.uint32),
    )
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    id_deltas = np.diff(postings.doc_ids, prepend=0)
    id_deltas[starts] = postings.doc_ids[starts]
    slices = [slice(*bounds) for bounds in pairwise([*starts, len(range_ids)])]
    codec = pa.Codec("zstd", 1)
    packed = [
        codec.compress(
            b"".join([id_deltas[s], offsets[s], postings.marks[s]]), asbytes=True
        )
        for s in slices
    ]
    values = [postings.values[s].tobytes() for s in slices]
    return (
        range_ids[starts],
        np.full(len(slices), salt % span),
        np.diff(starts, append=len(range_ids)),
        packed,
        values,
    )


def _unpack(group: pa.Table) -> tuple[Postings, np.ndarray]:
    """Decode ``BLOCK_SCHEMA`` rows into postings and each posting's bucket offset within the range."""
    codec, chunks = pa.Codec("zstd"), []
    for n, packed, values in zip(
        *(group[name].to_pylist() for name in ("n_postings", "packed", "values"))
    ):
        payload = codec.decompress(packed, (8 + 4 + 1) * n)
        doc_ids = np.frombuffer(payload, np.int64, n).cumsum()
        offsets = np.frombuffer(payload, np.uint32, n, 8 * n)
        flags = np.frombuffer(payload, bool, n, 12 * n)
        chunks.append(
            (doc_ids, np.frombuffer(values, f"u{len(values) // n}"), flags, offsets)
        )
    *columns, offsets = map(np.concatenate, zip(*chunks))
    return Postings(*columns), offsets
