"""Stream writer helpers and micro-batch sinks: append-only logs and merge-on-read keyed tables."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from churnmill.functions.sql_text import quote
from churnmill.functions.times import timestamp_ntz_literal
from churnmill.operators.frames import create_small_dataframe
from churnmill.operators.keys import deduplicate_wide_rows, get_latest_rows
from churnmill.sources import files
from churnmill.sources.folders import NumberedFolders

# Keyword arguments for ``DataStreamWriter.trigger``. ``AVAILABLE_NOW`` processes all available data and stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

Transformation = Callable[[DataFrame], DataFrame]

BATCH = "batch"

# For batches of up to this many rows, keys are broadcast as 8-byte hashes to prefilter the history.
MAX_BROADCAST_KEYS = 2_000_000
# Compact a table once its pending changes reach this fraction of the snapshot's row count.
COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query, with callbacks to read its output table and compact it when needed.

    ``compact`` is safe to call while the query runs, which keeps reads fast for long-running streams.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    compact: Callable[[], None] = lambda: None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, compact the output table if needed, and return it."""
        self.query.awaitTermination()
        self.compact()
        return self.read()


def create_stream_writer(
    rows: DataFrame, output_dir: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``output_dir``, so checkpoint and output are kept or deleted together."""
    return rows.writeStream.option(
        "checkpointLocation", files.join(output_dir, "checkpoint")
    ).trigger(**trigger)


@dataclass(frozen=True)
class Extent:
    """The row count and distinct dates of a DataFrame, with dates given as days since the Unix epoch."""

    n_rows: int
    days: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, time: str) -> "Extent":
        """Compute the row count and the sorted, distinct epoch days of the ``time`` column."""
        return cls(
            *rows.agg(
                F.count("*"), F.sort_array(F.collect_set(_epoch_day(time)))
            ).first()
        )


class TimeIndexedLog:
    """An append-only table of batches numbered from 0. ``time`` must name a non-null ``timestamp_ntz`` column.

    Each batch is sorted by time within partitions, and its metadata records its days and the log's latest day so
    far. Lookups therefore scan back only as far as the requested days and do not slow down as the log grows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time: str
    ):
        self._batches = NumberedFolders(spark, path, BATCH)
        self._nothing = create_small_dataframe(spark, [], schema)
        self._time = time

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._rows(self._batches.complete_from(0))

    def extent(self, batch_id: int) -> Extent:
        """Return the row count and days of a committed batch."""
        metadata = self._batches.facts(batch_id)
        return Extent(metadata["n_rows"], metadata["days"])

    def last_day(self, batch_id: int) -> int | None:
        """Return the latest epoch day across all batches up to and including ``batch_id``."""
        return self._batches.facts(batch_id)["last_day"] if batch_id >= 0 else None

    def earlier(self, batch_id: int, days: Collection[int]) -> DataFrame:
        """Return the rows from batches before ``batch_id`` that fall on the given epoch days."""
        target_days, matching_ids = set(days), []
        for previous_id in reversed(range(batch_id if target_days else 0)):
            metadata = self._batches.facts(previous_id)
            if metadata["last_day"] is None or metadata["last_day"] < min(target_days):
                break
            if not target_days.isdisjoint(metadata["days"]):
                matching_ids.append(previous_id)
        if not matching_ids:
            return self._nothing
        start = timestamp_ntz_literal(
            datetime(1970, 1, 1) + timedelta(min(target_days))
        )
        return self._rows(matching_ids).filter(
            (F.col(self._time) >= start) & _epoch_day(self._time).isin(target_days)
        )

    def append(self, batch_id: int, rows: Callable[[], DataFrame]) -> DataFrame:
        """Write a batch's rows and return them. A replayed batch is not recomputed."""
        if self._batches.is_complete(batch_id):
            return self._rows([batch_id])
        written_df = self._batches.write(
            rows().sortWithinPartitions(self._time), batch_id
        )
        extent = Extent.of(written_df, self._time)
        last_day = max(
            (
                day
                for day in (*extent.days, self.last_day(batch_id - 1))
                if day is not None
            ),
            default=None,
        )
        self._batches.mark(
            batch_id,
            written_df.schema,
            n_rows=extent.n_rows,
            days=extent.days,
            last_day=last_day,
        )
        return written_df

    def _rows(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._batches.read(batch_ids) if batch_ids else self._nothing


class DeduplicatedLog(TimeIndexedLog):
    """A log that deduplicates rows within and across batches. Rows with equal ``ids`` must be exact duplicates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        ids: Sequence[str],
        time: str,
    ):
        super().__init__(spark, path, schema, time)
        self._ids = list(ids)

    def append_new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's previously unseen rows. A replayed batch returns the same rows."""
        return self.append(batch_id, lambda: self._unseen(batch, batch_id))

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        df = deduplicate_wide_rows(batch, *self._ids, read_once=True)
        if batch_id == 0:
            return df
        extent = Extent.of(batch, self._time)
        seen_df = mostly_with_keys_of(
            self.earlier(batch_id, extent.days), batch, self._ids, extent.n_rows
        )
        # Wrap the ID columns in a struct to make the join null-safe.
        join_key = F.struct(*self._ids).alias("_identity")
        return (
            df.select("*", join_key)
            .join(seen_df.select(join_key), "_identity", "left_anti")
            .drop("_identity")
        )


def mostly_with_keys_of(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Prefilter ``history`` to the keys in ``batch`` without shuffling it. The result may include other keys.

    If the batch size ``n_rows`` is too large to broadcast, ``history`` is returned unfiltered, since such a batch
    would match much of it anyway.
    """
    if n_rows > MAX_BROADCAST_KEYS:
        return history
    key_hashes_df = batch.select(F.xxhash64(*keys).alias("_touched")).distinct()
    return history.join(
        F.broadcast(key_hashes_df), F.xxhash64(*keys) == F.col("_touched"), "left_semi"
    )


class KeyedTable:
    """A merge-on-read table with one row per key, written in batches numbered from 0.

    Batches only append changes, without reading or rewriting the table. Reads merge the changes with the latest
    snapshot: ``reduce`` receives the rows of both, with a ``batch`` ID column, and returns one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        reduce: Transformation,
    ):
        self._copies = NumberedFolders(spark, files.join(path, "whole"), BATCH)
        self._changes = NumberedFolders(spark, files.join(path, "changes"), BATCH)
        self._nothing = create_small_dataframe(spark, [], schema)
        self._reduce = reduce

    def has_merged(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged."""
        return (self._changes if batch_id else self._copies).is_complete(batch_id)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes, which must have one row per key. Replaying a batch is a no-op."""
        if not self.has_merged(batch_id):
            (self._changes if batch_id else self._copies).commit(changes_df, batch_id)

    def read(self, key_filter: Transformation = lambda rows: rows) -> DataFrame:
        """Return the current rows, optionally restricted to the keys selected by ``key_filter``."""
        snapshot, pending = self._parts()
        return (
            self._current(snapshot, pending, key_filter) if snapshot else self._nothing
        )

    def compact(self) -> None:
        """Write a new snapshot if enough changes are pending. The amortized cost is at most three rows per change."""
        snapshot, pending = self._parts()
        if (
            pending
            and self._changes.read(pending).count()
            >= COMPACTION_RATIO * self._copies.read(snapshot).count()
        ):
            self._copies.commit(
                self._current(snapshot, pending, lambda rows: rows), pending[-1]
            )

    def _parts(self) -> tuple[Sequence[int], Sequence[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes committed after it."""
        snapshot = self._copies.complete()[-1:]
        return snapshot, (
            self._changes.complete_from(snapshot[0] + 1) if snapshot else ()
        )

    def _current(
        self,
        snapshot: Sequence[int],
        pending: Sequence[int],
        key_filter: Transformation,
    ) -> DataFrame:
        if not pending:
            return key_filter(self._copies.read(snapshot))
        df = self._copies.read(snapshot, numbered=True).unionByName(
            self._changes.read(pending, numbered=True)
        )
        return self._reduce(key_filter(df)).drop(BATCH)


def keep_last_written(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently written row for each key, for use as a ``KeyedTable`` reducer."""
    return get_latest_rows(rows, keys, [BATCH])


def _epoch_day(time: str) -> Column:
    return F.expr(f"unix_date(date({quote(time)}))")
