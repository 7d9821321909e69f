"""Tests that streaming results match batch results regardless of row order, batching, or mid-batch crashes."""

import functools
import os
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from churnmill.queries import inputs
from churnmill.queries.sql import load_statement
from churnmill.schema import PREDICTION_EVENT_SCHEMA, UPDATE_SCHEMA
from churnmill.sources.dataset import stream_parquet
from churnmill.sources.folders import NumberedFolders
from churnmill.sources.registry import EVENT_SCHEMA, ModelRegistry
from churnmill.streaming import monitoring, notices, records, sinks
from tests.compare import assert_same_rows, to_sorted_tuples, run_sql
from tests.rough_data import load

N_DELIVERIES = 3
STEADY_BATCHES = 6
STREAMS = [
    "stream_feature_upsert",
    "stream_score",
    "stream_slice_accuracy",
    "stream_risk_alerts",
    "stream_outcome_join",
    "stream_validation_requests",
]
SCHEMAS = {
    "customer_updates": UPDATE_SCHEMA,
    "prediction_log": PREDICTION_EVENT_SCHEMA,
    "registry_events": EVENT_SCHEMA,
}
TIME_COLUMNS = {
    "customer_updates": "updated_at",
    "prediction_log": "scored_at",
    "registry_events": "sent_at",
}


@pytest.fixture
def deliver(spark, rough_dir, tmp_path):
    """Stream a table in a few micro-batches by event time, with about a quarter of the rows in random batches."""

    @functools.cache
    def stream_table(name):
        table = load(rough_dir, name).sort_by(TIME_COLUMNS[name])
        rng = np.random.default_rng(11)
        in_order_ids = np.arange(len(table)) * N_DELIVERIES // len(table)
        batch_ids = np.where(
            rng.random(len(table)) < 0.25,
            rng.integers(0, N_DELIVERIES, len(table)),
            in_order_ids,
        )
        (tmp_path / name).mkdir()
        for batch_id in range(N_DELIVERIES):
            pq.write_table(
                table.filter(batch_ids == batch_id),
                tmp_path / name / f"{batch_id}.parquet",
            )
        return stream_parquet(spark, str(tmp_path / name), SCHEMAS[name], batch_bytes=1)

    return stream_table


def start(spark, name, rough_dir, stream_table, tmp_path):
    output_dir = str(tmp_path / "out")
    registry = ModelRegistry(spark, rough_dir)
    log, updates = (
        functools.partial(stream_table, table)
        for table in ("prediction_log", "customer_updates")
    )
    return {
        "stream_feature_upsert": lambda: records.upsert_features(
            updates(), inputs.load_frozen_encoder(spark, rough_dir), output_dir
        ),
        "stream_score": lambda: records.score_updates(
            updates(),
            *inputs.load_frozen_preprocessing(spark, rough_dir),
            registry.load("churn", "Staging"),
            output_dir,
        ),
        "stream_slice_accuracy": lambda: monitoring.monitor_slice_accuracy(
            log(), output_dir
        ),
        "stream_risk_alerts": lambda: monitoring.raise_risk_alerts(log(), output_dir),
        "stream_outcome_join": lambda: monitoring.match_outcomes(
            log(), updates(), output_dir
        ),
        "stream_validation_requests": lambda: notices.dispatch_notifications(
            stream_table("registry_events"), registry, output_dir
        ),
    }[name]()


@pytest.mark.parametrize(
    ("name", "crashing_table", "after_marking"),
    [
        ("stream_feature_upsert", "changes", False),
        ("stream_score", "predictions", True),
        ("stream_slice_accuracy", "changes", True),
        ("stream_risk_alerts", "latest/changes", True),
        ("stream_risk_alerts", "alerts/changes", False),
        ("stream_outcome_join", "seen", True),
        ("stream_validation_requests", "dispatch", False),
    ],
)
def test_stream_matches_batch_query_after_crash_recovery(
    spark,
    rough_dir,
    deliver,
    tmp_path,
    monkeypatch,
    name,
    crashing_table,
    after_marking,
):
    original_mark = NumberedFolders.mark

    def crash_in_second_batch(folders, batch_id, schema, **metadata):
        should_crash = batch_id == 1 and folders.path.endswith(crashing_table)
        if after_marking or not should_crash:
            original_mark(folders, batch_id, schema, **metadata)
        if should_crash:
            raise InterruptedError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(NumberedFolders, "mark", crash_in_second_batch)
        start(spark, name, rough_dir, deliver, tmp_path).finish()
    expected = run_sql(load_statement(name), rough_dir)
    assert_same_rows(
        start(spark, name, rough_dir, deliver, tmp_path)
        .finish()
        .select(expected.column_names),
        expected,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_empty_source_directory_produces_empty_table(spark, rough_dir, tmp_path, name):
    (empty_dir := tmp_path / "empty").mkdir()
    job = start(
        spark,
        name,
        rough_dir,
        lambda table: stream_parquet(spark, str(empty_dir), SCHEMAS[table]),
        tmp_path,
    )
    expected = run_sql(load_statement(name), rough_dir)[:0]
    assert_same_rows(job.finish().select(expected.column_names), expected)


@pytest.mark.parametrize("name", STREAMS[:-1])
def test_rows_processed_per_batch_do_not_grow_with_history(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    def stream_uniform_batches(table):
        """Repeat the same rows in successive 40-day batches with new IDs; 3% of the rows are up to 30 days late."""
        schema = load(rough_dir, table).schema
        pdf = load(rough_dir, table)[:300].to_pandas()
        days = np.where(np.arange(len(pdf)) < 9, -30, 40) * np.random.default_rng(
            0
        ).random(len(pdf))
        (tmp_path / table).mkdir()
        for batch_id in range(STEADY_BATCHES):
            pdf[pdf.columns[0]] = batch_id * len(pdf) + np.arange(len(pdf))
            pdf[TIME_COLUMNS[table]] = np.datetime64("2024-01-01", "us") + (
                (40 * batch_id + days) * 86_400
            ).astype("m8[s]")
            pdf.to_parquet(tmp_path / table / f"{batch_id}.parquet", schema=schema)
            os.utime(tmp_path / table / f"{batch_id}.parquet", (batch_id, batch_id))
        return stream_parquet(
            spark, str(tmp_path / table), SCHEMAS[table], batch_bytes=1
        )

    counts = defaultdict(Counter)
    pending_counts = Counter()
    prefilter = sinks.mostly_with_keys_of
    write = NumberedFolders.write

    def prefilter_spy(history_df, *args):
        pending_counts.update(
            opened=history_df.count(), shuffled=prefilter(history_df, *args).count()
        )
        return prefilter(history_df, *args)

    def write_spy(folders, df, batch_id):
        written_df = write(folders, df, batch_id)
        counts[batch_id].update(pending_counts, written=written_df.count())
        pending_counts.clear()
        return written_df

    for module in (sinks, monitoring):
        monkeypatch.setattr(module, "mostly_with_keys_of", prefilter_spy)
    monkeypatch.setattr(NumberedFolders, "write", write_spy)
    start(
        spark, name, rough_dir, stream_uniform_batches, tmp_path
    ).query.awaitTermination()
    assert len(counts) == STEADY_BATCHES and all(
        counts[batch_id] == counts[3] for batch_id in range(4, STEADY_BATCHES)
    )


def test_keyed_table_compacts_only_after_enough_changes(spark, frame, tmp_path):
    def get_active_records(df):
        return sinks.keep_last_written(df, "key").where("value IS NOT NULL")

    table, expected = (
        sinks.KeyedTable(
            spark, str(tmp_path), "key string, value int", get_active_records
        ),
        {},
    )
    batches = [
        dict.fromkeys([*"abcdefg", None], 0),
        {"a": None, None: 1},
        {"a": 2, "c": None},
        {"b": None},
        {None: 4},
    ]
    for batch_id, changes in enumerate(batches):
        table.merge(frame("key string, value int", changes.items()), batch_id)
        table.compact()
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert Counter(table.read().collect()) == Counter(expected.items())
    assert sorted(path.name for path in (tmp_path / "whole").iterdir()) == [
        "batch=0",
        "batch=2",
    ]


def test_log_deduplicates_and_reads_only_batches_with_overlapping_days(
    spark, frame, tmp_path
):
    def append_batch(batch_id, *days):
        batch_df = frame(
            "id int, at timestamp_ntz",
            [(day, datetime(1970, 1, 1 + day)) for day in days],
        )
        log = sinks.DeduplicatedLog(spark, str(tmp_path), batch_df.schema, ["id"], "at")
        return log, sorted(
            row.id for row in log.append_new(batch_df, batch_id).collect()
        )

    assert append_batch(0, 1, 2, 2)[1] == [1, 2]
    assert append_batch(1)[1] == []
    assert append_batch(2, 8, 9)[1] == append_batch(2, 8, 9)[1] == [8, 9]
    log, new_ids = append_batch(3, 2, 3, 8, 20)
    assert new_ids == [3, 20] and to_sorted_tuples(
        log.earlier(4, range(4, 9)).select("id")
    ) == [(8,)]
    assert all("batch=2" in path for path in log.earlier(4, range(4, 9)).inputFiles())


def test_history_is_prefiltered_only_when_batch_fits_broadcast_limit(frame):
    history_df = frame("key string", [("a",), ("b",)])
    batch_df = frame("key string", [("a",), ("a",)])
    assert to_sorted_tuples(
        sinks.mostly_with_keys_of(history_df, batch_df, ["key"], 2)
    ) == [("a",)]
    assert (
        sinks.mostly_with_keys_of(
            history_df, batch_df, ["key"], sinks.MAX_BROADCAST_KEYS + 1
        )
        is history_df
    )
