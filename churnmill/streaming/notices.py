"""Streaming job that routes model registry events."""

from pyspark.sql import DataFrame

from churnmill.operators.events import route_events
from churnmill.schema import MODEL_NAME
from churnmill.sources import files
from churnmill.sources.registry import ModelRegistry
from churnmill.streaming.sinks import (
    AVAILABLE_NOW,
    DeduplicatedLog,
    StreamJob,
    Trigger,
    create_stream_writer,
)


def dispatch_notifications(
    events: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    model_name: str = MODEL_NAME,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Append deduplicated events to the dispatch table, flagging those that need a team notification or validation.

    This job sends nothing itself; downstream consumers read the table to deliver messages or start jobs.
    """
    schema = route_events(events, registry.versions_table(), model_name).schema
    table = DeduplicatedLog(
        events.sparkSession,
        files.join(output_dir, "dispatch"),
        schema,
        ["event_id"],
        "sent_at",
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Events usually refer to versions registered after the stream started.
        registry.refresh()
        table.append_new(
            route_events(batch, registry.versions_table(), model_name), batch_id
        )

    return StreamJob(
        create_stream_writer(events, output_dir, trigger)
        .foreachBatch(append_batch)
        .start(),
        table.read,
    )
