"""Streaming jobs for customer records: bronze ingestion, feature upserts and model scoring."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.models.classifier import Classifier
from churnmill.operators.encoding import FeatureEncoder
from churnmill.operators.imputation import Filler
from churnmill.operators.keys import get_latest_rows
from churnmill.plans.featurization import newest_features
from churnmill.plans.inference import score_records
from churnmill.schema import KEY, PREDICTION, PROBABILITY, RAW_SCHEMA, UPDATE_ORDER
from churnmill.sources import files
from churnmill.sources.csv_files import stream_csv
from churnmill.streaming.sinks import (
    AVAILABLE_NOW,
    DeduplicatedLog,
    KeyedTable,
    StreamJob,
    Trigger,
    create_stream_writer,
)


def ingest_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Append CSV files from the landing directory to the bronze table. The file sink commits each exactly once."""
    bronze_path = files.join(output_dir, "bronze_customers")
    raw_df = stream_csv(spark, landing_dir, RAW_SCHEMA)
    query = (
        create_stream_writer(raw_df, output_dir, trigger)
        .format("parquet")
        .start(bronze_path)
    )
    return StreamJob(
        query, lambda: spark.read.schema(raw_df.schema).parquet(bronze_path)
    )


def upsert_features(
    updates: DataFrame,
    encoder: FeatureEncoder,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Encode and upsert each customer's latest complete record. An older record never overwrites a newer one."""
    table = KeyedTable(
        updates.sparkSession,
        files.join(output_dir, "features"),
        newest_features(updates, encoder).schema,
        lambda df: get_latest_rows(df, [KEY], UPDATE_ORDER),
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(newest_features(batch, encoder), batch_id)

    return StreamJob(
        create_stream_writer(updates, output_dir, trigger)
        .foreachBatch(merge_batch)
        .start(),
        table.read,
        table.compact,
    )


def score_updates(
    updates: DataFrame,
    encoder: FeatureEncoder,
    imputer: Filler,
    model: Classifier,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Score incoming records and append them to the predictions table, deduplicated by ``update_id``."""
    scored_df = score_records(updates, encoder, imputer, model).select(
        "update_id", KEY, "updated_at", PROBABILITY, PREDICTION
    )
    predictions_path = files.join(output_dir, "predictions")
    table = DeduplicatedLog(
        updates.sparkSession,
        predictions_path,
        scored_df.schema,
        ["update_id"],
        "updated_at",
    )
    return StreamJob(
        create_stream_writer(scored_df, output_dir, trigger)
        .foreachBatch(table.append_new)
        .start(),
        table.read,
    )
