"""Streaming queries that process all available input and then stop.

Given an ``output_dir``, a query resumes from its checkpoint there; otherwise it starts from the beginning.
"""

from pyspark.sql import DataFrame, SparkSession

from churnmill.operators.frames import columns_except
from churnmill.queries import inputs
from churnmill.schema import (
    MODEL_NAME,
    PREDICTION_EVENT_SCHEMA,
    UPDATE_ORDER,
    UPDATE_SCHEMA,
)
from churnmill.sources.dataset import stream_table
from churnmill.sources.registry import EVENT_SCHEMA, STAGING, ModelRegistry
from churnmill.sources.scratch import ScratchSpace
from churnmill.streaming import monitoring, notices, records


def stream_feature_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streaming customer updates into the feature table and return its contents."""
    encoder = inputs.load_frozen_encoder(spark, data_dir)
    features_df = records.upsert_features(
        _stream_updates(spark, data_dir),
        encoder,
        output_dir or ScratchSpace(spark).folder,
    ).finish()
    return features_df.select(
        *columns_except(features_df, *UPDATE_ORDER), "update_id", "updated_at"
    )


def stream_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming record once with the Staging model."""
    encoder, imputer = inputs.load_frozen_preprocessing(spark, data_dir)
    updates_df = _stream_updates(spark, data_dir)
    model = ModelRegistry(spark, data_dir).load(MODEL_NAME, STAGING)
    return records.score_updates(
        updates_df, encoder, imputer, model, output_dir or ScratchSpace(spark).folder
    ).finish()


def stream_slice_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily accuracy per model and demographic slice, flagging days that miss the threshold."""
    return monitoring.monitor_slice_accuracy(
        _stream_predictions(spark, data_dir), output_dir or ScratchSpace(spark).folder
    ).finish()


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a customer's prediction changes from non-churn to churn."""
    return monitoring.raise_risk_alerts(
        _stream_predictions(spark, data_dir), output_dir or ScratchSpace(spark).folder
    ).finish()


def stream_outcome_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join predictions to the later customer updates that contain their actual outcomes."""
    predictions_df = _stream_predictions(spark, data_dir)
    updates_df = _stream_updates(spark, data_dir)
    return monitoring.match_outcomes(
        predictions_df, updates_df, output_dir or ScratchSpace(spark).folder
    ).finish()


def stream_validation_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each registry notification and whether it triggers a team notification or a validation."""
    events_df = stream_table(spark, data_dir, "registry_events", EVENT_SCHEMA)
    job = notices.dispatch_notifications(
        events_df,
        ModelRegistry(spark, data_dir),
        output_dir or ScratchSpace(spark).folder,
    )
    return job.finish().drop("sent_at")


def _stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "customer_updates", UPDATE_SCHEMA)


def _stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "prediction_log", PREDICTION_EVENT_SCHEMA)
