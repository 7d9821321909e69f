"""Parsing, routing and stage history for model registry events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmill.functions.json_fields import text_fields
from churnmill.operators.keys import lookup_join, deduplicate_by_id
from churnmill.schema import KEY
from churnmill.sources.scratch import checkpoint

VERSION_CREATED = "MODEL_VERSION_CREATED"
STAGE_REQUESTED = "TRANSITION_REQUEST_CREATED"
STAGE_CHANGED = "MODEL_VERSION_TRANSITIONED_STAGE"
STAGES = ("None", "Staging", "Production", "Archived")

_STAGING_REQUEST_PREDICATE = f"event_name = '{STAGE_REQUESTED}' AND model_id IS NOT NULL AND coalesce(to_stage, 'Staging') = 'Staging'"


def parse_events(events_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Parse each payload and look up ``model_id`` by exact name and version. Malformed payloads get a null ID."""
    payload = text_fields(
        F.col("event_message"), ["event", "model_name", "version", "to_stage"]
    )
    parsed_df = events_df.withColumn("_message", payload).selectExpr(
        *events_df.columns,
        "_message IS NOT NULL AS is_valid",
        "_message.event AS event_name",
        "_message.model_name",
        "_message.version AS version_text",
        "_message.to_stage",
    )
    lookup_df = versions_df.selectExpr(
        "model_name", "string(model_version) AS version_text", "model_id"
    )
    return parsed_df.join(lookup_df, ["model_name", "version_text"], "left")


def get_staging_requests(events_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the timestamp and event ID of the latest Staging request per ``model_id``, as ``last_request``."""
    requests_df = parse_events(events_df, versions_df).filter(
        _STAGING_REQUEST_PREDICATE
    )
    return requests_df.groupBy("model_id").agg(
        F.max(F.struct("sent_at", "event_id")).alias("last_request")
    )


def route_events(
    events_df: DataFrame, versions_df: DataFrame, watched_model: str
) -> DataFrame:
    """Flag whether each event should trigger a team notification and whether it should trigger validation."""
    is_watched = F.col("model_name") == watched_model
    return parse_events(events_df, versions_df).select(
        *(
            "event_id",
            "sent_at",
            "is_valid",
            "event_name",
            "model_name",
            "version_text",
            "to_stage",
            "model_id",
        ),
        (is_watched & F.col("event_name").isin(STAGE_REQUESTED, STAGE_CHANGED))
        .eqNullSafe(True)
        .alias("send_notice"),
        (is_watched & F.expr(_STAGING_REQUEST_PREDICATE))
        .eqNullSafe(True)
        .alias("run_validation"),
    )


def build_stage_intervals(events_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Build one ``stage`` interval (``entered_at`` to ``left_at``) per creation or transition of a known version.

    ``age_s`` is the number of seconds since the version's first creation event, or null if there is none.
    """
    stage = F.when(F.col("event_name") == VERSION_CREATED, STAGES[0])
    stage = stage.when(
        (F.col("event_name") == STAGE_CHANGED) & F.col("to_stage").isin(*STAGES),
        F.col("to_stage"),
    )
    parsed_df = (
        parse_events(events_df, versions_df)
        .withColumn("stage", stage)
        .dropna(subset=["model_id", "stage"])
    )
    changes_df = deduplicate_by_id(
        parsed_df,
        "event_id",
        "model_id",
        "event_name",
        "stage",
        F.col("sent_at").alias("entered_at"),
    )
    version_window = Window.partitionBy("model_id")
    created_at = F.min(
        F.when(F.col("event_name") == VERSION_CREATED, F.col("entered_at"))
    ).over(version_window)
    left_at = F.lead("entered_at").over(
        version_window.orderBy("entered_at", "event_id")
    )
    age_s = (F.col("entered_at") - created_at).cast("decimal(24, 6)").cast("double")
    return changes_df.withColumns({"left_at": left_at, "age_s": age_s}).drop(
        "event_name"
    )


def with_usage_counts(intervals_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Add the model version's distinct prediction and customer counts for each stage interval."""
    interval = F.struct("event_id", "entered_at", "left_at")
    lookup_df = checkpoint(
        intervals_df.groupBy("model_id").agg(F.collect_list(interval).alias("spells"))
    )
    # Match each prediction against its version's small array of intervals to avoid join fan-out.
    in_interval = "spell.entered_at <= scored_at AND (spell.left_at IS NULL OR scored_at < spell.left_at)"
    usage_df = (
        lookup_join(
            deduplicate_by_id(
                predictions_df, "prediction_id", "model_id", "scored_at", KEY
            ),
            lookup_df,
            ["model_id"],
            "inner",
        )
        .groupBy(
            F.expr(f"get(filter(spells, spell -> {in_interval}), 0).event_id").alias(
                "event_id"
            ),
            KEY,
        )
        .count()
        .groupBy("event_id")
        .agg(F.sum("count").alias("n_predictions"), F.count(KEY).alias("n_customers"))
    )
    return intervals_df.join(usage_df, "event_id", "left").fillna(
        0, ["n_predictions", "n_customers"]
    )
