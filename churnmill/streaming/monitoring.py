"""Streaming jobs that monitor predictions: accuracy by slice, risk alerts and outcome matching.

Each micro-batch logs its new rows, recomputes only the affected results and appends them to the output table.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.operators.history import (
    OUTCOME_HORIZON,
    get_customer_predictions,
    build_timeline,
    with_outcomes,
    with_previous,
)
from churnmill.operators.keys import get_latest_rows
from churnmill.operators.slices import slice_accuracy, verdict, with_accuracy
from churnmill.schema import KEY, LABEL, PREDICTION, PREDICTION_ORDER, SLICE_COLUMNS
from churnmill.sources import files
from churnmill.sources.scratch import checkpoint
from churnmill.streaming.sinks import (
    AVAILABLE_NOW,
    DeduplicatedLog,
    TimeIndexedLog,
    Extent,
    KeyedTable,
    StreamJob,
    Trigger,
    keep_last_written,
    mostly_with_keys_of,
    create_stream_writer,
)

ALERT_SCHEMA = f"prediction_id bigint, {KEY} string, scored_at timestamp_ntz, previous_prediction_id bigint"
MATCH_SCHEMA = (
    f"prediction_id bigint, model_id bigint, {KEY} string, {PREDICTION} double, update_id bigint, outcome int, "
    "accurate int"
)


def monitor_slice_accuracy(
    predictions: DataFrame,
    output_dir: str,
    slices: Sequence[str] = SLICE_COLUMNS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain an accuracy report by day, model and slice. Late rows count toward the day they were scored."""
    spark = predictions.sparkSession
    keys = ["scored_date", "model_id", *slices]
    labelled_df = predictions.dropna(subset=[LABEL])
    rows = labelled_df.select(
        "prediction_id", "scored_at", "model_id", *slices, LABEL, PREDICTION
    )

    def evaluate_accuracy(counts_df: DataFrame) -> DataFrame:
        return with_accuracy(counts_df).withColumn("demo_test", verdict("pct_acc"))

    def compute_changes(new_df: DataFrame, batch_id: int) -> DataFrame:
        return evaluate_accuracy(
            slice_accuracy(
                new_df.withColumn("scored_date", F.to_date("scored_at")), keys
            )
        )

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        return evaluate_accuracy(
            counts_df.groupBy(*keys).agg(
                F.sum("acc").alias("acc"), F.sum("obs").alias("obs")
            )
        )

    log = DeduplicatedLog(
        spark,
        files.join(output_dir, "seen"),
        rows.schema,
        ["prediction_id"],
        "scored_at",
    )
    report = KeyedTable(
        spark,
        files.join(output_dir, "report"),
        compute_changes(rows, 0).schema,
        aggregate_counts,
    )
    return _start_merge_stream(rows, log, report, compute_changes, output_dir, trigger)


def raise_risk_alerts(
    predictions: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Maintain a table of alerts, raised whenever a customer's prediction changes from no churn to churn.

    An in-order row only needs the customer's ``latest`` prediction. A late row is inserted into the customer's
    history and may add, update or retract an alert. It only needs the ``links`` log from its own day onward,
    because each prediction is logged there with its predecessor whenever that predecessor changes.
    """
    spark = predictions.sparkSession
    rows = get_customer_predictions(predictions).drop("model_id")
    link_cols = [*PREDICTION_ORDER, PREDICTION]

    def get_latest_predictions(df: DataFrame) -> DataFrame:
        return get_latest_rows(df, [KEY], PREDICTION_ORDER)

    def get_active_alerts(alerts_df: DataFrame) -> DataFrame:
        return keep_last_written(alerts_df, "prediction_id").filter(
            "previous_prediction_id IS NOT NULL"
        )

    log = DeduplicatedLog(
        spark,
        files.join(output_dir, "seen"),
        rows.schema,
        ["prediction_id"],
        "scored_at",
    )
    link_schema = rows.withColumns(
        {"is_new": F.lit(True), "previous": F.struct(*link_cols)}
    ).schema
    links = TimeIndexedLog(
        spark, files.join(output_dir, "links"), link_schema, "scored_at"
    )
    latest = KeyedTable(
        spark, files.join(output_dir, "latest"), rows.schema, get_latest_predictions
    )
    alerts = KeyedTable(
        spark, files.join(output_dir, "alerts"), ALERT_SCHEMA, get_active_alerts
    )

    def get_candidate_neighbours(new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a superset of the stored predictions that directly precede or follow a new one."""
        n_rows = log.extent(batch_id).n_rows
        sort_key = F.struct(*PREDICTION_ORDER)
        latest_df = checkpoint(
            latest.read(lambda df: mostly_with_keys_of(df, new_df, [KEY], n_rows))
        )
        earliest_new_df = new_df.groupBy(KEY).agg(F.min(sort_key).alias("first"))
        late_df = (
            earliest_new_df.join(latest_df, KEY)
            .filter(F.col("first") < sort_key)
            .select(KEY, "first.scored_at")
        )
        if not (extent := Extent.of(late_df, "scored_at")).n_rows:
            return latest_df
        links_df = links.earlier(
            batch_id, range(extent.days[0], links.last_day(batch_id - 1) + 1)
        )
        endpoints = F.inline(
            F.array(
                F.struct(*link_cols),
                F.struct(*(f"previous.{name}" for name in link_cols)),
            )
        )
        history_df = (
            mostly_with_keys_of(links_df, late_df, [KEY], extent.n_rows)
            .select(KEY, endpoints)
            .dropna()
        )
        return checkpoint(latest_df.unionByName(history_df).distinct())

    def compute_links(new_df: DataFrame, batch_id: int) -> DataFrame:
        df = new_df.withColumn("is_new", F.lit(True))
        if batch_id:
            df = df.unionByName(
                get_candidate_neighbours(new_df, batch_id).withColumn(
                    "is_new", F.lit(False)
                )
            )
        changed_df = with_previous(df, [*link_cols, "is_new"]).filter(
            "is_new OR previous.is_new"
        )
        return changed_df.withColumn("previous", F.col("previous").dropFields("is_new"))

    def compute_changes(new_df: DataFrame, batch_id: int) -> DataFrame:
        links_df = links.append(batch_id, lambda: compute_links(new_df, batch_id))
        latest.merge(get_latest_predictions(new_df), batch_id)
        latest.compact()
        # If a stored prediction's new predecessor did not predict 0, the null ID retracts any existing alert.
        previous_id = F.when(
            F.col(f"previous.{PREDICTION}") == 0, F.col("previous.prediction_id")
        )
        churn_df = links_df.filter(
            (F.col(PREDICTION) == 1) & (previous_id.isNotNull() | ~F.col("is_new"))
        )
        return churn_df.select(
            "prediction_id",
            KEY,
            "scored_at",
            previous_id.alias("previous_prediction_id"),
        )

    return _start_merge_stream(rows, log, alerts, compute_changes, output_dir, trigger)


def match_outcomes(
    predictions: DataFrame,
    updates: DataFrame,
    output_dir: str,
    horizon: timedelta = OUTCOME_HORIZON,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain a table of predictions matched to the actual outcome in a subsequent customer record.

    Either side may arrive first. A late record replaces the existing match if its event time is earlier.
    """
    spark = predictions.sparkSession
    rows = build_timeline(predictions, updates).dropna(subset=[KEY])
    log = DeduplicatedLog(
        spark,
        files.join(output_dir, "seen"),
        rows.schema,
        ["prediction_id", "update_id"],
        "happened_at",
    )
    matches = KeyedTable(
        spark,
        files.join(output_dir, "matches"),
        MATCH_SCHEMA,
        lambda df: keep_last_written(df, "prediction_id"),
    )

    def compute_changes(new_df: DataFrame, batch_id: int) -> DataFrame:
        events_df = new_df.withColumn("is_new", F.lit(True))
        extent = log.extent(batch_id)
        max_days = horizon.days + 1
        if batch_id:
            window_df = log.earlier(
                batch_id,
                {
                    day + offset
                    for day in extent.days
                    for offset in range(-max_days, max_days + 1)
                },
            )
            history_df = checkpoint(
                mostly_with_keys_of(window_df, new_df, [KEY], extent.n_rows)
            )
            events_df = events_df.unionByName(
                history_df.withColumn("is_new", F.lit(False))
            )
        events_df = events_df.withColumn("record_is_new", F.col("is_new"))
        return (
            with_outcomes(events_df, horizon, also=["record_is_new"], has_copies=False)
            .filter("outcome IS NOT NULL AND (is_new OR record_is_new)")
            .select(
                "prediction_id",
                "model_id",
                KEY,
                PREDICTION,
                "update_id",
                "outcome",
                "accurate",
            )
        )

    return _start_merge_stream(rows, log, matches, compute_changes, output_dir, trigger)


def _start_merge_stream(
    rows: DataFrame,
    log: DeduplicatedLog,
    table: KeyedTable,
    compute_changes: Callable[[DataFrame, int], DataFrame],
    output_dir: str,
    trigger: Trigger,
) -> StreamJob:
    """Start a stream that merges ``compute_changes(new_df, batch_id)`` into the table exactly once per batch."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has_merged(batch_id):
            table.merge(
                compute_changes(log.append_new(batch, batch_id), batch_id), batch_id
            )

    return StreamJob(
        create_stream_writer(rows, output_dir, trigger)
        .foreachBatch(merge_batch)
        .start(),
        table.read,
        table.compact,
    )
