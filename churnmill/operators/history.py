"""Customer history queries over the append-only prediction log."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmill.functions.labels import encode_label, is_correct
from churnmill.functions.sql_text import number
from churnmill.functions.times import format_year_month, month_number, year_month
from churnmill.operators.frames import columns_except
from churnmill.operators.keys import get_latest_rows
from churnmill.operators.ordered import PIECE, OrderedGroups
from churnmill.operators.slices import with_accuracy
from churnmill.schema import KEY, PREDICTION, PREDICTION_ORDER

# Maximum time between a prediction and the customer update that provides its outcome.
OUTCOME_HORIZON = timedelta(days=30)

_HAS_CUSTOMER_AND_PREDICTION = f"{KEY} IS NOT NULL AND {PREDICTION} IS NOT NULL"


def get_customer_predictions(log_df: DataFrame) -> DataFrame:
    """Return successful predictions with a non-null customer key, excluding feature columns."""
    return log_df.filter(_HAS_CUSTOMER_AND_PREDICTION).select(
        "prediction_id", "model_id", KEY, "scored_at", PREDICTION
    )


def with_previous(predictions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the customer's prior prediction. Input must be deduplicated."""
    current_df = predictions_df.withColumn("_current", F.struct(*columns))
    customer_groups = OrderedGroups.of(predictions_df, [KEY], PREDICTION_ORDER)
    return customer_groups.nearest_value(current_df, "_current", "previous").drop(
        "_current"
    )


def get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return each customer's latest prediction, previous prediction and prediction count.

    The log is shuffled and sorted once, with skewed customers split into chunks. Only one row per chunk is passed
    to the final merge.
    """
    predictions_df = get_customer_predictions(log_df)
    chunked_df = OrderedGroups.of(predictions_df, [KEY], PREDICTION_ORDER).with_pieces(
        predictions_df
    )
    # Sort by all columns so that exact duplicates are adjacent.
    order_cols = [
        *PREDICTION_ORDER,
        *columns_except(predictions_df, KEY, *PREDICTION_ORDER),
    ]
    window = Window.partitionBy(KEY, PIECE).orderBy(*map(F.desc, order_cols))
    is_duplicate = reduce(
        and_,
        (
            F.lag(name).over(window).eqNullSafe(F.col(name))
            for name in predictions_df.columns
        ),
    )
    deduped_df = (
        chunked_df.withColumn("_is_copy", is_duplicate)
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )
    runs_df = deduped_df.withColumns(
        {"previous_predictions": F.lit(None), "n_predictions": F.lit(1)}
    )
    latest_df = _merge_runs(_merge_runs(runs_df, [KEY, PIECE]), [KEY])
    return latest_df.select(KEY, *columns_except(latest_df, KEY, PIECE))


def _merge_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive runs into one per group. A run is stored as its last row, previous prediction and length."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, PREDICTION_ORDER))
    unbounded_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_cols = {
        "previous_predictions": F.coalesce(
            "previous_predictions", F.lead(PREDICTION).over(newest_first)
        ),
        "n_predictions": F.sum("n_predictions").over(unbounded_window),
        "_age": F.row_number().over(newest_first),
    }
    return runs_df.withColumns(merged_cols).filter("_age = 1").drop("_age")


def compute_revenue_at_risk(
    log_df: DataFrame, segments: list[Column], charge_col: str = "monthlycharges"
) -> DataFrame:
    """Aggregate customers, predicted churners and revenue by month and segment.

    Uses each customer's latest prediction in each month.
    """
    segment_names = log_df.select(*segments).columns
    predictions_df = log_df.filter(_HAS_CUSTOMER_AND_PREDICTION).select(
        KEY,
        month_number("scored_at").alias("month"),
        *PREDICTION_ORDER,
        *segments,
        (F.col(PREDICTION) == 1).alias("leaves"),
        F.expr(f"coalesce({number(charge_col)}, 0D) AS charge"),
    )
    summary_df = (
        get_latest_rows(predictions_df, [KEY, "month"], PREDICTION_ORDER)
        .groupBy("month", *segment_names)
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(leaves) AS predicted_churners"),
            F.expr("count_if(leaves) / count(*) AS predicted_rate"),
            F.expr("sum(charge) AS monthly_revenue"),
            F.expr("sum(IF(leaves, charge, 0D)) AS revenue_at_risk"),
        )
    )
    return summary_df.select(
        format_year_month("month"), *columns_except(summary_df, "month")
    )


def build_timeline(log_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union successful predictions and labelled customer updates into a batch or streaming event timeline.

    An event has a ``prediction_id`` or an ``update_id``, never both.
    """
    predictions_df = log_df.filter(F.col(PREDICTION).isNotNull()).select(
        KEY,
        F.col("scored_at").alias("happened_at"),
        "prediction_id",
        "model_id",
        PREDICTION,
    )
    outcomes_df = updates_df.select(
        KEY,
        F.col("updated_at").alias("happened_at"),
        "update_id",
        encode_label().alias("outcome"),
    )
    return predictions_df.unionByName(outcomes_df.dropna(), allowMissingColumns=True)


def with_outcomes(
    events_df: DataFrame,
    horizon: timedelta = OUTCOME_HORIZON,
    also: Sequence[str] = (),
    has_copies: bool = True,
) -> DataFrame:
    """Attach an outcome to each distinct prediction in a timeline using a forward as-of join.

    A prediction matches the customer's earliest update strictly after it and within ``horizon``, with ties broken
    by highest ID. The update provides ``update_id``, ``outcome`` and the columns in ``also``. Matching uses a window
    over the sorted timeline to avoid generating prediction-update pairs.
    """
    outcome_cols = ["update_id", "outcome", *also]
    # Updates (null prediction_id) sort first on ties, so they never match a prediction with the same timestamp.
    order_cols = ["happened_at", "prediction_id", "_highest_first"]
    sortable_df = events_df.withColumn("_highest_first", F.bitwise_not("update_id"))
    deduped_df = sortable_df.distinct() if has_copies else sortable_df
    update_struct = F.when(
        F.isnotnull("update_id"), F.struct("happened_at", *outcome_cols)
    )
    within_horizon = F.col("_next.happened_at") <= F.col("happened_at") + horizon
    return (
        OrderedGroups.of(sortable_df, [KEY], order_cols)
        .nearest_value(
            deduped_df.withColumn("_record", update_struct),
            "_record",
            "_next",
            following=True,
        )
        .filter("prediction_id IS NOT NULL")
        .withColumns(
            {
                name: F.when(within_horizon, F.col(f"_next.{name}"))
                for name in outcome_cols
            }
        )
        .select(*events_df.columns, is_correct("outcome").alias("accurate"))
    )


def compute_delayed_accuracy(
    log_df: DataFrame, updates_df: DataFrame, horizon: timedelta = OUTCOME_HORIZON
) -> DataFrame:
    """Compute prediction accuracy per model and month against outcomes from later customer updates."""
    outcomes_df = with_outcomes(build_timeline(log_df, updates_df), horizon)
    counts_df = outcomes_df.groupBy("model_id", year_month("happened_at")).agg(
        F.expr("count(*) AS n_predictions"),
        F.expr("count(outcome) AS obs"),
        F.expr("count_if(outcome = 1) AS churners"),
        F.expr("sum(accurate) AS acc"),
    )
    return with_accuracy(counts_df)
