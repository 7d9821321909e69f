"""Maintenance jobs for the prediction log and the dashboard table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.functions.times import year_month
from churnmill.operators.encoding import FeatureEncoder
from churnmill.operators.history import compute_revenue_at_risk
from churnmill.operators.keys import deduplicate_wide_rows
from churnmill.sources import files
from churnmill.sources.catalog import overwrite_folder
from churnmill.sources.folders import NumberedFolders

DASHBOARD_SEGMENTS = ("contract", "internetservice")


def deduplicate_log(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the log deduplicated by ``prediction_id``, and return row and duplicate counts per model and month.

    Each run writes a new snapshot in ``output_dir``, so it can safely use the previous snapshot as input.
    """
    snapshots = NumberedFolders(log_df.sparkSession, output_dir, "snapshot")
    deduplicated_df = snapshots.commit(
        deduplicate_wide_rows(log_df, "prediction_id"), snapshots.unused_number()
    )
    counts_df = log_df.groupBy("prediction_id", "model_id", "scored_at").agg(
        F.count("*").alias("copies")
    )
    combined_df = counts_df.unionByName(
        deduplicated_df.selectExpr("model_id", "scored_at", "1 AS written"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy("model_id", year_month("scored_at")).agg(
        F.expr("sum(copies) AS rows_before"),
        F.expr("count(written) AS rows_after"),
        F.expr("count_if(copies > 1) AS repeated_ids"),
    )


def refresh_dashboard(
    log_df: DataFrame, encoder: FeatureEncoder, output_dir: str
) -> DataFrame:
    """Overwrite and return the predicted churn and revenue-at-risk summary by month, contract and internet service."""
    segments = [
        encoder.decode(source_column, unknown="unknown")
        for source_column in DASHBOARD_SEGMENTS
    ]
    return overwrite_folder(
        compute_revenue_at_risk(log_df, segments),
        files.join(output_dir, "churn_dashboard"),
    )
