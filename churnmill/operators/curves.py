"""Ranking metrics for churn probabilities: ROC, precision-recall and lift.

Inputs must have a label and a probability column. If ``id_col`` is given, rows are deduplicated by it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmill.functions.sql_text import array, literal, quote
from churnmill.operators.keys import deduplicate_by_id
from churnmill.operators.matrices import map_matrix
from churnmill.operators.ordered import OrderedGroups
from churnmill.schema import LABEL, PROBABILITY


def _counts_by_threshold(
    scored_df: DataFrame, keys: Sequence[str], id_col: str | None, label: str
) -> DataFrame:
    """Count positives and negatives at each distinct probability, at or above it, and in the whole group."""
    df = (
        deduplicate_by_id(scored_df, id_col, *keys, PROBABILITY, label)
        if id_col
        else scored_df
    )
    counts_df = df.groupBy(*keys, PROBABILITY).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    totals_df = OrderedGroups.of(scored_df, keys, [PROBABILITY]).running_totals(
        counts_df, ["pos", "neg"], descending=True
    )
    renames = {
        "pos_running": "tp",
        "neg_running": "fp",
        "pos_total": "positives",
        "neg_total": "negatives",
    }
    return totals_df.withColumnsRenamed(renames)


def roc_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    id_col: str | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Compute the exact ROC AUC (ties get half credit) and average precision per group."""
    thresholds_df = _counts_by_threshold(scored_df, keys, id_col, label)
    return thresholds_df.groupBy(*keys).agg(
        F.expr("sum(pos) AS positives"),
        F.expr("sum(neg) AS negatives"),
        F.expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
        ),
        F.expr(
            "try_divide(sum(pos * try_divide(tp, tp + fp)), sum(pos)) AS average_precision"
        ),
    )


def threshold_curve(
    scored_df: DataFrame,
    keys: Sequence[str],
    id_col: str | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Compute all ROC and precision-recall curve points. ``is_best`` flags the highest threshold that maximizes F1."""
    curve_df = _counts_by_threshold(scored_df, keys, id_col, label).selectExpr(
        *keys,
        f"{PROBABILITY} AS threshold",
        "tp",
        "fp",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(2 * tp, tp + fp + positives) AS f1_score",
    )
    # Include the threshold in the join key so that large groups do not cause partition skew.
    points_df = curve_df.withColumn("_point", F.struct(*keys, "threshold"))
    best_df = (
        points_df.groupBy(*keys)
        .agg(F.expr("max_by(_point, struct(f1_score, threshold)) AS _best"))
        .select("_best")
    )
    joined_df = points_df.join(best_df, F.col("_point") == F.col("_best"), "left")
    return joined_df.select(
        *curve_df.columns, F.col("_best").isNotNull().alias("is_best")
    )


def lift_deciles(
    scored_df: DataFrame, keys: Sequence[str], id_col: str, label: str = LABEL
) -> DataFrame:
    """Compute the churner count, lift and cumulative gain per decile, ranked by descending probability.

    Ties are broken by ascending ``id_col``.
    """
    df = scored_df.withColumn("_safety", -F.col(PROBABILITY))
    order_by = ["_safety", id_col]
    deduplicated_df = deduplicate_by_id(df, id_col, *keys, "_safety", label).withColumn(
        "rank", F.lit(1)
    )
    deciles_df = (
        OrderedGroups.of(df, keys, order_by)
        .running_totals(deduplicated_df, ["rank"])
        .groupBy(
            *keys,
            F.expr("int(1 + 10 * (rank_running - 1) DIV rank_total)").alias("decile"),
        )
        .agg(F.count("*").alias("obs"), F.count_if(F.col(label) == 1).alias("churners"))
    )
    # Each window partition has at most ten rows after the aggregation.
    window = Window.partitionBy(*keys)
    total_churners = F.sum("churners").over(window)
    return deciles_df.withColumns(
        {
            "lift": F.try_divide(
                F.expr("churners / obs"), total_churners / F.sum("obs").over(window)
            ),
            "captured_share": F.try_divide(
                F.sum("churners").over(window.orderBy("decile")), total_churners
            ),
        }
    )


def approximate_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    num_quantiles: int = 500,
    label: str = LABEL,
) -> DataFrame:
    """Estimate ROC AUC to within ``1.5 / num_quantiles`` without sorting the rows.

    Each class's score distribution is approximated by evenly spaced quantiles from mergeable sketches.
    """
    levels = array(literal((i + 0.5) / num_quantiles) for i in range(num_quantiles))

    def build_quantiles_sql(label_value: int) -> str:
        sketch = f"percentile_approx(IF({quote(label)} = {label_value}, {PROBABILITY}, NULL), {levels}, {4 * num_quantiles})"
        return f"coalesce({sketch}, array_repeat(0D, {num_quantiles}))"

    def compute_auc(quantiles: np.ndarray) -> list[float]:
        rank_sum = sum(
            np.searchsorted(
                quantiles[num_quantiles:], quantiles[:num_quantiles], side
            ).sum()
            for side in ("left", "right")
        )
        return [rank_sum / (2 * num_quantiles * num_quantiles)]

    quantiles_df = scored_df.groupBy(*keys).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.expr(f"concat({build_quantiles_sql(1)}, {build_quantiles_sql(0)})").alias(
            "roc_auc"
        ),
    )
    estimate = map_matrix(
        lambda batch: np.apply_along_axis(compute_auc, 1, batch), F.col("roc_auc")
    )[0]
    return quantiles_df.withColumn(
        "roc_auc", F.when(F.expr("positives > 0 AND negatives > 0"), estimate)
    )
