"""Metrics for detecting feature drift and prediction drift."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import array, literal, quote
from churnmill.functions.times import format_year_month, month_number
from churnmill.operators.encoding import FeatureEncoder, FeatureSpec
from churnmill.operators.frames import posexplode_nonempty
from churnmill.operators.keys import deduplicate_by_id
from churnmill.operators.ordered import OrderedGroups
from churnmill.schema import KEY, PROBABILITY
from churnmill.sources.scratch import checkpoint

# Lower bound on bin proportions, which keeps the population stability index (PSI) finite for empty bins.
MIN_BIN_SHARE = 0.0001


class Bins(NamedTuple):
    """A source column's bin definitions and baseline proportions. Bin 0 holds missing and unseen values."""

    specs: Sequence[FeatureSpec]
    edges: Sequence[float]
    shares: Mapping[int, float]

    def sql(self) -> str:
        """Build SQL for a raw value's bin: its indicator's 1-based index, or 1 plus the number of edges below it."""
        if self.specs[0].categories:
            conditions = [spec.matches for spec in self.specs]
        else:
            conditions = [
                f"{quote(self.specs[0].source_column)} <= {literal(edge)}"
                for edge in (*self.edges, math.inf)
            ]
        return f"CASE {' '.join(f'WHEN {condition} THEN {i}' for i, condition in enumerate(conditions, 1))} ELSE 0 END"


def baseline_bins(baseline_df: DataFrame, encoder: FeatureEncoder) -> list[Bins]:
    """Compute each source column's bins from a feature table: one per indicator or per distinct exact decile.

    The k-th decile is the smallest value with at least k/10 of the rows at or below it. Values share a bin exactly
    when floor(10 * fraction of rows below) is equal, so one frequency count yields both edges and proportions.
    """
    spec_groups = list(encoder.by_source().values())
    # Numeric values pass through. Indicators are packed into a bitmask, which is a power of two if exactly one is set.
    encoded_values = array(
        " + ".join(
            f"{2**bit}D * {quote(spec.feature)}" for bit, spec in enumerate(specs)
        )
        for specs in spec_groups
    )
    values_df = baseline_df.selectExpr(
        f"posexplode({encoded_values}) AS (position, value)"
    )
    counts_df = checkpoint(
        values_df.groupBy("position", "value").agg(F.count("*").alias("n"))
    )

    is_categorical = f"{array(literal(bool(specs[0].categories)) for specs in spec_groups)}[position]"
    category_index = f"array_position({array(f'{2**bit}D' for bit in range(max(map(len, spec_groups))))}, value)"
    decile_index = "10 * (n_running - n) DIV n_total"
    # Safe to collect: each column has at most ten bins, or its number of indicators plus one.
    bin_rows = sorted(
        OrderedGroups.of(counts_df, ["position"], ["value"])
        .running_totals(counts_df, ["n"])
        .groupBy(
            "position",
            F.expr(f"IF({is_categorical}, {category_index}, {decile_index})").alias(
                "cell"
            ),
        )
        .agg(
            F.max("value").alias("top"), (F.sum("n") / F.max("n_total")).alias("share")
        )
        .collect()
    )

    def build_bins(position: int, specs: Sequence[FeatureSpec]) -> Bins:
        rows = [row for row in bin_rows if row.position == position]
        if specs[0].categories:
            return Bins(specs, [], {row.cell: row.share for row in rows})
        return Bins(
            specs,
            [row.top for row in rows if row.cell < 9],
            dict(enumerate((row.share for row in rows), 1)),
        )

    return [build_bins(position, specs) for position, specs in enumerate(spec_groups)]


def population_stability(
    updates_df: DataFrame, column_bins: Sequence[Bins]
) -> DataFrame:
    """Compute the monthly population stability index of each source column against its baseline bins."""
    bin_indices = range(
        2 + max(max(len(bins.specs), len(bins.edges)) for bins in column_bins)
    )
    min_share = literal(MIN_BIN_SHARE)
    actual = array(
        f"greatest(sum(IF(bin = {b}, n, 0)) / sum(n), {min_share})" for b in bin_indices
    )
    expected = array(
        array(literal(max(bins.shares.get(b, 0), MIN_BIN_SHARE)) for b in bin_indices)
        for bins in column_bins
    )
    psi_terms = f"zip_with(actual, {expected}[position], (a, b) -> (a - b) * ln(a / b))"
    source_names = array(literal(bins.specs[0].source_column) for bins in column_bins)
    assigned_bins = F.expr(array(bins.sql() for bins in column_bins)).alias("bins")
    return (
        deduplicate_by_id(
            updates_df,
            "update_id",
            month_number("updated_at").alias("month"),
            assigned_bins,
        )
        .select("month", posexplode_nonempty("bins", "position", "bin"))
        .groupBy("month", "position", "bin")
        .agg(F.count("*").alias("n"))
        .groupBy("month", "position")
        .agg(F.sum("n").alias("n_updates"), F.expr(actual).alias("actual"))
        .select(
            format_year_month("month"),
            F.expr(f"{source_names}[position] AS source_column"),
            "n_updates",
            F.expr(f"reduce({psi_terms}, 0D, (total, term) -> total + term) AS psi"),
        )
    )


def score_shift(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov distance of logged probabilities per group."""
    monthly_df = predictions_df.withColumn("month", month_number("scored_at"))
    # Count each probability twice: in its own month, and as the baseline for the next month.
    periods = "inline(array(struct(month, 1 AS now, 0 AS past), struct(month + 1 AS month, 0 AS now, 1 AS past)))"
    counts_df = (
        deduplicate_by_id(monthly_df, "prediction_id", *keys, "month", PROBABILITY)
        .selectExpr(*keys, PROBABILITY, periods)
        .groupBy(*keys, "month", PROBABILITY)
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    )
    cdf_diff = (
        "try_divide(now_running, now_total) - try_divide(past_running, past_total)"
    )
    return (
        OrderedGroups.of(
            monthly_df.selectExpr(*keys, PROBABILITY, periods),
            [*keys, "month"],
            [PROBABILITY],
        )
        .running_totals(counts_df, ["now", "past"])
        .groupBy(*keys, "month")
        .agg(
            F.expr("sum(now) AS obs"),
            F.expr(
                f"try_divide(sum(now * {PROBABILITY}), sum(now)) AS mean_probability"
            ),
            F.expr(f"max(abs({cdf_diff})) AS ks_distance"),
        )
        .filter("obs > 0")
        .select(
            *keys, format_year_month("month"), "obs", "mean_probability", "ks_distance"
        )
    )


def unseen_categories(updates_df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Report counts and first/last timestamps of unseen categories, which the encoder silently maps to all zeros."""
    unseen_values = array(
        f"IF({' OR '.join(spec.matches for spec in specs)}, NULL, {quote(source)})"
        for source, specs in encoder.by_source().items()
        if specs[0].categories
    )
    source_names = array(
        literal(source)
        for source, specs in encoder.by_source().items()
        if specs[0].categories
    )
    return (
        updates_df.selectExpr(
            "update_id",
            KEY,
            "updated_at",
            f"posexplode({unseen_values}) AS (position, category)",
        )
        .filter("category IS NOT NULL")
        .distinct()
        .groupBy(F.expr(f"{source_names}[position]").alias("source_column"), "category")
        .agg(
            F.count("*").alias("n_updates"),
            F.count_distinct(KEY).alias("n_customers"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
    )
