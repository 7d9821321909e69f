"""Low-cost approximate aggregations for routine monitoring. Only fixed-size sketches are shuffled, never rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import array, literal, number

# Each HyperLogLog sketch has 2**REGISTER_BITS registers, for a standard error of about 0.8%.
REGISTER_BITS = 14


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the given percentiles per group and column, with a relative rank error of at most ``rank_error``."""
    levels = array(literal(percent / 100) for percent in percents)
    summaries = array(
        f"struct({literal(name)} AS column_name, count({number(name)}) AS n_values, "
        f"percentile_approx({number(name)}, {levels}, {round(1 / rank_error)}) AS quantiles)"
        for name in columns
    )
    return (
        df.groupBy(*keys)
        .agg(F.expr(summaries).alias("summaries"))
        .selectExpr(*keys, "inline(summaries)")
        .selectExpr("*", "posexplode(quantiles) AS (position, quantile_value)")
        .selectExpr(
            *keys,
            "column_name",
            f"{array(map(str, percents))}[position] AS percent_point",
            "n_values",
            "quantile_value",
        )
    )


def approximate_distinct(
    df: DataFrame, keys: Sequence[str], columns_by_alias: Mapping[str, Column]
) -> DataFrame:
    """Return ``n_rows`` and an approximate distinct count per alias for each level of a rollup over ``keys``.

    Sketches are built once at the finest grain, then merged for the coarser levels.
    """
    # Hash values first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), REGISTER_BITS
        ).alias(name)
        for name, column in columns_by_alias.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_alias
    ]
    sketches_df = df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *sketches)
    return sketches_df.rollup(*keys).agg(F.sum("n_rows").alias("n_rows"), *estimates)
