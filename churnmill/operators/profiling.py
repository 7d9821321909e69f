"""Exact column statistics for profiling data before model training."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnmill.functions.naming import clean_name_column
from churnmill.functions.sql_text import (
    array,
    double_array,
    literal,
    number,
    null_if_missing,
    quote,
)
from churnmill.operators.frames import get_fields, create_small_dataframe
from churnmill.operators.matrices import sum_batches, to_matrix
from churnmill.operators.moments import compute_column_moments, collect_moments


def stack_categories(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot categorical columns into ``source_column`` and ``category``, with one row per input row and column."""
    pairs = array(
        f"struct({literal(name)} AS source_column, string({quote(name)}) AS category)"
        for name in columns
    )
    return df.selectExpr(*passthrough_cols, f"inline({pairs})")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``n``) of each value per ``position`` in ``columns``.

    Numeric values are returned in ``number`` and all others in ``text``. Both are null for missing values.
    """
    value_structs = array(
        (
            f"struct(string(NULL) AS text, {number(field.name)} AS number)"
            if isinstance(field.dataType, NumericType)
            else f"struct(string({quote(field.name)}) AS text, double(NULL) AS number)"
        )
        for field in get_fields(df, columns)
    )
    unpivoted_df = df.selectExpr(f"posexplode({value_structs}) AS (position, cell)")
    return unpivoted_df.groupBy("position", "cell.text", "cell.number").agg(
        F.count("*").alias("n")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with missing and distinct counts, the most frequent string, and numeric statistics."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]

    def add_column_name(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return stats_df.withColumn(
            "column_name", F.expr(f"string({array(map(literal, columns))}[position])")
        )

    counts_df = (
        value_counts(df, df.columns)
        .groupBy("position")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr(
                "sum(n) FILTER (WHERE text IS NULL AND number IS NULL) AS n_missing"
            ),
            F.expr("count(text) + count(number) AS n_distinct"),
            F.expr(
                "min(struct(-n AS rank, text)) FILTER (WHERE text IS NOT NULL) AS top"
            ),
        )
    )
    # Safe to broadcast: both summaries have one row per column.
    return (
        create_small_dataframe(
            df.sparkSession, [(name,) for name in df.columns], "column_name string"
        )
        .join(
            F.broadcast(add_column_name(counts_df, df.columns)), "column_name", "left"
        )
        .join(
            F.broadcast(
                add_column_name(
                    compute_column_moments(df, numeric_cols), numeric_cols
                ).drop("n_rows")
            ),
            "column_name",
            "left",
        )
        .selectExpr(
            "column_name",
            *(
                f"coalesce({count_col}, 0) AS {count_col}"
                for count_col in ("n_rows", "n_missing", "n_distinct")
            ),
            "top.text AS top_value",
            "-top.rank AS top_count",
            *(f"{statistic}_value" for statistic in ("min", "max", "mean", "std")),
        )
    )


def profile_missing_patterns(
    df: DataFrame, required_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return row counts and the churn rate for each combination of missing ``required_cols``.

    Complete rows have an empty combination. If other churn rates differ widely from theirs, dropping incomplete
    rows introduces bias.
    """
    missing_exprs = ", ".join(
        f"IF({null_if_missing(field)} IS NULL, {literal(field.name)}, NULL)"
        for field in get_fields(df, required_cols)
    )
    patterns_df = df.groupBy(
        F.expr(f"concat_ws(',', {missing_exprs})").alias("missing_columns")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count(label_col).alias("n_labelled"),
        F.count_if(F.col(label_col) == 1).alias("churners"),
    )
    # The unpartitioned window has at most one row per subset of the required columns, regardless of table size.
    return patterns_df.select(
        "missing_columns",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias(
            "row_share"
        ),
        "n_labelled",
        "churners",
        F.try_divide("churners", "n_labelled").alias("churn_rate"),
    )


def compute_rate_by_category(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the churn rate of labelled rows per column and category, and its ``lift`` over the overall rate."""
    labelled_df = df.filter(F.col(label_col).isNotNull())
    overall_rate = labelled_df.agg(F.avg(label_col)).scalar()
    return (
        stack_categories(labelled_df, columns, label_col)
        .groupBy("source_column", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(label_col).alias("churners"),
            F.avg(label_col).alias("churn_rate"),
        )
        .withColumn("lift", F.try_divide("churn_rate", overall_rate))
    )


def build_indicator_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the indicator column name for each category and flag case-insensitive name collisions."""
    names_df = (
        stack_categories(df, columns)
        .filter("category IS NOT NULL")
        .groupBy("source_column", "category")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "clean_name",
            clean_name_column(F.concat_ws("_", "source_column", "category")),
        )
        .withColumn("_folded", F.lower("clean_name"))
    )
    # n_rows is always positive. Referencing it prevents column pruning, so this branch can reuse the scan.
    collisions_df = names_df.groupBy("_folded").agg(
        (F.count_if(F.col("n_rows") > 0) > 1).alias("collides")
    )
    return names_df.join(collisions_df, "_folded").select(
        "source_column", "category", "clean_name", "n_rows", "collides"
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in column name order; null if either column is constant.

    The first pass computes means and standard deviations. The second sums products of the scaled values per batch.
    Missing values are imputed with the column mean.
    """
    columns = sorted(columns)
    moments = collect_moments(df, columns).values()
    means = np.array([stats.mean_value or 0.0 for stats in moments])
    norms = np.array(
        [stats.filled_std * np.sqrt(stats.n_rows) or np.nan for stats in moments]
    )
    row_indices, col_indices = np.triu_indices(len(columns), 1)

    def compute_dot_products(batch: pa.RecordBatch) -> np.ndarray:
        scaled = np.nan_to_num(to_matrix(batch.column(0)) - means) / norms
        return (scaled.T @ scaled)[row_indices, col_indices]

    coefficients = sum_batches(
        df.selectExpr(double_array(columns)), compute_dot_products, row_indices.shape
    ).clip(-1, 1)
    pairs = [
        (columns[i], columns[j], None if np.isnan(norms[i] * norms[j]) else coefficient)
        for i, j, coefficient in zip(
            row_indices, col_indices, coefficients.tolist(), strict=True
        )
    ]
    return create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )
