"""Sparse one-hot encoding against a vocabulary of any size.

The vocabulary is a DataFrame and never has to fit on one machine. Low-cardinality columns are encoded with
literals in the query plan, without a shuffle; each high-cardinality column uses a lookup join.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import array, literal, quote, case_when
from churnmill.operators.keys import lookup_join
from churnmill.operators.ordered import OrderedGroups
from churnmill.sources.scratch import checkpoint

# Limits for inlining a column's categories as literals: maximum cardinality and maximum bytes per value.
INLINE_VALUES = 64
INLINE_BYTES = 16_384


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values, with a zero-based ``entry_no`` ordered by column, then value."""
    values_df = df.selectExpr(
        f"posexplode({array(map(quote, columns))}) AS (column_no, category)"
    ).dropna()
    # Checkpoint the distinct values: indexing reads them more than once, and they are usually far fewer than the rows.
    entries_df = checkpoint(values_df.distinct()).withColumn("entries", F.lit(1))
    indexed_df = OrderedGroups.of(
        entries_df, [], ["column_no", "category"]
    ).running_totals(entries_df, ["entries"])
    source_column = f"{array(map(literal, columns))}[column_no] AS source_column"
    return indexed_df.selectExpr(
        source_column, "category", "int(entries_running - 1) AS entry_no"
    )


def encode_sparse(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with ``width``, ``ones`` (the sorted active indices), ``n_null`` and ``n_unseen``."""
    passthrough_cols = [quote(name) for name in df.columns if name not in columns]
    sizes = (
        vocabulary_df.groupBy("source_column")
        .agg(F.count("*"), F.max(F.octet_length("category")))
        .collect()
    )
    lookup_cols = [
        name
        for name, count, max_bytes in sizes
        if count > INLINE_VALUES or max_bytes > INLINE_BYTES
    ]

    inline_mappings = defaultdict(dict)
    for entry in vocabulary_df.filter(
        ~F.col("source_column").isin(lookup_cols)
    ).collect():
        inline_mappings[entry.source_column][entry.category] = str(entry.entry_no)

    index_exprs = []
    for position, name in enumerate(columns):
        if name in lookup_cols:
            lookup_df = vocabulary_df.filter(F.col("source_column") == name).select(
                "category", "entry_no"
            )
            df = lookup_join(
                df, lookup_df.toDF(name, f"_entry_{position}"), [name], "left"
            )
            index_exprs.append(f"_entry_{position}")
        else:
            index_exprs.append(
                case_when(quote(name), inline_mappings[name], "int(NULL)")
            )

    null_count_expr = " + ".join(f"int({quote(name)} IS NULL)" for name in columns)
    return df.selectExpr(
        *passthrough_cols,
        f"int({sum(count for _, count, _ in sizes)}) AS width",
        f"sort_array(array_remove({array(f'coalesce({expr}, -1)' for expr in index_exprs)}, -1)) AS ones",
        f"{null_count_expr} AS n_null",
    ).withColumn("n_unseen", F.expr(f"{len(columns)} - size(ones) - n_null"))
