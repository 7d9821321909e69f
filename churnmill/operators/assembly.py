"""Feature vector assembly: numeric columns followed by hash buckets for high-cardinality string columns.

Each hashed column sets one bucket per row, so the vectors stay sparse throughout; dense ones would take 32 KB per row.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import column_name
from churnmill.operators.imputation import Filler

BUCKETS = 4096


def hashing_stages(
    input_col: str, output_col: str, num_buckets: int = BUCKETS
) -> list[Transformer]:
    """Build stages that hash each whole string to a one-hot bucket vector. Nulls are treated as empty strings."""
    return [
        Filler.constant([input_col]),
        FeatureHasher(
            inputCols=[input_col], outputCol=output_col, numFeatures=num_buckets
        ),
    ]


def assembly_stages(
    numeric: Sequence[str],
    hashed: Sequence[str] = (),
    output_col: str = "features",
    num_buckets: int = BUCKETS,
) -> list[Transformer]:
    """Build stages that assemble one vector: ``numeric`` columns in order, then each ``hashed`` column's buckets."""
    bucket_cols = {name: f"_{name}_buckets" for name in hashed}
    stages = [
        stage
        for name, bucket_col in bucket_cols.items()
        for stage in hashing_stages(name, bucket_col, num_buckets)
    ]
    return [
        *stages,
        VectorAssembler(
            inputCols=[*map(column_name, numeric), *bucket_cols.values()],
            outputCol=output_col,
        ),
    ]


def apply_stages(df: DataFrame, stages: Sequence[Transformer]) -> DataFrame:
    """Apply fitted stages in order."""
    return PipelineModel(list(stages)).transform(df)


def last_nonzero_entry(vector_col: str) -> Column:
    """Return a struct of a sparse vector's ``width`` and the ``position`` and ``value`` of its last non-zero entry."""
    vector_struct = F.unwrap_udt(vector_col)
    return F.struct(
        vector_struct["size"].alias("width"),
        F.element_at(vector_struct["indices"], -1).alias("position"),
        F.element_at(vector_struct["values"], -1).alias("value"),
    )


def with_leading_values(
    df: DataFrame, vector_col: str, count: int, output_col: str
) -> DataFrame:
    """Add a vector's first ``count`` entries as an array column, without densifying the rest."""
    sliced_df = VectorSlicer(
        inputCol=vector_col, outputCol=output_col, indices=list(range(count))
    ).transform(df)
    return sliced_df.withColumn(output_col, vector_to_array(F.col(output_col)))
