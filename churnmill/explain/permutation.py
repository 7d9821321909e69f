"""Model-agnostic permutation importance: the drop in accuracy when a group of features is permuted.

Rows are randomly assigned to small blocks and randomly ordered, then feature values are rotated by a fixed offset
within each block. Replacements are thus sampled uniformly from the whole table, with one shuffle for all groups.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.functions.sql_text import double_array
from churnmill.models.classifier import Predictor
from churnmill.operators.frames import parallelism
from churnmill.operators.matrices import to_matrix
from churnmill.operators.sampling import draw

# Approximate maximum rows per block. Small tables are still split into a few blocks to use multiple cores.
BLOCK_ROWS = 16_000
MIN_BLOCKS = 8


def permutation_importance(
    df: DataFrame,
    key_col: str,
    label_col: str,
    predictor: Predictor,
    groups: Mapping[str, Sequence[str]],
    n_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``base_accuracy`` and the ``accuracy_drop`` from permuting each feature group (``source_column``).

    Each group is permuted ``n_repeats`` times, for a standard error of at most about
    ``0.5 / sqrt(n_repeats * n_rows)``.
    """
    n_rows = max(df.count(), 1)
    n_blocks = max(math.ceil(n_rows / BLOCK_ROWS), min(MIN_BLOCKS, n_rows // 100))
    signature = list(predictor.signature)
    indices = {
        group: [signature.index(name) for name in names if name in signature]
        for group, names in groups.items()
    }

    def evaluate_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        original = np.asfortranarray(to_matrix(block["inputs"].combine_chunks()))
        labels = block["label"].to_numpy()
        n_correct = np.sum(predictor.predict(original) == labels)
        drops = np.zeros(len(indices))
        for group_index, columns in enumerate(indices.values()):
            for repeat in range(n_repeats if columns and len(original) > 1 else 0):
                permuted = original.copy(order="F")
                permuted[:, columns] = np.roll(
                    original[:, columns], 1 + repeat % (len(original) - 1), axis=0
                )
                drops[group_index] += n_correct - np.sum(
                    predictor.predict(permuted) == labels
                )
        return pa.table(
            {
                "source_column": list(indices),
                "right": np.full(len(indices), n_correct),
                "lost": drops,
            }
        )

    inputs = F.expr(double_array(signature))
    input_df = df.select(
        draw(key_col, seed).alias("draw"),
        inputs.alias("inputs"),
        F.col(label_col).alias("label"),
    )
    # Sampling from the whole table would pick the row itself with probability 1 / n_rows, leaving it unchanged.
    accuracy_drop = F.sum("lost") / (n_repeats * n_rows) * ((n_rows - 1) / n_rows)
    return (
        input_df.withColumn("block", F.pmod("draw", F.lit(n_blocks)).cast("int"))
        .repartitionById(min(n_blocks, parallelism(df.sparkSession)), "block")
        .groupBy("block")
        .applyInArrow(evaluate_block, "source_column string, right bigint, lost double")
        .groupBy("source_column")
        .agg(
            (F.sum("right") / n_rows).alias("base_accuracy"),
            accuracy_drop.alias("accuracy_drop"),
        )
    )
