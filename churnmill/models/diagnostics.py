"""Diagnostics for fitted models: coefficients, tree rules, and loss per boosting round."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.functions.sql_text import double_array, quote
from churnmill.models.classifier import BatchModel, Classifier
from churnmill.models.trees import Split, nodes, tree_sql
from churnmill.operators.frames import create_small_dataframe
from churnmill.operators.matrices import sum_batches, to_matrix
from churnmill.operators.sampling import SPLIT, TRAIN
from churnmill.schema import LABEL, PREDICTION

CURVE_SCHEMA = "round_no int, train_rows bigint, val_rows bigint, train_log_loss double, val_log_loss double, is_best boolean"


def coefficients(spark: SparkSession, model: Classifier) -> DataFrame:
    """Return a linear model's weight and scaling parameters for each scaled feature, plus a row for the intercept."""
    rows = [
        (name, *model.scales.get(name, (0.0, 1.0)), weight)
        for name, weight in model.weights.items()
    ]
    rows.append(("intercept", None, None, model.intercept))
    return create_small_dataframe(
        spark,
        rows,
        "feature string, mean_value double, std_value double, weight double",
    )


def tree_rules(df: DataFrame, model: Classifier, label_col: str = LABEL) -> DataFrame:
    """Return the split rule, row count, churner count and majority class for each node of a single-tree model."""
    (tree,) = model.trees
    leaf_path_sql = tree_sql(
        tree,
        {name: model.prepared_sql(name) for name in model.inputs},
        lambda path, _: path,
    )
    rules = [
        (path, node.feature, node.threshold)
        for path, node in nodes(tree)
        if isinstance(node, Split)
    ]
    rules_df = create_small_dataframe(
        df.sparkSession, rules, "node_path string, feature string, threshold double"
    )
    return (
        df.groupBy(F.expr(leaf_path_sql).alias("leaf"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label_col) == 1).alias("churners"),
        )
        .withColumn("depth", F.explode(F.expr("sequence(0, length(leaf))")))
        .groupBy(F.expr("left(leaf, depth)").alias("node_path"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("churners").alias("churners"))
        .join(F.broadcast(rules_df), "node_path", "left")
        .selectExpr(
            *rules_df.columns,
            "n_rows",
            "churners",
            f"double(2 * churners > n_rows) AS {PREDICTION}",
        )
    )


def loss_curve(df: DataFrame, model: Classifier, label_col: str = LABEL) -> DataFrame:
    """Compute the log loss on the training and validation splits after each tree, in a single pass."""
    batch_model = BatchModel(model, model.inputs)
    n_trees = len(model.trees)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        signs = batch["sign"].to_numpy()
        is_train = batch["trained"].to_numpy()
        stages = itertools.islice(
            batch_model.staged_margins(np.asfortranarray(to_matrix(batch["inputs"]))),
            1,
            None,
        )
        masks = np.stack([is_train, 1 - is_train])
        return np.stack(
            [
                masks.sum(axis=1),
                *(masks @ np.logaddexp(0.0, -signs * margins) for margins in stages),
            ]
        )

    examples_df = df.selectExpr(
        f"{double_array(model.inputs)} AS inputs",
        f"2D * {quote(label_col)} - 1 AS sign",
        f"double({SPLIT} = '{TRAIN}') AS trained",
    )
    (train_rows, val_rows), *loss_sums = sum_batches(
        examples_df, aggregate_batch, (n_trees + 1, 2)
    ).tolist()
    best_index = min(range(n_trees), key=lambda index: loss_sums[index][1])
    records = [
        (
            index + 1,
            int(train_rows),
            int(val_rows),
            train_sum / train_rows,
            val_sum / val_rows,
            index == best_index,
        )
        for index, (train_sum, val_sum) in enumerate(loss_sums)
    ]
    return create_small_dataframe(df.sparkSession, records, CURVE_SCHEMA)
