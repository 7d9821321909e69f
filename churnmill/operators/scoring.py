"""Model scoring for DataFrames. Scoring is a projection, so it needs no shuffle and also works on streams."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmill.functions.labels import margin_to_class, margin_to_probability
from churnmill.functions.sql_text import array, double_array
from churnmill.models.classifier import BatchModel, Classifier, Predictor
from churnmill.operators.frames import get_fields
from churnmill.operators.matrices import map_matrix
from churnmill.schema import PREDICTION, PROBABILITY

# Models with at most this many weights and splits in total are scored in the JVM. Well above this limit, the
# generated method is too large for the JVM to compile, and NumPy on Arrow batches is several times faster.
MAX_SQL_TERMS = 64


def margins(models: Sequence[Classifier]) -> Column:
    """Return an array column with one margin per model. Input columns are read once for all models."""
    if sum(model.n_terms for model in models) <= MAX_SQL_TERMS:
        return F.expr(array(model.margin_sql() for model in models)).cast(
            "array<double>"
        )
    input_cols = sorted({name for model in models for name in model.inputs})
    batch_models = [BatchModel(model, input_cols) for model in models]

    def compute_batch_margins(batch: np.ndarray) -> np.ndarray:
        column_major = np.asfortranarray(batch)
        return np.column_stack([model.margins(column_major) for model in batch_models])

    return map_matrix(compute_batch_margins, F.expr(double_array(input_cols)))


def with_scores(rows: DataFrame, margin: Column) -> DataFrame:
    """Add ``probability`` and ``predictions`` columns derived from ``margin``."""
    return rows.withColumns(
        {
            PROBABILITY: margin_to_probability(margin),
            PREDICTION: margin_to_class(margin),
        }
    )


def score(rows: DataFrame, model: Classifier) -> DataFrame:
    """Add ``probability`` and ``predictions``. Input columns are resolved by name; no label is required."""
    get_fields(rows, model.inputs)
    return with_scores(rows, margins([model])[0])


def score_with_each(rows: DataFrame, models: dict[int, Classifier]) -> DataFrame:
    """Return each row once per model, with ``model_id``, ``probability`` and ``predictions``, in a single scan."""
    get_fields(rows, {name for model in models.values() for name in model.inputs})
    model_id = F.expr(f"bigint({array(map(str, models))}[_place])")
    exploded_df = rows.select(
        "*", F.posexplode(margins(list(models.values()))).alias("_place", "_margin")
    )
    return with_scores(
        exploded_df.withColumn("model_id", model_id), F.col("_margin")
    ).drop("_place", "_margin")


def apply_predictor(
    rows: DataFrame, predictor: Predictor, output_col: str = PREDICTION
) -> DataFrame:
    """Add predictions from an arbitrary Python predictor, passing it only the columns in its signature."""
    get_fields(rows, predictor.signature)

    def predict_batch(batch: np.ndarray) -> np.ndarray:
        return np.asarray(predictor.predict(batch), dtype=float).reshape(len(batch), 1)

    return rows.withColumn(
        output_col,
        map_matrix(predict_batch, F.expr(double_array(predictor.signature)))[0],
    )


def rank_by_expected_loss(
    scored_df: DataFrame, key: str, value_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows ranked by ``expected_loss`` (probability times ``value_col``)."""
    sort_order = [F.desc("expected_loss"), F.asc(key)]
    loss_df = scored_df.select(
        key,
        PROBABILITY,
        value_col,
        (F.col(PROBABILITY) * F.col(value_col)).alias("expected_loss"),
    )
    # The unpartitioned window runs after the limit, so it processes at most ``count`` rows.
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("risk_rank")
    return (
        loss_df.orderBy(*sort_order)
        .limit(count)
        .select(key, rank, PROBABILITY, value_col, "expected_loss")
    )
