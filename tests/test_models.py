"""Test scoring and fitting against row-by-row reference implementations."""

import dataclasses
import gc
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from churnmill.models.classifier import BatchModel, Classifier, Predictor
from churnmill.models.trees import Split, nodes
from churnmill.operators import matrices, scoring
from churnmill.operators.scaling import Scale
from churnmill.plans.training import fit_classifier
from churnmill.sources.dataset import read_table
from tests.compare import to_sorted_tuples
from tests.plain_models import reference_margin, prepared

INPUTS = ["a", "b", "flag", "same"]
SCHEMA = "customerid int, a double, b double, flag bigint, same double, churn int"
TREE = Split("a", 1.0, -0.5, Split("flag", 0.5, 0.25, 2.0))
SCALED_MODEL = Classifier(
    INPUTS,
    0.1,
    {"b": -0.3},
    [TREE],
    {"a": 2.0, "b": 1.0, "flag": 0.4},
    dict.fromkeys(INPUTS, Scale(0.2, 0.8)),
)


@pytest.fixture(scope="module")
def table():
    """Customers whose churn depends on ``a`` and ``flag``; ``b`` has NaNs and an outlier, and ``same`` is constant."""
    rng = np.random.default_rng(3)
    a = rng.normal(size=600).round(1)
    b = rng.normal(50, 9, 600)
    flag = rng.integers(0, 2, 600)
    b[::17], b[1] = np.nan, 1e4
    churn = rng.random(600) < 1 / (1 + np.exp(1 - 2 * a - flag))
    return pd.DataFrame(
        {
            "customerid": range(600),
            "a": a,
            "b": b,
            "flag": flag,
            "same": 0.1,
            "churn": churn.astype(int),
        }
    )


@pytest.fixture
def rows(frame, table):
    return frame(SCHEMA, table.itertuples(index=False)).repartition(2)


@pytest.mark.parametrize("sql_limit", [0, scoring.MAX_SQL_TERMS])
@pytest.mark.parametrize(
    "model", [Classifier(INPUTS, 0.5, {"b": 0.0}, [TREE, 0.0]), SCALED_MODEL]
)
def test_sql_and_numpy_scoring_match_reference(frame, monkeypatch, sql_limit, model):
    monkeypatch.setattr(scoring, "MAX_SQL_TERMS", sql_limit)
    values = [
        (0, 1.0, 3.0, 1),
        (1, 1.1, -2.0, 1),
        (2, 5.0, 0.0, 0),
        (3, None, 1.0, 0),
        (4, 0.0, float("nan"), 1),
    ]
    for row in scoring.score(
        frame("id int, a double, b double, flag bigint", values), model
    ).collect():
        margin = reference_margin(model, row.asDict())
        expected = (
            (None, None)
            if np.isnan(margin)
            else (pytest.approx(1 / (1 + np.exp(-margin))), float(margin > 0))
        )
        assert (row.probability, row.predictions) == expected


def test_scores_tree_with_more_than_256_leaves(spark):
    def build_tree(low, high):
        mid = (low + high) // 2
        return (
            float(low)
            if low == high
            else Split(
                "id", float(mid), build_tree(low, mid), build_tree(mid + 1, high)
            )
        )

    margin = scoring.margins([Classifier(["id"], trees=[build_tree(0, 699)])])[0]
    assert spark.range(700).where(margin == F.col("id")).count() == 700


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    SCALED_MODEL.save(spark, str(tmp_path))
    assert Classifier.load(spark, str(tmp_path)) == SCALED_MODEL
    with pytest.raises(FileExistsError):
        SCALED_MODEL.save(spark, str(tmp_path))


def test_predictor_receives_exactly_its_signature_columns(frame):
    df = frame("churn int, a double, b int", [(1, 1.0, 10), (0, 2.0, 30)])
    predictor = Predictor(["b", "a"], lambda batch: [b - a for b, a in batch])
    assert to_sorted_tuples(
        scoring.apply_predictor(df, predictor).select("predictions")
    ) == [(9.0,), (28.0,)]
    with pytest.raises(ValueError, match="lacks these columns: b"):
        scoring.apply_predictor(df.drop("b"), predictor)


def test_sum_batches_merges_partial_sums_in_stages(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_FAN_IN", 3)
    df = spark.range(0, 1000, 1, 11)
    total = matrices.sum_batches(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]), (2,)
    )
    assert total.tolist() == [1000, 499_500]


def test_tree_scoring_frees_each_batch_without_garbage_collection():
    model = BatchModel(SCALED_MODEL, SCALED_MODEL.inputs)
    batch = np.ones((10_000, len(SCALED_MODEL.inputs)))
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(20):
            model.margins(batch)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < batch.nbytes
