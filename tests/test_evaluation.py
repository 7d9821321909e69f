"""Test metrics against hand-computed results, and approximations against exact values."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnmill.operators import curves, history
from churnmill.operators.sketches import approximate_distinct
from churnmill.queries import evaluation, monitoring
from tests.compare import to_sorted_tuples
from tests.plain_models import reference_auc, reference_f1
from tests.rough_data import load_pandas

SCORED_SCHEMA = "model_id int, churn int, probability double, predictions double"


def load_log_with_month(data_dir):
    log = load_pandas(data_dir, "prediction_log")
    return log.assign(year_month=log.scored_at.dt.strftime("%Y-%m"))


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(frame):
    df = frame(
        SCORED_SCHEMA,
        [(1, 0, 0.5, 0.0), (1, 1, 0.5, 0.0), (2, 0, 0.2, 0.0), (3, 1, 0.2, 0.0)],
    )
    assert to_sorted_tuples(curves.roc_auc(df, ["model_id"])) == [
        (1, 1, 1, 0.5, 0.5),
        (2, 0, 1, None, None),
        (3, 1, 0, None, 1.0),
    ]


def test_outcome_is_strictly_after_prediction_and_within_horizon(frame):
    now = datetime(2024, 8, 20)
    tick = timedelta(microseconds=1)
    horizon = timedelta(hours=720)
    log = frame(
        "prediction_id int, customerid string, model_id int, scored_at timestamp_ntz, predictions double",
        [
            (i, customer, 1, now, 1.0)
            for i, customer in enumerate(["at once", "edge", "late", "tie", None])
        ],
    )
    updates = frame(
        "update_id int, customerid string, updated_at timestamp_ntz, churnstring string",
        [
            (1, "at once", now, "Yes"),
            (2, "edge", now + horizon, "Yes"),
            (3, "late", now + horizon + tick, "Yes"),
            (4, "tie", now + tick, "Yes"),
            (5, "tie", now + tick, "No"),
            (6, "tie", now + tick, "Pending"),
            (7, None, now + tick, "Yes"),
        ],
    )
    outcomes = history.with_outcomes(history.build_timeline(log, updates)).select(
        "prediction_id", "update_id"
    )
    assert to_sorted_tuples(outcomes) == [
        (0, None),
        (1, 2),
        (2, None),
        (3, 5),
        (4, None),
    ]


def test_approx_slice_auc_is_within_tolerance(spark, rough_dir):
    keys = ["model_id", "year_month", "seniorcitizen", "gender_female"]
    result = evaluation.approx_slice_auc(spark, rough_dir).toPandas()
    log = (
        load_log_with_month(rough_dir)
        .drop_duplicates("prediction_id")
        .dropna(subset=["churn", "probability"])
    )
    assert (result.positives + result.negatives).sum() == len(log)
    estimates = result.dropna(subset=keys).set_index(keys).roc_auc
    for key, group in log.groupby(keys):
        assert estimates[key] == pytest.approx(
            reference_auc(group.churn, group.probability), abs=0.004, nan_ok=True
        )


def test_approx_auc_is_within_tolerance_for_tightly_clustered_scores(spark):
    df = spark.range(200_000).selectExpr(
        "0 AS model_id", "int(id % 3 = 0) AS churn", "xxhash64(id) / 1e25 AS noise"
    )
    df = df.withColumn("probability", F.expr("0.5 + noise + churn * 4e-7"))
    exact = curves.roc_auc(df, ["model_id"]).first().roc_auc
    assert curves.approximate_auc(df, ["model_id"]).first().roc_auc == pytest.approx(
        exact, abs=0.003
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_dir):
    log = load_log_with_month(medium_dir)
    result = monitoring.approx_feature_quantiles(spark, medium_dir).collect()
    assert len(result) == log.year_month.nunique() * 4 * 5
    for row in result:
        values = log[row.column_name][log.year_month == row.year_month].dropna()
        min_rank = (values < row.quantile_value).sum() + 1
        max_rank = (values <= row.quantile_value).sum()
        target_rank = row.percent_point * len(values) / 100
        tol = 1 + 0.001 * len(values)
        assert (
            row.n_values == len(values)
            and min_rank <= max_rank
            and min_rank - tol <= target_rank <= max_rank + tol
        )


def test_approx_customer_counts_are_within_tolerance(spark, medium_dir):
    log = load_log_with_month(medium_dir).dropna(subset=["customerid", "predictions"])
    result = monitoring.approx_customers_scored(spark, medium_dir).collect()
    assert (
        len(result)
        == log.groupby(["model_id", "year_month"]).ngroups + log.model_id.nunique() + 1
    )
    for row in result:
        group = log[
            (log.model_id == (row.model_id or log.model_id))
            & (log.year_month == (row.year_month or log.year_month))
        ]
        assert row.n_rows == len(group)
        assert row.customers_scored == pytest.approx(
            group.customerid.nunique(), rel=0.03
        )
        assert row.customers_flagged == pytest.approx(
            group.customerid[group.predictions == 1].nunique(), rel=0.03
        )


def test_approx_distinct_counts_empty_string_and_ignores_null(frame):
    df = frame("k int, id string", [(1, ""), (1, ""), (2, None)])
    counts = approximate_distinct(df, ["k"], {"ids": F.col("id")}).collect()
    assert {row.k: row.ids for row in counts} == {1: 1, 2: 0, None: 1}


def test_f1_interval_matches_row_level_bootstrap(spark, rough_dir):
    log = (
        load_log_with_month(rough_dir)
        .drop_duplicates("prediction_id")
        .dropna(subset=["churn", "predictions"])
    )
    result = evaluation.bootstrap_f1_interval(spark, rough_dir).collect()
    assert len(result) == log.model_id.nunique()
    for row in result:
        labels, predictions = (
            log[log.model_id == row.model_id][["churn", "predictions"]].to_numpy().T
        )
        resamples = np.random.default_rng(1).integers(
            0, len(labels), (3000, len(labels))
        )
        low, high = np.quantile(
            [reference_f1(labels[idx], predictions[idx]) for idx in resamples],
            [0.025, 0.975],
        )
        assert (row.obs, row.f1_score) == (
            len(labels),
            pytest.approx(reference_f1(labels, predictions)),
        )
        assert (row.f1_low, row.f1_high) == pytest.approx(
            (low, high), abs=0.08 * (high - low)
        )
