"""Tests for the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from churnmill.queries.index import QUERIES
from tests.plans import count_shuffled_rows


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name", ["stratified_split", "impute_mode", "prediction_correct", "reason_codes"]
)
def test_fitted_transforms_do_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_final_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    ["shapley_trees", "feature_importance", "model_leaderboard", "shadow_scoring"],
)
def test_python_udfs_run_in_single_arrow_eval(spark, small_dir, name):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "roc_auc",
        "threshold_curve",
        "lift_deciles",
        "latest_prediction",
        "slice_error_rates",
    ],
)
def test_branches_share_single_column_pruned_scan(spark, small_dir, name):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(QUERIES[name](spark, small_dir))
    )
    assert len(columns.split(",")) <= 6


def test_assemble_features_shuffles_small_fraction_of_rows(spark, small_dir):
    vectors_df = QUERIES["assemble_features"](spark, small_dir)
    assert 0 < count_shuffled_rows(vectors_df) < vectors_df.count() / 10
