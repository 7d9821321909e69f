"""Tests for the training jobs, with models evaluated on held-out customers."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from churnmill.models.classifier import Classifier
from churnmill.models.diagnostics import loss_curve
from churnmill.models.tabular import CANDIDATES, Candidate, TabularModel
from churnmill.operators.sampling import stratified_split
from churnmill.plans import training as jobs
from churnmill.queries import training
from churnmill.schema import NUMERIC_COLUMNS
from churnmill.sources.dataset import read_table, table_path
from tests.compare import assert_same_rows, run_sql
from tests.plain_models import reference_auc, reference_tree_correct_count
from tests.rough_data import load_pandas


def test_baseline_model_and_loss_curve(spark, medium_dir, tmp_path):
    scores = jobs.train_baseline(
        spark, table_path(medium_dir, "customer_features"), str(tmp_path)
    ).toPandas()
    holdout = scores[scores.split == "validation"]
    accuracy = (holdout.predictions == holdout.churn).mean()
    assert len(holdout) == -(-len(scores) // 4)
    assert (
        reference_auc(holdout.churn, holdout.probability) > 0.8
        and accuracy > 1 - holdout.churn.mean()
    )

    model = Classifier.load(spark, str(tmp_path / "model"))
    metrics = pd.read_parquet(tmp_path / "metrics").set_index("split")
    assert (
        len(model.signature) == 45
        and "churn" not in model.signature
        and len(model.trees) == 100
    )
    assert metrics.accuracy["validation"] == pytest.approx(accuracy)
    assert json.loads(metrics.params["train"])["max_depth"] == 8
    explanation = pd.read_parquet(tmp_path / "explanation")
    assert (
        len(explanation) == 45 and explanation.customerid.isin(holdout.customerid).all()
    )

    split_df = stratified_split(
        read_table(spark, medium_dir, "customer_features"), "customerid", "churn"
    )
    curve = loss_curve(split_df, model).toPandas().set_index("round_no")
    assert list(curve.index) == list(range(1, 101)) and list(
        curve.index[curve.is_best]
    ) == [curve.val_log_loss.idxmin()]
    assert curve.train_log_loss[100] == pytest.approx(metrics.log_loss["train"])
    assert curve.val_log_loss[100] == pytest.approx(metrics.log_loss["validation"])
    assert curve.val_log_loss[100] < 0.55 < curve.val_log_loss[1]


def test_tree_experiment(spark, medium_dir):
    result = training.decision_tree_experiment(spark, medium_dir).toPandas()
    test_pdf = result[result.split == "test"]
    assert list(result.mean_acc.unique()) == [
        pytest.approx((test_pdf.predictions == test_pdf.churn).mean())
    ]
    assert result.mean_acc[0] > max(0.77, 1 - test_pdf.churn.mean())


def test_logistic_coefficients_minimise_regularised_loss(spark, small_dir):
    result = training.train_logistic(spark, small_dir).toPandas().set_index("feature")
    features_pdf = load_pandas(small_dir, "customer_features")
    terms = result.drop("intercept")
    np.testing.assert_allclose(terms.std_value, features_pdf[terms.index].std(ddof=0))
    design = ((features_pdf[terms.index] - terms.mean_value) / terms.std_value).assign(
        intercept=1.0
    )
    penalties = (design.columns != "intercept") * 1.0
    coefs = np.zeros(design.shape[1])

    def objective(weights):
        margins = design.to_numpy() @ weights
        return (
            np.logaddexp(0, margins) - features_pdf.churn * margins
        ).sum() + penalties @ weights**2 / 2

    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            penalties
        )
        coefs -= np.linalg.solve(
            hessian, (probabilities - features_pdf.churn) @ design + penalties * coefs
        )
    assert objective(result.weight[design.columns].to_numpy()) == pytest.approx(
        objective(coefs), rel=1e-5
    )


def test_tree_node_statistics_match_training_data(spark, small_dir):
    pdf = load_pandas(small_dir, "customer_features")
    rows_by_path, n_correct = {"": pdf}, 0
    for node in sorted(training.train_decision_tree(spark, small_dir).collect()):
        node_pdf = rows_by_path.pop(node.node_path)
        assert (node.n_rows, node.churners, node.predictions) == (
            len(node_pdf),
            node_pdf.churn.sum(),
            node_pdf.churn.mean() > 0.5,
        )
        assert len(node.node_path) <= 4 and len(node_pdf) > 0
        if node.feature:
            left_mask = node_pdf[node.feature] <= node.threshold
            rows_by_path |= {
                node.node_path + "L": node_pdf[left_mask],
                node.node_path + "R": node_pdf[~left_mask],
            }
        else:
            n_correct += (node_pdf.churn == node.predictions).sum()
    assert not rows_by_path
    feature_matrix = pdf.drop(columns=["customerid", "churn"]).to_numpy()
    assert n_correct >= reference_tree_correct_count(
        feature_matrix, pdf.churn.to_numpy(), depth=4
    ) - 0.01 * len(pdf)


def test_backtest_does_not_leak_future_data(spark, rough_dir):
    records = load_pandas(rough_dir, "customer_updates").drop_duplicates("update_id")
    records = records[records.churnstring.isin(["Yes", "No"])].dropna(
        subset=["customerid", *NUMERIC_COLUMNS]
    )
    expected = []
    for month, test_pdf in records.groupby(records.updated_at.dt.to_period("M")):
        history_pdf = records[
            records[["updated_at", "arrived_at"]].max(axis=1) < month.start_time
        ]
        train_pdf = history_pdf.sort_values(
            ["updated_at", "update_id"]
        ).drop_duplicates("customerid", keep="last")
        if train_pdf.churnstring.nunique() == 2:
            expected.append(
                (
                    str(month),
                    len(train_pdf),
                    len(test_pdf),
                    (test_pdf.churnstring == "Yes").sum(),
                )
            )
    result = sorted(training.monthly_retrain_backtest(spark, rough_dir).collect())
    assert [row[:4] for row in result] == expected
    assert np.mean([row.roc_auc for row in result if row.roc_auc is not None]) > 0.7


def test_automl_multiclass_beats_majority_baseline(spark, medium_dir):
    matrix = training.automl_multiclass(spark, medium_dir).toPandas()
    class_counts = (
        load_pandas(medium_dir, "bronze_customers")
        .drop_duplicates()
        .contract.value_counts()
    )
    holdout_counts = matrix.groupby("actual").n_rows.sum()
    assert len(matrix) == 9 and holdout_counts.to_dict() == {
        name: -(-class_counts[name] // 4) for name in training.CONTRACT_TYPES
    }
    assert (
        matrix.query("actual == predicted").n_rows.sum()
        > holdout_counts.max() + 0.02 * holdout_counts.sum()
    )


@pytest.mark.parametrize(("hashed", "name_width"), [(["name"], 4096), ([], 300)])
def test_saved_pipeline_hashes_only_listed_columns_and_handles_unseen_values(
    spark, frame, tmp_path, hashed, name_width
):
    schema = "name string, colour string, size double, kind string"
    rows = [
        (f"n{n}", ["red", "blue"][n % 2], float(n), ["warm", "cold"][n % 2])
        for n in range(400)
    ]
    candidates = [Candidate("logistic", {"regParam": 0.1, "maxIter": 3})]
    input_columns = ["name", "colour", "size"]
    jobs.search_raw_table(
        frame(schema, rows),
        input_columns,
        "kind",
        str(tmp_path),
        candidates,
        hashed=hashed,
    )
    unseen_df = frame(
        schema,
        [
            (None, "red", None, None),
            ("new", "blue", float("nan"), None),
            ("x", "green", 1.0, None),
        ],
    )
    predictions = (
        TabularModel.load(spark, str(tmp_path / "model"))
        .pipeline.transform(unseen_df.drop("kind"))
        .collect()
    )
    assert [row.predicted for row in predictions][:2] == [
        "warm",
        "cold",
    ] and predictions[2].features.size == 3 + name_width


def test_baseline_is_independent_of_row_order_and_partitioning(
    spark, medium_dir, tmp_path
):
    shuffled_df = (
        read_table(spark, medium_dir, "customer_features")
        .repartition(3)
        .sortWithinPartitions("totalcharges")
    )
    shuffled_df.write.parquet(table_path(str(tmp_path), "customer_features"))
    assert_same_rows(
        training.baseline_train(spark, str(tmp_path)),
        training.baseline_train(spark, medium_dir),
    )


def test_gbt_loss_decreases_over_all_boosting_rounds(spark, small_dir):
    curve = training.train_gbt(spark, small_dir).toPandas().sort_values("round_no")
    assert list(curve.round_no) == list(range(1, 101)) and curve.is_best.sum() == 1
    assert (
        curve.train_log_loss.is_monotonic_decreasing
        and curve.val_log_loss.iloc[-1] < curve.val_log_loss.iloc[0]
    )


def test_automl_reports_all_trials_for_each_model_family(spark, small_dir):
    trials = training.automl_classify(spark, small_dir).toPandas()
    assert sorted(trials.model_family) == [
        "boosted",
        "logistic",
        "logistic",
        "tree",
        "tree",
    ]
    assert set(trials.run_status) == {"FINISHED"}
    assert trials.val_f1_score[trials.is_best].item() == trials.val_f1_score.max()


def test_training_evaluates_all_candidates_and_scores_all_raw_rows(spark, rough_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_trial_dirs = set(checkpoint_dir.glob("*/trials"))
    result_df = training.train_with_preprocessing(spark, rough_dir)
    is_labelled = "coalesce(churnstring IN ('Yes', 'No'), false)"
    expected = run_sql(
        f"SELECT customerid, churnstring, {is_labelled} AS is_split FROM bronze_customers",
        rough_dir,
    )
    assert_same_rows(
        result_df.selectExpr(
            "customerid", "churnstring", "split IS NOT NULL AS is_split"
        ),
        expected,
    )
    predictions = result_df.toPandas()
    holdout = predictions[predictions.split == "validation"].drop_duplicates()
    assert (
        set(predictions.predicted) == {"Yes", "No"}
        and (holdout.predicted == holdout.churnstring).mean() > 0.7
    )
    (trials,) = map(
        pd.read_parquet, set(checkpoint_dir.glob("*/trials")) - existing_trial_dirs
    )
    assert list(trials.model_family) == [candidate.family for candidate in CANDIDATES]
    assert trials.val_f1_score.notna().all()


def test_cross_validation_assigns_each_customer_to_one_fold(spark, small_dir):
    result = training.cross_validate(spark, small_dir).toPandas()
    assert sorted(result.customerid) == sorted(
        load_pandas(small_dir, "customer_features").customerid
    )
    assert set(result.fold) == set(range(5)) and result.notna().all(axis=None)
