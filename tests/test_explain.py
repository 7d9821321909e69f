"""Test feature attributions against Shapley values computed by brute force over all feature subsets."""

import itertools
import math

import numpy as np
import pytest

from churnmill.explain.exact import exact_shapley
from churnmill.explain.sampled import SMALL_BATCH_ROWS, sampled_shapley
from churnmill.models.classifier import BatchModel, Classifier, Predictor
from churnmill.models.trees import Split
from churnmill.operators.scaling import Scale
from churnmill.queries import explanation
from churnmill.sources.registry import ModelRegistry
from tests.plain_models import reference_margin
from tests.rough_data import load_pandas

FEATURE_NAMES = ["a", "b", "c", "d", "unused"]
SCHEMA = ", ".join(f"{name} double" for name in FEATURE_NAMES)
TREES = [
    Split(
        "a",
        1.0,
        Split("b", 0.0, 1.0, Split("a", 0.0, -2.0, Split("c", 2.0, 0.5, 3.0))),
        Split("c", 1.0, -1.0, 0.7),
    ),
    Split("b", 1.0, 0.2, Split("b", 0.0, 99.0, -0.4)),
    0.3,
]
# The intercept keeps every margin away from 0, where rounding error would determine the class.
MODEL = Classifier(FEATURE_NAMES, -0.65, {"c": 0.2, "d": -0.3}, TREES)
POINTS = np.random.default_rng(5).integers(0, 4, (24, len(FEATURE_NAMES))).astype(float)


def true_shapley(predict_fn, point):
    def coalition_value(coalition):
        samples = np.where(
            [i in coalition for i in range(len(FEATURE_NAMES))], point, POINTS
        )
        return np.mean(
            [predict_fn(dict(zip(FEATURE_NAMES, row, strict=True))) for row in samples]
        )

    indices = range(len(FEATURE_NAMES))
    values = {
        frozenset(s): coalition_value(s)
        for size in range(6)
        for s in itertools.combinations(indices, size)
    }
    return [
        sum(
            (values[s | {i}] - values[s]) / (5 * math.comb(4, len(s)))
            for s in values
            if i not in s
        )
        for i in indices
    ]


def collect_attributions(df, phi):
    return np.array([row[0] for row in df.select(phi).collect()])


@pytest.fixture(scope="module")
def customers(small_dir):
    return (
        load_pandas(small_dir, "customer_features")
        .set_index("customerid")
        .sort_index()
        .sort_index(axis=1)
    )


@pytest.fixture(scope="module")
def margins(spark, small_dir, customers):
    """Return a function that computes customer margins using the model in a given stage."""
    models = ModelRegistry(spark, small_dir).by_stage("churn", "Staging", "Production")
    batch_models = {
        stage: BatchModel(model, list(customers)) for stage, model in models.items()
    }
    return lambda stage, pdf: batch_models[stage].margins(pdf.to_numpy(float))


@pytest.mark.parametrize("scales", [{}, dict.fromkeys(FEATURE_NAMES, Scale(0.5, 0.8))])
def test_exact_shapley_matches_brute_force(frame, scales):
    model = Classifier(
        FEATURE_NAMES, MODEL.intercept, MODEL.weights, TREES, scales=scales
    )
    df = frame(SCHEMA, POINTS.tolist())
    expected = [
        true_shapley(lambda record: reference_margin(model, record), point)
        for point in POINTS
    ]
    np.testing.assert_allclose(
        collect_attributions(df, exact_shapley(model, df, FEATURE_NAMES)),
        expected,
        atol=1e-12,
    )


def test_sampled_shapley_approximates_brute_force_regardless_of_batch_size(frame):
    df = frame(SCHEMA, POINTS.tolist())
    phi = sampled_shapley(MODEL.predictor(FEATURE_NAMES), df, walks=4000)
    estimates = collect_attributions(df, phi)
    expected = [
        true_shapley(lambda record: reference_margin(MODEL, record) > 0, point)
        for point in POINTS
    ]
    np.testing.assert_allclose(estimates, expected, atol=0.025)
    assert not estimates[:, -1].any()
    np.testing.assert_allclose(
        collect_attributions(frame(SCHEMA, POINTS[:SMALL_BATCH_ROWS].tolist()), phi),
        estimates[:SMALL_BATCH_ROWS],
    )


def test_sampled_shapley_is_exact_for_linear_predictor(frame):
    predictor = Predictor(["a", "b"], lambda batch: batch @ [2, 3])
    phi = sampled_shapley(predictor, frame("a int, b int", [(0, 0), (0, 1)]))
    assert collect_attributions(frame("a int, b int", [(1, 1)]), phi).tolist() == [
        [2.0, 1.5]
    ]


def test_class_attributions_sum_to_prediction_minus_baseline(
    spark, small_dir, customers, margins
):
    result = explanation.shapley_values(spark, small_dir).toPandas()
    background = result.groupby("customerid").in_background.all()
    flagged = margins("Production", customers) > 0
    assert background.sum() == 100 and len(result) == 45 * len(customers)
    np.testing.assert_allclose(
        result.groupby("customerid").phi.sum(),
        flagged - flagged[background].mean(),
        atol=1e-9,
    )


def test_margin_attributions_sum_to_centered_margin_and_match_feature_importance(
    spark, small_dir, customers, margins
):
    phi = (
        explanation.shapley_trees(spark, small_dir)
        .toPandas()
        .pivot(index="customerid", columns="feature", values="phi")
    )
    staging_margins = margins("Staging", customers)
    np.testing.assert_allclose(
        phi.sum(axis=1), staging_margins - staging_margins.mean(), atol=1e-9
    )

    values = customers.drop(columns="churn")
    weights = ModelRegistry(spark, small_dir).load("churn", "Production").weights
    ranking = (
        explanation.feature_importance(spark, small_dir)
        .toPandas()
        .set_index(["stage", "feature"])
        .sort_index()
    )
    for stage, expected in {
        "Staging": phi,
        "Production": (values - values.mean()) * weights,
    }.items():
        ranked = ranking.loc[stage]
        used_features = expected.columns[expected.any()]
        np.testing.assert_allclose(ranked.importance, expected.abs().mean(), atol=1e-12)
        np.testing.assert_allclose(
            ranked.value_correlation,
            expected[used_features]
            .corrwith(values[used_features])
            .reindex(ranked.index),
        )
        assert list(ranked.importance_rank) == list(
            ranked.importance.round(10).rank(ascending=False, method="first")
        )


def test_permutation_importance_approximates_expected_accuracy_drop(
    spark, small_dir, customers, margins
):
    def accuracy(pdf):
        return ((margins("Staging", pdf) > 0) == pdf.churn).mean()

    result = (
        explanation.permutation_importance(spark, small_dir)
        .toPandas()
        .set_index("source_column")
    )
    np.testing.assert_allclose(result.base_accuracy, accuracy(customers))
    used_features = set(ModelRegistry(spark, small_dir).load("churn", "Staging").inputs)
    for source, names in (
        load_pandas(small_dir, "feature_specs")
        .groupby("source_column")
        .feature.agg(list)
        .items()
    ):
        donors = (
            customers.value_counts(names, normalize=True)
            .reset_index()
            .to_dict("records")
        )
        permuted_accuracy = sum(
            donor.pop("proportion") * accuracy(customers.assign(**donor))
            for donor in donors
        )
        tol = 1.5 / math.sqrt(len(customers)) if used_features & set(names) else 1e-12
        assert (
            abs(
                result.accuracy_drop[source] - (accuracy(customers) - permuted_accuracy)
            )
            <= tol
        )


def test_exact_shapley_sums_to_centered_margin_for_100_full_trees_of_depth_8(frame):
    rng = np.random.default_rng(8)
    names = [f"x{i}" for i in range(12)]

    def build_tree(unused_features):
        if len(unused_features) == len(names) - 8:
            return rng.normal()
        feature, *rest = rng.permutation(unused_features).tolist()
        return Split(feature, 0.5, build_tree(rest), build_tree(rest))

    model = Classifier(names, trees=[build_tree(names) for _ in range(100)])
    points = rng.random((30, len(names)))
    df = frame(", ".join(f"{name} double" for name in names), points.tolist())
    expected = BatchModel(model, names).margins(points)
    phi = collect_attributions(df, exact_shapley(model, df, names))
    np.testing.assert_allclose(phi.sum(axis=1), expected - expected.mean(), atol=1e-9)


def test_class_attributions_are_within_error_bound(spark, small_dir, customers):
    result = explanation.shapley_values(spark, small_dir).toPandas()
    model = ModelRegistry(spark, small_dir).load("churn", "Production")
    rng = np.random.default_rng(9)
    terms = customers.drop(columns="churn") * model.weights
    baselines = (
        terms[result.groupby("customerid").in_background.all()]
        .to_numpy()
        .repeat(40, axis=0)
    )

    def estimate_shapley(row_terms):
        """Average over 4,000 new feature permutations, computing the linear model's margin as a cumulative sum."""
        permutations = rng.random(baselines.shape).argsort(axis=1)
        deltas = np.take_along_axis(row_terms - baselines, permutations, axis=1)
        steps = np.column_stack([model.intercept + baselines.sum(axis=1), deltas])
        return np.bincount(
            permutations.ravel(), np.diff(1.0 * (steps.cumsum(axis=1) > 0)).ravel()
        ) / len(baselines)

    phi = result.pivot(index="customerid", columns="feature", values="phi")
    errors = phi - np.apply_along_axis(estimate_shapley, 1, terms.to_numpy())
    assert math.sqrt((errors**2).mean(axis=None)) <= 0.02
