"""Training jobs. Each writes a model or its scores, along with supporting tables, to ``run_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.explain.sampled import BACKGROUND_SEED, BACKGROUND_SIZE, sampled_shapley
from churnmill.explain.summaries import stack_attributions
from churnmill.functions.labels import margin_to_class, is_correct
from churnmill.functions.sql_text import struct_of
from churnmill.models.boosting import BoostedTrees
from churnmill.models.classifier import Classifier
from churnmill.models.learners import DecisionTree, Learner, params_json
from churnmill.models.resampling import out_of_fold_margins
from churnmill.models.search import BUDGET_S, Budget, describe_winner
from churnmill.models.tabular import (
    CANDIDATES,
    Candidate,
    Preprocessor,
    TabularModel,
    search_table,
)
from churnmill.models.training_set import training_set
from churnmill.operators.encoding import model_inputs
from churnmill.operators.evaluation import classification_metrics
from churnmill.operators.frames import repartition_by_size
from churnmill.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    part,
    random_split,
    sample_rows,
    stratified_split,
    with_folds,
)
from churnmill.operators.scoring import score, with_scores
from churnmill.plans.runs import ModelMetadata, Run
from churnmill.schema import KEY, LABEL, PREDICTION, PROBABILITY
from churnmill.sources.catalog import quote_table


def fit_classifier(
    features_df: DataFrame, learner: Learner, label: str = LABEL
) -> Classifier:
    """Fit a learner, with its imputation and scaling, on a feature table. The inputs exclude the key and label."""
    with training_set(
        features_df, model_inputs(features_df, label), label
    ) as training_data:
        return learner.fit(training_data)


def fit_in_run(run: Run, features_df: DataFrame, learner: Learner) -> Classifier:
    """Fit a classifier and save it to the run for later registration, or reuse the run's existing model."""
    metadata = ModelMetadata(
        learner.family,
        f"A {learner.family} model of {LABEL}, fitted with {params_json(learner)}.",
    )
    return run.model(lambda: (fit_classifier(features_df, learner), metadata))


def train_baseline(
    spark: SparkSession,
    snapshot_path: str,
    run_dir: str,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Train on 75% of a feature snapshot and return each customer's split and score.

    The run also saves ``metrics`` for both splits with the parameters, and an ``explanation`` of one held-out customer.
    """
    run = Run(spark, run_dir)
    split_df = stratified_split(spark.read.parquet(snapshot_path), KEY, LABEL)
    model = fit_in_run(run, part(split_df, TRAIN), learner)

    scored_df = run.record(
        "scores",
        score(repartition_by_size(split_df), model).select(
            KEY, SPLIT, LABEL, PROBABILITY, PREDICTION
        ),
    )
    run.record(
        "metrics",
        classification_metrics(scored_df, [SPLIT]).withColumn(
            "params", F.lit(params_json(learner))
        ),
    )

    background_df = sample_rows(
        part(split_df, TRAIN), KEY, BACKGROUND_SIZE, BACKGROUND_SEED
    )
    example_df = sample_rows(part(split_df, VALIDATION), KEY, 1, BACKGROUND_SEED)
    attributions = sampled_shapley(model.predictor(model.signature), background_df)
    run.record(
        "explanation",
        stack_attributions(example_df, attributions, model.signature, KEY),
    )
    return scored_df


def run_tree_experiment(
    spark: SparkSession,
    feature_table: str,
    run_dir: str,
    learner: DecisionTree = DecisionTree(),
) -> DataFrame:
    """Fit a small decision tree on 70% of customers; return predictions for all customers with the test accuracy."""
    run = Run(spark, run_dir)
    split_df = random_split(spark.table(quote_table(feature_table)), KEY)
    model = fit_in_run(run, part(split_df, TRAIN), learner)

    scored_df = score(split_df, model).select(KEY, SPLIT, LABEL, PREDICTION)
    param_cols = [
        F.lit(getattr(learner, name)).alias(name)
        for name in ("max_depth", "max_leaf_nodes")
    ]
    metrics_df = run.record(
        "metrics",
        part(scored_df, TEST).agg(*param_cols, F.avg(is_correct()).alias("mean_acc")),
    )
    return scored_df.withColumn("mean_acc", metrics_df.select("mean_acc").scalar())


def cross_validate(features_df: DataFrame, run_dir: str, n_folds: int = 5) -> DataFrame:
    """Return each customer's out-of-fold tree and logistic predictions; save ``metrics`` per model family and fold."""
    run = Run(features_df.sparkSession, run_dir)
    families = ["tree", "logistic"]
    oof_df = out_of_fold_margins(
        with_folds(features_df, KEY, LABEL, n_folds), model_inputs(features_df), n_folds
    )
    margins_df = run.record("margins", oof_df.select(KEY, "fold", LABEL, *families))

    scored_df = with_scores(
        margins_df.unpivot(["fold", LABEL], families, "model_family", "margin"),
        F.col("margin"),
    )
    run.record("metrics", classification_metrics(scored_df, ["model_family", "fold"]))
    prediction_cols = [
        margin_to_class(F.col(family)).alias(f"{family}_prediction")
        for family in families
    ]
    return margins_df.select(KEY, "fold", LABEL, *prediction_cols)


def search_raw_table(
    df: DataFrame,
    input_cols: Sequence[str],
    target: str,
    run_dir: str,
    candidates: Sequence[Candidate] = CANDIDATES,
    budget_s: float = BUDGET_S,
    classes: Sequence[str] | None = None,
    hashed: Sequence[str] = (),
    for_scoring: bool = False,
) -> tuple[DataFrame, str]:
    """Run a model search for any target column of a raw table, holding out 25% of each class's distinct rows.

    A row is labelled if its target is in ``classes`` or, by default, is non-null. Columns in ``hashed`` use feature
    hashing. If ``for_scoring`` is set, the best model is selected by log loss instead of F1, then refitted on all
    labelled rows. The run saves the ``trials`` and the best model with its preprocessing.

    Returns a DataFrame and the best model's family. The DataFrame has every input row with its ``split`` (null if
    unlabelled) and the class ``predicted`` by the reloaded best model.
    """
    run = Run(df.sparkSession, run_dir)
    budget = Budget(budget_s)
    preprocessor = Preprocessor(input_cols, hashed)
    is_labelled = F.col(target).isin(*classes) if classes else F.isnotnull(target)
    # Raw tables have no reliable key, so use a hash of the whole row as a surrogate key.
    row_hash = F.xxhash64(F.to_json(F.expr(struct_of(df.columns))))
    distinct_df = run.record("data", df.filter(is_labelled).distinct())

    def fit_best_model() -> tuple[TabularModel, ModelMetadata]:
        split_df = stratified_split(distinct_df, row_hash, target, per_class=True)
        splits = part(split_df, TRAIN), part(split_df, VALIDATION)
        result = search_table(
            *splits, preprocessor, target, candidates, budget, by_log_loss=for_scoring
        )
        run.record("trials", result.trials)
        metadata = ModelMetadata(
            result.winner.family,
            describe_winner(result.winner.family, result.val_f1_score),
            target,
        )
        if for_scoring:
            result = search_table(
                df.filter(is_labelled),
                distinct_df,
                preprocessor,
                target,
                [result.winner],
                budget,
            )
        return result.model, metadata

    model = run.model(fit_best_model)
    full_df = stratified_split(
        distinct_df, row_hash, target, per_class=True, apply_to=df
    )
    return (
        model.predict(full_df.withColumn(SPLIT, F.when(is_labelled, F.col(SPLIT)))),
        run.card().model_family,
    )
