"""Model training and model selection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.models import diagnostics
from churnmill.models.boosting import BoostedTrees
from churnmill.models.learners import DecisionTree, Logistic
from churnmill.models.resampling import monthly_backtest
from churnmill.models.tabular import PREDICTED
from churnmill.operators import trials
from churnmill.operators.evaluation import confusion_matrix
from churnmill.operators.sampling import (
    SPLIT,
    TRAIN,
    VALIDATION,
    part,
    stratified_split,
)
from churnmill.plans import training
from churnmill.plans.featurization import complete_records
from churnmill.plans.retraining import search_features
from churnmill.plans.runs import Run
from churnmill.queries import inputs
from churnmill.schema import CATEGORICAL_COLUMNS, KEY, LABEL, NUMERIC_COLUMNS, RAW_LABEL
from churnmill.sources.catalog import overwrite_folder
from churnmill.sources.dataset import read_table, table_path
from churnmill.sources.scratch import ScratchSpace

CONTRACT_TYPES = ("Month-to-month", "One year", "Two year")


def baseline_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, explain and save the baseline boosted model, and return each customer's score."""
    return training.train_baseline(
        spark, table_path(data_dir, "customer_features"), ScratchSpace(spark).folder
    )


def decision_tree_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small tree on 70% of customers, save and reload it, and return its predictions and test accuracy."""
    scratch = ScratchSpace(spark)
    return training.run_tree_experiment(
        spark, inputs.register_feature_table(scratch, data_dir), scratch.path("run")
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on all customers and return its coefficients."""
    model = training.fit_in_run(
        Run(spark, ScratchSpace(spark).folder),
        inputs.features(spark, data_dir),
        Logistic(),
    )
    return diagnostics.coefficients(spark, model)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 4 on all customers and return readable rules with their support."""
    features_df = inputs.features(spark, data_dir)
    return diagnostics.tree_rules(
        features_df, training.fit_classifier(features_df, DecisionTree())
    )


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline model's training and validation loss per boosting round to help tune the tree count."""
    split_df = stratified_split(inputs.features(spark, data_dir), KEY, LABEL)
    return diagnostics.loss_curve(
        split_df, training.fit_classifier(part(split_df, TRAIN), BoostedTrees())
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's out-of-fold predictions from a decision tree and a logistic regression."""
    return training.cross_validate(
        inputs.features(spark, data_dir), ScratchSpace(spark).folder
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model trained on the data available before it."""
    encoder = inputs.load_frozen_encoder(spark, data_dir)
    encoded_df = encoder.transform(
        complete_records(inputs.read_distinct_updates(spark, data_dir))
    )
    return monthly_backtest(
        overwrite_folder(encoded_df, ScratchSpace(spark).path("records")),
        encoder.features,
    )


def automl_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an AutoML search for a churn classifier and return one row per trial."""
    run = Run(spark, ScratchSpace(spark).folder)
    search_features(run, inputs.features(spark, data_dir))
    trials_df = run.table("trials")
    return trials_df.select(
        *trials_df.columns[: trials_df.columns.index("run_id")], "run_status"
    )


def automl_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run AutoML on raw bronze rows to predict contract type, and return the best model's validation confusion matrix."""
    bronze_df = (
        inputs.read_bronze(spark, data_dir)
        .filter(F.col("contract").isin(*CONTRACT_TYPES))
        .distinct()
    )
    feature_columns = [
        name for name in (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS) if name != "contract"
    ]
    predictions_df, model_family = training.search_raw_table(
        bronze_df, feature_columns, "contract", ScratchSpace(spark).folder
    )
    matrix_df = confusion_matrix(
        part(predictions_df, VALIDATION), "contract", PREDICTED, CONTRACT_TYPES
    )
    return matrix_df.withColumn("model_family", F.lit(model_family))


def train_with_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save imputation, scaling, encoding and a classifier as one pipeline, then score each raw row."""
    bronze_df = inputs.read_bronze(spark, data_dir)
    feature_columns = [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    predictions_df, _ = training.search_raw_table(
        bronze_df,
        feature_columns,
        RAW_LABEL,
        ScratchSpace(spark).folder,
        classes=["No", "Yes"],
    )
    return predictions_df.select(KEY, SPLIT, RAW_LABEL, PREDICTED)


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each recorded search."""
    return trials.best_trials(read_table(spark, data_dir, "trial_runs")).drop(
        "last_started_at"
    )


def trial_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trial performance by model family and tree depth across all recorded searches."""
    return trials.family_summary(read_table(spark, data_dir, "trial_runs"))
