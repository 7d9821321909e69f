"""Batch scoring with registered models, and reports built on those scores."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.functions.labels import is_correct
from churnmill.operators import slices
from churnmill.operators.encoding import model_inputs
from churnmill.operators.keys import deduplicate_wide_rows
from churnmill.operators.scoring import apply_predictor, rank_by_expected_loss, score
from churnmill.plans import inference
from churnmill.queries import inputs
from churnmill.schema import (
    KEY,
    LABEL,
    MODEL_NAME,
    PREDICTION,
    PROBABILITY,
    SLICE_COLUMNS,
)
from churnmill.sources.prediction_table import BATCH, PredictionTable
from churnmill.sources.registry import PRODUCTION, STAGING, ModelRegistry
from churnmill.sources.scratch import ScratchSpace


def staging_batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature table with the Staging model and append the results to the predictions table."""
    scratch = ScratchSpace(spark)
    feature_table = inputs.register_feature_table(scratch, data_dir)
    predictions_table = scratch.table("churn_predictions")
    return inference.staging_inference(
        spark,
        feature_table,
        predictions_table,
        scratch.folder,
        ModelRegistry(spark, data_dir),
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw record, labelled or not, with the Production model."""
    model = ModelRegistry(spark, data_dir).load(MODEL_NAME, PRODUCTION)
    scored_df = inference.score_records(
        inputs.read_updates(spark, data_dir),
        *inputs.load_frozen_preprocessing(spark, data_dir),
        model,
    )
    # Deduplicate after scoring: scoring a few duplicates is cheaper than shuffling full records.
    predictions_df = scored_df.select(
        "update_id", KEY, "n_filled", PROBABILITY, PREDICTION
    )
    return deduplicate_wide_rows(predictions_df, "update_id", read_once=True)


def score_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the features with model version 1 as a Python predictor, selecting inputs by its signature."""
    features_df = inputs.features(spark, data_dir)
    predictor = (
        ModelRegistry(spark, data_dir)
        .load(MODEL_NAME, number=1)
        .predictor(model_inputs(features_df))
    )
    return apply_predictor(features_df, predictor).select(KEY, PREDICTION)


def predictions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a Production batch and a Staging batch, replay the latter, and return the predictions table."""
    scratch = ScratchSpace(spark)
    registry = ModelRegistry(spark, data_dir)
    features_df = inputs.features(spark, data_dir)
    table = PredictionTable(
        spark, scratch.table("churn_predictions"), scratch.path("churn_predictions")
    )
    versions = [registry.find(MODEL_NAME, stage) for stage in (PRODUCTION, STAGING)]
    models = registry.models(versions)
    for batch_id in (1, 2, 2):
        inference.append_scored_batch(
            features_df,
            versions[batch_id - 1].model_id,
            models[batch_id - 1],
            table,
            batch_id,
        )
    return table.read().select(BATCH, KEY, "model_id", PREDICTION)


def prediction_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the Staging model's prediction matches the label for each customer."""
    scored_df = score(
        inputs.features(spark, data_dir),
        ModelRegistry(spark, data_dir).load(MODEL_NAME, STAGING),
    )
    return scored_df.select(KEY, LABEL, PREDICTION, is_correct().alias("accurate"))


def slice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Staging model's accuracy on each demographic slice."""
    scored_df = score(
        inputs.features(spark, data_dir),
        ModelRegistry(spark, data_dir).load(MODEL_NAME, STAGING),
    )
    return slices.slice_accuracy(scored_df, SLICE_COLUMNS)


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Staging and Production models on each demographic slice."""
    models = ModelRegistry(spark, data_dir).by_stage(MODEL_NAME, STAGING, PRODUCTION)
    models_by_name = {stage.lower(): model for stage, model in models.items()}
    return slices.compare_models(
        inputs.features(spark, data_dir), models_by_name, SLICE_COLUMNS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runnable model versions by their performance on the current feature table."""
    return inference.leaderboard(
        inputs.features(spark, data_dir), ModelRegistry(spark, data_dir)
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 active customers with the highest expected monthly revenue loss."""
    active_df = inputs.features(spark, data_dir).filter(f"{LABEL} = 0")
    scored_df = score(
        active_df, ModelRegistry(spark, data_dir).load(MODEL_NAME, STAGING)
    )
    return rank_by_expected_loss(scored_df, KEY, "monthlycharges", 100)
