"""Explainability queries for the Staging and Production models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.explain import permutation, summaries
from churnmill.explain.exact import exact_shapley
from churnmill.explain.sampled import BACKGROUND_SEED, BACKGROUND_SIZE, sampled_shapley
from churnmill.operators.encoding import model_inputs
from churnmill.operators.frames import create_small_dataframe, repartition_by_size
from churnmill.operators.sampling import sample_rows
from churnmill.queries import inputs
from churnmill.schema import KEY, LABEL, MODEL_NAME
from churnmill.sources.registry import PRODUCTION, STAGING, ModelRegistry


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model-agnostic Shapley values for each customer's predicted class under the Production model."""
    features_df = inputs.features(spark, data_dir)
    predictor = (
        ModelRegistry(spark, data_dir)
        .load(MODEL_NAME, PRODUCTION)
        .predictor(model_inputs(features_df))
    )
    background_rows = sample_rows(
        features_df, KEY, BACKGROUND_SIZE, BACKGROUND_SEED
    ).collect()
    attributions = sampled_shapley(
        predictor, create_small_dataframe(spark, background_rows, features_df.schema)
    )
    in_background = (
        F.col(KEY).isin([row[KEY] for row in background_rows]).alias("in_background")
    )
    stacked_df = summaries.stack_attributions(
        repartition_by_size(features_df),
        attributions,
        predictor.signature,
        KEY,
        in_background,
    )
    return stacked_df.select(KEY, "feature", "phi", "in_background")


def shapley_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for each customer's Staging model margin, using all customers as background."""
    features_df = inputs.features(spark, data_dir)
    feature_cols = model_inputs(features_df)
    attributions = exact_shapley(
        ModelRegistry(spark, data_dir).load(MODEL_NAME, STAGING),
        features_df,
        feature_cols,
    )
    return summaries.stack_attributions(
        repartition_by_size(features_df), attributions, feature_cols, KEY
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both models' features by mean absolute attribution, and report the direction of each effect."""
    features_df = inputs.features(spark, data_dir)
    feature_cols = model_inputs(features_df)
    models = ModelRegistry(spark, data_dir).by_stage(MODEL_NAME, STAGING, PRODUCTION)
    attributions = {
        stage: exact_shapley(model, features_df, feature_cols)
        for stage, model in models.items()
    }
    return summaries.rank_features(
        repartition_by_size(features_df), attributions, feature_cols, "stage"
    )


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three attributes that most increase each predicted churner's risk under the Production model."""
    model = ModelRegistry(spark, data_dir).load(MODEL_NAME, PRODUCTION)
    return summaries.reason_codes(
        inputs.features(spark, data_dir),
        KEY,
        model,
        _features_by_raw_column(spark, data_dir),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the Staging model's accuracy when each customer attribute is permuted."""
    predictor = ModelRegistry(spark, data_dir).load(MODEL_NAME, STAGING).predictor()
    return permutation.permutation_importance(
        inputs.features(spark, data_dir),
        KEY,
        LABEL,
        predictor,
        _features_by_raw_column(spark, data_dir),
    )


def _features_by_raw_column(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Map each raw column to the features derived from it."""
    specs_by_source = inputs.load_frozen_encoder(spark, data_dir).by_source()
    return {
        source: [spec.feature for spec in specs]
        for source, specs in specs_by_source.items()
    }
