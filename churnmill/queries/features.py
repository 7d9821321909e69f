"""Feature engineering, preprocessing and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.explain.sampled import BACKGROUND_SEED, BACKGROUND_SIZE
from churnmill.operators import assembly, encoding, sampling
from churnmill.operators.imputation import Filler, MeanImputer, ModeImputer
from churnmill.operators.scaling import Standardizer
from churnmill.operators.vocabulary import encode_sparse, learn_vocabulary
from churnmill.plans.featurization import (
    at_a_glance,
    build_feature_table,
    compute_features,
    refresh_feature_table,
)
from churnmill.plans.ingestion import BRONZE_TABLE, FEATURE_TABLE
from churnmill.queries import inputs
from churnmill.schema import CATEGORICAL_COLUMNS, KEY, LABEL, NUMERIC_COLUMNS
from churnmill.sources.catalog import overwrite_folder
from churnmill.sources.dataset import table_path
from churnmill.sources.feature_table import FeatureTable
from churnmill.sources.scratch import ScratchSpace


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows with the Yes/No label encoded as 1/0."""
    return encoding.with_label(inputs.read_bronze(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that have no missing values."""
    return encoding.drop_missing(inputs.read_bronze(spark, data_dir))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the complete bronze rows, with a one-hot column for each observed category."""
    return compute_features(inputs.read_bronze(spark, data_dir))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed feature table from the bronze table, and list each customer's active indicators."""
    scratch = ScratchSpace(spark)
    bronze_table = scratch.attach(
        BRONZE_TABLE, table_path(data_dir, "bronze_customers")
    )
    return at_a_glance(
        build_feature_table(
            spark, bronze_table, scratch.table(FEATURE_TABLE), scratch.folder
        )
    )


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after upserting each customer's latest complete record."""
    scratch = ScratchSpace(spark)
    base_df = inputs.features(spark, data_dir)
    table = FeatureTable(
        spark, scratch.table(FEATURE_TABLE), scratch.path(FEATURE_TABLE)
    )
    merged_df = refresh_feature_table(
        table,
        base_df,
        inputs.read_updates(spark, data_dir),
        inputs.load_frozen_encoder(spark, data_dir),
    )
    return merged_df.drop("updated_at")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode customer updates using a saved vocabulary fitted on the bronze table."""
    vocabulary_df = learn_vocabulary(
        inputs.read_bronze(spark, data_dir), CATEGORICAL_COLUMNS
    )
    saved_vocabulary_df = overwrite_folder(
        vocabulary_df, ScratchSpace(spark).path("vocabulary")
    )
    updates_df = inputs.read_distinct_updates(spark, data_dir).select(
        "update_id", *CATEGORICAL_COLUMNS
    )
    return encode_sparse(updates_df, saved_vocabulary_df, CATEGORICAL_COLUMNS)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in customer updates using the saved means of the bronze table."""
    imputer = MeanImputer(NUMERIC_COLUMNS).fit(inputs.read_bronze(spark, data_dir))
    imputer.save(ScratchSpace(spark).path("means"))
    updates_df = inputs.read_distinct_updates(spark, data_dir).select(
        "update_id", *NUMERIC_COLUMNS
    )
    return imputer.fill(updates_df, count_as="n_filled")


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in the string columns of customer updates with empty strings."""
    string_cols = [KEY, *CATEGORICAL_COLUMNS]
    updates_df = inputs.read_distinct_updates(spark, data_dir).select(
        "update_id", *string_cols
    )
    return Filler.constant(string_cols).fill(updates_df, count_as="n_filled")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing input values in the bronze table with each column's mode."""
    bronze_df = inputs.read_bronze(spark, data_dir)
    return (
        ModeImputer([*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS])
        .fit(bronze_df)
        .transform(bronze_df)
    )


def feature_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash bucket of each update's customer ID."""
    ids_df = inputs.read_distinct_updates(spark, data_dir).select("update_id", KEY)
    hash_entry = assembly.last_nonzero_entry("buckets")
    return assembly.apply_stages(
        ids_df, assembly.hashing_stages(KEY, "buckets")
    ).select(
        "update_id",
        F.col(KEY).alias("token"),
        hash_entry["position"].alias("bucket"),
        hash_entry["value"].alias("hash_value"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each update's sparse feature vector: mean-imputed features followed by customer ID hash buckets."""
    encoder, imputer = inputs.load_frozen_preprocessing(spark, data_dir)
    updates_df = inputs.read_distinct_updates(spark, data_dir).select(
        "update_id", KEY, *encoder.by_source()
    )
    vectors_df = assembly.apply_stages(
        updates_df,
        [encoder, imputer, *assembly.assembly_stages(encoder.features, [KEY])],
    )
    hash_entry = assembly.last_nonzero_entry("features")
    return assembly.with_leading_values(
        vectors_df, "features", len(encoder.features), "feature_values"
    ).select(
        "update_id",
        hash_entry["width"].alias("width"),
        "feature_values",
        hash_entry["position"].alias("hash_position"),
        hash_entry["value"].alias("hash_value"),
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to zero mean and unit variance, and save the fitted scaler for use on new data."""
    features_df = inputs.features(spark, data_dir)
    scaler = Standardizer(encoding.model_inputs(features_df)).fit(features_df)
    scaler.save(ScratchSpace(spark).path("scaling"))
    return scaler.transform(
        features_df.select(
            KEY, LABEL, *(name for name in features_df.columns if name in scaler.scales)
        )
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers into 75% training and 25% validation, stratified by the churn label."""
    return sampling.stratified_split(
        inputs.features(spark, data_dir).select(KEY, LABEL), KEY, LABEL
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split customers into 70% training and 30% test."""
    return sampling.random_split(
        inputs.features(spark, data_dir).select(KEY, LABEL), KEY
    )


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of 100 customers used as background data for explanations."""
    return sampling.sample_rows(
        inputs.features(spark, data_dir), KEY, BACKGROUND_SIZE, BACKGROUND_SEED
    )
