"""Tests for encoding, imputation, scaling and feature vector assembly."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from churnmill.functions.naming import clean_name
from churnmill.functions.sql_text import literal
from churnmill.operators import encoding, keys, vocabulary
from churnmill.operators.imputation import MeanImputer, ModeImputer
from churnmill.operators.profiling import compute_correlations, profile_columns
from churnmill.operators.scaling import Standardizer
from churnmill.queries import features
from churnmill.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests.compare import to_sorted_tuples
from tests.rough_data import load_pandas

NAN = float("nan")


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b",
        "${env:HOME}",
        "回線\n",
        "",
        -0.1,
        1e-320,
        float("inf"),
        2**40,
        None,
    ],
)
def test_literals_round_trip_through_sql(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_label_encoding_requires_exact_match(frame):
    df = frame("churnstring string", [("Yes",), ("No",), ("yes",), ("No ",), (None,)])
    assert [row.churn for row in encoding.with_label(df).collect()] == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_column_names_are_cleaned_and_collisions_raise(frame):
    df = frame("a int, b int", [])
    assert encoding.with_clean_names(
        df.toDF("pay_Bank transfer (automatic)", "1.5 é")
    ).columns == [
        "pay_Banktransfer-automatic",
        "1.5é",
    ]
    with pytest.raises(ValueError, match="collide"):
        encoding.with_clean_names(df.toDF("a b", "AB"))


def test_one_hot_encoding_merges_colliding_names_and_ignores_nulls_and_unseen_values(
    frame,
):
    encoder = encoding.IndicatorLearner(["c"]).fit(
        frame("c string", [("b",), (None,), ("B ",), ("`1.5'",)])
    )
    encoded = encoder.transform(
        frame("id int, c string", [(1, "B "), (2, None), (3, "`1.5'"), (4, "B")])
    )
    assert encoded.columns == ["id", "c_`1.5'", "c_b"]
    assert to_sorted_tuples(encoded) == [(1, 0, 1), (2, 0, 0), (3, 1, 0), (4, 0, 0)]


def test_one_hot_encoding_drops_all_null_column(frame):
    df = frame("id int, empty string", [(1, None)])
    assert encoding.IndicatorLearner(["empty"]).fit(df).transform(df).columns == ["id"]


def test_one_hot_encoding_raises_on_too_many_categories(spark):
    with pytest.raises(ValueError, match="categories"):
        encoding.IndicatorLearner(["id"]).fit(spark.range(encoding.MAX_FEATURES + 1))


@pytest.mark.parametrize("broadcast_bytes", [0, keys.MAX_BROADCAST_BYTES])
def test_large_vocabulary_join_preserves_all_values(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    values = sorted(f"v{i}" for i in range(3 * vocabulary.INLINE_VALUES))
    vocab = vocabulary.learn_vocabulary(
        frame("big string, small string", [(v, "x") for v in values]), ["big", "small"]
    )
    new_rows = [
        (i, "v0" if i % 2 else f"v{i}", None if i % 5 else "x") for i in range(300)
    ]
    encoded = vocabulary.encode_sparse(
        frame("id int, big string, small string", new_rows), vocab, ["big", "small"]
    )
    for (_, big, small), (_, width, indices, n_null, n_unseen) in zip(
        new_rows, to_sorted_tuples(encoded), strict=True
    ):
        assert indices == [
            i for i, value in enumerate([*values, "x"]) if value in (big, small)
        ]
        assert (width, n_null, n_unseen) == (
            len(values) + 1,
            small is None,
            big not in values,
        )


def test_mean_imputer_does_not_truncate_and_leaves_all_missing_column_null(frame):
    df = frame("id int, a int, b double", [(1, 0, None), (2, 1, NAN), (3, None, None)])
    imputed_df = MeanImputer(["a", "b"]).fit(df).fill(df, count_as="n")
    assert to_sorted_tuples(imputed_df) == [
        (1, 0.0, None, 0),
        (2, 1.0, None, 0),
        (3, 0.5, None, 1),
    ]


def test_mode_imputer_breaks_ties_by_smallest_value(frame):
    df = frame(
        "id int, t string, x double",
        [(1, "b", 2.0), (2, " ", 10.0), (3, None, NAN), (4, None, NAN)],
    )
    assert to_sorted_tuples(ModeImputer(["t", "x"]).fit(df).transform(df))[2:] == [
        (3, " ", 2.0),
        (4, " ", 2.0),
    ]


def test_pipeline_of_stages_can_be_saved_and_loaded(frame, tmp_path):
    df = frame(
        "x double, same double, c string",
        [(1.0, 0.1, "a"), (None, 0.1, "b"), (3.0, 0.1, "a")],
    ).repartition(3)
    stages = [
        MeanImputer(["x"]),
        Standardizer(["x", "same"]),
        encoding.IndicatorLearner(["c"]),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "model"))
    result = to_sorted_tuples(PipelineModel.load(str(tmp_path / "model")).transform(df))
    np.testing.assert_allclose(
        result, [(-1.224745, 0, 1, 0), (0, 0, 0, 1), (1.224745, 0, 1, 0)], atol=1e-6
    )


def test_correlation_is_stable_with_large_offset_and_null_for_constants(frame):
    df = frame("a double, b double, c int", [(1e9 + x, -2.0 * x, 7) for x in range(10)])
    assert to_sorted_tuples(compute_correlations(df, ["c", "b", "a"])) == [
        ("a", "b", pytest.approx(-1)),
        ("a", "c", None),
        ("b", "c", None),
    ]


def test_profile_of_empty_table_lists_every_column(frame):
    assert to_sorted_tuples(profile_columns(frame("a string, b double", []))) == [
        (name, 0, 0, 0, *[None] * 6) for name in "ab"
    ]


def test_features_match_pandas_dummies(spark, rough_dir):
    bronze = load_pandas(rough_dir, "bronze_customers")
    dummies = (
        pd.get_dummies(bronze[list(CATEGORICAL_COLUMNS)])
        .T.groupby(lambda name: clean_name(name).lower())
        .sum()
        .T
    )
    expected = bronze[["customerid", *NUMERIC_COLUMNS]].assign(
        churn=bronze.churnstring.map({"Yes": 1, "No": 0})
    )
    expected = expected.join(dummies).dropna()
    result = features.churn_features(spark, rough_dir)
    assert sorted(result.columns) == sorted(expected.columns)
    assert to_sorted_tuples(result) == sorted(
        expected[result.columns].itertuples(index=False, name=None)
    )


def test_feature_hash_depends_only_on_token_and_is_well_distributed(spark, rough_dir):
    hashed = features.feature_hash(spark, rough_dir).toPandas()
    tokens = hashed.drop_duplicates(["token", "bucket", "hash_value"])
    assert (
        hashed.update_id.is_unique
        and tokens.token.is_unique
        and "" in set(tokens.token)
    )
    assert (
        tokens.bucket.between(0, 4095).all() and tokens.bucket.value_counts().max() <= 4
    )


def test_vectors_contain_imputed_features_followed_by_hash_bucket(spark, rough_dir):
    vectors = (
        features.assemble_features(spark, rough_dir).toPandas().sort_values("update_id")
    )
    records = (
        load_pandas(rough_dir, "customer_updates")
        .drop_duplicates("update_id")
        .sort_values("update_id")
    )
    feature_table = load_pandas(rough_dir, "customer_features")
    expected = [
        (
            records[spec.source_column].fillna(feature_table[spec.feature].mean())
            if spec.feature_kind == "number"
            else records[spec.source_column] == spec.category
        )
        for spec in load_pandas(rough_dir, "feature_specs")
        .sort_values("feature_no")
        .itertuples()
    ]
    np.testing.assert_allclose(
        np.stack(vectors.feature_values), np.array(expected, dtype=float).T
    )
    buckets = (
        features.feature_hash(spark, rough_dir)
        .toPandas()
        .sort_values("update_id")
        .bucket
    )
    assert list(vectors.hash_position) == list(buckets + 45)
    assert set(vectors.width) == {4141} and set(vectors.hash_value) == {1.0}
