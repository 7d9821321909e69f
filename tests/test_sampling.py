"""Tests that splits are exactly sized, unbiased, and independent of row order and partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from churnmill.operators import sampling
from churnmill.queries import features
from tests.rough_data import load_pandas


def make_customers(spark, n_rows, n_positives):
    return spark.range(n_rows).selectExpr(
        "concat('c', id) AS key", f"int(id < {n_positives}) AS label"
    )


def sizes(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def held_out(df):
    return {row.key for row in df.where("split != 'train'").collect()}


def test_stratified_split_preserves_class_proportions(spark):
    counts = sizes(
        sampling.stratified_split(make_customers(spark, 16, 4), "key", "label"),
        "label",
        "split",
    )
    assert counts == {
        (0, "train"): 9,
        (0, "validation"): 3,
        (1, "train"): 3,
        (1, "validation"): 1,
    }


def test_stratified_split_breaks_allocation_ties_by_smaller_label(spark):
    counts = sizes(
        sampling.stratified_split(make_customers(spark, 4, 2), "key", "label"),
        "label",
        "split",
    )
    assert counts == {(0, "train"): 1, (0, "validation"): 1, (1, "train"): 2}


def test_per_class_rounding_holds_out_minority_class(spark):
    counts = sizes(
        sampling.stratified_split(
            make_customers(spark, 10, 1), "key", "label", per_class=True
        ),
        "label",
        "split",
    )
    assert counts == {(0, "train"): 6, (0, "validation"): 3, (1, "validation"): 1}


def test_floating_point_error_does_not_round_up_split_size(spark):
    assert (
        len(
            held_out(
                sampling.random_split(make_customers(spark, 100, 0), "key", share=0.07)
            )
        )
        == 7
    )


def test_split_size_is_exact_with_multi_pass_cutoff_search(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FEW_DRAWS", 0)
    split_df = sampling.random_split(make_customers(spark, 1_000_003, 0), "key")
    assert split_df.where("split = 'test'").count() == 300_001


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = make_customers(spark, 500, 150)
    holdout = held_out(sampling.stratified_split(df, "key", "label"))
    assert holdout == held_out(
        sampling.stratified_split(
            df.orderBy(F.desc("key")).repartition(3), "key", "label"
        )
    )
    assert (
        len(holdout & held_out(sampling.stratified_split(df, "key", "label", seed=1)))
        < len(holdout) / 2
    )


def test_folds_are_balanced_within_each_class(spark):
    counts = sizes(
        sampling.with_folds(make_customers(spark, 106, 3), "key", "label"),
        "label",
        "fold",
    )
    assert sorted(counts[0, fold] for fold in range(5)) == [20, 20, 21, 21, 21]
    assert sorted(counts[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


def test_stratified_split_handles_empty_input(spark):
    assert (
        sampling.stratified_split(make_customers(spark, 0, 0), "key", "label").count()
        == 0
    )


def test_split_queries(spark, small_dir):
    features_pdf = load_pandas(small_dir, "customer_features")
    validation_pdf = (
        features.stratified_split(spark, small_dir)
        .where("split = 'validation'")
        .toPandas()
    )
    assert len(validation_pdf) == -(-len(features_pdf) // 4)
    assert (
        abs(
            validation_pdf.churn.sum() - features_pdf.churn.mean() * len(validation_pdf)
        )
        < 1
    )
    test_pdf = (
        features.random_split(spark, small_dir).where("split = 'test'").toPandas()
    )
    assert len(test_pdf) == -(-3 * len(features_pdf) // 10)
    assert (
        0.4
        < features_pdf.customerid.rank(pct=True)[
            features_pdf.customerid.isin(test_pdf.customerid)
        ].mean()
        < 0.6
    )


def test_sample_is_deterministic_and_preserves_row_values(spark, small_dir):
    sample_pdf = features.sample_n(spark, small_dir).toPandas()
    assert (
        sample_pdf.customerid.nunique()
        == len(sample_pdf.merge(load_pandas(small_dir, "customer_features")))
        == 100
    )
    df = make_customers(spark, 300, 0)
    sampled_rows = sampling.sample_rows(df, "key", 9, 1).collect()
    assert (
        sampling.sample_rows(df.repartition(5), "key", 9, 1).collect() == sampled_rows
    )
    assert sampling.sample_rows(make_customers(spark, 3, 0), "key", 9, 1).count() == 3
