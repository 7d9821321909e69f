"""Tests for source mixing against a reference that sorts each source by hash and selects documents up to its budget."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnmill.llm import mixing, queries
from churnmill.llm.mixing import capped_targets, mix_sources, plan_mix
from tests.compare import to_sorted_tuples
from tests.llm.texts import random_text, words_of
from tests.rough_data import load_pandas


@pytest.fixture
def corpus(documents):
    rows = [(doc_id, random_text(doc_id, doc_id % 37)) for doc_id in range(900)]
    rows += [
        (1000, None),
        (None, "no id"),
        (1001, random_text(0, 3000)),
        (5, random_text(5, 5)),
    ]
    return documents(rows).withColumn(
        "source", F.expr("get(array('hot', 'hot', 'hot', 'é', 'Z'), int(doc_id % 6))")
    )


def test_capped_targets_redistributes_excess_budget():
    assert capped_targets([10, 70, 920], [5, 2, 1], 1000, 3) == [30, 210, 760]
    assert capped_targets([400, 400, 0, 200], [3, 1, 5, 0], 1000, 3) == [750, 250, 0, 0]
    assert capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


@pytest.mark.parametrize("bucket_bits", [3, mixing.BUCKET_BITS])
def test_threshold_sampling_matches_sorting_by_hash(corpus, monkeypatch, bucket_bits):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    hash_by_id = dict(
        corpus.selectExpr(
            "doc_id", "shiftrightunsigned(xxhash64(0L, doc_id, text), 4)"
        ).collect()
    )
    plan = sorted(
        plan_mix(corpus, (5, 2, 1)).collect(), key=lambda row: hash_by_id[row.doc_id]
    )
    total_size = sum(row.size for row in plan)
    for source, weight in {"Z": 5, "hot": 2, "é": 1, None: 5}.items():
        source_rows = [row for row in plan if row.source == source]
        source_size, copies = sum(row.size for row in source_rows), [
            row.copies for row in source_rows
        ]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (source_size, total_size * weight / 13)
        }
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
        min_error = min(
            abs(
                sum(row.size for row in source_rows[:end])
                - source_rows[0].target % source_size
            )
            for end in range(len(source_rows) + 1)
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) == pytest.approx(min_error)


def test_smaller_mix_is_subset_of_larger_regardless_of_partitioning(corpus):
    weights = {"hot": 1, "Z": 1}
    small_df = mix_sources(corpus, weights, share=0.2)
    small_counts = Counter(small_df.collect())
    large_counts = Counter(
        mix_sources(corpus.coalesce(1), weights, share=0.7).collect()
    )
    assert (
        small_df.columns == corpus.columns
        and small_counts < large_counts
        and {row.source for row in large_counts} == set(weights)
    )
    assert (
        sum(
            row.copies
            for row in plan_mix(corpus.repartition(5), weights, share=0.2).collect()
        )
        == small_counts.total()
    )


def test_input_without_words_returns_empty_mix(corpus):
    assert plan_mix(corpus.limit(0), [1]).count() == 0
    assert to_sorted_tuples(
        plan_mix(corpus.where("text IS NULL"), [1]).select("size", "target", "taken")
    ) == [(0, 0.0, 0)]


def test_query_meets_each_target_within_half_a_document(spark, medium_dir):
    plan_pdf = (
        queries.source_mix(spark, medium_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    word_counts = (
        load_pandas(medium_dir, "documents")
        .set_index("doc_id")
        .sort_index()
        .text.map(words_of)
        .map(len)
    )
    by_source = plan_pdf.groupby("source")
    assert (
        plan_pdf["size"].equals(word_counts)
        and (plan_pdf.taken <= 3 * word_counts).all()
    )
    assert by_source.target.first().sum() == pytest.approx(word_counts.sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
