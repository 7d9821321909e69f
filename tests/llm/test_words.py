"""Tests for word splitting, shingle hashing and the postings shuffle."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnmill.llm.batches import slice_by_size
from churnmill.llm.postings import Buckets, Postings
from churnmill.llm.words import Words
from churnmill.llm.workspace import Workspace
from churnmill.sources import files
from tests.compare import to_sorted_tuples
from tests.llm.texts import word_ngrams, words_of

TEXTS = st.lists(
    st.none()
    | st.text("ab\0é \t\n\v\f\r\xa0\x1c", max_size=60)
    | st.text("ab", max_size=30),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    word_lists = list(map(words_of, texts))
    expected = [
        shingle
        for words in word_lists
        if words
        for shingle in word_ngrams(words, min(width, len(words)))
    ]
    words = Words.of(pa.array(texts, pa.string()))
    hashes = words.shingles(width)[0].tolist()
    assert words.counts.tolist() == list(map(len, word_lists))
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_slice_by_size_covers_all_rows_and_splits_after_oversized_row():
    assert list(slice_by_size(np.array([3, 3, 50, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert not list(slice_by_size(np.array([], int), 5))


@pytest.mark.parametrize("buckets", [Buckets(1), Buckets(7), Buckets(20, fan_out=3)])
def test_postings_with_same_partition_key_share_bucket_for_any_number_of_shuffles(
    spark, monkeypatch, buckets
):
    def build_postings(batch):
        ids = batch["doc_id"].to_numpy()
        return (
            Postings(ids * 2**54, (ids % 50).astype(np.uint32), ids % 2 == 0),
            ids % 50,
        )

    def summarize_bucket(postings):
        values, counts = np.unique(postings.values, return_counts=True)
        ids = postings.doc_ids // 2**54
        is_intact = (ids % 50 == postings.values).all() and (
            postings.marks == (ids % 2 == 0)
        ).all()
        return values, counts, np.full(len(values), is_intact)

    monkeypatch.setattr("churnmill.llm.postings.PACK_POSTINGS", 60)
    blocks_df = buckets.post(
        spark.range(-500, 500, 1, 4).selectExpr(
            "id AS doc_id", "repeat('x', 30000) AS text"
        ),
        build_postings,
    )
    result_df = buckets.reduce(
        blocks_df, summarize_bucket, "value long, count long, is_intact boolean"
    )
    assert to_sorted_tuples(result_df) == [(value, 20, True) for value in range(50)]


def test_retried_task_emits_same_postings_regardless_of_row_order(spark):
    def build_postings(batch):
        first_ids = batch["doc_id"].to_numpy()[:1]
        return (
            Postings(first_ids, first_ids.astype(np.uint64), first_ids > 0),
            first_ids,
        )

    docs_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 50000) AS text"
    )
    reversed_df = docs_df.withColumn("doc_id", 99 - docs_df["doc_id"])
    assert to_sorted_tuples(
        Buckets(3).post(docs_df, build_postings)
    ) == to_sorted_tuples(Buckets(3).post(reversed_df, build_postings))


def test_workspace_cleans_up_only_its_own_tables(spark):
    retained_df = Workspace(spark).store("rows", spark.range(3))
    with Workspace(spark) as workspace:
        temp_files = workspace.store("rows", spark.range(3)).inputFiles()
    assert retained_df.count() == 3 and not any(
        files.exists(spark, path) for path in temp_files
    )
