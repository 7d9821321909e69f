"""Tests for row deduplication. All test data is synthetic."""

from collections import Counter

import pytest

from churnmill.operators import keys
from churnmill.operators.keys import deduplicate_wide_rows
from tests.plans import count_shuffled_rows

SCHEMA = "id bigint, feed string, note string"


@pytest.mark.parametrize(
    ("words", "read_once"),
    [(keys.BITMAP_WORDS, False), (2, False), (1, False), (keys.BITMAP_WORDS, True)],
    ids=["roomy_bitmap", "crowded_bitmap", "full_bitmap", "read_once"],
)
def test_keeps_one_row_per_key(frame, monkeypatch, words, read_once):
    monkeypatch.setattr(keys, "BITMAP_WORDS", words)
    null_key_rows = [(None, "a", "x"), (None, None, None), (1, None, "")]
    rows = [
        *null_key_rows,
        (None, "b", "y"),
        *((i, "a", f"note {i}") for i in range(300)),
    ]
    result = deduplicate_wide_rows(
        frame(SCHEMA, rows + rows[4::3] + null_key_rows * 50).repartition(3),
        "id",
        "feed",
        read_once=read_once,
    )
    assert Counter(map(tuple, result.collect())) == Counter(rows)
    assert (
        deduplicate_wide_rows(frame(SCHEMA, []), "id", read_once=read_once).collect()
        == []
    )
    assert (
        deduplicate_wide_rows(
            frame(SCHEMA, [(1, "a", "x"), (1, "a", None)]), "id", read_once=read_once
        ).count()
        == 1
    )


def test_hot_key_shuffles_one_row_per_task_and_unique_rows_skip_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "IF(id % 5 = 0, 0L, id) AS id", "'a' AS feed"
    )
    result = deduplicate_wide_rows(df, "id")
    assert count_shuffled_rows(result) <= 5 and result.count() == 801


def test_key_partitions_are_not_coalesced(spark, monkeypatch):
    checkpointed = []
    checkpoint = keys.checkpoint
    original_setting = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")

    def checkpoint_spy(df):
        checkpointed.append(checkpoint(df))
        return checkpointed[-1]

    monkeypatch.setattr(keys, "checkpoint", checkpoint_spy)
    deduplicate_wide_rows(spark.range(1000).selectExpr("id % 900 AS id"), "id")
    assert checkpointed[0].rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == original_setting
    )
