"""Test that window operations over range-bucketed groups match native Spark window functions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnmill.operators import ordered
from churnmill.operators.ordered import PIECE, OrderedGroups
from tests.compare import assert_same_rows

SCHEMA = "id bigint, customer string, at timestamp_ntz, amount bigint, note string"
ORDER = ["at", "id"]
N_ROWS = 3000


@pytest.fixture
def events(frame):
    """Skewed events: a third share one customer, a sixth have a null customer, and half share one timestamp."""
    rng = random.Random(1)
    start = datetime(2024, 9, 8)

    def make_event(event_id):
        customer = rng.choices(
            ['it\'s "hot"', None, f"c{rng.randrange(400)}"], [2, 1, 3]
        )[0]
        event_time = start + timedelta(microseconds=rng.choice([0, rng.randrange(900)]))
        return (
            event_id,
            customer,
            event_time,
            rng.randrange(-50, 50),
            f"n{event_id}" if rng.random() < 0.02 else None,
        )

    return frame(SCHEMA, map(make_event, range(N_ROWS))).repartition(3)


def group_by_customer(events):
    return OrderedGroups.of(events, ["customer"], ORDER)


def reference_window(keys, descending):
    return Window.partitionBy(*keys).orderBy(
        *map(F.desc if descending else F.asc, ORDER)
    )


@pytest.mark.parametrize(
    ("keys", "descending"), [(["customer"], False), (["customer"], True), ([], False)]
)
def test_running_totals(events, keys, descending):
    total = F.sum("amount")
    expected = events.withColumns(
        {
            "amount_running": total.over(reference_window(keys, descending)),
            "amount_total": total.over(Window.partitionBy(*keys)),
        }
    )
    assert_same_rows(
        OrderedGroups.of(events, keys, ORDER).running_totals(
            events, ["amount"], descending
        ),
        expected,
    )


@pytest.mark.parametrize("following", [False, True])
def test_nearest_value_propagates_across_all_null_buckets(events, following):
    window = reference_window(["customer"], following).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = events.withColumn(
        "nearest", F.last("note", ignorenulls=True).over(window)
    )
    assert_same_rows(
        group_by_customer(events).nearest_value(events, "note", "nearest", following),
        expected,
    )


def test_least_after_returns_min_of_following_rows(events):
    window = reference_window(["customer"], False).rowsBetween(
        1, Window.unboundedFollowing
    )
    expected = events.withColumn("least", F.min("amount").over(window))
    assert_same_rows(
        group_by_customer(events).least_after(events, "amount", "least"), expected
    )


def test_hot_key_is_split_into_small_buckets(events):
    max_bucket_size = (
        group_by_customer(events)
        .with_pieces(events)
        .groupBy("customer", PIECE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < N_ROWS / 20


def test_handles_many_range_boundaries_at_high_parallelism(spark, monkeypatch):
    monkeypatch.setattr(ordered, "parallelism", lambda _: 4000)
    df = spark.range(200_000).selectExpr("id % 2 AS customer", "id", "1 AS amount")
    groups = OrderedGroups.of(df, ["customer"], ["id"])
    assert 10_000 < len(groups.cuts) < ordered.MAX_RANGES
    assert (
        groups.running_totals(df, ["amount"])
        .filter("amount_running = id DIV 2 + 1")
        .count()
        == 200_000
    )


def test_handles_empty_input(frame):
    empty_df = frame(SCHEMA, [])
    assert group_by_customer(empty_df).running_totals(empty_df, ["amount"]).count() == 0
