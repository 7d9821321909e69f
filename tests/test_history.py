"""Tests for selecting each customer's latest prediction from the log. All test data is synthetic."""

from datetime import datetime, timedelta

from churnmill.operators.history import get_latest_predictions
from churnmill.operators.ordered import PIECE
from tests.compare import to_sorted_tuples
from tests.plans import get_shuffled_columns

SCHEMA = "customerid string, prediction_id bigint, model_id bigint, scored_at timestamp_ntz, predictions double"


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_shuffles_full_log_once_then_only_partial_aggregates(spark, frame, tmp_path):
    frame(SCHEMA, [(f"c{i % 3}", i, 1, day(i), 1.0) for i in range(300)]).write.parquet(
        str(tmp_path / "log")
    )
    log = spark.read.parquet(str(tmp_path / "log"))
    latest = get_latest_predictions(log)
    assert get_shuffled_columns(latest) == [{*log.columns, PIECE}, set(latest.columns)]


def test_counts_each_prediction_once_for_customers_split_across_buckets(frame):
    histories = {
        "hot": [("hot", i, i % 4, day(i * 7 % 50), i / 1000) for i in range(200)]
    }
    for i in range(200, 600):
        histories.setdefault(f"c{i % 150}", []).append(
            (f"c{i % 150}", i, 1, day(i % 7), i / 1000)
        )
    rows = [row for history in histories.values() for row in history]
    sorted_histories = [
        sorted(history, key=lambda row: (row[3], row[1]))
        for history in histories.values()
    ]
    expected = sorted(
        (*history[-1], history[-2][4], len(history)) for history in sorted_histories
    )
    assert (
        to_sorted_tuples(
            get_latest_predictions(frame(SCHEMA, rows + rows[::2]).repartition(3))
        )
        == expected
    )


def test_handles_nulls_duplicates_and_empty_log(frame):
    rows = [
        (None, 1, 1, day(1), 1.0),
        ("failed", 2, 1, day(1), None),
        *[("undated", 3, None, None, 1.0)] * 2,
        ("mixed", 5, 1, None, 1.0),
        *[("mixed", 4, None, day(1), 0.0)] * 3,
        ("mixed", 6, 1, day(2), None),
        ("reused id", 7, 1, day(1), 0.0),
        ("reused id", 7, 2, day(1), 0.0),
        ("reused id", 7, 1, day(1), 0.0),
        ("reused id", None, 3, day(2), 1.0),
    ]
    assert to_sorted_tuples(
        get_latest_predictions(frame(SCHEMA, rows).repartition(3))
    ) == [
        ("mixed", 4, None, day(1), 0.0, 1.0, 2),
        ("reused id", None, 3, day(2), 1.0, 0.0, 3),
        ("undated", 3, None, None, 1.0, None, 1),
    ]
    assert to_sorted_tuples(get_latest_predictions(frame(SCHEMA, []))) == []
