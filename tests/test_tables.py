"""Tests that tables stay consistent across failed writes, repeated writes, and new sessions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from churnmill.operators.keys import (
    find_conflicting_keys,
    count_duplicates,
    upsert_latest,
)
from churnmill.plans.upkeep import deduplicate_log
from churnmill.sources import catalog
from churnmill.sources.dataset import read_table
from churnmill.sources.scratch import ScratchSpace, prepare_checkpoint_dir
from tests.compare import assert_same_rows, to_sorted_tuples, run_sql

SCHEMA = "id string, x int"


def test_unowned_databases_and_managed_tables_are_not_dropped(
    spark, frame, database, tmp_path
):
    spark.sql(f"CREATE DATABASE {database}_foreign")
    with pytest.raises(ValueError, match="someone else"):
        catalog.reset_database(spark, f"{database}_foreign", str(tmp_path))
    frame(SCHEMA, [("a", 1)]).write.saveAsTable(f"{database}.managed")
    with pytest.raises(ValueError, match="managed"):
        catalog.reset_database(spark, database, str(tmp_path))
    with pytest.raises(ValueError, match="not an external"):
        catalog.register_table(spark, f"{database}.managed", str(tmp_path))
    assert spark.table(f"{database}.managed").count() == 1


def test_identical_rows_are_deduplicated_and_differing_rows_conflict(frame):
    df = frame(
        "id string, x double",
        [("a", None), ("a", None), ("b", None), ("b", float("nan")), ("c", 1.0)],
    )
    counts_df = count_duplicates(df, "copies")
    assert to_sorted_tuples(counts_df.drop("x")) == [
        ("a", 2),
        ("b", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert to_sorted_tuples(find_conflicting_keys(counts_df, ["id"])) == [("b",)]


def test_upsert_applies_only_newer_changes(frame):
    schema = "id string, value string, at int"
    target_df = frame(
        schema,
        [("a", "old", None), ("b", "old", 5), ("c", "old", 5), ("d", "old", None)],
    )
    changes_df = frame(
        schema, [("a", "new", 1), ("b", "new", 4), ("c", "new", 6), ("e", "new", 1)]
    )
    merged_df = upsert_latest(target_df, changes_df, ["id"], ["at"])
    assert [value for _, value, _ in to_sorted_tuples(merged_df)] == [
        "new",
        "old",
        "new",
        "old",
        "new",
    ]
    assert to_sorted_tuples(
        upsert_latest(merged_df, changes_df, ["id"], ["at"])
    ) == to_sorted_tuples(merged_df)


def test_upsert_does_not_shuffle_unchanged_rows(spark, frame):
    target_df = spark.range(0, 4000, 1, 4).selectExpr(
        "nullif(id, 7) AS id", "int(id DIV 1000) AS origin", "1 AS at"
    )
    changes_df = frame(
        "id int, origin int, at int", [(3, -1, 2), (5000, -1, 2), (None, -1, 2)]
    )
    merged_pdf = (
        upsert_latest(target_df, changes_df, ["id"], ["at"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(merged_pdf) == 4002 and sorted(
        merged_pdf.id[merged_pdf.origin < 0].fillna(-1)
    ) == [-1, 3, 5000]
    assert (merged_pdf.dropna().groupby("task").origin.nunique() == 1).all()


def test_deduplicate_log_keeps_each_prediction_once_and_unchanged(
    spark, rough_dir, tmp_path
):
    deduplicate_log(
        read_table(spark, rough_dir, "prediction_log"), str(tmp_path / "log")
    )
    deduplicated_df = spark.read.parquet(str(tmp_path / "log" / "snapshot=1"))
    assert_same_rows(
        deduplicated_df, run_sql("SELECT DISTINCT * FROM prediction_log", rough_dir)
    )
    assert (
        deduplicate_log(deduplicated_df, str(tmp_path / "log"))
        .where("rows_after != rows_before")
        .count()
        == 0
    )


def test_scratch_space_is_under_checkpoint_dir(spark):
    assert Path(ScratchSpace(spark).folder).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        prepare_checkpoint_dir(cluster)
