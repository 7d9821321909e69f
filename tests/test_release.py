"""Tests for model release, from search to Production. All registry events, valid or malformed, are synthetic."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnmill.functions.json_fields import is_json_object, integer_field
from churnmill.models.classifier import Classifier
from churnmill.plans.training import run_tree_experiment
from churnmill.queries import inputs
from churnmill.sources import files
from churnmill.sources.dataset import read_table
from churnmill.sources.registry import (
    NODE_SCHEMA,
    VERSION_SCHEMA,
    WEIGHT_SCHEMA,
    ModelRegistry,
)

DOCUMENTED_METADATA = {
    "description": "Long enough to say something.",
    "signature": ["x"],
    "artifacts": ["plot"],
}


@pytest.fixture
def features(frame):
    """Create the ``few_features`` view, where ``x`` predicts churn perfectly except for the one senior customer."""
    rows = [("a", 1.0, 0, 1), ("b", -1.0, 0, 0), ("c", 1.0, 0, 1), ("d", 1.0, 1, 0)]
    df = frame("customerid string, x double, senior int, churn int", rows)
    df.createOrReplaceTempView("few_features")
    return df


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, folder=str(tmp_path / "registry"))


@pytest.fixture
def submit(spark, registry, tmp_path):
    def register_and_request_staging(run_id, reads="x", **metadata):
        Classifier([reads], weights={reads: 1.0}).save(spark, str(tmp_path / run_id))
        version = registry.register(
            "churn",
            run_id,
            model_path=str(tmp_path / run_id),
            **DOCUMENTED_METADATA | metadata,
        )
        return registry.request_staging(version, "please")

    return register_and_request_staging


def test_only_complete_json_objects_are_valid(frame):
    valid = ["{}", ' {"a": [1, {"b": null}]} \n']
    invalid = [
        None,
        "",
        "[]",
        "7",
        '{"a": 1',
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, {"b": 2}',
        '{"a": NaN}',
    ]
    df = frame("text string", [(text,) for text in valid + invalid])
    assert [
        row.text for row in df.where(is_json_object(F.col("text"))).collect()
    ] == valid


def test_integer_field_parses_only_whole_numbers(frame):
    texts = [
        '{"d": 4}',
        '{"d": 4.0}',
        '{"d": 4.5}',
        '{"d": "4"}',
        '{"x": {"d": 4}}',
        '{"d": 4',
        '{"d": 1e30}',
        None,
    ]
    depths_df = frame("text string", [(text,) for text in texts]).select(
        integer_field(F.col("text"), "d")
    )
    assert [depth for (depth,) in depths_df.collect()] == [4, 4, *[None] * 6]


def test_version_with_malformed_tree_is_not_runnable(spark, frame, tmp_path):
    versions = [
        (version, "churn", version, "None", "tree", 0.0, *[None] * 8)
        for version in (1, 2, 3)
    ]
    nodes = [
        (1, 0, 0, "", 0.0, -1, -1, 0.5),
        (2, 0, 0, "x", 0.0, 1, 2, 0.0),
        (3, 0, 0, "x", 0.0, 0, 0, 0.0),
    ]
    tables = {
        "versions": frame(VERSION_SCHEMA, versions),
        "nodes": frame(NODE_SCHEMA, nodes),
        "weights": frame(WEIGHT_SCHEMA, []),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"model_{name}.parquet"))
    registry = ModelRegistry(spark, str(tmp_path))
    assert list(registry.runnable(registry.versions(), ["x"])) == [1]
