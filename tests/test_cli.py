"""End-to-end tests that run the CLI commands in sequence, as a scheduler would."""

import pandas as pd

from churnmill import cli
from churnmill.sources.catalog import reset_database
from tests.rough_data import load_pandas


def test_pipeline_runs_from_csv_to_predictions(
    spark, small_dir, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    load_pandas(small_dir, "bronze_customers").to_csv(
        tmp_path / "export.csv", index=False
    )

    def run(command, *arguments):
        # Each command starts with an empty catalog, as a new session without a metastore does.
        reset_database(spark, database, str(tmp_path))
        options = [
            "--database",
            database,
            "--output-dir",
            str(tmp_path / "out"),
            "--save-to",
            str(tmp_path / command),
        ]
        cli.main([command, *arguments, *options])
        return pd.read_parquet(tmp_path / command)

    features = run("featurize", str(tmp_path / "export.csv"))
    assert len(run("retrain", "2024-01", "--budget-s", "0")) == 3
    assert list(run("validate", "2024-01").decision) == ["approve"]
    scores = run("score")
    assert (
        len(scores) == len(features)
        and (scores.predictions == scores.churn).mean() > 0.75
    )
    assert (
        list(run("promote", "2024-01").new_stage) == ["Production"]
        and len(run("trials")) == 3
    )
    assert len(run("tree-experiment", "small-tree")) == len(features)
    assert list(run("register", "small-tree").model_version) == [2]


def test_query_command_prints_results(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(["query", "best_trial", small_dir])
    assert "experiment_id" in capsys.readouterr().out


def test_stream_command_resumes_from_output_dir(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    for attempt in ("first", "second"):
        options = ["--output-dir", str(tmp_path), "--save-to", str(tmp_path / attempt)]
        cli.main(["stream", "stream_validation_requests", small_dir, *options])
    assert (
        len(pd.read_parquet(tmp_path / "second"))
        == load_pandas(small_dir, "registry_events").event_id.nunique()
    )
    assert [
        path.name
        for path in (tmp_path / "stream_validation_requests" / "dispatch").iterdir()
    ] == ["batch=0"]
