"""Run model lifecycle jobs and queries from the command line."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from churnmill.models.search import BUDGET_S, SEARCH_SPACE, WIDE_SEARCH_SPACE
from churnmill.plans import (
    inference,
    ingestion,
    releases,
    retraining,
    training,
    validation,
)
from churnmill.plans.lifecycle import Lifecycle
from churnmill.plans.runs import Run, TrialHistory
from churnmill.queries import inputs
from churnmill.queries.index import QUERIES
from churnmill.schema import LABEL, MODEL_NAME
from churnmill.session import build_session
from churnmill.sources import files
from churnmill.sources.catalog import create_database
from churnmill.sources.registry import ModelRegistry
from churnmill.streaming.records import ingest_files

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    result_df = args.command(build_session(args.local_cores), args)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=40)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query on a directory of tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reset the database and load CSV files into its bronze table."""
    return ingestion.ingest_bronze(
        spark, args.input_dir, args.output_dir, args.database
    )


def _featurize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into the bronze table and build the feature table."""
    return ingestion.ingest_and_featurize(
        spark, args.input_dir, args.output_dir, args.database
    )


def _baseline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest CSV files, train the baseline model, run its release checks and score customers."""
    return releases.release_baseline(
        spark, args.input_dir, args.output_dir, args.database, args.model_name, args.run
    )


def _tree_experiment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save a small decision tree without registering it."""
    table, _ = _open_table_and_registry(spark, args)
    return training.run_tree_experiment(
        spark, table, files.join(args.output_dir, "runs", args.run)
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the model from a completed run and request its transition to Staging."""
    table, registry = _open_table_and_registry(spark, args)
    run = Run(spark, files.join(args.output_dir, "runs", args.run))
    return registry.versions_table(
        [retraining.hand_over(run, table, registry, args.model_name).version]
    )


def _trials(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the trials from all hyperparameter searches."""
    return TrialHistory(spark, files.join(args.output_dir, "runs")).trials()


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Promote the latest Staging version to Production if it passes the release checks."""
    table, registry = _open_table_and_registry(spark, args)
    return validation.promote(
        table,
        registry,
        files.join(args.output_dir, "promotions", args.run),
        args.model_name,
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a hyperparameter search, register the best model and request its transition to Staging."""
    table, registry = _open_table_and_registry(spark, args)
    run_dir = files.join(args.output_dir, "runs", args.run)
    result = retraining.monthly_retrain(
        spark,
        table,
        run_dir,
        registry,
        args.target,
        args.budget_s,
        args.model_name,
        args.learners,
    )
    return result.run.table("trials")


def _validate_staging_requests(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Validate the model versions requested for Staging and approve or reject them."""
    table, registry = _open_table_and_registry(spark, args)
    run_dir = files.join(args.output_dir, "checks", args.run)
    if args.event is not None:
        return validation.validate_event(spark, args.event, table, registry, run_dir)
    return validation.validate_requests(
        registry.open_requests(), table, registry, run_dir
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the feature table with the Staging model and append the predictions."""
    table, registry = _open_table_and_registry(spark, args)
    predictions_table = f"{args.database}.{args.predictions_table}"
    return inference.staging_inference(
        spark, table, predictions_table, args.output_dir, registry, args.model_name
    )


def _retrain_and_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain, validate the best model and, if it passes, append its predictions as one batch."""
    table, _ = _open_table_and_registry(spark, args)
    predictions_table = f"{args.database}.{args.predictions_table}"
    return retraining.retrain_and_score(
        spark,
        table,
        predictions_table,
        args.output_dir,
        args.batch_id,
        args.budget_s,
        args.learners,
    )


def _lifecycle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh, retrain, validate and score for each unprocessed month of updates."""
    registry = ModelRegistry(
        spark, args.data_dir, files.join(args.output_dir, "registry")
    )
    encoder = inputs.load_frozen_encoder(spark, args.data_dir)
    job = Lifecycle(
        spark,
        args.database,
        args.output_dir,
        registry,
        encoder,
        args.learners,
        args.budget_s,
    )
    return job.catch_up(
        inputs.features(spark, args.data_dir),
        inputs.read_updates(spark, args.data_dir),
        args.through,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming query on the files that have arrived since its last run."""
    return QUERIES[args.name](
        spark, args.data_dir, files.join(args.output_dir, args.name)
    )


def _ingest_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the CSV files that have landed since the last run to a bronze table."""
    return ingest_files(
        spark, args.input_dir, files.join(args.output_dir, "landed")
    ).finish()


def _open_table_and_registry(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[str, ModelRegistry]:
    """Return the feature table name and model registry. Without a metastore, the table must be re-registered."""
    create_database(spark, args.database, args.output_dir)
    registry = ModelRegistry(
        spark, args.registry_history, files.join(args.output_dir, "registry")
    )
    if args.feature_table:
        return args.feature_table, registry
    table = ingestion.get_feature_table(spark, args.output_dir, args.database)
    table.read()
    return table.name, registry


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="churnmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, **options: object
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        sub.set_defaults(command=handler)
        sub.add_argument(
            "--local-cores", type=int, help="run on this machine, with so many threads"
        )
        sub.add_argument(
            "--save-to",
            help="a new folder for the whole result; otherwise its first rows are shown",
        )
        return sub

    def add_job(name: str, handler: Command) -> argparse.ArgumentParser:
        sub = add_command(name, handler)
        sub.add_argument(
            "--output-dir",
            required=True,
            help="the folder of the tables, runs and registry",
        )
        sub.add_argument("--database", default="churn")
        return sub

    def add_model_job(name: str, handler: Command) -> argparse.ArgumentParser:
        sub = add_job(name, handler)
        sub.add_argument(
            "--feature-table",
            help="a catalog table, in place of the one that featurize built",
        )
        sub.add_argument(
            "--registry-history",
            help="a folder with the tables of earlier model versions",
        )
        sub.add_argument("--model-name", default=MODEL_NAME)
        return sub

    query_help = "\n".join(
        f"  {name:28}{query.__doc__}" for name, query in QUERIES.items()
    )
    query = add_command(
        "query",
        _query,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("data_dir", help="a folder with one <table>.parquet per table")

    add_job("ingest", _ingest).add_argument("input_dir")
    add_job("ingest-new", _ingest_new).add_argument("input_dir")
    add_job("featurize", _featurize).add_argument("input_dir")

    lifecycle = add_job("lifecycle", _lifecycle)
    lifecycle.add_argument("data_dir")
    lifecycle.add_argument(
        "--through",
        required=True,
        metavar="YYYY-MM",
        help="the last month that is over",
    )

    stream = add_job("stream", _stream)
    stream.add_argument(
        "name", choices=[name for name in QUERIES if name.startswith("stream_")]
    )
    stream.add_argument("data_dir")

    baseline = add_job("baseline", _baseline)
    baseline.add_argument("input_dir")
    baseline.add_argument(
        "--run", default="baseline", help="a name for the run; the same name resumes it"
    )
    baseline.add_argument("--model-name", default=MODEL_NAME)

    add_model_job("tree-experiment", _tree_experiment).add_argument(
        "run", help="a name for the run"
    )
    add_model_job("register", _register).add_argument("run", help="the name of the run")
    add_model_job("promote", _promote).add_argument(
        "run", help="a name for the folder of the results"
    )
    add_job("trials", _trials)

    retrain = add_model_job("retrain", _retrain)
    retrain.add_argument(
        "run", help="a name for the run, such as the month; the same name resumes it"
    )
    retrain.add_argument("--target", default=LABEL)

    validate = add_model_job("validate", _validate_staging_requests)
    validate.add_argument("run", help="a name for the folder of the results")
    validate.add_argument(
        "--event", help="one registry notice as JSON, in place of all open requests"
    )

    add_model_job("score", _score).add_argument(
        "--predictions-table", default="churn_predictions"
    )

    retrain_and_score = add_model_job("retrain-and-score", _retrain_and_score)
    retrain_and_score.add_argument("batch_id", type=int)
    retrain_and_score.add_argument(
        "--predictions-table", default="churn_prediction_batches"
    )

    for subparser in (lifecycle, retrain, retrain_and_score):
        subparser.set_defaults(learners=SEARCH_SPACE)
        subparser.add_argument(
            "--budget-s",
            type=float,
            default=BUDGET_S,
            help="start no extra trial after this long",
        )
        subparser.add_argument(
            "--wide",
            dest="learners",
            action="store_const",
            const=WIDE_SEARCH_SPACE,
            help="try many more settings",
        )
    return parser
