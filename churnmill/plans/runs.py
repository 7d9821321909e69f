"""Storage for a training run's artifacts: its model and result tables."""

import dataclasses
import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.models.saved import Model, load_model
from churnmill.models.search import TRIAL_SCHEMA
from churnmill.schema import LABEL
from churnmill.sources import files
from churnmill.sources.catalog import overwrite_folder


@dataclass(frozen=True)
class ModelMetadata:
    """Metadata needed to register a run's model. Only the best trial of a search supplies its own ``run_id``."""

    model_family: str
    description: str
    label: str = LABEL
    run_id: str | None = None


@dataclass(frozen=True)
class Run:
    """A training run, identified by its directory. Rerunning a job in that directory resumes with the same model."""

    spark: SparkSession
    folder: str

    @property
    def model_path(self) -> str:
        """The fully qualified URI of the run's model."""
        return files.qualify_path(self.spark, self.path("model"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the run directory."""
        return files.join(self.folder, name)

    def model(self, fit: Callable[[], tuple[Model, ModelMetadata]]) -> Model:
        """Load the run's model from storage, fitting and saving it first if it does not exist."""
        if existing_model := load_model(self.spark, self.model_path):
            return existing_model
        model, metadata = fit()
        run_id = (
            metadata.run_id or hashlib.sha256(self.model_path.encode()).hexdigest()[:32]
        )
        files.write_text(
            self.spark,
            self.path("card.json"),
            json.dumps(dataclasses.asdict(metadata) | {"run_id": run_id}),
        )
        model.save(self.spark, self.model_path)
        return self.saved_model()

    def saved_model(self) -> Model:
        """Load the run's saved model, or raise ``FileNotFoundError`` if there is none."""
        if model := load_model(self.spark, self.model_path):
            return model
        raise FileNotFoundError(f"the run in {self.folder} has saved no model")

    def card(self) -> ModelMetadata:
        """Read the metadata of the run's saved model."""
        return ModelMetadata(
            **json.loads(files.read_text(self.spark, self.path("card.json")))
        )

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table in the run directory and return the written data."""
        return overwrite_folder(df, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read the named table from the run directory."""
        return self.spark.read.parquet(self.path(name))

    def artifacts(self) -> list[str]:
        """List the names of the run's artifacts."""
        return [
            path.rpartition("/")[2] for path in files.glob(self.spark, self.path("*"))
        ]


@dataclass(frozen=True)
class TrialHistory:
    """Append-only history of the trials from all search runs under ``runs_dir``."""

    spark: SparkSession
    runs_dir: str

    def trials(self) -> DataFrame:
        """Return one row per trial, including failed trials. ``model_path`` points to a completed trial's model."""
        trials_df = self.spark.read.schema(TRIAL_SCHEMA).parquet(
            files.join(self.runs_dir, "*", "trials")
        )
        return trials_df.filter("run_id IS NOT NULL")

    def load(self, run_id: str) -> Model:
        """Load a completed trial's model, whether or not it was registered."""
        trial = (
            self.trials()
            .filter((F.col("run_id") == run_id) & F.isnotnull("model_path"))
            .first()
        )
        if trial and (model := load_model(self.spark, trial.model_path)):
            return model
        raise LookupError(f"no trial {run_id} has a saved model")
