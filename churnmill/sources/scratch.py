"""Per-run scratch space on the cluster's shared storage."""

import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnmill.sources import files
from churnmill.sources.catalog import create_database, register_table


def prepare_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or existing_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="churnmill-")
    if not existing_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage to truncate its lineage and survive executor loss."""
    prepare_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class ScratchSpace:
    """A directory and a lazily created database, both unique to one run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"churnmill_{uuid.uuid4().hex}"
        self.folder = files.join(prepare_checkpoint_dir(spark), self._name)

    @cached_property
    def database(self) -> str:
        """The name of the run's database, which is created on first access."""
        create_database(self._spark, self._name, self.folder)
        return self._name

    def path(self, *parts: str) -> str:
        """Return a path inside the run's directory."""
        return files.join(self.folder, *parts)

    def table(self, name: str) -> str:
        """Return the table name qualified with the run's database."""
        return f"{self.database}.{name}"

    def attach(self, name: str, path: str) -> str:
        """Register Parquet files as an external table in the run's database and return its qualified name."""
        register_table(self._spark, self.table(name), path)
        return self.table(name)
