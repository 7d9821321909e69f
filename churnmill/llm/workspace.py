"""Intermediate tables on the cluster's shared storage, which truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.sources import files
from churnmill.sources.scratch import ScratchSpace

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


class Workspace:
    """A new scratch directory for tables. It is deleted on exit when used as a context manager, and kept otherwise."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._scratch = ScratchSpace(spark)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        fs, path = files.get_fs_and_path(self._spark, self._scratch.folder)
        fs.delete(path, True)

    def store(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Write ``df`` as Parquet and read the table back. Upstream shuffle files are cleaned up immediately."""
        conf = self._spark.conf
        path = self._scratch.path(name)
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.parquet(path, mode="append" if append else "error")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_bucketed(
        self, name: str, df: DataFrame, key: str, n_buckets: int
    ) -> DataFrame:
        """Write ``df`` as a table bucketed by ``key``, so Spark can group by that key without a shuffle."""
        table = self._scratch.table(name)
        n_buckets = min(n_buckets, int(self._spark.conf.get(_MAX_BUCKETS_SETTING)))
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table, "parquet", path=self._scratch.path(name)
        )
        return self._spark.table(table)

    def unbucketed(self, name: str) -> DataFrame:
        """Read a bucketed table in evenly sized splits instead of one task per bucket, for scans without grouping."""
        schema = self._spark.table(self._scratch.table(name)).schema
        return self._spark.read.schema(schema).parquet(self._scratch.path(name))
