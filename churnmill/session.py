"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode with ``local_cores`` threads if given, else on the ``spark-submit`` master."""
    local_settings = {}
    if local_cores:
        local_settings = {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Unix domain sockets avoid the 40 ms TCP delayed ACK on every Python task.
            "spark.python.unix.domain.socket.enabled": "true",
        }
    return (
        SparkSession.builder.appName("churnmill")
        .config(map=SETTINGS | local_settings | dict(settings or {}))
        .getOrCreate()
    )
