"""Spark sessions for the CLI and local development. The jobs run on any session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_submitted_session() -> SparkSession:
    """Return a session that takes its master and resource settings from ``spark-submit``."""
    return SparkSession.builder.appName("firmscope").config(map=_SETTINGS).getOrCreate()


def get_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Return a local-mode session tuned for small tables."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Compilation dominates small jobs. These settings let all sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("firmscope").master(f"local[{cores}]")
    return builder.config(map=_SETTINGS | local_settings).getOrCreate()
