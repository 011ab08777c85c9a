"""SparkSession factories for the CLI and for local mode."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

APP_NAME = "demandlens"

_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:InitialRAMPercentage=20",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:-DontCompileHugeMethods",
)


def cluster_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, with the web UI disabled."""
    return (
        SparkSession.builder.appName(APP_NAME)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def local_session(
    cores: int | None = None,
    memory: str = "8g",
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a local-mode session tuned for inputs from megabytes to a few gigabytes."""
    cores = cores or os.cpu_count()
    default_conf = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        # Read small files with one task per row group, and use small memory pages in each task.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "4m",
        # The review's query plans share many stages, so keep their compiled code cached.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(APP_NAME)
    return builder.config(map={**default_conf, **(options or {})}).getOrCreate()
