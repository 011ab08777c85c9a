"""Working storage that outlives any executor: the folder named in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from demandlens.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

PARQUET_OPTIONS = {"compression": "zstd"}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar("leaving", default=None)


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, which must be set except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = f"file://{_get_local_temp_dir().name}"
    return f"{shared_dir.rstrip('/')}/{_unique_name(purpose)}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for an intermediate table, in the active ``scratch_space`` if any."""
    scratch_dir = _scratch_dir.get()
    return (
        f"{scratch_dir}/{_unique_name(purpose)}"
        if scratch_dir
        else new_shared_path(spark, purpose)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    This truncates lineage like ``checkpoint()``, but still allows column pruning and gives the
    optimizer accurate size statistics. Like a checkpoint, the files remain in the shared
    directory, unless they are written within ``scratch_space``.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, **PARQUET_OPTIONS)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, purpose: str, *metrics: Column) -> tuple:
    """Return the materialized DataFrame followed by its aggregate metrics, with nulls as 0.

    The metrics are observed during the write, which avoids a second Spark job to rescan the data.
    """
    observation = Observation()
    named_metrics = {f"size_{i}": metric for i, metric in enumerate(metrics)}
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in named_metrics.items())
    )
    materialized_df = materialize(observed_df, purpose)
    metric_values = observation.get
    return materialized_df, *(metric_values[name] or 0 for name in named_metrics)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Location]:
    """Store data materialized within the block in a new directory that is deleted on exit."""
    scratch_location = Location(spark, new_shared_path(spark, "scratch"))
    exit_stack = ExitStack()
    dir_token = _scratch_dir.set(scratch_location.path)
    stack_token = _scratch_exit_stack.set(exit_stack)
    try:
        with exit_stack:
            yield scratch_location
    finally:
        _scratch_dir.reset(dir_token)
        _scratch_exit_stack.reset(stack_token)
        fs, path = scratch_location.resolve()
        fs.delete(path, True)


def register_scratch_cleanup(step: Callable[[], object]) -> None:
    """Register a callback to run just before the active ``scratch_space``, if any, is deleted."""
    if exit_stack := _scratch_exit_stack.get():
        exit_stack.callback(step)


def _unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is reused for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="demandlens-", ignore_cleanup_errors=True)
