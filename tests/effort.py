"""Helpers for collecting Spark execution metrics: jobs run and row counts per physical operator."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the ids of jobs started by the block and its threads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def without_aqe(spark: SparkSession) -> SparkSession:
    """Return a session with AQE disabled, so ``get_operator_row_counts`` can traverse its plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_operator_row_counts(df: DataFrame, operator_prefix: str) -> list[int]:
    """Execute the plan and return the output row count of each matching operator, in pre-order."""

    def walk(node) -> Iterator[int]:
        if node.nodeName().startswith(operator_prefix):
            yield node.metrics().apply("numOutputRows").value()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a non-adaptive plan and return the total number of shuffle records written."""

    def count_records(node) -> int:
        child_total = sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() != "Exchange":
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())
