"""Size estimates and limits for broadcasts and single-task processing.

Operators use these fast paths only after checking the data size against the limit, and always
have a fallback that returns the same rows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.demandlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

GROUP_LIMIT_SETTING = "spark.demandlens.groupLimitBytes"
DEFAULT_GROUP_LIMIT = 256 * 1024 * 1024

DOCUMENT_LIMIT_SETTING = "spark.demandlens.documentLimitBytes"
DEFAULT_DOCUMENT_LIMIT = 512 * 1024 * 1024

BLOOM_LIMIT_SETTING = "spark.demandlens.bloomLimitBytes"
DEFAULT_BLOOM_LIMIT = 4 * 1024 * 1024

_FIELD_BYTES = 16


def estimate_row_bytes(df: DataFrame, spare_fields: int = 0) -> Column:
    """Estimate an upper bound on the in-memory size of a row of numbers, strings and string arrays.

    ``spare_fields`` reserves space for small fields that will be added later.
    """
    size_exprs = [f"{_FIELD_BYTES * (len(df.columns) + spare_fields + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype == "array<string>":
            array_bytes = f"octet_length(array_join(`{name}`, '')) + {_FIELD_BYTES} * size(`{name}`)"
            size_exprs.append(f"coalesce({array_bytes}, 0)")
    return F.expr(" + ".join(size_exprs))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether broadcasts are enabled and ``size_bytes`` is within the broadcast limit."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def fits_task(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a group of ``size_bytes`` can be processed in a single task."""
    return size_bytes <= group_limit(spark)


def group_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a group processed in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def estimate_num_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the partition count needed to fit ``size_bytes`` in memory and use all cores.

    Adaptive query execution sizes partitions by compressed bytes, which would cause aggregations
    and sorts to spill.
    """
    return max(
        math.ceil(size_bytes / DEFAULT_GROUP_LIMIT),
        spark.sparkContext.defaultParallelism,
    )


def document_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a report document.

    A document must fit in a single row, so exceeding this limit fails the job.
    """
    return int(spark.conf.get(DOCUMENT_LIMIT_SETTING, str(DEFAULT_DOCUMENT_LIMIT)))


def bloom_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a Bloom filter, which is sent to tasks in the plan."""
    return int(spark.conf.get(BLOOM_LIMIT_SETTING, str(DEFAULT_BLOOM_LIMIT)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
