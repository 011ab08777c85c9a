"""Rankings and running totals within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.sizes import shuffle_partitions
from demandlens.sources.workspace import materialize

# Maximum number of partitions whose local top-k rows are shuffled directly to a single task.
MAX_FAN_IN = 256


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    ties_share_rank: bool = False,
) -> DataFrame:
    """Return the rows in the top ``k`` ranks of each group, with a 1-based ``rank`` column.

    Spark limits each partition to ``k`` ranks before the shuffle, so no task sees a whole group.
    If ``k`` is too large for that optimization, or there are so many partitions that their local
    top-k rows would still overload a task, rows are first ranked within buckets of partitions.
    """
    rank = F.dense_rank() if ties_share_rank else F.row_number()

    def filter_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        ranked = candidates.withColumn(
            "rank", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(F.col("rank") <= k)

    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    window_limit_threshold = int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if num_partitions > MAX_FAN_IN or k >= window_limit_threshold:
        bucket = F.pmod(F.spark_partition_id(), math.isqrt(num_partitions) + 1)
        df = filter_top_k(
            df.withColumn("_bundle", bucket), *group_cols, "_bundle"
        ).drop("_bundle")
    return filter_top_k(df, *group_cols)


def keep_ranked_keys(
    df: DataFrame, ranked: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose join keys appear in ``ranked``."""
    return df.join(ranked.select(*join_keys), list(join_keys), "left_semi")


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    compact: bool = False,
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group.

    With ``compact``, each group is ranked in a single task; otherwise rows are range-partitioned.
    """
    if compact:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn("rank", F.row_number().over(window))
    running_counts = with_running_total(df, group_cols, order_by, F.lit(1))
    return running_counts.select(
        *df.columns, (F.col("total_before") + 1).cast("int").alias("rank")
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``total_before`` (sum of ``value`` over a group's preceding rows) and ``group_total``.

    Rows are range-partitioned into partitions of similar size. Each task computes the running total
    of its own range, offset by the total of the preceding ranges.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them identical for both uses below.
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_part", F.struct(*group_cols, "_range")
    )

    def preceding_rows(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*(F.col("_part")[key] for key in group_cols))
    range_offsets = (
        partitioned.groupBy("_part")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_part",
            F.sum("_sum")
            .over(preceding_rows(group_window.orderBy("_part._range")))
            .alias("_start"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    local_total = F.sum(value).over(
        preceding_rows(Window.partitionBy("_part").orderBy(*order_by))
    )
    total_before = F.coalesce("_start", F.lit(0)) + F.coalesce(local_total, F.lit(0))
    with_totals = partitioned.join(range_offsets, "_part").withColumn(
        "total_before", total_before
    )
    return with_totals.drop("_part", "_range", "_start")
