"""Equi-joins that handle skewed join keys.

The smaller side is broadcast only if its measured size fits the broadcast threshold. Otherwise a
salted shuffle join is used: each row is assigned to one salt bucket, and the smaller side is
replicated to all of its key's buckets. All strategies return the same rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandlens.functions.numbers import exact_sum
from demandlens.operators.sizes import (
    fits_broadcast,
    estimate_row_bytes,
    shuffle_partitions,
)
from demandlens.sources.workspace import materialize, materialize_with_metrics

# Salt buckets per key when key frequencies are unknown. AQE splits skewed buckets further.
DEFAULT_SALT_BUCKETS = 16

# Maximum number of values inlined into a plan as an IN filter. It is just below the largest
# rank limit that Spark still pushes down before a shuffle.
MAX_LISTED_VALUES = 990


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, and whether it is known to be small enough to broadcast."""

    table: DataFrame
    small: bool


def measure(*tables: DataFrame) -> list[Lookup]:
    """Estimate the uncompressed sizes in one Spark job and return a ``Lookup`` per table."""
    row_size_dfs = [
        table.select(
            F.lit(index).alias("position"), estimate_row_bytes(table).alias("bytes")
        )
        for index, table in enumerate(tables)
    ]
    sizes = dict(
        reduce(DataFrame.union, row_size_dfs).groupBy("position").sum("bytes").collect()
    )
    return [
        Lookup(table, fits_broadcast(table.sparkSession, sizes.get(index, 0)))
        for index, table in enumerate(tables)
    ]


def materialize_lookup(table: DataFrame, label: str) -> Lookup:
    """Materialize a table and estimate its size in the same pass."""
    materialized_df, size = materialize_with_metrics(
        table, label, F.sum(estimate_row_bytes(table))
    )
    return Lookup(materialized_df, fits_broadcast(table.sparkSession, size))


def lookup_join(
    rows: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "inner",
    count_keys_in: DataFrame | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join to a lookup table on identically named keys (inner, left, semi or anti).

    If the table is too large to broadcast, only the hot keys found in ``count_keys_in`` are
    salted. Pass the cheapest DataFrame that has the join keys of ``rows``, or omit it to salt
    every key.
    """
    if lookup.small:
        return _join(rows, F.broadcast(lookup.table), keys, how, match_nulls)
    bucket_count = (
        DEFAULT_SALT_BUCKETS
        if count_keys_in is None
        else hot_key_salt_buckets(count_keys_in, keys)
    )
    return salted_join(rows, lookup.table, keys, how, bucket_count, match_nulls)


def collect_distinct_if_small(rows: DataFrame, name: str) -> list | None:
    """Collect a column's distinct values, or return None if there are too many to inline."""
    values = [
        value for (value,) in rows.select(name).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    return values if len(values) <= MAX_LISTED_VALUES else None


def build_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows whose key is in ``keys_df``. Small key sets push down to the scan."""
    if (values := collect_distinct_if_small(keys_df, key)) is not None:
        return lambda rows: rows.filter(F.col(key).isin(values))
    (key_lookup,) = measure(keys_df.select(key).distinct())
    return lambda rows: lookup_join(
        rows, key_lookup, [key], "left_semi", count_keys_in=rows
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lanes: Column | int = DEFAULT_SALT_BUCKETS,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a salted shuffle join, where ``lanes`` is the number of salt buckets per key.

    The salt is derived from the input partition ID. This can separate even exact duplicate rows
    and, unlike a random salt, stays the same when a task is retried.
    """
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to share lanes"
        )
    lanes = F.lit(lanes)
    rows = rows.withColumn("_lane", F.pmod(F.spark_partition_id(), lanes))
    table = table.withColumn("_lane", F.explode(F.sequence(F.lit(0), lanes - 1)))
    # Force sort-merge: Spark's estimate ignores compression and explode, so it might broadcast.
    return _join(rows, table.hint("merge"), [*keys, "_lane"], how, match_nulls).drop(
        "_lane"
    )


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named keys using null-safe equality."""
    aliases = {key: f"_table_{key}" for key in keys}
    condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hot_key_salt_buckets(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> Column:
    """Return an expression for each key's salt bucket count, scaled to its share of the rows.

    A key is hot if it would fill more than half an average shuffle partition, so hot keys number
    fewer than twice the partition count, regardless of input size. Each row counts ``weight`` times.
    """
    return salt_buckets_for_joins(rows, [keys], weight)[0]


def salt_buckets_for_joins(
    rows: DataFrame, join_key_sets: Sequence[Sequence[str]], weight: Column | int = 1
) -> list[Column]:
    """Compute ``hot_key_salt_buckets`` for several joins, counting all their keys in one pass."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    weight = F.lit(weight).alias("weight")
    rows_per_bucket = max(
        (rows.select(weight).groupBy().sum().first()[0] or 0) / (2 * num_partitions), 1
    )
    key_hashes = [F.xxhash64(*keys) for keys in join_key_sets]
    exploded_df = rows.select(
        weight, F.posexplode(F.array(*key_hashes)).alias("join", "key")
    )
    key_counts_df = exploded_df.groupBy("join", "key").agg(
        F.sum("weight").alias("size")
    )
    hot_keys_df = key_counts_df.filter(F.col("size") > rows_per_bucket)

    # Round up to powers of two to keep the expression short: one set lookup per bucket count.
    hash_groups = defaultdict(list)
    for join_idx, key_hash, count in hot_keys_df.collect():
        hash_groups[
            join_idx, 2 ** math.ceil(math.log2(count / rows_per_bucket))
        ].append(key_hash)
    bucket_exprs = [F.lit(1)] * len(join_key_sets)
    for (join_idx, bucket_count), hashes in hash_groups.items():
        bucket_exprs[join_idx] = F.when(
            key_hashes[join_idx].isin(hashes), bucket_count
        ).otherwise(bucket_exprs[join_idx])
    return bucket_exprs


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    compact: bool = False,
    **aggregates: Column | str,
) -> DataFrame:
    """Add group-level aggregates to each row. A column name is shorthand for its ``exact_sum``.

    Uses a window if ``compact`` is set, meaning each group is known to fit in a task. Otherwise
    aggregates and joins back, so that no large group is shuffled into a single partition.
    """

    def build_aggregate(
        value: Column | str, window: WindowSpec | None = None
    ) -> Column:
        if isinstance(value, str):
            return exact_sum(value, window)
        return value.over(window) if window else value

    if compact:
        group_window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: build_aggregate(v, group_window) for name, v in aggregates.items()}
        )
    agg_cols = [
        build_aggregate(value).alias(name) for name, value in aggregates.items()
    ]
    rows = materialize(rows, "grouped-rows")
    (totals_lookup,) = measure(rows.groupBy(*keys).agg(*agg_cols))
    return lookup_join(rows, totals_lookup, keys, count_keys_in=rows, match_nulls=True)


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if match_nulls:
        return null_safe_join(rows, table, keys, how)
    return rows.join(table, list(keys), how)
