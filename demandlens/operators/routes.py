"""Assign extract rows to portfolios with a single shuffle join when a broadcast is not possible."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.joins import (
    collect_distinct_if_small,
    hot_key_salt_buckets,
    salted_join,
)
from demandlens.parallel import run_in_parallel

# Groups rows by the given columns and sums them, keeping the grouping columns.
MergeFn = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Routes:
    """A routing table that maps each ``key`` to its portfolios.

    The key's string columns dominate row size, so they are replaced with a hash for the shuffle,
    and only those needed downstream are restored from the table. All keys are first checked for
    hash collisions: rows with a colliding hash also carry their full key, so the join stays exact.
    """

    key: Sequence[str]
    address: dict[str, Column]
    table: DataFrame
    lanes: Column

    @classmethod
    def over(
        cls, routing_table: DataFrame, key_counts: DataFrame, key: Sequence[str]
    ) -> "Routes":
        """Build routes from a table of (key, portfolio) pairs, which must be cheap to re-read.

        ``key_counts`` has one row per key, with its row count in ``rows``.
        """
        key_hash = _fingerprint(key)
        hashed_counts = key_counts.select(key_hash.alias("_hash"), "rows")
        salt_buckets, colliding_hashes = run_in_parallel(
            routing_table.sparkSession,
            lambda: hot_key_salt_buckets(
                hashed_counts, ["_hash"], weight=F.col("rows")
            ),
            lambda: collect_distinct_if_small(
                hashed_counts.groupBy("_hash").count().filter("count > 1"), "_hash"
            ),
        )
        may_collide = (
            F.lit(True) if colliding_hashes is None else key_hash.isin(colliding_hashes)
        )
        serialized_key = F.when(may_collide, F.to_json(F.array(*key))).otherwise("")
        return cls(
            key,
            {"_hash": key_hash, "_texts": serialized_key},
            routing_table,
            salt_buckets,
        )

    def follow(self, df: DataFrame, merge: MergeFn | None = None) -> DataFrame:
        """Join ``df`` to the routing table, returning each row once per matching route.

        If given, ``merge`` pre-aggregates the rows by hashed key after the key columns are dropped.
        """
        join_keys = list(self.address)
        routing_table = self.table.withColumns(self.address)
        hashed = df.withColumns(self.address).drop(*self.key)
        if merge:
            hashed = merge(hashed, join_keys)
        return salted_join(hashed, routing_table, join_keys, lanes=self.lanes).drop(
            *join_keys
        )


def _fingerprint(key: Sequence[str]) -> Column:
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    return F.xxhash64(*key, *map(F.isnull, key))
