"""Merge-on-read tables that append deltas, so a small change never rewrites existing data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numbers import exact_sum

# Column whose sum is a row's number of occurrences. A delta of -1 retracts the row.
ROW_COUNT_DELTA = "_presence"

# Minimum number of directories in a partition that are worth compacting into one.
COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging deltas into rows: sum the ``sums`` columns, grouped by all other columns.

    ``derived`` maps additional column names to SQL expressions over the merged columns.
    """

    sums: Sequence[str]
    derived: Mapping[str, str] = field(default_factory=dict)

    def combine(self, deltas: DataFrame) -> DataFrame:
        """Aggregate the deltas into one net delta per key."""
        keys = [name for name in deltas.columns if name not in self.sums]
        sum_funcs = {
            name: exact_sum if dtype == "double" else F.sum
            for name, dtype in deltas.dtypes
        }
        combined = deltas.groupBy(*keys).agg(
            *(sum_funcs[c](c).alias(c) for c in self.sums)
        )
        return (
            combined.filter(F.col(ROW_COUNT_DELTA) != 0)
            if ROW_COUNT_DELTA in self.sums
            else combined
        )

    def rows(self, deltas: DataFrame) -> DataFrame:
        """Merge the deltas into the table's current rows and add the derived columns."""
        derived = (F.expr(sql).alias(name) for name, sql in self.derived.items())
        return self.combine(deltas).drop(ROW_COUNT_DELTA).select("*", *derived)


CHANGELOG_MERGE_SPEC = MergeSpec([ROW_COUNT_DELTA])


def build_changelog(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Build the deltas that retract old rows and insert new ones under ``CHANGELOG_MERGE_SPEC``."""
    inserts = new_df.withColumn(ROW_COUNT_DELTA, F.lit(1))
    return (
        inserts
        if old_df is None
        else inserts.unionByName(old_df.withColumn(ROW_COUNT_DELTA, F.lit(-1)))
    )


def count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of a partition's newest directories to compact, given sizes oldest first.

    A directory is compacted only once the newer ones add up to at least its size. This keeps both
    write amplification and the directory count logarithmic in the size of the partition.
    """
    for start in range(len(sizes) - COMPACTION_THRESHOLD + 1):
        if sizes[start] <= sum(sizes[start + 1 :]):
            return len(sizes) - start
    return 0
