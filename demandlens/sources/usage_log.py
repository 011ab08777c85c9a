"""Usage log table whose data files also serve as an index of event ids.

A redelivered event keeps its original timestamp. Each month's files are sorted by day and then by
id, so Parquet page statistics narrow a lookup to a few pages, whether or not ids increase over
time. The day is stored as a separate date column because Spark cannot skip pages on a
``timestamp_ntz`` filter. That column is hidden from readers, and there is no other state to sync.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandlens.functions.months import clock_time, truncate_to_month
from demandlens.functions.numbers import any_of
from demandlens.sources.table import Table, among

_INDEX_SCHEMA = "_day date, event_id bigint, ts timestamp_ntz"


class UsageLog(Table):
    """Events with an ``event_id`` and a time ``ts``, partitioned by the month of that time."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            {"month": truncate_to_month("ts")},
            sort_by=["_day", "event_id"],
        )

    def ids_near(self, events: DataFrame) -> DataFrame:
        """Return logged event ids within the per-day id and timestamp ranges of ``events``.

        Only one row per day is collected to the driver. Files without the day column are pruned
        by id alone.
        """
        ts_bounds = (agg_func("ts").cast("string") for agg_func in (F.min, F.max))
        events_by_day = events.groupBy(self.partition_name(), _event_date())
        daily_bounds = events_by_day.agg(
            F.min("event_id"), F.max("event_id"), *ts_bounds
        ).collect()
        partition_filter = among((month,) for month, *_ in daily_bounds)
        index_filter = any_of(
            ((F.col("_day") == day) | F.isnull("_day"))
            & F.col("event_id").between(min_id, max_id)
            for _, day, min_id, max_id, *_ in daily_bounds
        )
        ts_filter = any_of(
            F.col("ts").between(*map(clock_time, bounds[-2:]))
            for bounds in daily_bounds
        )
        index_df = self._load(
            self._folders(partition_filter), StructType.fromDDL(_INDEX_SCHEMA)
        )
        return index_df.filter(index_filter & (ts_filter | F.isnull("ts"))).select(
            "event_id"
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return super()._dealt(df).withColumn("_day", _event_date())


def _event_date() -> Column:
    return F.col("ts").cast("date")
