"""Streaming jobs over report interactions: the usage log, daily counts and review sessions.

Duplicate events can arrive arbitrarily far apart. Each aggregating stream therefore deduplicates
against its own usage log, stored alongside its target table, and counts only new events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlens.functions.months import clock_time
from demandlens.operators.joins import build_key_filter
from demandlens.operators.usage import (
    SESSION_GAP,
    daily_usage,
    merge_sessions,
    build_partial_sessions,
)
from demandlens.plans.loads import append_usage, open_usage_log, unlogged_events
from demandlens.sources.folding import CHANGELOG_MERGE_SPEC, MergeSpec, build_changelog
from demandlens.sources.stores import open_monthly_table
from demandlens.sources.table import Table
from demandlens.sources.usage_log import UsageLog
from demandlens.sources.workspace import materialize
from demandlens.streaming.runner import add_batch, feed


def open_daily_usage(spark: SparkSession, path: str) -> Table:
    """Open the target table of ``stream_daily_usage``."""
    return open_monthly_table(spark, path, dated_by="event_day")


def open_usage_sessions(spark: SparkSession, path: str) -> Table:
    """The table of ``stream_usage_sessions``, partitioned by the month in which sessions end."""
    return open_monthly_table(spark, path, dated_by="session_end")


def stream_usage_log(
    interactions: DataFrame, log: UsageLog, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated usage events to the log."""
    return feed(
        interactions, log, lambda batch_df, _: append_usage(batch_df, log), every
    )


def stream_daily_usage(
    interactions: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Incrementally update click and copy counts per day, report and section."""
    merge_spec = MergeSpec(["click_count", "copy_count"])
    return _stream_new_events(interactions, table, daily_usage, merge_spec, every)


def stream_usage_sessions(
    interactions: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each report's review sessions. Late events may extend or merge them.

    A batch can only affect sessions that match its titles and are within the session gap of its
    events. Only those sessions are read, and only the changed ones are written.
    """

    def build_session_changelog(events: DataFrame) -> DataFrame:
        partial_sessions = build_partial_sessions(events)
        if not table.exists:
            return build_changelog(None, merge_sessions(partial_sessions))
        ts_bounds = (F.min("ts") - F.lit(SESSION_GAP), F.max("ts") + F.lit(SESSION_GAP))
        start_ts, end_ts = events.agg(
            *(bound.cast("string") for bound in ts_bounds)
        ).first()
        recent_df = table.read(
            lambda partition: start_ts is not None and partition[0] >= start_ts[:7]
        )
        candidate_df = build_key_filter(events, "title")(recent_df).filter(
            F.col("session_end") >= clock_time(start_ts)
        )
        candidate_df = candidate_df.filter(F.col("session_start") <= clock_time(end_ts))
        return build_changelog(
            candidate_df, merge_sessions(partial_sessions.unionByName(candidate_df))
        )

    return _stream_new_events(
        interactions, table, build_session_changelog, CHANGELOG_MERGE_SPEC, every
    )


def _stream_new_events(
    interactions: DataFrame,
    table: Table,
    build_updates: Callable[[DataFrame], DataFrame],
    merge_spec: MergeSpec,
    every: str | None,
) -> StreamingQuery:
    table.check_fold(merge_spec)
    dedup_log = open_usage_log(table.spark, (table.location / "seen").path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(unlogged_events(batch_df, dedup_log), "new-events")
        # Write the table first, so a failure between the two writes replays the same events.
        add_batch(table, build_updates(new_events), merge_spec, batch_id)
        dedup_log.append(new_events.select("event_id", "ts"))
        dedup_log.compact()

    return feed(interactions, table, process_batch, every)
