"""Report usage analytics computed from the interaction log."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.text import report_title
from demandlens.operators.joins import lookup_join, measure
from demandlens.sources.workspace import materialize

LOG_COLUMNS = (
    "event_id",
    "ts",
    "event_type",
    "catalog_number",
    "title",
    "section_name",
)

# Clicks up to this x coordinate hit a row's copy button, which emits its own event.
COPY_BUTTON_EDGE = 90
# Rows in this section are brands, so clicking them does not open an item.
BRAND_SECTION = "growth"

SESSION_GAP = timedelta(minutes=30)


def usage_events(interactions: DataFrame) -> DataFrame:
    """Return deduplicated copy events and clicks on item rows."""
    event_type = F.col("event_type")
    opens_item = (F.col("click_x") > COPY_BUTTON_EDGE) & ~F.col(
        "section_name"
    ).eqNullSafe(BRAND_SECTION)
    events = interactions.filter(
        (event_type == "copy") | ((event_type == "click") & opens_item)
    )
    # Duplicates share a timestamp. Including ts in the key allows predicate pushdown on it.
    return events.select(*LOG_COLUMNS).dropDuplicates(["event_id", "ts"])


def event_counts() -> list[Column]:
    """Return the aggregate expressions for ``click_count`` and ``copy_count``."""
    return [
        F.count_if(F.col("event_type") == kind).alias(f"{kind}_count")
        for kind in ("click", "copy")
    ]


def daily_event_increments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each day's events in an earlier log snapshot, and how many were ``added`` since."""
    day = F.col("ts").cast("date").alias("event_day")
    changes = before.select(day, F.lit(-1).alias("change")).union(
        after.select(day, F.lit(1))
    )
    return changes.groupBy("event_day").agg(
        F.count_if(F.col("change") < 0).alias("logged_before"),
        F.sum("change").alias("added"),
    )


def daily_usage(events: DataFrame) -> DataFrame:
    """Count clicks and copies per day, report and section."""
    day = F.col("ts").cast("date").alias("event_day")
    return events.groupBy(day, "title", "section_name").agg(*event_counts())


def count_item_clicks(interactions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count distinct click events per ``item`` in each portfolio's report.

    Events identify a report only by title, so a click counts for every portfolio with that title.
    """
    clicks = interactions.filter("event_type = 'click' AND catalog_number IS NOT NULL")
    by_item = clicks.groupBy("title", F.col("catalog_number").alias("item"))
    click_counts = by_item.agg(F.count_distinct("event_id").alias("click_count"))
    (reports,) = measure(
        subscriptions.select("portfolio_id", report_title().alias("title"))
    )
    requests = lookup_join(click_counts, reports, ["title"], count_keys_in=clicks)
    return requests.select("portfolio_id", "item", "click_count")


def report_readership(
    events: DataFrame, subscriptions: DataFrame, run_date: date, days: int = 90
) -> DataFrame:
    """Summarise report usage per subscription over the ``days`` days before the run.

    Unused reports get zero counts. Events identify a report only by title, so portfolios with the
    same title get the same metrics.
    """
    bounds = (run_date - timedelta(days), run_date)
    start, end = (F.lit(day).cast("timestamp_ntz") for day in bounds)
    recent_events = events.filter((F.col("ts") >= start) & (F.col("ts") < end))
    activity = recent_events.groupBy("title").agg(
        *event_counts(),
        F.count_distinct(F.col("ts").cast("date")).alias("active_days"),
        F.max("ts").alias("last_seen"),
    )
    reports = subscriptions.select("portfolio_id", report_title().alias("title"))
    counts = (
        F.zeroifnull(c).alias(c) for c in ("click_count", "copy_count", "active_days")
    )
    (activity_lookup,) = measure(materialize(activity, "readership"))
    readership = lookup_join(
        reports, activity_lookup, ["title"], "left", count_keys_in=reports
    )
    return readership.select("portfolio_id", *counts, "last_seen")


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each report's events into one partial session per tumbling window of ``gap``.

    Events in the same window always belong to the same session. With the default gap, a report
    has at most 48 partial sessions per day, however skewed the traffic is.
    """
    time_window = F.window("ts", f"{gap // timedelta(microseconds=1)} microseconds")
    report_events = events.filter(F.col("title").isNotNull())
    partial_sessions = report_events.groupBy("title", time_window.alias("stretch")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == "copy").alias("copy_count"),
    )
    return partial_sessions.drop("stretch")


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial or previously merged sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("title").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "starts_anew", F.col("session_start") > prev_max_end + F.lit(gap)
    )
    with_session_id = flagged.withColumn(
        "session", F.count_if("starts_anew").over(window)
    )
    merged = with_session_id.groupBy("title", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("copy_count").alias("copy_count"),
    )
    return merged.drop("session")


def approx_popular_items(events: DataFrame, error: float = 0.001) -> DataFrame:
    """Return the items with the most events, using a fixed-size frequent-items sketch.

    Counts are off by less than ``error`` times the number of events. Every item with more than
    twice that share is returned, and none with less than that share.
    """
    k = math.ceil(1 / error)
    max_tracked = math.ceil(10 / error)
    sketch = F.call_function(
        "approx_top_k", "catalog_number", F.lit(k), F.lit(max_tracked)
    )
    summary = events.filter(F.col("catalog_number").isNotNull()).agg(
        sketch.alias("leaders"), F.count("*").alias("total_events")
    )
    top_items = summary.select(
        F.inline("leaders").alias("catalog_number", "approx_events"), "total_events"
    )
    return top_items.filter(
        F.col("approx_events") >= 1.5 * error * F.col("total_events")
    )
