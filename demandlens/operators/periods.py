"""Selecting, dating and pivoting rows by their month relative to a run."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import (
    MonthOffsetRange,
    month_label,
    month_offset,
    month_start,
    run_months,
)
from demandlens.functions.numbers import column


def filter_month_range(
    rows: DataFrame, runs: date | Sequence[date], span: MonthOffsetRange
) -> DataFrame:
    """The rows of a span of months around a run date, or around the first to the last of several.

    The test is on ``sales_date`` while the rows still have it, because only a test on a stored
    column reaches the scan.
    """
    run_dates = [runs] if isinstance(runs, date) else runs
    moment = F.col("sales_date" if "sales_date" in rows.columns else "month")
    inside = moment < month_start(max(run_dates), span.last + 1)
    if span.first is not None:
        inside &= moment >= month_start(min(run_dates), span.first)
    return rows.filter(inside)


def with_month_offset(rows: DataFrame, run_date: date) -> DataFrame:
    """Add ``month_offset``, the distance of each row's month from the run month."""
    return rows.withColumn("month_offset", month_offset("month", run_date))


def explode_by_run(
    rows: DataFrame, run_dates: Sequence[date], span: MonthOffsetRange
) -> DataFrame:
    """Repeat each row for every run whose span holds it, with ``run_month`` and its offset."""
    months = run_months(run_dates)
    # As a constant, a single run drops out of later keys, and rows need not be sorted by it.
    run_month = F.explode(F.lit(months)) if len(months) > 1 else F.lit(months[0])
    runs = rows.withColumn("run_month", run_month)
    offset = month_offset("month", F.col("run_month"))
    return runs.withColumn("month_offset", offset).filter(span.holds())


def with_calendar_columns(rows: DataFrame, run_date: date) -> DataFrame:
    """Add ``calendar_year``, ``month_label`` and ``month_offset``."""
    labels = {"calendar_year": F.year("month"), "month_label": month_label("month")}
    return with_month_offset(rows.withColumns(labels), run_date)


def pivot_periods(
    period: str, value: Column | str, columns: Mapping[str, int]
) -> list[Column]:
    """Aggregates that sum ``value`` into one named column per period, null where it has no row."""
    return [
        F.sum(F.when(F.col(period) == wanted, column(value))).alias(name)
        for name, wanted in columns.items()
    ]
