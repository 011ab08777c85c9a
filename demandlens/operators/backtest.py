"""Backtest whether an earlier review's exception tables flagged persistent forecast error."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange
from demandlens.functions.numbers import exact_sum, divide_or_null, sum_columns
from demandlens.operators.follow_up import flagged_items
from demandlens.settings import LAST_QUARTER
from demandlens.sources.workspace import materialize

# Offsets are relative to the month of the review being backtested.
NEXT_QUARTER = MonthOffsetRange(0, 2)
BACKTEST_MONTHS = MonthOffsetRange(LAST_QUARTER.first, NEXT_QUARTER.last)

_PORTFOLIO_ITEM_KEY = ["portfolio_id", "item"]
_BACKTEST_METRICS = {
    "actual_before": (LAST_QUARTER, "actual"),
    "actual_after": (NEXT_QUARTER, "actual"),
    "err_before": (LAST_QUARTER, "df_abs_err"),
    "err_after": (NEXT_QUARTER, "df_abs_err"),
}


def exception_list_backtest(
    item_tables: Mapping[str, DataFrame], item_months: DataFrame, top_items: DataFrame
) -> DataFrame:
    """Sum orders and error per exception list for the quarters before and after the review.

    ``err_share_after`` is the list's share of the portfolio's post-review error. A list was useful if
    this exceeds ``baseline_share``, the share for the same number of top items by volume.
    """
    scored_items = materialize(_rank_scored_items(item_months, top_items), "backtest")
    flagged = flagged_items(item_tables).withColumnRenamed("entry", "item").drop("rank")
    list_metrics = flagged.join(scored_items, _PORTFOLIO_ITEM_KEY).groupBy(
        "portfolio_id", "list_name"
    )
    list_metrics = list_metrics.agg(
        F.count("*").alias("item_count"), *sum_columns(_BACKTEST_METRICS)
    )
    item_count = F.col("rank").cast("bigint").alias("item_count")
    baselines = scored_items.select("portfolio_id", item_count, "err_so_far", "all_err")
    return list_metrics.join(baselines, ["portfolio_id", "item_count"]).select(
        *list_metrics.columns,
        divide_or_null("err_after", "all_err").alias("err_share_after"),
        divide_or_null("err_so_far", "all_err").alias("baseline_share"),
    )


def _rank_scored_items(item_months: DataFrame, top_items: DataFrame) -> DataFrame:
    """Return each scored item's metrics and its portfolio's cumulative post-review error by ``rank``."""
    metric_cols = (
        period.select(source_col).alias(name)
        for name, (period, source_col) in _BACKTEST_METRICS.items()
    )
    monthly_metrics = item_months.select(*_PORTFOLIO_ITEM_KEY, *metric_cols)
    ranks = top_items.select(*_PORTFOLIO_ITEM_KEY, "rank")
    # Scored items per portfolio are bounded, so the aggregation and windows can share one shuffle.
    combined = monthly_metrics.unionByName(ranks, allowMissingColumns=True).repartition(
        "portfolio_id"
    )
    item_metrics = combined.groupBy(*_PORTFOLIO_ITEM_KEY).agg(
        F.max("rank").alias("rank"), *sum_columns(_BACKTEST_METRICS)
    )
    cumulative_window = Window.partitionBy("portfolio_id").orderBy("rank")
    portfolio_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return item_metrics.withColumns(
        {
            "err_so_far": exact_sum("err_after", cumulative_window),
            "all_err": exact_sum("err_after", portfolio_window),
        }
    )
