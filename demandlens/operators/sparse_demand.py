"""Sparse demand diagnostics that account for months without orders.

The review skips those months and scores only the highest-volume items. However, most items sell
rarely, and their forecasts have different failure modes. All functions here take conformed
extracts in selling units.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange, month_start
from demandlens.functions.numbers import round_for_comparison, total
from demandlens.operators.extracts import drop_null_catalog_numbers, aggregate_by_month
from demandlens.settings import FORWARD_MONTHS, LAST_QUARTER, LAST_TWO_YEARS, LAST_YEAR

# Thresholds from Syntetos, Boylan and Croston, "On the categorization of demand patterns" (2005).
MAX_REGULAR_INTERVAL = 1.32
MAX_EVEN_SIZE_CV2 = 0.49

_ITEM_KEY = ("dataset", "catalog_number")


def demand_pattern_classes(extracts: DataFrame, run_date: date) -> DataFrame:
    """Classify each item sold in the last two years by demand frequency and variability.

    ``order_interval`` is the number of months since the item's first order in that period, divided
    by the number of months with orders. ``size_cv2`` is the squared coefficient of variation of
    those months' orders. The pattern indicates which forecasting method suits the item and what
    accuracy can be expected from its planner.
    """
    monthly = aggregate_by_month(
        drop_null_catalog_numbers(extracts),
        run_date,
        LAST_TWO_YEARS,
        _ITEM_KEY,
        ["actual"],
    )
    item_stats = (
        monthly.filter(F.col("actual") > 0)
        .groupBy(*_ITEM_KEY)
        .agg(
            F.count("*").alias("selling_months"),
            (-F.min("month_offset") / F.count("*")).alias("order_interval"),
            F.try_divide(F.var_samp("actual"), F.avg("actual") ** 2).alias("size_cv2"),
        )
    )
    is_regular = round_for_comparison("order_interval") <= MAX_REGULAR_INTERVAL
    has_low_variability = round_for_comparison("size_cv2") <= MAX_EVEN_SIZE_CV2
    pattern = (
        F.when(F.col("selling_months") == 1, "single")
        .when(is_regular & has_low_variability, "smooth")
        .when(is_regular, "erratic")
        .when(has_low_variability, "intermittent")
        .otherwise("lumpy")
    )
    return item_stats.withColumn("pattern", pattern)


def forecast_lifecycle_gaps(extracts: DataFrame, run_date: date) -> DataFrame:
    """Find items whose forward forecast is inconsistent with their order activity.

    ``gap`` is 'unforecast' for items with orders last quarter but no forecast. Items with a
    forecast are 'never_ordered' if they have no orders, or 'dormant' if their latest order predates
    the last twelve closed months.
    """
    month_range = MonthOffsetRange(None, FORWARD_MONTHS.last)
    monthly = aggregate_by_month(
        drop_null_catalog_numbers(extracts),
        run_date,
        month_range,
        _ITEM_KEY,
        ["actual", "fcst_df"],
    )
    item_stats = monthly.groupBy(*_ITEM_KEY).agg(
        F.max(F.when(F.col("actual") > 0, F.col("month"))).alias("last_order_month"),
        total(LAST_QUARTER.select("actual")).alias("actual_3m"),
        total(FORWARD_MONTHS.select("fcst_df")).alias("forward_forecast"),
    )
    last_order = F.col("last_order_month")
    gap = (
        F.when(
            F.col("forward_forecast") <= 0, F.when(F.col("actual_3m") > 0, "unforecast")
        )
        .when(last_order.isNull(), "never_ordered")
        .when(last_order < month_start(run_date, LAST_YEAR.first), "dormant")
    )
    return item_stats.withColumn("gap", gap).filter(F.col("gap").isNotNull())
