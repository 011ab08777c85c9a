"""Simple exponential smoothing of historical orders, used as a forecast accuracy benchmark."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.numbers import row_total, total
from demandlens.functions.scores import abs_error
from demandlens.operators.extracts import drop_null_catalog_numbers, aggregate_by_month
from demandlens.settings import CLOSED_MONTHS, LAST_YEAR

# When a lag-2 forecast is made, the latest closed month is three months before the target month.
BENCHMARK_LAG = 3

_SERIES_KEY = ("dataset", "catalog_number")


def smoothing_benchmark(
    extracts: DataFrame, run_date: date, alpha: float = 0.3
) -> DataFrame:
    """Score the smoothed level and both lag-2 forecasts of every item over the last year.

    The level is initialized to the first month's orders and then updated monthly as
    ``alpha * orders + (1 - alpha) * level``. This recurrence expands to a weighted sum of past
    orders, so one aggregation computes all levels. Missing months count as zero and need no rows.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not at {alpha}")
    decay = 1 - alpha
    offset = F.col("month_offset")
    first_offset = F.col("first")
    measures = ("actual", "l2_stat", "l2_df")
    item_months = aggregate_by_month(
        drop_null_catalog_numbers(extracts),
        run_date,
        CLOSED_MONTHS,
        _SERIES_KEY,
        measures,
    )
    item_months = item_months.withColumn(
        "first", F.min(offset).over(Window.partitionBy(*_SERIES_KEY))
    )
    weight = F.when(offset == first_offset, 1.0).otherwise(alpha) * F.pow(
        decay, -offset
    )
    item_months = item_months.withColumn("decayed", weight * F.col("actual"))

    def smoothed_level(as_of_offset: int) -> Column:
        """Return the level at the end of a month, or null if the series had not yet started."""
        return (
            F.sum(F.when(offset <= as_of_offset, F.col("decayed")))
            * decay**as_of_offset
        )

    def benchmark_error(target_offset: int) -> Column:
        orders = F.zeroifnull(F.sum(F.when(offset == target_offset, F.col("actual"))))
        return F.abs(orders - smoothed_level(target_offset - BENCHMARK_LAG))

    first_scored_offset = F.greatest(
        first_offset + BENCHMARK_LAG, F.lit(LAST_YEAR.first)
    )
    is_scored = offset >= first_scored_offset
    return item_months.groupBy(*_SERIES_KEY).agg(
        F.greatest(LAST_YEAR.last + 1 - F.min(first_scored_offset), F.lit(0)).alias(
            "scored_months"
        ),
        smoothed_level(CLOSED_MONTHS.last).alias("final_level"),
        total(F.when(is_scored, F.col("actual"))).alias("actual"),
        row_total(map(benchmark_error, LAST_YEAR.offsets())).alias("smooth_abs_err"),
        total(F.when(is_scored, abs_error("l2_stat"))).alias("stat_abs_err"),
        total(F.when(is_scored, abs_error("l2_df"))).alias("df_abs_err"),
    )
