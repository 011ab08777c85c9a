"""Forecast accuracy and demand metrics."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.months import truncate_to_month
from demandlens.functions.numbers import (
    column,
    floor_at_zero,
    divide_or_null,
    ratio,
    round_for_comparison,
    round_sum,
)
from demandlens.settings import Settings

# The two forecasts being compared, each mapped to the version that is scored.
SCORED_FORECASTS = {"df": "l2_df", "stat": "l2_stat"}


def abs_error(forecast: Column | str) -> Column:
    """Return the absolute error between actual orders and a forecast."""
    return F.abs(F.col("actual") - column(forecast))


def forecast_errors() -> dict[str, Column]:
    """Return the ``df_abs_err`` and ``stat_abs_err`` expressions, keyed by column name."""
    return {
        f"{name}_abs_err": abs_error(source)
        for name, source in SCORED_FORECASTS.items()
    }


def item_accuracy(abs_err: Column | str, actual: Column | str) -> Column:
    """Return 1 - relative error, floored at 0. Net returns can score above 1; 0 / 0 is null."""
    return floor_at_zero(1 - ratio(abs_err, actual))


def pooled_accuracy(abs_err: Column | str, actual: Column | str) -> Column:
    """Return 1 - relative error for a group of items, or null for zero orders. May be negative."""
    return 1 - divide_or_null(abs_err, actual)


def relative_bias(actual: Column | str, forecast: Column | str) -> Column:
    """Return ``(actual - forecast) / actual``, which is infinite for a forecast with no orders."""
    return ratio(column(actual) - column(forecast), actual)


def bias_direction(bias: Column | str, threshold: float) -> Column:
    """Return 'over' or 'under' if the relative bias is beyond the threshold, otherwise null."""
    bias = round_for_comparison(bias)
    return F.when(bias < -threshold, "over").when(bias > threshold, "under")


def blended_volume(run_date: Column | date) -> Column:
    """Return actual orders for closed months and the final forecast from the run month onward."""
    is_closed = F.col("month") < truncate_to_month(F.lit(run_date))
    return F.when(is_closed, F.col("actual")).otherwise(F.col("fcst_df"))


def fidelity_gap() -> Column:
    """Return the absolute change between the last two forecast versions, floored to whole units."""
    return F.floor(round_sum(F.abs(F.col("l1_df") - F.col("l0_df"))))


def xyz_class(cv: Column | str, settings: Settings) -> Column:
    """Classify demand as 'X' (steady), 'Y' (variable) or 'Z' (erratic or unknown)."""
    cv = round_for_comparison(cv)
    return (
        F.when(cv <= settings.x_max_cv, "X")
        .when(cv <= settings.y_max_cv, "Y")
        .otherwise("Z")
    )
