"""The five brand summaries shown at the top of each portfolio's notification."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.numbers import finite_or_null, round_for_comparison, round_sum
from demandlens.operators.brands import (
    BRAND_KEY,
    drop_null_brands,
    next_year_value,
    with_growth,
)
from demandlens.operators.ranking import top_k
from demandlens.settings import Settings

_SUMMARY_COLUMNS = ("portfolio_id", "rank", "brand")


def growth_shift_brands(
    volumes: DataFrame, run_date: date, settings: Settings
) -> DataFrame:
    """Return the largest brands whose growth shifts by more than the limit next year.

    The result has one row per brand and year, from last year through next year.
    """
    brand_window = Window.partitionBy(*BRAND_KEY)
    next_year_cols = {
        f"next_{n}": next_year_value(n, run_date).over(brand_window)
        for n in ("shift", "weight")
    }
    # The weight sorts like volume share. Rounding the share itself would introduce false ties.
    weighted = volumes.withColumn(
        "weight", F.signum("volume_share") * F.abs(round_sum("volume"))
    )
    growth_shifts = (
        with_growth(drop_null_brands(weighted))
        .withColumns(next_year_cols)
        .filter(
            (round_for_comparison(F.abs("next_shift")) > settings.growth_shift_limit)
            & F.col("calendar_year").between(run_date.year - 1, run_date.year + 1)
        )
    )
    order_by = [F.desc_nulls_last("next_weight"), F.asc("brand")]
    ranked = top_k(
        growth_shifts,
        ["portfolio_id"],
        order_by,
        settings.summary_length,
        ties_share_rank=True,
    )
    return ranked.select(*_SUMMARY_COLUMNS, "calendar_year", "volume", "growth")


def negative_fva_brands(scorecard: DataFrame, settings: Settings) -> DataFrame:
    """Return the top brands by error where planners underperformed the statistical forecast."""
    return _top_brands_by_error(
        scorecard,
        round_for_comparison("fva") < settings.brand_fva_limit,
        "fva",
        settings,
    )


def error_contributor_brands(contribution: DataFrame, settings: Settings) -> DataFrame:
    """Rank brands whose error share exceeds their order share, with one row for each share."""
    direction = F.asc if settings.smallest_contributors_first else F.desc
    ranked = top_k(
        contribution.filter(round_for_comparison("contribution_ratio") > 1),
        ["portfolio_id"],
        [direction(round_sum("df_abs_err_3m")), F.asc_nulls_last("brand")],
        settings.summary_length,
    )
    return ranked.unpivot(
        list(_SUMMARY_COLUMNS), ["df_err_share", "order_share"], "measure", "share"
    )


def over_forecast_brands(scorecard: DataFrame, settings: Settings) -> DataFrame:
    """Return the top brands by error among those over-forecast last month."""
    is_over_forecast = round_for_comparison("bias") <= -settings.brand_bias_limit
    return _top_brands_by_error(scorecard, is_over_forecast, "bias", settings)


def under_forecast_brands(scorecard: DataFrame, settings: Settings) -> DataFrame:
    """Return the top brands by error among those under-forecast last month."""
    is_under_forecast = round_for_comparison("bias") >= settings.brand_bias_limit
    return _top_brands_by_error(scorecard, is_under_forecast, "bias", settings)


def _top_brands_by_error(
    scorecard: DataFrame, condition: Column, metric: str, settings: Settings
) -> DataFrame:
    order_by = [F.desc_nulls_last(round_sum("df_abs_err")), F.asc_nulls_last("brand")]
    ranked = top_k(
        scorecard.filter(condition), ["portfolio_id"], order_by, settings.summary_length
    )
    return ranked.select(
        *_SUMMARY_COLUMNS, finite_or_null(metric).alias(metric), "df_err_share"
    )
