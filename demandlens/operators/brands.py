"""Brand metrics: yearly growth, monthly accuracy and share of portfolio orders and error.

Unlike scored items, the number of brands per portfolio is unbounded, so portfolio totals use a
window function only when the caller knows each portfolio is small enough and sets ``use_window``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.numbers import (
    snap_to_zero,
    divide_or_null,
    ratio,
    sum_columns,
)
from demandlens.functions.scores import forecast_errors, pooled_accuracy, relative_bias
from demandlens.operators.joins import with_group_totals
from demandlens.operators.series import total_volume

BRAND_KEY = ("portfolio_id", "brand")
BRAND_QUANTITIES = ("actual", "l2_df", "l2_stat", "fcst_df", "fcst_stat")


def growth_table_depth(first_month: Column | str, run_date: date) -> Column:
    """Return the number of years a growth table shows, up to and including the run year.

    This is 3 if the data starts exactly in January three years back (a standard extract), else 2.
    """
    standard_start = date(run_date.year - 3, 1, 1)
    return F.when(F.equal_null(first_month, F.lit(standard_start)), 3).otherwise(2)


def history_depth(scoped_df: DataFrame, run_date: date) -> DataFrame:
    """Return each portfolio's month range and growth table depth."""
    month_ranges_df = (
        scoped_df.select("portfolio_id", "month")
        .distinct()
        .groupBy("portfolio_id")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("month").alias("months_present"),
        )
    )
    return month_ranges_df.withColumn(
        "depth", growth_table_depth("first_month", run_date)
    )


def brand_year_volume(scoped_totals_df: DataFrame, run_date: date) -> DataFrame:
    """Sum blended volume per brand and calendar year from aggregates assigned to portfolios.

    ``volume_share`` is a percentage of the portfolio's volume across all brands and years, and
    ``depth`` is the portfolio's growth table depth.
    """
    by_brand_year = scoped_totals_df.withColumn("volume", total_volume()).groupBy(
        *BRAND_KEY, "calendar_year"
    )
    scope_aggs = (F.max(name).alias(name) for name in ("scope_volume", "scope_start"))
    return by_brand_year.agg(*sum_columns(["volume"]), *scope_aggs).select(
        *BRAND_KEY,
        "calendar_year",
        "volume",
        divide_or_null("100 * volume", "scope_volume").alias("volume_share"),
        growth_table_depth("scope_start", run_date).alias("depth"),
    )


def drop_null_brands(df: DataFrame) -> DataFrame:
    """Drop rows with a null brand, which are not eligible for growth rankings."""
    return df.filter(F.col("brand").isNotNull())


def next_year_value(col_name: str, run_date: date) -> Column:
    """Return an aggregate expression for a column's value in the year after the run year."""
    return F.max(F.when(F.col("calendar_year") == run_date.year + 1, F.col(col_name)))


def with_growth(volumes_df: DataFrame) -> DataFrame:
    """Add ``growth`` over the brand's previous available year and ``shift``, the change in growth."""
    brand_window = Window.partitionBy(*BRAND_KEY).orderBy("calendar_year")
    previous_volume = F.lag("volume").over(brand_window)
    growth = divide_or_null(F.col("volume") - previous_volume, previous_volume)
    growth_change = F.col("growth") - F.lag("growth").over(brand_window)
    return volumes_df.withColumn("growth", growth).withColumn("shift", growth_change)


def filter_active_rows(base_df: DataFrame) -> DataFrame:
    """Keep base rows with a nonzero order or forecast quantity."""
    return base_df.filter(F.greatest(*(F.abs(name) for name in BRAND_QUANTITIES)) > 0)


def brand_month_accuracy(scored_base_df: DataFrame) -> DataFrame:
    """Compute monthly brand accuracy over scored items. Opposite item errors do not cancel out."""
    error_exprs = forecast_errors()
    errors_df = filter_active_rows(scored_base_df).withColumns(error_exprs)
    monthly_df = errors_df.groupBy(*BRAND_KEY, "month").agg(
        *sum_columns([*BRAND_QUANTITIES, *error_exprs])
    )
    return monthly_df.withColumns(
        {
            "df_acc": pooled_accuracy("df_abs_err", "actual"),
            "stat_acc": pooled_accuracy("stat_abs_err", "actual"),
        }
    )


def brand_scorecard(last_month_df: DataFrame, use_window: bool = False) -> DataFrame:
    """Compute brand shares, forecast value added and bias for one month. Bias may be infinite."""
    return _with_shares(last_month_df, use_window).select(
        *BRAND_KEY,
        "actual",
        "l2_df",
        "df_abs_err",
        "order_share",
        "df_err_share",
        (F.col("df_acc") - F.col("stat_acc")).alias("fva"),
        relative_bias("actual", "l2_df").alias("bias"),
    )


def brand_contribution(
    last_quarter_df: DataFrame, use_window: bool = False
) -> DataFrame:
    """Compare error share with order share over three months. The ratio may be infinite."""
    totals_df = last_quarter_df.groupBy(*BRAND_KEY).agg(
        *sum_columns(["actual", "df_abs_err"])
    )
    return _with_shares(totals_df, use_window).select(
        *BRAND_KEY,
        F.col("actual").alias("actual_3m"),
        F.col("df_abs_err").alias("df_abs_err_3m"),
        "order_share",
        "df_err_share",
        ratio("df_err_share", "order_share", noise=0).alias("contribution_ratio"),
    )


def _with_shares(brands_df: DataFrame, use_window: bool) -> DataFrame:
    total_cols = {"all_orders": "actual", "all_errors": "df_abs_err"}
    return with_group_totals(
        brands_df, ["portfolio_id"], use_window, **total_cols
    ).withColumns(
        {
            "order_share": divide_or_null(snap_to_zero("actual"), "all_orders"),
            "df_err_share": divide_or_null(snap_to_zero("df_abs_err"), "all_errors"),
        }
    )
