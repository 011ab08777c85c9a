"""Item metrics: monthly accuracy, month-over-month deltas, XYZ class and the quarterly scorecard.

Only each portfolio's top items are scored. Rows are aggregated by item and month and filtered to
those items before any window is applied, so a portfolio has at most 25 rows per scored item,
regardless of the size of its scope. Rows are also keyed by ``run_month``, which lets a single plan
backfill several monthly runs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange
from demandlens.functions.numbers import (
    snap_to_zero,
    exact_sum,
    finite_or_null,
    divide_or_null,
    ratio,
    sum_columns,
)
from demandlens.functions.scores import (
    SCORED_FORECASTS,
    blended_volume,
    fidelity_gap,
    forecast_errors,
    item_accuracy,
    relative_bias,
    xyz_class,
)
from demandlens.operators.portfolios import drop_null_items
from demandlens.operators.selection import ITEM_KEY, RUN_KEY
from demandlens.schemas import REVIEWED_MEASURES
from demandlens.settings import (
    CLOSED_MONTHS,
    LAST_QUARTER,
    VARIABILITY_MONTHS,
    Settings,
)

ROW_KEY = ("portfolio_id", "item", "month")
LABELS = ("franchise", "level7", "brand")

MONTHLY_METRICS = (
    *REVIEWED_MEASURES,
    "blended",
    "df_abs_err",
    "stat_abs_err",
    "bias",
    "stat_err",
    "df_acc",
    "stat_acc",
    "fva",
    "forecast_change",
)
QUARTER_TOTALS = ("actual_3m", "df_abs_err_3m", "stat_abs_err_3m")
SHARES = ("order_share_3m", "df_err_share_3m", "stat_err_share_3m")
QUARTER_RATIOS = (
    *SHARES,
    "err_ratio",
    "df_bias_3m",
    "stat_bias_3m",
    "df_acc_3m",
    "stat_acc_3m",
    "fva_3m",
)
DELTAS = {
    "df_acc_delta": "df_acc",
    "stat_acc_delta": "stat_acc",
    "df_err_delta": "df_abs_err",
    "stat_err_delta": "stat_abs_err",
}
TREND_SERIES = ("actual", "l2_df", "l2_stat", "fcst_df", "fcst_stat")
LONG_METRICS = (
    "df_abs_err",
    "stat_abs_err",
    "df_acc",
    "stat_acc",
    "bias",
    "fva",
    "forecast_change",
)


def sum_item_months(base_df: DataFrame) -> DataFrame:
    """Aggregate by portfolio, item and month. Errors are taken per base row, so they don't net."""
    errors = forecast_errors()
    labels = map(_unique_value_or_null, LABELS)
    grouped = base_df.withColumns(errors).groupBy(*ROW_KEY)
    return grouped.agg(*labels, *sum_columns([*REVIEWED_MEASURES, *errors]))


def sum_item_quantities(scoped_df: DataFrame) -> DataFrame:
    """Like ``sum_item_months`` without labels and errors, which avoids the rollup to base rows."""
    return scoped_df.groupBy(*ROW_KEY).agg(*sum_columns(REVIEWED_MEASURES))


def with_accuracy(df: DataFrame, settings: Settings) -> DataFrame:
    """Add monthly volume, signed errors, accuracies, forecast value added and forecast change."""
    actual = F.col("actual")

    def compute_accuracy(abs_err: str) -> Column:
        score = item_accuracy(abs_err, actual)
        if settings.zero_orders_are_accurate:
            return F.when(snap_to_zero(actual) == 0, 1.0).otherwise(score)
        return score

    metrics = {
        "blended": blended_volume(F.col("run_month")),
        "bias": actual - F.col("l2_df"),
        "stat_err": actual - F.col("l2_stat"),
        "df_acc": compute_accuracy("df_abs_err"),
        "stat_acc": compute_accuracy("stat_abs_err"),
        "forecast_change": F.abs(F.col("l2_df") - F.col("fcst_df")),
    }
    return df.withColumns({**metrics, "fva": metrics["df_acc"] - metrics["stat_acc"]})


def with_deltas(df: DataFrame) -> DataFrame:
    """Add the change in accuracy and error since the item's previous month with data."""
    return df.withColumns(_delta_columns())


def xyz_segments(df: DataFrame, settings: Settings) -> DataFrame:
    """Compute each item's order variability and XYZ class. Missing months are not zero-filled."""
    moments = (moment.alias(name) for name, moment in _order_moments().items())
    stats_df = (
        df.filter(VARIABILITY_MONTHS.holds())
        .groupBy("portfolio_id", "item")
        .agg(*moments)
    )
    return stats_df.withColumns(_segment_columns(settings))


def with_item_metrics(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the per-item window metrics: deltas, XYZ class and quarterly totals.

    ``is_lead`` flags the item's latest closed month, the row used in the exception tables.
    """
    window = _item_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signed_cols = ("actual", *SCORED_FORECASTS.values())
    metrics = {
        f"{name}_3m": exact_sum(LAST_QUARTER.select_sql(name), window)
        for name in signed_cols
    }
    # A plain sum is enough: absolute errors cannot cancel, and the window adds them in month order.
    for name in forecast_errors():
        metrics[f"{name}_3m"] = F.sum(LAST_QUARTER.select(name)).over(window)
    metrics["prior_abs_err"] = F.sum(
        MonthOffsetRange(-2, -2).select("df_abs_err")
    ).over(window)
    metrics["lead_offset"] = F.max(CLOSED_MONTHS.select("month_offset")).over(window)
    moments = _order_moments(window)

    # Add these in one call so that they share a single Window operator.
    df = df.withColumns(_delta_columns() | metrics | moments)
    is_lead = F.equal_null("month_offset", "lead_offset")
    segmented_df = df.withColumns({**_segment_columns(settings), "is_lead": is_lead})
    return segmented_df.drop(*moments, "cv", "lead_offset")


def with_scorecard(df: DataFrame) -> DataFrame:
    """Add quarterly bias, accuracy, forecast value added and shares of the portfolio's totals.

    Expects the output of ``with_item_metrics``, or its ``is_lead`` rows. Ratios may be infinite.
    """
    window = Window.partitionBy(*RUN_KEY)
    totals = {
        f"all_{n}": exact_sum(f"if(is_lead, {n}, NULL)", window) for n in QUARTER_TOTALS
    }
    metrics = {
        share: ratio(snap_to_zero(n), f"all_{n}")
        for share, n in zip(SHARES, QUARTER_TOTALS)
    }
    for name, forecast in SCORED_FORECASTS.items():
        metrics[f"{name}_bias_3m"] = relative_bias("actual_3m", f"{forecast}_3m")
        metrics[f"{name}_acc_3m"] = item_accuracy(f"{name}_abs_err_3m", "actual_3m")
    derived_metrics = {
        "fva_3m": F.col("df_acc_3m") - F.col("stat_acc_3m"),
        "err_ratio": ratio("df_err_share_3m", "order_share_3m", noise=0),
    }
    return (
        df.withColumns(totals)
        .withColumns(metrics)
        .withColumns(derived_metrics)
        .drop(*totals)
    )


def item_month_accuracy(scored_df: DataFrame) -> DataFrame:
    """Select the monthly metrics with their keys and labels."""
    return scored_df.select(*ROW_KEY, *LABELS, *MONTHLY_METRICS)


def item_scorecard(lead_df: DataFrame) -> DataFrame:
    """Return one row for each item that has data in the last three closed months."""
    ratios = (finite_or_null(name).alias(name) for name in QUARTER_RATIOS)
    last_quarter_df = lead_df.filter(LAST_QUARTER.holds())
    return last_quarter_df.select("portfolio_id", "item", *QUARTER_TOTALS, *ratios)


def item_month_metrics(scored_df: DataFrame, brand_levels: DataFrame) -> DataFrame:
    """Build the published wide table. Quarterly ratios are null outside the last quarter."""
    in_quarter = LAST_QUARTER.holds()
    ratios = (
        F.when(in_quarter, finite_or_null(name)).alias(name) for name in QUARTER_RATIOS
    )
    return scored_df.join(
        brand_levels.select("portfolio_id", "brand_level"), "portfolio_id"
    ).select(
        *ROW_KEY, *LABELS, "brand_level", "segment", *MONTHLY_METRICS, *ratios, *DELTAS
    )


def item_metrics_long(scored_df: DataFrame) -> DataFrame:
    """Unpivot the monthly metrics to one row per metric, keeping nulls."""
    return scored_df.unpivot(
        [*ROW_KEY, "brand"], list(LONG_METRICS), "metric", "metric_value"
    )


def item_trend(
    top_items_df: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build chart series: orders, lagged forecasts through the run month, current forecasts after.

    ``repartition_fn`` can shuffle the data before each monthly row is exploded into three points.
    """

    def pick_forecast(name: str, to_col: Callable[[str], Column]) -> Column:
        return F.when(F.col("ahead"), to_col(f"fcst_{name}")).otherwise(
            to_col(SCORED_FORECASTS[name])
        )

    def make_point(series: Column, quantity: str) -> Column:
        return F.struct(series.alias("series"), F.col(quantity).alias("quantity"))

    monthly_df = top_items_df.withColumn("ahead", F.col("month_offset") > 0).select(
        *ROW_KEY,
        "ahead",
        "actual",
        *(pick_forecast(name, F.col).alias(name) for name in SCORED_FORECASTS),
    )
    if repartition_fn:
        monthly_df = repartition_fn(monthly_df)
    forecasts = (
        make_point(pick_forecast(name, F.lit), name) for name in SCORED_FORECASTS
    )
    return monthly_df.select(
        *ROW_KEY, F.inline(F.array(make_point(F.lit("actual"), "actual"), *forecasts))
    )


def trend_by_month(trend_df: DataFrame) -> DataFrame:
    """Pivot ``item_trend`` output to one row per item and month, with one column per series."""
    series_cols = (
        F.max(F.when(F.col("series") == s, F.col("quantity"))).alias(s)
        for s in TREND_SERIES
    )
    return trend_df.groupBy(*ROW_KEY).agg(*series_cols)


def item_returns(scoped_df: DataFrame) -> DataFrame:
    """Compute gross and net orders for the items that had returns.

    ``cancelled`` flags items whose orders net to zero, which have no relative bias to publish.
    """
    gross_cols = {
        "ordered": F.expr("greatest(actual, 0)"),
        "returned": F.expr("greatest(-actual, 0)"),
    }
    by_item = (
        drop_null_items(scoped_df)
        .withColumns(gross_cols)
        .groupBy("portfolio_id", "item")
    )
    totals_df = by_item.agg(*sum_columns([*gross_cols, "actual"])).filter(
        snap_to_zero("returned") > 0
    )
    net = snap_to_zero("actual")
    rate = divide_or_null("returned", "ordered")
    return totals_df.withColumns(
        {"actual": net, "return_rate": rate, "cancelled": net == 0}
    )


def forecast_fidelity(base_df: DataFrame) -> DataFrame:
    """Sum forecast changes by item, description and month. Higher values mean less stability."""
    grouped = drop_null_items(base_df).groupBy(
        "portfolio_id", "item", "level7", "month"
    )
    return grouped.agg(F.sum(fidelity_gap()).alias("fidelity"))


def _unique_value_or_null(name: str) -> Column:
    """Aggregate a column to its single distinct value, or null if values differ or any is null."""
    has_single_value = f"count({name}) = count(*) AND min({name}) = max({name})"
    return F.expr(f"CASE WHEN {has_single_value} THEN min({name}) END AS {name}")


def _order_moments(window: WindowSpec | None = None) -> dict[str, Column]:
    orders = VARIABILITY_MONTHS.select("actual")
    count, stddev = (
        f(orders).over(window) if window else f(orders)
        for f in (F.count, F.stddev_samp)
    )
    mean = F.try_divide(
        exact_sum(VARIABILITY_MONTHS.select_sql("actual"), window), count
    )
    return {"months_present": count, "mean_actual": mean, "std_actual": stddev}


def _segment_columns(settings: Settings) -> dict[str, Column]:
    cv = divide_or_null("std_actual", "mean_actual")
    return {
        "cv": cv,
        "segment": F.when(F.col("months_present") > 0, xyz_class(cv, settings)),
    }


def _item_history_window() -> WindowSpec:
    return Window.partitionBy(*ITEM_KEY).orderBy("month")


def _delta_columns() -> dict[str, Column]:
    window = _item_history_window()
    return {
        name: F.col(metric) - F.lag(metric).over(window)
        for name, metric in DELTAS.items()
    }
