"""Forecast diagnostics over entire datasets, without portfolio scoping or top-N item filtering.

All functions take conformed extracts, treat missing values as 0 and work in selling units.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange, month_start
from demandlens.functions.numbers import (
    finite_or_null,
    divide_or_null,
    ratio,
    row_total,
    round_for_comparison,
    round_sum,
    total,
    sum_columns,
)
from demandlens.functions.scores import (
    SCORED_FORECASTS,
    abs_error,
    blended_volume,
    forecast_errors,
    pooled_accuracy,
    relative_bias,
    xyz_class,
)
from demandlens.operators.extracts import drop_null_catalog_numbers, aggregate_by_month
from demandlens.operators.periods import filter_month_range, with_month_offset
from demandlens.operators.ranking import with_running_total
from demandlens.settings import (
    CLOSED_MONTHS,
    LAST_QUARTER,
    LAST_YEAR,
    SCORED_MONTHS,
    VARIABILITY_MONTHS,
    Settings,
)

# Forecast versions in chronological order.
FORECAST_VERSIONS = ("l2_stat", "l2_df", "l1_df", "l0_df")
HIERARCHY = ("dataset", "franchise", "product_line", "level5")

# Inclusive upper bound of each override size bucket, as a fraction of the statistical forecast.
SMALL_OVERRIDE = 0.1
MEDIUM_OVERRIDE = 0.5

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Monetary amounts up to this threshold are treated as rounding noise.
NEGLIGIBLE_VALUE = 0.0001


def abc_xyz_classes(
    extracts_df: DataFrame, run_date: date, settings: Settings
) -> DataFrame:
    """Classify items by cumulative share of dataset order value (ABC) and by variability (XYZ)."""
    item_key = ["dataset", "catalog_number"]
    measures = ["actual", "actual_value"]
    monthly_df = aggregate_by_month(
        drop_null_catalog_numbers(extracts_df),
        run_date,
        VARIABILITY_MONTHS,
        item_key,
        measures,
    )
    items_df = monthly_df.groupBy(*item_key).agg(
        total("actual_value").alias("order_value"),
        divide_or_null(F.stddev_samp("actual") * F.count("*"), total("actual")).alias(
            "cv"
        ),
    )
    items_df = items_df.withColumn("value", round_sum("order_value"))
    order_by = [F.desc("value"), "catalog_number"]
    ranked_df = with_running_total(
        items_df, ["dataset"], order_by, F.greatest("value", F.lit(0.0))
    )
    preceding_share = round_for_comparison(F.try_divide("total_before", "group_total"))
    abc = (
        F.when(F.col("value") <= 0, "C")
        .when(preceding_share < settings.a_value_share, "A")
        .when(preceding_share < settings.b_value_share, "B")
        .otherwise("C")
    )
    xyz = xyz_class("cv", settings)
    return ranked_df.select(
        *item_key, "order_value", "cv", abc.alias("abc"), xyz.alias("xyz")
    )


def lag_accuracy_ladder(extracts_df: DataFrame, run_date: date) -> DataFrame:
    """Compute last year's accuracy per forecast version and its gain over the previous version."""
    group_cols = ["dataset", "franchise"]
    monthly_df = aggregate_by_month(
        extracts_df,
        run_date,
        LAST_YEAR,
        [*group_cols, "catalog_number"],
        ["actual", *FORECAST_VERSIONS],
    )
    totals_df = monthly_df.groupBy(*group_cols).agg(
        *sum_columns(["actual", *FORECAST_VERSIONS]),
        *(
            F.sum(abs_error(version)).alias(f"{version}_err")
            for version in FORECAST_VERSIONS
        ),
    )
    accuracies = [
        pooled_accuracy(f"{version}_err", "actual") for version in FORECAST_VERSIONS
    ]
    version_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(version).alias("forecast"),
            "actual",
            F.col(f"{version}_err").alias("abs_err"),
            accuracy.alias("accuracy"),
            finite_or_null(relative_bias("actual", version)).alias("bias"),
            (accuracy - previous_accuracy).alias("value_added"),
        )
        for step, (version, accuracy, previous_accuracy) in enumerate(
            zip(FORECAST_VERSIONS, accuracies, [F.lit(None), *accuracies]), start=1
        )
    ]
    return totals_df.select(*group_cols, F.inline(F.array(*version_structs)))


def override_value_added(extracts_df: DataFrame, run_date: date) -> DataFrame:
    """Compute the forecast value added (FVA) of last year's overrides, by direction and size.

    An override is an item-month where the planners' lag-2 forecast differs from the statistical
    one. The result shows each franchise's planners which kinds of override are worth their time.
    """
    group_cols = ["dataset", "franchise"]
    item_key = [*group_cols, "catalog_number"]
    measures = ["actual", "l2_df", "l2_stat"]
    monthly_df = aggregate_by_month(
        drop_null_catalog_numbers(extracts_df), run_date, LAST_YEAR, item_key, measures
    )
    change = F.col("l2_df") - F.col("l2_stat")
    change_ratio = round_for_comparison(F.abs(ratio(change, "l2_stat")))
    size_bucket = F.when(change_ratio <= SMALL_OVERRIDE, "small").when(
        change_ratio <= MEDIUM_OVERRIDE, "medium"
    )
    by_override_type = (
        monthly_df.filter(change != 0)
        .withColumns(forecast_errors())
        .groupBy(
            *group_cols,
            F.when(change > 0, "raised").otherwise("lowered").alias("direction"),
            size_bucket.otherwise("large").alias("size"),
        )
    )
    totals_df = by_override_type.agg(
        F.count("*").alias("overrides"),
        F.count_if(F.col("df_abs_err") < F.col("stat_abs_err")).alias("improved"),
        *sum_columns(["actual", "df_abs_err", "stat_abs_err"]),
    )
    fva = pooled_accuracy("df_abs_err", "actual") - pooled_accuracy(
        "stat_abs_err", "actual"
    )
    return totals_df.withColumn("fva", fva)


def hierarchy_accuracy_rollup(extracts_df: DataFrame, run_date: date) -> DataFrame:
    """Roll up last quarter's accuracy and bias; ``depth`` is the number of levels below dataset.

    Errors are computed per item and month, so child errors sum to their parent's subtotal.
    """
    measures = ["actual", "l2_df", "l2_stat"]
    item_key = [*HIERARCHY, "catalog_number"]
    monthly_df = aggregate_by_month(
        extracts_df, run_date, LAST_QUARTER, item_key, measures
    )
    grouping_sets = [HIERARCHY[: depth + 1] for depth in range(len(HIERARCHY))]
    depth = len(HIERARCHY) - 1 - F.bit_count(F.grouping_id())
    totals_df = monthly_df.groupingSets(grouping_sets, *HIERARCHY).agg(
        depth.alias("depth"),
        *sum_columns(["actual", "l2_df"]),
        *(F.sum(error).alias(name) for name, error in forecast_errors().items()),
    )
    return totals_df.select(
        "depth",
        *HIERARCHY,
        "actual",
        "df_abs_err",
        "stat_abs_err",
        pooled_accuracy("df_abs_err", "actual").alias("df_acc"),
        pooled_accuracy("stat_abs_err", "actual").alias("stat_acc"),
        finite_or_null(relative_bias("actual", "l2_df")).alias("df_bias"),
    )


def location_netting_effect(extracts_df: DataFrame, run_date: date) -> DataFrame:
    """Compute each item's error for last quarter with and without netting across countries."""
    item_key = ["dataset", "catalog_number"]
    quarter_df = with_month_offset(
        filter_month_range(
            drop_null_catalog_numbers(extracts_df), run_date, LAST_QUARTER
        ),
        run_date,
    )
    signed_error = row_total(["actual", -F.col("l2_df")])
    monthly_errors = {
        f"error_{-offset}": total(F.when(F.col("month_offset") == offset, signed_error))
        for offset in LAST_QUARTER.offsets()
    }
    country_totals_df = quarter_df.groupBy(*item_key, "country").agg(
        total("actual").alias("actual"),
        *(expr.alias(name) for name, expr in monthly_errors.items()),
    )
    netted_error = row_total(F.abs(F.sum(name)) for name in monthly_errors)
    country_error = row_total(F.sum(F.abs(name)) for name in monthly_errors)
    return country_totals_df.groupBy(*item_key).agg(
        F.count("*").alias("country_count"),
        F.sum("actual").alias("actual"),
        netted_error.alias("netted_abs_err"),
        country_error.alias("country_abs_err"),
        (country_error - netted_error).alias("hidden_err"),
    )


def suspected_entry_errors(
    extracts_df: DataFrame, run_date: date, min_ratio: float = 7
) -> DataFrame:
    """Find forecasts so far above the statistical baseline that they likely have an extra digit.

    Closed months are checked using the lag-2 forecasts and marked ``confirmed`` if actual orders
    were closer to a tenth of the entered value than to the value itself. Later months, which can
    still be corrected, are checked using the current forecasts.
    """
    group_cols = ["dataset", "catalog_number", "country"]
    measures = ["actual", "l2_df", "l2_stat", "fcst_df", "fcst_stat"]
    monthly_df = aggregate_by_month(
        drop_null_catalog_numbers(extracts_df),
        run_date,
        SCORED_MONTHS,
        group_cols,
        measures,
    )
    is_closed = CLOSED_MONTHS.holds()
    entered, baseline = (
        F.when(is_closed, F.col(lagged_col)).otherwise(F.col(f"fcst_{name}"))
        for name, lagged_col in SCORED_FORECASTS.items()
    )
    return monthly_df.filter((baseline > 0) & (entered >= min_ratio * baseline)).select(
        *group_cols,
        "month",
        entered.alias("entered"),
        baseline.alias("baseline"),
        F.when(is_closed, abs_error(entered / 10) < abs_error(entered)).alias(
            "confirmed"
        ),
    )


def approx_error_quantiles(
    extracts_df: DataFrame, run_date: date, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate relative error quantiles by dataset and franchise for closed-month rows with orders."""
    is_valid = (F.col("actual") > 0) & F.col("l2_df").isNotNull()
    valid_df = filter_month_range(extracts_df, run_date, CLOSED_MONTHS).filter(is_valid)
    errors_df = valid_df.withColumn("error", F.try_divide(abs_error("l2_df"), "actual"))
    quantiles = F.percentile_approx(
        "error", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return errors_df.groupBy("dataset", "franchise").agg(
        F.count("*").alias("row_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def revenue_growth_bridge(extracts_df: DataFrame, run_date: date) -> DataFrame:
    """Decompose each brand's revenue change, this year and next, into volume, price and range.

    Closed months use actual orders and later months use the final forecast. Items with positive
    units in both years contribute to the volume and price effects; all others to the range effect.
    """
    is_closed = F.col("month") < month_start(run_date)
    measures = {
        "units": blended_volume(run_date),
        "value": F.when(is_closed, F.col("actual_value")).otherwise(
            F.col("fcst_df_value")
        ),
    }

    def build_year_comparison(year: int) -> Column:
        yearly_totals = (
            total(F.when(F.year("month") == year - years_back, expr)).alias(
                f"{prefix}_{name}"
            )
            for years_back, prefix in enumerate(("year", "prior"))
            for name, expr in measures.items()
        )
        has_data = F.bool_or(F.year("month").between(year - 1, year)).alias("present")
        return F.struct(F.lit(year).alias("calendar_year"), has_data, *yearly_totals)

    three_years_df = filter_month_range(
        extracts_df,
        run_date,
        MonthOffsetRange(-11 - run_date.month, 24 - run_date.month),
    )
    comparisons = F.array(
        build_year_comparison(run_date.year), build_year_comparison(run_date.year + 1)
    ).alias("years")
    items_df = three_years_df.groupBy("dataset", "level5", "catalog_number").agg(
        comparisons
    )
    items_df = items_df.select("dataset", "level5", F.inline("years")).filter("present")

    active_both_years = (round_sum("prior_units") > 0) & (round_sum("year_units") > 0)
    value_change = F.col("year_value") - F.col("prior_value")
    volume_effect = F.expr(
        "(year_units - prior_units) * try_divide(prior_value, prior_units)"
    )
    effects = {
        "volume_effect": total(F.when(active_both_years, volume_effect)),
        "price_effect": total(F.when(active_both_years, value_change - volume_effect)),
        "range_effect": total(F.when(~active_both_years, value_change)),
    }
    return items_df.groupBy("dataset", "level5", "calendar_year").agg(
        *sum_columns(["prior_value", "year_value"]),
        *(
            F.when(F.abs(effect) > NEGLIGIBLE_VALUE, effect).otherwise(0.0).alias(name)
            for name, effect in effects.items()
        ),
    )
