"""Least-squares corrections to the planners' forecast, fitted per dataset and brand.

Each fit has a closed-form solution based on a few sums, so one aggregation fits all brands.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange
from demandlens.functions.numbers import floor_at_zero, total
from demandlens.functions.scores import abs_error
from demandlens.operators.extracts import drop_null_catalog_numbers, aggregate_by_month
from demandlens.operators.joins import lookup_join, measure
from demandlens.settings import CLOSED_MONTHS, FORWARD_MONTHS, LAST_QUARTER
from demandlens.sources.workspace import materialize

BRAND_KEY = ("dataset", "level5")
ITEM_KEY = (*BRAND_KEY, "catalog_number")

# The last three closed months are held out as the test set.
TRAINING_MONTHS = MonthOffsetRange(None, LAST_QUARTER.first - 1)


def item_cells(
    extracts: DataFrame, run_date: date, month_range: MonthOffsetRange, *measures: str
) -> DataFrame:
    """Sum the measures across locations for each item and month."""
    return aggregate_by_month(
        drop_null_catalog_numbers(extracts), run_date, month_range, ITEM_KEY, measures
    )


def join_fitted_params(
    item_months: DataFrame, params: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join fitted parameters to item-months. The join is null-safe, so a null brand gets its own."""
    (params_lookup,) = measure(params)
    return lookup_join(
        item_months,
        params_lookup,
        join_keys,
        how,
        count_keys_in=item_months,
        match_nulls=True,
    )


def bias_correction_model(extracts: DataFrame, run_date: date) -> DataFrame:
    """Regress orders on the lag-2 forecast, and score the corrected forecast on held-out months.

    If the forecast is constant, the slope is fixed at 1 and only the mean error is corrected.
    """
    has_variance = F.min("l2_df") < F.max("l2_df")
    slope = F.when(has_variance, F.regr_slope("actual", "l2_df")).otherwise(1.0)
    training = item_cells(extracts, run_date, TRAINING_MONTHS, "actual", "l2_df")
    coefficients = training.groupBy(*BRAND_KEY).agg(
        F.count("*").alias("train_cells"),
        (F.avg("actual") - slope * F.avg("l2_df")).alias("intercept"),
        slope.alias("slope"),
    )
    coefficients = materialize(coefficients, "correction-lines")

    holdout = item_cells(extracts, run_date, LAST_QUARTER, "actual", "l2_df")
    holdout_with_params = join_fitted_params(holdout, coefficients, BRAND_KEY, "inner")
    corrected = floor_at_zero(F.col("intercept") + F.col("slope") * F.col("l2_df"))
    # Union in the coefficient rows so that brands with no test data are still reported.
    evaluation = holdout_with_params.unionByName(coefficients, allowMissingColumns=True)
    return evaluation.groupBy(*BRAND_KEY).agg(
        F.max("train_cells").alias("train_cells"),
        F.count("month").alias("test_cells"),
        F.max("intercept").alias("intercept"),
        F.max("slope").alias("slope"),
        total(abs_error("l2_df")).alias("df_abs_err"),
        total(abs_error(corrected)).alias("corrected_abs_err"),
    )


def forecast_blend_weights(extracts: DataFrame, run_date: date) -> DataFrame:
    """Blend the two forward forecasts using least-squares weights fitted to historical orders.

    If no weight can be fitted for a brand, the planners' forecast gets a weight of 1.
    """
    override = F.col("l2_df") - F.col("l2_stat")
    residual = F.col("actual") - F.col("l2_stat")
    optimal_weight = F.try_divide(
        F.sum(override * residual), F.sum(override * override)
    )
    history = item_cells(
        extracts, run_date, CLOSED_MONTHS, "actual", "l2_df", "l2_stat"
    )
    weights = materialize(
        history.groupBy(*BRAND_KEY).agg(optimal_weight.alias("best")), "blend-weights"
    )

    forecast_cols = ("fcst_df", "fcst_stat")
    forward_forecasts = item_cells(extracts, run_date, FORWARD_MONTHS, *forecast_cols)
    weight = F.least(floor_at_zero(F.col("best")), F.lit(1.0))
    blended = weight * F.col("fcst_df") + (1 - weight) * F.col("fcst_stat")
    clamped = F.greatest(
        F.least(blended, F.greatest(*forecast_cols)), F.least(*forecast_cols)
    )
    return join_fitted_params(forward_forecasts, weights, BRAND_KEY, "left").select(
        *ITEM_KEY,
        "month",
        *forecast_cols,
        weight.alias("df_weight"),
        clamped.alias("combined")
    )
