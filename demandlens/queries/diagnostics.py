"""Diagnostics and models over entire datasets, regardless of subscriptions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlens.models import corrections, overrides, seasonality, smoothing
from demandlens.operators import diagnostics, hierarchy, identity, sparse_demand
from demandlens.queries.common import RUN_DATE, read_extracts
from demandlens.settings import DEFAULT_SETTINGS
from demandlens.sources.inputs import Inputs


def abc_xyz_classes(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Classify the items of every dataset by order value (ABC) and variability (XYZ)."""
    return diagnostics.abc_xyz_classes(
        read_extracts(spark, folder), run_date, DEFAULT_SETTINGS
    )


def demand_pattern_classes(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Classify each item with sales as smooth, erratic, intermittent, lumpy or sold once."""
    return sparse_demand.demand_pattern_classes(read_extracts(spark, folder), run_date)


def forecast_lifecycle_gaps(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find items that are forecast but have no orders, or are ordered but no longer forecast."""
    return sparse_demand.forecast_lifecycle_gaps(read_extracts(spark, folder), run_date)


def override_value_added(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the value added by overrides of the statistical forecast, by direction and size."""
    return diagnostics.override_value_added(read_extracts(spark, folder), run_date)


def lag_accuracy_ladder(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare accuracy across the statistical forecast and each planner forecast version."""
    return diagnostics.lag_accuracy_ladder(read_extracts(spark, folder), run_date)


def hierarchy_accuracy_rollup(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute last quarter's accuracy and bias at every hierarchy level from dataset to brand."""
    return diagnostics.hierarchy_accuracy_rollup(read_extracts(spark, folder), run_date)


def location_netting_effect(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the forecast error masked in reports by offsetting errors across countries."""
    return diagnostics.location_netting_effect(read_extracts(spark, folder), run_date)


def suspected_entry_errors(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find likely data entry errors: planner forecasts at least seven times the statistical one."""
    return diagnostics.suspected_entry_errors(read_extracts(spark, folder), run_date)


def approx_error_quantiles(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate median and tail quantiles of relative error to calibrate exception thresholds."""
    return diagnostics.approx_error_quantiles(read_extracts(spark, folder), run_date)


def item_hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog numbers mapped to multiple franchises, brands or descriptions, with dates."""
    return hierarchy.item_hierarchy_conflicts(read_extracts(spark, folder))


def item_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link re-issued items into groups so that their histories can be combined."""
    return identity.item_identity_groups(Inputs(spark, folder).dim_product)


def smoothing_benchmark(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Benchmark both forecasts against exponential smoothing of past orders at the same lag."""
    return smoothing.smoothing_benchmark(read_extracts(spark, folder), run_date)


def bias_correction_model(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a linear correction to the planner forecast per brand and test it on the last quarter."""
    return corrections.bias_correction_model(read_extracts(spark, folder), run_date)


def forecast_blend_weights(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Blend the forward forecasts, weighting each by its historical reliability for the brand."""
    return corrections.forecast_blend_weights(read_extracts(spark, folder), run_date)


def harmful_override_model(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict the risk that each of last quarter's overrides reduced accuracy.

    Predictions use only information available before the orders were known.
    """
    return overrides.harmful_override_model(read_extracts(spark, folder), run_date)


def demand_shape_clusters(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group regularly sold items into four clusters by the seasonal profile of their orders."""
    return seasonality.demand_shape_clusters(read_extracts(spark, folder), run_date)


def revenue_growth_bridge(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Decompose brand revenue growth, this year and next, into volume, price and assortment."""
    return diagnostics.revenue_growth_bridge(read_extracts(spark, folder), run_date)
