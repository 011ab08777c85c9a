"""Queries for subscriptions, portfolio scopes and data coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlens.functions.scores import blended_volume
from demandlens.operators import brands, coverage, selection
from demandlens.operators.extracts import conform
from demandlens.operators.joins import lookup_join, materialize_lookup
from demandlens.operators.periods import filter_month_range
from demandlens.operators.portfolios import Portfolios, choose_brand_level
from demandlens.operators.series import sum_series, to_partial_aggregates
from demandlens.parallel import run_in_parallel
from demandlens.plans.loads import load_subscriptions
from demandlens.plans.report import open_extracts
from demandlens.queries.common import RUN_DATE, open_review, read_scopes
from demandlens.schemas import REVIEWED_MEASURES
from demandlens.settings import DEFAULT_SETTINGS, LAST_QUARTER, LAST_YEAR, SCORED_MONTHS
from demandlens.sources.inputs import Inputs
from demandlens.sources.stores import ExtractStore
from demandlens.sources.workspace import materialize, new_shared_path


def subscription_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return every subscription with its parsed lists, options and any validation error."""
    subscriptions_df = Inputs(spark, folder).subscriptions
    valid, rejected = load_subscriptions(
        subscriptions_df, new_shared_path(spark, "subscriptions")
    )
    parsed_cols = (
        "problem",
        "location_values",
        "product_values",
        "item_level",
        "converts",
    )
    return (
        valid.read().unionByName(rejected.read()).select("portfolio_id", *parsed_cols)
    )


def portfolio_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return each portfolio's extract rows at its report level and in its unit of measure."""
    extracts, portfolios = read_scopes(spark, folder)
    levels = (
        "country",
        "business_unit",
        "franchise",
        "level5",
        "level6",
        "level7",
        "item",
    )
    return portfolios.assign(extracts).select(
        "portfolio_id", *levels, "month", *REVIEWED_MEASURES
    )


def brand_level_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return each portfolio's brand level (5 or 6) and the inputs that determined it."""
    series_df = _scoped_series(*read_scopes(spark, folder), RUN_DATE)
    levels_df = choose_brand_level(
        series_df, Inputs(spark, folder).brand_overrides, DEFAULT_SETTINGS
    )
    return levels_df.select("portfolio_id", "level5_count", "overridden", "brand_level")


def portfolio_base(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate each portfolio across locations and blend past orders with the forward forecast."""
    base_df = open_review(spark, folder, run_date).base()
    return base_df.withColumn("blended", blended_volume(run_date))


def top_volume_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select the items to score: each portfolio's top 900 by volume around the run date."""
    extracts, portfolios = read_scopes(spark, folder)
    series_df = _scoped_series(
        filter_month_range(extracts, run_date, SCORED_MONTHS), portfolios, run_date
    )
    top_items_df = selection.top_volume_items(series_df, [run_date], DEFAULT_SETTINGS)
    return top_items_df.select("portfolio_id", "item", "rank", "volume")


def clustered_store_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the extracts bucketed by series, then select brand levels and top items from the store.

    Every review depends on these two results. Bucketing avoids shuffling extract rows for them.
    """
    inputs = Inputs(spark, folder).check(
        "demand_extracts", "subscriptions", "brand_overrides"
    )
    store_path = new_shared_path(spark, "extracts")
    subscriptions_df = inputs.subscriptions
    ExtractStore(spark, store_path).cluster(extracts=conform(inputs.demand_extracts))

    extracts = open_extracts(inputs, subscriptions_df, store_path)
    series_df = _scoped_series(
        extracts, Portfolios.from_subscriptions(subscriptions_df), run_date
    )
    series_df = materialize(series_df, "scoped-series")
    levels_df = choose_brand_level(series_df, inputs.brand_overrides, DEFAULT_SETTINGS)
    levels_df = materialize_lookup(
        levels_df.select("portfolio_id", "brand_level"), "brand-levels"
    )
    top_items_df = selection.top_volume_items(series_df, [run_date], DEFAULT_SETTINGS)
    joined_df = lookup_join(top_items_df, levels_df, ["portfolio_id"])
    return joined_df.select("portfolio_id", "brand_level", "item", "rank", "volume")


def history_depth(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's month range and the number of years in its growth table."""
    extracts, portfolios = read_scopes(spark, folder)
    return brands.history_depth(portfolios.assign(extracts), run_date)


def unmatched_scope_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscription filter values that match no rows, with suggested spellings."""
    return coverage.unmatched_scope_values(*read_scopes(spark, folder))


def uncovered_demand(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find demand in the last twelve closed months that no portfolio covers."""
    extracts, portfolios = read_scopes(spark, folder)
    return coverage.uncovered_demand(
        filter_month_range(extracts, run_date, LAST_YEAR), portfolios
    )


def portfolio_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find portfolios that share rows, to detect duplicate or nested subscriptions."""
    return coverage.portfolio_overlap(*read_scopes(spark, folder))


def approx_scope_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct item and item-month counts per portfolio, to size a run cheaply."""
    extracts, portfolios = read_scopes(spark, folder)
    return coverage.approx_scope_cardinality(portfolios.assign(extracts))


def top_cut_coverage(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the scored items' share of each portfolio's orders and error last quarter."""
    review = open_review(spark, folder, run_date)
    base_df, item_cut = run_in_parallel(
        spark, lambda: review.base(LAST_QUARTER), review.item_cut
    )
    return coverage.top_cut_coverage(base_df, item_cut.top_items)


def _scoped_series(
    extracts: DataFrame, portfolios: Portfolios, run_date: date
) -> DataFrame:
    """Aggregate extracts into series matched to portfolios, for plans that use them only once."""
    return portfolios.match(
        portfolios.reusable(sum_series(to_partial_aggregates(extracts, [run_date])))
    )
