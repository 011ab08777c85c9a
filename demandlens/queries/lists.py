"""Queries for the monthly review's exception tables, brand summaries and follow-up analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlens.functions.months import month_start
from demandlens.operators import backtest, exceptions, follow_up
from demandlens.operators.usage import usage_events
from demandlens.plans.review import ItemTableReview
from demandlens.plans.scoring import ItemScoring
from demandlens.queries.common import RUN_DATE, open_review, read_review_inputs
from demandlens.schemas import ITEM_TABLES
from demandlens.sources.inputs import Inputs


def growth_outliers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten brands per portfolio whose growth changes most from this year to next."""
    return open_review(spark, folder, run_date).ranked_list("growth_outliers")


def negative_fva_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's top ten items by error with negative forecast value added (FVA)."""
    return open_review(spark, folder, run_date).ranked_list("negative_fva_items")


def over_forecast_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return up to ten items over-forecast last quarter from each portfolio's top 80 by error."""
    return open_review(spark, folder, run_date).ranked_list("over_forecast_items")


def under_forecast_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return up to ten items under-forecast last quarter from each portfolio's top 80 by error."""
    return open_review(spark, folder, run_date).ranked_list("under_forecast_items")


def error_increase_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's top items by error increase last month, with both months' errors."""
    return open_review(spark, folder, run_date).ranked_list("error_increase_items")


def error_contributor_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's top twenty items by error where error share exceeds order share."""
    return open_review(spark, folder, run_date).ranked_list("error_contributor_items")


def fidelity_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's top items by change in forward forecast, broken down by month."""
    return open_review(spark, folder, run_date).ranked_list("fidelity_items")


def growth_shift_brands(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's five largest brands whose growth shifts over 9 points next year."""
    return open_review(spark, folder, run_date).ranked_list("growth_shift_brands")


def negative_fva_brands(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's top five brands by error with negative FVA last month."""
    return open_review(spark, folder, run_date).ranked_list("negative_fva_brands")


def error_contributor_brands(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return five brands per portfolio where error share exceeded order share last quarter."""
    return open_review(spark, folder, run_date).ranked_list("error_contributor_brands")


def over_forecast_brands(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's top five brands by error that were over-forecast by 10% or more."""
    return open_review(spark, folder, run_date).ranked_list("over_forecast_brands")


def under_forecast_brands(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each portfolio's top five brands by error that were under-forecast by 10% or more."""
    return open_review(spark, folder, run_date).ranked_list("under_forecast_brands")


def growth_tree(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the growth outliers with their yearly volumes nested under their growth rates."""
    return exceptions.growth_tree(growth_outliers(spark, folder, run_date), run_date)


def exception_churn(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the items that entered, stayed on or left the negative FVA list since the last run."""
    run_dates = [month_start(run_date, -1), run_date]
    scoring = ItemScoring(*read_review_inputs(spark, folder), run_dates)
    items_df = exceptions.negative_fva_items(
        scoring.quarter_leads(), scoring.settings, by_run=True
    )
    return follow_up.exception_churn(items_df, run_date)


def multi_exception_items(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a single worklist of the items that appear in multiple exception tables."""
    review = open_review(spark, folder, run_date, ItemTableReview)
    return follow_up.multi_exception_items(
        review.ranked_lists(ITEM_TABLES), review.item_leads()
    )


def exception_engagement(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Identify which exception items planners opened or copied after the report was sent."""
    review = open_review(spark, folder, run_date, ItemTableReview)
    events_df = usage_events(Inputs(spark, folder).report_interactions)
    tables = review.ranked_lists(ITEM_TABLES)
    return follow_up.exception_engagement(
        tables, review.subscriptions, events_df, run_date
    )


def exception_list_backtest(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the subsequent error of items flagged a quarter ago with that of top-volume items."""
    earlier_run = month_start(run_date, -len(backtest.NEXT_QUARTER.offsets()))
    review = open_review(spark, folder, earlier_run, ItemTableReview)
    tables = review.ranked_lists(
        [name for name in ITEM_TABLES if name != "fidelity_items"]
    )
    item_months_df = review.item_months(backtest.BACKTEST_MONTHS)
    return backtest.exception_list_backtest(
        tables, item_months_df, review.item_cut().top_items
    )
