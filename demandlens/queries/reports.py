"""Queries for formatted tables, report documents and messages, and the jobs that publish them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.months import clock_time
from demandlens.operators import follow_up, items, presentation, usage
from demandlens.operators.subscriptions import parse_subscriptions, valid_subscriptions
from demandlens.plans.correction import correct_reports
from demandlens.plans.cycle import MonthlyCycle
from demandlens.plans.drilldown import join_request_trends
from demandlens.plans.intake import review_delivery
from demandlens.plans.report import Publication
from demandlens.plans.review import FidelityReview, ItemTableReview, MultiListReview
from demandlens.queries.common import FIRST_PULL, RUN_DATE, open_review
from demandlens.schemas import BRAND_SUMMARIES, ITEM_TABLES, REPORT_TABLES
from demandlens.sources.inputs import Inputs
from demandlens.sources.workspace import new_shared_path


def formatted_scorecard(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Format the item scorecards for display in reports."""
    leads_df = open_review(spark, folder, run_date).quarter_leads()
    return presentation.formatted_scorecard(items.item_scorecard(leads_df))


def formatted_item_tables(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Format every metric in the six item tables for display in reports."""
    review = open_review(spark, folder, run_date, ItemTableReview)
    return presentation.formatted_item_tables(review.ranked_lists(ITEM_TABLES))


def formatted_growth_table(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Format the growth outliers for display in reports."""
    outliers_df = open_review(spark, folder, run_date).ranked_list("growth_outliers")
    return presentation.formatted_growth_table(outliers_df, run_date)


def summary_chart_bars(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the bars and labels for the five charts in each portfolio's message."""
    review = open_review(spark, folder, run_date, MultiListReview)
    return presentation.summary_chart_bars(review.ranked_lists(BRAND_SUMMARIES))


def exception_month_cells(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the fidelity and error-increase tables' monthly values, labeled by calendar month."""
    review = open_review(spark, folder, run_date, FidelityReview)
    tables = review.ranked_lists(["fidelity_items", "error_increase_items"]).values()
    fidelity_df = items.forecast_fidelity(review.forward_base())
    return presentation.exception_month_cells(
        *tables, fidelity_df, run_date, review.settings
    )


def trend_json_records(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Serialize each portfolio's monthly item metrics to JSON for the report's trend chart."""
    return presentation.trend_json_records(
        open_review(spark, folder, run_date).item_months()
    )


def report_documents(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish one JSON report per portfolio, with its scope, trend and seven exception tables."""
    publication = _create_publication(spark, folder, run_date)
    publication.publish_documents()
    return presentation.document_index(
        publication.output.documents().read(), REPORT_TABLES
    )


def portfolio_report_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the full review for all portfolios and return an index of the twelve ranked lists."""
    publication = _create_publication(spark, folder, run_date)
    publication.publish_report()
    return publication.index()


def report_distribution_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Queue one message per portfolio and return the outbox with each summary's distinct brands."""
    publication = _create_publication(spark, folder, run_date)
    publication.distribute()
    brand_cols = {name: F.array_distinct(f"{name}.brand") for name in BRAND_SUMMARIES}
    return (
        publication.output.table("outbox")
        .read()
        .withColumns(brand_cols)
        .drop("message_id")
    )


def monthly_cycle_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the month-end pipeline from warehouse to outbox and return its run ledger."""
    cycle = MonthlyCycle(
        Inputs(spark, folder), run_date, new_shared_path(spark, "cycle")
    )
    cycle.run()
    return cycle.ledger()


def csv_delivery_review_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the delivered CSV lines, review every portfolio and return the ranked list index."""
    inputs = Inputs(spark, folder)
    output_paths = _create_output_folders(spark)
    lines_df = inputs.extract_csv_lines
    return review_delivery(
        inputs, lines_df, "csv_delivery", run_date, *output_paths
    ).index()


def report_correction_job(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    first_pull: datetime = FIRST_PULL,
) -> DataFrame:
    """Publish from an early extract, apply late-arriving facts and return each report's changes."""
    inputs, (store_path, reviews_path) = Inputs(spark, folder), _create_output_folders(
        spark
    )
    publication = Publication(inputs, run_date, reviews_path)

    def sum_orders(alias: str) -> DataFrame:
        by_portfolio = (
            publication.output.table("history_slice").read().groupBy("portfolio_id")
        )
        return by_portfolio.agg(F.sum("actual").alias(alias))

    early_df = inputs.warehouse_facts.filter(
        F.col("loaded_at") < clock_time(first_pull.isoformat())
    )
    correct_reports(
        inputs.with_tables(warehouse_facts=early_df), run_date, store_path, reviews_path
    )
    index_before_df = publication.index()
    orders_before_df = sum_orders("actual_before")
    republished_df = correct_reports(inputs, run_date, store_path, reviews_path)

    result_df = valid_subscriptions(parse_subscriptions(inputs.subscriptions)).select(
        "portfolio_id"
    )
    flags_df = republished_df.withColumn("republished", F.lit(True))
    changes_df = follow_up.report_changes(index_before_df, publication.index())
    for metrics_df in (
        flags_df,
        changes_df,
        orders_before_df,
        sum_orders("actual_after"),
    ):
        result_df = result_df.join(metrics_df, "portfolio_id", "left")
    return result_df.fillna(0).fillna(False)


def item_drilldown_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the trends, then return the published trend and click count of each clicked item."""
    publication = _create_publication(spark, folder, run_date)
    interactions_df = publication.inputs.report_interactions
    publication.publish_trend()
    valid_df = valid_subscriptions(parse_subscriptions(publication.subscriptions))
    trends_df = join_request_trends(
        publication.output, usage.count_item_clicks(interactions_df, valid_df)
    )
    return trends_df.select(*items.ROW_KEY, "click_count", *items.TREND_SERIES)


def _create_output_folders(spark: SparkSession) -> tuple[str, str]:
    return new_shared_path(spark, "extracts"), new_shared_path(spark, "reviews")


def _create_publication(
    spark: SparkSession, folder: str, run_date: date
) -> Publication:
    inputs = Inputs(spark, folder).check(
        "demand_extracts", "subscriptions", "brand_overrides"
    )
    return Publication(inputs, run_date, new_shared_path(spark, "reviews"))
