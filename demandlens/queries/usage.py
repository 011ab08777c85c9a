"""Queries that load and analyze report usage events."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.months import clock_time
from demandlens.operators import usage
from demandlens.operators.subscriptions import parse_subscriptions, valid_subscriptions
from demandlens.plans.loads import append_usage, open_usage_log
from demandlens.queries.common import FIRST_PULL, RUN_DATE
from demandlens.sources.inputs import Inputs
from demandlens.sources.workspace import new_shared_path


def usage_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append deduplicated copy and item-click events to the usage log and return the log."""
    usage_log = open_usage_log(spark, new_shared_path(spark, "usage-log"))
    append_usage(Inputs(spark, folder).report_interactions, usage_log)
    return usage_log.read()


def usage_reload_job(
    spark: SparkSession, folder: str, first_load: datetime = FIRST_PULL
) -> DataFrame:
    """Load events before ``first_load``, reload the full feed and count the new events per day."""
    interactions_df = Inputs(spark, folder).report_interactions
    usage_log = open_usage_log(spark, new_shared_path(spark, "usage-log"))
    append_usage(
        interactions_df.filter(F.col("ts") < clock_time(first_load.isoformat())),
        usage_log,
    )
    before_df = usage_log.read()
    append_usage(interactions_df, usage_log)
    return usage.daily_event_increments(before_df, usage_log.read())


def approx_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most opened or copied items, with counts accurate to 0.1% of total events."""
    return usage.approx_popular_items(
        usage.usage_events(Inputs(spark, folder).report_interactions)
    )


def report_readership(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize each valid subscription's usage over the last 90 days, to find unused reports."""
    inputs = Inputs(spark, folder).check("subscriptions", "report_interactions")
    valid_df = valid_subscriptions(parse_subscriptions(inputs.subscriptions))
    return usage.report_readership(
        usage.usage_events(inputs.report_interactions), valid_df, run_date
    )
