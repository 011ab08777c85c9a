"""Shared defaults and input readers for the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators.extracts import conform, filter_subscribed_rows
from demandlens.operators.portfolios import Portfolios
from demandlens.parallel import run_in_parallel
from demandlens.plans.review import Review
from demandlens.sources.inputs import Inputs

# Default run date for queries. The library never derives it from the system clock.
RUN_DATE = date(2024, 9, 16)

# Timestamp of that run's first warehouse pull. Facts loaded since then are late-arriving.
FIRST_PULL = datetime(2024, 9, 3)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read and conform the demand extracts in ``folder``."""
    return conform(Inputs(spark, folder).demand_extracts)


def read_scopes(spark: SparkSession, folder: str) -> tuple[DataFrame, Portfolios]:
    """Read the conformed extracts and the portfolios from ``folder``."""
    extracts, portfolios = run_in_parallel(
        spark,
        lambda: read_extracts(spark, folder),
        lambda: Portfolios.from_subscriptions(Inputs(spark, folder).subscriptions),
    )
    return extracts, portfolios


def read_review_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the subscribed extract rows (conformed), the subscriptions and the brand overrides."""
    inputs = Inputs(spark, folder).check(
        "demand_extracts", "subscriptions", "brand_overrides"
    )
    subscribed_rows = filter_subscribed_rows(
        inputs.demand_extracts, inputs.subscriptions
    )
    return conform(subscribed_rows), inputs.subscriptions, inputs.brand_overrides


def open_review(
    spark: SparkSession, folder: str, run_date: date, review_cls: type[Review] = Review
) -> Review:
    """Create a review of all subscriptions in ``folder``."""
    return review_cls(*read_review_inputs(spark, folder), run_date)
