"""Queries that update and analyze the history table of monthly runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandlens.functions.months import month_start
from demandlens.operators import history
from demandlens.plans.history import backfill_history, update_history
from demandlens.queries.common import RUN_DATE, read_scopes
from demandlens.settings import DEFAULT_SETTINGS
from demandlens.sources.inputs import Inputs
from demandlens.sources.workspace import new_shared_path


def history_upsert_job(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert last month's metrics into the history table and return its main columns."""
    table = update_history(
        Inputs(spark, folder), run_date, new_shared_path(spark, "history")
    )
    dimensions = (
        "franchise",
        "item",
        "level7",
        "brand",
        "country",
        "brand_level",
        "segment",
    )
    quantities = ("actual", "l2_df", "l2_stat", "fcst_df", "fcst_stat")
    metrics = ("df_abs_err", "df_acc", "stat_acc", "fva", "fva_3m", "df_err_delta")
    return table.read().select(
        "portfolio_id", "month", *dimensions, *quantities, *metrics
    )


def history_backfill(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE, runs: int = 6
) -> DataFrame:
    """Backfill the history by replaying the latest monthly runs and return its main columns."""
    first_run = month_start(run_date, 1 - runs)
    path = new_shared_path(spark, "history")
    table = backfill_history(Inputs(spark, folder), first_run, run_date, path)
    monthly_cols = ("brand", "segment", "actual", "df_acc", "stat_acc", "fva")
    multi_month_cols = ("df_bias_3m", "fva_3m", "df_err_share_3m", "df_err_delta")
    return table.read().select(
        "portfolio_id", "item", "month", *monthly_cols, *multi_month_cols
    )


def history_accuracy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each portfolio's historical accuracy and forecast value added by month and quarter."""
    return history.history_accuracy_trend(Inputs(spark, folder).item_history)


def chronic_bias_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find items that were over-forecast or under-forecast for three or more consecutive months."""
    return history.chronic_bias_streaks(
        Inputs(spark, folder).item_history, DEFAULT_SETTINGS
    )


def history_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored history with the extracts to find mismatches that need a backfill."""
    history_df = Inputs(spark, folder).item_history
    return history.history_restatement(history_df, *read_scopes(spark, folder))
