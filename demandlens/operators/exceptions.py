"""Build the seven exception tables of a report.

The item tables read the lead rows of ``items.with_scorecard``: one row per scored item, containing
its latest closed month and its quarterly metrics.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange
from demandlens.functions.numbers import (
    finite_or_null,
    row_total,
    round_for_comparison,
    round_sum,
)
from demandlens.functions.scores import bias_direction, fidelity_gap
from demandlens.operators.brands import (
    BRAND_KEY,
    drop_null_brands,
    next_year_value,
    with_growth,
)
from demandlens.operators.joins import salted_join
from demandlens.operators.periods import pivot_periods, with_month_offset
from demandlens.operators.portfolios import drop_null_items
from demandlens.operators.ranking import keep_ranked_keys, top_k, with_rank
from demandlens.operators.selection import ITEM_KEY, RUN_KEY
from demandlens.operators.sizes import fits_task, estimate_row_bytes
from demandlens.settings import FIDELITY_MONTHS, LAST_MONTH, Settings
from demandlens.sources.workspace import materialize_with_metrics

# All lead row columns required by the item tables.
LEAD_COLUMNS = (
    *ITEM_KEY,
    "brand",
    "level7",
    "month_offset",
    "blended",
    "df_acc",
    "df_abs_err",
    "df_err_delta",
    "prior_abs_err",
    "df_abs_err_3m",
    "df_acc_3m",
    "stat_acc_3m",
    "fva_3m",
    "df_bias_3m",
    "order_share_3m",
    "df_err_share_3m",
    "err_ratio",
)


def growth_year_columns(run_date: date) -> dict[str, int]:
    """Map growth table column names to years, from two years ago through next year."""
    return {f"y{year}": year for year in range(run_date.year - 2, run_date.year + 2)}


def growth_outliers(
    volumes_df: DataFrame, run_date: date, settings: Settings
) -> DataFrame:
    """Return the brands whose growth rate changes most between this year and next.

    Each brand has a 'volume' row and a 'growth' row, with one column per year.
    """

    def build_measure_row(measure: str) -> Column:
        year_cols = pivot_periods(
            "calendar_year", measure, growth_year_columns(run_date)
        )
        return F.struct(F.lit(measure).alias("measure"), *year_cols)

    in_year_range = F.col("calendar_year") > run_date.year - F.col("depth")
    brands_df = (
        with_growth(drop_null_brands(volumes_df))
        .filter(in_year_range)
        .groupBy(*BRAND_KEY)
        .agg(
            round_for_comparison(F.abs(next_year_value("shift", run_date))).alias(
                "departure"
            ),
            next_year_value("volume", run_date).alias("volume"),
            F.array(build_measure_row("volume"), build_measure_row("growth")).alias(
                "rows"
            ),
        )
    )
    candidates_df = brands_df.filter(
        F.col("departure").isNotNull()
        & (round_sum("volume") > settings.growth_min_volume)
    )
    order_by = [F.desc("departure"), "brand"]
    ranked_df = top_k(candidates_df, ["portfolio_id"], order_by, settings.table_length)
    return ranked_df.select("portfolio_id", "rank", "brand", F.inline("rows"))


def growth_tree(outliers_df: DataFrame, run_date: date) -> DataFrame:
    """Nest each brand's volume row under its growth row as a ``child`` struct."""

    def build_year_aggs(measure: str) -> list[Column]:
        is_measure = F.col("measure") == measure
        return [
            F.max(F.when(is_measure, F.col(year))).alias(year)
            for year in growth_year_columns(run_date)
        ]

    return outliers_df.groupBy("portfolio_id", "rank", "brand").agg(
        *build_year_aggs("growth"), F.struct(*build_year_aggs("volume")).alias("child")
    )


def negative_fva_items(
    scorecard_df: DataFrame, settings: Settings, by_run: bool = False
) -> DataFrame:
    """Return the highest-error items where planners underperformed the statistical forecast.

    Set ``by_run`` to keep ``run_month`` when the input spans multiple runs.
    """
    negative_fva_df = scorecard_df.filter(
        LAST_MONTH.holds() & (round_for_comparison("fva_3m") < settings.item_fva_limit)
    )
    metrics = ["df_acc_3m", "stat_acc_3m", "fva_3m", "df_err_share_3m"]
    extra_cols = ["run_month"] if by_run else []
    return _table(
        _top_k_by_error(negative_fva_df, settings.table_length), metrics, *extra_cols
    )


def over_forecast_items(scorecard_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter the top error contributors to items that were over-forecast for the quarter."""
    return _top_biased_items(scorecard_df, "over", settings)


def under_forecast_items(scorecard_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter the top error contributors to items that were under-forecast for the quarter."""
    return _top_biased_items(scorecard_df, "under", settings)


def error_increase_items(scorecard_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the items whose error increased most last month, ranked by last month's error.

    If no error increased, fall back to all items from the last two months, flagged ``is_fallback``.
    A fallback list longer than ``table_length`` is truncated to ``fallback_table_length``.
    """
    run_window = Window.partitionBy(*RUN_KEY)
    is_eligible = LAST_MONTH.holds() & (
        round_sum("blended") > settings.increase_min_volume
    )
    error_delta = round_sum("df_err_delta")
    last_error = round_sum("last_abs_err")
    increase = F.when(is_eligible & (error_delta > 0), error_delta)
    recent_df = scorecard_df.filter(MonthOffsetRange(-2, -1).holds()).withColumns(
        {
            "last_abs_err": F.when(LAST_MONTH.holds(), F.col("df_abs_err")),
            "is_fallback": F.count(increase).over(run_window) == 0,
            "rise_rank": F.row_number().over(
                run_window.orderBy(F.desc_nulls_last(increase), "item")
            ),
        }
    )
    is_top_increase = increase.isNotNull() & (
        F.col("rise_rank") <= settings.table_length
    )
    candidates_df = recent_df.filter(
        F.col("is_fallback") | is_top_increase
    ).withColumns(
        {
            "rank": F.row_number().over(
                run_window.orderBy(F.desc_nulls_last(last_error), "item")
            ),
            "fits": F.count("*").over(run_window) <= settings.table_length,
        }
    )
    selected_df = candidates_df.filter(
        F.col("fits") | (F.col("rank") <= settings.fallback_table_length)
    )
    return _table(selected_df, ["prior_abs_err", "last_abs_err"], "is_fallback")


def error_contributor_items(scorecard_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the highest-error items whose error share exceeds their order share."""
    has_history = F.col("df_err_delta").isNotNull()
    candidates_df = scorecard_df.filter(
        LAST_MONTH.holds() & has_history & (round_for_comparison("err_ratio") > 1)
    )
    metrics = ["df_acc", "df_bias_3m", "fva_3m", "order_share_3m", "df_err_share_3m"]
    return _table(
        _top_k_by_error(candidates_df, settings.contributor_table_length), metrics
    )


def fidelity_items(
    forward_base_df: DataFrame, run_date: date, settings: Settings
) -> DataFrame:
    """Return the least stable forward forecasts per item and description, pivoted by month."""
    item_key = ["portfolio_id", "item"]
    month_cols = {f"m{offset}": offset for offset in FIDELITY_MONTHS.offsets()}
    by_description = with_month_offset(
        drop_null_items(forward_base_df), run_date
    ).groupBy(*item_key, "level7")
    changes_df = by_description.agg(
        *pivot_periods("month_offset", fidelity_gap(), month_cols)
    )
    # Drop unchanged forecasts: they add nothing to the item total and never appear in the output.
    changes_df = changes_df.withColumn("moved", row_total(month_cols)).filter(
        "moved > 0"
    )
    changes_df, total_bytes = materialize_with_metrics(
        changes_df, "fidelity", F.sum(estimate_row_bytes(changes_df))
    )

    item_bytes = F.sum(estimate_row_bytes(changes_df)).alias("bytes")
    items_df = changes_df.groupBy(*item_key).agg(
        F.sum("moved").alias("moved"), item_bytes
    )
    unstable_df = top_k(
        items_df, ["portfolio_id"], [F.desc("moved"), "item"], settings.table_length
    )
    candidates_df = changes_df.filter(F.col("moved") > settings.fidelity_min_total)

    # At a coarse report level, a few items can have an unbounded number of descriptions.
    if not (fits_in_task := fits_task(changes_df.sparkSession, total_bytes)):
        max_item_bytes = items_df.agg(F.max("bytes")).first()[0] or 0
        fits_in_task = fits_task(
            changes_df.sparkSession, max_item_bytes * settings.table_length
        )
    if fits_in_task:
        selected_df = keep_ranked_keys(candidates_df, unstable_df, item_key)
    else:
        selected_df = salted_join(
            candidates_df, unstable_df.select(*item_key), item_key, "left_semi"
        )
    order_by = [F.desc("moved"), "item", F.asc_nulls_last("level7")]
    ranked_df = with_rank(selected_df, ["portfolio_id"], order_by, fits_in_task)
    return ranked_df.select("portfolio_id", "rank", "item", "level7", *month_cols)


def _top_biased_items(
    scorecard_df: DataFrame, direction: str, settings: Settings
) -> DataFrame:
    candidates_df = _top_k_by_error(
        scorecard_df.filter(LAST_MONTH.holds()), settings.bias_pool
    )
    biased_df = candidates_df.filter(
        bias_direction("df_bias_3m", settings.item_bias_limit) == direction
    )
    return _table(
        _top_k_by_error(biased_df, settings.table_length),
        ["df_bias_3m", "df_err_share_3m"],
    )


def _top_k_by_error(scorecard_df: DataFrame, k: int) -> DataFrame:
    # Absolute error sorts the same as error share, but avoids false ties from rounding small shares.
    return top_k(
        scorecard_df,
        RUN_KEY,
        [F.desc_nulls_last(round_sum("df_abs_err_3m")), "item"],
        k,
    )


def _table(ranked_df: DataFrame, metrics: Sequence[str], *extra_cols: str) -> DataFrame:
    metric_cols = (finite_or_null(name).alias(name) for name in metrics)
    return ranked_df.select(
        "portfolio_id", "rank", "item", "brand", "level7", *metric_cols, *extra_cols
    )
