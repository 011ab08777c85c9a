"""Predict which overrides of the statistical forecast will increase its error.

Two features are combined as in naive Bayes: the size of the override, and the item's historical
harm rate for overrides in the same direction. Item rates are shrunk towards the brand rate, and
brand rates towards the global rate, so small samples have little influence. The model consists only
of counts, so training takes one aggregation and is deterministic.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange
from demandlens.functions.scores import abs_error
from demandlens.models.corrections import (
    BRAND_KEY,
    ITEM_KEY,
    TRAINING_MONTHS,
    join_fitted_params,
    item_cells,
)
from demandlens.operators.joins import null_safe_join
from demandlens.settings import LAST_QUARTER
from demandlens.sources.workspace import materialize

# Number of override size buckets per direction.
NUM_SIZE_BUCKETS = 10
# Number of overrides at which a group's observed rate has the same weight as its prior.
PRIOR_WEIGHT = 10


def harmful_override_model(extracts: DataFrame, run_date: date) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome of each override in the held-out months."""
    grouped = _build_override_features(extracts, run_date, TRAINING_MONTHS).groupBy(
        *ITEM_KEY, "raised", "size"
    )
    counts = grouped.agg(
        F.count("*").alias("tried"), F.count_if("harmful").alias("harmed")
    )
    counts = materialize(counts, "override-counts")

    def aggregate_counts(prefix: str, *keys: str) -> DataFrame:
        sums = (
            F.sum(col_name).alias(f"{prefix}_{col_name}")
            for col_name in ("tried", "harmed")
        )
        return counts.groupBy(*keys).agg(*sums)

    direction_rate, size_rate = _overall_harm_rates(
        aggregate_counts("size", "raised", "size")
    )
    brand_rate = _smoothed_rate(
        F.zeroifnull("brand_harmed"), F.zeroifnull("brand_tried"), direction_rate
    )
    item_rate = _smoothed_rate(
        F.zeroifnull("item_harmed"), F.zeroifnull("item_tried"), brand_rate
    )
    odds = _odds(size_rate) * _odds(item_rate) / _odds(direction_rate)

    item_key = (*ITEM_KEY, "raised")
    brand_key = (*BRAND_KEY, "raised")
    holdout = _build_override_features(extracts, run_date, LAST_QUARTER)
    holdout = join_fitted_params(
        holdout, aggregate_counts("brand", *brand_key), brand_key, "left"
    )
    holdout = null_safe_join(
        holdout, aggregate_counts("item", *item_key), item_key, "left"
    )
    return holdout.select(
        *ITEM_KEY, "month", "harmful", (1 - 1 / (1 + odds)).alias("risk")
    )


def _build_override_features(
    extracts: DataFrame, run_date: date, month_range: MonthOffsetRange
) -> DataFrame:
    item_months = item_cells(
        extracts, run_date, month_range, "actual", "l2_df", "l2_stat"
    )
    override = F.col("l2_df") - F.col("l2_stat")
    relative_size = F.try_divide(F.abs(override), F.abs("l2_df") + F.abs("l2_stat"))
    return item_months.filter(override != 0).withColumns(
        {
            "raised": override > 0,
            "size": F.least(
                F.floor(relative_size * NUM_SIZE_BUCKETS), F.lit(NUM_SIZE_BUCKETS - 1)
            ).cast("int"),
            "harmful": abs_error("l2_df") > abs_error("l2_stat"),
        }
    )


def _overall_harm_rates(counts_by_size: DataFrame) -> tuple[Column, Column]:
    """Return the global harm rates for a row's direction, and for its direction and size bucket."""
    total_counts = Counter()
    harmful_counts = Counter()
    for (
        is_increase,
        size_bucket,
        total_count,
        harmful_count,
    ) in counts_by_size.collect():
        for group in (is_increase, (is_increase, size_bucket)):
            total_counts[group] += total_count
            harmful_counts[group] += harmful_count

    def compute_rates(is_increase: bool) -> tuple[float, Column]:
        direction_rate = _smoothed_rate(
            harmful_counts[is_increase], total_counts[is_increase], 0.5
        )
        size_rates = [
            _smoothed_rate(
                harmful_counts[is_increase, s],
                total_counts[is_increase, s],
                direction_rate,
            )
            for s in range(NUM_SIZE_BUCKETS)
        ]
        return direction_rate, F.lit(size_rates)[F.col("size")]

    return tuple(
        F.when(F.col("raised"), up).otherwise(down)
        for up, down in zip(compute_rates(True), compute_rates(False))
    )


def _smoothed_rate(harmful_count, total_count, prior_rate):
    return (harmful_count + PRIOR_WEIGHT * prior_rate) / (total_count + PRIOR_WEIGHT)


def _odds(rate: Column) -> Column:
    return rate / (1 - rate)
