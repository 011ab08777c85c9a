"""Clean, filter, aggregate and profile demand extracts."""

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.months import MonthOffsetRange, truncate_to_month
from demandlens.functions.numbers import any_of, finite_or_null, sum_columns
from demandlens.functions.text import is_one_of
from demandlens.operators.bloom import build_bloom_filters
from demandlens.operators.joins import MAX_LISTED_VALUES
from demandlens.operators.periods import filter_month_range, with_month_offset
from demandlens.operators.ranking import top_k
from demandlens.operators.subscriptions import parse_subscriptions, valid_subscriptions
from demandlens.parallel import run_in_parallel
from demandlens.schemas import LOCATION_LEVELS, NUMERIC_COLUMNS, PRODUCT_LEVELS

_FILTER_DIMENSIONS = {
    "dataset": ("dataset",),
    "location": LOCATION_LEVELS,
    "product": PRODUCT_LEVELS,
}


def conform(df: DataFrame) -> DataFrame:
    """Add ``month`` and replace NaN and infinite values in numeric extract columns with null.

    ``sales_date`` is kept so that downstream month filters can still be pushed down to the scan.
    """
    cleaned_cols = {
        name: finite_or_null(name) for name in NUMERIC_COLUMNS if name in df.columns
    }
    return df.withColumns({"month": truncate_to_month("sales_date"), **cleaned_cols})


def filter_subscribed_rows(
    extracts_df: DataFrame, subscriptions_df: DataFrame
) -> DataFrame:
    """Prefilter extracts at scan time, dropping rows that cannot match any subscription.

    Dataset, location and product are filtered independently. A dimension with few subscribed values
    uses predicate pushdown, so a run for a few portfolios reads little more than their rows. A
    dimension with many values uses one Bloom filter per level, applied before any shuffle. Either
    way, the join that assigns rows to portfolios is exact.
    """
    dimension_structs = (
        f"struct('{dim}' AS side, {dim}_level AS level, {dim}_values AS list)"
        for dim in _FILTER_DIMENSIONS
    )
    valid_df = valid_subscriptions(parse_subscriptions(subscriptions_df))
    subscribed_df = (
        valid_df.withColumns(
            {"dataset_level": F.lit("dataset"), "dataset_values": F.array("dataset")}
        )
        .selectExpr("dataset", f"inline(array({', '.join(dimension_structs)}))")
        .selectExpr("dataset", "side", "level", "explode(list) AS value")
    )

    def collect_filter_values() -> list:
        values_df = subscribed_df.drop("dataset").distinct()
        return top_k(
            values_df, ["side"], ["level", "value"], MAX_LISTED_VALUES + 1
        ).collect()

    value_rows, bloom_filters = run_in_parallel(
        extracts_df.sparkSession,
        collect_filter_values,
        lambda: build_bloom_filters(subscribed_df, "level", "dataset", "value"),
    )
    values_by_dimension = defaultdict(lambda: defaultdict(list))
    for dimension, level, value, _ in value_rows:
        values_by_dimension[dimension][level].append(value)
    for dimension, levels in _FILTER_DIMENSIONS.items():
        if sum(map(len, values_by_dimension[dimension].values())) <= MAX_LISTED_VALUES:
            predicates = [
                is_one_of(*level_values)
                for level_values in values_by_dimension[dimension].items()
            ]
        else:
            predicates = [
                bloom_filters[name].may_hold("dataset", name)
                for name in levels
                if name in bloom_filters
            ]
        extracts_df = extracts_df.filter(any_of(predicates))
    return extracts_df


def aggregate_by_month(
    extracts_df: DataFrame,
    run_date: date,
    month_range: MonthOffsetRange,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``keys`` and month, treating nulls as 0, and add ``month_offset``."""
    monthly_df = (
        filter_month_range(extracts_df, run_date, month_range)
        .groupBy(*keys, "month")
        .agg(*sum_columns(measures))
    )
    return with_month_offset(monthly_df, run_date)


def drop_null_catalog_numbers(extracts_df: DataFrame) -> DataFrame:
    """Drop rows with a null catalog number."""
    return extracts_df.filter(F.col("catalog_number").isNotNull())


def summarize_months(extracts_df: DataFrame) -> DataFrame:
    """Count rows and catalog numbers and sum orders and forecast per dataset and month."""
    return extracts_df.groupBy("dataset", "month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("catalog_number").alias("catalog_numbers"),
        *sum_columns(["actual", "fcst_df"]),
    )


def quality_profile(raw_extracts_df: DataFrame) -> DataFrame:
    """Count null, non-finite, zero and negative values for each dataset and numeric column.

    All columns are profiled in a single pass, and only the aggregated result is unpivoted.
    """

    def profile_column(col_name: str) -> Column:
        value = F.col(col_name)
        finite_value = finite_or_null(col_name)
        date_if_finite = F.when(finite_value.isNotNull(), F.col("sales_date"))
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(F.abs(value) >= math.inf).alias("nonfinite_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.count_if(finite_value < 0).alias("negative_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            truncate_to_month(F.min(date_if_finite)).alias("first_month"),
            truncate_to_month(F.max(date_if_finite)).alias("last_month"),
        )

    profiles_df = raw_extracts_df.groupBy("dataset").agg(
        F.array(*map(profile_column, NUMERIC_COLUMNS)).alias("columns")
    )
    return profiles_df.select("dataset", F.inline("columns"))
