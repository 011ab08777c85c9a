"""Detect catalog numbers mapped to multiple values of a product level, which splits reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numbers import sum_columns
from demandlens.operators.extracts import drop_null_catalog_numbers
from demandlens.operators.joins import (
    lookup_join,
    materialize_lookup,
    with_group_totals,
)
from demandlens.schemas import PRODUCT_LEVELS

_ITEM_KEY = ["dataset", "catalog_number"]
_LEVELS_ABOVE_ITEM = PRODUCT_LEVELS[:-1]


def item_hierarchy_conflicts(extracts_df: DataFrame) -> DataFrame:
    """Return the row count, month range and orders for each conflicting level value of an item.

    Null is treated as a distinct value. ``shared_months`` counts the months in which the item also
    had another value, so it is 0 for a reclassification with no overlap. Conflicts are detected
    from the level columns alone; only the few affected items and levels are aggregated by month.
    """
    valid_df = drop_null_catalog_numbers(extracts_df)
    conflict_lookup = materialize_lookup(
        _find_conflicting_levels(valid_df), "conflicts"
    )
    level_value_expr = (
        f"elt(level_number, {', '.join(_LEVELS_ABOVE_ITEM)}) AS level_value"
    )
    conflicts_df = lookup_join(
        valid_df, conflict_lookup, _ITEM_KEY, count_keys_in=valid_df
    ).selectExpr("*", level_value_expr)

    item_level_key = [*_ITEM_KEY, "level_name"]
    monthly = conflicts_df.groupBy(*item_level_key, "level_value", "month")
    monthly = monthly.agg(F.count("*").alias("rows"), *sum_columns(["actual"]))
    monthly = with_group_totals(
        monthly, [*item_level_key, "month"], values_held=F.count("*")
    )
    return monthly.groupBy(*item_level_key, "level_value").agg(
        F.sum("rows").alias("row_count"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_if(F.col("values_held") > 1).cast("int").alias("shared_months"),
        *sum_columns(["actual"]),
    )


def _find_conflicting_levels(df: DataFrame) -> DataFrame:
    # Wrap values in a struct so that min and max do not ignore nulls.
    conflict_flags = (
        F.min(F.struct(level)) != F.max(F.struct(level)) for level in _LEVELS_ABOVE_ITEM
    )
    mappings_df = df.select(*_ITEM_KEY, *_LEVELS_ABOVE_ITEM).distinct()
    items_df = mappings_df.groupBy(*_ITEM_KEY).agg(
        F.array(*conflict_flags).alias("levels")
    )
    levels_df = items_df.select(
        *_ITEM_KEY, F.posexplode("levels").alias("position", "varies")
    )
    return levels_df.filter("varies").select(
        *_ITEM_KEY,
        (F.col("position") + 1).alias("level_number"),
        F.lit(list(_LEVELS_ABOVE_ITEM))[F.col("position")].alias("level_name"),
    )
