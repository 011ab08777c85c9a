"""Parse and validate the manually maintained list of portfolio report subscriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.text import empty_as_null, split_distinct_values
from demandlens.schemas import LOCATION_LEVELS, PRODUCT_LEVELS

DEFAULT_ITEM_LEVEL = "catalog_number"


def parse_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Add the parsed scope lists, the options and ``problem``, which is null for a valid row."""
    item_level = F.coalesce(empty_as_null("report_level"), F.lit(DEFAULT_ITEM_LEVEL))
    validation_error = (
        F.when(empty_as_null("dataset").isNull(), "no_dataset")
        .when(
            _is_unknown_level(F.col("location_level"), LOCATION_LEVELS),
            "bad_location_level",
        )
        .when(
            _is_unknown_level(F.col("product_level"), PRODUCT_LEVELS),
            "bad_product_level",
        )
        .when(_is_unknown_level(item_level, PRODUCT_LEVELS), "bad_report_level")
        .when(empty_as_null("locations").isNull(), "no_locations")
        .when(empty_as_null("products").isNull(), "no_products")
        .otherwise(F.col("problem") if "problem" in subscriptions.columns else None)
    )
    return subscriptions.withColumns(
        {
            "problem": validation_error,
            "location_values": split_distinct_values("locations"),
            "product_values": split_distinct_values("products"),
            "item_level": item_level,
            "converts": F.col("convert_uom").eqNullSafe(1),
        }
    )


def valid_subscriptions(parsed: DataFrame) -> DataFrame:
    """Return the parsed subscriptions that passed validation."""
    return parsed.filter(F.col("problem").isNull())


def rejected_subscriptions(parsed: DataFrame) -> DataFrame:
    """Return the parsed subscriptions that failed validation and need manual correction."""
    return parsed.filter(F.col("problem").isNotNull())


def _is_unknown_level(level: Column, valid_levels: tuple[str, ...]) -> Column:
    return level.isNull() | ~level.isin(*valid_levels)
