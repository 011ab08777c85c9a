"""Column sets and the declared schemas of all input tables.

Two forecasts are compared throughout: ``stat``, the statistical baseline, and ``df``, the planners'
final demand forecast. The prefixes ``l0``, ``l1`` and ``l2`` denote a forecast at a lag of 0, 1 and
2 months, and ``fcst`` denotes its current version. ``actual`` is the quantity ordered.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOCATION_LEVELS = ("selling_division", "area", "group_region", "region", "country")
PRODUCT_LEVELS = (
    "business_sector",
    "business_unit",
    "franchise",
    "product_line",
    "level5",
    "level6",
    "level7",
    "catalog_number",
)
LEVELS = (*LOCATION_LEVELS, *PRODUCT_LEVELS)
ITEM_IDS = ("item_id", "global_item_id")
STAR_KEYS = ("item_key", "location_key", "matrix_key")

QUANTITIES = (
    "actual",
    "l0_df",
    "l1_df",
    "l2_df",
    "l2_stat",
    "fcst_df",
    "fcst_stat",
    "fcst_stat_prelim",
)
MEASURES = ("asp", "actual", "actual_value", *QUANTITIES[1:], "fcst_df_value")
REVIEWED_MEASURES = (*QUANTITIES, "fcst_df_value")
NUMERIC_COLUMNS = ("uom", *MEASURES)

EXTRACT_COLUMNS = ("dataset", *LEVELS, "month", *NUMERIC_COLUMNS)

ITEM_TABLES = (
    "negative_fva_items",
    "over_forecast_items",
    "under_forecast_items",
    "error_increase_items",
    "error_contributor_items",
    "fidelity_items",
)
REPORT_TABLES = ("growth_outliers", *ITEM_TABLES)
BRAND_SUMMARIES = (
    "growth_shift_brands",
    "negative_fva_brands",
    "error_contributor_brands",
    "over_forecast_brands",
    "under_forecast_brands",
)
LISTS = (*REPORT_TABLES, *BRAND_SUMMARIES)

# Maps extract column names to their headers in the source planning system.
SOURCE_NAMES = {
    "selling_division": "Selling Division",
    "area": "Area",
    "group_region": "Group Region",
    "region": "Region",
    "country": "Country",
    "business_sector": "Business Sector",
    "business_unit": "Business Unit",
    "franchise": "Franchise",
    "product_line": "Product Line",
    "level5": "Level 5",
    "level6": "Level 6",
    "level7": "Level 7",
    "catalog_number": "CatalogNumber",
    "sales_date": "SALES_DATE",
    "uom": "UOM",
    "asp": "`L0 ASP",
    "actual": "`Act Orders",
    "actual_value": "Act Orders Val",
    "l0_df": "L0 DF",
    "l1_df": "L1 DF",
    "l2_df": "L2 DF",
    "l2_stat": "L2 Stat",
    "fcst_df": "`Fcst DF",
    "fcst_stat": "`Fcst Stat",
    "fcst_stat_prelim": "`Fcst Stat Prelim",
    "fcst_df_value": "Fcst DF Val",
}

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(*groups: tuple) -> StructType:
    """Build a schema from ``(data_type, *column_names)`` tuples."""
    return StructType(
        [StructField(name, dtype) for dtype, *names in groups for name in names]
    )


WAREHOUSE_FACTS = _build_schema(
    (_LONG, *STAR_KEYS),
    (_TIMESTAMP_NTZ, "sales_date"),
    (_DOUBLE, *MEASURES),
    (_TIMESTAMP_NTZ, "loaded_at"),
)
DIM_PRODUCT = _build_schema(
    (_LONG, "item_key", *ITEM_IDS), (_STRING, *PRODUCT_LEVELS), (_DOUBLE, "uom")
)
DIM_LOCATION = _build_schema((_LONG, "location_key"), (_STRING, *LOCATION_LEVELS))
DIM_MATRIX = _build_schema((_LONG, "matrix_key", "item_key", "location_key"))
EXTRACT_SPECS = _build_schema(
    (_STRING, "dataset", "location_level"),
    (ArrayType(_STRING), "locations", "franchises"),
    (DateType(), "start_date", "end_date"),
)
DEMAND_EXTRACTS = _build_schema(
    (_STRING, "dataset", *LEVELS),
    (_TIMESTAMP_NTZ, "sales_date"),
    (_DOUBLE, *NUMERIC_COLUMNS),
)
EXTRACT_CSV_LINES = _build_schema(
    (_STRING, "file_name"), (_LONG, "line_no"), (_STRING, "line_text")
)
SUBSCRIPTIONS = _build_schema(
    (_LONG, "portfolio_id"),
    (
        _STRING,
        "sheet_name",
        "dataset",
        "location_level",
        "locations",
        "product_level",
        "products",
    ),
    (_INT, "convert_uom"),
    (_STRING, "report_level", "planner", "modeller"),
)
BRAND_OVERRIDES = _build_schema((_STRING, "country", "business_unit"))
ITEM_HISTORY = _build_schema(
    (_LONG, "portfolio_id"),
    (_TIMESTAMP_NTZ, "sales_date"),
    (_STRING, "franchise", "item", "level7", "brand"),
    (_DOUBLE, "actual", "l2_df", "l2_stat"),
    (FloatType(), "fcst_df", "fcst_stat"),
    (_STRING, "country"),
)
REPORT_INTERACTIONS = _build_schema(
    (_LONG, "event_id"),
    (_TIMESTAMP_NTZ, "ts"),
    (_STRING, "event_type", "catalog_number", "title", "section_name"),
    (_INT, "click_x"),
)

# Sentinel type for partition columns, whose values can be read as any declared type.
PARTITION_COLUMN_TYPE = "folder name"

# Stored types that the Parquet reader converts losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"int"},
    "double": {"float", "int"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def find_schema_mismatches(
    dtypes: Mapping[str, str] | None, schema: StructType
) -> list[str]:
    """Return an error for each schema column that is missing or has a wrong type in ``dtypes``."""
    if dtypes is None:
        return ["it is not a Parquet file"]
    mismatches = []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = dtypes.get(field.name)
        if actual is None:
            mismatches.append(f"column {field.name} is missing")
        elif actual not in {
            expected,
            PARTITION_COLUMN_TYPE,
            *_COMPATIBLE_TYPES.get(expected, ()),
        }:
            mismatches.append(f"column {field.name} is {actual}, not {expected}")
    return mismatches


def check_schema(
    dtypes: Mapping[str, str] | None, schema: StructType, source: str
) -> None:
    """Raise a ``SchemaError`` listing missing or mistyped columns. Extra columns are allowed."""
    if mismatches := find_schema_mismatches(dtypes, schema):
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
