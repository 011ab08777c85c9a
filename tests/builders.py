"""Builders for small test input tables. All names and addresses are fictional."""

from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandlens.functions.months import month_start
from demandlens.operators.extracts import conform
from demandlens.plans.review import Review
from demandlens.settings import DEFAULT_SETTINGS, Settings
from demandlens.sources.inputs import Inputs

RUN_DATE = date(2024, 9, 16)


def month(offset: int) -> date:
    """Return the first day of the month that is ``offset`` months from the run month."""
    return month_start(RUN_DATE, offset)


def month_timestamp(offset: int) -> datetime:
    return datetime.combine(month(offset), datetime.min.time())


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def inputs(spark: SparkSession, **tables: Iterable[dict]) -> Inputs:
    """Build ``Inputs`` from the rows given for each table."""
    dataframes = {
        name: frame(spark, getattr(Inputs, name).schema, rows)
        for name, rows in tables.items()
    }
    return Inputs(spark, **dataframes)


def make_extract_row(item: str | None, offset: int, **columns) -> dict:
    """Build an extract row that is in scope for the default ``subscription``."""
    return {
        "dataset": "main",
        "region": "North",
        "country": "Aland",
        "business_unit": "Saws",
        "franchise": "Tools",
        "level5": "Brand",
        "level6": "Series",
        "level7": f"About {item}",
        "catalog_number": item,
        "sales_date": month_timestamp(offset),
        "uom": 1.0,
        **columns,
    }


def make_conformed_extracts(spark: SparkSession, extracts: Iterable[dict]) -> DataFrame:
    return conform(inputs(spark, demand_extracts=extracts).demand_extracts)


def subscription(portfolio_id: int = 1, **columns) -> dict:
    return {
        "portfolio_id": portfolio_id,
        "sheet_name": "planners",
        "dataset": "main",
        "location_level": "region",
        "locations": "North",
        "product_level": "franchise",
        "products": "Tools",
        **columns,
    }


def make_fact_row(offset: int, actual: float | None, **columns) -> dict:
    """Build a warehouse fact row whose foreign keys match ``STAR_DIMENSIONS``."""
    foreign_keys = {"item_key": 1, "location_key": 1, "matrix_key": 1}
    dates = {"sales_date": month_timestamp(offset), "loaded_at": month_timestamp(0)}
    return {**foreign_keys, **dates, "actual": actual, **columns}


STAR_DIMENSIONS = {
    "dim_product": [
        {"item_key": 1, "franchise": "Tools", "catalog_number": "A"},
        {"item_key": 2, "franchise": "Tools", "catalog_number": "B"},
    ],
    "dim_location": [{"location_key": 1, "region": "North"}],
    "dim_matrix": [{"matrix_key": 1}],
    "extract_specs": [
        {
            "dataset": "main",
            "location_level": "region",
            "locations": ["North"],
            "franchises": ["Tools"],
            "start_date": month(-12),
            "end_date": month(12),
        }
    ],
}


def make_interaction(event_id: int, ts: str, **columns) -> dict:
    """Build a report interaction. Defaults to a copy event, which is always logged."""
    defaults = {"event_type": "copy", "title": "North - Tools", "section_name": "FVA"}
    return {
        "event_id": event_id,
        "ts": datetime.fromisoformat(ts),
        **defaults,
        **columns,
    }


def make_review(
    spark: SparkSession,
    extracts: Iterable[dict],
    subscriptions: Iterable[dict] = (subscription(),),
    overrides: Iterable[dict] = (),
    settings: Settings = DEFAULT_SETTINGS,
    kind: type[Review] = Review,
) -> Review:
    review_inputs = inputs(
        spark, subscriptions=subscriptions, brand_overrides=overrides
    )
    tables = (
        make_conformed_extracts(spark, extracts),
        review_inputs.subscriptions,
        review_inputs.brand_overrides,
    )
    return kind(*tables, RUN_DATE, settings)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]
