"""Tests that schema errors during ingestion identify the file and the missing column."""

import csv

import pyarrow.parquet as pq
import pytest

from demandlens import schemas
from demandlens.schemas import SchemaError
from demandlens.sources.inputs import Inputs, read_subscription_sheets
from tests.builders import (
    make_arrow_table,
    make_extract_row,
    inputs,
    month,
    subscription,
    values,
)


def write_csv(path, columns, rows) -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_source_file(path, item: str, *drop_columns: str) -> None:
    table = make_arrow_table(schemas.DEMAND_EXTRACTS, [make_extract_row(item, 0)])
    pq.write_table(
        table.rename_columns(schemas.SOURCE_NAMES).drop(["dataset", *drop_columns]),
        path,
    )


def test_reports_missing_column_in_subscription_sheet(spark, tmp_path):
    write_csv(tmp_path / "a.csv", schemas.SUBSCRIPTIONS.names, [subscription(1)])
    write_csv(tmp_path / "b.csv", schemas.SUBSCRIPTIONS.names[:-1], [subscription(2)])
    with pytest.raises(SchemaError, match="b.csv: column modeller is missing"):
        read_subscription_sheets(spark, str(tmp_path))


def test_reports_missing_column_in_later_parquet_file(spark, tmp_path):
    table = make_arrow_table(schemas.DEMAND_EXTRACTS, [{}])
    input_dir = tmp_path / "demand_extracts.parquet"
    input_dir.mkdir()
    pq.write_table(table, input_dir / "1.parquet")
    pq.write_table(table.drop("actual"), input_dir / "2.parquet")
    with pytest.raises(SchemaError, match="2.parquet: column actual is missing"):
        Inputs(spark, str(tmp_path)).check("demand_extracts")
