"""Tests for input schema validation, subscription sheets and CSV extract parsing."""

import csv
import io

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlens import schemas
from demandlens.schemas import LEVELS, SchemaError
from demandlens.sources.csv_extracts import (
    validate_lines,
    read_csv_lines,
    parse_valid_lines,
)
from demandlens.sources.inputs import (
    Inputs,
    read_extract_files,
    read_subscription_sheets,
)
from tests.builders import (
    make_arrow_table,
    make_extract_row,
    frame,
    month,
    subscription,
    values,
)


def make_csv_line(first_field="x", sales_date="2024-08-31", numeric_field="1.5"):
    return ",".join(
        [first_field, *["level"] * 12, sales_date, numeric_field, *[""] * 11]
    )


def make_numbered_lines(spark, lines):
    return frame(
        spark,
        schemas.EXTRACT_CSV_LINES,
        [("f", n, line) for n, line in enumerate(lines, 1)],
    )


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    extracts_df = frame(spark, schemas.DEMAND_EXTRACTS, [{}])
    extracts_df = extracts_df.drop("level7").withColumn("uom", F.lit("1"))
    extracts_df.write.parquet(f"{tmp_path}/demand_extracts.parquet")
    expected_error = "level7 is missing; column uom is string, not double"
    with pytest.raises(SchemaError, match=expected_error):
        Inputs(spark, str(tmp_path)).check("demand_extracts")
    with pytest.raises(SchemaError, match=expected_error):
        Inputs(spark, demand_extracts=extracts_df)


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    column_overrides = {
        "fcst_df": F.lit(2.5).cast("float"),
        "sales_date": F.lit(month(0)),
        "note": F.lit(""),
    }
    extracts_df = frame(spark, schemas.DEMAND_EXTRACTS, [{}]).withColumns(
        column_overrides
    )
    extracts_df.write.parquet(f"{tmp_path}/demand_extracts.parquet")
    result_df = Inputs(spark, str(tmp_path)).demand_extracts
    assert result_df.schema == schemas.DEMAND_EXTRACTS
    assert (result_df.first().fcst_df, result_df.first().sales_date.date()) == (
        2.5,
        month(0),
    )


def test_read_extract_files_maps_columns_and_derives_dataset_from_filename(
    spark, tmp_path
):
    column_mapping = {"actual": "`Orders (p.m.)", "catalog_number": "Catalog No"}
    rows = [make_extract_row("A", 0, actual=5)]
    table = make_arrow_table(schemas.DEMAND_EXTRACTS, rows).drop_columns("dataset")
    for dataset in ("Ward É+1", "v1.2"):
        pq.write_table(
            table.rename_columns(column_mapping), tmp_path / f"{dataset}.parquet"
        )
    result_df = read_extract_files(spark, str(tmp_path), column_mapping)
    assert values(result_df, "dataset", "catalog_number", "actual") == [
        ("Ward É+1", "A", 5),
        ("v1.2", "A", 5),
    ]
    with pytest.raises(SchemaError, match="actual is missing"):
        read_extract_files(spark, str(tmp_path), {"catalog_number": "Catalog No"})


def test_subscription_sheet_columns_are_resolved_by_header(spark, tmp_path):
    with open(tmp_path / "sheet.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, schemas.SUBSCRIPTIONS.names[::-1])
        writer.writeheader()
        writer.writerow(subscription(7, products='Tools, 3/8" bits', convert_uom=1))
    sheets_df = read_subscription_sheets(spark, str(tmp_path))
    assert values(sheets_df, "portfolio_id", "products", "convert_uom") == [
        (7, 'Tools, 3/8" bits', 1)
    ]


def test_long_csv_field_is_not_truncated(spark):
    lines_df = make_numbered_lines(
        spark, ["header", make_csv_line('"' + 'a,""' * 200_000 + '"')]
    )
    assert (
        parse_valid_lines(validate_lines(lines_df)).first().selling_division
        == 'a,"' * 200_000
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a,"\\ #\té\U0001f600', max_size=4)] * 13),
        min_size=10,
        max_size=20,
    )
)
def test_text_fields_round_trip_through_csv(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([*row, "2024-08-01", *[1] * 12] for row in rows)
    parsed_df = parse_valid_lines(
        validate_lines(
            make_numbered_lines(spark, ["header", *buffer.getvalue().splitlines()])
        )
    )
    assert [
        tuple(text or "" for text in row) for row in parsed_df.select(*LEVELS).collect()
    ] == rows


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 500)]
    for name in ("a b+é.csv", "c.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_df = read_csv_lines(session, str(tmp_path))
    assert values(lines_df, *lines_df.columns) == [
        (name, n, line)
        for name in ("a b+é.csv", "c.csv")
        for n, line in enumerate(lines, 1)
    ]
