"""Edge case tests for column expressions."""

import json
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlens.functions import months, numbers, records, scores, text
from demandlens.settings import DEFAULT_SETTINGS
from tests.brute_force import percent, shown
from tests.builders import frame

INF = math.inf


def evaluate_expression(spark, expression, schema, rows):
    return [
        value for (value,) in frame(spark, schema, rows).select(expression).collect()
    ]


def assert_cases(spark, expression, schema, cases):
    assert evaluate_expression(spark, expression, schema, cases) == [
        case[-1] for case in cases
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_preserves_infinities_and_never_returns_nan(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = [
        (1.0, 4.0, 0.25),
        (2.0, 0.0, INF),
        (2.0, -0.0, INF),
        (-2.0, 0.0, -INF),
        (0.0, 0.0, None),
        (INF, INF, None),
        (1.0, INF, 0.0),
        (1.0, None, None),
        (None, 0.0, None),
    ]
    assert_cases(session, numbers.ratio("n", "d"), "n double, d double", cases)


def test_missing_values(spark):
    rows = [(-1.5,), (math.nan,), (INF,), (-INF,), (None,)]
    assert evaluate_expression(
        spark, numbers.finite_or_null("x"), "x double", rows
    ) == [-1.5, None, None, None, None]
    assert evaluate_expression(spark, numbers.fill_missing("x"), "x double", rows) == [
        -1.5,
        0,
        0,
        0,
        0,
    ]
    floor_cases = [(-1.0, 0.0), (-INF, 0.0), (2.0, 2.0), (None, None)]
    assert_cases(spark, numbers.floor_at_zero(F.col("x")), "x double", floor_cases)
    total_cases = [(1, 2, 3), (None, 2, 2), (None, None, 0)]
    assert_cases(spark, numbers.row_total(["a", "b"]), "a int, b int", total_cases)


def test_thresholds_ignore_floating_point_noise(spark):
    class_cases = [
        (0.4 + 1e-12, "X"),
        (-3.0, "X"),
        (0.41, "Y"),
        (1 + 1e-12, "Y"),
        (1.01, "Z"),
        (None, "Z"),
    ]
    assert_cases(
        spark, scores.xyz_class("cv", DEFAULT_SETTINGS), "cv double", class_cases
    )
    direction_cases = [
        (0.05 + 1e-12, None),
        (0.051, "under"),
        (-0.05, None),
        (-INF, "over"),
        (None, None),
    ]
    assert_cases(
        spark, scores.bias_direction("bias", 0.05), "bias double", direction_cases
    )


def test_month_arithmetic_crosses_years():
    assert months.month_start(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert months.month_start(date(2024, 12, 31), 13) == date(2026, 1, 1)
    assert months.month_range(date(2023, 12, 9), date(2024, 1, 2)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


def test_months_do_not_depend_on_time_zone(either_spark):
    month = months.truncate_to_month("ts")
    month_fields = F.struct(
        month, months.month_label(month), months.month_offset(month, date(2024, 9, 16))
    )
    cases = [
        (datetime(2024, 8, 31, 23, 59, 59, 999999), (date(2024, 8, 1), "Aug-24", -1)),
        (datetime(2024, 9, 1), (date(2024, 9, 1), "Sep-24", 0)),
        (datetime(2009, 1, 1), (date(2009, 1, 1), "Jan-09", -188)),
    ]
    assert_cases(either_spark, month_fields, "ts timestamp_ntz", cases)


def test_lists_are_split_without_trimming(spark):
    cases = [("b, a,b,,", ["b", " a", ""]), (" ", [" "]), ("", []), (None, [])]
    assert_cases(spark, text.split_distinct_values("t"), "t string", cases)


def test_scope_label_truncates_only_long_lists(spark):
    max_length_label = "a,b,c,d," + "\U0001f600" * 47
    cases = [
        (max_length_label, max_length_label),
        (max_length_label + "!", "a,b,c,d"),
        ("x" * 60 + ", y", "x" * 60 + ", y"),
    ]
    assert_cases(spark, text.scope_label("t", 55, 4), "t string", cases)


def test_number_formatting_rounds_half_to_even_and_preserves_sign(spark):
    number_cases = [
        (2.5, "2"),
        (3.5, "4"),
        (12345.6, "12,346"),
        (-0.4, "-0"),
        (-1e-12, "0"),
        (INF, None),
    ]
    assert_cases(spark, text.number_text("x"), "x double", number_cases)
    percent_cases = [
        (0.0625, "6.2%"),
        (0.0015, "0.2%"),
        (12.5, "1250.0%"),
        (-0.0001, "-0.0%"),
        (None, None),
    ]
    assert_cases(spark, text.percent_text("x"), "x double", percent_cases)
    grouped_cases = [(-12.5, "-1,250.0%"), (33554.4325, "3,355,443.2%")]
    assert_cases(spark, text.percent_text("x", grouped=True), "x double", grouped_cases)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.integers(-(10**8), 10**8).map(lambda n: n / 2000), min_size=50, max_size=100
    )
)
def test_number_formatting_matches_decimal_arithmetic(spark, amounts):
    formatted = F.array(text.number_text("x"), text.percent_text("x", grouped=True))
    assert_cases(
        spark,
        formatted,
        "x double",
        [(x, [shown(x), percent(x, commas=",")]) for x in amounts],
    )


def test_records_are_sorted_and_serialised_with_explicit_nulls(spark):
    df = frame(spark, "rank int, name string", [(10, 'é"'), (9, None)])
    sorted_records = records.collect_sorted_records(
        records.with_sort_keys(["rank"], ["name", "rank"])
    )
    json_text = df.agg(records.to_json_string(sorted_records)).first()[0]
    assert json.loads(json_text) == [
        {"name": None, "rank": 9},
        {"name": 'é"', "rank": 10},
    ]
