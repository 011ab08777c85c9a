"""Test that yearly brand volumes need only one scan of the extracts and a small shuffle."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.plans import scoring
from demandlens.plans.review import Review
from demandlens.settings import DEFAULT_SETTINGS
from demandlens.sources.workspace import materialize
from tests.builders import (
    RUN_DATE,
    make_conformed_extracts,
    make_extract_row,
    inputs,
    make_review,
    subscription,
    values,
)
from tests.effort import without_aqe


def capture_stored_series(review: Review, monkeypatch) -> DataFrame:
    monkeypatch.setattr(
        scoring, "materialize", materialize_spy := Mock(wraps=scoring.materialize)
    )
    review.brand_volumes()
    return materialize_spy.call_args.args[0]


def test_history_is_scanned_once_regardless_of_length(spark):
    rows = [
        make_extract_row("A", -12 * years_ago, actual=years_ago)
        for years_ago in range(1, 15)
    ]
    rows += [make_extract_row("A", -1), make_extract_row("A", 36, fcst_df=7)]
    rows.append(make_extract_row("A", 0, fcst_df=9, sales_date=None))
    extracts_df = materialize(make_conformed_extracts(spark, rows), "extracts")
    input_data = inputs(spark, subscriptions=[subscription()], brand_overrides=[])
    volumes_df = Review(
        extracts_df, input_data.subscriptions, input_data.brand_overrides, RUN_DATE
    ).brand_volumes()
    past_volumes = [(year, 2024 - year) for year in range(2010, 2025)]
    assert values(volumes_df, "calendar_year", "volume") == [
        (None, 9),
        *past_volumes,
        (2027, 7),
    ]
    assert not set(volumes_df.inputFiles()) & set(extracts_df.inputFiles())


def test_returns_in_other_series_cancel_orders_exactly(spark_without_broadcasts):
    rows = [make_extract_row("A", -1, actual=1e7 / 3)] * 4
    rows += [make_extract_row(item, -1, actual=-1e7 / 3) for item in "BCDE"]
    assert values(
        make_review(spark_without_broadcasts, rows).brand_volumes(), "volume"
    ) == [0]


def test_override_applies_only_if_all_brand_series_match_its_scope(spark):
    rows = [
        make_extract_row("A", -1, actual=1),
        make_extract_row("A", -1, actual=2, region="South", country="Zed"),
    ]
    subscriptions = [subscription(1), subscription(2, locations="North,South")]
    overrides = [{"country": "Aland", "business_unit": "Saws"}]
    review = make_review(
        spark,
        rows,
        subscriptions,
        overrides,
        replace(DEFAULT_SETTINGS, min_level5_brands=1),
    )
    volumes = values(review.brand_volumes(), "portfolio_id", "brand", "volume")
    assert volumes == [(1, "Series", 1), (2, "Brand", 3)]


def test_series_are_colocated_by_brand_except_for_hot_keys(spark, monkeypatch):
    rows = [make_extract_row(f"P{n}", -1, level5=f"Brand {n % 20}") for n in range(200)]
    rows += [make_extract_row(f"H{n}", -1, level5="Hot") for n in range(200)]
    series_df = capture_stored_series(
        make_review(without_aqe(spark), rows), monkeypatch
    )
    brands = [
        brand
        for brand, _ in set(
            series_df.select("level5", F.spark_partition_id()).collect()
        )
    ]
    assert len(brands) < 30 and brands.count("Hot") > 2


@pytest.mark.parametrize(
    ("level", "text", "volume"), [("level5", "Brand", 3), ("level7", "x", 1)]
)
def test_description_column_is_pruned_unless_used_by_a_subscription(
    spark, monkeypatch, level, text, volume
):
    rows = [
        make_extract_row("A", -1, level7="x", actual=1),
        make_extract_row("A", -1, level7="y", actual=2),
    ]
    review = make_review(
        spark, rows, [subscription(product_level=level, products=text)]
    )
    assert ("level7" in capture_stored_series(review, monkeypatch).columns) == (
        level == "level7"
    )
    assert values(review.brand_volumes(), "volume") == [volume]
