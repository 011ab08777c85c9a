"""Tests that long scope lists cause no unnecessary broadcasts or shuffles."""

from unittest.mock import Mock

from demandlens.operators import joins
from demandlens.operators.portfolios import Portfolios
from demandlens.operators.sizes import BROADCAST_LIMIT_SETTING
from demandlens.plans import scoring
from tests.builders import (
    make_conformed_extracts,
    make_extract_row,
    inputs,
    make_review,
    subscription,
    values,
)


def make_portfolios(spark, subscriptions) -> Portfolios:
    return Portfolios.from_subscriptions(
        inputs(spark, subscriptions=subscriptions).subscriptions
    )


def test_locations_are_broadcast_once_for_all_products(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "20000")
    scope_list = ",".join(f"N{n}" for n in range(100))
    subscriptions = [
        subscription(
            product_level="catalog_number", products=scope_list, locations=scope_list
        )
    ]
    rows = [
        make_extract_row("N1", -1, region="N2"),
        make_extract_row("N3", -1),
        make_extract_row("A", -1, region="N2"),
    ]
    portfolios = make_portfolios(session, subscriptions)
    assert portfolios.small
    assert values(
        portfolios.assign(make_conformed_extracts(session, rows)), "item"
    ) == ["N1"]


def test_rows_are_shuffled_only_for_matching_product_levels(
    spark_without_broadcasts, monkeypatch
):
    product_by_level = {
        "franchise": "Tools",
        "level5": "Other",
        "level6": "Other",
        "catalog_number": "P1",
    }
    subscriptions = [
        subscription(portfolio_id, product_level=level, products=product)
        for portfolio_id, (level, product) in enumerate(product_by_level.items())
    ]
    extracts_df = make_conformed_extracts(
        spark_without_broadcasts, [make_extract_row(f"P{n}", -1) for n in range(100)]
    )
    monkeypatch.setattr(joins, "salted_join", join_spy := Mock(wraps=joins.salted_join))
    pairs_df = make_portfolios(spark_without_broadcasts, subscriptions).pair(
        extracts_df
    )
    assert values(pairs_df, "portfolio_id") == [0] * 100 + [3]
    assert join_spy.call_args.args[0].count() < 110


def test_subscriptions_with_duplicate_or_null_ids_keep_their_scopes(spark):
    subscriptions = [
        subscription(1),
        subscription(1, locations="South"),
        subscription(None),
    ]
    extracts_df = make_conformed_extracts(
        spark, [make_extract_row("A", -1), make_extract_row("B", -1, region="South")]
    )
    scoped_df = make_portfolios(spark, subscriptions).assign(extracts_df)
    assert values(scoped_df, "portfolio_id", "item") == [
        (None, "A"),
        (1, "A"),
        (1, "B"),
    ]


def test_short_lists_are_broadcast_when_another_level_exceeds_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "2000")
    product_list = ",".join(f"P{n}" for n in range(98, 200))
    subscriptions = [
        subscription(1),
        subscription(2, product_level="catalog_number", products=product_list),
    ]
    in_scope_rows = [make_extract_row(f"P{n}", -1) for n in range(100)]
    extracts_df = make_conformed_extracts(
        session, [*in_scope_rows, make_extract_row("Unlisted", -1, franchise="Toys")]
    )
    monkeypatch.setattr(joins, "salted_join", join_spy := Mock(wraps=joins.salted_join))
    portfolios = make_portfolios(session, subscriptions)
    assert values(portfolios.pair(extracts_df), "portfolio_id") == [1] * 100 + [2] * 2
    assert join_spy.call_args.args[0].count() < 20

    scope_flags = values(
        portfolios.pair(extracts_df, keep_unmatched=True), "catalog_number", "in_scope"
    )
    assert ("Unlisted", False) in scope_flags and sum(
        in_scope for _, in_scope in scope_flags
    ) == 102


def test_yearly_volumes_are_aggregated_without_series_string_columns(
    spark_without_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        scoring, "materialize", materialize_spy := Mock(wraps=scoring.materialize)
    )
    rows = [
        make_extract_row(item, offset, actual=1)
        for item in "AB"
        for offset in range(-10, 0)
    ]
    volumes_df = make_review(spark_without_broadcasts, rows).brand_volumes()
    assert values(volumes_df, "calendar_year", "volume") == [(2023, 4), (2024, 16)]
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [2]
