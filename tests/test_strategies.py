"""Tests that size-based optimizations and shared computation do not change results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from demandlens.operators import exceptions, joins, portfolios, routes, selection
from demandlens.operators.sizes import DOCUMENT_LIMIT_SETTING, GROUP_LIMIT_SETTING
from demandlens.parallel import run_in_parallel
from demandlens.plans.review import Review, FullReview
from demandlens.plans.scoring import ItemScoring
from demandlens.queries.common import read_review_inputs, read_scopes
from demandlens.settings import DEFAULT_SETTINGS
from tests.builders import (
    RUN_DATE,
    make_conformed_extracts,
    make_extract_row,
    inputs,
    month,
    make_review,
    subscription,
    values,
)
from tests.compare import assert_same_rows, collect_dicts

# The limit is low enough that most portfolios exclude items, and the excluded items vary by run.
FEW_ITEMS_SETTINGS = replace(DEFAULT_SETTINGS, scored_items=4)


def collect_review_results(
    spark, input_dir: str, review_cls: type[Review] = Review
) -> list[list[dict]]:
    review = review_cls(
        *read_review_inputs(spark, input_dir), RUN_DATE, FEW_ITEMS_SETTINGS
    )
    return run_in_parallel(
        spark,
        lambda: collect_dicts(review.item_month_metrics()),
        lambda: collect_dicts(review.brand_scorecard()),
        lambda: collect_dicts(review.brand_volumes()),
        lambda: collect_dicts(review.ranked_list("fidelity_items")),
    )


@pytest.fixture(scope="module")
def with_every_short_cut(spark, awkward_tables):
    results = collect_review_results(spark, awkward_tables)
    assert all(results)
    return results


@pytest.mark.parametrize(
    "too_large",
    [
        pytest.param([(portfolios, "fits_broadcast")], id="scope lists"),
        pytest.param([(selection, "fits_broadcast")], id="top items"),
        pytest.param(
            [(selection, "fits_task"), (exceptions, "fits_task")], id="one portfolio"
        ),
    ],
)
def test_disabling_an_optimization_does_not_change_results(
    spark, awkward_tables, with_every_short_cut, monkeypatch, too_large
):
    for module, check_name in too_large:
        monkeypatch.setattr(module, check_name, lambda *_: False)
    for result, expected in zip(
        collect_review_results(spark, awkward_tables, FullReview), with_every_short_cut
    ):
        assert_same_rows(result, expected)


def test_batch_scoring_matches_individual_runs(spark, awkward_tables):
    def collect_history(*run_dates):
        tables = read_review_inputs(spark, awkward_tables)
        return collect_dicts(
            ItemScoring(*tables, run_dates, FEW_ITEMS_SETTINGS).history_slice()
        )

    assert_same_rows(
        collect_history(month(-5), RUN_DATE),
        collect_history(month(-5)) + collect_history(RUN_DATE),
    )


def test_scopes_are_exact_under_hash_collisions(spark, awkward_tables, monkeypatch):
    extracts_df, scopes = read_scopes(spark, awkward_tables)
    expected = values(scopes.assign(extracts_df), "portfolio_id", "item", "month")
    monkeypatch.setattr(
        portfolios, "_product_key", lambda position, _: f"bigint({position})"
    )
    assert (
        values(scopes.assign(extracts_df), "portfolio_id", "item", "month")
        == expected
        != []
    )


def test_routes_distinguish_rows_by_null_position(spark_without_broadcasts):
    session = spark_without_broadcasts
    rows = [
        make_extract_row("A", -1, region="x", country=None),
        make_extract_row("B", -1, region=None, country="x"),
    ]
    levels = {1: "region", 2: "country"}
    subscriptions = [
        subscription(n, locations="x", location_level=level)
        for n, level in levels.items()
    ]
    tables = inputs(session, subscriptions=subscriptions)
    scopes = portfolios.Portfolios.from_subscriptions(tables.subscriptions)
    scoped_df = scopes.assign(make_conformed_extracts(session, rows))
    assert values(scoped_df, "portfolio_id", "item") == [(1, "A"), (2, "B")]


@pytest.mark.parametrize("listed_hashes", [0, 1000])
def test_routes_are_exact_under_hash_collisions(
    spark_without_broadcasts, monkeypatch, listed_hashes
):
    monkeypatch.setattr(
        routes, "_fingerprint", lambda _: F.length("dataset").cast("bigint")
    )
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", listed_hashes)
    rows = [
        make_extract_row("A", -1, level7=text, actual=n)
        for n, text in enumerate([None, "", "null"])
    ]
    rows.append(make_extract_row("A", -1, region="South", actual=100))
    base_df = make_review(spark_without_broadcasts, rows).base()
    assert values(base_df, "level7", "actual") == [(None, 0), ("", 1), ("null", 2)]


def test_descriptions_with_colliding_hashes_are_not_merged(spark_without_broadcasts):
    # These synthetic descriptions are crafted to produce a hash collision.
    fragments = {1: ("0000a0xE", "0D25N60y"), 10: ("00001G00", "X0000av0")}
    descriptions = {
        n: "".join(fragment + "x" * 24 for fragment in pair)
        for n, pair in fragments.items()
    }
    rows = [
        make_extract_row("A", -1, level7=text, actual=n)
        for n, text in descriptions.items()
    ]
    assert values(make_review(spark_without_broadcasts, rows).base(), "actual") == [
        1,
        10,
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_ranked_lists_are_independent_of_float_summation_order(spark, step):
    rows = [make_extract_row("F", 0, uom=0.1, l1_df=n) for n in (1, 1, 708)]
    rows += [make_extract_row("A", -1, uom=0.1, l2_df=n, level6="A") for n in (1, 2, 3)]
    rows += [make_extract_row("B", -1, uom=0.1, l2_df=n, level6="B") for n in (3, 2, 1)]
    tables = inputs(
        spark, subscriptions=[subscription(convert_uom=1)], brand_overrides=[]
    )
    single_partition_df = make_conformed_extracts(spark, rows[::step]).coalesce(1)
    ranked_list = Review(
        single_partition_df, tables.subscriptions, tables.brand_overrides, RUN_DATE
    ).ranked_list
    assert values(ranked_list("fidelity_items"), "item", "m0") == [("F", 71)]
    assert values(ranked_list("over_forecast_items"), "rank", "item") == [
        (1, "A"),
        (2, "B"),
    ]
    assert values(ranked_list("over_forecast_brands"), "rank", "brand") == [
        (1, "A"),
        (2, "B"),
    ]


def test_group_and_document_limits_are_measured_in_bytes(spark):
    session = spark.newSession()
    for setting in (GROUP_LIMIT_SETTING, DOCUMENT_LIMIT_SETTING):
        session.conf.set(setting, "5000")
    small_review, oversized_review = (
        make_review(
            session,
            [make_extract_row("A", 0, l1_df=99, level7="x" * length)],
            [subscription(7)],
        )
        for length in (10, 5000)
    )
    assert (small_review.item_cut().compact, oversized_review.item_cut().compact) == (
        True,
        False,
    )
    with pytest.raises(ValueError, match="document of portfolio 7"):
        oversized_review.documents(oversized_review.ranked_lists(["fidelity_items"]))
