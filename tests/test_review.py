"""Tests for the review's business rules against hand-calculated results.

Each case has its own dataset and portfolio, so a single run computes all of them.
"""

from dataclasses import replace

import pytest
from pytest import approx

from demandlens.operators import brands, items, summaries
from demandlens.plans.review import MultiListReview
from demandlens.schemas import LISTS
from demandlens.settings import DEFAULT_SETTINGS
from tests.builders import make_extract_row, month, make_review, subscription, values


def make_monthly_series(item, offsets, **columns):
    """Build one row per month offset, using each column's value at the same index."""
    return [
        make_extract_row(
            item, offset, **{name: float(series[i]) for name, series in columns.items()}
        )
        for i, offset in enumerate(offsets)
    ]


def make_last_month_row(item, actual, l2_df, l2_stat=0, **columns):
    return make_extract_row(
        item, -1, actual=actual, l2_df=l2_df, l2_stat=l2_stat, **columns
    )


def make_yearly_rows(first_offset):
    volumes = zip((first_offset, -30, -18, -6), (100, 200, 400, 500))
    return [
        *(make_extract_row("A", o, actual=v) for o, v in volumes),
        make_extract_row("A", 6, fcst_df=400),
    ]


CASES = {
    "plain": [make_last_month_row("A", 100, 80, 90, fcst_df=75)],
    "edges": [
        make_last_month_row("floored", 10, 50),
        make_last_month_row("returned", -10, 10),
        make_last_month_row("unordered", 0, 5),
        make_last_month_row("idle", 0, 0),
        make_last_month_row("unknown", None, 5),
    ],
    "two countries": [
        make_last_month_row("A", 10, 20),
        make_last_month_row("A", 20, 10, country="Bland"),
    ],
    "two items": [make_last_month_row("A", 10, 20), make_last_month_row("B", 20, 10)],
    "two descriptions": [
        make_last_month_row("A", 10, 20),
        make_last_month_row("A", 20, 10, level7="Renamed"),
    ],
    "one bad item": [make_last_month_row("A", 10, 50)],
    "quarter": make_monthly_series(
        "A", (-3, -2, -1), actual=[100] * 3, l2_df=[80, 120, 70], l2_stat=[90, 110, 100]
    ),
    "no orders": [
        make_last_month_row("unsold", 0, 30),
        make_last_month_row("sold", 100, 100),
    ],
    "variability": [
        *make_monthly_series("steady", (-2, -1, 0), actual=[10, 10, 10]),
        *make_monthly_series("variable", (-11, -5, 0), actual=[0, 10, 20]),
        *make_monthly_series("erratic", (-2, -1, 0), actual=[0, 0, 30]),
        *make_monthly_series("unsold", (-2, -1, 0), actual=[0, 0, 0]),
        *make_monthly_series("once", (-12, -1), actual=[10, 10]),
        *make_monthly_series("planned", (1, 2), actual=[10, 10]),
    ],
    "gap": make_monthly_series("A", (-13, -4, -1), actual=[1, 5, 12]),
    "standard years": make_yearly_rows(-44),
    "more years": make_yearly_rows(-56),
    "fidelity": [
        *make_monthly_series("just under", range(7), l1_df=[10.9] * 7),
        *make_monthly_series("over", (0, 6, 7), l0_df=[70, 1, 500]),
    ],
    "on the bounds": [
        make_last_month_row("A", 100, 95, level6="Near"),
        make_last_month_row("B", 100, 90, level6="On"),
    ],
    "outside the pool": [
        *(make_last_month_row(f"large {n}", 1000, 960) for n in range(80)),
        make_last_month_row("biased", 10, 20),
    ],
    "ten without a rise": [make_last_month_row(f"I{n:02}", n, 0) for n in range(10)],
    "eleven without a rise": [make_last_month_row(f"I{n:02}", n, 0) for n in range(11)],
    "rises": [
        *make_monthly_series("steep", (-2, -1), actual=[60, 160]),
        *make_monthly_series("large", (-5, -1), actual=[900, 901]),
        *make_monthly_series("small", (-2, -1), actual=[1, 50]),
    ],
    "shares": [
        make_last_month_row(item, 100, 100 - err, 100)
        for item, err in (("A", 9), ("B", 12), ("C", 79))
    ],
    "run month": make_monthly_series("A", (0, 1), l2_df=[1, 2], fcst_df=[3, 4]),
    "ten brands": [
        make_extract_row("A", -40, level5=brand) for brand in (*"abcdefghi", None)
    ],
    "nine brands": [make_extract_row("A", -1, level5=brand) for brand in "abcdefghi"],
    "overridden": [
        make_extract_row("A", -1, level5=brand, country="Overland")
        for brand in "abcdefghij"
    ],
    "partly overridden": [
        *(
            make_extract_row("A", -1, level5=brand, country="Overland")
            for brand in "abcdefghij"
        ),
        make_extract_row("A", -1, country=None),
    ],
    "too many items": [
        make_extract_row(f"I{n:03}", -1, actual=1 + (n == 900)) for n in range(901)
    ],
    "empty": [],
}
CASE_IDS = {name: portfolio_id for portfolio_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def shared(spark):
    return make_review(
        spark,
        [{**row, "dataset": name} for name, rows in CASES.items() for row in rows],
        [
            subscription(portfolio_id, dataset=name)
            for name, portfolio_id in CASE_IDS.items()
        ],
        overrides=[{"country": "Overland", "business_unit": "Saws"}],
        kind=MultiListReview,
    )


@pytest.fixture(scope="module")
def found(shared):
    """Return a function that looks up sorted column values by case and result name."""
    result_dfs = {
        **shared.ranked_lists(LISTS),
        "metrics": shared.item_month_metrics(),
        "trend": items.item_trend(shared.item_months()),
        "levels": shared.brand_levels(),
        "top": shared.item_cut().top_items,
        "brand_months": shared.brand_months(),
        "brand_years": brands.with_growth(shared.brand_volumes()),
    }
    results = {name: df.collect() for name, df in result_dfs.items()}

    def get_case_values(case, result_name, *columns):
        case_rows = (
            row for row in results[result_name] if row.portfolio_id == CASE_IDS[case]
        )
        return sorted(tuple(row[name] for name in columns) for row in case_rows)

    return get_case_values


def test_monthly_scores(found):
    scores = found(
        "plain", "metrics", "df_acc", "stat_acc", "fva", "bias", "forecast_change"
    )
    assert scores == [approx((0.8, 0.9, -0.1, 20, 5))]


def test_accuracy_is_floored_but_not_capped(found):
    accuracies = dict(found("edges", "metrics", "item", "df_acc"))
    assert accuracies == {
        "floored": 0,
        "returned": 3,
        "unordered": 0,
        "idle": None,
        "unknown": 0,
    }


def test_errors_net_out_across_countries_only(found):
    assert found("two countries", "metrics", "df_abs_err", "level7") == [(0, "About A")]
    assert found("two descriptions", "metrics", "df_abs_err", "level7") == [(20, None)]
    assert found("two items", "brand_months", "df_acc") == [approx((1 / 3,))]


def test_brand_accuracy_is_not_floored(found):
    assert found("one bad item", "brand_months", "df_acc") == [(-3,)]


def test_quarterly_scores_are_repeated_on_each_monthly_row(found):
    scores = found(
        "quarter", "metrics", "df_acc_3m", "stat_acc_3m", "fva_3m", "df_bias_3m"
    )
    assert scores == [approx((23 / 30, 28 / 30, -1 / 6, 0.1))] * 3


def test_forecast_without_orders_is_over_forecast(found):
    assert found("no orders", "over_forecast_items", "item", "df_bias_3m") == [
        ("unsold", None)
    ]


def test_xyz_classes(found):
    assert dict(found("variability", "metrics", "item", "segment")) == {
        "steady": "X",
        "variable": "Y",
        "erratic": "Z",
        "unsold": "Z",
        "once": "Z",
        "planned": None,
    }


def test_deltas_skip_gaps_within_the_scoring_window(found):
    assert found("gap", "metrics", "month", "df_err_delta") == [
        (month(-4), None),
        (month(-1), 7),
    ]


def test_yearly_growth_and_change_in_growth(found):
    years = found("standard years", "brand_years", "calendar_year", "growth", "shift")
    assert years[0] == (2021, None, None)
    assert years[-2:] == [approx((2024, 0.25, -0.75)), approx((2025, -0.2, -0.45))]


def test_growth_table_has_a_fourth_year_only_for_a_standard_extract(found):
    lookup_args = ("growth_outliers", "measure", "y2022", "y2023")
    assert found("standard years", *lookup_args) == [
        ("growth", 1, 1),
        ("volume", 200, 400),
    ]
    assert found("more years", *lookup_args) == [
        ("growth", None, 1),
        ("volume", None, 400),
    ]


def test_fidelity_is_truncated_before_it_is_summed(found):
    assert found("fidelity", "fidelity_items", "item", "m0", "m1", "m6") == [
        ("over", 70, None, 1)
    ]


def test_bias_thresholds_are_exclusive_for_items_and_inclusive_for_brands(found):
    assert found("on the bounds", "under_forecast_items", "item") == [("B",)]
    assert found("on the bounds", "under_forecast_brands", "brand") == [("On",)]


def test_bias_candidates_are_limited_to_largest_errors(found):
    assert found("outside the pool", "over_forecast_items", "item") == []


def test_error_increases_are_ranked_by_error(found):
    columns = ("rank", "item", "prior_abs_err", "last_abs_err", "is_fallback")
    assert found("rises", "error_increase_items", *columns) == [
        (1, "large", None, 901, False),
        (2, "steep", 60, 160, False),
    ]


def test_error_increase_fallback_lists_all_items_only_within_limit(found):
    assert (
        found("ten without a rise", "error_increase_items", "is_fallback")
        == [(True,)] * 10
    )
    truncated = found("eleven without a rise", "error_increase_items", "rank", "item")
    assert truncated == [(1, "I10"), (2, "I09"), (3, "I08")]


def test_shares_are_ranked_numerically(found):
    assert found("shares", "negative_fva_items", "rank", "item") == [
        (1, "C"),
        (2, "B"),
        (3, "A"),
    ]


def test_trend_switches_forecasts_after_the_run_month(found):
    points = found("run month", "trend", "month", "series", "quantity")
    assert [point for point in points if point[2]] == [
        (month(0), "l2_df", 1),
        (month(1), "fcst_df", 4),
    ]


@pytest.mark.parametrize(
    ("case", "level"),
    [
        ("ten brands", "level5"),
        ("nine brands", "level6"),
        ("overridden", "level6"),
        ("partly overridden", "level5"),
    ],
)
def test_brand_level(found, case, level):
    assert found(case, "levels", "brand_level") == [(level,)]


def test_only_top_items_are_scored_with_ties_broken_by_name(found):
    ranking = found("too many items", "top", "rank", "item")
    assert (ranking[0], ranking[-1]) == ((1, "I900"), (900, "I898"))
    shares = found("too many items", "metrics", "order_share_3m")
    assert len(shares) == 900
    assert sum(share for (share,) in shares) == approx(1)


def test_empty_scope_returns_no_rows(found):
    assert not any(found("empty", name, "rank") for name in LISTS)


def test_zero_orders_can_be_counted_as_accurate(spark):
    settings = replace(DEFAULT_SETTINGS, zero_orders_are_accurate=True)
    scores_df = make_review(spark, CASES["edges"], settings=settings).item_months()
    assert values(scores_df.filter("actual = 0"), "df_acc") == [1, 1, 1]


def test_contributor_sort_order_is_configurable(spark):
    rows = [
        make_last_month_row(b, 100, 100 - err, level6=b)
        for b, err in (("a", 40), ("b", 50), ("c", 0))
    ]
    contribution_df = make_review(spark, rows).brand_contribution()
    for smallest_first, expected_brand in ((True, "a"), (False, "b")):
        settings = replace(
            DEFAULT_SETTINGS,
            smallest_contributors_first=smallest_first,
            summary_length=1,
        )
        ranked_df = summaries.error_contributor_brands(contribution_df, settings)
        assert values(ranked_df, "brand") == [expected_brand] * 2
