"""Tests that large item-month inputs are shuffled once and match the small-input plan's results."""

import pytest

from demandlens.operators.sizes import GROUP_LIMIT_SETTING
from demandlens.sources.workspace import scratch_space
from tests.builders import make_extract_row, frame, make_review, subscription
from tests.effort import count_shuffled_rows, without_aqe

SUBSCRIPTIONS = [subscription(portfolio_id) for portfolio_id in range(4)]
ROWS = [
    make_extract_row(f"P{n}", offset, actual=n / 3, l2_df=1)
    for n in range(60)
    for offset in range(-4, 0)
]


@pytest.fixture(scope="module")
def cramped(spark):
    """A session whose tasks hold the rows of one portfolio, but not those of all."""
    session = without_aqe(spark)
    session.conf.set(GROUP_LIMIT_SETTING, "100000")
    return session


def test_oversized_portfolio_adds_no_shuffle_for_other_portfolios(spark, cramped):
    oversized_fields = {"franchise": "Toys", "actual": 1 / 3, "l2_df": 1}
    rows = ROWS + [
        make_extract_row(f"T{n}", -1, **oversized_fields) for n in range(500)
    ]
    subscriptions = [
        *SUBSCRIPTIONS,
        subscription(99, products="Toys", report_level="franchise"),
    ]
    limited_review, baseline_review = (
        make_review(session, rows, subscriptions) for session in (cramped, spark)
    )
    assert (limited_review.item_cut().compact, baseline_review.item_cut().compact) == (
        False,
        True,
    )
    metrics_df = limited_review.item_month_metrics()
    assert count_shuffled_rows(metrics_df) < 1.2 * (
        len(ROWS) * len(SUBSCRIPTIONS) + 500
    )
    assert sorted(metrics_df.collect()) == sorted(
        baseline_review.item_month_metrics().collect()
    )
