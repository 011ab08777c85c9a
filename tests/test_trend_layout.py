"""Test that large trends are shuffled as monthly rows, not data points, and published in full."""

from functools import partial

from demandlens.operators.items import item_trend
from demandlens.operators.presentation import report_payloads
from demandlens.operators.subscriptions import parse_subscriptions
from demandlens.sources.stores import Served, deal_by_bucket, open_portfolio_table
from tests.builders import RUN_DATE, frame, inputs, month, subscription, values
from tests.effort import count_shuffled_rows, without_aqe

SCHEMA = (
    "portfolio_id long, item string, month date, month_offset int,"
    " actual double, l2_df double, l2_stat double, fcst_df double, fcst_stat double"
)


def test_trend_shuffles_monthly_rows_and_replaces_only_matching_portfolios(
    spark, tmp_path
):
    session = without_aqe(spark)
    table = open_portfolio_table(session, str(tmp_path))
    for ids, actual in (((-1, 1, 2, 70), 1), ((2,), 9)):
        rows = [
            (n, "A", month(offset), offset, actual, 2, 3, 4, 5)
            for n in ids
            for offset in (0, 1)
        ]
        monthly_df = frame(session, SCHEMA, rows)
        trend_df = item_trend(monthly_df, partial(deal_by_bucket, tasks=3))
        assert count_shuffled_rows(trend_df) == len(rows)
        Served.of(monthly_df).replace(table, trend_df, dealt=True)

    assert values(
        table.read(), "portfolio_id", "month", "series", "quantity"
    ) == sorted(
        (n, month(offset), series, quantity)
        for n, actual in {-1: 1, 1: 1, 2: 9, 70: 1}.items()
        for offset, forecasts in enumerate(
            [{"l2_df": 2, "l2_stat": 3}, {"fcst_df": 4, "fcst_stat": 5}]
        )
        for series, quantity in {"actual": actual, **forecasts}.items()
    )


def test_document_trend_is_sorted_by_item_for_shuffle_and_by_month_in_output(spark):
    rows = [
        (1, item, month(offset), offset, 1, 2, 3, 4, 5)
        for item in "BA"
        for offset in (1, 0)
    ]
    monthly_df = frame(spark, SCHEMA, rows).selectExpr("*", "'Brand' AS brand")
    input_data = inputs(spark, subscriptions=map(subscription, (1, 2)))
    subscriptions_df = parse_subscriptions(input_data.subscriptions)
    levels_df = frame(spark, "portfolio_id long, brand_level string", [(1, "level5")])
    build_payloads = partial(
        report_payloads, subscriptions_df, levels_df, monthly_df, {}, RUN_DATE, 0
    )
    shuffled_items = []

    def capture_and_repartition(parts_df):
        shuffled_items.extend(values(parts_df, "trend.item"))
        return deal_by_bucket(parts_df, 3)

    documents_df = build_payloads(capture_and_repartition)
    assert shuffled_items == [None, list("AABB")]
    assert values(documents_df, "document.trend.item") == [[], list("ABAB")]
    assert sorted(documents_df.collect()) == sorted(build_payloads().collect())
