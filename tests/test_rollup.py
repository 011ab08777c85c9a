"""Tests that large rollups co-locate related rows and match the small-input plan's totals."""

import pytest
from pyspark.sql import functions as F

from demandlens.operators.sizes import GROUP_LIMIT_SETTING
from tests.builders import make_extract_row, make_review, subscription, values
from tests.effort import without_aqe

SUBSCRIPTIONS = [subscription(portfolio_id) for portfolio_id in range(3)]
ROWS = [
    *(
        make_extract_row(f"P{n}", offset, actual=n / 3, l2_df=1)
        for n in range(60)
        for offset in range(-4, 0)
    ),
    *(make_extract_row("Hot", -1 - n % 2, actual=1e6 / 7, l2_df=n) for n in range(100)),
    make_extract_row("P0", -1, country="Borduria", actual=5),
    make_extract_row("P1", -1, level7=None, actual=7),
]


@pytest.fixture(scope="module")
def cramped(spark):
    """A session whose tasks hold the rows of one portfolio, but not those of all."""
    session = without_aqe(spark)
    session.conf.set(GROUP_LIMIT_SETTING, "100000")
    return session


def test_item_rows_share_a_partition_across_months_and_portfolios(spark, cramped):
    base_df = make_review(cramped, ROWS, SUBSCRIPTIONS).base()
    partitions_df = base_df.filter("item <> 'Hot'").select(
        "level7", F.spark_partition_id()
    )
    assert len(set(partitions_df.collect())) == 61
    assert values(base_df, *base_df.columns) == values(
        make_review(spark, ROWS, SUBSCRIPTIONS).base(), *base_df.columns
    )


def test_scored_rows_are_shuffled_once_unless_description_is_a_hot_key(spark, cramped):
    def count_shuffle_records(node) -> int:
        child_records = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() != "Exchange":
            return child_records
        return child_records + node.metrics().apply("shuffleRecordsWritten").value()

    result_df, expected_df = (
        make_review(s, ROWS, SUBSCRIPTIONS).item_month_metrics()
        for s in (cramped, spark)
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())
    assert count_shuffle_records(result_df._jdf.queryExecution().executedPlan()) < len(
        ROWS
    ) * len(SUBSCRIPTIONS)
