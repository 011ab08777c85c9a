"""Item-level drill-down queries against a published review, without recomputing scores."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numbers import any_of
from demandlens.functions.text import is_one_of
from demandlens.operators.items import trend_by_month
from demandlens.operators.joins import (
    MAX_LISTED_VALUES,
    Lookup,
    lookup_join,
    materialize_lookup,
)
from demandlens.sources.stores import (
    ReviewStore,
    select_buckets_for_ids,
    select_buckets_for_portfolios,
)

_PORTFOLIO_ITEM_KEY = ["portfolio_id", "item"]


def look_up_items(
    review: ReviewStore, item_keys: Iterable[tuple[int, str]]
) -> DataFrame:
    """Return the trends for a small set of (portfolio, item) pairs, one row per month.

    Only the buckets for these portfolios are read. Their files are sorted by portfolio and item,
    so the scan skips row groups that cannot contain the requested items.
    """
    items_by_portfolio = defaultdict(list)
    for portfolio_id, item in item_keys:
        if portfolio_id is not None and item is not None:
            items_by_portfolio[portfolio_id].append(item)
    is_requested = any_of(
        (F.col("portfolio_id") == portfolio_id) & is_one_of("item", items)
        for portfolio_id, items in items_by_portfolio.items()
    )
    item_trend = review.table("item_trend").read(
        select_buckets_for_ids(items_by_portfolio)
    )
    return trend_by_month(item_trend.filter(is_requested))


def join_request_trends(review: ReviewStore, requests: DataFrame) -> DataFrame:
    """Left join any number of requests to their monthly trends on ``portfolio_id`` and ``item``.

    A request for an item with no published trend yields one row with a null month.
    """
    lookup = materialize_lookup(requests, "requests")
    keys = lookup.table.select(*_PORTFOLIO_ITEM_KEY)
    if len(collected_keys := keys.take(MAX_LISTED_VALUES + 1)) <= MAX_LISTED_VALUES:
        trends = look_up_items(review, collected_keys)
    else:
        item_trend = review.table("item_trend").read(
            select_buckets_for_portfolios(keys)
        )
        matched = lookup_join(
            item_trend,
            Lookup(keys, lookup.small),
            _PORTFOLIO_ITEM_KEY,
            "left_semi",
            keys,
        )
        trends = trend_by_month(matched)
    return lookup.table.join(trends, _PORTFOLIO_ITEM_KEY, "left")
