"""Reference checks for query results that SQL cannot express: text, JSON, estimates and models.

Each check takes the query's result rows and a DuckDB connection to the same input tables.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np

from demandlens.schemas import ITEM_TABLES
from demandlens.queries import sql
from tests.compare import assert_same_rows, fetch_rows, same, run_named_query


def group_rows(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def shown(
    value: float | None, decimals: int = 0, commas: str = ",", unit: str = ""
) -> str | None:
    if value is None:
        return None
    decimal_value = Decimal(f"{value:.9f}") + 0
    return f"{decimal_value.quantize(Decimal(10) ** -decimals, ROUND_HALF_EVEN):{commas}f}{unit}"


def percent(value: float | None, decimals: int = 1, commas: str = "") -> str | None:
    return None if value is None else shown(100 * value, decimals, commas, "%")


def formatted_item_tables(rows, conn):
    expected = []
    for table in ITEM_TABLES:
        commas = "" if table == "negative_fva_items" else ","
        for row in run_named_query(conn, table):
            key_fields = {
                name: row.pop(name) for name in ("portfolio_id", "rank", "item")
            }
            for name in row.keys() - {"brand", "level7", "is_fallback"}:
                is_percentage = name.endswith(("_3m", "_acc"))
                text = (
                    percent(row[name], commas=commas)
                    if is_percentage
                    else shown(row[name])
                )
                expected.append(
                    dict(key_fields, list_name=table, column_name=name, text=text)
                )
    assert_same_rows(rows, expected)


def formatted_growth_table(rows, conn):
    expected = run_named_query(conn, "growth_outliers")
    for row in expected:
        formatter = percent if row["measure"] == "growth" else shown
        row.update(
            {
                name: formatter(value)
                for name, value in row.items()
                if name.startswith("y20")
            }
        )
    assert_same_rows(rows, expected)


def summary_chart_bars(rows, conn):
    bar_builders = {
        "growth_shift_brands": lambda r: (
            r["calendar_year"],
            r["volume"],
            percent(r["growth"], 0),
        ),
        "negative_fva_brands": lambda r: ("fva", r["fva"], percent(r["fva"], 0)),
        "error_contributor_brands": lambda r: (
            r["measure"],
            r["share"],
            percent(r["share"], 2),
        ),
        "over_forecast_brands": lambda r: ("bias", r["bias"], percent(r["bias"], 0)),
        "under_forecast_brands": lambda r: ("bias", r["bias"], percent(r["bias"], 0)),
    }
    expected = []
    for chart, build_bar in bar_builders.items():
        for row in run_named_query(conn, chart):
            series, value, label = build_bar(row)
            key_fields = {name: row[name] for name in ("portfolio_id", "rank", "brand")}
            expected.append(
                dict(
                    key_fields,
                    chart=chart,
                    series=str(series),
                    bar_value=value,
                    bar_label=label,
                )
            )
    assert_same_rows(rows, expected)


def _group_by_portfolio(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.pop("portfolio_id")].append(row)
    return groups


def approx_scope_cardinality(rows, conn):
    exact_counts = fetch_rows(
        conn,
        "SELECT portfolio_id, count(*) AS row_count, count(DISTINCT item) AS approx_items,"
        " count(DISTINCT (item, month)) FILTER (item IS NOT NULL) AS approx_item_months"
        f" FROM ({sql.build_statement('portfolio_scope')}) GROUP BY ALL ORDER BY ALL",
    )
    for row, expected in zip(
        sorted(rows, key=lambda r: r["portfolio_id"]), exact_counts, strict=True
    ):
        for name, count in expected.items():
            tolerance = max(2, 0.05 * count) if name.startswith("approx") else 0
            assert abs(row[name] - count) <= tolerance


def approx_error_quantiles(rows, conn):
    errors = fetch_rows(
        conn,
        "SELECT dataset, franchise, abs(actual - l2_df) / actual AS error FROM demand_extracts"
        " WHERE sales_date < '2024-09-01' AND isfinite(actual) AND actual > 0 AND isfinite(l2_df)"
        " ORDER BY error",
    )
    groups = group_rows(errors, "dataset", "franchise")
    assert len(rows) == len(groups)
    for row in rows:
        sorted_errors = [
            record["error"] for record in groups[row["dataset"], row["franchise"]]
        ]
        assert row["row_count"] == len(sorted_errors)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(sorted_errors, row[name]) + 1,
                bisect_right(sorted_errors, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(sorted_errors))
                <= 0.001 * len(sorted_errors) + 1
                for rank in ranks
            )


def approx_popular_items(rows, conn):
    counts = Counter(
        event["catalog_number"] for event in run_named_query(conn, "usage_log_job")
    )
    counts.pop(None, None)
    total = counts.total()
    rows_by_item = {row["catalog_number"]: row for row in rows}
    assert len(rows_by_item) == len(rows)
    assert rows_by_item.keys() >= {
        item for item, count in counts.items() if count > 0.002 * total
    }
    for item, row in rows_by_item.items():
        assert row["total_events"] == total
        assert counts[item] >= 0.001 * total >= abs(row["approx_events"] - counts[item])


def harmful_override_model(rows, conn):
    expected = fetch_rows(
        conn,
        "SELECT dataset, level5, catalog_number, month,"
        " abs(actual - l2_df) > abs(actual - l2_stat) AS harmful"
        f" FROM ({sql.build_statement('item_cells')})"
        " WHERE l2_df <> l2_stat AND month BETWEEN '2024-06-01' AND '2024-08-01'",
    )
    assert_same_rows(
        ({k: v for k, v in row.items() if k != "risk"} for row in rows), expected
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)
    if len(rows) >= 1000:
        positive_scores, negative_scores = (
            [r["risk"] for r in rows if r["harmful"] is label]
            for label in (True, False)
        )
        roc_auc = (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2
        assert roc_auc >= 0.68


def demand_shape_clusters(rows, conn):
    monthly_orders = fetch_rows(
        conn,
        "SELECT dataset, catalog_number, month, sum(actual) AS orders"
        f" FROM ({sql.build_statement('item_cells')}) WHERE month BETWEEN '2022-09-01' AND '2024-08-01'"
        " GROUP BY ALL HAVING orders > 0",
    )
    profiles = {}
    for key, series in group_rows(monthly_orders, "dataset", "catalog_number").items():
        if len(series) >= 18:
            orders = np.bincount(
                [m["month"].month - 1 for m in series],
                [m["orders"] for m in series],
                12,
            )
            profiles[key] = orders / orders.sum()
    assert sorted((row["dataset"], row["catalog_number"]) for row in rows) == sorted(
        profiles
    )
    if not rows:
        return

    points = np.array([profiles[row["dataset"], row["catalog_number"]] for row in rows])
    labels = np.array([row["cluster_id"] for row in rows])
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert all(
        math.isclose(row["distance"], d, abs_tol=1e-9)
        for row, d in zip(rows, assigned_distances)
    )
    assert [row["peak_month"] for row in rows] == list(points.argmax(axis=1) + 1)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.95 * (
        (points - points.mean(axis=0)) ** 2
    ).sum() + 1e-12
