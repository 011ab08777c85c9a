"""Tests for sparse demand and forecast override diagnostics, using hand-computed results."""

from pytest import approx

from demandlens.operators import diagnostics, sparse_demand
from tests.builders import (
    RUN_DATE,
    make_conformed_extracts,
    make_extract_row,
    month,
    values,
)


def test_demand_patterns_count_months_without_orders(spark):
    orders = {
        "smooth": {-3: 10, -2: 11, -1: 12},
        "erratic": {-3: 1, -2: 1, -1: 100},
        "intermittent": {-12: 10, -7: 0, -6: 10, -1: -5},
        "lumpy": {-24: 1, -1: 100},
        "single": {-25: 10, -1: 10, 0: 10},
        "unsold": {-2: None, -1: 0},
    }
    rows = [
        make_extract_row(item, offset, actual=qty)
        for item, history in orders.items()
        for offset, qty in history.items()
    ]
    patterns_df = sparse_demand.demand_pattern_classes(
        make_conformed_extracts(spark, rows), RUN_DATE
    )
    assert values(patterns_df, "catalog_number", "pattern", "order_interval") == [
        ("erratic", "erratic", 1),
        ("intermittent", "intermittent", 6),
        ("lumpy", "lumpy", 12),
        ("single", "single", 1),
        ("smooth", "smooth", 1),
    ]


def test_lifecycle_gaps(spark):
    last_order_offsets = {
        "dormant": -13,
        "slow": -12,
        "launched": 0,
        "dropped": -3,
        "ended": -4,
    }
    rows = [
        *(
            make_extract_row(item, offset, actual=5)
            for item, offset in last_order_offsets.items()
        ),
        *(
            make_extract_row(item, 12, fcst_df=7)
            for item in ("dormant", "slow", "launched", "new", None)
        ),
        make_extract_row("dropped", 13, fcst_df=7),
    ]
    gaps_df = sparse_demand.forecast_lifecycle_gaps(
        make_conformed_extracts(spark, rows), RUN_DATE
    )
    assert values(gaps_df, "catalog_number", "gap", "last_order_month") == [
        ("dormant", "dormant", month(-13)),
        ("dropped", "unforecast", month(-3)),
        ("new", "never_ordered", None),
    ]


def test_override_value_added_is_grouped_by_direction_and_size(spark):
    cases = [(100, 110, 100), (50, 50, 100), (0, 5, 0), (80, 100, 100)]
    rows = [
        make_extract_row(f"I{n}", -1, actual=actual, l2_df=planned, l2_stat=baseline)
        for n, (actual, planned, baseline) in enumerate(cases)
    ]
    fva_df = diagnostics.override_value_added(
        make_conformed_extracts(spark, rows), RUN_DATE
    )
    assert values(fva_df, "direction", "size", "overrides", "improved", "fva") == [
        ("lowered", "medium", 1, 1, 1),
        ("raised", "large", 1, 0, None),
        ("raised", "small", 1, 0, approx(-0.1)),
    ]
