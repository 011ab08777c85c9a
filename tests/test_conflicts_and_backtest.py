"""Tests for hierarchy conflicts and the exception list backtest, using hand-computed results."""

from demandlens.operators.backtest import exception_list_backtest
from demandlens.operators.hierarchy import item_hierarchy_conflicts
from tests.builders import (
    make_conformed_extracts,
    make_extract_row,
    frame,
    month,
    values,
)


def test_distinguishes_reclassification_from_overlapping_values(either_spark):
    rows = [
        *(
            make_extract_row("moved", m, level5="Old" if m < -1 else "New", actual=1)
            for m in (-3, -2, -1)
        ),
        *[make_extract_row("split", -2, actual=2)] * 2,
        *(
            make_extract_row("split", m, level7=None, actual=float("nan"))
            for m in (-2, -1)
        ),
        *(
            make_extract_row("apart", -1, dataset=name, franchise=name)
            for name in ("main", "other")
        ),
        *(make_extract_row(None, -1, franchise=name) for name in ("Tools", "tools")),
    ]
    conflicts_df = item_hierarchy_conflicts(make_conformed_extracts(either_spark, rows))
    assert values(conflicts_df, *conflicts_df.columns[1:]) == [
        ("moved", "level5", "New", 1, month(-1), month(-1), 0, 1),
        ("moved", "level5", "Old", 2, month(-3), month(-2), 0, 2),
        ("split", "level7", None, 2, month(-2), month(-1), 1, 0),
        ("split", "level7", "About split", 2, month(-2), month(-2), 1, 4),
    ]


def test_backtest_compares_each_list_with_same_number_of_top_items(spark):
    ranked_schema = "portfolio_id long, item string, rank int"
    top_items_df = frame(
        spark, ranked_schema, [(1, "idle", 1), (1, "A", 2), (1, "B", 3), (2, "A", 1)]
    )
    errors = [
        (1, "A", -1, 9, 1),
        (1, "A", 0, 8, 2),
        (1, "B", -3, 5, 4),
        (1, "B", 2, 3, 6),
    ]
    monthly_schema = "portfolio_id long, item string, month_offset int, actual double, df_abs_err double"
    monthly_df = frame(spark, monthly_schema, [*errors, (2, "A", -1, 7, 7)])
    exception_lists = {
        "one": frame(spark, ranked_schema, [(1, "B", 1), (2, "A", 1)]),
        "two": frame(spark, ranked_schema, [(1, "B", 1), (1, "A", 2)]),
        "filled": frame(
            spark, f"{ranked_schema}, is_fallback boolean", [(1, "A", 1, True)]
        ),
    }
    result_df = exception_list_backtest(exception_lists, monthly_df, top_items_df)
    assert values(result_df, *result_df.columns) == [
        (1, "one", 1, 5, 3, 4, 6, 0.75, 0),
        (1, "two", 2, 14, 11, 5, 8, 1, 0.25),
        (2, "one", 1, 7, 0, 7, 0, None, None),
    ]
