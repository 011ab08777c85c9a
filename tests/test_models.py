"""Tests for model correctness, data leakage, determinism and sketch accuracy."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from demandlens.models.corrections import bias_correction_model, forecast_blend_weights
from demandlens.models.overrides import harmful_override_model
from demandlens.models.seasonality import demand_shape_clusters
from demandlens.models.smoothing import smoothing_benchmark
from demandlens.operators.coverage import approx_scope_cardinality
from demandlens.operators.usage import approx_popular_items
from demandlens.queries.common import read_extracts
from tests.builders import (
    RUN_DATE,
    make_conformed_extracts,
    make_extract_row,
    month,
    values,
)


def test_smoothing_fills_gaps_and_uses_three_month_lag(spark):
    rows = [
        make_extract_row("A", -4, actual=100),
        make_extract_row("A", -1, actual=40, l2_df=30, l2_stat=45),
    ]
    (result,) = smoothing_benchmark(
        make_conformed_extracts(spark, rows), RUN_DATE
    ).collect()
    assert result[2:] == approx((1, 0.3 * 40 + 0.7**3 * 100, 40, 60, 5, 10))


def test_bias_correction_is_fitted_on_training_months_only(spark):
    rows = [
        *(
            make_extract_row("A", -n, level5=None, l2_df=n, actual=2 * n - 10)
            for n in (6, 7, 8)
        ),
        make_extract_row("A", -1, level5=None, l2_df=1, actual=3),
        *(make_extract_row("B", -n, l2_df=10, actual=n) for n in (4, 6)),
        make_extract_row("C", -1, level5="Untrained", l2_df=1, actual=3),
    ]
    fitted_df = bias_correction_model(make_conformed_extracts(spark, rows), RUN_DATE)
    assert values(fitted_df, *fitted_df.columns[1:]) == [
        approx((None, 3, 1, -10, 2, 2, 3)),
        approx(("Brand", 2, 0, -5, 1, 0, 0)),
    ]


def test_blend_weights_are_clamped_between_zero_and_one(spark):
    past_orders = {"between": 25, "above": 500, "below": -50}
    rows = [
        *(
            make_extract_row("A", -1, level5=brand, l2_df=100, actual=orders)
            for brand, orders in past_orders.items()
        ),
        *(
            make_extract_row("A", 0, level5=brand, fcst_df=8, fcst_stat=4)
            for brand in (*past_orders, "new")
        ),
    ]
    blended_df = forecast_blend_weights(make_conformed_extracts(spark, rows), RUN_DATE)
    assert values(blended_df, "level5", "df_weight", "combined") == [
        ("above", 1, 8),
        ("below", 0, 4),
        ("between", 0.25, 5),
        ("new", 1, 8),
    ]


def test_risk_scores_are_independent_of_holdout_orders_and_partitioning(
    spark, small_tables
):
    def collect_risk_scores(df):
        scored_df = harmful_override_model(df, RUN_DATE).drop("harmful")
        return values(scored_df, *scored_df.columns)

    extracts_df = read_extracts(spark, small_tables)
    masked_actual = F.when(F.col("month") < month(-3), F.col("actual"))
    assert collect_risk_scores(extracts_df) == collect_risk_scores(
        extracts_df.withColumn("actual", masked_actual).repartition(7)
    )


def test_risk_defaults_to_one_half_without_training_data(spark):
    scored_df = harmful_override_model(
        make_conformed_extracts(spark, [make_extract_row("A", -1, l2_df=5)]), RUN_DATE
    )
    assert values(scored_df, "harmful", "risk") == [(True, 0.5)]


def test_clusters_do_not_depend_on_partitioning(spark, small_tables):
    extracts_df = read_extracts(spark, small_tables)
    baseline, repartitioned = (
        values(
            demand_shape_clusters(df, RUN_DATE),
            "dataset",
            "catalog_number",
            "cluster_id",
        )
        for df in (extracts_df, extracts_df.repartition(7))
    )
    assert baseline == repartitioned


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_few_distinct_profiles_get_separate_clusters(spark, shapes):
    rows = [
        make_extract_row(
            f"{shape}-{scale}",
            offset,
            actual=scale * (1 + 100**shape / 1e4 * (offset == -1)),
        )
        for shape in range(shapes)
        for scale in (1, 2)
        for offset in range(-24, 0)
    ]
    clusters_df = demand_shape_clusters(make_conformed_extracts(spark, rows), RUN_DATE)
    assert values(clusters_df, "cluster_id") == sorted([*range(shapes)] * 2)
    assert values(clusters_df, "distance") == approx([0] * 2 * shapes)


def test_approx_cardinality_is_within_tolerance_and_ignores_duplicates(spark):
    scoped_df = spark.range(300_000).selectExpr(
        "1 AS portfolio_id", "string(id % 100000) AS item", "id DIV 100000 AS month"
    )
    baseline, with_duplicates = (
        approx_scope_cardinality(df).first()
        for df in (scoped_df, scoped_df.union(scoped_df).repartition(3))
    )
    assert baseline[2:] == with_duplicates[2:] == approx((100_000, 300_000), rel=0.05)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 450 = 1 THEN 'warm' ELSE string(id) END"
    events_df = spark.range(450_000).selectExpr(f"{item_expr} AS catalog_number")
    event_counts = dict(
        values(approx_popular_items(events_df), "catalog_number", "approx_events")
    )
    assert event_counts == approx({"hot": 150_000, "warm": 1000}, abs=450)
    assert (
        approx_popular_items(events_df.filter("catalog_number = 'none'")).count() == 0
    )
