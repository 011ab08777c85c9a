"""Tests that prefilters drop out-of-scope rows before the first shuffle, even with many keys."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from demandlens.operators.bloom import build_bloom_filters
from demandlens.operators.sizes import BLOOM_LIMIT_SETTING
from demandlens.plans import scoring
from demandlens.queries.common import open_review
from demandlens.sources.inputs import Inputs
from tests.builders import (
    RUN_DATE,
    make_arrow_table,
    make_extract_row,
    subscription,
    values,
)
from tests.compare import assert_same_rows
from tests.effort import get_operator_row_counts, without_aqe


def write_tables(output_dir, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(getattr(Inputs, name).schema, rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(1 << 22, 0.03), (1 << 14, 0.2), (8, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most_strangers):
    session = spark.newSession()
    session.conf.set(BLOOM_LIMIT_SETTING, limit)
    ids_df = session.range(100_000).withColumn(
        "kind", F.expr("if(id % 5 = 0, 'wanted', 'other')")
    )
    bloom_filter = build_bloom_filters(ids_df, "kind", "id")["wanted"]
    match_counts = dict(
        ids_df.filter(bloom_filter.may_hold("id")).groupBy("kind").count().collect()
    )
    assert (
        match_counts["wanted"] == 20_000
        and match_counts["other"] <= most_strangers * 80_000
    )
    assert bloom_filter.words.nbytes <= limit


def test_large_scopes_are_prefiltered_before_series_aggregation(
    spark, tmp_path, monkeypatch
):
    product_list = ",".join(f"P{n}" for n in range(5000))
    subscriptions = [
        subscription(1, product_level="catalog_number", products=product_list),
        subscription(2, product_level="level5", products="Rare"),
        subscription(3, product_level="level5", products="Rare", dataset="other"),
    ]
    rows = [
        make_extract_row(f"P{n}", -1, dataset=d)
        for n in range(10_000)
        for d in ("main", "other")
    ]
    rows += [
        make_extract_row(None, -1, level5="Rare"),
        make_extract_row(None, -1, level5=None),
    ]
    input_dir = write_tables(
        tmp_path, demand_extracts=rows, subscriptions=subscriptions, brand_overrides=[]
    )

    captured_dfs = {}
    monkeypatch.setattr(
        scoring, "materialize", lambda df, name: captured_dfs.setdefault(name, df)
    )
    scopes_df = open_review(without_aqe(spark), input_dir, RUN_DATE).brand_levels()
    assert values(scopes_df, "portfolio_id", "scoped_rows") == [(1, 5000), (2, 1)]

    plan = captured_dfs["series"]._jdf.queryExecution().simpleString()
    operators = re.findall(r"\+- (?:\*\(\d\) )?(\w+)", plan)
    assert [op for op in operators if op != "Project"][:3] == [
        "Exchange",
        "HashAggregate",
        "Filter",
    ]
    (filter_output_rows,) = get_operator_row_counts(captured_dfs["series"], "Filter")
    assert 5001 <= filter_output_rows < 5001 + 0.03 * 15_000
