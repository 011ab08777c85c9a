"""Tests that generic operators return exact results and balanced partitions on skewed data."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandlens.operators import joins, ranking, sizes
from demandlens.operators.identity import item_identity_groups
from demandlens.operators.portfolios import Portfolios
from demandlens.schemas import DIM_PRODUCT
from tests.builders import make_extract_row, frame, inputs, subscription, values
from tests.compare import assert_same_rows

NUM_TASKS = 32


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with many shuffle partitions, and with broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(NUM_TASKS))
    return session


def largest_partition_fraction(df) -> float:
    row_counts = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return row_counts[-1] / sum(row_counts)


def make_skewed_df(spark, num_rows=6000):
    """Build a DataFrame in which a third of the keys are 0, a sixth null and the rest rare."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 500 END AS key"
    return spark.range(num_rows, numPartitions=NUM_TASKS).selectExpr(key_expr)


def test_table_is_broadcast_only_within_size_limit(spark, wide):
    session = spark.newSession()
    session.conf.set(sizes.BROADCAST_LIMIT_SETTING, "10000")
    small_df = session.range(10)
    tables = (
        small_df,
        small_df.limit(0),
        session.range(1000),
        small_df.withColumn("text", F.lit("x" * 2000)),
        small_df.withColumn("texts", F.array_repeat(F.lit("x"), 200)),
    )
    assert [lookup.small for lookup in joins.measure(*tables)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert not joins.measure(wide.range(1))[0].small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_is_exact_and_balanced(wide, how):
    skewed_df = make_skewed_df(wide)
    lookup_df = wide.range(600).selectExpr("id % 300 AS key", "id AS value")
    salted_df = joins.lookup_join(
        skewed_df, *joins.measure(lookup_df), ["key"], how, count_keys_in=skewed_df
    )
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_fraction(salted_df)
        < 0.12
        < 0.33
        < largest_partition_fraction(unsalted_df)
    )


def test_group_totals_are_balanced_and_include_the_null_group(wide):
    totals_df = joins.with_group_totals(
        make_skewed_df(wide), ["key"], size=F.count("*")
    )
    assert values(totals_df.distinct(), "key", "size")[:2] == [(None, 1000), (0, 2008)]
    assert largest_partition_fraction(totals_df) < 0.12


def test_duplicate_rows_are_balanced_when_portfolios_cannot_be_broadcast(wide):
    tables = inputs(
        wide,
        demand_extracts=[make_extract_row("A", -1)],
        subscriptions=map(subscription, (1, 2)),
    )
    (template,) = tables.demand_extracts.collect()
    duplicates_df = wide.range(3200, numPartitions=NUM_TASKS).select(
        *(
            F.lit(template[f.name]).cast(f.dataType).alias(f.name)
            for f in tables.demand_extracts.schema
        )
    )
    scoped_df = Portfolios.from_subscriptions(tables.subscriptions).assign(
        duplicates_df
    )
    assert scoped_df.count() == 6400
    assert largest_partition_fraction(scoped_df) < 0.15


@pytest.mark.parametrize("ties_share_rank", [False, True])
def test_multi_stage_top_k_matches_window_ranking(wide, monkeypatch, ties_share_rank):
    monkeypatch.setattr(ranking, "MAX_FAN_IN", 4)
    df = make_skewed_df(wide).selectExpr("key % 2 AS team", "key AS score")
    rank = F.dense_rank() if ties_share_rank else F.row_number()
    ranked_df = df.withColumn(
        "rank", rank.over(Window.partitionBy("team").orderBy(F.desc("score")))
    )
    result_df = ranking.top_k(df, ["team"], [F.desc("score")], 20, ties_share_rank)
    assert_same_rows(result_df, ranked_df.filter("rank <= 20"))


def test_running_total_is_exact_and_balanced_for_skewed_group(wide):
    df = wide.range(3000).selectExpr(
        "if(id < 10, NULL, 'all') AS team", "id", "id % 3 AS amount"
    )
    totals_df = ranking.with_running_total(
        df, ["team"], [F.desc("amount"), "id"], F.col("amount")
    )
    expected = []
    for member_ids in (range(10), range(10, 3000)):
        sorted_ids = sorted(member_ids, key=lambda n: (-(n % 3), n))
        *prefix_sums, group_total = accumulate((n % 3 for n in sorted_ids), initial=0)
        expected += [
            (n, prefix_sum, group_total)
            for n, prefix_sum in zip(sorted_ids, prefix_sums)
        ]
    assert values(totals_df, "id", "total_before", "group_total") == sorted(expected)
    assert largest_partition_fraction(totals_df) < 0.15


def test_identity_groups_resolve_long_chains_and_large_hubs(either_spark):
    keys = random.Random(3).sample(range(-500, 500), 700)
    chain_keys = keys[:300]
    hub_keys = keys[300:600]
    isolated_keys = keys[600:]
    products = [
        *(
            {"item_key": k, "item_id": n // 2, "global_item_id": (n + 1) // 2}
            for n, k in enumerate(chain_keys)
        ),
        *({"item_key": key, "catalog_number": "0"} for key in hub_keys),
        *({"item_key": key} for key in isolated_keys),
    ]
    groups_df = item_identity_groups(frame(either_spark, DIM_PRODUCT, products))
    expected = [
        *((key, min(chain_keys), 300, 0) for key in chain_keys),
        *((key, min(hub_keys), 300, 1) for key in hub_keys),
        *((key, key, 1, 0) for key in isolated_keys),
    ]
    assert values(groups_df, *groups_df.columns) == sorted(expected)
