"""Subscription coverage checks: typos, gaps, overlaps and scope sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numbers import total
from demandlens.functions.scores import abs_error
from demandlens.operators.joins import Lookup, lookup_join, measure, salted_join
from demandlens.operators.portfolios import Portfolios
from demandlens.sources.workspace import materialize

# Theta sketches of this size are exact up to 16,384 values, with a 0.8% standard error above that.
SKETCH_LOG_SIZE = 14

# Maximum number of scopes collected into a single array.
SCOPES_PER_BLOCK = 512


def unmatched_scope_values(extracts_df: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Find subscribed values missing from their dataset and suggest a correction where possible.

    A suggestion is an existing value that differs only in case and surrounding spaces.
    """
    value_key = ["dataset", "level", "listed_value"]
    dimension_structs = [
        F.struct(
            F.lit(dimension).alias("side"),
            F.col(f"{dimension}_level").alias("level"),
            F.col(f"{dimension}_values").alias("values"),
        )
        for dimension in ("location", "product")
    ]
    value_lists_df = portfolios.subscriptions.select(
        "portfolio_id", "dataset", F.inline(F.array(*dimension_structs))
    )
    subscribed_df = value_lists_df.withColumn("listed_value", F.explode("values")).drop(
        "values"
    )

    dataset_col, *level_cols = portfolios.scope_key
    scope_keys_df = extracts_df.select(dataset_col, *level_cols).distinct()
    known_df = scope_keys_df.unpivot(dataset_col, level_cols, "level", "listed_value")
    # Deduplicate so each value is checked once, however many rows or subscriptions contain it.
    values_df = (
        subscribed_df.select(*value_key, F.lit(False).alias("in_data"))
        .union(known_df.withColumn("in_data", F.lit(True)))
        .groupBy(*value_key)
        .agg(F.max("in_data").alias("in_data"))
        .withColumn("folded", F.lower(F.trim("listed_value")))
    )
    values_df = materialize(values_df, "scope-values")
    normalized_key = ["dataset", "level", "folded"]
    suggestion = F.min("listed_value").alias("suggestion")
    suggestions_df = (
        values_df.filter("in_data").groupBy(*normalized_key).agg(suggestion)
    )
    unmatched_df = values_df.filter("NOT in_data").join(
        suggestions_df, normalized_key, "left"
    )
    (unmatched_lookup,) = measure(unmatched_df.select(*value_key, "suggestion"))
    joined_df = lookup_join(
        subscribed_df, unmatched_lookup, value_key, count_keys_in=subscribed_df
    )
    return joined_df.select("portfolio_id", "side", "listed_value", "suggestion")


def uncovered_demand(extracts_df: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Sum rows and orders by dataset, franchise and country, overall and outside all portfolios."""
    group_cols = ("dataset", "franchise", "country")
    totals_df = portfolios.by_scope_key(extracts_df, *group_cols).agg(
        F.count("*").alias("rows"), total("actual").alias("orders")
    )
    pairs_df = portfolios.pair(portfolios.reusable(totals_df), keep_unmatched=True)
    flagged_df = portfolios.by_scope_key(pairs_df, *group_cols).agg(
        F.max("rows").alias("rows"),
        F.max("orders").alias("orders"),
        F.max("in_scope").alias("covered"),
    )
    is_uncovered = ~F.col("covered")
    return flagged_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_uncovered, F.col("rows")).otherwise(0)).alias("uncovered_rows"),
        F.sum("orders").alias("actual"),
        total(F.when(is_uncovered, F.col("orders"))).alias("uncovered_actual"),
    )


def portfolio_overlap(extracts_df: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Find portfolio pairs that share extract rows, and whether one is a subset of the other.

    To avoid a row-level self-join, portfolios with identical filters are deduplicated into one
    *scope*. The scopes matching a row are collected into blocks of bounded size, and rows are
    aggregated to one count per distinct block pair. Block pairs are distributed across tasks
    before being exploded, and every scope pair they produce is part of the result.
    """
    definition = F.struct(
        "dataset",
        "location_level",
        "product_level",
        F.sort_array("location_values"),
        F.sort_array("product_values"),
    )
    definitions_df = portfolios.subscriptions.withColumn("definition", definition)
    scope_ids_df = definitions_df.groupBy("definition").agg(
        F.min("portfolio_id").alias("scope")
    )
    scope_lookup = Lookup(scope_ids_df, portfolios.small)
    scoped_df = lookup_join(
        definitions_df, scope_lookup, ["definition"], count_keys_in=definitions_df
    )
    member_lookup = Lookup(scoped_df.select("scope", "portfolio_id"), portfolios.small)
    scopes = portfolios.among(scope_ids_df.select(F.col("scope").alias("portfolio_id")))

    matched_df = scopes.pair(scopes.reusable(scopes.by_scope_key(extracts_df).count()))
    scope_key = F.struct(*scopes.scope_key).alias("key")
    block_id = F.floor(F.col("portfolio_id") / SCOPES_PER_BLOCK).alias("block")
    blocks_df = matched_df.groupBy(scope_key, block_id).agg(
        F.sort_array(F.collect_list("portfolio_id")).alias("scopes"),
        F.max("count").alias("count"),
    )
    blocks_df = materialize(blocks_df, "scope-blocks")
    other_blocks_df = blocks_df.selectExpr(
        "key", "block AS other_block", "scopes AS others"
    )
    # Keep self-pairs: they give each scope's row count and the pairs among its own portfolios.
    overlap_df = (
        salted_join(blocks_df, other_blocks_df, ["key"])
        .filter("block <= other_block")
        .groupBy("scopes", "others")
        .agg(F.sum("count").alias("rows"))
        .withColumn("scope", F.explode("scopes"))
        .withColumn("other_scope", F.explode("others"))
        .filter("scope <= other_scope")
        .groupBy("scope", "other_scope")
        .agg(F.sum("rows").alias("shared_rows"))
    )
    return _expand_to_portfolio_pairs(
        materialize(overlap_df, "scope-overlap"), member_lookup
    )


def approx_scope_cardinality(scoped_df: DataFrame) -> DataFrame:
    """Count each portfolio's rows exactly and estimate its distinct items and item-months."""

    def estimate_distinct(*columns: str) -> Column:
        key_hash = F.when(F.col("item").isNotNull(), F.xxhash64(*columns))
        estimate = F.theta_sketch_estimate(
            F.theta_sketch_agg(key_hash, SKETCH_LOG_SIZE)
        )
        return F.round(estimate).cast("bigint")

    return scoped_df.groupBy("portfolio_id").agg(
        F.count("*").alias("row_count"),
        estimate_distinct("item").alias("approx_items"),
        estimate_distinct("item", "month").alias("approx_item_months"),
    )


def top_cut_coverage(base_df: DataFrame, top_items_df: DataFrame) -> DataFrame:
    """Measure how much of each portfolio's item count, orders and error its scored items cover."""
    item_key = ["portfolio_id", "item"]
    items_df = base_df.groupBy(*item_key).agg(
        F.sum("actual").alias("orders"), F.sum(abs_error("l2_df")).alias("error")
    )
    is_scored = F.col("rank").isNotNull()
    ranked_df = items_df.join(top_items_df.select(*item_key, "rank"), item_key, "left")
    totals_df = ranked_df.groupBy("portfolio_id").agg(
        F.count("item").alias("item_count"),
        F.count("rank").alias("scored_items"),
        F.sum("orders").alias("actual"),
        total(F.when(is_scored, F.col("orders"))).alias("scored_actual"),
        F.sum("error").alias("df_abs_err"),
        total(F.when(is_scored, F.col("error"))).alias("scored_abs_err"),
    )
    return totals_df.withColumn(
        "error_coverage", F.try_divide("scored_abs_err", "df_abs_err")
    )


def _expand_to_portfolio_pairs(
    overlap_df: DataFrame, member_lookup: Lookup
) -> DataFrame:
    """Expand scope pairs into portfolio pairs, with the smaller portfolio ID first."""
    is_same_scope = F.col("scope") == F.col("other_scope")
    scope_sizes_df = overlap_df.filter(is_same_scope).select(
        "scope", F.col("shared_rows").alias("rows")
    )
    member_sizes_df = lookup_join(
        member_lookup.table, Lookup(scope_sizes_df, member_lookup.small), ["scope"]
    )

    def build_lookup(scope_col: str, member_col: str) -> Lookup:
        member = F.struct("portfolio_id", "rows").alias(member_col)
        return Lookup(
            member_sizes_df.select(F.col("scope").alias(scope_col), member),
            member_lookup.small,
        )

    left_expanded_df = lookup_join(
        overlap_df, build_lookup("scope", "one"), ["scope"]
    ).hint("rebalance", "one")
    pairs_df = lookup_join(
        left_expanded_df, build_lookup("other_scope", "other"), ["other_scope"]
    )
    a = F.least("one", "other")
    b = F.greatest("one", "other")
    a_within_b, b_within_a = (F.col("shared_rows") == member.rows for member in (a, b))
    relation = (
        F.when(a_within_b & b_within_a, "same")
        .when(a_within_b, "a_within_b")
        .when(b_within_a, "b_within_a")
        .otherwise("partial")
    )
    return pairs_df.filter(~is_same_scope | (F.col("one") < F.col("other"))).select(
        a.portfolio_id.alias("portfolio_a"),
        b.portfolio_id.alias("portfolio_b"),
        a.rows.alias("rows_a"),
        b.rows.alias("rows_b"),
        "shared_rows",
        relation.alias("relation"),
    )
