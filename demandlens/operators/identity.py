"""Entity resolution for reissued items, based on shared catalog numbers and IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.joins import Lookup, lookup_join, measure
from demandlens.operators.sizes import fits_broadcast
from demandlens.schemas import ITEM_IDS
from demandlens.sources.workspace import materialize

LINK_COLUMNS = ("catalog_number", *ITEM_IDS)

_NODE_BYTES = 48


def item_identity_groups(products_df: DataFrame) -> DataFrame:
    """Return each item with its group's minimum key, size and distinct catalog number count."""
    (root_lookup,) = measure(
        connected_components(_build_edges(products_df)).toDF("item_key", "root")
    )
    items_df = lookup_join(
        products_df, root_lookup, ["item_key"], "left", count_keys_in=products_df
    ).select(
        "item_key", "catalog_number", F.coalesce("root", "item_key").alias("group_key")
    )
    groups_df = items_df.groupBy("group_key").agg(
        F.count("*").alias("members"),
        F.count_distinct("catalog_number").alias("numbers"),
    )
    # Most items are singletons, whose counts can be derived without a lookup.
    (group_lookup,) = measure(
        materialize(groups_df.filter(F.col("members") > 1), "item-groups")
    )
    singleton_catalog_count = F.col("catalog_number").isNotNull().cast("bigint")
    return lookup_join(
        items_df, group_lookup, ["group_key"], "left", count_keys_in=items_df
    ).select(
        "item_key",
        "group_key",
        F.coalesce("members", F.lit(1)).alias("group_size"),
        F.coalesce("numbers", singleton_catalog_count).alias("catalog_numbers"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewrite ``(high, low)`` edges until every node points to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations
    is logarithmic in the length of the longest path.
    """
    while True:
        edges_df = materialize(edges_df.distinct(), "edges")
        neighbours_df = edges_df.union(edges_df.select("low", "high")).toDF(
            "node", "neighbour"
        )
        nodes_df = neighbours_df.groupBy("node").agg(
            F.least(F.min("neighbour"), "node").alias("least"),
            F.count("*").alias("degree"),
        )
        is_intermediate = (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        node_count, unconverged_count = nodes_df.agg(
            F.count("*"), F.count_if(is_intermediate)
        ).first()
        if not unconverged_count:
            return edges_df
        can_broadcast = fits_broadcast(edges_df.sparkSession, node_count * _NODE_BYTES)
        edges_df = _small_star(
            _large_star(edges_df, nodes_df, can_broadcast), can_broadcast
        )


def _build_edges(products_df: DataFrame) -> DataFrame:
    """Link each item to the minimum item key sharing an identifier, avoiding all-pairs edges."""
    string_ids_df = products_df.select(
        "item_key", *(F.col(name).cast("string") for name in LINK_COLUMNS)
    )
    ids_df = string_ids_df.unpivot(
        "item_key", list(LINK_COLUMNS), "link", "value"
    ).dropna()
    id_counts_df = ids_df.groupBy("link", "value").agg(
        F.min("item_key").alias("low"), F.count("*").alias("holders")
    )
    (shared_id_lookup,) = measure(
        materialize(id_counts_df.filter(F.col("holders") > 1), "shared-values")
    )
    joined_df = lookup_join(
        ids_df, shared_id_lookup, ["link", "value"], count_keys_in=ids_df
    )
    return joined_df.select(F.col("item_key").alias("high"), "low").filter(
        "high <> low"
    )


def _large_star(
    edges_df: DataFrame, nodes_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node_lookup = Lookup(
        nodes_df.select(F.col("node").alias("low"), "least"), can_broadcast
    )
    joined_df = lookup_join(edges_df, min_node_lookup, ["low"], count_keys_in=edges_df)
    return joined_df.select("high", F.col("least").alias("low"))


def _small_star(edges_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_df = edges_df if can_broadcast else materialize(edges_df, "edges")
    min_node_lookup = Lookup(
        edges_df.groupBy("high").agg(F.min("low").alias("least")), can_broadcast
    )
    joined_df = lookup_join(edges_df, min_node_lookup, ["high"], count_keys_in=edges_df)
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(source_node.alias("high"), F.col("least").alias("low"))
