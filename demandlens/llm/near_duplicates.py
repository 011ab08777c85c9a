"""Exact Jaccard similarity join on word shingles, using signature trees.

Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by the
64-bit fingerprints of its distinct shingles; a text shorter than the shingle width is treated as
a single shingle. Two documents *match* if their intersection is at least ``percent`` of their union.

A single tree over the whole corpus would have saturated signatures in all but its lowest nodes.
Sets are therefore grouped into *blocks* without losing any match, and trees are built per block:

1. Filter out sets with too many *unique* shingles (found in no other set) to reach the threshold,
   and deduplicate identical texts.
2. Apply prefix filtering: with shingles sorted rarest first, matching sets must share a prefix
   shingle. Sets that share one are assigned to the block of their minimum node ID, so similar
   sets are compared in only a few blocks.
3. Split blocks that are too large for one task into *tiles*. Each task processes a *cell* of one
   or two tiles.

Unique shingles on either side lower a pair's similarity. A set is flagged ``lean`` if it could
match a set with as many unique shingles as its own. In any match, the side with fewer unique
shingles is lean. Tiles are split on this flag, so tile pairs with no lean set, such as pages
generated from one template, can be skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.rows import (
    join_doc_results,
    content_hash,
    doc_key,
    null_as_empty,
    stash,
    unpack_rows,
    with_group_aggregates,
    working_tables,
)
from demandlens.llm.signature_tree import SignatureJoin
from demandlens.llm.tokens import (
    WORD_BYTE_CLASSES,
    limit_arrow_batch_size,
    apply_text_udf,
    tokenize,
)
from demandlens.operators.identity import connected_components
from demandlens.operators.joins import salted_join

# Added to each set's shared shingle count to get its weight, which also bounds the sets per tile.
_BASE_SET_WEIGHT = 1000

# One in N sets is replicated to a second tile to connect large clusters across tiles.
_CROSS_TILE_SAMPLE_INTERVAL = 16

_CELL_KEYS = ("block", "low_tile", "high_tile")


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. ``tile_weight`` bounds memory per task and does not affect results."""

    percent: int = 75
    shingle_words: int = 5
    tile_weight: int = 600_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1"
            )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return F.floor(size * (100 - self.percent) / 100)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ID in the row's connected component.

    A text with no words has no shingles and matches nothing. Duplicate rows are treated as exact
    copies. Null IDs are ignored, so ``component_id`` is null only if all IDs in the group are null.
    """
    grouped = _with_groups(docs, config)
    return unpack_rows(
        grouped, n_shingles=F.col("size"), component_id=F.col("first.doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ID in each group, breaking ties by content hash."""
    canonical_rows = _with_groups(docs, config).filter(F.col("doc") == F.col("first"))
    dedup_window = Window.partitionBy("doc").orderBy(content_hash())
    return unpack_rows(
        canonical_rows.withColumn("repeat", F.row_number().over(dedup_window)).filter(
            "repeat = 1"
        )
    )


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts and a document-to-text mapping.

    The first DataFrame has ``left_id``, ``right_id`` and ``jaccard``, with each text identified by
    the minimum ID of its exact duplicates. The second maps each ``doc_id`` that has words to its
    ``text_id``. A cluster of n near duplicates produces about n^2/2 pairs, which
    ``near_duplicate_groups`` avoids materializing.
    """
    with working_tables(docs.sparkSession) as persist_result:
        pairs, members = _pairs_and_members(docs, config)
        return persist_result(pairs, "similar-pairs"), persist_result(members, "copies")


def _with_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with working_tables(docs.sparkSession) as persist_result:
        return join_doc_results(
            docs, persist_result(_find_duplicate_groups(docs, config), "groups")
        )


def _pairs_and_members(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    profiles = _build_shingle_profiles(docs, config)
    candidates = _find_candidates(profiles, config)
    sets = _sort_shingles_by_frequency(docs, candidates, config)
    members = _assign_blocks(sets, config).withColumn("label", F.col("node"))
    cells = _replicate_to_tile_pairs(
        members.withColumn("settled", F.lit(False)), config
    )

    def find_pairs(cell: pa.Table) -> pa.Table:
        return _find_similar_pairs(cell, config.percent)

    pairs = _traverse(
        cells, sets, find_pairs, "high bigint, low bigint, jaccard double"
    ).distinct()
    text_ids = candidates.filter("node = text").select("node", "text_id")
    for side in ("high", "low"):
        pairs = salted_join(pairs, text_ids.toDF(side, f"{side}_id"), [side])
    ids = F.sort_array(F.array("high_id", "low_id"))
    nonempty_docs = profiles.filter("size > 0").join(
        candidates.select("node", "text_id"), "node", "left"
    )
    return (
        pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"),
        nonempty_docs.select(
            "doc.doc_id", F.coalesce("text_id", "doc.doc_id").alias("text_id")
        ),
    )


def _find_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``doc`` with its set ``size`` and its group's canonical document, ``first``."""
    profiles = _build_shingle_profiles(docs, config)
    candidates = _find_candidates(profiles, config)
    sets = _sort_shingles_by_frequency(docs, candidates, config)
    roots = _find_connected_components(_assign_blocks(sets, config), sets, config).toDF(
        "text", "root"
    )

    doc_roots = salted_join(candidates, roots, ["text"], "left")
    doc_roots = stash(
        doc_roots.select("doc", F.coalesce("root", "text").alias("root")), "groups"
    )
    canonical_doc = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))["doc"].alias(
        "first"
    )
    canonical_map = (
        with_group_aggregates(doc_roots, ["root"], canonical_doc, at_least=2)
        .select("doc", "first")
        .distinct()
    )
    sizes = profiles.select("doc", "size").distinct()
    return sizes.join(canonical_map.hint("merge"), "doc", "left").withColumn(
        "first", F.coalesce("first", "doc")
    )


def _build_shingle_profiles(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row a ``node`` ID and compute its shingle count and ``probe`` sample.

    The sample contains every shingle whose fingerprint falls in a fixed range. That range is about
    a third larger than the fraction of shingles that a matching set can be missing.
    """
    sample_fraction = min((100 - config.percent) / 100 * 4 / 3 + 0.01, 1)
    digest = F.unhex(F.sha2(null_as_empty("text"), 256)).alias("digest")
    profiles = docs.select(
        doc_key(), digest, _shingle_set(config, sample_fraction).alias("set")
    )
    profiles = limit_arrow_batch_size(profiles)
    node = F.monotonically_increasing_id().alias("node")
    probe = F.col("set.shingles").alias("probe")
    return stash(profiles.select(node, "doc", "digest", "set.size", probe), "profiles")


def _find_candidates(profiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return rows that may match, with ``text`` set to the minimum node of their exact copies."""
    by_shingle = profiles.select("node", F.explode("probe").alias("shingle")).groupBy(
        "shingle"
    )
    unique_counts = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        unique_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    with_counts = profiles.filter("size > 0").join(
        unique_counts.hint("merge"), "node", "left"
    )
    candidates = with_counts.filter(
        F.coalesce("private", F.lit(0)) <= config.spare(F.col("size"))
    )
    candidates = stash(candidates.select("node", "doc", "digest"), "suspects")
    canonical_ids = F.min("node").alias("text"), F.min("doc.doc_id").alias("text_id")
    return stash(
        with_group_aggregates(candidates, ["digest"], *canonical_ids).drop(
            "digest", "members"
        ),
        "suspects",
    )


def _sort_shingles_by_frequency(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each candidate text's set size and its shared shingles, sorted rarest first."""
    canonical_docs = candidates.filter("node = text").select("doc", "node")
    texts = docs.select(doc_key(), "text").join(canonical_docs.hint("merge"), "doc")
    texts = texts.dropDuplicates(["doc"])
    sets = texts.select("node", _shingle_set(config).alias("set")).select(
        "node", "set.*"
    )
    exploded = stash(sets, "sets").select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared = with_group_aggregates(exploded, ["shingle"], at_least=2).repartition(
        "node"
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("members", "shingle")))[
        "shingle"
    ]
    return stash(
        shared.groupBy("node", "size").agg(sorted_shingles.alias("shingles")),
        "shared-sets",
    )


def _assign_blocks(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign sets to blocks by prefix shingle and compute the number of ``tiles`` per block."""
    unique_count = F.col("size") - F.size("shingles")
    prefix_length = F.greatest(
        config.spare(F.col("size")) + 1 - unique_count, F.lit(0)
    ).cast("int")
    weight = (F.size("shingles") + _BASE_SET_WEIGHT).alias("weight")
    is_lean = config.percent * (F.col("size") + unique_count) <= 100 * (
        F.col("size") - unique_count
    )
    prefix_shingle = F.explode(F.slice("shingles", 1, prefix_length)).alias("shingle")
    prefixes = sets.select("node", weight, is_lean.alias("lean"), prefix_shingle)
    members = with_group_aggregates(
        prefixes, ["shingle"], F.min("node").alias("block"), at_least=2
    )
    members = stash(
        members.select("block", "node", "weight", "lean").distinct(), "blocks"
    )
    num_tiles = F.ceil(F.sum("weight") / config.tile_weight).alias("tiles")
    return stash(
        with_group_aggregates(members, ["block"], num_tiles).drop("members"), "blocks"
    )


def _find_connected_components(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each matched node to the minimum node in its connected component.

    The first pass searches each tile independently, which connects most of a large cluster at
    linear cost. In multi-tile blocks, a second pass compares the sets outside the largest component
    against all other sets.
    """

    def find_edges(cell: pa.Table) -> pa.Table:
        return _connecting_edges(cell, config.percent)

    schema = "high bigint, low bigint"
    primary_tile = _assign_tile(F.col("tiles"))
    secondary_tile = _assign_tile(F.col("tiles"), draw=1)
    is_sampled = _assign_tile(F.lit(_CROSS_TILE_SAMPLE_INTERVAL), draw=2) == 0
    tiles = F.array_distinct(
        F.array(
            primary_tile, F.when(is_sampled, secondary_tile).otherwise(primary_tile)
        )
    )
    cells = members.withColumn("tile", F.explode(tiles)).withColumns(
        {"low_tile": F.col("tile"), "high_tile": F.col("tile"), "label": F.col("node")}
    )
    roots = connected_components(_traverse(cells, sets, find_edges, schema))

    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return roots
    new_edges = stash(
        _traverse(
            _cross_component_cells(multi_tile_members, roots, config),
            sets,
            find_edges,
            schema,
        ),
        "edges",
    )
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _cross_component_cells(
    members: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build cells pairing each set outside a block's largest component with all its candidates."""
    labelled = members.join(roots.toDF("node", "root").hint("merge"), "node", "left")
    labelled = stash(labelled.withColumn("label", F.coalesce("root", "node")), "crowds")
    components = labelled.groupBy("block", "label").agg(F.sum("weight").alias("weight"))
    largest_components = components.groupBy("block").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main")
    )
    flagged = salted_join(labelled, largest_components, ["block"]).withColumn(
        "settled", F.expr("label = main")
    )
    return _replicate_to_tile_pairs(stash(flagged, "crowds"), config)


def _assign_tile(num_tiles: Column, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("block", "node", F.lit(draw)), num_tiles)


def _replicate_to_tile_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replicate each set to every tile pair that includes its tile and could yield a new match.

    A new match requires at least one ``lean`` set and at least one set that is not ``settled``
    (already known to be connected). All sets in a tile have the same combination of these flags,
    encoded in the two low bits of the tile ID.
    """
    categories = range(4)
    category = F.expr("2 * int(settled) + int(NOT lean)")
    weights = (
        F.sum(F.when(category == n, F.col("weight")).otherwise(0)) for n in categories
    )
    tile_counts = F.array(
        *(F.ceil(weight / config.tile_weight) for weight in weights)
    ).alias("counts")
    with_counts = salted_join(
        members, members.groupBy("block").agg(tile_counts), ["block"]
    )

    def get_partner_tiles(other_category: int) -> Column:
        num_tiles = F.col("counts")[other_category]
        tile_ids = F.sequence(F.lit(other_category), 4 * num_tiles - 1, F.lit(4))
        return F.when(
            (category.bitwiseAND(other_category) == 0) & (num_tiles > 0), tile_ids
        ).otherwise(F.array())

    tiled = with_counts.withColumn(
        "tile", 4 * _assign_tile(F.col("counts")[category]) + category
    )
    return tiled.withColumn(
        "partner", F.explode(F.concat(*map(get_partner_tiles, categories)))
    ).withColumns(
        {
            "low_tile": F.least("tile", "partner"),
            "high_tile": F.greatest("tile", "partner"),
        }
    )


def _traverse(cells: DataFrame, sets: DataFrame, search, layout: str) -> DataFrame:
    cell_sets = cells.select(*_CELL_KEYS, "tile", "node", "label").join(
        sets.hint("merge"), "node"
    )
    return cell_sets.groupBy(*_CELL_KEYS).applyInArrow(search, layout)


def _shingle_set(config: SimilarityConfig, share: float = 1) -> Column:
    """Return a text's shingle count and the shingles in the lowest ``share`` of the hash space."""
    compute_sets = partial(
        _compute_shingle_sets, config.shingle_words, int(share * 2**64) - 1
    )
    return apply_text_udf(compute_sets, "size bigint, shingles array<bigint>", "text")


def _compute_shingle_sets(width: int, highest: int, texts: pa.Array) -> pa.Array:
    tokens = tokenize(texts, WORD_BYTE_CLASSES, fold_case=True)
    shingles, is_valid = tokens.ngrams(width)
    is_valid[(np.cumsum(tokens.counts) - tokens.counts)[tokens.counts > 0]] = True
    shingles = shingles[is_valid]
    text_indices = tokens.owners[is_valid]
    is_new = np.diff(text_indices, prepend=-1) != 0
    for text_shingles in np.split(shingles, np.flatnonzero(is_new)):
        text_shingles.sort()
    is_new[1:] |= shingles[1:] != shingles[:-1]
    sampled = np.flatnonzero(is_new & (shingles <= highest))
    offsets = np.searchsorted(text_indices[sampled], np.arange(len(texts) + 1))
    shingle_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), shingles[sampled].view(np.int64)
    )
    sizes = np.bincount(text_indices[is_new], minlength=len(texts))
    return pa.StructArray.from_arrays([sizes, shingle_lists], ["size", "shingles"])


def _build_signature_join(
    cell: pa.Table, percent: int, labels: list[int] | None
) -> SignatureJoin:
    """Self-join a cell's single tile, or join its two tiles with each other."""
    shingles = cell["shingles"].to_numpy()
    join = SignatureJoin(shingles, cell["size"].to_pylist(), percent, labels)
    tiles = {cell["low_tile"][0].as_py(), cell["high_tile"][0].as_py()}
    sides = [np.flatnonzero(cell["tile"].to_numpy() == tile).tolist() for tile in tiles]
    if all(sides):
        traverse = join.within if len(sides) == 1 else join.between
        traverse(*map(join.tree, sides))
    return join


def _connecting_edges(cell: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each label to the minimum label of its component within the cell."""
    labels = cell["label"].to_pylist()
    join = _build_signature_join(cell, percent, labels)
    min_label_by_root = {}
    edges = set()
    for label, member in sorted(zip(labels, range(len(labels)))):
        if min_label_by_root.setdefault(join.root(member), label) != label:
            edges.add((label, min_label_by_root[join.root(member)]))
    high, low = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.table({"high": high, "low": low})


def _find_similar_pairs(cell: pa.Table, percent: int) -> pa.Table:
    matches = np.array(
        _build_signature_join(cell, percent, None).links, np.int64
    ).reshape(-1, 3)
    nodes, sizes = (cell[name].to_numpy()[matches[:, :2]] for name in ("node", "size"))
    jaccard = matches[:, 2] / (sizes.sum(axis=1) - matches[:, 2])
    return pa.table(
        {"high": nodes.max(axis=1), "low": nodes.min(axis=1), "jaccard": jaccard}
    )
