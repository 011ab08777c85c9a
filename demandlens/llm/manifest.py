"""Build a Merkle manifest of a dataset: a root digest and an inclusion proof for each row.

Each row is a *leaf*. The leaves of a *group*, such as a language, are ordered by id and hashed in
pairs, level by level, up to the group's *subroot*. Subroots are combined into the *root* likewise.
All digests are lower-case hex SHA-256, and a parent hashes its children's concatenated hex digests.

Each level is split into aligned *blocks* whose size is a power of two. A block is a subtree built
by a single task, and the block roots become the nodes of the next tier. A task therefore processes
one block at a time, regardless of the size or number of groups.

An audit creates a *version* of the tree for each modified leaf by path copying within its block
(see ``hash_tree``). Above the block, each version is hashed with the shared siblings in its own
row, so versions with a common ancestor never need to be grouped together.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from demandlens.llm.hash_tree import build_tree
from demandlens.llm.rows import stash, with_group_aggregates, working_tables
from demandlens.operators.joins import hot_key_salt_buckets, salted_join
from demandlens.operators.ranking import with_running_total

_PROOF_TYPE = pa.list_(pa.struct({"sibling": pa.string(), "on_left": pa.bool_()}))
_BLOCK_PROOFS_TYPE = pa.list_(
    pa.struct({"steps": _PROOF_TYPE, "copied": pa.list_(pa.string())})
)
_EDITS_TYPE = "map<int, string>"
_BLOCK_KEYS = ["group", "block"]

# Proofs are ten times the size of their leaves, so a task returns them in small batches.
_BLOCKS_PER_BATCH = 4


@dataclass(frozen=True)
class ManifestConfig:
    """The columns hashed into each leaf and the column used to group the leaves.

    A block has ``2 ** block_height`` nodes. This bounds task memory and does not affect digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    block_height: int = 10

    def __post_init__(self):
        if self.block_height < 1:
            raise ValueError("block_height must be at least 1")

    def leaf(self) -> Column:
        """Hash a row's fields, each encoded as ``<UTF-8 length>:<text>``, or ``-`` for null."""

        def encode_field(name: str) -> Column:
            text = F.col(name).cast("string")
            return F.coalesce(
                F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")
            )

        return F.sha2(F.concat(*map(encode_field, self.fields)), 256)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle tree, stored as one row per block of leaves."""

    blocks: DataFrame
    layout: ManifestConfig = ManifestConfig()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``, restoring its config from the schema metadata."""
        blocks = spark.read.parquet(path)
        metadata = blocks.schema["members"].metadata
        return cls(
            blocks, ManifestConfig(**metadata | {"fields": tuple(metadata["fields"])})
        )

    def save(self, path: str) -> None:
        """Write the blocks to a new Parquet table, storing the config in the schema metadata."""
        self.blocks.withMetadata("members", asdict(self.layout)).write.parquet(path)

    def root(self) -> str | None:
        """Return the root digest, or None if the dataset was empty."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def proofs(self, doc_ids: Collection | None = None) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

        If ``doc_ids`` is given, only their blocks are hashed. Null and unknown ids are ignored.
        """
        if doc_ids is None:
            return _select_proof_columns(_explode_block_proofs(self.blocks))
        ids = list(doc_ids)
        matching_blocks = self.blocks.where(
            F.exists("members.doc_id", lambda doc_id: doc_id.isin(ids))
        )
        return _select_proof_columns(_explode_block_proofs(matching_blocks)).where(
            F.col("doc_id").isin(ids)
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for distinct rows added or modified since the build."""
        return self._differences(docs).where("listed = 0").select("doc_id", "leaf")

    def audit(self, docs: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Verify ``docs`` against the manifest and return the ``proofs`` with a result per leaf.

        ``folded_root`` is recomputed from the current row and the original siblings; ``verified``
        is true if it equals the manifest's root. A modified row also has a ``version``: the nodes
        that differ from the original tree, ordered from leaf to root.

        A leaf is intact if any row still hashes to it, so deleted duplicates are not detected.
        Otherwise it is replaced by the ``unlisted`` row with the same id (null-safe), with ties
        broken by smallest leaf. If there is none, ``version`` is empty and ``folded_root`` is null.

        Anyone who can modify the rows may also be able to modify the manifest. If a separately
        stored ``trusted_root`` is given, rows are verified against that root instead.
        """
        with working_tables(docs.sparkSession) as materialize:
            edits = materialize(self._edits(docs), "edits")
        leaves = _explode_block_proofs(
            self.blocks.join(edits.hint("merge"), _BLOCK_KEYS, "left")
        )

        def append_parent(path: Column, step: Column) -> Column:
            return F.array_append(path, _hash_parent(F.element_at(path, -1), step))

        copied_path = F.col("copied")
        full_path = F.when(
            F.size(copied_path) > 0, F.aggregate("above", copied_path, append_parent)
        )
        leaves = _select_proof_columns(
            leaves, full_path.otherwise(copied_path).alias("version")
        )
        intact_root = F.when(
            F.isnull("version"), compute_root_from_proof("leaf", "proof")
        )
        recomputed = leaves.withColumn(
            "folded_root", intact_root.otherwise(F.get(F.reverse("version"), 0))
        )
        expected_root = F.col("root") if trusted_root is None else F.lit(trusted_root)
        return recomputed.withColumn(
            "verified", F.equal_null("folded_root", expected_root)
        )

    def _leaves(self) -> DataFrame:
        members = self.blocks.select(
            *_BLOCK_KEYS, F.posexplode("members").alias("slot", "member")
        )
        return members.selectExpr(
            *_BLOCK_KEYS, "slot", "member.doc_id", "member.digest AS leaf"
        )

    def _differences(self, docs: DataFrame) -> DataFrame:
        """Return the symmetric difference of the leaves, with each manifest count as ``listed``."""
        manifest_leaves = self._leaves().select(
            "doc_id", "leaf", F.lit(1).alias("listed")
        )
        all_leaves = manifest_leaves.union(
            docs.select("doc_id", self.layout.leaf(), F.lit(0))
        )
        leaf_counts = all_leaves.groupBy("doc_id", "leaf").agg(
            F.sum("listed").alias("listed"),
            (F.min("listed") == F.max("listed")).alias("one_sided"),
        )
        return leaf_counts.where("one_sided").drop("one_sided")

    def _edits(self, docs: DataFrame) -> DataFrame:
        """Return a map of slot to replacement leaf (null if deleted) for each changed block."""
        differences = stash(
            self._differences(docs).withColumn("id", F.struct("doc_id")), "changes"
        )
        replacement = F.min(F.when(F.col("listed") == 0, F.col("leaf"))).alias(
            "stand_in"
        )
        missing_leaves = with_group_aggregates(differences, ["id"], replacement).where(
            "listed > 0"
        )
        salt_buckets = hot_key_salt_buckets(differences, ["leaf"], F.col("listed"))
        changed_slots = salted_join(
            self._leaves(),
            missing_leaves.select("leaf", "stand_in"),
            ["leaf"],
            lanes=salt_buckets,
        )
        edits = F.map_from_entries(F.collect_list(F.struct("slot", "stand_in")))
        return changed_slots.groupBy(*_BLOCK_KEYS).agg(edits.alias("edits"))


def build_manifest(
    docs: DataFrame, config: ManifestConfig = ManifestConfig()
) -> Manifest:
    """Hash every row and build the Merkle tree. Texts are read once, in full, and never shuffled.

    Null forms its own group and sorts first, followed by the other groups in byte order. Within a
    group, null ids sort first and ties on id are broken by digest. Each duplicate row gets its own
    leaf. Null and empty fields hash differently, and columns outside the config are ignored. A
    single leaf is its own subroot. An empty table has no root and no proofs.
    """
    height = config.block_height
    with working_tables(docs.sparkSession) as materialize:
        # Wrap the group key in a struct to make joins on it null-safe.
        group = F.struct(F.col(config.group_by).alias("name"))
        leaves = docs.select(group, "doc_id", config.leaf()).toDF(
            "group", "doc_id", "digest"
        )
        blocks = _group_into_blocks(
            _assign_positions(leaves, "doc_id", "digest"), height, "doc_id"
        )
        block_proofs = stash(
            _compute_roots_and_proofs(_block_roots(blocks, height), height),
            "group-paths",
        )

        subroots = block_proofs.where("position = 0").select(
            F.lit(0).alias("group"),
            F.col("group").alias("owner"),
            F.col("root").alias("digest"),
        )
        subroots = stash(_assign_positions(subroots, "owner"), "subroots")
        group_positions = subroots.select("position", "owner").hint("merge")
        subroot_proofs = (
            _compute_roots_and_proofs(subroots, height)
            .join(group_positions, "position")
            .selectExpr("owner AS group", "proof AS onward", "root")
        )

        paths = block_proofs.withColumnsRenamed(
            {"position": "block", "root": "subroot"}
        )
        paths = salted_join(
            paths,
            subroot_proofs,
            ["group"],
            lanes=hot_key_salt_buckets(paths, ["group"]),
        )
        paths = paths.select(
            *_BLOCK_KEYS, F.concat("proof", "onward").alias("above"), "subroot", "root"
        )
        manifest_blocks = blocks.drop("width", "top").join(
            paths.hint("merge"), _BLOCK_KEYS
        )
        return Manifest(materialize(manifest_blocks, "manifest"), config)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its inclusion proof."""
    return F.aggregate(proof, leaf, _hash_parent)


def _hash_parent(node: Column, step: Column) -> Column:
    left = F.when(step.on_left, step.sibling)
    right = F.when(~step.on_left, step.sibling)
    return F.sha2(F.concat_ws("", left, node, right), 256)


def _assign_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's ``position`` within its group, and the group's node count as ``width``."""
    # A unique tiebreaker lets a large run of identical rows be split across several ranges.
    nodes = stash(nodes.withColumn("serial", F.monotonically_increasing_id()), "nodes")
    numbered = with_running_total(
        nodes, ["group"], [*order_by, "serial"], F.lit(1)
    ).drop("serial")
    return numbered.withColumnsRenamed(
        {"total_before": "position", "group_total": "width"}
    )


def _group_into_blocks(nodes: DataFrame, height: int, *extra_cols: str) -> DataFrame:
    """Group numbered nodes into aligned blocks and add each block's root digest as ``top``."""
    members = F.sort_array(F.collect_list(F.struct("position", "digest", *extra_cols)))
    block = F.shiftright("position", height).alias("block")
    remaining_levels = F.when(
        F.col("width") > 1, F.length(F.bin(F.col("width") - 1))
    ).otherwise(0)
    blocks = nodes.groupBy("group", block, "width").agg(members.alias("members"))
    blocks = blocks.withColumn("height", F.least(remaining_levels, F.lit(height)))
    block_root = F.arrow_udf(_compute_root_digests, "string")(
        "members.digest", "height"
    )
    return stash(blocks.withColumn("top", block_root), "blocks")


def _block_roots(blocks: DataFrame, height: int) -> DataFrame:
    """Return the block roots as the numbered nodes of the next tier."""
    width = F.shiftright(F.col("width") - 1, height) + 1
    roots = blocks.select("group", "block", width, "top")
    return roots.toDF("group", "position", "width", "digest")


def _compute_roots_and_proofs(nodes: DataFrame, height: int) -> DataFrame:
    """Recursively compute the group ``root`` and inclusion ``proof`` for each numbered node."""
    empty_proof = F.array().cast(from_arrow_type(_PROOF_TYPE)).alias("proof")
    singletons = nodes.where("width = 1").select(
        "group", "position", empty_proof, "digest"
    )
    singletons = singletons.withColumnRenamed("digest", "root")
    remaining = nodes.where("width > 1")
    if remaining.isEmpty():
        return singletons
    blocks = _group_into_blocks(remaining, height)
    paths = _compute_roots_and_proofs(_block_roots(blocks, height), height).toDF(
        *_BLOCK_KEYS, "above", "root"
    )
    members = _explode_block_proofs(blocks.join(paths.hint("merge"), _BLOCK_KEYS))
    return singletons.union(members.select(*singletons.columns))


def _explode_block_proofs(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per member, with its ``proof`` and any ``copied`` path nodes."""
    if "edits" not in blocks.columns:
        blocks = blocks.withColumn("edits", F.lit(None).cast(_EDITS_TYPE))
    passthrough_fields = blocks.drop("edits").schema.fields
    output_schema = StructType(
        [
            *passthrough_fields,
            StructField("opened", from_arrow_type(_BLOCK_PROOFS_TYPE)),
        ]
    )
    block_cols = [field.name for field in passthrough_fields if field.name != "members"]
    member_proofs = F.inline(F.arrays_zip("members", "opened"))
    rows = blocks.mapInArrow(_build_batch_proofs, output_schema).select(
        *block_cols, member_proofs
    )
    proof = F.concat("opened.steps", "above").alias("proof")
    return rows.select(*block_cols, "members.*", "opened.copied", proof)


def _select_proof_columns(members: DataFrame, *extra_cols: Column) -> DataFrame:
    leaf = F.col("digest").alias("leaf")
    return members.select("doc_id", leaf, "subroot", "root", "proof", *extra_cols)


def _compute_root_digests(digests: pa.Array, heights: pa.Array) -> pa.Array:
    roots = (
        build_tree(block_digests.as_py(), height.as_py())
        for block_digests, height in zip(digests, heights)
    )
    return pa.array([root.digest for root in roots], pa.string())


def _build_batch_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
            chunk = batch.slice(offset, _BLOCKS_PER_BATCH)
            digests = (
                members.values.field("digest").to_pylist()
                for members in chunk["members"]
            )
            heights = chunk["height"].to_pylist()
            edits = chunk["edits"].to_pylist()
            block_proofs = pa.array(
                list(map(_build_block_proofs, digests, heights, edits)),
                _BLOCK_PROOFS_TYPE,
            )
            yield chunk.drop_columns("edits").append_column("opened", block_proofs)


def _build_block_proofs(
    digests: list[str], height: int, edits: list[tuple] | None
) -> list[tuple]:
    tree = build_tree(digests, height)
    copied_paths = {
        slot: tree.with_leaf(slot, replacement).path_from(slot) if replacement else []
        for slot, replacement in edits or ()
    }
    return [(steps, copied_paths.get(slot)) for slot, steps in enumerate(tree.proofs())]
