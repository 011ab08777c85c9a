"""Tests that the block-based Merkle tree matches an in-memory reference built level by level."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlens.llm.hash_tree import Node, build_tree
from demandlens.llm.manifest import (
    ManifestConfig,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"

# Synthetic rows: one large group, several small groups, and edge-case values.
ROWS = [
    *((3 * n - 20, "web", "en", n, f"text {n}") for n in range(37)),
    *(
        (100 + n, None, lang, None, "é")
        for n, lang in enumerate(["", "Z", "ｚ", "\U0001f600"])
    ),
    (7, "-", None, 0, ""),
    (7, None, None, 0, None),
    (None, "web", None, -1, "long " * 200_000),
    *[(200, "web", "de", 1, "twice")] * 2,
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_levels(nodes: list[str]) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *build_merkle_levels(
            [digest(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)]
        ),
    ]


def steps(levels: list[list[str]], leaf_index: int) -> tuple:
    sibling_positions = (
        (level, (leaf_index >> height) ^ 1) for height, level in enumerate(levels[:-1])
    )
    return tuple(
        (level[n] if n < len(level) else None, n % 2 == 0)
        for level, n in sibling_positions
    )


def path(leaf: str, proof: tuple) -> list[str]:
    nodes = [leaf]
    for sibling, on_left in proof:
        nodes.append(
            digest(sibling, nodes[-1]) if on_left else digest(nodes[-1], sibling or "")
        )
    return nodes


def reference_proofs(rows: list[tuple]) -> list[tuple]:
    """Return each row with its expected leaf hash, subroot, root and Merkle proof."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_merkle_levels(list(map(leaf_of, group))) for group in groups]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees])
    return [
        (
            row,
            tree[0][n],
            tree[-1][0],
            top_tree[-1][0],
            steps(tree, n) + steps(top_tree, group_index),
        )
        for group_index, (group, tree) in enumerate(zip(groups, trees))
        for n, row in enumerate(group)
    ]


def table(spark, rows):
    extra_columns = {
        name: F.lit(name) for name in ("group", "digest", "leaf", "position", "listed")
    }
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(3)
    ).withColumns(extra_columns)


@pytest.fixture(scope="module")
def manifest(spark_without_broadcasts):
    return build_manifest(
        table(spark_without_broadcasts, ROWS), ManifestConfig(block_height=2)
    )


@given(st.integers(1, 40), st.data())
def test_leaf_update_copies_ancestors_and_shares_other_nodes(size, data):
    def collect_node_ids(node: Node) -> set[int]:
        return {id(node)}.union(*map(collect_node_ids, node.children))

    leaves = [digest(str(n)) for n in range(size)]
    index = data.draw(st.integers(0, size - 1))
    original = build_tree(leaves, (size - 1).bit_length())
    updated = original.with_leaf(index, "new")
    assert original.digest == build_merkle_levels(leaves)[-1][0]
    assert (
        updated.digest
        == build_merkle_levels([*leaves[:index], "new", *leaves[index + 1 :]])[-1][0]
    )
    assert (
        len(collect_node_ids(updated) - collect_node_ids(original))
        == original.height + 1
    )


def test_proofs_match_reference_across_block_tiers(manifest):
    proofs = manifest.proofs()
    actual = Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in proofs.collect()
    )
    assert actual == Counter((row[0], *rest) for row, *rest in reference_proofs(ROWS))
    assert proofs.filter(
        compute_root_from_proof("leaf", "proof") != F.col("root")
    ).isEmpty()
    assert manifest.blocks.agg(F.max(F.size("members"))).first()[0] == 4


def test_root_is_independent_of_row_order_and_block_size(spark, manifest):
    assert build_manifest(table(spark, ROWS[::-1])).root() == manifest.root()


def test_saved_manifest_detects_modified_missing_and_added_rows(
    spark, manifest, tmp_path
):
    manifest.blocks.write.parquet(str(tmp_path / "manifest"))
    saved = Manifest(spark.read.parquet(str(tmp_path / "manifest")))
    modified = {
        row: (*row[:4], "altered")
        for row in (*ROWS[:2], ROWS[36], ROWS[38], *ROWS[42:45])
    }
    missing = ROWS[10]
    added = (999, "web", "en", 3, "new")
    current_df = table(
        spark, [*(modified.get(row, row) for row in ROWS if row != missing), added]
    )

    def build_expected_audit_row(
        row: tuple, leaf: str, _, root: str, proof: tuple
    ) -> tuple:
        if row in modified:
            updated_path = path(leaf_of(modified[row]), proof)
            return leaf, updated_path, updated_path[-1], False
        return (leaf, [], None, False) if row == missing else (leaf, None, root, True)

    audit_rows = (
        saved.audit(current_df)
        .select("leaf", "version", "folded_root", "verified")
        .collect()
    )
    assert sorted(map(tuple, audit_rows)) == sorted(
        build_expected_audit_row(*row) for row in reference_proofs(ROWS)
    )
    expected_unlisted = {(row[0], leaf_of(row)) for row in (*modified.values(), added)}
    assert set(map(tuple, saved.unlisted(current_df).collect())) == expected_unlisted


def test_single_leaf_is_the_root(spark):
    modified = (*ROWS[0][:4], "altered")
    (row,) = (
        build_manifest(table(spark, ROWS[:1])).audit(table(spark, [modified])).collect()
    )
    assert row.leaf == row.subroot == row.root == leaf_of(ROWS[0])
    assert (row.proof, row.folded_root, row.verified) == ([], leaf_of(modified), False)


def test_empty_manifest_has_no_root(spark):
    empty = build_manifest(table(spark, []))
    assert empty.root() is None and empty.audit(table(spark, ROWS[:1])).isEmpty()
