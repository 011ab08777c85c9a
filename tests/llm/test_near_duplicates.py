"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm import near_duplicates, queries, statements
from demandlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from demandlens.llm.signature_tree import SignatureJoin
from tests.llm.corpus import (
    assert_matches_duckdb,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)

EDGE_CASE_ROWS = [
    (1, "a b c d e f g"),
    (2, "a b c d e f g h"),
    (3, "k l m n o p"),
    (4, "k l m n o p q"),
    (5, "Two  Words"),
    (6, "\ttwo\nwords "),
    (7, "two words more"),
    (8, "É"),
    (9, "é"),
    (10, None),
    (11, ""),
    (12, ""),
    (13, " \n"),
    (14, generate_text(1, 60_000)),
    (15, replace_random_words(generate_text(1, 60_000), 1, 900)),
    (16, generate_text(2, 50)),
    (16, generate_text(2, 50)),
    (17, generate_text(3, 50)),
    (17, generate_text(2, 50)),
    (None, generate_text(3, 50)),
    (None, generate_text(4, 50)),
    (18, "x " * 500),
    (19, "x " * 5),
]


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def links(sets: list, threshold_percent: int = 75) -> set:
    return {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    }


def find_connected_components(num_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([n]) for n in range(num_nodes)]
    for a, b in edges:
        if b not in components[a]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return components


def brute_force(rows: list) -> Counter:
    sets = [shingles(text) for _, text in rows]
    member_ids = [
        {rows[n][0] for n in component} - {None}
        for component in find_connected_components(len(rows), links(sets))
    ]
    return Counter(
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, sets, member_ids)
    )


def make_near_duplicate_rows() -> list:
    """Generate near duplicates around the threshold, a long chain, and texts sharing a passage."""
    rng = random.Random(0)
    chain_words = generate_text(3, 400).split()
    texts = [
        replace_random_words(generate_text(n % 2, 120), n, rng.randrange(6))
        for n in range(160)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 12)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(n, rng.randrange(2, 30))}"
        for n in range(10, 70)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def run_signature_join(
    sets: list, threshold_percent: int, labels: list | None
) -> SignatureJoin:
    join = SignatureJoin(
        [np.array(list(shingle_set)) for shingle_set in sets],
        [*map(len, sets)],
        threshold_percent,
        labels,
    )
    join.within(join.tree(range(len(sets))))
    return join


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 100),
)
def test_tree_pruning_has_no_false_negatives(sets, threshold_percent):
    expected = links(sets, threshold_percent)
    assert {
        tuple(sorted(edge[:2]))
        for edge in run_signature_join(sets, threshold_percent, None).links
    } == expected
    spanning_edges = [
        edge[:2]
        for edge in run_signature_join(
            sets, threshold_percent, list(range(len(sets)))
        ).links
    ]
    assert find_connected_components(
        len(sets), spanning_edges
    ) == find_connected_components(len(sets), expected)


def test_signature_bit_collisions_do_not_drop_pairs():
    sets = [frozenset(range(9000)), frozenset(range(500, 9500))]
    sets += [frozenset([-n]) for n in range(1, 300)]
    assert [overlap for *_, overlap in run_signature_join(sets, 75, None).links] == [
        8500
    ]


def test_traversal_prunes_most_pairs():
    sets = [
        frozenset(range(100 * (n // 2), 100 * (n // 2) + 90 + n % 2))
        for n in range(512)
    ]
    assert len((sparse_join := run_signature_join(sets, 75, None)).links) == 256
    dense_join = run_signature_join(
        [frozenset([*range(90), -n]) for n in range(512)], 75, list(range(512))
    )
    assert len(dense_join.links) == 511
    assert max(sparse_join.visits, dense_join.visits) < 512 * 511 / 2 / 2


def test_groups_match_brute_force_on_edge_case_rows(spark):
    result = near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)).collect()
    actual = Counter((row.doc_id, row.n_shingles, row.component_id) for row in result)
    assert actual == brute_force(EDGE_CASE_ROWS)
    assert {
        (2, 4, 1),
        (4, 3, 4),
        (6, 1, 5),
        (9, 1, 9),
        (12, 0, 12),
        (None, 46, 17),
    } <= set(actual)
    assert_conflicting_columns_preserved(result)


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    expected_ids = [1, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14, 16, 17, None, 18]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected_ids)
    assert_conflicting_columns_preserved(deduplicated)


def test_groups_match_brute_force_with_many_tiles_per_block(spark_without_broadcasts):
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(tile_weight=8000)
    groups_df = near_duplicate_groups(documents(spark_without_broadcasts, rows), config)
    assert Counter(
        groups_df["doc_id", "n_shingles", "component_id"].collect()
    ) == brute_force(rows)


def test_pairs_and_membership_cover_all_matches(spark):
    rows = make_near_duplicate_rows()
    pairs, members = similar_pairs(
        documents(spark, rows), SimilarityConfig(tile_weight=20_000)
    )
    canonical_ids = dict(members.collect())
    assert all(
        rows[canonical_id][1] == rows[doc_id][1] and canonical_id <= doc_id
        for doc_id, canonical_id in canonical_ids.items()
    )
    sets = [shingles(text) for _, text in rows]
    expected = {
        tuple(sorted((canonical_ids[a], canonical_ids[b]))) for a, b in links(sets)
    }
    assert sorted(pairs.collect()) == sorted(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected
        if a != b
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(documents(spark, [])).select("component_id").collect()
        == []
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_jaccard_groups_query_matches_brute_force_and_duckdb(spark, small_tables):
    rows = queries.read_table(spark, small_tables, "documents")[
        "doc_id", "text"
    ].collect()
    actual = queries.jaccard_groups(spark, small_tables).collect()
    assert Counter(actual) == brute_force(rows)
    assert any(row.doc_id != row.component_id for row in actual)
    assert_matches_duckdb(actual, statements.JACCARD_GROUPS, small_tables)


def test_shared_template_does_not_inflate_candidate_shuffle(spark, monkeypatch):
    template = generate_text(0, 104)
    suffix_lengths = [*[20] * 150, *range(21, 31), 6, 12]
    texts = [
        f"{template} {generate_text(n, count, 10**9)}"
        for n, count in enumerate(suffix_lengths, 1)
    ]
    shuffle_row_counts = []
    original_traverse = near_duplicates._traverse
    monkeypatch.setattr(
        near_duplicates,
        "_traverse",
        lambda *args: shuffle_row_counts.append(args[0].count())
        or original_traverse(*args),
    )
    pairs, _ = similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(tile_weight=5000)
    )
    assert (
        {row[:2] for row in pairs.collect()}
        == links(list(map(shingles, texts)))
        != set()
    )
    assert shuffle_row_counts[0] < 2 * len(texts)
