"""Tests that pruned inner product search matches brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandlens.llm import inner_products, queries, statements
from demandlens.llm.inner_products import (
    Rotation,
    SearchConfig,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import assert_matches_duckdb, with_conflicting_columns


def table(spark, rows, element_type="bigint"):
    df = spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )
    extra_columns = {
        name: F.lit(name) for name in ("id", "vector", "length", "rank", "score")
    }
    return with_conflicting_columns(df.coalesce(2)).withColumns(extra_columns)


def brute_force_top_k(query_rows, corpus_rows, k, skip_own_id=True) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if not (skip_own_id and vec_id == query_id)
        )
        ranked = enumerate(scores[:k], start=1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def run_search(
    spark, query_rows, corpus_rows, config, element_type="bigint"
) -> list[tuple]:
    result = top_inner_products(
        table(spark, query_rows, element_type),
        table(spark, corpus_rows, element_type),
        config,
    )
    return sorted(map(tuple, result.collect()))


def test_nearest_vectors_query_matches_duckdb(spark, sample_tables):
    rows = queries.nearest_vectors(spark, sample_tables).collect()
    assert_matches_duckdb(rows, statements.NEAREST_VECTORS, sample_tables)


def test_handles_ties_duplicates_and_negative_scores_across_blocks(either_spark):
    rng = np.random.default_rng(3)
    vectors = [
        *rng.integers(0, 4, (200, 4)).tolist(),
        *[[3, 3, 3, 2]] * 100,
        [0] * 4,
        [-1] * 4,
    ]
    corpus_rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_rows = corpus_rows[::7] + corpus_rows[-2:-1]
    config = SearchConfig(k=5, block_bytes=8 * 4 * 12)
    assert run_search(
        either_spark, query_rows, corpus_rows, config
    ) == brute_force_top_k(query_rows, corpus_rows, 5)


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid = [(1, [1.5, -2.0]), (2, [0.25]), (3, []), (4, [4.0] * 700), (4, [-1.0, 8.0])]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    rows = valid + invalid + valid[:2]
    assert run_search(spark, rows, rows, SearchConfig(), "float") == brute_force_top_k(
        valid, valid, 20
    )


def test_query_can_match_own_id_when_skip_is_disabled(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 0])]
    expected = brute_force_top_k(rows, rows, 1, skip_own_id=False)
    assert (
        run_search(spark, rows, rows, SearchConfig(k=1, skip_own_id=False)) == expected
    )
    assert expected[0] == (1, 1, 1, 2**62 + 1)


def test_raises_when_scores_may_overflow(spark):
    with pytest.raises(OverflowError):
        run_search(spark, [(1, [2**32])], [(2, [2**31])], SearchConfig())


@pytest.mark.parametrize("sides", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_input_returns_no_rows(spark, sides):
    assert run_search(spark, *sides, SearchConfig()) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(spark, [(1, [0.99, -0.001, math.nan, math.inf, None])], "float")
    assert df.select(quantize("embedding", 64)).first()[0] == [63, -1, None, None, None]


def test_prunes_blocks_of_low_norm_vectors(spark, monkeypatch):
    corpus_rows = [(n, [1000 + n, 1]) for n in range(10)] + [
        (n, [n, 1]) for n in range(10, 300)
    ]
    stashed_names = []
    original_stash = inner_products.stash
    monkeypatch.setattr(
        inner_products,
        "stash",
        lambda *args: stashed_names.append(args[1]) or original_stash(*args),
    )
    config = SearchConfig(k=3, block_bytes=8 * 2 * 20)
    assert run_search(spark, corpus_rows[:2], corpus_rows, config) == brute_force_top_k(
        corpus_rows[:2], corpus_rows, 3
    )
    assert stashed_names.count("best") == 1


def test_rotation_prunes_most_candidates_even_with_equal_norms():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 48))
    vectors += 0.05 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = pa.table(
        {"id": range(4000), "vector": vectors.tolist(), "length": np.ones(4000)}
    )
    query_batch = block[:50].append_column("query", block["id"][:50])
    query_batch = query_batch.append_column("floor", pa.array([-math.inf] * 50))

    fitted = Rotation.from_moments(vectors.T @ vectors, 0.9)
    tiles = [
        inner_products._Tile(query_batch, block, rotation, SearchConfig(k=5))
        for rotation in (fitted, Rotation(np.eye(48), fitted.head))
    ]
    assert fitted.head == 4 and tiles[0].best() == tiles[1].best()
    assert tiles[0].scored < 0.02 * 50 * 4000 < tiles[1].scored
