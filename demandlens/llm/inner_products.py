"""Exact top-k inner product search over vectors sorted by descending norm.

A score cannot exceed the product of the vector and query norms (Cauchy-Schwarz). Once a query has
k results, its scan can therefore stop at the first vector whose norm is too small to beat them.
The vectors before that point are rotated into their SVD basis, where a few leading coordinates
account for most of a score and the same inequality bounds the remainder. A pair is scored in full
only if its partial sum plus that bound reaches the k-th score (Li et al., "FEXIPRO: Fast and Exact
Inner Product Retrieval in Recommender Systems", 2017).

The sorted vectors are range-partitioned into *blocks*, which are searched in *rounds* of increasing
size. Each task handles one block and one group of queries. After each round, a query's k-th score
becomes its *threshold* (the ``floor`` column), and blocks that cannot reach it are pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from demandlens.llm.rows import stash, working_tables
from demandlens.operators.joins import lookup_join, measure
from demandlens.operators.ranking import top_k
from demandlens.operators.sizes import shuffle_partitions

# Bounds are widened by this fraction of the product of norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9

_ROUND_GROWTH_FACTOR = 8
_MIN_BLOCK_ROWS = 1024

# Batch sizes within a task: queries and vectors for computing bounds, terms for exact scoring.
_QUERY_BATCH_SIZE = 512
_VECTOR_BATCH_SIZE = 2048
_TERM_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """The number of results per query, and whether to exclude vectors with the query's own id.

    The leading coordinates capture ``head_energy`` of the vectors' squared norms. Each task reads
    about ``block_bytes`` of vectors and the same amount of queries. Neither affects the results.
    """

    k: int = 20
    skip_own_id: bool = True
    head_energy: float = 0.9
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if self.k < 1:
            raise ValueError("k must be at least 1")


class Rotation(NamedTuple):
    """Right singular vectors as columns, by descending energy, and the leading coordinate count."""

    basis: np.ndarray
    head: int

    @classmethod
    def from_moments(cls, moments: np.ndarray, head_energy: float) -> "Rotation":
        """Fit from the sum of the vectors' outer products, which shares their singular directions."""
        basis, energies, _ = np.linalg.svd(moments)
        n_leading = (
            np.searchsorted(np.cumsum(energies), head_energy * energies.sum()) + 1
        )
        return cls(basis, int(n_leading))

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return low-dimensional sketches whose inner products upper-bound those of the inputs."""
        rotated = vectors @ self.basis
        residual = np.linalg.norm(rotated[:, self.head :], axis=1)
        slack = math.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(rotated, axis=1)
        return np.column_stack([rotated[:, : self.head], residual, slack])


def quantize(embedding: Column | str, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` top vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    If both have integer embeddings, scores are exact integers, and an ``OverflowError`` is raised
    if one might not fit in 64 bits. Otherwise scores are doubles. Ties go to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Vectors with
    fewer dimensions, including empty ones, are zero-padded. Duplicate rows count once, and distinct
    vectors that share an id are separate queries and candidates. If either table is empty, the
    result is empty.
    """
    element_types = (
        table.schema["embedding"].dataType.elementType for table in (queries, vectors)
    )
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    with working_tables(vectors.sparkSession) as save_result:
        query_df = _with_norm(_select_valid_vectors(queries, numeric_type))
        query_df = stash(
            query_df.withColumn("query", F.monotonically_increasing_id()), "queries"
        )
        # Identical vectors tie, so keep their k smallest ids, plus one in case of a self-match.
        candidates = top_k(
            _select_valid_vectors(vectors, numeric_type),
            ["vector"],
            ["id"],
            config.k + 1,
        )
        vector_df = stash(_with_norm(candidates.drop("rank")), "vectors")
        top_hits = _search_in_rounds(query_df, vector_df, config, numeric_type)
        return save_result(
            top_hits.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


def _select_valid_vectors(table: DataFrame, numeric_type: str) -> DataFrame:
    df = table.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return (
        df.toDF("id", "vector").filter(F.col("id").isNotNull() & is_finite).distinct()
    )


def _with_norm(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.withColumn("length", F.sqrt(squared_norm))


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum norm."""
    count, width, max_norm = df.agg(
        F.count("*"), F.max(F.size("vector")), F.max("length")
    ).first()
    return count, width or 1, max_norm or 0.0


def _search_in_rounds(
    query_df: DataFrame, vector_df: DataFrame, config: SearchConfig, numeric_type: str
) -> DataFrame:
    spark = vector_df.sparkSession
    (n_queries, n_vectors), widths, max_norms = zip(
        _compute_vector_stats(query_df), _compute_vector_stats(vector_df)
    )
    if not math.prod(max_norms) * (1 + _BOUND_TOLERANCE) < (
        2**63 if numeric_type == "bigint" else math.inf
    ):
        raise OverflowError(
            f"vectors of the lengths {max_norms} can score beyond a {numeric_type}"
        )
    block_rows = max(config.block_bytes // (8 * max(widths)), 1)
    min_parallelism = min(shuffle_partitions(spark), n_vectors // _MIN_BLOCK_ROWS + 1)
    n_blocks = max(n_vectors // block_rows + 1, min_parallelism)
    n_groups = n_queries // block_rows + 1

    rotation = _fit_rotation(vector_df, max(widths), config.head_energy)
    partitioned = vector_df.repartitionByRange(
        n_blocks, F.desc("length"), "id", F.xxhash64("vector")
    )
    blocks = stash(partitioned.withColumn("block", F.spark_partition_id()), "blocks")
    (block_max_norms,) = measure(
        stash(blocks.groupBy("block").agg(F.max("length").alias("head")), "heads")
    )

    def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _Tile(queries, block, rotation, config).best()

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_k(hits, ["query"], [F.desc("score"), "vec_id"], config.k)

    schema = f"query bigint, query_id bigint, vec_id bigint, score {numeric_type}"
    top_hits = select_top_k(spark.createDataFrame([], schema).limit(0))
    first_block = 0
    while first_block < n_blocks:
        block_ids = F.sequence(
            F.lit(first_block),
            F.lit(min(first_block * _ROUND_GROWTH_FACTOR, n_blocks - 1)),
        )
        probes = _with_score_threshold(query_df, top_hits, config.k).withColumn(
            "block", F.explode(block_ids)
        )
        upper_bound = F.col("length") * F.col("head") * (1 + _BOUND_TOLERANCE)
        probes = lookup_join(probes, block_max_norms, ["block"]).filter(
            upper_bound >= F.col("floor")
        )
        if (last_block := probes.agg(F.max("block")).first()[0]) is None:
            break
        groups = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        probed_blocks = blocks.filter(
            F.col("block").between(first_block, last_block)
        ).withColumn("group", groups)
        probes = probes.withColumn("group", F.pmod(F.hash("query"), n_groups))
        tiles = probes.groupBy("block", "group").cogroup(
            probed_blocks.groupBy("block", "group")
        )
        hits = tiles.applyInArrow(search_tile, schema)
        top_hits = stash(select_top_k(hits.union(top_hits.drop("rank"))), "best")
        first_block = last_block + 1
    return top_hits


def _with_score_threshold(
    query_df: DataFrame, top_hits: DataFrame, k: int
) -> DataFrame:
    thresholds = top_hits.filter(F.col("rank") == k).select(
        "query", F.col("score").cast("double")
    )
    joined = query_df.join(
        thresholds.toDF("query", "floor").hint("merge"), "query", "left"
    )
    return joined.withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))


def _fit_rotation(vector_df: DataFrame, width: int, head_energy: float) -> Rotation:
    """Fit a rotation to all vectors, collecting only a ``width`` by ``width`` matrix."""
    partial_sums = vector_df.select("vector").mapInArrow(
        partial(_compute_second_moments, width), "cell bigint, value double"
    )
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    moments = np.zeros(width * width)
    moments[cells.to_numpy()] = values.to_numpy()
    return Rotation.from_moments(moments.reshape(width, width), head_energy)


def _compute_second_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((width, width))
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], width).astype(float)
        moments += vectors.T @ vectors
    cells = np.flatnonzero(moments)
    yield pa.record_batch({"cell": cells, "value": moments.flat[cells]})


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix


class _VectorBlock:
    """A task's query or candidate vectors as NumPy arrays, with their ids, norms and sketches."""

    def __init__(self, table: pa.Table, rotation: Rotation):
        self.ids = table["id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.vectors = _to_padded_matrix(
            table["vector"].combine_chunks(), len(rotation.basis)
        )
        self.sketches = rotation.sketch(self.vectors)


class _Tile:
    """Top-k search for one group of queries over one block of vectors."""

    def __init__(
        self,
        queries: pa.Table,
        block: pa.Table,
        rotation: Rotation,
        config: SearchConfig,
    ):
        sorted_block = block.sort_by([("length", "descending")])
        self.asked = _VectorBlock(queries, rotation)
        self.held = _VectorBlock(sorted_block, rotation)
        self.numbers = queries["query"].to_numpy()
        self.floors = queries["floor"].to_numpy().copy()
        self.search = config
        self.scored = 0

    def best(self) -> pa.Table:
        """Return each query's top-k vectors in this block among those that meet its threshold."""
        batches = np.array_split(
            np.arange(len(self.floors)), len(self.floors) // _QUERY_BATCH_SIZE + 1
        )
        query_idx, vector_idx, scores = map(
            np.concatenate, zip(*map(self._scan, batches))
        )
        columns = [
            self.numbers[query_idx],
            self.asked.ids[query_idx],
            self.held.ids[vector_idx],
            scores,
        ]
        return pa.table(columns, ["query", "query_id", "vec_id", "score"])

    def _scan(self, active: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scan the block for the active queries, in batches that grow as their thresholds rise."""
        top_hits = (active[:0], active[:0], np.zeros(0, self.held.vectors.dtype))
        start = 0
        while start < len(self.held.ids):
            norm_bounds = (
                self.asked.lengths[active]
                * self.held.lengths[start]
                * (1 + _BOUND_TOLERANCE)
            )
            if not len(active := active[norm_bounds >= self.floors[active]]):
                break
            end = start + min(start + self.search.k + 1, _VECTOR_BATCH_SIZE)
            sketch_bounds = (
                self.asked.sketches[active] @ self.held.sketches[start:end].T
            )
            rows, columns = np.nonzero(sketch_bounds >= self.floors[active, None])
            hits = self._score(active[rows], start + columns)
            top_hits = self._leaders(*map(np.append, top_hits, hits))
            start = end
        return top_hits

    def _score(
        self, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs whose exact score meets the query's threshold, with their scores."""
        queries = self.asked.vectors
        vectors = self.held.vectors
        n_batches = len(query_idx) * vectors.shape[1] // _TERM_BATCH_SIZE + 1
        batches = zip(
            np.array_split(query_idx, n_batches), np.array_split(vector_idx, n_batches)
        )
        scores = np.concatenate(
            [(queries[q_idx] * vectors[v_idx]).sum(axis=1) for q_idx, v_idx in batches]
        )
        self.scored += len(scores)
        is_hit = scores >= self.floors[query_idx]
        if self.search.skip_own_id:
            is_hit &= self.asked.ids[query_idx] != self.held.ids[vector_idx]
        return query_idx[is_hit], vector_idx[is_hit], scores[is_hit]

    def _leaders(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, scores: np.ndarray
    ) -> tuple:
        """Keep each query's top ``k`` hits and raise its threshold to the k-th score, if any."""
        order = np.lexsort((self.held.ids[vector_idx], -scores, query_idx))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == self.search.k]
        top_idx = order[ranks <= self.search.k]
        self.floors[query_idx[kth_idx]] = scores[kth_idx]
        return query_idx[top_idx], vector_idx[top_idx], scores[top_idx]
