"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Each window selects an *anchor* within it based
only on its content (a minimizer), so identical windows have identical anchors and adjacent windows
usually share one. A *piece* is the substring covered by a run of windows with the same anchor.

1. Count the anchors. Windows whose anchor occurs only once must be unique.
2. Deduplicate the remaining pieces and partition them into buckets by anchor. Skewed anchors are
   replaced with longer ones until every group is within the size limit.
3. Build a suffix array per bucket to find its unique windows by exact byte comparison.
4. Remove all bytes covered by a non-unique window.

Hashes only determine which windows are compared; a collision adds work but never changes the
result. Word-level repeats are found by the same algorithm, with words as the unit instead of bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.ranges import (
    RANGES_TYPE,
    normalize_ranges,
    complement_ranges,
    merge_ranges,
    span,
)
from demandlens.llm.rows import (
    join_doc_results,
    doc_key,
    null_as_empty,
    stash,
    unpack_rows,
    word_count,
    working_tables,
)
from demandlens.llm.tokens import HASH_MULTIPLIER, limit_arrow_batch_size
from demandlens.llm.units import (
    ByteUnit,
    TextUnit,
    WordUnit,
    word_ranges_to_byte_ranges,
)
from demandlens.operators.joins import lookup_join, measure
from demandlens.operators.sizes import shuffle_partitions

MIN_BYTES = 400

# Target average number of pieces per bucket, and the maximum for any single anchor.
MAX_PIECES_PER_BUCKET = 4096

# Maximum windows per piece in each round of splitting skewed keys. At 1 the anchor is the whole
# window, so no skew remains.
_SPLIT_WINDOW_COUNTS = (16, 1)

_LOCATION_COLUMNS = ("doc_id", "version", "first")


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = None,
    bucket_pieces: int = MAX_PIECES_PER_BUCKET,
    remove_words: bool = True,
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte ranges ``[first, end)``, and ``kept_bytes``.

    A byte of UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs
    at another position, in the same document or another; occurrences may overlap. All occurrences
    are removed, so duplicate rows lose their entire text. Nothing is removed from null, empty or
    shorter texts.

    If ``min_words`` is set, repeated runs of that many words are also removed, regardless of byte
    length or whitespace. Both rules are exact and are evaluated on the original input. If
    ``remove_words`` is false, these runs are retained and reported in ``repeated_words`` as ranges
    of word indices.
    """
    if min_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_bytes and min_words must be at least 1")
    unique_windows = _unique_windows_by_doc(docs, min_bytes, min_words, bucket_pieces)
    rows = join_doc_results(docs, unique_windows).withColumn(
        "content", null_as_empty("row.text").cast("binary")
    )
    size = F.length("content")
    repeated_ranges = _repeated_ranges(F.col("unique"), size, min_bytes)
    report_columns = (
        {"repeated_words": _repeated_word_ranges(min_words)}
        if min_words and not remove_words
        else {}
    )
    if min_words and remove_words:
        rows = rows.withColumn(
            "by_words",
            word_ranges_to_byte_ranges(
                F.col("content"), _repeated_word_ranges(min_words)
            ),
        )
        repeated_ranges = normalize_ranges(F.concat(repeated_ranges, "by_words"))
    retained_parts = F.transform(
        "kept", lambda run: ByteUnit.cut("content", run.first, run.end).cast("string")
    )
    return unpack_rows(
        rows.withColumn("kept", complement_ranges(repeated_ranges, size)),
        removed=complement_ranges(F.col("kept"), size),
        kept_bytes=F.array_join(retained_parts, "").cast("binary"),
        **{name: merge_ranges(ranges) for name, ranges in report_columns.items()},
    )


def remove_byte_ranges(text: Column, removed: Column) -> Column:
    """Delete the ``removed`` byte ranges from the text, including partially covered characters."""

    def remove_ranges(content: Column) -> Column:
        retained_ranges = complement_ranges(removed, F.length(content))
        return F.array_join(
            F.transform(
                retained_ranges, lambda run: _slice_at_char_boundaries(content, run)
            ),
            "",
        )

    # Bind the text to a lambda argument so it is cast to binary once rather than once per range.
    cleaned_text = F.transform(F.array(text.cast("binary")), remove_ranges)[0]
    return F.when(F.size(removed) == 0, text).otherwise(cleaned_text)


def _slice_at_char_boundaries(content: Column, byte_range: Column) -> Column:
    def count_continuation_bytes(positions: list[Column]) -> Column:
        """Count the consecutive UTF-8 continuation bytes at the start of ``positions``."""
        is_continuation = [
            F.hex(ByteUnit.cut(content, pos, pos + 1)).between("80", "BF")
            for pos in positions
        ]
        return (
            F.array_position(F.array(*is_continuation, F.lit(False)), False) - 1
        ).cast("int")

    first = byte_range.first + count_continuation_bytes(
        [byte_range.first + offset for offset in range(3)]
    )
    end = byte_range.end - count_continuation_bytes(
        [byte_range.end - offset for offset in range(3)]
    )
    return ByteUnit.cut(content, first, end).cast("string")


def _repeated_ranges(unique_ranges: Column, size: Column, length: int) -> Column:
    """Return the byte or word range covered by each run of non-unique windows."""
    repeated = complement_ranges(unique_ranges, size - length + 1)
    return F.transform(repeated, lambda run: span(run.first, run.end + length - 1))


def _repeated_word_ranges(min_words: int) -> Column:
    return _repeated_ranges(F.col("unique_words"), word_count("row.text"), min_words)


def _unique_windows_by_doc(
    docs: DataFrame, min_bytes: int, min_words: int | None, bucket_pieces: int
) -> DataFrame:
    """Return ``unique`` byte windows per ``doc``, plus ``unique_words`` if ``min_words`` is set."""
    content = null_as_empty("text").cast("binary").alias("content")
    texts = limit_arrow_batch_size(docs.select(doc_key(), content))

    def find_windows(unit: TextUnit, length: int) -> DataFrame:
        eligible_texts = texts.filter(F.length("content") >= length)
        with working_tables(docs.sparkSession) as persist_result:
            return persist_result(
                _find_unique_windows(eligible_texts, unit, length, bucket_pieces),
                "unique-windows",
            )

    if not min_words:
        return find_windows(ByteUnit, min_bytes)
    with working_tables(docs.sparkSession) as persist_result:
        word_windows = find_windows(WordUnit, min_words).toDF("doc", "unique_words")
        combined = find_windows(ByteUnit, min_bytes).join(
            word_windows.hint("merge"), "doc", "full"
        )
        return persist_result(combined, "unique-windows")


def _find_unique_windows(
    texts: DataFrame, unit: TextUnit, length: int, bucket_pieces: int
) -> DataFrame:
    """Return sorted ranges of windows that occur only once, for each ``doc`` that has any."""
    known_unique = stash(
        _ranges_by_doc(_find_unique_anchor_runs(texts, unit, length)), "lone-anchors"
    )
    pieces = _extract_candidate_pieces(
        texts.join(known_unique.hint("merge"), "doc", "left"), unit, length
    )
    unique_runs = _find_unique_runs_by_suffix_array(
        _split_skewed_keys(pieces, unit, length, bucket_pieces),
        unit,
        length,
        bucket_pieces,
    )
    ranges = F.sort_array(F.flatten(F.collect_list("unique")))
    return (
        known_unique.union(_ranges_by_doc(unique_runs))
        .groupBy("doc")
        .agg(ranges.alias("unique"))
    )


def _find_unique_anchor_runs(
    texts: DataFrame, unit: TextUnit, length: int
) -> DataFrame:
    """Return the runs of windows whose anchor occurs only once in the corpus."""
    segments = unit.outside(texts, F.lit(None).cast(RANGES_TYPE), length)
    schema = (
        segments.select(*_LOCATION_COLUMNS).schema.toDDL() + ", end int, key bigint"
    )
    runs = segments.mapInArrow(partial(_emit_runs, unit, length), schema)
    run_counts = runs.groupBy("key").agg(
        F.count("*").alias("runs"), *_any_value_aggregates(*_LOCATION_COLUMNS, "end")
    )
    return run_counts.filter("runs = 1")


def _extract_candidate_pieces(
    texts: DataFrame, unit: TextUnit, length: int
) -> DataFrame:
    """Extract the distinct pieces covering all windows not yet known to be ``unique``."""
    segments = unit.outside(texts, F.col("unique"), length)
    schema = segments.select(*_LOCATION_COLUMNS).schema.toDDL()
    schema += ", key bigint, anchor int, piece binary, copies bigint"
    return _deduplicate_pieces(
        segments.mapInArrow(partial(_emit_pieces, unit, length), schema)
    )


def _split_skewed_keys(
    pieces: DataFrame, unit: TextUnit, length: int, max_per_key: int
) -> DataFrame:
    """Split pieces so that at most ``max_per_key`` share a key, preserving all windows."""
    unskewed_dfs = []
    for max_windows in _SPLIT_WINDOW_COUNTS:
        skewed_keys = (
            pieces.groupBy("key")
            .count()
            .filter(F.col("count") > max_per_key)
            .select("key")
        )
        skewed_keys = stash(skewed_keys, "crowded-anchors")
        if skewed_keys.isEmpty():
            break
        (skewed_keys,) = measure(skewed_keys)
        unskewed_dfs.append(lookup_join(pieces, skewed_keys, ["key"], "left_anti"))
        pieces = lookup_join(pieces, skewed_keys, ["key"], "left_semi")
        pieces = _deduplicate_pieces(
            _split_and_rekey_pieces(pieces, unit, length, max_windows)
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces)


def _split_and_rekey_pieces(
    pieces: DataFrame, unit: TextUnit, length: int, max_windows: int
) -> DataFrame:
    """Split pieces at fixed offsets from the anchor and rekey each by its windows' shared text."""
    anchor = F.col("anchor")
    num_windows = unit.size("piece") - length + 1
    min_distance = anchor - num_windows + 1
    distances = F.sequence(
        min_distance - min_distance % max_windows, anchor, F.lit(max_windows)
    )
    max_start = anchor - F.col("distance")
    min_start = max_start - max_windows + 1
    first = F.greatest(min_start, F.lit(0))
    last = F.least(max_start, num_windows - 1)
    return pieces.withColumn("distance", F.explode(distances)).withColumns(
        {
            "key": F.xxhash64(
                unit.cut("piece", max_start, F.greatest(min_start + length, anchor + 1))
            ),
            "piece": unit.cut("piece", first, last + length),
            "anchor": anchor - first,
            "first": F.col("first") + first,
        }
    )


def _find_unique_runs_by_suffix_array(
    pieces: DataFrame, unit: TextUnit, length: int, bucket_pieces: int
) -> DataFrame:
    """Bucket pieces by key and find runs of unique windows with a suffix array per bucket."""
    num_buckets = max(
        pieces.count() // bucket_pieces, 4 * shuffle_partitions(pieces.sparkSession)
    )
    schema = pieces.select(*_LOCATION_COLUMNS).schema.toDDL() + ", end int"

    def find_unique_runs(bucket: pa.Table) -> pa.Table:
        return _find_unique_runs_in_bucket(bucket, unit, length)

    bucketed = pieces.withColumns(
        {
            "bucket": F.pmod(F.xxhash64("key"), num_buckets),
            "windows": unit.size("piece") - length + 1,
        }
    )
    return bucketed.groupBy("bucket").applyInArrow(find_unique_runs, schema)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    copies = F.sum("copies").alias("copies")
    return stash(
        pieces.groupBy("key", "anchor", "piece").agg(
            copies, *_any_value_aggregates(*_LOCATION_COLUMNS)
        ),
        "pieces",
    )


def _any_value_aggregates(*names: str) -> list[Column]:
    """Return aggregates that pick one value per column. Only meaningful for single-row groups."""
    return [F.min(name).alias(name) for name in names]


def _ranges_by_doc(runs: DataFrame) -> DataFrame:
    ranges = F.sort_array(F.collect_list(F.struct("first", "end")))
    return (
        runs.groupBy("doc_id", "version")
        .agg(ranges.alias("unique"))
        .select(F.struct("doc_id", "version").alias("doc"), "unique")
    )


class _AnchoredRuns(NamedTuple):
    """Runs of windows that share an anchor, stored as offsets that ``pieces`` can slice by."""

    pieces: Callable[[np.ndarray, np.ndarray], Iterator[bytes]]
    places: pa.RecordBatch
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def _iter_anchored_runs(
    batches: Iterator[pa.RecordBatch], unit: TextUnit, length: int
) -> Iterator[_AnchoredRuns]:
    anchor_length = max(2 * length // 5, 1)
    ngram_size = min(anchor_length, unit.longest_gram)
    for batch in batches:
        for (
            row_indices,
            segment_offsets,
            bounds,
            ngrams,
            slice_pieces,
        ) in unit.stretches(batch, length, ngram_size):
            anchors = _sliding_argmin(
                ngrams * HASH_MULTIPLIER, length - anchor_length + 1
            )

            start_limits = bounds[1:] - length + 1
            is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            is_boundary[bounds[:-1]] = is_boundary[start_limits] = True
            run_bounds = np.flatnonzero(is_boundary)
            segment = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
            in_bounds = run_bounds[:-1] < start_limits[segment]
            segment = segment[in_bounds]
            first = run_bounds[:-1][in_bounds]
            end = run_bounds[1:][in_bounds]

            anchor = anchors[first]
            key = np.zeros(len(first), np.uint64)
            for offset in range(0, anchor_length - ngram_size + 1, ngram_size):
                key = (key ^ (key >> 32) ^ ngrams[anchor + offset]) * HASH_MULTIPLIER
            locations = _shift_locations(
                batch,
                row_indices[segment],
                segment_offsets[segment] + first - bounds[segment],
            )
            yield _AnchoredRuns(
                slice_pieces, locations, first, end, anchor, key.view(np.int64)
            )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    packed_minima = (hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)).view(
        np.int64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_size += step
    return packed_minima & 0xFFFFFFFF


def _emit_runs(
    unit: TextUnit, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for runs in _iter_anchored_runs(batches, unit, length):
        yield _with_end(runs.places, runs.end - runs.first).append_column(
            "key", pa.array(runs.key)
        )


def _emit_pieces(
    unit: TextUnit, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for runs in _iter_anchored_runs(batches, unit, length):
        # Periodic text produces one piece per period, so deduplicate before the shuffle.
        runs_by_piece = {}
        for run_index, piece in enumerate(
            runs.pieces(runs.first, runs.end + length - 1)
        ):
            runs_by_piece.setdefault(piece, []).append(run_index)
        first_indices = np.array([indices[0] for indices in runs_by_piece.values()])
        yield (
            runs.places.take(first_indices)
            .append_column("key", pa.array(runs.key[first_indices]))
            .append_column(
                "anchor",
                pa.array((runs.anchor - runs.first)[first_indices], pa.int32()),
            )
            .append_column("piece", pa.array(list(runs_by_piece), pa.binary()))
            .append_column(
                "copies", pa.array(map(len, runs_by_piece.values()), pa.int64())
            )
        )


def _find_unique_runs_in_bucket(
    bucket: pa.Table, unit: TextUnit, length: int
) -> pa.Table:
    copies = bucket["copies"].to_numpy()
    _, group_ids, group_sizes = np.unique(
        bucket["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Keys whose pieces are all duplicated have no unique windows; single-piece keys need no search.
    is_candidate = np.bincount(group_ids, copies == 1)[group_ids] > 0
    singleton_rows = np.flatnonzero(is_candidate & (group_sizes[group_ids] == 1))
    shared_key_rows = np.flatnonzero(is_candidate & (group_sizes[group_ids] > 1))

    pieces = bucket["piece"].take(shared_key_rows).to_pylist()
    anchors = bucket["anchor"].to_numpy()[shared_key_rows]
    piece_indices, first, end = unit.unique_windows(
        pieces, anchors, copies[shared_key_rows], length
    )
    window_counts = bucket["windows"].to_numpy()[singleton_rows]
    return pa.concat_tables(
        [
            _with_end(
                _shift_locations(bucket, shared_key_rows[piece_indices], first),
                end - first,
            ),
            _with_end(_shift_locations(bucket, singleton_rows, 0), window_counts),
        ]
    )


def _shift_locations(
    rows: pa.Table | pa.RecordBatch, indices: np.ndarray, offset: np.ndarray | int
):
    """Return the location columns of the rows at ``indices``, adding ``offset`` to ``first``."""
    locations = rows.select(_LOCATION_COLUMNS).take(indices)
    return locations.set_column(
        2, "first", pa.array(locations["first"].to_numpy() + offset, pa.int32())
    )


def _with_end(locations: pa.Table | pa.RecordBatch, window_counts: np.ndarray):
    return locations.append_column(
        "end", pa.array(locations["first"].to_numpy() + window_counts, pa.int32())
    )
