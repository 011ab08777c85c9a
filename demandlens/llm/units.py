"""Text units for duplicate substring detection: bytes, or words delimited by ASCII whitespace.

The duplicate search expresses all positions in one unit and delegates slicing and comparison to
that unit. A word-level segment is stored as its words joined by single spaces.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.ranges import RANGES_TYPE, complement_ranges
from demandlens.llm.suffix_array import unique_windows
from demandlens.llm.tokens import (
    WORD_BYTE_CLASSES,
    Tokens,
    concat_texts,
    slices,
    tokenize,
)

_CHUNK_BYTES = 1 << 16
_CODE_BYTES = 4


class TextChunks(NamedTuple):
    """Concatenated text chunks of a batch, delimited by ``bounds``. Each has at least one window."""

    rows: np.ndarray
    shifts: np.ndarray  # Start offset of each chunk within its row.
    bounds: np.ndarray
    grams: np.ndarray  # Integer key of the n-gram starting at each position.
    pieces: Callable[[np.ndarray, np.ndarray], Iterator[bytes]]


class ByteUnit:
    """Byte-level operations on UTF-8 text."""

    longest_gram = 8

    @staticmethod
    def size(segment: Column | str) -> Column:
        """Return the number of bytes in a segment."""
        return F.length(segment)

    @staticmethod
    def cut(segment: Column | str, start: Column, end: Column) -> Column:
        """Return bytes ``[start, end)`` of a segment."""
        return F.substring(segment, start + 1, end - start)

    @classmethod
    def outside(cls, texts: DataFrame, resolved: Column, window_size: int) -> DataFrame:
        """Split the text covered by unresolved windows into rows of bounded size."""

        def split_range(span: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                end = F.least(start + _CHUNK_BYTES, span.end) + window_size - 1
                content = cls.cut("content", start, end)
                return F.struct(start.alias("first"), content.alias("content"))

            return F.transform(
                F.sequence(span.first, span.end - 1, F.lit(_CHUNK_BYTES)), build_chunk
            )

        ranges = complement_ranges(resolved, F.length("content") - window_size + 1)
        return texts.select(
            "doc.*", F.inline(F.flatten(F.transform(ranges, split_range)))
        )

    @staticmethod
    def stretches(
        batch: pa.RecordBatch, window_size: int, ngram_size: int
    ) -> Iterator[TextChunks]:
        """Yield the rows produced by ``outside`` as chunks, one batch slice at a time."""
        row_offset = 0
        for texts in slices(batch["content"], 2 * _CHUNK_BYTES):
            content, bounds = concat_texts(texts)
            ngrams = np.ndarray(len(content), "<u8", content + bytes(7), strides=(1,))
            ngrams = ngrams & np.uint64(256**ngram_size - 1)
            rows = np.arange(row_offset, row_offset := row_offset + len(texts))
            yield TextChunks(
                rows,
                np.zeros_like(rows),
                bounds,
                ngrams,
                partial(_slice_bytes, content),
            )

    unique_windows = staticmethod(unique_windows)


class WordUnit:
    """Word-level operations on text, ignoring differences in whitespace."""

    longest_gram = 2

    @staticmethod
    def size(segment: str) -> Column:
        """Return the number of words in a segment."""
        return F.size(F.split(F.col(segment).cast("string"), " "))

    @staticmethod
    def cut(segment: str, start: Column, end: Column) -> Column:
        """Return words ``[start, end)`` of a segment, which must have at least ``end`` words."""
        prefix = F.call_function(
            "substring_index", F.col(segment).cast("string"), F.lit(" "), end
        )
        return F.call_function("substring_index", prefix, F.lit(" "), start - end).cast(
            "binary"
        )

    @staticmethod
    def outside(texts: DataFrame, resolved: Column, window_size: int) -> DataFrame:
        """Return full texts with their resolved ranges, as only tasks know the word boundaries."""
        return texts.select(
            "doc.*", F.lit(0).alias("first"), "content", resolved.alias("settled")
        )

    @staticmethod
    def stretches(
        batch: pa.RecordBatch, window_size: int, ngram_size: int
    ) -> Iterator[TextChunks]:
        """Yield the words covered by unresolved windows, one batch slice at a time."""
        row_offset = 0
        for texts in slices(batch["content"]):
            words = tokenize(texts, WORD_BYTE_CLASSES)
            resolved = batch["settled"].slice(row_offset, len(texts))
            rows, range_starts, range_ends = _unresolved_ranges(
                resolved, words.counts - window_size + 1
            )
            if len(rows):
                sizes = range_ends - range_starts + window_size - 1
                bounds = np.append(0, np.cumsum(sizes))
                token_starts = (np.cumsum(words.counts) - words.counts)[
                    rows
                ] + range_starts
                token_indices = np.arange(bounds[-1]) + np.repeat(
                    token_starts - bounds[:-1], sizes
                )
                chunk_words = Tokens(
                    words.vocabulary, words.codes[token_indices], sizes
                )
                ngrams, _ = chunk_words.ngrams(ngram_size)
                yield TextChunks(
                    row_offset + rows,
                    range_starts,
                    bounds,
                    ngrams,
                    partial(_slice_words, chunk_words),
                )
            row_offset += len(texts)

    @staticmethod
    def unique_windows(
        segments: list[bytes],
        anchors: np.ndarray,
        copy_counts: np.ndarray,
        window_size: int,
    ) -> tuple[np.ndarray, ...]:
        """Dictionary-encode a bucket's words and find its unique windows with a suffix array.

        Unlike hashes, the codes cannot collide. They do not need to be shared with other tasks.
        """
        if segments:
            words = tokenize(pa.array(segments, pa.large_binary()), WORD_BYTE_CLASSES)
            ends = _CODE_BYTES * np.cumsum(words.counts)
            codes = words.codes.astype(f"<u{_CODE_BYTES}").tobytes()
            segments = list(
                _slice_bytes(codes, ends - _CODE_BYTES * words.counts, ends)
            )
        segment_indices, byte_starts, byte_ends = unique_windows(
            segments,
            _CODE_BYTES * anchors,
            copy_counts,
            _CODE_BYTES * window_size,
            _CODE_BYTES,
        )
        return segment_indices, byte_starts // _CODE_BYTES, byte_ends // _CODE_BYTES


TextUnit = type[ByteUnit] | type[WordUnit]


def word_ranges_to_byte_ranges(content: Column, words: Column) -> Column:
    """Convert each ``[first, end)`` range of word indices to the byte range it spans."""
    # Texts with no ranges stay in the JVM. Marking the UDF nondeterministic prevents a filter
    # from evaluating it again.
    byte_ranges_udf = F.arrow_udf(_byte_ranges, RANGES_TYPE).asNondeterministic()
    return byte_ranges_udf(F.when(F.size(words) > 0, content), words)


def _slice_bytes(
    content: bytes, firsts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return (content[start:end] for start, end in zip(firsts.tolist(), ends.tolist()))


def _slice_words(
    words: Tokens, firsts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    padded_vocabulary = pc.binary_join_element_wise(words.vocabulary, empty, space)
    content, offsets = concat_texts(padded_vocabulary.take(words.codes))
    return _slice_bytes(content, offsets[firsts], offsets[ends] - 1)


def _unresolved_ranges(
    resolved: pa.ListArray, window_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each unresolved range, up to the row's window count."""
    counts = resolved.value_lengths().fill_null(0).to_numpy()
    ranges = resolved.flatten()
    starts = np.insert(ranges.field("end").to_numpy(), np.cumsum(counts) - counts, 0)
    ends = np.insert(ranges.field("first").to_numpy(), np.cumsum(counts), window_counts)
    rows = np.repeat(np.arange(len(counts)), counts + 1)
    return rows[starts < ends], starts[starts < ends], ends[starts < ends]


def _byte_ranges(contents: pa.Array, words: pa.Array) -> pa.Array:
    def to_byte_ranges(
        content: bytes, word_ranges: list[dict]
    ) -> list[tuple[int, int]]:
        in_word = np.frombuffer(content.translate(WORD_BYTE_CLASSES), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries.reshape(-1, 2).T
        return [(starts[span["first"]], ends[span["end"] - 1]) for span in word_ranges]

    rows = zip(contents.to_pylist(), words.to_pylist())
    result_type = pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))
    return pa.array(
        [to_byte_ranges(content, ranges) if ranges else [] for content, ranges in rows],
        result_type,
    )
