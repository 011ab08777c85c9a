"""Task-local tokenization of Arrow text batches, with 64-bit token fingerprints."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# An odd multiplier that mixes bits well: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables from byte to class. A token is a run of bytes with the same nonzero class.
WORD_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
WORD_NO_PUNCT_BYTE_CLASSES = bytes(
    WORD_BYTE_CLASSES[byte] and chr(byte) not in string.punctuation
    for byte in range(256)
)
WORD_AND_PUNCT_BYTE_CLASSES = bytes(
    WORD_BYTE_CLASSES[byte] + WORD_NO_PUNCT_BYTE_CLASSES[byte] for byte in range(256)
)


@dataclass
class Tokens:
    """Dictionary-encoded tokens, ``vocabulary[codes]``, in order. Text i has ``counts[i]`` tokens."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """The hash of each token, which is stable across tasks."""
        return fingerprint(self.vocabulary)[self.codes]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each token, and a mask of complete n-grams.

        N-grams are truncated at the end of their text.
        """
        token_hashes = self.fingerprints
        remaining = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(token_hashes)
        )
        ngram_hashes = token_hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes[:-offset] += token_hashes[offset:] * (
                remaining[:-offset] > offset
            )
        return ngram_hashes, remaining >= n


def tokenize(texts: pa.Array, class_table: bytes, fold_case: bool = False) -> Tokens:
    """Tokenize an array yielded by ``slices``. Case folding applies only to A to Z."""
    content, offsets = concat_texts(texts)
    byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [
        None,
        pa.py_buffer(boundaries),
        pa.py_buffer(content.lower() if fold_case else content),
    ]
    runs = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    encoded = runs.take(token_indices).dictionary_encode()
    counts = np.diff(np.searchsorted(boundaries[token_indices], offsets))
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), counts)


def fingerprint(values: pa.Array) -> np.ndarray:
    """Return the SipHash of each byte string."""
    return hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield binary slices of about ``slice_bytes`` to limit memory use. Nulls become empty texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    split_points = np.flatnonzero(np.diff(_offsets(texts)[:-1] // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts[start:end]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a slice's concatenated bytes and the offsets of its text boundaries."""
    offsets = _offsets(texts)
    return (
        bytes(memoryview(texts.buffers()[2])[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at two slices and return ``df`` unchanged.

    With Spark's default of 64 MiB, both the JVM and its Python workers retain off-heap buffers
    several times that size. A value that the user has configured is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(2 * _SLICE_BYTES))
    return df


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str, text_col: str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. Other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in slices(texts)])

    # Marking the UDF nondeterministic stops the optimizer from re-evaluating it for a filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_col)


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
