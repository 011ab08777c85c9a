"""Bloom filters for pruning rows before a shuffle when there are too many keys for an IN list.

A filter has no false negatives and a false positive rate of about 1%, so it must be followed by an
exact join. Each key sets a *bit mask* of a few bits within one 64-bit *word* (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building a filter is therefore an
aggregation, and probing it takes two array lookups in generated code.
"""

import random
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.sizes import bloom_limit

_NUM_BIT_MASKS = 512
_BITS_PER_PATTERN = 4

# A filter is halved repeatedly as long as its fill ratio would stay within the target.
# Above the maximum fill ratio, it has too many false positives to be worth probing.
_TARGET_FILL_RATIO = 0.2
_MAX_FILL_RATIO = 0.85


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as 64-bit words. The word count is a power of two."""

    words: np.ndarray

    def may_hold(self, *key_cols: str) -> Column:
        """Test membership with no false negatives. Key types must match those used at build time."""
        if _fill_ratio(self.words) > _MAX_FILL_RATIO:
            return F.lit(True)
        hash_sql = f"xxhash64({', '.join(key_cols)})"
        word_sql = f"{_array_literal_sql(self.words.tolist())}[{_word_index_sql(hash_sql, len(self.words))}]"
        return F.expr(f"(~({word_sql}) & {_bit_mask_sql(hash_sql)}) = 0")


def build_bloom_filters(
    keys: DataFrame, label_col: str, *key_cols: str
) -> dict[str, BloomFilter]:
    """Build one Bloom filter per value of ``label_col`` in a single pass over the keys.

    Only the filter words are collected to the driver, never the keys. Each filter stays within
    ``sizes.bloom_limit`` regardless of the key count, at the cost of more false positives.
    """
    max_words = 2 ** max(bloom_limit(keys.sparkSession).bit_length() - 4, 0)
    hash_sql = f"xxhash64({', '.join(key_cols)})"
    by_word = keys.groupBy(label_col, F.expr(_word_index_sql(hash_sql, max_words)))
    word_bits = by_word.agg(F.expr(f"bit_or({_bit_mask_sql(hash_sql)}) AS bits"))
    labels, word_indices, bits = (
        column.to_numpy() for column in word_bits.toArrow().columns
    )

    def build_filter(label_mask: np.ndarray) -> BloomFilter:
        words = np.zeros(max_words, np.int64)
        words[word_indices[label_mask]] = bits[label_mask]
        while (
            len(words) > 1
            and _fill_ratio(folded := np.bitwise_or(*np.split(words, 2)))
            <= _TARGET_FILL_RATIO
        ):
            words = folded
        return BloomFilter(words)

    return {label: build_filter(labels == label) for label in sorted(set(labels))}


def _word_index_sql(hash_sql: str, num_words: int) -> str:
    return f"int({hash_sql} & {num_words - 1})"


def _bit_mask_sql(hash_sql: str) -> str:
    index_sql = _word_index_sql(f"shiftright({hash_sql}, 40)", _NUM_BIT_MASKS)
    return f"{_array_literal_sql(_generate_bit_masks())}[{index_sql}]"


@cache
def _generate_bit_masks() -> list[int]:
    rng = random.Random(0)
    bit_positions = (
        rng.sample(range(63), _BITS_PER_PATTERN) for _ in range(_NUM_BIT_MASKS)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_positions]


def _array_literal_sql(values: Iterable[int]) -> str:
    """Return SQL for an array that parses quickly and is constant-folded by the optimizer."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<BIGINT>)"


def _fill_ratio(words: np.ndarray) -> float:
    nonzero_words = words[words != 0]
    return np.count_nonzero(np.unpackbits(nonzero_words.view(np.uint8))) / (
        64 * len(words)
    )
