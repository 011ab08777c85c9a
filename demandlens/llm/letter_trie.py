"""A frequency-vector trie for finding word pairs at edit distance one within a single task.

A letter's *group* is its code point modulo ``NUM_LETTER_GROUPS``, and a word's *vector* counts its
letters by group. One edit adds at most one letter and removes at most one. The vectors of matching
words therefore differ by at most +1 in one group and -1 in another.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NUM_LETTER_GROUPS = 24

# Limits the number of node or word pairs held in memory per search step.
_BATCH = 1 << 16


class EditMatches(NamedTuple):
    """Indices of words one edit apart, with the first mismatch position and the edited letters."""

    shorter: np.ndarray
    longer: np.ndarray
    position: np.ndarray
    lost: np.ndarray  # Equal to ``gained`` for an insertion.
    gained: np.ndarray


class _TrieLevel(NamedTuple):
    """The nodes at one depth, sorted by parent and then by letter group count."""

    first_child: np.ndarray  # One offset per parent node, plus a final end offset.
    counts: np.ndarray
    keys: np.ndarray  # parent * stride + count
    stride: int


class LetterTrie:
    """A trie that indexes words by their counts of the given letter groups, one group per level.

    Words with different ``roots`` are stored in separate subtrees and are never compared. Within a
    subtree, words must be distinct and non-empty.
    """

    def __init__(self, words: Sequence[str], roots: np.ndarray, groups: Sequence[int]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        cells = (
            np.repeat(np.arange(len(words)), lengths) * NUM_LETTER_GROUPS
            + self._letters % NUM_LETTER_GROUPS
        )
        vectors = (
            np.bincount(cells, minlength=len(words) * NUM_LETTER_GROUPS)
            .reshape(-1, NUM_LETTER_GROUPS)
            .T
        )
        level_counts = [vectors[group] for group in groups if vectors[group].any()]

        self._order = np.lexsort([*level_counts[::-1], roots])
        self._words = [words[word_idx] for word_idx in self._order]
        self._lengths, self._ends = (
            lengths[self._order],
            np.cumsum(lengths)[self._order],
        )

        is_node_start = _differs_from_previous(roots[self._order])
        parents = np.flatnonzero(is_node_start)
        self._roots = np.arange(len(parents))
        self._levels = []
        for counts in (vector[self._order] for vector in level_counts):
            is_node_start |= _differs_from_previous(counts)
            nodes = np.flatnonzero(is_node_start)
            stride = int(counts.max()) + 2
            first_child = np.append(np.searchsorted(nodes, parents), len(nodes))
            keys = (
                np.repeat(np.arange(len(parents)), np.diff(first_child)) * stride
                + counts[nodes]
            )
            self._levels.append(_TrieLevel(first_child, counts[nodes], keys, stride))
            parents = nodes
        self._first_word = np.append(parents, len(words))
        self._leaf_of = np.cumsum(is_node_start) - 1

    def neighbouring_leaves(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of leaves within the edit budget once, including self-pairs."""
        return self._descend(
            0, self._roots, self._roots, np.zeros(len(self._roots), np.int8)
        )

    def near_words(self) -> Iterator[EditMatches]:
        """Yield each pair of words that differ by one insertion or substitution exactly once.

        An edit leaves one half of the shorter word intact. Only words that share such a half are
        compared letter by letter, which avoids all-pairs comparisons in leaves with many anagrams.
        """
        lookup_by_prefix = self._index(lambda word, length: word[: length // 2])
        lookup_by_suffix = self._index(
            lambda word, length: word[len(word) - (length + 1) // 2 :]
        )
        for left, right in self.neighbouring_leaves():
            for pair_idx, word_idx in _expand_ranges(
                self._first_word[left], self._first_word[left + 1]
            ):
                for one, other in lookup_by_prefix(word_idx, right[pair_idx]):
                    yield self._verified(one, other, self._lengths[other])
                for one, other in lookup_by_suffix(word_idx, right[pair_idx]):
                    yield self._verified(one, other, self._lengths[one] // 2)

    def _descend(
        self, depth: int, left: np.ndarray, right: np.ndarray, mismatches: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse node pairs depth first, letting the right counts differ by +1 and later by -1.

        The opposite order is skipped because it gives the same pair with its sides swapped.
        """
        if depth == len(self._levels):
            yield left, right
            return
        level = self._levels[depth]
        for pair_idx, left_child in _expand_ranges(
            level.first_child[left], level.first_child[left + 1]
        ):
            pair_mismatches = mismatches[pair_idx]
            target_keys = right[pair_idx] * level.stride + level.counts[left_child]
            starts = np.searchsorted(level.keys, target_keys - (pair_mismatches == 1))
            ends = np.searchsorted(
                level.keys, target_keys + (pair_mismatches == 0), "right"
            )
            for rows, right_child in _expand_ranges(starts, ends):
                is_mismatch = level.keys[right_child] != target_keys[rows]
                yield from self._descend(
                    depth + 1,
                    left_child[rows],
                    right_child,
                    pair_mismatches[rows] + is_mismatch,
                )

    def _index(self, get_half: Callable[[str, int], str]) -> Callable:
        """Build a lookup from (word, leaf) pairs to the leaf's words that share the word's half."""
        codes = {}
        word_codes, shorter_codes = (
            np.array(
                [
                    codes.setdefault(get_half(w, len(w) - length_diff), len(codes))
                    for w in self._words
                ]
            )
            for length_diff in (0, 1)
        )
        extra_word_idx = np.flatnonzero(word_codes != shorter_codes)
        postings = np.append(np.arange(len(word_codes)), extra_word_idx)
        keys = self._leaf_of[postings] * len(codes) + np.append(
            word_codes, shorter_codes[extra_word_idx]
        )
        order = np.argsort(keys)
        postings, keys = postings[order], keys[order]

        def find_candidates(
            word_idx: np.ndarray, leaves: np.ndarray
        ) -> Iterator[tuple]:
            target_keys = leaves * len(codes) + word_codes[word_idx]
            bounds = (
                np.searchsorted(keys, target_keys, side) for side in ("left", "right")
            )
            for rows, entries in _expand_ranges(*bounds):
                in_order = word_idx[rows] < postings[entries]
                yield word_idx[rows[in_order]], postings[entries[in_order]]

        return find_candidates

    def _verified(
        self, one: np.ndarray, other: np.ndarray, position_limit: np.ndarray
    ) -> EditMatches:
        """Keep pairs that first differ before ``position_limit`` and are equal after that edit."""
        lengths = self._lengths[[one, other]]
        ends = self._ends[[one, other]]
        position = self._agreement(ends - lengths, lengths[0], 1)
        suffix_length = lengths[1] - 1 - position
        is_match = (position < position_limit) & (
            self._agreement(ends - 1, suffix_length, -1) == suffix_length
        )
        old_offsets, new_offsets = (ends - lengths + position)[:, is_match]
        old_letters = self._letters[
            np.where((lengths[0] == lengths[1])[is_match], old_offsets, new_offsets)
        ]
        word_idx = self._order[one[is_match]], self._order[other[is_match]]
        return EditMatches(
            *word_idx, position[is_match], old_letters, self._letters[new_offsets]
        )

    def _agreement(
        self, starts: np.ndarray, limits: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive matching letters from each pair of start offsets, up to its limit."""
        match_lengths = np.zeros(len(limits), np.int64)
        active = np.flatnonzero(limits > 0)
        distance = 0
        while len(active):
            left_letters, right_letters = self._letters[
                starts[:, active] + distance * direction
            ]
            active = active[left_letters == right_letters]
            distance = distance + 1
            match_lengths[active] = distance
            active = active[limits[active] > distance]
        return match_lengths


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand each row's range ``[start, end)``, yielding batches of row indices and values."""
    sizes = ends - starts
    offsets = np.cumsum(sizes) - sizes
    batch_boundaries = np.flatnonzero(np.diff(offsets // _BATCH)) + 1
    for low, high in pairwise([0, *batch_boundaries.tolist(), len(sizes)]):
        rows = np.repeat(np.arange(low, high), sizes[low:high])
        if len(rows):
            yield rows, starts[rows] - offsets[rows] + offsets[low] + np.arange(
                len(rows)
            )
