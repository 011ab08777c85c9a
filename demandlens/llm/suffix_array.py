"""Task-local suffix array construction and unique window detection over chunks of text."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

import numpy as np

_BLOCK_BYTES = 32


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Return the start positions of all suffixes in sorted order, using non-recursive grouping.

    This follows Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction"
    (2016). Suffixes in a group share the same longest Lyndon prefix, so they are ordered by the
    smaller suffixes that follow that prefix. One ascending scan therefore fills every group.
    """
    group, previous_smaller = _build_lyndon_groups(symbols)
    order = [0] * len(symbols)
    next_slot = list(range(len(symbols)))
    is_placed = bytearray(len(symbols))
    for successor in chain([len(symbols)], order):
        suffix = successor - 1
        while suffix >= 0 and not is_placed[suffix]:
            order[next_slot[group[suffix]]] = suffix
            next_slot[group[suffix]] += 1
            is_placed[suffix] = True
            suffix = previous_smaller[suffix]
    return order


def unique_windows(
    chunks: Sequence[bytes],
    anchors: np.ndarray,
    chunk_counts: np.ndarray,
    window_bytes: int,
    symbol_bytes: int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ranges ``(chunk, start, end)`` of start offsets whose window occurs only once.

    Equal windows must contain their chunk's anchor at the same offset. Chunks are padded to align
    their anchors to block boundaries, so equal windows split identically into a head (the end of
    one block) and a block-aligned tail. Only block-aligned suffixes therefore need sorting.

    If the chunks consist of 2- or 4-byte symbols, set ``symbol_bytes`` to skip checking offsets
    inside a symbol. Those offsets inherit the result of the symbol's first byte.
    """
    block_bytes = min(_BLOCK_BYTES, window_bytes)
    text, chunk_offsets = bytearray(), []
    for chunk, anchor in zip(chunks, anchors.tolist()):
        text += bytes(block_bytes - (len(text) + anchor) % block_bytes)
        chunk_offsets.append(len(text))
        text += chunk
    text += bytes(2 * block_bytes - len(text) % block_bytes)
    blocks = np.frombuffer(text, np.uint8).reshape(-1, block_bytes)

    occurrences = np.zeros(len(text), np.uint8)
    for offset, chunk, count in zip(chunk_offsets, chunks, chunk_counts.tolist()):
        occurrences[offset : offset + len(chunk) - window_bytes + 1] = min(count, 2)

    is_unique = _mark_unique_windows(
        blocks, occurrences.reshape(blocks.shape), window_bytes, symbol_bytes
    ).ravel()
    start, end = (np.flatnonzero(is_unique[1:] != is_unique[:-1]) + 1).reshape(-1, 2).T
    chunk_offsets = np.array(chunk_offsets, np.int64)
    chunk = np.searchsorted(chunk_offsets, start, "right") - 1
    return chunk, start - chunk_offsets[chunk], end - chunk_offsets[chunk]


def _build_lyndon_groups(symbols: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return each suffix's group start index and its previous smaller suffix (-1 if none)."""
    group = [0] * len(symbols)
    previous_smaller = [-1] * len(symbols)
    members, end_by_start, start_by_end = {}, {}, {}

    def create_group(suffixes: list[int], end: int) -> int:
        start = end - len(suffixes)
        members[start], end_by_start[start], start_by_end[end] = suffixes, end, start
        for suffix in suffixes:
            group[suffix] = start
        return start

    by_symbol = defaultdict(list)
    for suffix, symbol in enumerate(symbols):
        by_symbol[symbol].append(suffix)
    end = len(symbols)
    for symbol in sorted(by_symbol, reverse=True):
        end = create_group(by_symbol[symbol], end)

    start = len(symbols)
    while start:
        start = start_by_end.pop(start)
        repeat_counts = {}
        for suffix in members.pop(start):
            if group[suffix] == start:
                previous = suffix - 1
                while previous >= 0 and group[previous] >= start:
                    previous = previous_smaller[previous]
                previous_smaller[suffix] = previous
                # Singleton groups need no splitting.
                if (
                    previous >= 0
                    and end_by_start[group[previous]] - group[previous] > 1
                ):
                    repeat_counts[previous] = repeat_counts.get(previous, 0) + 1
        if not repeat_counts:
            continue

        # Move suffixes followed by this group's Lyndon word to higher groups, ordered by repeats.
        subgroups = {}
        for suffix, repeats in repeat_counts.items():
            subgroups.setdefault((repeats, group[suffix]), []).append(suffix)
        for (_, old_group), suffixes in sorted(subgroups.items(), reverse=True):
            split = create_group(suffixes, end_by_start[old_group])
            if split > old_group:
                end_by_start[old_group], start_by_end[split] = split, old_group
    return group, previous_smaller


def _mark_unique_windows(
    blocks: np.ndarray, occurrences: np.ndarray, window_bytes: int, symbol_bytes: int
) -> np.ndarray:
    """Return a mask of the start offsets whose window has a unique (head, tail) pair."""
    num_blocks, block_bytes = blocks.shape
    _, block_ids = np.unique(
        blocks.view(f"S{block_bytes}").ravel(), return_inverse=True
    )
    order = np.array(suffix_array(block_ids.tolist()))
    lcp = _compute_lcp_lengths(blocks, block_ids, order, window_bytes)

    # Heads only need comparing where the tail matches an adjacent suffix in sorted order.
    matches_previous = np.append(lcp >= window_bytes - block_bytes, False)
    matches_adjacent = matches_previous[:-1] | matches_previous[1:]
    tail_ranks = np.flatnonzero(
        matches_adjacent & (order > 0) & occurrences.any(axis=1)[order - 1]
    )
    head_blocks = order[tail_ranks] - 1

    is_unique = occurrences[:, ::symbol_bytes] == 1
    head_ids = np.zeros(len(head_blocks), np.int64)
    symbols = blocks.view(f"<u{symbol_bytes}")
    for offset in reversed(range(0, block_bytes, symbol_bytes)):
        _, head_ids = np.unique(
            head_ids * 256**symbol_bytes + symbols[head_blocks, offset // symbol_bytes],
            return_inverse=True,
        )
        tail_ids = np.cumsum(lcp < window_bytes - (block_bytes - offset))[tail_ranks]
        _, window_ids = np.unique(tail_ids * num_blocks + head_ids, return_inverse=True)
        counts = occurrences[head_blocks, offset]
        is_unique[head_blocks, offset // symbol_bytes] &= (
            np.bincount(window_ids, counts)[window_ids] == 1
        )
    return is_unique.repeat(symbol_bytes, axis=1)


def _compute_lcp_lengths(
    blocks: np.ndarray, block_ids: np.ndarray, order: np.ndarray, cutoff: int
) -> np.ndarray:
    """Compute the longest common prefix (LCP) array, stopping once a match reaches ``cutoff``."""
    num_blocks, block_bytes = blocks.shape
    lcp = np.zeros(num_blocks, np.int64)
    ranks = np.arange(1, num_blocks)
    for offset in range(-(-cutoff // block_bytes)):
        ranks = ranks[np.maximum(order[ranks], order[ranks - 1]) + offset < num_blocks]
        current = order[ranks] + offset
        previous = order[ranks - 1] + offset
        differs = block_ids[current] != block_ids[previous]
        lcp[ranks[differs]] += (
            blocks[current[differs]] != blocks[previous[differs]]
        ).argmax(axis=1)
        ranks = ranks[~differs]
        lcp[ranks] += block_bytes
    return lcp
