"""Task-local similarity join of shingle sets, using dual-tree traversal of signature trees."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BITS_PER_SHINGLE = 8
_MIN_SIGNATURE_BITS = 1024


@dataclass
class Node:
    """A signature tree node summarizing all the sets in its subtree."""

    bitmap: int  # Bitwise OR of the sets' shingle signatures.
    collisions: (
        int  # Maximum number of shingles that any one set lost to bit collisions.
    )
    most_shared: int  # Maximum overlap of any one set with the union of all other sets.
    smallest: int
    largest: int
    member: int  # Index of a representative set.
    connected: bool  # Whether all the sets are known to be in one connected component.
    children: tuple["Node", ...] = ()


class SignatureJoin:
    """Finds the pairs of sets whose Jaccard similarity is at least ``percent``.

    Set i has ``sizes[i]`` shingles; ``shingles[i]`` may omit those that are unique to it.
    If ``labels`` is given, sets with equal labels start in one component, and only edges that merge
    components are recorded. This avoids comparing all pairs in a large cluster of near-duplicates.
    """

    def __init__(
        self,
        shingles: Sequence[np.ndarray],
        sizes: Sequence[int],
        percent: int,
        labels: Sequence[int] | None = None,
    ):
        self.sizes, self.percent = sizes, percent
        self.links: list[tuple[int, int, int]] = []
        self.visits = 0

        all_shingles = np.concatenate(shingles)
        _, codes, set_counts = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        shared_ids = np.where(set_counts > 1, np.cumsum(set_counts > 1), 0)[codes]
        ids_by_set = np.split(
            shared_ids, np.cumsum([len(hashes) for hashes in shingles[:-1]], dtype=int)
        )
        self._shared = [ids[ids > 0] for ids in ids_by_set]
        target_bits = max(
            _MIN_SIGNATURE_BITS, _BITS_PER_SHINGLE * len(all_shingles) // len(shingles)
        )
        self._bits = min(target_bits, int(shared_ids.max(initial=0)) + 1)

        self._spanning = labels is not None
        self._labels = labels or [0] * len(sizes)
        root_by_label = {}
        self._parents = [
            root_by_label.setdefault(label, i) for i, label in enumerate(self._labels)
        ]

    def tree(self, members: Sequence[int]) -> Node:
        """Build a balanced tree that places similar or already connected sets close together."""
        component_sizes = np.bincount(self._parents)

        def sort_key(member: int) -> tuple:
            shared_ids = self._shared[member]
            root = self._parents[member]
            label = root if component_sizes[root] > 1 else -1
            return (
                label,
                shared_ids.max(initial=0),
                self.sizes[member] - len(shared_ids),
                self.sizes[member],
            )

        return self._branch(
            [self._leaf(member) for member in sorted(members, key=sort_key)]
        )

    def within(self, node: Node) -> None:
        """Record the edges between similar sets within one tree."""
        if node.children and not node.connected:
            left, right = node.children
            self.within(left)
            self.within(right)
            self.between(left, right)
            node.connected = self._already_joined(left, right)

    def between(self, left: Node, right: Node) -> None:
        """Record the edges ``(set, set, overlap)`` between similar sets across two trees."""
        self.visits += 1
        if self._already_joined(left, right) or not self._may_link(left, right):
            return
        if not left.children or (
            right.children and left.connected and not right.connected
        ):
            left, right = right, left
        for child in left.children:
            self.between(right, child)
        if not left.children:
            sets = self._shared[left.member], self._shared[right.member]
            overlap = len(np.intersect1d(*sets, assume_unique=True))
            if self._suffices(overlap, left, right):
                self.links.append((left.member, right.member, overlap))
                self._parents[self.root(left.member)] = self.root(right.member)

    def root(self, member: int) -> int:
        """Return the union-find root of the component that contains ``member``."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def _may_link(self, left: Node, right: Node) -> bool:
        if 100 * min(left.largest, right.largest) < self.percent * max(
            left.smallest, right.smallest
        ):
            return False
        overlap_bound = (left.bitmap & right.bitmap).bit_count() + min(
            left.collisions, right.collisions
        )
        return self._suffices(
            min(overlap_bound, left.most_shared, right.most_shared), left, right
        )

    def _suffices(self, overlap: int, left: Node, right: Node) -> bool:
        return 100 * overlap >= self.percent * (
            left.smallest + right.smallest - overlap
        )

    def _already_joined(self, left: Node, right: Node) -> bool:
        both_connected = left.connected and right.connected
        return both_connected and self.root(left.member) == self.root(right.member)

    def _leaf(self, member: int) -> Node:
        shared_ids = self._shared[member]
        size = self.sizes[member]
        bits = np.zeros(self._bits, bool)
        bits[shared_ids % self._bits] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes())
        collisions = len(shared_ids) - bitmap.bit_count()
        return Node(
            bitmap, collisions, len(shared_ids), size, size, member, self._spanning
        )

    def _branch(self, leaves: list[Node]) -> Node:
        if len(leaves) == 1:
            return leaves[0]
        mid = len(leaves) // 2
        left = self._branch(leaves[:mid])
        right = self._branch(leaves[mid:])
        return Node(
            bitmap=left.bitmap | right.bitmap,
            collisions=max(left.collisions, right.collisions),
            most_shared=max(left.most_shared, right.most_shared),
            smallest=min(left.smallest, right.smallest),
            largest=max(left.largest, right.largest),
            member=left.member,
            connected=self._already_joined(left, right),
            children=(left, right),
        )
