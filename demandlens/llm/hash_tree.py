"""A persistent binary hash tree (Merkle tree) over the nodes of one block.

Nodes are immutable. Replacing a leaf creates a new version of the tree by path copying: the leaf's
ancestors are rebuilt, and all other nodes are shared with the previous version.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple


class ProofStep(NamedTuple):
    """One level of a Merkle proof. An unpaired last node has no sibling and is hashed alone."""

    sibling: str | None
    on_left: bool


class Node(NamedTuple):
    """A tree node with a hex digest and, unless it is a leaf, one or two children."""

    digest: str
    height: int = 0
    children: tuple = ()

    def with_leaf(self, leaf_index: int, digest: str) -> "Node":
        """Return a new version of the tree with the digest at ``leaf_index`` replaced."""
        if not self.children:
            return Node(digest)
        children = list(self.children)
        child_index = self._side_of(leaf_index)
        children[child_index] = children[child_index].with_leaf(leaf_index, digest)
        return _build_parent_node(children)

    def path_from(self, leaf_index: int) -> list[str]:
        """Return the digests on the path from a leaf up to this node."""
        child_path = (
            self.children[self._side_of(leaf_index)].path_from(leaf_index)
            if self.children
            else []
        )
        return [*child_path, self.digest]

    def proofs(
        self, ancestor_steps: Sequence[ProofStep] = ()
    ) -> Iterator[Sequence[ProofStep]]:
        """Yield each leaf's inclusion proof in order, with steps from the leaf up to this node."""
        if not self.children:
            yield ancestor_steps
        for child_index, child in enumerate(self.children):
            sibling = (
                self.children[1 - child_index].digest
                if len(self.children) == 2
                else None
            )
            yield from child.proofs(
                [ProofStep(sibling, on_left=child_index == 1), *ancestor_steps]
            )

    def _side_of(self, leaf_index: int) -> int:
        return leaf_index >> (self.height - 1) & 1


def build_tree(digests: Sequence[str], height: int) -> Node:
    """Build a tree of exactly the given height from up to ``2 ** height`` leaf digests."""
    level = [Node(digest) for digest in digests]
    for _ in range(height):
        level = [
            _build_parent_node(level[start : start + 2])
            for start in range(0, len(level), 2)
        ]
    (root,) = level
    return root


def _build_parent_node(children: Sequence[Node]) -> Node:
    digest = sha256("".join(child.digest for child in children).encode()).hexdigest()
    return Node(digest, children[0].height + 1, tuple(children))
