"""Set similarity self-join over a bounded number of token sets, using dual-tree traversal of a signature tree.

Each leaf stores one set as a bitmap. Each internal node stores the OR of its descendants' bitmaps and their
min and max set sizes. A pair of nodes is pruned if the intersection of their bitmaps is too small for even the
smallest candidate sets to reach the threshold. Bit positions are assigned per input and never collide, so for
two leaves this upper bound is the exact overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyhouse.llm.arrays import mark_run_starts


@dataclass(slots=True)
class Node:
    bitmap: int
    smallest: int
    largest: int
    leaves: int
    # Index of an arbitrary representative set in this subtree.
    member: int
    children: tuple[Node, ...] = ()
    # True once all sets in this subtree are known to be in the same connected component.
    united: bool = False


class SignatureJoin:
    """Find connected components of sets, linking pairs whose Jaccard similarity is at least ``threshold``.

    Set ``i`` has ``sizes[i]`` tokens, of which ``tokens[offsets[i]:offsets[i + 1]]`` may also occur in another
    set. Sets with equal ``labels`` start in the same component. Nodes already in the same component are not
    compared, so a large cluster of near-duplicates costs about one comparison per member.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: list[int],
        labels: list[int],
        threshold: Fraction,
    ):
        self.shared = threshold.numerator
        self.whole = threshold.denominator
        root_by_label: dict[int, int] = {}
        self.parents = [
            root_by_label.setdefault(label, member)
            for member, label in enumerate(labels)
        ]
        self.visits = 0
        leaves = [
            Node(bitmap, size, size, 1, member, united=True)
            for member, (bitmap, size) in enumerate(
                zip(_build_bitmaps(tokens, offsets), sizes)
            )
        ]
        # Sort so that sets of similar size that share their most frequent tokens are adjacent.
        leaves.sort(key=lambda leaf: (leaf.largest.bit_length(), leaf.bitmap))
        self._join_within(_build_tree(leaves))

    def root(self, member: int) -> int:
        """Return the union-find root of the component that contains ``member``."""
        while self.parents[member] != member:
            self.parents[member] = self.parents[self.parents[member]]
            member = self.parents[member]
        return member

    def _join_within(self, node: Node) -> None:
        if node.children:
            for child in node.children:
                self._join_within(child)
            self._join_across(*node.children)
            self._note_if_united(node)

    def _join_across(self, left: Node, right: Node) -> None:
        self.visits += 1
        if self._connected(left, right) or not self._could_link(left, right):
            return
        if left.leaves < right.leaves:
            left, right = right, left
        if not left.children:
            self.parents[self.root(left.member)] = self.root(right.member)
            return
        for child in left.children:
            self._join_across(child, right)
        self._note_if_united(left)

    def _could_link(self, left: Node, right: Node) -> bool:
        max_overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        min_union = (
            max(left.smallest, max_overlap)
            + max(right.smallest, max_overlap)
            - max_overlap
        )
        return max_overlap * self.whole >= min_union * self.shared

    def _connected(self, left: Node, right: Node) -> bool:
        return (
            left.united
            and right.united
            and self.root(left.member) == self.root(right.member)
        )

    def _note_if_united(self, node: Node) -> None:
        node.united = node.united or self._connected(*node.children)


def _build_tree(nodes: list[Node]) -> Node:
    if len(nodes) == 1:
        return nodes[0]
    left = _build_tree(nodes[: len(nodes) // 2])
    right = _build_tree(nodes[len(nodes) // 2 :])
    min_size = min(left.smallest, right.smallest)
    max_size = max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        min_size,
        max_size,
        len(nodes),
        left.member,
        (left, right),
    )


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Encode each set as an integer bitmap of the tokens found in 2+ sets. More frequent tokens get higher bits."""
    order = np.argsort(tokens)
    run_starts = np.flatnonzero(mark_run_starts(tokens[order]))
    frequencies = np.diff(run_starts, append=len(tokens))
    ranks = np.empty(len(frequencies), np.int64)
    width = np.count_nonzero(frequencies > 1)
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(
        width - len(frequencies), width
    )
    bit_positions = np.empty(len(tokens), np.int64)
    bit_positions[order] = np.repeat(ranks, frequencies)
    bitmaps = []
    for positions in np.split(bit_positions, offsets[1:-1]):
        flags = np.zeros(width, bool)
        flags[positions[positions >= 0]] = True
        bitmaps.append(
            int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
        )
    return bitmaps
