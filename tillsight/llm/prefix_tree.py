"""A trie of ordered sets for threshold-based Jaccard similarity search."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate, groupby, repeat


class OrderedSet:
    """A set stored as ascending tokens, each weighted by the number of elements it represents.

    `size` also includes elements unique to this set, which need no token. Sets with the same
    `group` are known to be in the same connected component.
    """

    def __init__(
        self, id: int, group: int, size: int, tokens: list[int], weights: list[int]
    ):
        self.id, self.group, self.size = id, group, size
        self.tokens, self.weights = tokens, weights
        self.remaining = list(accumulate(reversed(weights), initial=0))[::-1]


@dataclass(slots=True)
class _Node:
    """A trie node holding tokens shared by all sets in its subtree. Each leaf holds one set."""

    tokens: list[int]
    smallest: int
    slack: int
    member: OrderedSet | None = None
    group: int | None = None
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of one tile's sets. Common prefixes are stored and compared only once.

    A similarity of at least n/d means `(d + n) * overlap >= n * (size + other size)`, so each
    shared element has a gain of d + n and each element of either set has a cost of n.
    """

    def __init__(self, sets: Sequence[OrderedSet], threshold: Fraction) -> None:
        self._cost = threshold.numerator
        self._gain = threshold.denominator + threshold.numerator
        self._merged: dict[int, int] = {}
        self._roots: list[_Node] = []
        stack = (
            [(self._roots, sorted(sets, key=lambda s: (s.tokens, s.id)), 0)]
            if sets
            else []
        )
        while stack:
            siblings, node_sets, start = stack.pop()
            depth = _common_prefix_length(
                node_sets[0].tokens, node_sets[-1].tokens, start
            )
            slack = max(
                self._gain * s.remaining[depth] - self._cost * s.size for s in node_sets
            )
            node = _Node(
                node_sets[0].tokens[start:depth], min(s.size for s in node_sets), slack
            )
            siblings.append(node)
            if len(node_sets) == 1:
                node.member, node.group = node_sets[0], node_sets[0].group
                continue
            for next_token, branch in groupby(
                node_sets, lambda s: s.tokens[depth : depth + 1]
            ):
                branches = (
                    [list(branch)]
                    if next_token
                    else [[leaf_set] for leaf_set in branch]
                )
                stack.extend((node.children, members, depth) for members in branches)

    def matches(
        self, probe: OrderedSet, spanning: bool
    ) -> Iterator[tuple[OrderedSet, int]]:
        """Yield (set, intersection size) for sets whose similarity to `probe` meets the threshold.

        If `spanning` is true, each match merges the two groups, and subtrees entirely within the
        probe's group are skipped. This gives the same connected components as yielding all matches.
        """
        get_weight = dict(zip(probe.tokens, probe.weights)).get
        probe_cost = self._cost * probe.size
        stack = [(root, 0, 0) for root in self._roots]
        while stack:
            node, overlap, probe_offset = stack.pop()
            if spanning and self._common_group(node) == self._find(probe.group):
                continue
            if node.tokens:
                overlap += sum(map(get_weight, node.tokens, repeat(0)))
                probe_offset = bisect_right(probe.tokens, node.tokens[-1], probe_offset)
            score = self._gain * overlap - probe_cost
            probe_slack = (
                self._gain * probe.remaining[probe_offset] - self._cost * node.smallest
            )
            # Prune if matching all remaining tokens on either side would still miss the threshold.
            if score + min(node.slack, probe_slack) < 0:
                continue
            if node.member is None:
                stack.extend((child, overlap, probe_offset) for child in node.children)
                continue
            if spanning:
                self._merged[self._find(probe.group)] = self._find(node.group)
            yield node.member, overlap

    def _common_group(self, node: _Node) -> int | None:
        """Return the group shared by all sets in the subtree, or None if none is known yet."""
        if node.group is None:
            if any(child.group is None for child in node.children):
                return None
            if len({self._find(child.group) for child in node.children}) > 1:
                return None
            node.group = node.children[0].group
        return self._find(node.group)

    def _find(self, group: int) -> int:
        while group in self._merged:
            parent = self._merged[group]
            self._merged[group] = self._merged.get(parent, parent)
            group = parent
        return group


def _common_prefix_length(first: list[int], last: list[int], start: int) -> int:
    if first is last:
        return len(first)
    min_length = min(len(first), len(last))
    return next(
        (i for i in range(start, min_length) if first[i] != last[i]), min_length
    )
