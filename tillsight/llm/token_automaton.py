"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with
a self-loop on every byte. Each merge of `u` and `v` then adds a gadget: an arc `uv` parallel to
every path `u v`, and a new target state for the `u` arcs that copies the old one without `v`. Every
word corresponds to exactly one path, which is its encoding.

All arcs with the same label lead to the same state, so the transition table stores one target per
token and the forbidden tokens per state. A state that forbids `v` also forbids tokens that later
merges build on `v`. With tokens numbered in merge-tree preorder, each gadget forbids one interval.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

NONE = -1
START = 0
# The vectorised loop advances one arc per step, so a few longer words would become stragglers.
LONG_WORD_BYTES = 256

# The ids of the left, right and merged tokens.
Merge = tuple[int, int, int]


class TokenAutomaton:
    """A BPE automaton built from token `labels`, indexed by id, and `merges` in priority order.

    `whole_words` are tokens that no merge produces and that occur only as complete words.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        merges: Sequence[Merge],
        whole_words: Sequence[int] = (),
    ) -> None:
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len({labels[token] for token in byte_tokens}) != 256:
            raise ValueError("the vocabulary must have a token for every byte")
        self._labels = pa.array(labels, pa.large_binary())
        self._lengths = np.array([len(label) for label in labels])
        arc_tokens = self._add_gadgets(byte_tokens, merges)
        self._index_labels(
            {labels[token]: token for token in [*arc_tokens, *whole_words]}
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words at byte `offsets` in `data`; return token ids and per-word offsets."""
        starts, ends = offsets[:-1], offsets[1:]
        # The token ending at each byte position on the current path.
        path = np.full(len(data), NONE, np.int32)
        is_long = ends - starts > LONG_WORD_BYTES
        self._walk_together(data, starts[~is_long], ends[~is_long], path)
        for start, end in zip(starts[is_long], ends[is_long]):
            self._walk_alone(data[start:end], path[start:end])
        token_ends = np.flatnonzero(path != NONE)
        return path[token_ends], np.searchsorted(token_ends, offsets)

    def labels(self, tokens: pa.Array) -> pa.Array:
        """Return the bytes of each token, or empty bytes for a null or unknown id."""
        ids = tokens.fill_null(NONE).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._labels))
        return self._labels.take(pa.array(ids, mask=is_unknown)).fill_null(b"")

    def _add_gadgets(
        self, byte_tokens: list[int], merges: Sequence[Merge]
    ) -> list[int]:
        """Build the transition table and return the tokens that label an arc."""
        preorder, interval_ends = _compute_preorder(
            byte_tokens, merges, len(self._lengths)
        )
        # Represent each state by the sorted bounds of its forbidden preorder intervals.
        targets = dict.fromkeys(byte_tokens, array("I"))
        for left, right, merged in merges:
            if left not in targets or right not in targets:
                continue
            forbidden, low = targets[left], preorder[right]
            if bisect_right(forbidden, low) % 2:
                continue
            # In `u u u` the leftmost pair merges first, so `u` cannot be followed by `uu` either.
            high = interval_ends[merged]
            first = bisect_left(forbidden, low)
            last = bisect_right(forbidden, high)
            bounds = [low] * (first % 2 == 0) + [high] * (last % 2 == 0)
            targets[merged] = targets[right]
            targets[left] = forbidden[:first] + array("I", bounds) + forbidden[last:]

        states = {b"": START}
        self._target = np.full(len(preorder), START)
        for token, forbidden in targets.items():
            self._target[token] = states.setdefault(forbidden.tobytes(), len(states))
        self._place, self._width = np.array(preorder), len(preorder) + 1
        dtype = np.min_scalar_type(len(states) * self._width)
        rows = (np.frombuffer(forbidden, "I").astype(dtype) for forbidden in states)
        self._lacking = np.concatenate(
            [row + i * self._width for i, row in enumerate(rows)]
        )
        return list(targets)

    def _index_labels(self, vocab: dict[bytes, int]) -> None:
        """Build a byte-level trie for finding the tokens that match at a position."""
        nodes, edges, longest = {b"": 0}, {}, [NONE]
        self._shorter = np.full(len(self._lengths), NONE)
        for label in sorted(vocab):
            for length in range(1, len(label) + 1):
                if label[:length] not in nodes:
                    parent = nodes[label[: length - 1]]
                    nodes[label[:length]] = edges[parent * 256 + label[length - 1]] = (
                        len(nodes)
                    )
                    longest.append(longest[parent])
            self._shorter[vocab[label]] = longest[nodes[label]]
            longest[nodes[label]] = vocab[label]
        self._step_keys, self._step_nodes = np.array(sorted(edges.items())).T.copy()
        self._longest = np.array(longest)

    def _longest_labels(
        self, data: np.ndarray, pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest matching token starting at each position."""
        nodes = np.zeros(len(pos), np.int64)
        active = np.arange(len(pos))
        while len(active):
            keys = nodes[active] * 256 + data[pos]
            edge_idx = np.searchsorted(self._step_keys[:-1], keys)
            can_advance = self._step_keys[edge_idx] == keys
            nodes[active[can_advance]] = self._step_nodes[edge_idx[can_advance]]
            can_advance &= pos + 1 < ends
            active = active[can_advance]
            pos = pos[can_advance] + 1
            ends = ends[can_advance]
        return self._longest[nodes]

    def _walk_together(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: np.ndarray
    ) -> None:
        """Encode a batch of words, trying tokens longest first and backtracking if none has an arc.

        Only one path leads to any position, so no position is reached twice.
        """
        pos, token = starts.copy(), self._longest_labels(data, starts, ends)
        while len(pos):
            backtrack = np.flatnonzero(token == NONE)
            token[backtrack], path[pos[backtrack] - 1] = path[pos[backtrack] - 1], NONE
            pos[backtrack] -= self._lengths[token[backtrack]]

            state = np.where(pos == starts, START, self._target[path[pos - 1]])
            keys = (state * self._width + self._place[token]).astype(
                self._lacking.dtype
            )
            has_arc = np.searchsorted(self._lacking, keys, "right") % 2 == 0
            has_arc[backtrack] = False
            pos[has_arc] += self._lengths[token[has_arc]]
            path[pos[has_arc] - 1] = token[has_arc]

            token, active = self._shorter[token], pos < ends
            advanced = has_arc & active
            token[advanced] = self._longest_labels(data, pos[advanced], ends[advanced])
            pos, token, starts, ends = (
                values[active] for values in (pos, token, starts, ends)
            )

    def _walk_alone(self, word: np.ndarray, path: np.ndarray) -> None:
        """Encode a single word with the same backtracking search as `_walk_together`."""
        longest = self._longest_labels(
            word, np.arange(len(word)), np.full(len(word), len(word))
        )
        tables = (
            longest,
            self._shorter,
            self._lengths,
            self._target,
            self._place,
            self._lacking,
        )
        longest, fallback, lengths, targets, preorder, forbidden = map(
            memoryview, tables
        )
        stack, pos, token = [], 0, longest[0]
        while pos < len(word):
            state = targets[stack[-1]] if stack else START
            if token == NONE:
                pos -= lengths[stack[-1]]
                token = fallback[stack.pop()]
            elif bisect_right(forbidden, state * self._width + preorder[token]) % 2:
                token = fallback[token]
            else:
                stack.append(token)
                pos += lengths[token]
                token = longest[pos] if pos < len(word) else NONE
        path[np.cumsum(self._lengths[stack]) - 1] = stack


def _compute_preorder(
    byte_tokens: list[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], dict[int, int]]:
    """Return each token's preorder index in the merge tree, visiting the latest merges first.

    Also returns, for each merged token, the exclusive end of the interval of tokens built on its
    right token from that merge onwards.
    """
    defined = set(byte_tokens)
    for left, right, merged in merges:
        if merged in defined or not {left, right} <= defined:
            raise ValueError("each merge must make a new token from two earlier ones")
        defined.add(merged)

    subtree_sizes = [1] * vocab_size
    offsets = {}
    right_sizes = {}
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        right_sizes[merged] = subtree_sizes[right]
    preorder, next_idx = [0] * vocab_size, 0
    for token in range(vocab_size):
        if token not in offsets:
            preorder[token], next_idx = next_idx, next_idx + subtree_sizes[token]
    for left, _, merged in merges:
        preorder[merged] = preorder[left] + offsets[merged]
    return preorder, {
        merged: preorder[right] + right_sizes[merged] for _, right, merged in merges
    }
