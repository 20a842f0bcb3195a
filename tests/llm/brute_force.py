"""Plain Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list[str], length: int) -> list[tuple[str, ...]]:
    return list(zip(*(sequence[offset:] for offset in range(length))))


def components(nodes, edges) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def shingles(text: str | None, length: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(windows(words, min(length, len(words))))


def jaccard_links(
    shingle_sets: dict[int, set], threshold=Fraction(3, 4)
) -> dict[tuple[int, int], tuple]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    sizes = {
        (a, b): (n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: size for pair, size in sizes.items() if size[0] >= threshold * size[1]
    }


def removed_positions(
    docs: list[tuple[int | None, str | None]], length: int = 13
) -> list[set[int]]:
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in windows(split_words(text), length) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    return [
        {
            start + offset
            for start, window in enumerate(windows(split_words(text), length))
            if doc_id is not None and min_doc_ids[window] < doc_id
            for offset in range(length)
        }
        for doc_id, text in docs
    ]


def text_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    starts = [
        start
        for start, window in enumerate(windows(words, 3))
        if trigram_counts[window] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(3)})
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def mixture_targets(
    sizes: dict, weights: dict, budget: int, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def cosine_links(vectors: np.ndarray, threshold: float = 0.9) -> list[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return [
        tuple(pair)
        for pair in np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        ).tolist()
    ]
