"""Task-local step of the Jaccard similarity join: index sorted sets in a trie and probe it in batches.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed once for all of them. A
subtree is pruned for a probe as soon as either side has too few remaining elements to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import row_sums, find_run_offsets

# Maximum total size of the probe bitsets in one traversal, in 64-bit words.
PROBE_WORDS = 1 << 21


@dataclass
class Node:
    """A run of elements shared by all sets in a subtree, stored as ``masks`` for the given ``words`` of a bitset."""

    words: np.ndarray
    masks: np.ndarray
    ending: list[int]
    least_size: int
    longest_rest: int
    children: list[Node] = field(default_factory=list)


def build_tree(
    paths: Sequence[np.ndarray], sizes: np.ndarray, set_ids: Sequence[int]
) -> Node:
    """Build a path-compressed trie from the ``paths`` of ``set_ids``. Each path must be in ascending order."""
    set_ids = sorted(set_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    lengths = np.array([len(paths[set_id]) for set_id in set_ids])
    sizes = sizes[set_ids]
    prefix_lengths = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(set_ids)],
        np.int64,
    )
    roots: list[Node] = []
    stack = [(roots, 0, len(set_ids), 0)]
    while stack:
        siblings, low, high, start = stack.pop()
        depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
        child_start = low + np.count_nonzero(lengths[low:high] == depth)
        words, masks = _to_bitset(paths[set_ids[low]][start:depth])
        node = Node(
            words,
            masks,
            set_ids[low:child_start],
            sizes[low:high].min(),
            lengths[low:high].max() - depth,
        )
        siblings.append(node)
        if child_start < high:
            splits = (
                child_start
                + 1
                + np.flatnonzero(prefix_lengths[child_start : high - 1] == depth)
            )
            stack += [
                (node.children, a, b, depth)
                for a, b in pairwise([child_start, *splits, high])
            ]
    return roots[0]


def probe_tree(
    root: Node,
    paths: Sequence[np.ndarray],
    sizes: np.ndarray,
    probes: np.ndarray,
    n_words: int,
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched set with the ``probes`` whose Jaccard similarity is at least ``threshold_pct`` percent."""
    bitsets = np.zeros((n_words, len(probes)), np.uint64)
    for column, probe in enumerate(probes):
        words, masks = _to_bitset(paths[probe])
        bitsets[words, column] = masks
    suffix_counts = np.cumsum(np.bitwise_count(bitsets)[::-1], axis=0, dtype=np.int64)[
        ::-1
    ]
    probe_sizes = sizes[probes]

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return (100 + threshold_pct) * overlap >= threshold_pct * (
            probe_sizes[active] + size
        )

    stack = [(root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.words):
            intersection = (
                bitsets[node.words].take(active, axis=1) & node.masks[:, None]
            )
            overlap = overlap + np.bitwise_count(intersection).sum(
                axis=0, dtype=np.int64
            )
            max_overlap = overlap + np.minimum(
                suffix_counts[node.words[-1]][active], node.longest_rest
            )
            is_candidate = meets_threshold(max_overlap, active, node.least_size)
            active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active):
            for set_id in node.ending:
                if len(
                    matches := active[meets_threshold(overlap, active, sizes[set_id])]
                ):
                    yield set_id, probes[matches]
            stack += [(child, active, overlap) for child in node.children]


def join_similar_sets(
    elements: np.ndarray,
    offsets: np.ndarray,
    is_indexed: np.ndarray,
    copy_counts: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Join the indexed sets to the others, or self-join if all are indexed. Each set must be in ascending order.

    Matches are aggregated as they are found, so pairs are never materialized. For each set, return the sum of
    ``copy_counts`` over its matches and the lowest set index in its connected component.
    """
    sizes = np.diff(offsets)
    match_counts = np.zeros(len(sizes), np.int64)
    components = np.arange(len(sizes))
    paths, n_words = _build_shared_paths(elements, offsets)
    is_candidate = (
        100 * np.array([len(path) for path in paths]) >= threshold_pct * sizes
    )
    indexed_ids = np.flatnonzero(is_candidate & is_indexed)
    is_self_join = is_indexed.all()
    probes = (
        indexed_ids[1:] if is_self_join else np.flatnonzero(is_candidate & ~is_indexed)
    )
    if not len(indexed_ids) or not len(probes):
        return match_counts, components

    root = build_tree(paths, sizes, indexed_ids.tolist())
    batch_size = max(1, PROBE_WORDS // n_words)
    for start in range(0, len(probes), batch_size):
        for set_id, matches in probe_tree(
            root,
            paths,
            sizes,
            probes[start : start + batch_size],
            n_words,
            threshold_pct,
        ):
            matches = matches[matches > set_id] if is_self_join else matches
            match_counts[set_id] += copy_counts[matches].sum()
            match_counts[matches] += copy_counts[set_id]
            if (components[matches] != components[set_id]).any():
                merge_mask = np.zeros(len(sizes), bool)
                merge_mask[components[matches]] = merge_mask[components[set_id]] = True
                components[merge_mask[components]] = merge_mask.argmax()
    return match_counts, components


def _build_shared_paths(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Return each set's trie path and the bitset width in 64-bit words.

    Paths contain only elements that occur in multiple sets, renumbered in descending order. The largest elements are
    the most frequent, so putting them first maximizes prefix sharing.
    """
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    n_shared = np.count_nonzero(is_shared)
    shared_mask = is_shared[inverse]
    ranks = (n_shared - np.cumsum(is_shared))[inverse[shared_mask]]
    return [
        path[::-1]
        for path in np.split(ranks, np.cumsum(row_sums(shared_mask, offsets))[:-1])
    ], n_shared // 64 + 1


def _to_bitset(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = path >> 6
    starts = find_run_offsets(words)[:-1]
    return words[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (path & 63).astype(np.uint64), starts
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    differs = a[: len(b)] != b[: len(a)]
    return differs.argmax() if differs.any() else len(differs)
