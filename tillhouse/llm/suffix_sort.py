"""Deep-shallow sorting of suffixes up to a fixed length (after Manzini and Ferragina, 2004).

Multikey quicksort resolves most suffixes within their first few bytes. The remaining ties tend to have long common
prefixes, so they are sorted with blind tries, which avoid rescanning the shared bytes.

Both phases are vectorized across all groups in a batch. A suffix's rank is the number of suffixes known to sort before
it, so a rank also identifies a group of suffixes that are still tied.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import find_run_offsets

SHALLOW_DEPTH = 16

# Number of bytes in each quicksort key.
KEY_BYTES = 8

# Number of suffix pairs compared in full at a time.
COMPARISON_BATCH_SIZE = 2_048


def sliding_key_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a big-endian integer."""
    return np.ndarray(len(data), ">u8", data + bytes(KEY_BYTES), strides=1)


def rank_suffixes(
    data: bytes,
    starts: np.ndarray,
    bucket_offsets: np.ndarray,
    length: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Rank suffixes by bucket, then by their first ``length`` bytes. Ties share a rank.

    Each suffix must have at least ``length`` bytes. ``bucket_offsets`` holds the bucket boundaries in ``starts``.
    Sorting ``starts`` by rank gives the suffix array.
    """
    ranks = np.repeat(bucket_offsets[:-1], np.diff(bucket_offsets))
    depth = min(shallow_depth, length) // KEY_BYTES * KEY_BYTES
    tied = (
        _multikey_quicksort(data, starts, ranks, depth)
        if depth
        else np.arange(len(starts))
    )
    if depth < length and len(tied):
        _blind_trie_sort(data, starts + depth, ranks, tied, length - depth)
    return ranks


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, ranks: np.ndarray, max_depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place by the first ``max_depth`` bytes and return the indices of suffixes still tied.

    Each pass partitions every group three ways around a random pivot. Only the equal partition advances to its next key.
    """
    key_view = sliding_key_view(data)
    n_suffixes = len(starts)
    active = np.random.default_rng(0).permutation(n_suffixes)
    rank, depth, keys = (
        ranks[active],
        np.zeros(n_suffixes, np.int32),
        key_view[starts[active]].astype(np.uint64),
    )
    pivots = np.empty(n_suffixes, np.uint64)
    tied = [active[:0]]
    while len(active):
        pivots[rank] = keys
        pivot = pivots.take(rank)
        is_less, is_greater = keys < pivot, keys > pivot
        equal_indices = np.flatnonzero(is_less == is_greater)
        n_less = np.bincount(rank.compress(is_less), minlength=n_suffixes)
        n_equal = np.bincount(rank.take(equal_indices), minlength=n_suffixes)
        rank += n_less.take(rank) * ~is_less + n_equal.take(rank) * is_greater
        ranks[active] = rank
        depth[equal_indices] += KEY_BYTES

        is_tied = np.bincount(rank, minlength=n_suffixes).take(rank) > 1
        at_max_depth = depth == max_depth
        tied.append(active.compress(is_tied & at_max_depth))
        still_active = is_tied & ~at_max_depth
        equal_indices = equal_indices.compress(still_active.take(equal_indices))
        keys[equal_indices] = key_view[
            starts[active[equal_indices]] + depth[equal_indices]
        ]
        remaining_indices = np.flatnonzero(still_active)
        active, rank, depth, keys = (
            values.take(remaining_indices) for values in (active, rank, depth, keys)
        )
    return np.sort(np.concatenate(tied))


def _blind_trie_sort(
    data: bytes, starts: np.ndarray, ranks: np.ndarray, active: np.ndarray, length: int
) -> None:
    """Refine the ``ranks`` of the ``active`` suffixes in place by the next ``length`` bytes.

    A blind trie has nodes only where suffixes diverge, and each node stores only its depth and one byte per branch.
    Each pass adds one path to every group's trie. One suffix becomes the leaf, and a single comparison against it finds
    the node and branch where each other suffix diverges from that path. Branches are numbered from left to
    right, and those with multiple suffixes become the groups for the next pass.
    """
    windows = sliding_window_view(np.frombuffer(data, np.uint8), length)
    leaf_by_rank = np.empty(len(starts), np.int64)
    active = np.random.default_rng(0).permutation(active)
    while len(active):
        rank = ranks[active]
        active_starts = starts[active]
        leaf_by_rank[rank] = active_starts
        leaf_starts = leaf_by_rank[rank]
        depth = _find_first_mismatches(windows, active_starts, leaf_starts)
        byte = windows[active_starts, depth]
        leaf_byte = windows[leaf_starts, depth]
        # Branches left of the path sort by ascending depth, and branches right of it by descending depth.
        node = np.select(
            [byte < leaf_byte, byte > leaf_byte], [depth, 2 * length - depth], length
        )
        branch = (rank * (2 * length + 1) + node) << 8 | byte

        order = np.argsort(branch)
        active = active[order]
        rank = rank[order]
        branch = branch[order]
        node = node[order]
        group_offsets = find_run_offsets(rank)
        branch_offsets = find_run_offsets(branch)
        branch_sizes = np.diff(branch_offsets)
        ranks[active] = (
            rank
            + np.repeat(branch_offsets[:-1], branch_sizes)
            - np.repeat(group_offsets[:-1], np.diff(group_offsets))
        )
        active = active[np.repeat(branch_sizes > 1, branch_sizes) & (node != length)]


def _find_first_mismatches(
    windows: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch in each pair of windows, or zero if they are equal."""
    depths = np.zeros(len(left_starts), np.int64)
    pair_indices = np.flatnonzero(left_starts != right_starts)
    for start in range(0, len(pair_indices), COMPARISON_BATCH_SIZE):
        batch = pair_indices[start : start + COMPARISON_BATCH_SIZE]
        depths[batch] = (
            windows[left_starts[batch]] != windows[right_starts[batch]]
        ).argmax(axis=1)
    return depths
