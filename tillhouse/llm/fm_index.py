"""An FM-index (Ferragina and Manzini, 2000) over one corpus shard, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

# Only suffix positions that are multiples of this power of two are stored. The rest are recovered by LF-mapping.
SAMPLE_RATE = 16


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).view(np.uint64) & 1).astype(
            bool
        )

    def rank(self, places: np.ndarray) -> np.ndarray:
        word_indices = places >> 6
        low_bits_mask = (np.uint64(1) << (places & 63).view(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level, with the nodes of each level concatenated.

    Levels start at the least significant bit, and each stably partitions zeros before ones. Symbols are therefore
    sorted after the last level, so tracing a position down yields its symbol's rank plus the count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_places(
        self, places: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count smaller symbols plus equal ones before each position (LF-mapping). Defaults to the stored symbols."""
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(places)
            is_right_child = bits[places] if symbols is None else symbols >> level & 1
            places = np.where(is_right_child, bits.zeros + ranks, places - ranks)
        return places


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array & SAMPLE_RATE - 1 == 0
        self._size = len(symbols)
        self._greatest = symbols.max()
        self._transform = WaveletTree(symbols.take(suffix_array - 1))
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the patterns at ``starts`` in ``symbols``. Return each match's pattern index and text position."""
        low, high = self._search_backwards(symbols, starts, lengths)
        return np.repeat(np.arange(len(starts)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backwards(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each pattern."""
        ranges = np.zeros((2, len(starts)), np.int64)
        ranges[1] = self._size
        active = np.arange(len(starts))
        remaining = lengths
        while len(active):
            remaining = remaining - 1
            symbol = symbols[starts[active] + remaining]
            next_ranges = self._transform.sorted_places(ranges[:, active], symbol)
            next_ranges *= (symbol > 0) & (symbol <= self._greatest)
            ranges[:, active] = next_ranges
            is_active = (next_ranges[0] < next_ranges[1]) & (remaining > 0)
            active = active[is_active]
            remaining = remaining[is_active]
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_places(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``symbols`` must end in a unique zero sentinel."""
    n_symbols = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bits_per_symbol, n_symbols)
    keys = np.zeros(n_symbols, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: n_symbols - offset] |= symbols[offset:]

    suffix_array = np.empty(n_symbols, np.int64)
    ranks = np.empty(n_symbols, np.int64)
    rows = tied_suffixes = np.arange(n_symbols)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = tied_suffixes = tied_suffixes.take(order)
        group_offsets = find_run_offsets(keys.take(order))
        group_sizes = np.diff(group_offsets)
        ranks[tied_suffixes] = np.repeat(rows.take(group_offsets[:-1]), group_sizes)
        unresolved = concat_ranges(
            group_offsets[:-1][group_sizes > 1], group_sizes[group_sizes > 1]
        )
        rows = rows.take(unresolved)
        tied_suffixes = tied_suffixes.take(unresolved)
        keys = ranks.take(tied_suffixes) * n_symbols + ranks.take(
            tied_suffixes + prefix_length
        )
        prefix_length = 2 * prefix_length
    return suffix_array
