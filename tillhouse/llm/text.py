"""Text batches stored as flat arrays of bytes and words, for vectorized processing without Python loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return TextBatch(self.data.lower(), self.bounds)

    def split(self, separators: bytes = WHITE_SPACE) -> WordBatch:
        """Split each text into words: maximal runs of bytes not in ``separators``."""
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(self.data.translate(None, separators)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        return WordBatch(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.bounds),
            starts,
            ends,
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, dictionary-encoded as ``ids`` into a per-batch ``vocabulary``, with byte offsets."""

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def spellings(self) -> pa.LargeStringArray:
        return self.vocabulary.view(pa.large_string())

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary id, over the words of each text."""
        return row_sums(np.asarray(values).take(self.ids), self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        ).take(self.ids)

    def left_in_text(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))


def window_hashes(
    word_hashes: np.ndarray, words_remaining: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
    ngram_hashes = word_hashes.copy()
    for step in range(1, width):
        extended_hashes = ngram_hashes[:-step] * HASH_MULTIPLIER + word_hashes[step:]
        np.copyto(
            ngram_hashes[:-step], extended_hashes, where=words_remaining[:-step] > step
        )
    return ngram_hashes
