"""Detect and remove benchmark contamination using a word-level FM-index of each shard of the training corpus.

Documents are never shuffled. Each task indexes its own partition, one shard at a time, and runs a backward search for
the benchmark n-grams. The benchmark is broadcast in size-bounded blocks, one block per pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    merge_spans,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.text import NOT_ALPHANUMERIC, TextBatch, WordBatch
from tillhouse.scratch import stage

NGRAM_WORDS = 10

# Approximate size limits for the benchmark items in one broadcast and the training text in one index.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 2 << 20

# Document separator symbol. Word symbols are greater, and words absent from a shard map to zero, which never matches.
SEPARATOR = 1

SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class BenchmarkNgrams:
    """The distinct n-grams of a set of benchmark items, stored as ``starts`` and ``lengths`` into the word ``ids``.

    ``items`` is an inverted index from each n-gram to positions in ``item_ids``, with offsets in ``item_bounds``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: pa.Array, ngram_size: int
    ) -> BenchmarkNgrams:
        words = _tokenize(TextBatch.of(texts))
        item_ngram_sizes = np.minimum(words.counts(), ngram_size)
        counts = np.where(
            item_ngram_sizes > 0, words.counts() - item_ngram_sizes + 1, 0
        )
        starts = concat_ranges(words.bounds[:-1], counts)
        items = np.repeat(np.arange(len(counts)), counts)
        lengths = item_ngram_sizes[items]
        columns = [
            np.where(i < lengths, words.ids.take(starts + i, mode="clip"), -1)
            for i in range(ngram_size)
        ]
        order = np.lexsort(columns)
        offsets = find_run_offsets(*(column[order] for column in columns))
        distinct = order[offsets[:-1]]
        return cls(
            words.vocabulary,
            words.ids,
            starts[distinct],
            lengths[distinct],
            items[order],
            offsets,
            item_ids,
        )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each document that belong to an n-gram of a benchmark item ``(item_id, text)``.

    Text is split on non-alphanumeric ASCII characters, and only A-Z is lowercased. Items with fewer than
    ``ngram_size`` words must match in full, and items with no words are ignored. Adds these columns:

    - ``n_words`` and ``n_hit``: the total and flagged word counts;
    - ``item_ids``: the distinct IDs of matched items, as sorted strings. A null ID flags words but is not listed;
    - ``hit_spans``: each maximal run of flagged words, as ``[start, end)`` UTF-8 byte offsets;
    - ``clean_text``: the text with those spans removed.

    A null text has no words and a null ``clean_text``. Documents are indexed in full, regardless of length. Rows are
    processed independently, so duplicates are preserved. Output columns replace existing columns with the same names.
    An empty benchmark flags nothing, and empty input produces no rows.
    """
    if ngram_size < 1:
        raise ValueError("The width must be positive.")
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1

    schema = f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {SPANS_TYPE}, clean_text string"
    flagged_df = docs_df.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "hit_spans": F.array().cast(SPANS_TYPE),
        }
    )
    for block_index in range(n_blocks):
        block = items_df.filter(
            F.pmod(F.hash("item_id", "text"), F.lit(n_blocks)) == block_index
        ).toArrow()
        ngrams = BenchmarkNgrams.of(
            block["item_id"].combine_chunks(),
            block["text"].combine_chunks(),
            ngram_size,
        )
        search = partial(
            _search_shard, docs_df.sparkSession.sparkContext.broadcast(vars(ngrams))
        )
        # Materialize between passes so that an executor holds only one broadcast block at a time.
        flagged_df = stage(flagged_df) if block_index else flagged_df
        flagged_df = with_computed_columns(
            flagged_df, [text, "item_ids", "hit_spans"], search, schema, SHARD_BYTES
        )
    return flagged_df.withColumn("clean_text", F.coalesce("clean_text", text))


def _tokenize(texts: TextBatch) -> WordBatch:
    return texts.lower().split(NOT_ALPHANUMERIC)


def _search_shard(
    block: Broadcast, column: pa.Array, known_items: pa.Array, known_spans: pa.Array
) -> Columns:
    """Search a shard for one block's n-grams and merge with earlier matches. Unchanged texts are returned as null."""
    ngrams = BenchmarkNgrams(**block.value)
    texts = TextBatch.of(column)
    words = _tokenize(texts)
    ngram_indices, doc_indices, match_starts = _find_occurrences(words, ngrams)

    doc_offsets = texts.bounds[pc.list_parent_indices(known_spans).to_numpy()]
    spans = known_spans.flatten()
    known_ranges = [
        np.searchsorted(words.starts, doc_offsets + spans.field(name).to_numpy())
        for name in ("start", "end")
    ]
    starts, ends = merge_spans(
        np.append(match_starts, known_ranges[0]),
        np.append(match_starts + ngrams.lengths[ngram_indices], known_ranges[1]),
    )
    is_hit = np.zeros(len(words.ids), bool)
    is_hit[concat_ranges(starts, ends - starts)] = True

    item_ids = known_items.to_pylist()
    doc_ngram_pairs = np.unique(doc_indices << 32 | ngram_indices)
    for run_start, run_end in pairwise(find_run_offsets(doc_ngram_pairs >> 32)):
        doc_index = doc_ngram_pairs[run_start] >> 32
        doc_ngrams = doc_ngram_pairs[run_start:run_end] & 0xFFFFFFFF
        low = ngrams.item_bounds[doc_ngrams]
        high = ngrams.item_bounds[doc_ngrams + 1]
        matched_ids = ngrams.item_ids.take(
            np.unique(ngrams.items[concat_ranges(low, high - low)])
        ).drop_null()
        item_ids[doc_index] = sorted({*item_ids[doc_index], *matched_ids.to_pylist()})
    counts = {"n_words": words.counts(), "n_hit": row_sums(is_hit, words.bounds)}
    return (
        counts
        | {"item_ids": item_ids}
        | _remove_matched_spans(texts, words, np.flatnonzero(is_hit))
    )


def _find_occurrences(
    words: WordBatch, ngrams: BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram index, document index and first word index of every match."""
    index = FMIndex(np.insert(words.ids + SEPARATOR + 1, words.bounds[1:], SEPARATOR))
    vocab_indices = pc.index_in(ngrams.vocabulary, words.vocabulary)
    symbols = pc.add(vocab_indices, SEPARATOR + 1).fill_null(0).to_numpy()
    ngram_indices, positions = index.find(
        symbols[ngrams.ids], ngrams.starts, ngrams.lengths
    )
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    return ngram_indices, doc_indices, positions - doc_indices


def _remove_matched_spans(
    texts: TextBatch, words: WordBatch, hits: np.ndarray
) -> Columns:
    """Merge adjacent matched words into byte spans and remove those spans from each document."""
    doc_indices = np.searchsorted(words.bounds, hits, "right") - 1
    runs = find_run_offsets(doc_indices, hits - np.arange(len(hits)))
    doc_indices = doc_indices[runs[:-1]]
    starts = words.starts[hits[runs[:-1]]]
    ends = words.ends[hits[runs[1:] - 1]]
    span_offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))

    clean_texts = [None] * len(texts)
    for doc_index in np.unique(doc_indices):
        doc_spans = slice(span_offsets[doc_index], span_offsets[doc_index + 1])
        clean_spans = zip(
            [texts.bounds[doc_index], *ends[doc_spans]],
            [*starts[doc_spans], texts.bounds[doc_index + 1]],
        )
        clean_texts[doc_index] = b"".join(
            texts.data[start:end] for start, end in clean_spans
        ).decode(errors="replace")
    spans = pa.StructArray.from_arrays(
        [starts - texts.bounds[doc_indices], ends - texts.bounds[doc_indices]],
        ["start", "end"],
    )
    return {"hit_spans": to_list_array(spans, span_offsets), "clean_text": clean_texts}
