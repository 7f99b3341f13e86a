"""Exact substring deduplication of a corpus, using a suffix array built bucket by bucket.

A window is the first ``length`` bytes of a suffix. Windows are bucketed by their anchor (minimizer): the minimum hash
of their shorter substrings. Identical windows therefore share a bucket, as do long runs of adjacent windows, which
are shuffled together as one text segment.

1. List the runs without their text. Drop runs whose anchor occurs only once, since they have no duplicate windows.
2. Fetch the segments of the remaining runs and deep-shallow sort each bucket's suffixes. Ties are duplicate windows.
3. Sort oversized buckets in several chunks, then match distinct windows across chunks by SHA-256 digest.
4. Group the duplicate windows by document, merge them into spans and remove the spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    merge_spans,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from tillhouse.llm.batches import (
    Columns,
    split_batches_by_bytes,
    byte_lengths,
    map_batches,
    slice_by_size,
    rebatch_by_group,
    with_computed_columns,
)
from tillhouse.llm.suffix_sort import KEY_BYTES, sliding_key_view, rank_suffixes
from tillhouse.llm.text import HASH_MULTIPLIER, TextBatch
from tillhouse.llm.workspace import (
    KEY_COLUMNS,
    Workspace,
    document_key,
    join_document_results,
)
from tillhouse.operators.skew import join_lookup
from tillhouse.session import get_shuffle_partitions

REPEAT_BYTES = 200

# Approximate number of suffixes sorted at a time. Larger buckets are split, and smaller ones are sorted together.
CHUNK_SUFFIXES = 1 << 16

# Anchors are computed in strips of this many windows, sized to fit in the CPU cache.
STRIP_WINDOWS = 1 << 15

DIGEST_BYTES = 16


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
    chunk_suffixes: int = CHUNK_SUFFIXES,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Matches never cross document boundaries, but may overlap or share a document. All occurrences are removed. Adds:

    - ``n_bytes`` and ``n_removed``;
    - ``removed_spans``: the maximal removed ranges, as byte offsets from ``start`` to ``end`` (exclusive);
    - ``kept_bytes``: the exact remaining bytes;
    - ``clean_text``: the remaining bytes as text, dropping any partial characters at span boundaries.

    Null text is treated as empty and gives a null ``clean_text``. Long texts are never truncated. Duplicate rows
    match each other, and the integer id may be null or non-unique. Existing columns with the same name as an output
    column are overwritten, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("The length must be positive.")
    keyed_docs = docs.select(
        *document_key(id_column, text), F.col(text).cast("binary").alias("data")
    )
    with Workspace(docs.sparkSession, "repeats") as workspace:
        runs = workspace.stage(_find_anchor_runs(keyed_docs, length))
        candidate_runs = workspace.stage(_filter_candidate_runs(runs, chunk_suffixes))
        chunk_results = workspace.stage(
            _sort_buckets(_fetch_segments(keyed_docs, candidate_runs, length), length)
        )
        spans = workspace.keep(_merge_spans_by_document(chunk_results))

    docs_with_spans = join_document_results(
        docs, id_column, text, spans, "removed_spans"
    )
    inputs = [
        F.when(F.col("removed_spans").isNotNull(), F.col(text).cast("binary")),
        "removed_spans.spans",
    ]
    text_bytes = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return with_computed_columns(
        docs_with_spans, inputs, _remove_spans, "kept_bytes binary, clean_text string"
    ).withColumns(
        {
            "n_bytes": F.length(text_bytes).cast("bigint"),
            "n_removed": F.coalesce(
                F.length(text_bytes) - F.length("kept_bytes"), F.lit(0)
            ).cast("bigint"),
            "removed_spans": F.coalesce("removed_spans.spans", F.array()),
            "kept_bytes": F.coalesce("kept_bytes", text_bytes),
            "clean_text": F.coalesce("clean_text", text),
        }
    )


def _find_anchor_runs(keyed_docs: DataFrame, length: int) -> DataFrame:
    """Return one row per run of ``windows`` sharing an ``anchor``. ``recurs`` flags an anchor repeated in the run."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "data"):
            texts = TextBatch.of(batch["data"])
            window_start_limits = texts.bounds[1:] - length + 1
            split_points = np.union1d(texts.bounds, window_start_limits)
            strip_starts = range(0, window_start_limits[-1], STRIP_WINDOWS)
            runs = np.concatenate(
                [
                    _find_runs_in_strip(texts.data, start, split_points, length)
                    for start in strip_starts
                ],
                axis=1,
            )
            doc_indices = np.searchsorted(texts.bounds, runs[0], "right") - 1
            in_bounds = runs[0] < window_start_limits[doc_indices]
            (starts, window_counts, anchors, recurs), doc_indices = (
                runs[:, in_bounds],
                doc_indices[in_bounds],
            )
            yield {name: batch[name].take(doc_indices) for name in KEY_COLUMNS} | {
                "start": starts - texts.bounds[doc_indices],
                "windows": window_counts,
                "anchor": anchors,
                "recurs": recurs.astype(bool),
            }

    schema = "key_id bigint, key_check int, start int, windows int, anchor bigint, recurs boolean"
    return map_batches(keyed_docs.filter(F.length("data") >= length), find_runs, schema)


def _find_runs_in_strip(
    data: bytes, start: int, split_points: np.ndarray, length: int
) -> np.ndarray:
    """Return each run's start, window count, anchor and ``recurs`` flag. Runs also end at ``split_points``."""
    strip = data[start : start + STRIP_WINDOWS + length - 1]
    width = min(KEY_BYTES, length)
    hashes = sliding_key_view(strip)[: len(strip) - width + 1].astype(
        np.uint64
    ) >> 8 * (KEY_BYTES - width)
    hashes *= HASH_MULTIPLIER
    while 4 * width <= length:
        hashes = (hashes[:-width] ^ hashes[:-width] >> 29) * HASH_MULTIPLIER + hashes[
            width:
        ]
        width *= 2

    # Pack the position into the low bits so that a window's minimum hash also identifies where it occurs.
    position_bits = (STRIP_WINDOWS + length).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered, hashes_per_window = 1, length - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    anchors = (minimizers >> position_bits).view(np.int64)
    run_offsets = np.union1d(
        find_run_offsets(anchors),
        split_points[
            slice(*np.searchsorted(split_points, [start, start + len(minimizers)]))
        ]
        - start,
    )
    first_windows = run_offsets[:-1]
    last_windows = run_offsets[1:] - 1
    return np.stack(
        [
            start + first_windows,
            np.diff(run_offsets),
            anchors[first_windows],
            minimizers[first_windows] != minimizers[last_windows],
        ]
    )


def _filter_candidate_runs(runs: DataFrame, chunk_suffixes: int) -> DataFrame:
    """Return runs that may contain a duplicate window, with the number of ``chunks`` their bucket is split into."""
    buckets = (
        runs.groupBy("anchor")
        .agg(
            F.expr("sum(IF(recurs, 2, 1)) AS sightings"),
            F.sum("windows").alias("suffixes"),
        )
        .filter("sightings > 1")
        .select(
            "anchor",
            F.ceil(F.col("suffixes") / chunk_suffixes).cast("int").alias("chunks"),
        )
    )
    return join_lookup(
        runs.drop("recurs"), buckets.hint("shuffle_hash"), ["anchor"], "inner"
    )


def _fetch_segments(
    keyed_docs: DataFrame, candidate_runs: DataFrame, length: int
) -> DataFrame:
    runs_by_doc = candidate_runs.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "windows", "anchor", "chunks")).alias("runs")
    )
    return (
        keyed_docs.join(runs_by_doc.hint("shuffle_hash"), KEY_COLUMNS)
        .selectExpr(*KEY_COLUMNS, "data", "inline(runs)")
        .select(
            *KEY_COLUMNS,
            "start",
            "anchor",
            F.pmod(F.hash(*KEY_COLUMNS, "start"), "chunks").alias("chunk"),
            F.expr("chunks > 1 AS is_split"),
            F.expr(f"substring(data, start + 1, windows + {length - 1}) AS segment"),
        )
    )


def _sort_buckets(segments: DataFrame, length: int) -> DataFrame:
    """Return spans of duplicate windows. For split buckets, also emit each chunk's distinct windows with a ``digest``."""
    chunk_keys = ["anchor", "chunk"]

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, chunk_offsets in rebatch_by_group(batches, chunk_keys):
            for chunk_slice in slice_by_size(
                row_sums(byte_lengths(batch["segment"]) - length + 1, chunk_offsets),
                CHUNK_SUFFIXES,
            ):
                offsets = chunk_offsets[chunk_slice.start : chunk_slice.stop + 1]
                yield from _sort_chunks(
                    batch[offsets[0] : offsets[-1]], offsets - offsets[0], length
                )

    partitioned_segments = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), *chunk_keys
    ).sortWithinPartitions(*chunk_keys)
    return map_batches(
        partitioned_segments,
        sort_partition,
        "key_id bigint, key_check int, start int, end int, digest binary",
    )


def _sort_chunks(
    batch: pa.RecordBatch, chunk_offsets: np.ndarray, length: int
) -> Iterator[Columns]:
    def build_spans(
        rows: np.ndarray,
        offsets: np.ndarray,
        window_counts: np.ndarray | int,
        digests: list | pa.Array,
    ) -> Columns:
        start = np.asarray(batch["start"])[rows] + offsets
        keys = {name: batch[name].take(rows) for name in KEY_COLUMNS}
        return keys | {
            "start": start,
            "end": start + window_counts + length - 1,
            "digest": digests,
        }

    # Deduplicate segments within each chunk so that only the first occurrence is sorted.
    segment_keys = (
        offsets_to_row_indices(chunk_offsets) << 32
        | batch["segment"].dictionary_encode().indices.to_numpy()
    )
    segment_keys, first_rows, row_to_segment, segment_counts = np.unique(
        segment_keys, return_index=True, return_inverse=True, return_counts=True
    )
    texts = TextBatch.of(batch["segment"].take(first_rows))
    suffix_offsets = lengths_to_offsets(np.diff(texts.bounds) - length + 1)
    starts = concat_ranges(texts.bounds[:-1], np.diff(suffix_offsets))
    suffix_to_segment = offsets_to_row_indices(suffix_offsets)
    ranks = rank_suffixes(
        texts.data, starts, suffix_offsets[find_run_offsets(segment_keys >> 32)], length
    )

    is_duplicate = (np.bincount(ranks)[ranks] > 1) | (segment_counts > 1)[
        suffix_to_segment
    ]
    run_offsets = find_run_offsets(suffix_to_segment, is_duplicate)
    run_starts, run_lengths = (
        values[is_duplicate[run_offsets[:-1]]]
        for values in (run_offsets[:-1], np.diff(run_offsets))
    )
    segment_run_offsets = np.searchsorted(run_starts, suffix_offsets)
    runs_per_row = np.diff(segment_run_offsets)[row_to_segment]
    rows = np.repeat(np.arange(len(row_to_segment)), runs_per_row)
    run_indices = concat_ranges(segment_run_offsets[row_to_segment], runs_per_row)
    yield build_spans(
        rows,
        run_starts[run_indices] - suffix_offsets[row_to_segment[rows]],
        run_lengths[run_indices],
        pa.nulls(len(rows)),
    )

    split_bucket_suffixes = np.flatnonzero(
        np.asarray(batch["is_split"])[first_rows][suffix_to_segment]
    )
    if len(split_bucket_suffixes):
        distinct_suffixes = split_bucket_suffixes[
            np.unique(ranks[split_bucket_suffixes], return_index=True)[1]
        ]
        windows = (
            texts.data[start : start + length]
            for start in starts[distinct_suffixes].tolist()
        )
        digests = [hashlib.sha256(window).digest()[:DIGEST_BYTES] for window in windows]
        yield build_spans(
            first_rows[suffix_to_segment[distinct_suffixes]],
            distinct_suffixes - suffix_offsets[suffix_to_segment[distinct_suffixes]],
            1,
            digests,
        )


def _find_cross_chunk_duplicates(chunk_results: DataFrame) -> DataFrame:
    """Return the windows whose digest appears in more than one chunk.

    A frequent window appears in more chunks as the corpus grows, so avoid skew by never gathering its rows in one task.
    """
    hashed_windows = chunk_results.filter("digest IS NOT NULL")
    duplicate_digests = hashed_windows.groupBy("digest").count().filter("count > 1")
    return join_lookup(
        hashed_windows, duplicate_digests.hint("shuffle_hash"), ["digest"], "semi"
    )


def _merge_spans_by_document(chunk_results: DataFrame) -> DataFrame:
    """Merge duplicate windows into maximal ``spans`` per document. Documents without duplicates are omitted."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, doc_offsets in rebatch_by_group(batches, KEY_COLUMNS):
            # Put the document index in the high bits so that spans from different documents never merge.
            base_offsets = offsets_to_row_indices(doc_offsets) << 32
            starts, ends = merge_spans(
                base_offsets + batch["start"].to_numpy(),
                base_offsets + batch["end"].to_numpy(),
            )
            spans = pa.StructArray.from_arrays(
                [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
            )
            keys = {name: batch[name].take(doc_offsets[:-1]) for name in KEY_COLUMNS}
            yield keys | {"spans": to_list_array(spans, find_run_offsets(starts >> 32))}

    duplicate_spans = (
        chunk_results.filter("digest IS NULL")
        .unionByName(_find_cross_chunk_duplicates(chunk_results))
        .drop("digest")
    )
    schema = "key_id bigint, key_check int, spans array<struct<start: int, end: int>>"
    return map_batches(
        duplicate_spans.repartition(*KEY_COLUMNS).sortWithinPartitions(*KEY_COLUMNS),
        merge_partition,
        schema,
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> Columns:
    kept_bytes = [None] * len(texts)
    clean_texts = [None] * len(texts)
    for row, (data, spans) in enumerate(zip(texts.to_pylist(), removed.to_pylist())):
        if spans:
            padded_spans = [{"end": 0}, *spans, {"start": len(data)}]
            fragments = [
                data[prev_span["end"] : next_span["start"]]
                for prev_span, next_span in pairwise(padded_spans)
            ]
            kept_bytes[row] = b"".join(fragments)
            clean_texts[row] = "".join(
                fragment.decode(errors="ignore") for fragment in fragments
            )
    return {"kept_bytes": kept_bytes, "clean_text": clean_texts}
