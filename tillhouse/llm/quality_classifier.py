"""Score text quality with random-indexing word vectors and a small neural network.

Random indexing (Kanerva, Kristoferson and Holst, 2000) derives a sparse index vector from each word's hash. A word's
context vector is the sum of its neighbours' index vectors across the corpus. The second half of each word vector sums
the index vectors of its word-shape features, so out-of-vocabulary words also contribute. Texts are embedded by mean
pooling their word vectors.

Each word is identified by its 64-bit hash and has its own context vector. Vectors for frequent words are broadcast;
the rest are stored in a table and joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
    sparse_matmul,
)
from tillhouse.llm.batches import (
    Columns,
    split_batches_by_bytes,
    map_batches,
    sum_partition_vectors,
    rebatch_by_group,
    with_computed_columns,
)
from tillhouse.llm.network import MultilayerPerceptron
from tillhouse.llm.text import TextBatch, WordBatch
from tillhouse.llm.workspace import Workspace, releasing_shuffles
from tillhouse.operators.keyed import union_all
from tillhouse.operators.skew import HotKeys, join_lookup, spread
from tillhouse.scratch import stage, generate_unique_id
from tillhouse.session import get_shuffle_partitions

# Number of most frequent words to broadcast, counted on a 1-in-N sample of texts. This only affects performance.
BROADCAST_WORDS = 1 << 17
COUNT_SAMPLE_STRIDE = 8

# Score texts in this many sequential chunks, so only one chunk's joined vectors are on disk at a time.
SCORING_PARTS = 6

# A rare word's context sums are stored in the narrowest of these dtypes that can hold them.
CELL_TYPES = (np.dtype(np.int8), np.dtype(np.int64))

# Dimensions in each half of a word vector, and the number of +1/-1 entries in an index vector.
DIMENSIONS = 64
NONZEROS = 4

# Maximum number of labelled texts used to train the network. Context vectors always use the full corpus.
MAX_EXAMPLES = 40_000

# Maximum number of distinct values per word-shape feature.
SHAPE_FEATURE_CARDINALITY = 256


@dataclass(frozen=True)
class WordVectors:
    """Sorted hashes and context vectors for ``frequent`` words, and a table of context sums for ``rare`` words."""

    frequent: Broadcast
    rare: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, broadcast_words: int = BROADCAST_WORDS
    ) -> WordVectors:
        """Sum the index vectors of each word's immediate neighbours across ``docs`` (columns ``id`` and ``text``)."""
        spark = docs.sparkSession
        texts = docs.select("text")
        with releasing_shuffles(spark):
            frequent = _find_frequent_words(docs, broadcast_words)
            contexts = _build_frequent_contexts(texts, frequent)
            rare = stage(_build_rare_contexts(texts, frequent))
        return cls(spark.sparkContext.broadcast((frequent, contexts)), rare)

    def embed(self, docs: DataFrame, workspace: Workspace) -> DataFrame:
        """Replace ``text`` with ``vector``: the mean of its word vectors, with the log-scaled word count appended."""
        broadcast_vectors = self.frequent

        def sum_rare_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch, offsets in rebatch_by_group(batches, ["row"]):
                sums = np.add.reduceat(
                    _l2_normalize(_decode_context_sums(batch["cells"])),
                    offsets[:-1],
                    dtype=float,
                )
                yield {
                    "row": batch["row"].take(offsets[:-1]),
                    "rest": _to_arrow_vectors(sums),
                }

        schema = "vector array<float>, words bigint, rare array<bigint>"
        pooled = with_computed_columns(
            docs,
            ["text"],
            lambda column: _pool_word_vectors(column, *broadcast_vectors.value),
            schema,
        ).drop("text")
        pooled = workspace.stage(
            pooled.withColumn("row", F.monotonically_increasing_id())
        )
        # Guard against join skew: a word that was rare in training may still appear in most of these texts.
        rare_words = pooled.select("row", F.explode("rare").alias("word"))
        rare_words, rare_contexts, join_keys = spread(
            rare_words, self.rare, HotKeys.find(rare_words, ["word"])
        )
        matched = rare_words.join(rare_contexts.hint("shuffle_hash"), join_keys).select(
            "row", "cells"
        )
        rare_sums = map_batches(
            _repartition_and_sort(matched, "row"),
            sum_rare_vectors,
            "row bigint, rest array<float>",
        )
        vector = F.expr(
            "transform(vector, (mean, place) -> float(mean + coalesce(get(rest, place) / words, 0)))"
        )
        joined = pooled.join(rare_sums.hint("shuffle_hash"), "row", "left")
        return joined.withColumn("vector", vector).drop("row", "words", "rare", "rest")


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: MultilayerPerceptron

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        id_column: str = "doc_id",
        text: str = "text",
        most_examples: int = MAX_EXAMPLES,
    ) -> QualityClassifier:
        """Learn word vectors from all ``docs``, then train the network on up to ``most_examples`` labelled documents.

        Examples are sampled by id hash. Labels other than 0 and 1, or with a null or unmatched id, are ignored. An id
        with both labels is used as an example of each class. With no examples, every score is 0.5.
        """
        docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        vectors = WordVectors.train(docs)
        valid_labels = labels.select(
            F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
        )
        valid_labels = stage(
            valid_labels.filter("label IN (0, 1)")
            .distinct()
            .join(docs.select("id"), "id", "semi")
        )
        # Hash sampling gives roughly the right count without a sort. The limits enforce a hard cap, both to bound the
        # broadcast and in case an id matches multiple documents.
        sample_fraction = most_examples / max(valid_labels.count(), 1)
        sampled_labels = valid_labels.filter(
            F.xxhash64("id") / 2.0**64 + 0.5 <= sample_fraction
        )
        sort_keys = [F.hash("id"), "id", "label"]
        sample = docs.join(
            F.broadcast(sampled_labels.orderBy(*sort_keys).limit(most_examples)), "id"
        )
        with Workspace(docs.sparkSession, "quality-examples") as workspace:
            examples = workspace.stage(vectors.embed(sample, workspace))
            table = (
                examples.orderBy(*sort_keys, "vector").limit(most_examples).toArrow()
            )
        return cls(
            vectors,
            MultilayerPerceptron.fit(
                _to_feature_matrix(table["vector"].combine_chunks()),
                table["label"].to_numpy(),
            ),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the calibrated probability of label 1, computed from the full text only.

        Null, empty and blank texts are scored as the zero vector. Rows are scored independently and duplicates are
        preserved. An existing ``score`` column is replaced, and empty input returns no rows. ``docs`` is read multiple
        times and must return the same texts each time.
        """
        network = self.network
        join_key = f"_key_{generate_unique_id()}"
        scored_chunks = []

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    join_key: batch[join_key],
                    "score": network.probabilities(_to_feature_matrix(batch["vector"])),
                }

        digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
        for chunk_index in range(SCORING_PARTS):
            chunk = docs.filter(
                F.pmod(F.xxhash64(text), F.lit(SCORING_PARTS)) == chunk_index
            )
            with Workspace(docs.sparkSession, "quality-scores") as workspace:
                vectors = self.vectors.embed(
                    chunk.select(digest.alias(join_key), F.col(text).alias("text")),
                    workspace,
                )
                scored_chunks.append(
                    workspace.keep(
                        map_batches(
                            vectors, predict, f"{join_key} binary, score double"
                        )
                    )
                )
        scored = union_all(scored_chunks)
        scores = scored.groupBy(join_key).agg(F.max("score").alias("score"))
        joined = join_lookup(
            docs.withColumn(join_key, digest).drop("score"),
            scores,
            [join_key],
            sized_by=scored,
        )
        return joined.drop(join_key)


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimensions and signs of the hashes' index vectors, one nonzero entry per vector at a time."""
    for entry in range(NONZEROS):
        bits = (hashes >> 8 * entry).astype(np.uint8)
        yield bits % DIMENSIONS, np.where(bits < 128, 1.0, -1.0)


def _find_frequent_words(docs: DataFrame, limit: int) -> np.ndarray:
    """Return the sorted hashes of up to ``limit`` of the most frequent words in a sample of ``docs``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            hashes, counts = np.unique(
                TextBatch.of(batch["text"]).split().hashes(), return_counts=True
            )
            yield {"word": hashes.view(np.int64), "count": counts}

    sample = docs.filter(F.xxhash64("id", "text") % COUNT_SAMPLE_STRIDE == 0).select(
        "text"
    )
    counts = (
        map_batches(sample, count_words, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return np.sort(
        counts.orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()["word"]
        .to_numpy()
        .view(np.uint64)
    )


def _lookup_frequent_indices(
    words: WordBatch, hashes: np.ndarray, frequent: np.ndarray
) -> np.ndarray:
    """Return each word's index in the ``frequent`` hashes, or ``len(frequent)`` for rare words."""
    vocab_hashes = np.empty(len(words.vocabulary), np.uint64)
    vocab_hashes[words.ids] = hashes
    indices = pc.index_in(pa.array(vocab_hashes), pa.array(frequent)).fill_null(
        len(frequent)
    )
    return indices.to_numpy().astype(np.int64).take(words.ids)


def _neighbour_hashes(words: WordBatch, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Return the index-vector hash bits of the words ``before`` and ``after`` each word, or -1 at text boundaries."""
    bits = hashes.view(np.int64) & (1 << 8 * NONZEROS) - 1
    is_last = words.left_in_text() == 1
    return {
        "before": np.roll(np.where(is_last, -1, bits), 1),
        "after": np.where(is_last, -1, np.roll(bits, -1)),
    }


def _add_neighbour_vectors(
    cells: np.ndarray, rows: np.ndarray, before: np.ndarray, after: np.ndarray
) -> None:
    row_offsets = rows * DIMENSIONS
    for dimensions, signs in _index_entries(after):
        np.add.at(cells, row_offsets + dimensions, signs * (after >= 0))
    # Reverse the preceding word's vector to distinguish left context from right context.
    for dimensions, signs in _index_entries(before):
        np.add.at(
            cells, row_offsets + (DIMENSIONS - 1 - dimensions), signs * (before >= 0)
        )


def _build_frequent_contexts(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Build a context vector for each ``frequent`` word, with a trailing zero row as a placeholder for rare words."""

    def accumulate_contexts(
        cells: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in split_batches_by_bytes(batches, "text"):
            words = TextBatch.of(batch["text"]).split()
            hashes = words.hashes()
            _add_neighbour_vectors(
                cells,
                _lookup_frequent_indices(words, hashes, frequent),
                **_neighbour_hashes(words, hashes),
            )
        cells[-DIMENSIONS:] = 0

    return _l2_normalize(
        sum_partition_vectors(
            docs, accumulate_contexts, (len(frequent) + 1) * DIMENSIONS
        ).reshape(-1, DIMENSIONS)
    )


def _build_rare_contexts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Return one row per ``word`` not in ``frequent``, with the sum of its neighbours' index vectors in ``cells``."""

    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = TextBatch.of(batch["text"]).split()
            hashes = words.hashes()
            rare_positions = np.flatnonzero(
                _lookup_frequent_indices(words, hashes, frequent) == len(frequent)
            )
            columns = {
                "word": hashes.view(np.int64),
                **_neighbour_hashes(words, hashes),
            }
            yield {name: values[rare_positions] for name, values in columns.items()}

    def aggregate_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, ["word"]):
            hashes, before, after = map(np.asarray, batch.columns)
            sums = np.zeros((len(offsets) - 1, DIMENSIONS))
            _add_neighbour_vectors(
                sums.ravel(), offsets_to_row_indices(offsets), before, after
            )
            fits_narrow_dtype = np.abs(sums).max(axis=1) <= np.iinfo(CELL_TYPES[0]).max
            for dtype, mask in zip(CELL_TYPES, (fits_narrow_dtype, ~fits_narrow_dtype)):
                if mask.any():
                    encoded_sums = (
                        sums[mask].astype(dtype).view(f"V{DIMENSIONS * dtype.itemsize}")
                    )
                    yield {
                        "word": hashes[offsets[:-1]][mask],
                        "cells": encoded_sums.ravel().tolist(),
                    }

    occurrences = map_batches(
        docs, extract_occurrences, "word bigint, before bigint, after bigint"
    )
    return map_batches(
        _repartition_and_sort(occurrences, "word"),
        aggregate_contexts,
        "word bigint, cells binary",
    )


def _repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)


def _decode_context_sums(column: pa.Array) -> np.ndarray:
    sums = np.empty((len(column), DIMENSIONS), np.float32)
    lengths = np.asarray(pc.binary_length(column))
    for dtype in CELL_TYPES:
        mask = lengths == DIMENSIONS * dtype.itemsize
        sums[mask] = np.frombuffer(
            TextBatch.of(column.filter(mask)).data, dtype
        ).reshape(-1, DIMENSIONS)
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float32, copy=False)
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1)[:, None]
    )


def _to_arrow_vectors(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.astype(np.float32).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _to_feature_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, 2 * DIMENSIONS + 1)


def _extract_shape_features(
    words: WordBatch, doc_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one array per word-shape feature: last byte, length, case, and whether a word repeats the previous one."""
    vocabulary = TextBatch.of(words.vocabulary)
    yield np.frombuffer(vocabulary.data, np.uint8)[vocabulary.bounds[1:] - 1].take(
        words.ids
    )
    yield np.minimum(np.diff(vocabulary.bounds), SHAPE_FEATURE_CARDINALITY - 1).take(
        words.ids
    )
    case_codes = np.asarray(pc.utf8_is_upper(words.spellings())) + 2 * np.asarray(
        pc.utf8_is_lower(words.spellings())
    )
    yield case_codes.take(words.ids)
    repeats_previous = np.ones(len(words.ids), np.uint8)
    repeats_previous[find_run_offsets(doc_indices, words.ids)[:-1]] = 0
    yield repeats_previous


def _pool_word_vectors(
    column: pa.Array, frequent: np.ndarray, contexts: np.ndarray
) -> Columns:
    """Mean-pool each text's word vectors into ``vector``, excluding the contexts of rare words.

    Also return the ``rare`` word hashes and the divisor ``words``, so that those contexts can be added later.
    """
    words = TextBatch.of(column).split()
    doc_indices = words.owners()
    word_counts = words.counts()[:, None]
    shape_sums = np.zeros((len(column), DIMENSIONS))
    for feature_id, values in enumerate(_extract_shape_features(words, doc_indices), 1):
        index_vectors = np.zeros((SHAPE_FEATURE_CARDINALITY, DIMENSIONS))
        all_values = np.arange(SHAPE_FEATURE_CARDINALITY)
        for dimensions, signs in _index_entries(
            mix64(feature_id * SHAPE_FEATURE_CARDINALITY + all_values)
        ):
            index_vectors[all_values, dimensions] += signs
        value_counts = np.bincount(
            doc_indices * SHAPE_FEATURE_CARDINALITY + values,
            minlength=len(column) * SHAPE_FEATURE_CARDINALITY,
        )
        shape_sums += (
            value_counts.reshape(-1, SHAPE_FEATURE_CARDINALITY).astype(float)
            @ index_vectors
        )
    hashes = words.hashes()
    divisors = np.maximum(word_counts, 1)
    context_indices = _lookup_frequent_indices(words, hashes, frequent)
    rare_positions = np.flatnonzero(context_indices == len(frequent))
    sums = np.hstack(
        [sparse_matmul(doc_indices, context_indices, len(column), contexts), shape_sums]
    )
    return {
        "vector": _to_arrow_vectors(
            np.hstack([sums / divisors, np.log1p(word_counts)])
        ),
        "words": divisors.ravel(),
        "rare": to_list_array(
            hashes[rare_positions].view(np.int64),
            np.searchsorted(rare_positions, words.bounds),
        ),
    }
