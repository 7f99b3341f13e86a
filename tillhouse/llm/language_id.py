"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. The model is a single broadcast matrix of log probabilities.
Each batch of texts is scored by multiplying its sparse n-gram counts by that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    sparse_matmul,
)
from tillhouse.llm.batches import (
    Columns,
    split_batches_by_bytes,
    sum_partition_vectors,
    with_computed_columns,
)
from tillhouse.llm.text import TextBatch

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
SMOOTHING = 0.1

# Number of n-gram hash buckets, reduced if the model matrix would otherwise exceed MATRIX_CELLS.
BUCKETS = 1 << 18
MATRIX_CELLS = 1 << 23

# Exceeds the number of ISO 639-3 language codes.
MAX_LANGUAGES = 10_000

TEXT_BYTES = 1 << 17

# The odd number nearest to 2**32 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B9

# Maps ASCII digits, punctuation and control characters to spaces.
LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes classifier. ``log_probabilities`` has one row per n-gram bucket and one column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        buckets: int = BUCKETS,
    ) -> LanguageIdentifier:
        """Train on the full text of every labelled row that contains a letter. Duplicate rows are each counted."""
        examples = docs.select(
            F.col(text).alias("text"), F.col(label).cast("string").alias("label")
        )
        examples = examples.filter(
            F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        label_counts = sorted(examples.groupBy("label").count().take(MAX_LANGUAGES + 1))
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{label} has over {MAX_LANGUAGES} values, so it cannot hold languages."
            )
        if not label_counts:
            return cls((), np.zeros(0), np.zeros((1, 0), np.float32))
        languages, n_texts = zip(*label_counts)
        buckets = min(buckets, MATRIX_CELLS // len(languages))

        def count_ngrams(
            flat_counts: np.ndarray, batches: Iterator[pa.RecordBatch]
        ) -> None:
            for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES):
                label_offsets = (
                    pc.index_in(batch["label"], pa.array(languages)).to_numpy()
                    * buckets
                )
                for row_indices, ngrams in _hash_ngrams(batch["text"], buckets):
                    np.add.at(flat_counts, label_offsets[row_indices] + ngrams, 1.0)

        counts = (
            sum_partition_vectors(examples, count_ngrams, len(languages) * buckets)
            .reshape(len(languages), buckets)
            .T
        )
        # N-grams unseen in training must not favour any language.
        seen = counts.any(axis=1, keepdims=True)
        probabilities = (counts + SMOOTHING) / (
            counts.sum(axis=0) + SMOOTHING * seen.sum()
        )
        log_probabilities = np.ascontiguousarray(
            np.log(probabilities) * seen, np.float32
        )
        return cls(
            languages, np.log(np.array(n_texts) / sum(n_texts)), log_probabilities
        )

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the most likely language of the full text as ``lang_pred`` and its posterior probability as ``score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties go
        to the language that sorts first. Rows are classified independently without a shuffle, so duplicates are
        preserved. Existing columns with the same name as an output are overwritten, and empty input returns no rows.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        languages = self.languages
        log_priors = self.log_priors
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def classify(texts: pa.Array) -> Columns:
            log_joint = np.tile(log_priors, (len(texts), 1))
            for row_indices, ngrams in _hash_ngrams(texts, len(model_broadcast.value)):
                log_joint += sparse_matmul(
                    row_indices, ngrams, len(texts), model_broadcast.value
                )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            return {
                "lang_pred": pc.if_else(
                    has_letter,
                    pa.array(languages).take(log_joint.argmax(axis=1)),
                    UNDETERMINED,
                ),
                "score": posterior * np.asarray(has_letter),
            }

        return with_computed_columns(
            docs, [text], classify, "lang_pred string, score double", TEXT_BYTES
        )


def _hash_ngrams(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all n-grams, one n-gram length at a time.

    Texts are lowercased and normalized to a single space before, between and after words.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    code_points = np.frombuffer(
        TextBatch.of(padded)
        .data.translate(LETTERS_ONLY_TABLE)
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = code_points != 32
    keep_mask[1:] |= code_points[:-1] != 32
    keep_mask[offsets[:-1]] = True
    code_points = code_points.compress(keep_mask)
    row_indices = offsets_to_row_indices(offsets).compress(keep_mask)

    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (
            hashes[: len(code_points) - shift] + code_points[shift:]
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> 15
        in_same_text = row_indices[shift:] == row_indices[: len(hashes)]
        yield row_indices[shift:].compress(in_same_text), hashes.compress(
            in_same_text
        ) % buckets
