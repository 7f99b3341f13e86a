"""Score texts with a unigram subword model, marginalizing over all segmentations.

The pieces and their initial scores come from an existing, fixed vocabulary. Expectation maximization (EM) over the
training word counts then adapts the scores to the corpus. No piece spans two words, so a text's lattice is a chain of
word lattices, each of which is computed only once per batch.

A word unigram model with add-one smoothing provides a baseline score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.batches import (
    Columns,
    split_batches_by_bytes,
    byte_lengths,
    map_batches,
    slice_by_size,
    sum_partition_vectors,
    with_computed_columns,
)
from tillhouse.llm.lattice import Lattice, PieceTrie
from tillhouse.llm.text import TextBatch
from tillhouse.operators.skew import HotKeys, spread
from tillhouse.scratch import stage, generate_unique_id
from tillhouse.session import get_shuffle_partitions

ADAPTATION_STEPS = 2

# Weight of the vocabulary's original scores, as a pseudocount of training pieces.
PRIOR_COUNT = 10_000

# Maximum number and byte length of the frequent tokens to broadcast. All other tokens are looked up with a join.
BROADCAST_TOKENS = 1 << 18
BROADCAST_TOKEN_BYTES = 64

# Bytes of text per batch, and bytes of distinct tokens per lattice.
TEXT_BYTES = 6 << 20
LATTICE_BYTES = 1 << 17

END_TOKEN = b""


@dataclass(frozen=True)
class LanguageModel:
    """Adapted subword ``pieces`` and training token ``counts`` (``n_tokens`` in total, ``n_distinct`` unique)."""

    pieces: PieceTrie
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        pieces: PieceTrie,
        text: str = "text",
        steps: int = ADAPTATION_STEPS,
    ) -> LanguageModel:
        """Train on the full text of every row. With zero ``steps`` or empty input, the original scores are kept.

        Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. Null texts
        are treated as empty, and duplicate rows are each counted.
        """
        spark = docs.sparkSession
        partial_counts = map_batches(
            docs.select(F.col(text).alias("text")),
            _count_tokens_per_batch,
            "token binary, count bigint",
        )
        counts = partial_counts.repartition(
            get_shuffle_partitions(spark), "token"
        ).groupBy("token")
        counts = stage(counts.agg(F.sum("count").alias("count")))
        n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        adapted_pieces = pieces
        for _ in range(steps):
            adapted_pieces = pieces.reweighted(
                _expected_counts(counts, adapted_pieces), PRIOR_COUNT
            )
        return cls(adapted_pieces, counts, n_tokens or 0, n_distinct)

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        broadcast_tokens: int = BROADCAST_TOKENS,
    ) -> DataFrame:
        """Score the full text of each row, replacing the text column with:

        - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them were seen in training;
        - ``score``: the log10 probability of the text under the subword model;
        - ``base_score``: the same under the word model, with token probability ``(count + 1) / (total + distinct + 1)``.

        A null or empty text contains only the end token. Words of any length and script get a finite score through
        byte fallback. Rows are scored independently, so duplicates are preserved. Existing columns with the same name
        as an output are overwritten, and empty input returns no rows.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (
                vars(self.pieces),
                self.pieces.transitions(),
                *self._frequent_tokens(broadcast_tokens),
            )
        )
        row_id_col, rare_tokens_col, rare_stats_col = (
            f"_{name}_{generate_unique_id()}" for name in ("row", "rare", "found")
        )

        def score_batch(texts: pa.Array) -> Columns:
            (
                trie_fields,
                transitions,
                frequent_tokens,
                frequent_counts,
                frequent_scores,
            ) = model_broadcast.value
            words = TextBatch.of(texts).lower().split()
            tokens = pa.concat_arrays(
                [words.vocabulary, pa.array([END_TOKEN], pa.large_binary())]
            )
            token_indices = pc.index_in(frequent_tokens, tokens)
            in_batch = np.asarray(token_indices.is_valid())
            token_indices = token_indices.drop_null().to_numpy()
            counts = np.zeros(len(tokens))
            scores = np.zeros(len(tokens))
            counts[token_indices], scores[token_indices] = (
                frequent_counts[in_batch],
                frequent_scores[in_batch],
            )
            scores[counts == 0] = _log10_likelihoods(
                tokens.filter(counts == 0), PieceTrie(**trie_fields), transitions
            )
            rare_positions = np.flatnonzero((counts == 0).take(words.ids))
            token_metrics = {
                "n_known": counts > 0,
                "base_score": np.log10(counts + 1),
                "score": scores,
            }
            return {
                name: words.total(values) + values[-1]
                for name, values in token_metrics.items()
            } | {
                "n_tokens": words.counts() + 1,
                rare_tokens_col: to_list_array(
                    tokens.take(words.ids[rare_positions]),
                    np.searchsorted(rare_positions, words.bounds),
                ),
            }

        schema = f"n_tokens bigint, n_known bigint, base_score double, score double, {rare_tokens_col} array<binary>"
        scored = with_computed_columns(
            docs, [text], score_batch, schema, TEXT_BYTES
        ).drop(text)
        scored = stage(scored.withColumn(row_id_col, F.monotonically_increasing_id()))
        # Guard against join skew: a word too long to broadcast, or rare in training, may still be a hot key here.
        rare_tokens = scored.select(
            row_id_col, F.explode(rare_tokens_col).alias("token")
        )
        rare_tokens, training_counts, join_keys = spread(
            rare_tokens, self.counts, HotKeys.find(rare_tokens, ["token"])
        )
        rare_stats = (
            rare_tokens.join(training_counts.hint("shuffle_hash"), join_keys)
            .groupBy(row_id_col)
            .agg(
                F.expr("(count(*) AS known, sum(log10(count + 1)) AS logs)").alias(
                    rare_stats_col
                )
            )
        )
        log_normalizer = F.col("n_tokens") * float(
            np.log10(self.n_tokens + self.n_distinct + 1)
        )
        totals = {
            "n_known": F.expr(f"n_known + coalesce({rare_stats_col}.known, 0)"),
            "base_score": F.expr(f"base_score + coalesce({rare_stats_col}.logs, 0)")
            - log_normalizer,
        }
        return (
            scored.drop(rare_tokens_col)
            .join(rare_stats, row_id_col, "left")
            .withColumns(totals)
            .drop(row_id_col, rare_stats_col)
        )

    def _frequent_tokens(self, limit: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the end token and up to ``limit`` of the most frequent short words, with their counts and scores.

        The cutoff comes from a small histogram of the counts, so no single task has to merge every partition's top words.
        """
        frequency_bin = F.when(
            F.length("token") <= BROADCAST_TOKEN_BYTES, F.floor(8 * F.log2("count"))
        )
        histogram = dict(
            self.counts.groupBy(frequency_bin).agg(F.count("*")).dropna().collect()
        )
        selected_bins = [
            cutoff
            for cutoff in histogram
            if sum(size for bin_id, size in histogram.items() if bin_id >= cutoff)
            <= limit
        ]
        table = self.counts.filter(
            frequency_bin.isin(selected_bins) | (F.col("token") == END_TOKEN)
        ).toArrow()
        tokens = table["token"].combine_chunks().cast(pa.large_binary())
        return (
            tokens,
            table["count"].to_numpy(),
            _log10_likelihoods(tokens, self.pieces, self.pieces.transitions()),
        )


def _count_tokens_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate token counts within each batch to reduce the rows shuffled for frequent words."""
    for batch in batches:
        tokens = [pa.array([END_TOKEN], pa.large_binary())]
        counts = [[len(batch)]]
        for chunk in split_batches_by_bytes([batch], "text", TEXT_BYTES):
            words = TextBatch.of(chunk["text"]).lower().split()
            tokens.append(words.vocabulary)
            counts.append(np.bincount(words.ids))
        encoded_tokens = pa.concat_arrays(tokens).dictionary_encode()
        totals = np.bincount(encoded_tokens.indices.to_numpy(), np.concatenate(counts))
        yield {"token": encoded_tokens.dictionary, "count": totals.astype(np.int64)}


def _expected_counts(counts: DataFrame, pieces: PieceTrie) -> np.ndarray:
    trie_broadcast = counts.sparkSession.sparkContext.broadcast(vars(pieces))

    def accumulate_counts(
        expected_counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        trie = PieceTrie(**trie_broadcast.value)
        transitions = trie.transitions()
        for batch in split_batches_by_bytes(batches, "token", LATTICE_BYTES):
            expected_counts += Lattice(
                batch["token"], trie, transitions
            ).expected_counts(batch["count"].to_numpy())

    return sum_partition_vectors(
        counts, accumulate_counts, len(pieces.log_probabilities)
    )


def _log10_likelihoods(
    tokens: pa.Array, pieces: PieceTrie, transitions: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(tokens))
    for token_slice in slice_by_size(byte_lengths(tokens), LATTICE_BYTES):
        scores[token_slice] = Lattice(
            tokens[token_slice], pieces, transitions
        ).log_likelihoods() / np.log(10)
    return scores
