"""Subword lattices for summing over all segmentations of a word in log space."""

from __future__ import annotations

import math
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillhouse.llm.arrays import offsets_to_row_indices, find_run_offsets
from tillhouse.llm.text import TextBatch

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Words are prefixed with a space, and end-of-text is encoded as a line feed. Neither can occur inside a word.
WORD_START = b" "
TEXT_END = b"\n"

# Below this many arcs per step (e.g. for one very long word), a plain loop is faster than vectorized operations.
MIN_ARCS_PER_STEP = 8


@dataclass(frozen=True)
class PieceTrie:
    """A unigram vocabulary stored as a byte trie. A node is a piece if its ``log_probabilities`` entry is finite.

    Node 0 is the root. For every other node, ``edges`` encodes the incoming edge as ``256 * parent + byte``.
    """

    edges: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> PieceTrie:
        """Build a trie by normalizing positive ``weights``. Missing single bytes get the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        nodes, node_weights = {}, {}
        for piece, weight in (
            {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        ).items():
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            node_weights[node] = weight
        log_probabilities = np.full(len(nodes) + 1, -np.inf)
        log_probabilities[list(node_weights)] = np.log(
            list(node_weights.values())
        ) - np.log(sum(node_weights.values()))
        return cls(np.array(list(nodes)), log_probabilities)

    @classmethod
    def load(cls, path: str | None = None) -> PieceTrie:
        """Load the vocabulary and scores of a SentencePiece model, by default from ``TOKENIZER_DIR``.

        Unigram model scores are log probabilities. BPE model scores are negated ranks, which are converted to
        probabilities using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_piece_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_piece_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        weights = (
            1 / (1 - scores)
            if np.array_equal(scores, np.round(scores))
            else np.exp(scores)
        )
        encoded_pieces = [
            model.id_to_piece(piece_id).encode().replace("▁".encode(), WORD_START)
            for piece_id in piece_ids
        ]
        return cls.of(dict(zip(encoded_pieces, weights)))

    def reweighted(self, counts: np.ndarray, prior_count: float) -> PieceTrie:
        """Return a trie re-estimated from ``counts``, with the current probabilities as a prior of weight ``prior_count``."""
        counts = counts + prior_count * np.exp(self.log_probabilities)
        log_probabilities = np.log(
            counts / counts.sum(), out=np.full(len(counts), -np.inf), where=counts > 0
        )
        return PieceTrie(self.edges, log_probabilities)

    def transitions(self) -> np.ndarray:
        """Build the transition table mapping ``256 * node + byte`` to the child node, or zero if there is none."""
        table = np.zeros(
            256 * len(self.log_probabilities), np.min_scalar_type(len(self.edges))
        )
        table[self.edges] = np.arange(1, len(self.edges) + 1)
        return table


class Lattice:
    """Segmentation lattice for a batch of tokens. Each piece occurrence is an arc between two byte boundaries.

    A token is a word, or the empty string for end-of-text. Arcs are sorted by their end position within the token, so
    each step of the forward-backward algorithm can be vectorized across all tokens.
    """

    def __init__(
        self, tokens: pa.Array, pieces: PieceTrie, transitions: np.ndarray
    ) -> None:
        tokens = tokens.cast(pa.binary())
        prefixed_tokens = pc.binary_join_element_wise(WORD_START, tokens, b"")
        texts = TextBatch.of(
            pc.if_else(pc.equal(tokens, b""), TEXT_END, prefixed_tokens)
        )
        token_indices = offsets_to_row_indices(texts.bounds)
        starts, lengths, nodes = _match_pieces(
            texts, token_indices, np.isfinite(pieces.log_probabilities), transitions
        )
        end_positions = starts + lengths - texts.bounds[token_indices[starts]]
        order = np.argsort(
            end_positions.astype(np.min_scalar_type(end_positions.max(initial=0))),
            kind="stable",
        )
        starts, lengths = starts[order], lengths[order]

        self._n_nodes = len(pieces.log_probabilities)
        self._nodes = nodes[order]
        self._owners = token_indices[starts]
        self._weights = pieces.log_probabilities[self._nodes]
        # A token of n bytes has n + 1 boundaries.
        self._sources = starts + self._owners
        self._targets = self._sources + lengths
        self._bounds = texts.bounds + np.arange(len(texts.bounds))
        self._steps = find_run_offsets(end_positions[order], lengths)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each token's probability, marginalized over all segmentations."""
        return self._forward()[self._bounds[1:] - 1]

    def expected_counts(self, token_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``token_counts``."""
        log_alpha = self._forward()
        log_beta = self._backward()
        log_likelihoods = log_alpha[self._bounds[1:] - 1]
        posteriors = np.exp(
            log_alpha[self._sources]
            + self._weights
            + log_beta[self._targets]
            - log_likelihoods[self._owners]
        )
        return np.bincount(
            self._nodes, posteriors * token_counts[self._owners], self._n_nodes
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(
            self._bounds[:-1], self._sources, self._targets, self._weights, self._steps
        )

    def _backward(self) -> np.ndarray:
        reversed_arcs = (
            values[::-1] for values in (self._targets, self._sources, self._weights)
        )
        return self._sweep(
            self._bounds[1:] - 1, *reversed_arcs, self._steps[-1] - self._steps[::-1]
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        step_offsets: np.ndarray,
    ) -> np.ndarray:
        """For each boundary, compute the log of the total weight of all paths from its token's origin."""
        log_sums = np.full(self._bounds[-1], -np.inf)
        log_sums[origins] = 0
        if len(weights) < MIN_ARCS_PER_STEP * len(step_offsets):
            buffer = log_sums.data
            for source, target, weight in zip(sources.data, targets.data, weights.data):
                current = buffer[target]
                incoming = buffer[source] + weight
                buffer[target] = max(current, incoming) + math.log1p(
                    math.exp(-abs(current - incoming))
                )
        else:
            for start, end in pairwise(step_offsets):
                step_targets = targets[start:end]
                log_sums[step_targets] = np.logaddexp(
                    log_sums[step_targets],
                    log_sums[sources[start:end]] + weights[start:end],
                )
        return log_sums


def _match_pieces(
    texts: TextBatch,
    token_indices: np.ndarray,
    is_piece: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the starts, lengths and nodes of all piece matches by traversing the trie from every byte offset."""
    data = np.frombuffer(texts.data, np.uint8)
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    length = 0
    max_lengths = texts.bounds[1:][token_indices] - starts
    matches = [np.empty((3, 0), np.int64)]
    while len(starts):
        nodes = transitions.take(256 * nodes + data.take(starts + length)).astype(
            np.int64
        )
        length += 1
        match_indices = np.flatnonzero(is_piece.take(nodes))
        matches.append(
            np.stack(
                [
                    starts.take(match_indices),
                    np.full(len(match_indices), length),
                    nodes.take(match_indices),
                ]
            )
        )
        active_indices = np.flatnonzero((nodes > 0) & (max_lengths > length))
        starts = starts.take(active_indices)
        nodes = nodes.take(active_indices)
        max_lengths = max_lengths.take(active_indices)
    return np.concatenate(matches, axis=1)
