"""Rule-based quality filtering: compute metrics once per text and store one failure bit per rule.

A policy is a versioned set of rules, applied as a bitmask. Switching policies or running a rule ablation reads only
the stored metrics table and never rescans the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    merge_spans,
    concat_ranges,
    row_sums,
    find_run_offsets,
    mix64,
)
from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.text import WHITE_SPACE, TextBatch, WordBatch, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Common English insults.
ABUSIVE_WORDS = (
    "bastard clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons pathetic "
    "scum scumbag stupid trash worthless"
).split()

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_echo_words",
    "n_abusive_words",
)

# Maps each rule to its failure condition. A rule's position determines its bit, so only append new rules to keep
# stored metrics tables compatible.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "abusive": "n_abusive_words > 1 AND 1000 * n_abusive_words > n_words",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules, all of which a text must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(rule_bit(rule) for rule in set(self.rules))

    @property
    def accepts(self) -> Column:
        """Predicate that is true for rows of the metrics table that pass this policy."""
        return F.col("failed_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
FORM_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letter_words",
        "shouting",
        "stuttering",
    ),
)
CURRENT_POLICY = QualityPolicy(3, (*FORM_POLICY.rules, "abusive"))
POLICIES = (BASE_POLICY, FORM_POLICY, CURRENT_POLICY)


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def compute_quality_metrics(
    docs: DataFrame, text: str = "text", abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` and ``failed_bits``, computed over each full text without a shuffle.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are ignored.

    - ``word_chars``, ``n_symbols``: code points in words, and how many of those are ``SYMBOLS``.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``n_letter_words``, ``n_upper_words``: words containing a letter, and uppercase words.
    - ``n_echo_words``: words that repeat the previous word.
    - ``n_abusive_words``: words in ``abusive_words``, ignoring case and surrounding punctuation.

    Null or empty texts get zero for every metric and fail ``too_short``. Rows are evaluated independently, duplicates
    are preserved, and empty input returns no rows. Existing columns with the same name as an output are replaced.
    """
    schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    metrics = with_computed_columns(
        docs,
        [text],
        partial(_compute_text_metrics, abusive_words=list(abusive_words)),
        schema,
    )
    failed_bits_sql = " | ".join(
        f"IF({condition}, {rule_bit(rule)}L, 0L)" for rule, condition in RULES.items()
    )
    return metrics.withColumn("failed_bits", F.expr(failed_bits_sql))


def write_quality_metrics(
    docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids, metrics and failure bits of ``docs`` to a new Parquet directory and read it back."""
    metrics = compute_quality_metrics(docs.select(id_column, text), text).drop(text)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a ``kept`` flag for whether each row passes ``policy``, along with the ``policy_version``."""
    return metrics.withColumns(
        {"kept": policy.accepts, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text: str = "text"
) -> DataFrame:
    """Return the rows whose text passes ``policy``, with the input schema and values unchanged."""
    packed = docs.select(F.struct("*").alias("row"))
    return (
        compute_quality_metrics(packed, f"row.{text}")
        .filter(policy.accepts)
        .select("row.*")
    )


def ablate_rules(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Return one row of ablation counts per policy and rule, computed from a small aggregate by ``failed_bits``.

    ``kept_docs`` counts documents that pass the policy, and ``failed_docs`` those that fail the rule. ``regained_docs``
    and ``regained_words`` count the documents and words that would be recovered by removing only this rule from the
    policy. Empty input returns no rows.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        f"({policy.version} AS policy_version, '{rule}' AS rule, {policy.mask}L AS mask, {rule_bit(rule)}L AS bit)"
        for policy in policies
        for rule in policy.rules
    ]
    return (
        bitmask_counts.selectExpr("*", f"inline(array({', '.join(rule_structs)}))")
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(IF(failed_bits & mask = 0, docs, 0)) AS kept_docs"),
            F.expr("sum(IF(failed_bits & bit = bit, docs, 0)) AS failed_docs"),
            F.expr("sum(IF(failed_bits & mask = bit, docs, 0)) AS regained_docs"),
            F.expr("sum(IF(failed_bits & mask = bit, words, 0)) AS regained_words"),
        )
    )


def _compute_text_metrics(column: pa.Array, abusive_words: list[str]) -> Columns:
    texts = TextBatch.of(column)
    words = texts.split()
    doc_indices = words.owners()
    vocabulary = words.spellings()
    data = np.frombuffer(texts.data, np.uint8)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(texts.bounds)
        ]
    )
    word_lead_bytes = [
        code for code in range(256) if code not in WHITE_SPACE and code & 0xC0 != 0x80
    ]
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, punctuation))
    n_lines, n_distinct_lines = _count_lines(texts, words)
    n_runs = np.bincount(
        doc_indices[find_run_offsets(doc_indices, words.ids)[:-1]], minlength=len(texts)
    )
    return {
        "n_words": words.counts(),
        "word_chars": byte_counts[:, word_lead_bytes].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.bincount(
            doc_indices[_repeated_window_mask(words, doc_indices)], minlength=len(texts)
        ),
        "n_lines": n_lines,
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_echo_words": words.counts() - n_runs,
        "n_abusive_words": words.total(
            pc.is_in(normalized, pa.array(abusive_words, normalized.type))
        ),
    }


def _count_lines(texts: TextBatch, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.split(b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    distinct = np.unique((lines.owners() << 32 | lines.ids)[has_word])
    return row_sums(has_word, lines.bounds), np.bincount(
        distinct >> 32, minlength=len(texts)
    )


def _repeated_window_mask(words: WordBatch, doc_indices: np.ndarray) -> np.ndarray:
    """Return the indices of words covered by an n-gram that repeats within the same text.

    Candidates are found by hash, then compared word for word to rule out collisions.
    """
    remaining = words.left_in_text()
    starts = np.flatnonzero(remaining >= REPEAT_WINDOW)
    starts = starts[
        _duplicate_mask(
            window_hashes(
                mix64(doc_indices << 32 | words.ids), remaining, REPEAT_WINDOW
            )[starts]
        )
    ]
    if len(starts):
        windows = np.insert(
            sliding_window_view(words.ids, REPEAT_WINDOW)[starts],
            0,
            doc_indices[starts],
            axis=1,
        )
        starts = starts[
            _duplicate_mask(
                np.ascontiguousarray(windows).view(f"V{windows[0].nbytes}").ravel()
            )
        ]
    starts, ends = merge_spans(starts, starts + REPEAT_WINDOW)
    return concat_ranges(starts, ends - starts)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
