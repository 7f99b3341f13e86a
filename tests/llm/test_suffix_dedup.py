import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    generate_text,
    fetch_sql_rows,
)
from tillhouse.llm.queries import repeated_spans
from tillhouse.llm.suffix_dedup import CHUNK_SUFFIXES, remove_repeats
from tillhouse.llm.suffix_sort import rank_suffixes

PIECES = [b"\0", b"\xff", b"ab", b"a" * 21]


def brute_force_dedup(texts, length):
    """Yield the original bytes, removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in texts
        for start in range(len(data) - length + 1)
    )
    for data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield data, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@given(
    st.lists(st.sampled_from(PIECES), min_size=50),
    st.integers(1, 50),
    st.integers(0, 24),
)
@settings(deadline=None, max_examples=200)
def test_suffix_ranks_match_naive_sort(pieces, length, shallow_depth):
    data = b"".join(pieces)
    starts = np.arange(len(data) - length + 1)
    boundary = len(starts) // 3
    keys = [
        (start >= boundary, data[start : start + length]) for start in starts.tolist()
    ]
    ranks = rank_suffixes(
        data, starts, np.array([0, boundary, len(starts)]), length, shallow_depth
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize(
    ("length", "chunk"), [(200, CHUNK_SUFFIXES), (200, 100), (30, 50), (5, 1_000)]
)
def test_removed_spans_match_brute_force(spark, as_on_a_cluster, length, chunk):
    passage = generate_text(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "ab" * 400,
        "é" * 300,
        passage,
        passage,
        f"<{generate_text(2, 50)}|" * 2,
    ]
    texts += [
        f"{prefix}{generate_text(3, 99)[:size]}{suffix}"
        for size, prefix, suffix in [(199, 1, 2), (199, 3, 4)]
    ]
    texts += [
        f"{prefix}{generate_text(4, 99)[:size]}{suffix}"
        for size, prefix, suffix in [(200, 1, 2), (200, 3, 4)]
    ]
    texts += [
        generate_text(5, 50)[:150],
        generate_text(5, 50)[150:],
        generate_text(5, 50),
    ]
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 0.5, 30)}"
        for seed in range(10, 50)
    ]
    texts += [
        f"{generate_text(6, 5_540)} {passage} {generate_text(7, 20_000)} {generate_text(6, 3_000)}"
    ]
    deduped_df = remove_repeats(documents(spark, texts), length, chunk_suffixes=chunk)
    expected = [
        (doc_id, len(data), len(data) - len(kept_bytes), spans, kept_bytes)
        for doc_id, (data, spans, kept_bytes) in enumerate(
            brute_force_dedup(texts, length)
        )
    ]
    assert (
        rows(
            deduped_df, "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
        )
        == expected
    )


def test_clean_text_drops_multibyte_character_split_by_span(spark):
    passage = generate_text(1, 60)
    deduped_df = remove_repeats(
        documents(spark, [f"a{passage}é1", f"b{passage}è2", None, "short"])
    )
    assert rows(deduped_df, "doc_id", "kept_bytes", "clean_text") == [
        (0, b"a\xa91", "a1"),
        (1, b"b\xa82", "b2"),
        (2, b"", None),
        (3, b"short", "short"),
    ]


def test_handles_null_ids_duplicates_long_texts_and_column_collisions(spark):
    long_text = generate_text(4, 500_000)
    records = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (1, generate_text(2, 60)),
        (None, generate_text(3, 60)),
        (2, long_text + generate_text(1, 60)),
    ]
    docs_df = make_docs_df(spark, records).withColumns(
        {"removed_spans": F.lit("old"), "key_id": F.lit("mine")}
    )
    assert rows(remove_repeats(docs_df), "doc_id", "clean_text", "key_id") == [
        (None, generate_text(3, 60), "mine"),
        (1, "", "mine"),
        (1, "", "mine"),
        (1, generate_text(2, 60), "mine"),
        (2, long_text, "mine"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_spans_match_brute_force_on_recorded_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids, texts = zip(*fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir))
    assert rows(repeated_spans(spark, data_dir)) == [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (data, spans, kept_bytes) in zip(ids, brute_force_dedup(texts, 200))
    ]
