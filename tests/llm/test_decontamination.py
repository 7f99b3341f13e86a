import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_docs_df,
    physical_plan,
    generate_text,
    fetch_sql_rows,
)
from tillhouse.llm.decontamination import BLOCK_BYTES, decontaminate
from tillhouse.llm.fm_index import FMIndex, build_suffix_array
from tillhouse.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tillhouse.session import create_literal_df


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_overlap(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        width = min(10, len(item_words))
        ngrams = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        }
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + width] in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@given(
    st.lists(st.sampled_from([1, 2, 5, 2**20]), max_size=200),
    st.lists(st.integers(0, 6), min_size=1, max_size=4),
)
@settings(deadline=None, max_examples=200)
def test_fm_index_finds_all_occurrences(symbols, pattern):
    symbols = 2 * symbols
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    _, positions = FMIndex(np.array(symbols)).find(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    assert sorted(positions) == [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 200])
def test_hits_match_brute_force(spark, block_bytes):
    first = generate_text(1, 30)
    second = generate_text(2, 12)
    items = [
        (2, first),
        (10, first),
        (10, second),
        (10, second),
        (3, "Two words"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "日本語"), (6, "la " * 12), (7, "İ é")]
    nine_gram, ten_gram = (" ".join(first.split()[5 : 5 + count]) for count in (9, 10))
    texts = [
        *EDGE_CASE_TEXTS,
        first,
        nine_gram,
        ten_gram,
        f"x {ten_gram.upper().replace(' ', '_, ')} y",
        f"{first} {second}",
        "la " * 99,
    ]
    texts += [
        " ".join(second.split()[:6]),
        " ".join(second.split()[6:]),
        "two",
        "words",
        f"{generate_text(3, 4000)} {second}",
    ]
    result_df = decontaminate(
        documents(spark, texts), benchmark(spark, items), block_bytes=block_bytes
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_removes_adjacent_hits_as_one_span_without_shuffle(spark):
    long_text = generate_text(1, 500_000)
    docs = make_docs_df(
        spark,
        [
            (1, "é: A b, c d! keep a b"),
            (None, None),
            (None, None),
            (2, f"{long_text} c d."),
        ],
    )
    result_df = decontaminate(
        docs.withColumn("hit_spans", F.lit(1)),
        benchmark(spark, [(1, "a b"), (2, "c d")]),
    )
    assert "Exchange" not in physical_plan(result_df)
    assert rows(result_df, "doc_id", "hit_spans", "clean_text") == [
        (None, [], None),
        (None, [], None),
        (1, [(4, 12), (19, 22)], "é: ! keep "),
        (2, [(len(long_text) + 1, len(long_text) + 4)], f"{long_text} ."),
    ]


def test_handles_empty_inputs(spark):
    assert decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    assert rows(
        decontaminate(documents(spark, ["a"]), benchmark(spark, [])),
        "n_hit",
        "clean_text",
    ) == [(0, "a")]


def test_benchmark_overlap_matches_sql_on_recorded_corpus(spark, recorded_data):
    assert rows(benchmark_overlap(spark, recorded_data)) == fetch_sql_rows(
        BENCHMARK_OVERLAP_SQL, recorded_data
    )
