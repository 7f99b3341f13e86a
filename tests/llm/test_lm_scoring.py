import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_docs_df,
    physical_plan,
    generate_text,
    words,
)
from tillhouse.llm.lattice import Lattice, PieceTrie
from tillhouse.llm.lm_scoring import LanguageModel
from tillhouse.llm.queries import in_fold, language_model_scores, read_table
from tillhouse.operators.skew import SALT

WEIGHTS = {
    b" ": 5.0,
    b"a": 4.0,
    b" a": 3.0,
    b"aa": 3.0,
    b"ab": 2.0,
    b"aba": 2.0,
    b" w": 6.0,
    "é".encode(): 1.0,
}
ALL_WEIGHTS = {bytes([code]): 1.0 for code in range(256)} | WEIGHTS
PIECES = PieceTrie.of(WEIGHTS)


def segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in ALL_WEIGHTS:
            yield from ([data[:end], *rest] for rest in segmentations(data[end:]))


def probability(pieces):
    return math.prod(ALL_WEIGHTS[piece] / sum(ALL_WEIGHTS.values()) for piece in pieces)


def tokens(text):
    return [b" " + word.encode() for word in words(lower(text))] + [b"\n"]


@pytest.mark.parametrize("copies", [1, 30])
def test_expected_counts_match_brute_force(copies):
    all_segmentations = list(segmentations(b" aabaa"))
    expected = Counter()
    for segmentation in all_segmentations:
        for piece in segmentation:
            expected[piece] += (
                3
                * copies
                * probability(segmentation)
                / sum(map(probability, all_segmentations))
            )
    counts = Lattice(
        pa.array([b"aabaa"] * copies), PIECES, PIECES.transitions()
    ).expected_counts(np.full(copies, 3))
    assert sorted(counts[counts > 0]) == pytest.approx(sorted(expected.values()))
    assert np.exp(
        PIECES.reweighted(counts, 1).log_probabilities
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("broadcast_tokens", [0, 5, 10_000])
def test_scores_match_brute_force(spark, broadcast_tokens):
    train_texts = [
        None,
        "Aba aba aaaa",
        "Aba aba aaaa",
        generate_text(1, 300, vocabulary=40),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts,
        "ababaab é aaaa",
        generate_text(2, 300, vocabulary=80),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model = LanguageModel.train(documents(spark, train_texts), PIECES, steps=0)
    actual = rows(
        model.score(documents(spark, texts), broadcast_tokens=broadcast_tokens)
    )
    assert (model.n_tokens, len(actual)) == (counts.total(), len(texts))
    for (_, n_tokens, n_known, base_score, score), doc_tokens in zip(
        actual, map(tokens, texts)
    ):
        assert (n_tokens, n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        smoothed_probs = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1)
            for token in doc_tokens
        ]
        assert base_score == pytest.approx(sum(map(math.log10, smoothed_probs)))
        assert score == pytest.approx(
            sum(
                math.log10(sum(map(probability, segmentations(token))))
                for token in doc_tokens
            )
        )


def test_handles_long_texts_long_words_duplicates_and_column_name_collisions(spark):
    docs = make_docs_df(
        spark,
        [(None, "a"), (None, "a"), (1, "a " * 4_000_000), (2, "z" * 20_000), (3, "")],
    )
    docs = docs.withColumns(
        {"score": F.lit("old"), "count": F.lit(1), "token": F.lit("mine")}
    )
    one_word, duplicate, long_text, long_word, empty = rows(
        LanguageModel.train(docs, PIECES, steps=1).score(docs), "doc_id", "score"
    )
    assert one_word == duplicate
    assert long_text[1] - empty[1] == pytest.approx(
        4_000_000 * (one_word[1] - empty[1])
    )
    assert -math.inf < long_word[1] < -20_000


def test_salts_join_for_frequent_non_broadcast_token(spark, as_on_a_cluster):
    docs = documents(spark, [f"{'long' * 20} {i}" for i in range(200)])
    scored_df = LanguageModel.train(docs, PIECES, steps=0).score(docs)
    assert SALT in physical_plan(scored_df)
    assert rows(scored_df, "n_tokens", "n_known") == [(3, 3)] * 200


def test_handles_empty_inputs(spark):
    model = LanguageModel.train(documents(spark, []), PIECES)
    assert model.score(documents(spark, [])).isEmpty()
    assert rows(model.score(documents(spark, [""]))) == [
        (0, 1, 0, 0, pytest.approx(math.log10(probability([b"\n"]))))
    ]


def test_adaptation_improves_held_out_likelihood(spark, recorded_data):
    held_out_df = read_table(spark, recorded_data, "documents").filter(in_fold(2, 7))
    baseline_df = LanguageModel.train(
        held_out_df.limit(0), PieceTrie.load(), steps=0
    ).score(held_out_df)
    adapted_df = language_model_scores(spark, recorded_data).filter("held_out")
    baseline_score, adapted_score = (
        df.agg(F.sum("score")).first()[0] for df in (baseline_df, adapted_df)
    )
    assert 0.7 * baseline_score < adapted_score < 0
