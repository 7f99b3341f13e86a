from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    generate_text,
    fetch_sql_rows,
)
from tillhouse.llm import quality_classifier
from tillhouse.llm.network import MultilayerPerceptron, fit_temperature
from tillhouse.llm.quality_classifier import QualityClassifier
from tillhouse.llm.queries import quality_scores
from tillhouse.llm.workspace import Workspace
from tillhouse.session import create_literal_df


def make_labels_df(spark, labels):
    return create_literal_df(spark, labels, "doc_id bigint, quality int")


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = MultilayerPerceptron.fit(features[:2_000], labels[:2_000])
    assert (
        np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
    assert fit_temperature(logits, np.ones(len(logits))) == 1


def test_scores_are_reproducible_with_edge_case_rows_and_labels(spark):
    # Even-numbered documents contain synthetic low-quality text.
    records = [
        (
            n,
            (
                generate_text(n, 50)
                if n % 2
                else generate_text(n, 50).upper().replace(" ", "!! ")
            ),
        )
        for n in range(80)
    ]
    records += [(None, text) for text in EDGE_CASE_TEXTS] + [
        records[0],
        (101, generate_text(1, 500_000)),
    ]
    docs_df = make_docs_df(spark, records).withColumns(
        {"score": F.lit("old"), "label": F.lit(0), "quality": F.lit(0)}
    )
    labels_df = make_labels_df(
        spark,
        [(n, n % 2) for n in range(60)]
        + [(0, 0), (1, None), (None, 1), (999, 1), (2, 7)],
    )
    first, second = (
        rows(
            QualityClassifier.train(
                docs_df.repartition(num_partitions), labels_df, most_examples=40
            ).score(docs_df),
            "doc_id",
            "score",
        )
        for num_partitions in (2, 5)
    )
    assert [score for _, score in first] == pytest.approx(
        [score for _, score in second], abs=1e-6
    )
    assert len(first) == len(records) and all(0 <= score <= 1 for _, score in first)
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in first
        if doc_id in range(60, 80)
    )


def test_words_with_same_shape_are_distinguished_by_context(spark):
    words = [f"w{n:04}x" for n in range(1_000)]
    docs_df = make_docs_df(
        spark, list(enumerate([*words, *(f"a{word} {word} b{word}" for word in words)]))
    )
    classifier = QualityClassifier.train(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(len(words))])
    )
    single_word_df = docs_df.filter(F.col("doc_id") < len(words))
    # Two scores may round to the same value by chance, but not because of a partial hash collision.
    scores = rows(classifier.score(single_word_df), "text", "score")
    assert len(
        {(xxhash.xxh3_64_digest(word.encode())[2], score) for word, score in scores}
    ) == len(words)
    with Workspace(spark, "test") as workspace:
        assert classifier.vectors.embed(single_word_df, workspace).select(
            "vector"
        ).distinct().count() == len(words)


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_embedding_is_mean_of_word_vectors_with_broadcast_or_join(
    spark, as_on_a_cluster, broadcast_words
):
    def build_index_vector(word: str) -> np.ndarray:
        vector = np.zeros(64)
        for byte in xxhash.xxh3_64_intdigest(word.encode()).to_bytes(8, "little")[:4]:
            vector[byte % 64] += 1 if byte < 128 else -1
        return vector

    texts = [*(generate_text(n, 30) for n in range(60)), "ha " * 400, "", "alone"]
    context_sums = defaultdict(lambda: np.zeros(64))
    for first, second in (pair for text in texts for pair in pairwise(text.split())):
        context_sums[first] += build_index_vector(second)
        context_sums[second] += build_index_vector(first)[::-1]
    docs_df = create_literal_df(
        spark, enumerate([*texts, "unseen ha"]), "id bigint, text string"
    )
    vectors = quality_classifier.WordVectors.train(
        docs_df.filter(F.col("id") < len(texts)), broadcast_words
    )
    with Workspace(spark, "test") as workspace:
        embeddings = dict(vectors.embed(docs_df, workspace).collect())
    for doc_id, text in docs_df.collect():
        total = sum(
            (
                context_sums[word] / max(np.linalg.norm(context_sums[word]), 1)
                for word in text.split()
            ),
            np.zeros(64),
        )
        assert embeddings[doc_id][:64] == pytest.approx(
            total / max(len(text.split()), 1), abs=1e-6
        )


def test_scores_are_one_half_without_training_examples(spark):
    classifier = QualityClassifier.train(
        documents(spark, []), make_labels_df(spark, [])
    )
    assert classifier.score(documents(spark, [])).isEmpty()
    assert rows(classifier.score(documents(spark, [None, "word"])), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_held_out_accuracy_and_calibration_on_recorded_corpus(spark, recorded_data):
    labels_by_id = dict(
        fetch_sql_rows("SELECT doc_id, quality FROM labels", recorded_data)
    )
    scored_rows = rows(
        quality_scores(spark, recorded_data).filter("held_out"),
        "doc_id",
        "score",
        "predicted",
    )
    labels, scores, predicted = np.array(
        [
            (labels_by_id[doc_id], *rest)
            for doc_id, *rest in scored_rows
            if doc_id in labels_by_id
        ]
    ).T
    assert np.mean(predicted == labels) >= 0.95
    assert np.mean((scores - labels) ** 2) < 0.3 * labels.var()
