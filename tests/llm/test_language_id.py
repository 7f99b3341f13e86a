import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import documents, make_docs_df, physical_plan, fetch_sql_rows
from tillhouse.llm.language_id import SMOOTHING, LanguageIdentifier
from tillhouse.llm.queries import predicted_languages
from tillhouse.session import create_literal_df

EXAMPLES = [
    ("the cat sat", "en"),
    ("the dog, then", "en"),
    ("Über der Straße", "de"),
    ("日本語の文", "ja"),
]


def make_labelled_df(spark, examples):
    return create_literal_df(spark, examples, "text string, lang string")


def ngrams(text):
    normalized = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    return [
        normalized[start : start + size]
        for size in range(1, 5)
        for start in range(len(normalized) - size + 1)
    ]


def reference_naive_bayes(text):
    counts_by_lang = {lang: Counter() for _, lang in EXAMPLES}
    for example, lang in EXAMPLES:
        counts_by_lang[lang].update(ngrams(example))
    vocab = set().union(*counts_by_lang.values())
    joint = {
        lang: sum(lang == label for _, label in EXAMPLES)
        * math.prod(
            (counts[n] + SMOOTHING) / (counts.total() + SMOOTHING * len(vocab))
            for n in ngrams(text)
            if n in vocab
        )
        for lang, counts in counts_by_lang.items()
    }
    return max(joint, key=joint.get), pytest.approx(
        max(joint.values()) / sum(joint.values()), abs=1e-4
    )


@pytest.fixture(scope="module")
def identifier(spark):
    """Train a model with enough hash buckets to avoid n-gram collisions."""
    train_df = make_labelled_df(
        spark, [*EXAMPLES, (None, "xx"), ("12", "yy"), ("no label", None)]
    )
    return LanguageIdentifier.train(train_df, buckets=1_000_003)


def test_predictions_match_naive_bayes_without_hashing(spark, identifier):
    texts = ["the hat", "ÜBER", "語", "e", "d", "s", "ж", "at 12 r"]
    predictions = rows(
        identifier.predict(documents(spark, texts)), "doc_id", "lang_pred", "score"
    )
    assert predictions == [
        (doc_id, *reference_naive_bayes(text)) for doc_id, text in enumerate(texts)
    ]


def test_text_without_letters_is_undetermined(spark, identifier):
    predictions_df = identifier.predict(
        documents(spark, [None, "", " \n", "12 ² Ⅷ !?", "😀"])
    )
    assert rows(predictions_df, "lang_pred", "score") == [("und", 0.0)] * 5


def test_scores_long_text_without_truncation_or_shuffle(spark, identifier):
    text = "the cat " * 100_000 + "über der " * 200_000
    predictions_df = identifier.predict(
        make_docs_df(spark, [(None, text)] * 2).withColumn("score", F.lit("old"))
    )
    assert rows(predictions_df, "lang_pred", "score") == [("de", 1.0)] * 2
    assert "Exchange" not in physical_plan(predictions_df)


def test_breaks_language_ties_alphabetically(spark):
    model = LanguageIdentifier.train(
        make_labelled_df(spark, [("same", "b"), ("same", "a")])
    )
    assert rows(model.predict(documents(spark, ["same"])), "lang_pred", "score") == [
        ("a", 0.5)
    ]


def test_handles_empty_inputs(spark, identifier):
    assert identifier.predict(documents(spark, [])).isEmpty()
    empty_model = LanguageIdentifier.train(make_labelled_df(spark, []))
    assert rows(
        empty_model.predict(documents(spark, ["word"])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_held_out_accuracy_on_recorded_corpus(spark, recorded_data):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", recorded_data))
    predictions = rows(
        predicted_languages(spark, recorded_data).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in predictions)
        >= 0.97 * len(predictions)
        > 0
    )
