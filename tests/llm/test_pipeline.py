import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tillhouse.scratch import stage
from tillhouse.session import create_literal_df

QUESTION = generate_text(100, 12)
PASSAGE = generate_text(101, 60)

# Synthetic corpus with one test case for each pipeline stage.
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(2, 40).replace(" ", "$$$ "),
    3: generate_text(3, 200),
    4: generate_text(3, 200) + " more",
    5: generate_text(3, 200),
    6: f"{generate_text(6, 100)}1{PASSAGE}",
    7: f"{generate_text(7, 100)}2{PASSAGE}",
    8: PASSAGE,
    9: f"{generate_text(9, 100)} {QUESTION}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    records = [
        (doc_id, text, "en", f"site{doc_id % 2}", len(text))
        for doc_id, text in TEXTS.items()
    ]
    create_literal_df(spark, records, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_mix_contains_only_text_that_passes_all_stages(spark, folder):
    expected = {
        1: TEXTS[1],
        3: TEXTS[3],
        6: f"{generate_text(6, 100)}1",
        7: f"{generate_text(7, 100)}2",
    }
    blocks = corpus_pipeline.run(spark, folder).filter("epoch = 0").collect()
    assert sorted(doc_id for block in blocks for doc_id in block.doc_ids) == list(
        expected
    )
    assert all(
        block.text == " ".join(expected[doc_id] for doc_id in block.doc_ids)
        for block in blocks
    )


def test_removing_repeated_passages_updates_text_length(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id IN (6, 8)"
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    assert rows(deduped_df) == [
        (6, f"{generate_text(6, 100)}1", "en", "site0", len(generate_text(6, 100)) + 1)
    ]


@pytest.mark.parametrize(("number", "count"), [(0, 3), (1, 10), (2, 9), (3, 11)])
def test_filter_stage_handles_edge_cases_and_preserves_colliding_columns(
    spark, folder, number, count
):
    records = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        (None, generate_text(1, 50_000), None, None, None),
        *[(20, generate_text(2, 50), "en", "a", 1)] * 2,
    ]
    extra_cols = (
        "row",
        "n_words",
        "n_hit",
        "n_removed",
        "clean_text",
        "key_id",
        "component",
        "size",
        "a.b",
    )
    docs_df = (
        create_literal_df(spark, records, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns({name: F.lit(name) for name in extra_cols})
    )
    filtered_df = stage(corpus_pipeline.STAGES[number][1](spark, docs_df, folder))
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.count() == count and set(rows(filtered_df)) <= set(rows(docs_df))


def test_all_stages_handle_empty_input(spark, folder):
    docs_df = create_literal_df(spark, [], DOCUMENTS_SCHEMA)
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, folder))
    assert docs_df.isEmpty()
