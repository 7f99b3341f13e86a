import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, physical_plan, words
from tillhouse.llm.mixing import MixConfig, cyclic_weights, mix_sources, permute_index
from tillhouse.operators.skew import SALT
from tillhouse.session import create_literal_df

RECIPE = MixConfig(block_words=16, shard_blocks=20)


def make_source_docs_df(spark, records):
    return create_literal_df(
        spark, records, "doc_id bigint, text string, source string"
    )


def make_traceable_text(doc_id, num_words):
    """Build a text in which each word encodes its document ID and position."""
    return " \n".join(f"{doc_id}:{position}" for position in range(num_words))


def reference_capped_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


@pytest.fixture(scope="module")
def table():
    sources = ["hot", "hot", "hot", "hot", "B", "a", "", None, "é"]
    records = [
        (doc_id, make_traceable_text(doc_id, doc_id * 7 % 60), sources[doc_id % 9])
        for doc_id in range(90)
    ]
    return [
        *records,
        (90, make_traceable_text(90, 3_000), "hot"),
        (91, None, "silent"),
        (92, make_traceable_text(92, 3), "tiny"),
    ]


def test_permutations_are_one_to_one_and_differ_by_key(spark):
    sizes_df = spark.sql("SELECT explode(array(1, 2, 3, 64, 1000)) AS size")
    indices_df = sizes_df.selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    actual = rows(
        indices_df.select(
            "size",
            *(
                permute_index(F.col("index"), F.col("size"), F.lit(key))
                for key in (1, 2)
            ),
        )
    )
    assert [row[:2] for row in actual] == rows(indices_df)
    assert sum(first == second for _, first, second in actual) < 20


def test_each_source_meets_target_word_count(spark, as_on_a_cluster, table):
    mix = mix_sources(
        make_source_docs_df(spark, table), cyclic_weights(5, 2, 1), RECIPE
    )
    sizes = Counter()
    for _, text, source in table:
        sizes[source] += len(words(text))
    targets = reference_capped_targets(sizes)
    usage = mix.usage().collect()
    blocks = mix.blocks.collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )

    for block in blocks:
        assert len(block.text.split(" ")) == block.n_words <= RECIPE.block_words
        expected_ids = [
            doc_id
            for doc_id, count in zip(block.doc_ids, block.doc_words)
            for _ in range(count)
        ]
        assert [
            int(word.partition(":")[0]) for word in block.text.split()
        ] == expected_ids
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert {row.doc_id: row.taken for row in usage} == {
        doc_id: words_per_doc[doc_id] for doc_id, _, _ in table
    }
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(block.n_words < RECIPE.block_words for block in blocks) <= 2 * len(sizes)
    assert len({block.source for block in blocks if block.shard == 0}) > 2


def test_usage_is_salted_for_skewed_source_with_null_ids(spark, as_on_a_cluster):
    docs_df = make_source_docs_df(
        spark, [(None, make_traceable_text(i, 4), "hot") for i in range(200)]
    )
    usage_df = mix_sources(docs_df, F.lit(1), RECIPE).usage()
    assert all(
        re.search(rf"hashpartitioning\({key}#\d+, {SALT}", physical_plan(usage_df))
        for key in ("name", "stream")
    )
    assert rows(usage_df, "size", "source_size", "taken") == [(4, 800, 6)] * 200


def test_mix_is_deterministic_across_partitionings_and_avoids_python_udfs(
    spark, table, tmp_path
):
    first = mix_sources(make_source_docs_df(spark, table), F.lit(1), RECIPE)
    second = mix_sources(
        make_source_docs_df(spark, table[::-1]).repartition(5), F.lit(1), RECIPE
    )
    second.write(str(tmp_path / "mix"))
    assert rows(first.blocks) == rows(
        spark.read.parquet(str(tmp_path / "mix")), *first.blocks.columns
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(first.usage())
    )


def test_handles_edge_case_texts_nulls_duplicates_and_column_collisions(spark):
    records = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (20, "a b c", None),
        (20, "a b c", None),
        (None, "a", None),
        (None, "a b", None),
        (30, "a b", "unwanted"),
    ]
    docs_df = make_source_docs_df(spark, records).withColumns(
        {"size": F.lit("mine"), "weight": F.lit(0)}
    )
    usage_df = mix_sources(
        docs_df, F.expr("IF(source = 'unwanted', NULL, 1)"), MixConfig(share=5)
    ).usage()
    expected = [
        (doc_id, len(words(text)), 2 * len(words(text)) * (doc_id != 30))
        for doc_id, text, _ in records
    ]
    assert Counter(rows(usage_df, "doc_id", "size", "taken")) == Counter(expected)


def test_handles_empty_input(spark):
    assert mix_sources(make_source_docs_df(spark, []), F.lit(1)).usage().isEmpty()
