import random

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
    generate_text,
    fetch_sql_rows,
    words,
)
from tillhouse.llm import jaccard_join
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.jaccard_join import (
    TILE_SHINGLES,
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_groups,
)
from tillhouse.llm.prefix_tree import join_similar_sets
from tillhouse.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups


def shingles(text, width):
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    } - {()}


def brute_force_jaccard_join(sets, percent, is_candidate=lambda a, b: True):
    """Return each set's neighbors in the similarity graph and the lowest index in its connected component."""

    def is_similar(a, b):
        return (
            a != b
            and is_candidate(a, b)
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
        )

    neighbors = [
        [b for b in range(len(sets)) if is_similar(a, b)] for a in range(len(sets))
    ]
    components, previous = list(range(len(sets))), None
    while components != previous:
        previous, components = components, [
            min(components[b] for b in [a, *ids]) for a, ids in enumerate(neighbors)
        ]
    return neighbors, components


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = generate_text(
            rng.random(), rng.randrange(2)
        ).split()
    return " ".join(tokens)


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.booleans()), min_size=2
    ),
    st.integers(1, 100),
)
@settings(deadline=None, max_examples=300)
def test_trie_join_matches_brute_force(entries, percent):
    # Expand each element into a range of values so that trie paths cross bitset word boundaries.
    sets = [
        {100 * element + step for element in members for step in range(1 + 9 * element)}
        for members, _ in entries
    ]
    is_indexed, counts = np.array([flag for _, flag in entries]), np.arange(
        1, len(sets) + 1
    )
    for is_indexed in (is_indexed, np.ones_like(is_indexed)):
        elements = np.concatenate([sorted(members) for members in sets])
        n_links, roots = join_similar_sets(
            elements,
            lengths_to_offsets([len(members) for members in sets]),
            is_indexed,
            counts,
            percent,
        )
        neighbors, components = brute_force_jaccard_join(
            sets,
            percent,
            lambda a, b, sides=is_indexed: sides.all() or sides[a] != sides[b],
        )
        assert (n_links.tolist(), roots.tolist()) == (
            [counts[ids].sum() for ids in neighbors],
            components,
        )


@pytest.mark.parametrize(
    ("width", "percent", "tile", "crowd"),
    [(3, 90, TILE_SHINGLES, 3), (5, 80, 3_000, 100), (1, 50, 700, 3)],
)
def test_groups_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, width, percent, tile, crowd
):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words", "words two"]
    for seed, size in enumerate([8, 12, 30, 60, 100, 150]):
        texts += [
            apply_random_edits(generate_text(seed, size), variant, variant % 4)
            for variant in range(25)
        ]
    texts += [
        f"{generate_text(50, 60)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 140)
    ]
    texts += [
        " ".join(generate_text(60, 400).split()[offset : offset + 100])
        for offset in range(0, 120, 4)
    ]
    texts += [generate_text(seed, 30, vocabulary=2) for seed in range(20)]
    random.Random(0).shuffle(texts)
    sets = [shingles(text, width) for text in texts]
    neighbors, components = brute_force_jaccard_join(sets, percent)
    groups_df = find_jaccard_groups(
        documents(spark, texts), SimilarityConfig(width, percent), tile_shingles=tile
    )
    assert rows(groups_df) == [
        (i, len(sets[i]), components[i], len(neighbors[i])) for i in range(len(texts))
    ]
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    deduped_df = drop_near_duplicates(
        documents(spark, texts), SimilarityConfig(width, percent)
    )
    assert rows(deduped_df, "doc_id") == [
        (component_id,) for component_id in sorted(set(components))
    ]


@pytest.fixture
def dealt(monkeypatch):
    """Spy on ``_join_tiles``, recording the texts assigned to tiles for comparison in each call."""

    def spy_join_tiles(tiles_df, *args):
        texts_per_call.append([text for (text,) in rows(tiles_df, "text")])
        return original_join_tiles(tiles_df, *args)

    texts_per_call = []
    original_join_tiles = jaccard_join._join_tiles
    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    return texts_per_call


def test_links_large_near_duplicate_group_without_pairwise_comparison(spark, dealt):
    groups_df = find_jaccard_groups(
        documents(spark, [f"{generate_text(1, 200)} {i}" for i in range(3_000)])
    )
    assert rows(groups_df, "component_id", "n_links") == [(0, 2_999)] * 3_000
    assert dealt == [[]]


def test_drops_variants_matching_only_the_original_without_pairwise_comparison(
    spark, dealt
):
    # Each variant has a Jaccard similarity of exactly 200 / 250 to the original and 200 / 300 to any other variant.
    texts = [
        f"{generate_text(0, 204)} {i} {generate_text(i, 49)}" for i in range(1, 3_000)
    ] + [generate_text(0, 204)]
    assert rows(drop_near_duplicates(documents(spark, texts)), "doc_id") == [(0,)]
    assert dealt == [[]]


def test_prunes_variants_that_cannot_reach_similarity_threshold(spark, dealt):
    def make_variant(doc_id, n_edits):
        tokens = generate_text(0, 154).split()
        for position in random.Random(doc_id).sample(range(5, 150, 5), n_edits):
            tokens[position] = f"{doc_id}:{position}"
        return " ".join(tokens)

    # Each edit changes 5 of 150 shingles, so a variant still matches the original after three edits but not four.
    texts = [make_variant(doc_id, doc_id % 6) for doc_id in range(3_000)]
    deduped_df = drop_near_duplicates(documents(spark, texts))
    assert rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in range(3_000) if doc_id == 0 or doc_id % 6 > 3
    ]
    assert not [text for text in dealt[0] if text.count(":") > 3]


def test_handles_null_ids_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = generate_text(3, 400_000)
    records = [
        (None, generate_text(1, 9)),
        (7, generate_text(1, 9)),
        (7, generate_text(1, 9)),
        (7, "other"),
        (None, "alone"),
        (9, None),
    ]
    docs = make_docs_df(
        spark, [*records, (10, ""), (11, long_text + " end"), (12, long_text)]
    )
    docs = docs.withColumns(
        {"component": F.lit("mine"), "key_id": F.lit(0), "row": F.lit(1)}
    )
    assert rows(find_jaccard_groups(docs), "doc_id", "component_id", "n_links") == [
        *[(None, None, 0), (None, 7, 2), (7, 7, 0), (7, 7, 2), (7, 7, 2)],
        *[(9, 9, 0), (10, 10, 0), (11, 11, 1), (12, 11, 1)],
    ]
    expected = [
        (None, "alone"),
        (7, "other"),
        (7, generate_text(1, 9)),
        (9, None),
        (10, ""),
        (11, long_text + " end"),
    ]
    assert rows(drop_near_duplicates(docs)) == [
        (*row, "mine", 0, 1) for row in expected
    ]


def test_handles_empty_input(spark):
    assert find_jaccard_groups(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_match_sql_on_recorded_corpus(spark, recorded_data):
    assert rows(near_duplicate_groups(spark, recorded_data)) == fetch_sql_rows(
        NEAR_DUPLICATE_GROUPS_SQL, recorded_data
    )
