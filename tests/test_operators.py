"""Test distributed operators against plain Python on skewed input, where one key or value has a third of the rows."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tillhouse.operators.components import connected_components, build_star_edges
from tillhouse.operators.ranking import with_rank, with_running_total
from tillhouse.operators.skew import HotKeys, join_lookup, repeat_rows, spread
from tillhouse.operators.timeline import Runs, aggregate_preceding
from tillhouse.session import create_literal_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture
def facts(spark):
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 30 END AS key"
    )


def test_only_keys_that_would_fill_a_partition_are_hot(facts):
    hot_keys = HotKeys.find(facts, ["key"])
    assert rows(facts.filter(hot_keys.is_hot).select("key").distinct()) == [
        (None,),
        (-1,),
    ]
    assert not HotKeys.find(facts.filter("false"), ["key"])


def test_salting_splits_hot_keys_deterministically(facts):
    salted, _, join_keys = spread(
        facts, facts.select("key").distinct(), HotKeys.find(facts, ["key"])
    )
    assert max(Counter(rows(salted, *join_keys)).values()) <= 40
    assert rows(salted) == rows(salted.select("*"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup = create_literal_df(
        spark, [(-1, "a"), (-1, "b"), (4, "c"), (None, "d")], "key bigint, label string"
    )
    assert rows(join_lookup(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    copies = {"one": 1, "a full lot": 8, "one more": 9, "many": 300}
    repeated = repeat_rows(
        create_literal_df(spark, copies.items(), "name string, copies bigint"), "copies"
    )
    result = rows(repeated.select("name", F.spark_partition_id()))
    assert Counter(name for name, _ in result) == copies
    assert len({partition_id for name, partition_id in result if name == "many"}) > 1


def test_ranks_and_running_totals_span_range_partitions(spark):
    rng = random.Random(1)
    values = [rng.choice([50, 50, rng.randrange(100)]) for _ in range(300)]
    df = create_literal_df(spark, enumerate(values), "key int, value bigint")
    ranks = [
        (key, 1 + sum(other > value for other in values))
        for key, value in enumerate(values)
    ]
    assert rows(with_rank(df, "rank", "value", "key"), "key", "rank") == ranks
    result = with_running_total(df, [F.desc("value"), F.asc("key")], "value")
    totals = enumerate(accumulate(sorted(values, reverse=True)), 1)
    assert rows(result, "place", "running_total", "grand_total") == [
        (*entry, sum(values)) for entry in totals
    ]


def generate_events(seed: int) -> list[tuple[str, datetime]]:
    rng = random.Random(seed)
    minutes = rng.sample(range(1_500), 240)
    return [
        (rng.choice(["hot", f"k{rng.randrange(40)}"]), NEW_YEAR + timedelta(minutes=m))
        for m in minutes
    ]


@pytest.mark.parametrize("newest_first", [False, True])
def test_aggregate_preceding_spans_hourly_buckets_of_hot_key(spark, newest_first):
    events = generate_events(2)
    df = create_literal_df(spark, events, "key string, at timestamp_ntz")
    hot_keys = HotKeys.find(df, ["key"])
    assert hot_keys
    result = aggregate_preceding(
        df, hot_keys, "before", F.sum, F.lit(1), "at", newest_first=newest_first
    )
    assert rows(result) == [
        (
            key,
            ts,
            sum(k == key and (t > ts if newest_first else t < ts) for k, t in events)
            or None,
        )
        for key, ts in sorted(events)
    ]


@pytest.mark.parametrize("disjoint", [False, True])
def test_runs_merge_across_hourly_buckets_of_hot_key(spark, disjoint):
    gap, expected = timedelta(minutes=15), []
    for key, ts in sorted(generate_events(3)):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))
    intervals = create_literal_df(
        spark, generate_events(3), "key string, since timestamp_ntz"
    ).selectExpr("*", "since AS until", "1 n")
    runs = Runs("since", "until", sums=("n",), gap=gap, disjoint=disjoint)
    assert rows(runs.merge(intervals, HotKeys.find(intervals, ["key"]))) == expected


def test_duplicate_intervals_are_aggregated_before_sorting(spark, monkeypatch):
    sorted_row_counts = []
    original_merge_within = Runs._merge_within

    def count_and_merge(self, periods, group):
        sorted_row_counts.append(periods.count())
        return original_merge_within(self, periods, group)

    monkeypatch.setattr(Runs, "_merge_within", count_and_merge)
    duplicates = spark.range(5_000).selectExpr(
        "'hot' key", f"TIMESTAMP_NTZ '{NEW_YEAR}' since", "since until", "1 n"
    )
    runs = Runs("since", "until", sums=("n",)).merge(
        duplicates, HotKeys.find(duplicates, ["key"])
    )
    assert rows(runs) == [("hot", NEW_YEAR, NEW_YEAR, 5_000)]
    assert max(sorted_row_counts) == 1


def test_nodes_sharing_a_value_form_a_star_graph(spark):
    nodes = spark.range(500).selectExpr(
        "string(id) AS node", "'placeholder' AS address"
    )
    assert build_star_edges(nodes, "node", ["address"]).count() == 499


def test_connected_components_merge_long_chains_and_hubs_across_small_blocks(spark):
    nodes = [f"n{number}" for number in random.Random(4).sample(range(1_000), 400)]
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        *pairwise([*ring, ring[0]]),
    ]
    components = {}
    for node, component in connected_components(
        create_literal_df(spark, edges, "a string, b string"), 40
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ring])
    )
