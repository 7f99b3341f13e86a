"""Tests that merges apply each batch exactly once, limit write amplification and recover from any interruption."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import Interrupted, interrupt
from tests.compare import snapshot_data_files, rows
from tillhouse.operators import merge
from tillhouse.operators.keyed import sum_per_key
from tillhouse.operators.merge import PART, KeyedTable, MonthlyTable, touched_by
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Warehouse

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
BY_DAY = "day date, total bigint"
BY_ID = "key string, total bigint"


def add_up(both):
    return sum_per_key(both, both.columns[:1], ["total"])


def open_monthly_table(warehouse) -> MonthlyTable:
    return MonthlyTable.open(
        warehouse.table("gold.days"), BY_DAY, "Totals", ["day"], add_up
    )


def open_keyed_table(warehouse) -> KeyedTable:
    keyed_table = KeyedTable.open(
        warehouse.table("gold.layers"), BY_ID, "Totals", ["key"]
    )
    keyed_table.table.expose("gold.totals", "true", "Totals")
    return keyed_table


def orders(spark, end: int, step: int = 1):
    return spark.range(0, end, step).selectExpr(
        "format_string('ORD-%06d', id) AS key", "hash(id) AS total"
    )


def test_merge_skips_unaffected_partitions_and_ignores_replayed_batch(spark, warehouse):
    totals = open_monthly_table(warehouse)
    totals.merge(
        create_literal_df(spark, [(MARCH, 1), (APRIL, 2), (None, 3)], BY_DAY), 0
    )
    march_partition = f"{totals.table.location}/{PART}=202503"
    files_before = snapshot_data_files(march_partition)
    for _ in range(2):
        totals.merge(create_literal_df(spark, [(APRIL, 10), (None, 10)], BY_DAY), 1)
    assert files_before and snapshot_data_files(march_partition) == files_before
    assert rows(totals.read()) == [(None, 13), (MARCH, 1), (APRIL, 12)]


def test_partition_lost_during_overwrite_is_restored(
    spark, warehouse, monkeypatch, tmp_path
):
    def remove_partition_and_fail(_):
        Path(f"{totals.table.location.removeprefix('file:')}/{PART}=202503").rename(
            tmp_path / "lost"
        )
        raise Interrupted

    totals = open_monthly_table(warehouse)
    batch_df = create_literal_df(spark, [(MARCH, 1), (APRIL, 1)], BY_DAY)
    totals.merge(batch_df, 0)
    monkeypatch.setattr(totals.table, "replace_partitions", remove_partition_and_fail)
    with pytest.raises(Interrupted):
        totals.merge(batch_df, 1)
    resumed_totals = open_monthly_table(Warehouse.private(spark, warehouse.folder.uri))
    resumed_totals.merge(batch_df, 1)
    assert rows(resumed_totals.read()) == [(MARCH, 2), (APRIL, 2)]


def test_sequential_ids_are_bucketed_evenly_and_sparse_merges_limit_write_amplification(
    spark, warehouse
):
    def count_and_sum(both):
        input_counts.append(both.count())
        return add_up(both)

    keyed_table = open_keyed_table(warehouse)
    input_counts = []
    keyed_table.merge(orders(spark, 100_000), count_and_sum, 0)
    assert (
        max(rows(keyed_table.table.read().groupBy(PART).count(), "count"))[0]
        < 2 * 100_000 / 8
    )
    files_before = snapshot_data_files(warehouse.folder.uri)
    keyed_table.merge(orders(spark, 100_000, step=1_000), count_and_sum, 1)
    old_size, new_size = (
        sum(path.stat().st_size for path, _ in files)
        for files in (files_before, snapshot_data_files(warehouse.folder.uri))
    )
    assert (
        files_before < snapshot_data_files(warehouse.folder.uri)
        and new_size - old_size < 0.05 * old_size
    )
    assert input_counts == [100_000, 200]
    assert warehouse.read("gold.totals").count() == 100_000


@pytest.mark.parametrize("first_rows", [3, 5_000])
def test_layer_compaction_preserves_rows(spark, warehouse, monkeypatch, first_rows):
    monkeypatch.setattr(merge, "MOST_LAYERS", 2)
    keyed_table = open_keyed_table(warehouse)
    keyed_table.merge(orders(spark, first_rows), add_up, 0)
    for batch_id, keys in (
        (1, ["a", None]),
        (2, ["a"]),
        (2, ["a"]),
        (3, []),
        (4, [None, "b"]),
    ):
        keyed_table.merge(
            create_literal_df(spark, [(key, 1) for key in keys], BY_ID),
            add_up,
            batch_id,
        )
    assert len(keyed_table.layers) <= 2 and (keyed_table.layers[0] == 0) == (
        first_rows > 3
    )
    for result_df in (
        keyed_table.read(),
        Warehouse.private(spark, warehouse.folder.uri).read("gold.totals"),
    ):
        assert rows(result_df.exceptAll(orders(spark, first_rows))) == [
            (None, 2),
            ("a", 2),
            ("b", 1),
        ]
    assert rows(keyed_table.lookup(None)) == [(None, 2)]


def test_uncommitted_layer_is_not_visible_to_readers(spark, warehouse, monkeypatch):
    keyed_table = open_keyed_table(warehouse)
    batch_df = create_literal_df(spark, [("a", 1)], BY_ID)
    keyed_table.merge(batch_df, add_up, 0)
    monkeypatch.setattr(keyed_table.table, "set_properties", lambda **_: interrupt())
    with pytest.raises(Interrupted):
        keyed_table.merge(batch_df, add_up, 1)
    reopened = Warehouse.private(spark, warehouse.folder.uri)
    assert rows(reopened.read("gold.totals")) == [("a", 1)]
    open_keyed_table(reopened).merge(batch_df, add_up, 1)
    assert rows(reopened.read("gold.totals")) == [("a", 2)]


def test_batch_above_broadcast_threshold_matches_same_target_rows(
    spark, as_on_a_cluster, monkeypatch
):
    target_df = orders(spark, 100)
    batch_df = orders(spark, 200, step=40)
    broadcast_join_df = touched_by(target_df, batch_df, ["key"])
    monkeypatch.setattr(merge, "MOST_BROADCAST_KEYS", 2)
    shuffle_join_df = touched_by(target_df, batch_df, ["key"])
    assert (
        rows(broadcast_join_df)
        == rows(shuffle_join_df)
        == rows(orders(spark, 100, step=40))
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (broadcast_join_df, shuffle_join_df)
    ]
    assert "hashpartitioning" not in plans[0] and "Broadcast" not in plans[1]


def test_large_batch_with_few_matching_keys_does_not_shuffle_target(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(merge, "MOST_BROADCAST_KEYS", 5)
    matched_df = touched_by(orders(spark, 100), orders(spark, 2_000, step=40), ["key"])
    assert rows(matched_df) == rows(orders(spark, 100, step=40))
    assert (
        "hashpartitioning"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )
