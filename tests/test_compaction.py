"""Tests that compaction rewrites a table's files without affecting its rows or later streaming batches."""

import pytest

from tests.builders import raw
from tests.compare import snapshot_data_files, rows
from tillhouse.feeds import ORDERS
from tillhouse.operators.compaction import compact
from tillhouse.plans.customer_history import StoredHistory
from tillhouse.sources.replay import append_bronze_batches
from tillhouse.sources.warehouse import BATCH_COLUMN
from tillhouse.streaming.orders import DISTINCT_ORDERS_TABLE, drop_redeliveries


def test_compacts_earlier_batches_and_keeps_latest_batch_replayable(spark, warehouse):
    table = compact(
        warehouse.table("gold.numbers").ensure(
            f"id bigint, {BATCH_COLUMN} bigint", "Numbers", [BATCH_COLUMN]
        )
    )
    for batch_id in range(4):
        table.append_batch(spark.range(3 * batch_id, 3 * batch_id + 3), batch_id)
    assert len(snapshot_data_files(compact(table).location)) == 2
    table.append_batch(spark.range(9, 12), 3)
    assert rows(table.read(), "id") == [(i,) for i in range(12)]


def test_stream_resumes_after_compaction(spark, warehouse):
    batches = [
        raw(spark, ORDERS, *({"order_id": order_id} for order_id in order_ids))
        for order_ids in ("A", "B", "C", "ACD")
    ]
    replay = append_bronze_batches(warehouse, ORDERS, batches)
    for _ in range(3):
        drop_redeliveries(next(replay))
    compact(warehouse.table(DISTINCT_ORDERS_TABLE))
    assert rows(drop_redeliveries(next(replay)), "order_id") == [
        (order_id,) for order_id in "ABCD"
    ]


def test_compacting_merged_table_raises(warehouse):
    with pytest.raises(ValueError, match="need no compaction"):
        compact(StoredHistory(warehouse).table)
