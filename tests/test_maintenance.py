"""Tests for maintaining a populated warehouse: compaction, withdrawal of invalid files and management via SQL."""

from datetime import date

import pytest

from tests.builders import Interrupted, to_csv_text, interrupt, write_landing_file
from tests.compare import snapshot_data_files, rows
from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, ORDERS
from tillhouse.operators.compaction import compact, count_files
from tillhouse.plans import bronze, gold, job, silver
from tillhouse.plans.customer_history import HISTORY_TABLE, StoredHistory
from tillhouse.plans.withdrawal import withdraw_files
from tillhouse.queries.maintenance import bronze_compaction
from tillhouse.queries.runs import Stopped, make_stop_callback
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import CATALOG, Table, Warehouse
from tillhouse.streaming.revenue import update_daily_revenue

RUN_DATE = date(2025, 7, 1)


@pytest.fixture
def landing(tmp_path):
    folders = job.get_landing_folders(str(tmp_path / "landing"))
    for feed in FEEDS:
        land_records(folders, feed, "first", {})
    return folders


def land_records(landing, feed, file_stem: str, *records: dict) -> None:
    write_landing_file(
        landing[feed],
        f"{file_stem}.csv",
        to_csv_text(list(dict.fromkeys([*feed.columns, *records[0]])), records),
    )


def reopen(warehouse: Warehouse) -> Warehouse:
    return Warehouse.private(warehouse.spark, warehouse.folder.uri)


def test_downstream_consumers_process_records_exactly_once_after_compaction(
    warehouse, landing, monkeypatch
):
    orders_table, changes_table = (
        warehouse.table(feed.bronze_table) for feed in (ORDERS, CHANGES)
    )
    job.run(landing, warehouse, RUN_DATE)
    update_daily_revenue(orders_table)
    land_records(landing, ORDERS, "second", {}, {})
    land_records(landing, CHANGES, "second", {"cdc_timestamp": "2025-06-02"})
    with pytest.raises(Stopped):
        job.run(
            landing,
            warehouse,
            RUN_DATE,
            on_step=make_stop_callback(job.CHANGES_RECEIVED),
        )
    with pytest.raises(RuntimeError, match="catch up first"):
        compact(changes_table)
    StoredHistory(warehouse).follow(changes_table)

    rows_before = rows(orders_table.batches())
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Table, "_save", lambda *_: interrupt())
        compact(orders_table)
    assert rows(reopen(warehouse).table(ORDERS.bronze_table).batches()) == rows_before
    assert [count_files(compact(table)) for table in (orders_table, changes_table)] == [
        1,
        1,
    ]
    compacted_files = snapshot_data_files(f"{warehouse.folder.uri}/bronze/orders_raw")
    assert rows(compact(orders_table).batches()) == rows_before
    assert snapshot_data_files(orders_table.location) == compacted_files

    land_records(landing, ORDERS, "third", {})
    land_records(landing, CHANGES, "third", {"cdc_timestamp": "2025-06-03"})
    job.run(landing, warehouse, RUN_DATE)
    for revenue_df in (
        warehouse.read(gold.DAILY_REVENUE_TABLE),
        update_daily_revenue(orders_table),
    ):
        assert rows(revenue_df, "order_count") == [(4,)]
    quality_log_df = warehouse.read(silver.QUALITY_LOG).filter(
        "rule = 'change_time_is_readable'"
    )
    assert rows(quality_log_df, "passed") == [(1,)] * 4


def test_recorded_bronze_tables_compact_to_one_file(spark, data_root):
    for stats in bronze_compaction(spark, str(data_root / "sf0.001")).collect():
        assert stats.files_after == min(1, stats.files_before)
        assert stats.final_rows == stats.compacted_rows + stats.rows_ingested > 0


def test_withdrawal_restores_superseded_event_and_prevents_reingestion(
    spark, warehouse, landing
):
    land_records(
        landing,
        CHANGES,
        "bad +1",
        {"cdc_timestamp": "2022-01-01", "operation": "DELETE"},
        {},
    )
    job.run(landing, warehouse, RUN_DATE)
    assert rows(warehouse.read(HISTORY_TABLE), "operation") == [("UPDATE",)]
    bad_files_df = create_literal_df(spark, [("bad +1.csv",)], "file_name string")
    assert withdraw_files(warehouse, CHANGES, bad_files_df) == 2
    files = snapshot_data_files(warehouse.folder.uri)
    assert (
        withdraw_files(warehouse, CHANGES, bad_files_df) == 0
        and snapshot_data_files(warehouse.folder.uri) == files
    )
    land_records(landing, CUSTOMERS, "after the snapshot", {"customer_id": "C2"})
    job.run(landing, warehouse, RUN_DATE)
    assert rows(warehouse.read(HISTORY_TABLE), "customer_id", "operation") == [
        ("C1", "INITIAL"),
        ("C1", "UPDATE"),
    ]
    warehouse.table(CHANGES.bronze_table).drop()
    assert bronze.ingest(warehouse, CHANGES, landing[CHANGES]) == 1


def test_withdrawal_rewrites_only_affected_batches_and_is_resumable(
    spark, warehouse, landing, monkeypatch
):
    def withdraw(*names):
        return withdraw_files(
            warehouse,
            ORDERS,
            create_literal_df(
                spark, [(f"{n}.csv",) for n in names], "file_name string"
            ),
        )

    def snapshot_unaffected_batches():
        return snapshot_data_files(
            warehouse.folder.uri, "orders*/*/*/_batch=[0346]/*.parquet"
        )

    for names in ([], ["a", "b"], ["c"], ["d"], ["e"], ["f"], ["g"]):
        for name in names:
            land_records(landing, ORDERS, name, {"order_id": name}, {"quantity": "0"})
        bronze.ingest(warehouse, ORDERS, landing[ORDERS])
    job.run(landing, warehouse, RUN_DATE)
    files_before = snapshot_unaffected_batches()
    assert withdraw("f") == 2
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Table, "replace_batches", lambda *_: interrupt())
        withdraw("a", "c")
    with pytest.raises(RuntimeError, match="interrupted"):
        compact(warehouse.table(ORDERS.bronze_table))

    warehouse = reopen(warehouse)
    job.run(landing, warehouse, RUN_DATE)
    assert len(files_before) == 8 and snapshot_unaffected_batches() == files_before
    assert rows(warehouse.read(silver.ORDERS_TABLE), "order_id") == [
        ("O1",),
        ("b",),
        ("d",),
        ("e",),
        ("g",),
    ]
    assert rows(warehouse.read(gold.DAILY_REVENUE_TABLE), "order_count") == [(5,)]

    compact(warehouse.table(ORDERS.bronze_table))
    assert withdraw("a", "d") == 2
    land_records(landing, ORDERS, "h", {"order_id": "h"})
    job.run(landing, warehouse, RUN_DATE)
    assert rows(warehouse.read(silver.ORDERS_TABLE), "order_id") == [
        ("O1",),
        ("b",),
        ("e",),
        ("g",),
        ("h",),
    ]


def test_sql_drop_table_persists_until_next_run(spark, warehouse, landing):
    job.run(landing, warehouse, RUN_DATE, history_as_table=True)
    other_files = snapshot_data_files(warehouse.folder.uri) - snapshot_data_files(
        f"{warehouse.folder.uri}/silver/customers"
    )
    reopened = reopen(warehouse)
    qualified_name = f"{CATALOG}.{reopened.qualify(silver.CUSTOMERS_TABLE)}"
    assert reopened.table(qualified_name) is reopened.table(
        f"{CATALOG}.{silver.CUSTOMERS_TABLE}"
    )
    reopened.sql(f"/* by hand */ drop table {qualified_name}")
    assert (
        spark.catalog.getTable(reopened.qualify(HISTORY_TABLE)).tableType == "EXTERNAL"
    )
    assert snapshot_data_files(warehouse.folder.uri) == other_files
    after_drop = reopen(warehouse)
    assert not after_drop.table(silver.CUSTOMERS_TABLE).exists
    job.run(landing, after_drop, RUN_DATE)
    assert after_drop.read(
        silver.CUSTOMERS_TABLE
    ).count() == 1 and other_files < snapshot_data_files(warehouse.folder.uri)


def test_later_runs_preserve_initially_inferred_types(warehouse, landing):
    job.run(landing, warehouse, RUN_DATE, legacy=True, infer=True)
    land_records(
        landing,
        ORDERS,
        "second",
        {"quantity": "1.5", "unit_price": "7", "fee": "2", "total_amount": "mine"},
    )
    job.run(landing, warehouse, RUN_DATE, legacy=True, infer=True)
    raw_df = warehouse.read(ORDERS.bronze_table)
    assert [
        dict(raw_df.dtypes)[name] for name in ("quantity", "unit_price", "order_date")
    ] == ["bigint", "double", "date"]
    assert rows(raw_df, "quantity", "unit_price", bronze.RESCUED) == [
        (None, 7, {"quantity": "1.5"}),
        (1, 10, None),
    ]
    columns = "total_amount", "fee", bronze.to_column_name("total_amount", ORDERS)
    assert rows(warehouse.read(silver.ORDERS_TABLE), *columns) == [
        (None, 2, "mine"),
        (10, None, None),
    ]
    assert rows(
        update_daily_revenue(warehouse.table(ORDERS.bronze_table)), "Total_Revenue"
    ) == [(10,)]


@pytest.mark.parametrize(
    "step",
    ["tillhouse.plans.silver.log_rule_counts", "tillhouse.plans.silver.Backlog.clear"],
)
def test_rule_counts_are_logged_exactly_once_after_interruption(
    warehouse, landing, monkeypatch, step
):
    bronze.ingest(warehouse, ORDERS, landing[ORDERS])
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(step, lambda *_: interrupt())
        silver.publish_orders_incremental(
            warehouse, warehouse.table(ORDERS.bronze_table)
        )
    assert (
        silver.publish_orders_incremental(
            warehouse, warehouse.table(ORDERS.bronze_table)
        )
        .batches()
        .count()
        == 1
    )
    assert rows(warehouse.read(silver.QUALITY_LOG), "passed") == [(1,)] * len(
        silver.ORDER_RULES
    )
