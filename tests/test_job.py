"""End-to-end job tests covering initial runs, reruns, interruptions, data quality failures and the CLI."""

from datetime import date

import pytest

from tests.builders import to_csv_text, write_landing_file
from tests.compare import snapshot_data_files, rows
from tillhouse import cli
from tillhouse.feeds import CHANGES, CUSTOMERS, ORDERS
from tillhouse.plans import gold, job, silver
from tillhouse.plans.customer_history import HISTORY_TABLE
from tillhouse.queries.runs import RESTART_FAILURE_POINTS, Stopped, make_stop_callback
from tillhouse.sources.warehouse import Warehouse, drop_metadata_columns

RUN_DATE = date(2025, 3, 11)


@pytest.fixture
def landing(tmp_path):
    folders = job.get_landing_folders(str(tmp_path / "landing"))
    land_records(
        folders,
        ORDERS,
        "first",
        {},
        {"order_id": "O2", "customer_id": "C2", "quantity": "0"},
    )
    land_records(folders, CUSTOMERS, "first", {}, {"customer_id": "C2"})
    land_records(folders, CHANGES, "first", {"tier": "plus"})
    return folders


def land_records(landing, feed, file_stem: str, *records: dict) -> None:
    write_landing_file(
        landing[feed], f"{file_stem}.csv", to_csv_text(feed.columns, records)
    )


def read_table_contents(warehouse, table_names) -> dict:
    return {
        name: rows(drop_metadata_columns(warehouse.read(name))) for name in table_names
    }


def test_reruns_are_incremental_and_write_nothing_without_new_files(warehouse, landing):
    assert len(job.run(landing, warehouse, RUN_DATE).published) == 9
    silver_files_before = snapshot_data_files(
        warehouse.table(silver.ORDERS_TABLE).location
    )
    land_records(
        landing, ORDERS, "second", *({"order_id": f"N{index}"} for index in range(500))
    )
    land_records(landing, CUSTOMERS, "second", {"customer_id": "C3"})
    land_records(
        landing, CHANGES, "second", {"cdc_timestamp": "2025-05-01", "tier": "late"}
    )
    report = job.run(landing, warehouse, RUN_DATE)
    assert report.ingested == {
        ORDERS.bronze_table: 500,
        CUSTOMERS.bronze_table: 1,
        CHANGES.bronze_table: 1,
    }
    assert silver_files_before < snapshot_data_files(
        warehouse.table(silver.ORDERS_TABLE).location
    )
    assert rows(
        warehouse.read(gold.DAILY_REVENUE_TABLE), "order_count", "Total_Revenue"
    ) == [(501, 5010)]
    assert rows(warehouse.read(gold.CUSTOMER_360_TABLE)) == [
        ("C1", 10, 501, 5010, "high_value"),
        ("C2", None, 0, 0, "no_purchases"),
        ("C3", None, 0, 0, "no_purchases"),
    ]
    expected_tiers = [("C1", "BASIC"), ("C1", "late"), ("C1", "plus"), ("C2", "BASIC")]
    assert rows(warehouse.read(HISTORY_TABLE), "customer_id", "tier") == expected_tiers

    files_before = snapshot_data_files(warehouse.folder.uri)
    report = job.run(landing, warehouse, RUN_DATE)
    assert (set(report.ingested.values()), len(report.published)) == ({0}, 9)
    assert snapshot_data_files(warehouse.folder.uri) == files_before


def test_tables_refresh_without_new_files_after_drop_or_run_date_or_mode_change(
    warehouse, landing
):
    job.run(landing, warehouse, RUN_DATE)
    warehouse.table(silver.CUSTOMERS_TABLE).drop()
    job.run(landing, warehouse, date(2025, 3, 12))
    assert warehouse.read(silver.CUSTOMERS_TABLE).count() == 2
    assert rows(warehouse.read(gold.CUSTOMER_360_TABLE), "days_since_last_order") == [
        (None,),
        (11,),
    ]
    job.run(landing, warehouse, date(2025, 3, 12), legacy=True)
    assert warehouse.read(silver.ORDERS_TABLE).count() == 2
    assert rows(warehouse.read(gold.CUSTOMER_360_TABLE), "customer_id") == [
        ("C1",),
        ("C1",),
        ("C2",),
    ]


def test_repeatedly_interrupted_job_matches_uninterrupted_run(
    spark, warehouse, landing, tmp_path
):
    table_names = job.run(landing, warehouse, RUN_DATE, legacy=True).published
    for step in RESTART_FAILURE_POINTS:
        interrupted_warehouse = Warehouse.private(spark, str(tmp_path / "stopped"))
        with pytest.raises(Stopped, match=step):
            job.run(
                landing,
                interrupted_warehouse,
                RUN_DATE,
                legacy=True,
                on_step=make_stop_callback(step),
            )
        assert not interrupted_warehouse.table(gold.CUSTOMER_360_TABLE).exists
    resumed_warehouse = Warehouse.private(spark, str(tmp_path / "stopped"))
    job.run(landing, resumed_warehouse, RUN_DATE, legacy=True)
    assert read_table_contents(resumed_warehouse, table_names) == read_table_contents(
        warehouse, table_names
    )


def test_null_customer_id_blocks_only_customer_tables(warehouse, landing):
    blocked_tables = {silver.CUSTOMERS_TABLE, HISTORY_TABLE, gold.CUSTOMER_360_TABLE}
    all_tables = job.run(landing, warehouse, RUN_DATE).published
    contents_before = read_table_contents(warehouse, blocked_tables)
    land_records(landing, CUSTOMERS, "faulty", {"customer_id": None})
    land_records(landing, ORDERS, "second", {"order_id": "O3"})
    report = job.run(landing, warehouse, RUN_DATE)
    assert [count.rule.name for count in report.violation.counts] == [
        "customer_id_is_not_null"
    ]
    assert set(all_tables) - set(report.published) == blocked_tables
    assert read_table_contents(warehouse, blocked_tables) == contents_before
    assert rows(warehouse.read(gold.TOP_PRODUCTS_TABLE), "total_revenue") == [(20,)]


def test_job_recovers_after_correcting_invalid_file_and_dropping_bronze_table(
    warehouse, landing
):
    land_records(landing, CUSTOMERS, "faulty", {"customer_id": None})
    assert job.run(landing, warehouse, RUN_DATE).violation
    land_records(landing, CUSTOMERS, "faulty", {"customer_id": "C3"})
    for feed in (CUSTOMERS, ORDERS):
        warehouse.table(feed.bronze_table).drop()
    assert not job.run(landing, warehouse, RUN_DATE).violation
    lifetime_values = rows(
        warehouse.read(gold.CUSTOMER_360_TABLE), "customer_id", "lifetime_value"
    )
    assert lifetime_values == [("C1", 10), ("C2", 0), ("C3", 0)]


def test_cli_commands(
    spark, warehouse, landing, tmp_path, data_root, monkeypatch, capsys
):
    def run_cli(*args: str) -> str:
        assert cli.main(args) == 0
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse_args = [
        "--warehouse",
        warehouse.folder.uri,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]
    ingest_args = [*warehouse_args, "--landing", str(tmp_path / "landing")]
    assert "2 new records in bronze.orders_raw" in run_cli("run", *ingest_args)
    assert "timestamp" in run_cli("check", "schemas", *ingest_args, "--show", "30")
    assert "PLUS" in run_cli("report", "tier_spells", *warehouse_args)
    assert f"{HISTORY_TABLE}: Type 2 history" in run_cli("tables", *warehouse_args)
    run_cli("redact", *warehouse_args)
    run_cli("compact", silver.QUALITY_LOG, *warehouse_args)
    assert len(snapshot_data_files(warehouse.find(silver.QUALITY_LOG).location)) == 1
    assert "low_value" in run_cli(
        "sql",
        *warehouse_args,
        f"FROM {warehouse.qualify(gold.CUSTOMER_360_TABLE)} SELECT *",
    )
    assert "low_value" in run_cli("stream", "segment-upgrades", *warehouse_args)
    run_cli("drop", gold.TOP_PRODUCTS_TABLE, *warehouse_args)
    assert not warehouse.table(gold.TOP_PRODUCTS_TABLE).exists
    assert "segment_counts: " in run_cli("list")
    assert "high_value" in run_cli(
        "query", "segment_counts", "--data", str(data_root / "sf0.001")
    )
