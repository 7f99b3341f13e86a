"""Tests that late and redelivered orders update only the affected data, and that loads are idempotent."""

from datetime import date, datetime

from tests.builders import raw
from tests.compare import snapshot_data_files, rows
from tillhouse.feeds import ORDERS
from tillhouse.plans import silver, upkeep


def test_upsert_keeps_latest_landed_row_regardless_of_load_order(spark, warehouse):
    newer = {
        "order_status": "returned",
        "shipping_city": None,
        "landed_at": datetime(2025, 4, 1),
    }
    upkeep.upsert_orders(warehouse, raw(spark, ORDERS, newer), load_id=0)
    for _ in range(2):
        latest = upkeep.upsert_orders(
            warehouse, raw(spark, ORDERS, {}, {"order_id": None}), load_id=1
        )
        assert rows(latest, "order_id", "order_status", "shipping_city") == [
            ("O1", "returned", None)
        ]
        assert warehouse.read(upkeep.ORDERS_WITHOUT_ID_TABLE).count() == 1


def test_backfill_overwrites_only_requested_month_partitions(spark, warehouse):
    orders = [
        {"order_date": day}
        for day in ("2025-02-01", "2025-02-30", "2025-03-01", "2024-02-01")
    ]
    table = upkeep.publish_orders_by_month(warehouse, raw(spark, ORDERS, *orders))
    other_files = snapshot_data_files(table.location) - snapshot_data_files(
        f"{table.location}/order_year=2025/order_month=2"
    )
    for _ in range(2):
        upkeep.backfill_months(warehouse, raw(spark, ORDERS, *orders * 2), [(2025, 2)])
        month_counts = table.read().groupBy(*upkeep.MONTH_PARTITION_COLUMNS).count()
        assert rows(month_counts) == [
            (None, None, 1),
            (2024, 2, 1),
            (2025, 2, 2),
            (2025, 3, 1),
        ]
        assert len(other_files) == 3 and other_files < snapshot_data_files(
            table.location
        )


def test_restatement_reports_values_before_and_after(spark, warehouse):
    def make_orders(*cities: str | None):
        return silver.clean_orders(
            raw(spark, ORDERS, *({"shipping_city": city} for city in cities))
        )

    revenue = upkeep.IncrementalDailyRevenue(warehouse)
    day = date(2025, 3, 1)
    revenue.fold_in(make_orders(None, "Untouched"), load_id=0)
    for _ in range(2):
        revenue.fold_in(make_orders(None, None, "New"), load_id=1)
        assert rows(revenue.read(), "shipping_city", "Total_Revenue") == [
            (None, 30),
            ("New", 10),
            ("Untouched", 10),
        ]
        assert rows(revenue.changes_of(1)) == [
            (day, None, "card", 2, 10, 30, 1, 3),
            (day, "New", "card", 1, None, 10, 0, 1),
        ]
