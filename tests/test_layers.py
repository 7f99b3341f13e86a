"""Tests for the silver and gold layers, using a small set of orders with hand-calculated expected results."""

from datetime import date

import pytest

from tests.builders import raw
from tests.compare import rows
from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.operators.quality import RuleViolationError
from tillhouse.plans import gold, repair, silver
from tillhouse.session import create_literal_df

RUN_DATE = date(2026, 1, 31)

RECORDS = [
    ("O1", "C1", "P1", "2", "2500.00", "completed", "2025-01-01", "card", "Aldwick"),
    ("O2", "C2", "P2", "4", "250.00", "shipped", "2025-01-01", "card", "Aldwick"),
    ("O3", "C3", "P1", "3", "2000.00", "cancelled", "2025-01-05", "cash", "Brineholt"),
    (None, "C3", "P3", "1", "1000.00", "completed", "2025-01-02", "cash", "Brineholt"),
    ("O5", "C4", "P4", "0", "10.00", "completed", "2025-01-03", "card", "Corve"),
    ("O6", "C4", "P4", "1", "-5.00", "returned", "2025-01-04", "card", "Corve"),
    ("O7", "C9", "P4", "2", "0.50", "shipped", "2025-02-30", "voucher", "Corve"),
    ("O8", "C3", "P2", "x", "10.00", "pending", "2025-01-06", "cash", "Brineholt"),
]


@pytest.fixture
def raw_orders(spark):
    return raw(
        spark,
        ORDERS,
        *(dict(zip(ORDERS.columns, record, strict=True)) for record in RECORDS)
    )


@pytest.fixture
def orders(raw_orders):
    return silver.clean_orders(raw_orders)


def ids(spark, *customers: str | None):
    return create_literal_df(
        spark, [(customer_id,) for customer_id in customers], "customer_id string"
    )


@pytest.mark.parametrize(
    ("legacy", "kept", "action"), [(True, 8, "warn"), (False, 5, "drop")]
)
def test_rule_counts_are_computed_before_rows_are_dropped(
    warehouse, raw_orders, legacy, kept, action
):
    assert silver.publish_orders(warehouse, raw_orders, legacy).read().count() == kept
    assert rows(
        warehouse.read(silver.QUALITY_LOG), "rule", "action", "passed", "failed"
    ) == [
        ("order_date_is_not_null", "warn", 7, 1),
        ("order_id_is_not_null", "warn", 7, 1),
        ("quantity_greater_than_zero", action, 6, 2),
        ("unit_price_greater_than_zero", action, 7, 1),
    ]


def test_quarantine_stores_raw_values_and_failed_rules(warehouse, raw_orders):
    quarantine_df = silver.publish_quarantine(warehouse, raw_orders).read()
    assert rows(quarantine_df, "order_id", "quantity", "failed_rules", "dropped") == [
        (None, "1", "order_id_is_not_null", False),
        ("O5", "0", "quantity_greater_than_zero", True),
        ("O6", "1", "unit_price_greater_than_zero", True),
        ("O7", "2", "order_date_is_not_null", False),
        ("O8", "x", "quantity_greater_than_zero", True),
    ]


def test_repairs_normalize_only_unambiguous_values(spark, warehouse):
    # These malformed values are synthetic test data.
    malformed_records = [
        {"quantity": " Two", "unit_price": "€9,5"},
        {"order_date": "7/03/2025"},
        {"order_status": " SHIPPED "},
        {"unit_price": "1,000", "quantity": "1.5", "order_date": "2025-02-30"},
    ]
    repairs_df = repair.publish_repairs(
        warehouse, raw(spark, ORDERS, *malformed_records)
    ).read()
    assert rows(repairs_df, "order_date") == [
        ("2025-03-01",),
        ("2025-03-01",),
        ("2025-03-07",),
    ]
    assert rows(repair.summarize_repair_impact(repairs_df)) == [
        ("order_date", 1, 0, 0, 1),
        ("order_status", 1, 1, 10, 0),
        ("quantity,unit_price", 1, 1, 19, 0),
    ]


def test_null_customer_id_fails_refresh_and_leaves_table_unchanged(spark, warehouse):
    accepted_record = {
        "tier": "élite",
        "city": "o'HARA  évry-sur-mer",
        "is_active": " False",
        "email": "none",
    }
    table = silver.publish_customers(warehouse, raw(spark, CUSTOMERS, accepted_record))
    with pytest.raises(
        RuleViolationError, match="2 rows break 'customer_id_is_not_null'"
    ):
        silver.publish_customers(
            warehouse,
            raw(spark, CUSTOMERS, {}, {"customer_id": None}, {"customer_id": None}),
        )
    assert rows(table.read(), "tier", "city", "is_active") == [
        ("ÉLITE", "O'hara  Évry-sur-mer", False)
    ]
    assert rows(
        warehouse.read(silver.QUALITY_LOG).filter("failed > 0"),
        "rule",
        "failed",
        "stopped_refresh",
    ) == [
        ("customer_id_is_not_null", 2, True),
        ("email has @", 1, False),
    ]


def test_daily_revenue(orders):
    assert rows(gold.daily_revenue(orders)) == [
        (None, "Corve", "voucher", 1, 1, 2, 1),
        (date(2025, 1, 1), "Aldwick", "card", 6000, 2, 6, 3000),
        (date(2025, 1, 2), "Brineholt", "cash", 1000, 0, 1, None),
        (date(2025, 1, 3), "Corve", "card", 0, 1, 0, 0),
    ]


def test_customer_360_deduplicates_customers_and_uses_inclusive_segment_upper_bounds(
    spark, orders
):
    customers = ids(spark, "C1", "C1", "C2", "C3", "C4", "C5", None)
    assert rows(gold.customer_360(orders, customers, RUN_DATE)) == [
        ("C1", 395, 1, 5000, "medium_value"),
        ("C2", 395, 1, 1000, "low_value"),
        ("C3", 391, 1, 7000, "high_value"),
        ("C4", None, 0, 0, "no_purchases"),
        ("C5", None, 0, 0, "no_purchases"),
    ]


def test_run_date_defaults_to_today(spark, orders):
    days = gold.customer_360(orders, ids(spark, "C1")).first().days_since_last_order
    assert days == pytest.approx((date.today() - date(2025, 1, 1)).days, abs=1)


def test_legacy_customer_360_duplicates_buyers_per_version(spark, orders):
    assert rows(
        gold.build_legacy_customer_360(
            orders, ids(spark, "C1", "C1", "C1", "C3", "C5"), RUN_DATE
        )
    ) == [
        *[("C1", 395, 1, 5000, "Medium Value Customer")] * 3,
        ("C2", 395, 1, 1000, "Low Value Customer"),
        ("C3", 390, 2, 7000, "High Value Customer"),
        ("C4", 392, 2, -5, "No Purchases"),
        ("C9", None, 1, 1, "Low Value Customer"),
    ]


def test_products_with_equal_revenue_share_a_rank(orders):
    expected = [
        ("P1", 5000, 2, 1, 1),
        ("P2", 1000, 4, 1, 2),
        ("P3", 1000, 1, 1, 2),
        ("P4", 1, 2, 1, 4),
    ]
    assert rows(gold.top_products(orders)) == expected


def test_legacy_top_products_multiplies_by_quantity_twice(orders):
    assert rows(gold.build_legacy_top_products(orders)) == [
        ("P1", 10000),
        ("P2", 4000),
        ("P3", 1000),
        ("P4", 2),
    ]
