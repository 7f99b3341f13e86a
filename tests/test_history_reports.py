"""Tests for customer history reports, using a small dataset with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.builders import raw
from tests.compare import rows
from tillhouse.analytics import audits, dimension, tiers
from tillhouse.feeds import CHANGES, CUSTOMER_ATTRIBUTES, CUSTOMERS, ORDERS
from tillhouse.operators.history import END, START_AT
from tillhouse.plans.customer_history import (
    customer_events,
    build_customer_history,
    snapshot_to_events,
)
from tillhouse.plans.silver import clean_customers, clean_orders

# Every customer except "new" is in the initial snapshot with the basic tier.
EVENTS = [
    ("mover", "2025-06-02 00:00:00", "UPDATE", "plus"),
    ("mover", "2025-06-03 12:00:00", "INSERT", None),
    ("respelled", "2025-06-02 00:00:00", "UPDATE", "Basic"),
    ("respelled", "2025-06-02 00:00:00", "UPDATE", "Basic"),
    ("returner", "2025-06-01 12:00:00", "DELETE", None),
    ("returner", "2025-06-03 00:00:00", "UPDATE", "plus"),
    ("leaver", "2025-06-04 00:00:00", "DELETE", None),
    ("leaver", "2025-06-05 00:00:00", "DELETE", None),
    ("new", "2025-06-04 00:00:01", "INSERT", "plus"),
    ("new", "2025-06-31 00:00:00", "DELETE", None),
    (None, None, "DELETE", None),
]
JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)


@pytest.fixture(scope="module")
def customers(spark):
    records = (
        {"customer_id": customer_id}
        for customer_id in ("mover", "respelled", "returner", "leaver")
    )
    return clean_customers(raw(spark, CUSTOMERS, *records))


@pytest.fixture(scope="module")
def changes(spark):
    columns = ("customer_id", "cdc_timestamp", "operation", "tier")
    return raw(spark, CHANGES, *(dict(zip(columns, event)) for event in EVENTS))


@pytest.fixture(scope="module")
def history(customers, changes):
    return build_customer_history(customers, changes)


def test_transitions_and_field_changes_ignore_case_changes_and_reactivations(history):
    assert rows(tiers.tier_transitions(history)) == [
        (JUNE, "BASIC", "PLUS", 1, 1),
        (JUNE, "PLUS", None, 1, 1),
    ]
    assert rows(tiers.field_changes(history)) == [
        ("mover", datetime(2025, 6, 2), "tier", "BASIC", "plus"),
        ("mover", datetime(2025, 6, 3, 12), "tier", "plus", None),
    ]


def test_daily_headcount_is_as_of_midnight_and_excludes_deleted_customers(history):
    counts_df = tiers.daily_headcount(history, JUNE, date(2025, 6, 4))
    assert [
        (day.day, tier, headcount) for day, tier, headcount, _ in rows(counts_df)
    ] == [
        *[
            (1, "BASIC", 4),
            (2, "BASIC", 2),
            (2, "PLUS", 1),
            (3, "BASIC", 2),
            (3, "PLUS", 2),
        ],
        *[(4, None, 1), (4, "BASIC", 1), (4, "PLUS", 1)],
    ]


def test_revenue_by_tier_has_null_tiers_for_history_gaps_and_deleted_customers(
    spark, history
):
    sales = [
        ("returner", "2025-06-01"),
        ("leaver", "2025-06-03"),
        ("mover", "2025-06-01"),
        (None, "2025-06-01"),
    ]
    orders_df = clean_orders(
        raw(
            spark,
            ORDERS,
            *({"customer_id": key, "order_date": day} for key, day in sales)
        )
    )
    assert rows(tiers.revenue_by_tier(orders_df, history)) == [
        (JUNE, None, None, 1, 10, 0),
        (JUNE, None, "PLUS", 1, 10, 1),
        (JUNE, "BASIC", None, 2, 20, 2),
    ]


def test_net_changes_use_exact_comparison_and_return_old_values_for_deletes(
    customers, changes, history
):
    expected = [
        ("leaver", "DELETE", "BASIC"),
        ("mover", "UPDATE", None),
        ("new", "INSERT", "plus"),
    ]
    expected += [("respelled", "UPDATE", "Basic"), ("returner", "UPDATE", "plus")]
    assert (
        rows(
            history.net_changes(JUNE, JULY, CUSTOMER_ATTRIBUTES),
            "customer_id",
            "operation",
            "tier",
        )
        == expected
    )
    known_events_df = snapshot_to_events(customers)
    all_events_df = customer_events(customers, changes)
    corrections_df = dimension.compute_backdated_corrections(
        known_events_df, all_events_df, date(2025, 6, 2)
    )
    assert rows(corrections_df, "customer_id", "operation", "tier") == [
        ("mover", "UPDATE", "plus"),
        ("respelled", "UPDATE", "Basic"),
        ("returner", "DELETE", "BASIC"),
    ]


def test_conformed_history_merges_case_only_changes_and_preserves_gaps(
    customers, history
):
    conformed_df = dimension.conformed_history(history, customers).filter(
        "customer_id LIKE 'r%'"
    )
    signup = date(2022, 1, 1)
    assert rows(
        conformed_df,
        "customer_id",
        "tier",
        "signup_date",
        START_AT,
        END,
        "version_count",
    ) == [
        ("respelled", "BASIC", signup, datetime(2022, 1, 1), None, 2),
        (
            "returner",
            "BASIC",
            signup,
            datetime(2022, 1, 1),
            datetime(2025, 6, 1, 12),
            1,
        ),
        ("returner", "PLUS", signup, datetime(2025, 6, 3), None, 1),
    ]


def test_each_change_is_assigned_first_matching_outcome(customers, changes):
    assert rows(audits.change_outcomes(customers, changes)) == [
        ("applied", "DELETE", 2, 2),
        ("applied", "INSERT", 1, 1),
        ("applied", "UPDATE", 2, 2),
        ("delete_of_absent", "DELETE", 1, 1),
        ("insert_of_live", "INSERT", 1, 1),
        ("no_key", "DELETE", 1, 0),
        ("no_time", "DELETE", 1, 1),
        ("superseded", "UPDATE", 1, 1),
        ("update_of_absent", "UPDATE", 1, 1),
    ]


def test_forecast_redistributes_tier_with_25_percent_monthly_retention(history):
    forecast = {
        (month, state): count
        for month, state, count in tiers.forecast_tier_distribution(
            history, JUNE, JULY, 5
        ).collect()
    }
    expected = {}
    for month in range(6):
        inflow = (1 - 0.25**month) / 3
        headcounts = {
            "BASIC": 0.25**month,
            "PLUS": 2 + inflow,
            "none": 1 + inflow,
            "gone": 1 + inflow,
        }
        expected |= {(month, state): count for state, count in headcounts.items()}
    assert forecast == pytest.approx(expected)
