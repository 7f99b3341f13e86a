"""Edge case tests for the revenue, product and customer reports, with hand-computed expected values."""

from datetime import date

import pytest

from tests.builders import raw
from tests.compare import rows
from tillhouse.analytics import customers, products, revenue
from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.plans import gold, validation
from tillhouse.plans.silver import clean_customers, clean_orders
from tillhouse.queries.gold import gold_daily_revenue


@pytest.fixture
def orders(spark):
    """Return a factory that builds typed orders from space-separated column names and row tuples."""

    def build(columns: str, *records: tuple):
        string_rows = (
            [value if value is None else str(value) for value in row] for row in records
        )
        return clean_orders(
            raw(
                spark,
                ORDERS,
                *(dict(zip(columns.split(), row, strict=True)) for row in string_rows),
            )
        )

    return build


def make_snapshot_df(spark, *signups: tuple):
    return clean_customers(
        raw(
            spark,
            CUSTOMERS,
            *(
                {"customer_id": customer_id, "signup_date": day}
                for customer_id, day in signups
            ),
        )
    )


def test_rollup_depth_distinguishes_subtotals_from_null_groups(orders):
    orders_df = orders(
        "order_id customer_id shipping_city",
        ("O1", "C1", "A"),
        (None, "C1", None),
        ("O2", None, None),
    )
    totals = revenue.revenue_rollup(orders_df).filter("depth IN (0, 2, 3)")
    assert rows(
        totals,
        "depth",
        "order_month",
        "shipping_city",
        "revenue",
        "order_count",
        "items_sold",
        "buyers",
    ) == [
        (0, None, None, 30, 2, 3, 1),
        (2, 3, None, 30, 2, 3, 1),
        (3, 3, None, 20, 1, 2, 1),
        (3, 3, "A", 10, 1, 1, 1),
    ]


def test_revenue_trend_windows_use_calendar_days_not_rows(orders):
    orders_df = orders(
        "order_date unit_price",
        ("2025-02-24", 4),
        ("2025-03-02", 1),
        ("2025-03-03", 2),
        (None, 99),
    )
    assert rows(revenue.revenue_trend(orders_df).drop("shipping_city")) == [
        (date(2025, 2, 24), 4, 4, 4, None),
        (date(2025, 3, 2), 1, 5, 1, None),
        (date(2025, 3, 3), 2, 3, 3, 0.5),
    ]


def test_anomalies_exceed_six_median_absolute_deviations_with_even_day_count(orders):
    # The median is 100 and the absolute deviations are 1, 1, 3, 3, 18 and 19.
    varied = [
        (None, f"2025-03-0{day}", price)
        for day, price in enumerate([81, 97, 99, 101, 103, 118], 1)
    ]
    flat = [("A", f"2025-03-0{day}", price) for day, price in enumerate([5, 5, 900], 1)]
    result = revenue.find_anomalous_days(
        orders("shipping_city order_date unit_price", *varied, *flat)
    )
    assert rows(result) == [(None, date(2025, 3, 1), 81, 100, 3)]


def test_top_products_include_ties_at_rank_three(orders):
    prices = {"P1": 40, "P2": 25, "P3": 15, "P4": 15, "P5": 5, None: 900}
    result = products.top_products_by_city_and_month(
        orders("product_id unit_price", *prices.items())
    )
    assert rows(result, "product_id", "revenue_rank", "revenue_share") == [
        ("P1", 1, 0.4),
        ("P2", 2, 0.25),
        ("P3", 3, 0.15),
        ("P4", 3, 0.15),
    ]


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(orders):
    prices = {"a": 40, "B": 40, "c": 15, "d": 5, None: 900}
    assert rows(
        products.abc_classes(orders("product_id unit_price", *prices.items()))
    ) == [
        ("B", 40, 1, 0.4, "A"),
        ("a", 40, 2, 0.8, "A"),
        ("c", 15, 3, 0.95, "B"),
        ("d", 5, 4, 1, "C"),
    ]


def test_status_rates_match_statuses_exactly(orders):
    statuses = [
        "completed",
        "shipped",
        "shipped",
        "returned",
        "cancelled",
        "Returned",
        None,
    ]
    df = orders(
        "product_id order_status",
        *(("P1", status) for status in statuses),
        (None, "pending"),
    )
    assert rows(products.status_rates(df)) == [
        (None, 0, 0, 1, 0, 0, 0, None, 0),
        ("P1", 1, 2, 0, 1, 1, 2, 0.25, 20),
    ]


def test_also_bought_counts_distinct_buyers_and_breaks_ties_by_lowest_id(orders):
    baskets = {"C1": "aabc", "C2": "abd", "C3": "d", None: "cccc"}
    orders_df = orders(
        "customer_id product_id",
        *((buyer, item) for buyer, items in baskets.items() for item in items),
    )
    result = products.also_bought(orders_df, bestsellers=1, companions=2)
    assert rows(result) == [("a", "b", 1, 2, 1.5), ("a", "c", 2, 1, 1.5)]


def test_cohorts_use_earliest_signup_month_and_include_non_buyers(spark, orders):
    customers_df = make_snapshot_df(
        spark,
        ("C1", "2025-03-31"),
        ("C1", "2025-05-01"),
        ("C2", "2025-03-01"),
        ("C3", "2025-02-30"),
    )
    orders_df = orders(
        "customer_id order_date",
        ("C1", "2025-02-28"),
        *[("C1", "2025-04-01")] * 2,
        ("C3", "2025-04-01"),
    )
    march = date(2025, 3, 1)
    assert rows(customers.cohort_retention(orders_df, customers_df)) == [
        (march, -1, 2, 1, 0.5, 10),
        (march, 1, 2, 1, 0.5, 20),
    ]


def test_equal_rfm_metrics_get_equal_scores(orders):
    records = [
        ("A", "2025-03-01", 10),
        ("B", "2025-03-01", 20),
        ("C", "2025-03-05", 10),
        ("C", "2025-03-12", 10),
    ]
    scores = customers.rfm_scores(
        orders("customer_id order_date unit_price", *records), date(2025, 3, 11)
    )
    assert rows(scores) == [
        ("A", 10, 1, 10, 1, 1, 1),
        ("B", 10, 1, 20, 1, 1, 2),
        ("C", -1, 2, 20, 4, 4, 2),
    ]


def test_starting_segment_uses_orders_before_month_start(spark, orders):
    orders_df = orders(
        "order_date unit_price",
        ("2024-12-31", 1000),
        ("2025-02-01", 0.01),
        (None, 9000),
    )
    transitions = customers.segment_migration(
        orders_df,
        make_snapshot_df(spark, ("C1", None), ("C2", None), ("C2", None)),
        2025,
    )
    assert rows(transitions.filter("month_start <= '2025-02-01'")) == [
        (date(2025, 1, 1), "low_value", "low_value", 1),
        (date(2025, 1, 1), "no_purchases", "no_purchases", 1),
        (date(2025, 2, 1), "low_value", "medium_value", 1),
        (date(2025, 2, 1), "no_purchases", "no_purchases", 1),
    ]
    assert transitions.count() == 24


def test_lapsed_buyers_is_null_for_incomplete_month(orders):
    order_dates = {
        "A": ["2025-01-05", "2025-02-05"],
        "B": ["2025-01-05", "2025-03-05", "2026-12-05"],
    }
    orders_df = orders(
        "customer_id order_date",
        *((buyer, day) for buyer, days in order_dates.items() for day in days),
    )
    assert rows(customers.buyer_growth(orders_df, date(2025, 3, 31))) == [
        (date(2025, 1, 1), 2, 2, 0, 0, 0),
        (date(2025, 2, 1), 1, 0, 1, 0, 1),
        (date(2025, 3, 1), 1, 0, 0, 1, None),
    ]


def test_top_revenue_groups_sort_null_keys_first_and_null_revenue_last(
    warehouse, orders
):
    records = [
        ("a", 5),
        ("B", 5),
        (None, 5),
        ("unpriced", None),
        ("refund", -1),
        ("best", 6),
    ]
    gold.publish(
        warehouse,
        gold.DAILY_REVENUE_TABLE,
        gold.daily_revenue(orders("shipping_city unit_price", *records)),
    )
    cities = ["best", None, "B", "a", "refund"]
    assert rows(
        validation.get_top_revenue_groups(warehouse, 5), "place", "shipping_city"
    ) == list(enumerate(cities, 1))


def test_segment_upper_bound_is_inclusive(spark, warehouse, orders):
    orders_df = orders(
        "customer_id unit_price",
        ("A", 1000),
        ("B", 1000.01),
        ("C", 5000),
        ("D", 5000.01),
        ("unlisted", 1),
    )
    customers_df = make_snapshot_df(
        spark, *((customer_id, None) for customer_id in [*"ABCDEE", None])
    )
    gold.publish(
        warehouse, gold.CUSTOMER_360_TABLE, gold.customer_360(orders_df, customers_df)
    )
    expected = [
        ("high_value", 1),
        ("low_value", 1),
        ("medium_value", 2),
        ("no_purchases", 1),
    ]
    assert rows(validation.count_customers_per_segment(warehouse)) == expected


def test_daily_revenue_is_sorted_by_date_nulls_first(spark, odd_data):
    days = [row.order_date for row in gold_daily_revenue(spark, odd_data).collect()]
    assert days[0] is None and days == sorted(days, key=lambda day: day or date.min)


def test_rollup_does_not_shuffle_buyers_once_per_level(
    orders, as_on_a_cluster, shuffled_rows
):
    guest_orders = [("guest", city) for city in "AB" * 250]
    orders_df = orders(
        "customer_id shipping_city",
        *((f"C{i}", "A") for i in range(1_000)),
        *guest_orders,
    )

    def run_rollup():
        totals = rows(
            revenue.revenue_rollup(orders_df).filter("depth IN (0, 3)"),
            "depth",
            "order_count",
            "buyers",
        )
        assert totals == [(0, 1_500, 1_001), (3, 250, 1), (3, 1_250, 1_001)]

    assert max(shuffled_rows(run_rollup)) < 1_200
