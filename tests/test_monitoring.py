"""Test that audits and monitors detect synthetic data quality issues."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import raw
from tests.compare import rows
from tillhouse.analytics import audits, monitoring, redelivery
from tillhouse.feeds import CHANGES, CUSTOMERS, ORDERS
from tillhouse.plans.silver import clean_orders
from tillhouse.session import create_literal_df

MONDAY = datetime(2025, 3, 3)


def test_weekly_feed_alerts_only_on_its_delivery_weekday(spark):
    weekly_counts = [6, 6, 6, 6, 0, 13, 2, 6]
    landing_times = [
        MONDAY + timedelta(weeks=week)
        for week, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    daily_volume = monitoring.volume_alerts(
        {ORDERS: raw(spark, ORDERS, *({"landed_at": ts} for ts in landing_times))}
    )
    assert daily_volume.count() == 7 * 7 + 1
    assert rows(
        daily_volume.filter("alert IS NOT NULL"),
        "landing_date",
        "row_count",
        "usual_rows",
        "alert",
    ) == [
        (date(2025, 3, 31), 0, 6, "silent"),
        (date(2025, 4, 7), 13, 6, "surge"),
        (date(2025, 4, 14), 2, 6, "drop"),
    ]


def test_drift_is_one_half_when_half_the_values_become_null(spark):
    methods = {
        1: ["card", "cash"],
        2: ["card", "cash"],
        3: ["card", "cash", None, None],
        5: ["voucher"],
    }
    orders = [
        {"payment_method": m, "landed_at": datetime(2025, month, 9)}
        for month in methods
        for m in methods[month]
    ]
    drift = monitoring.compute_value_drift(
        raw(spark, ORDERS, *orders), ["payment_method"]
    )
    assert rows(
        drift, "month_start", "drift", "new_values", "rising_value", "rise"
    ) == [
        (date(2025, 2, 1), 0, 0, "card", 0),
        (date(2025, 3, 1), 0.5, 1, None, 0.5),
    ]


def test_price_outliers_flag_misplaced_decimal_points_but_not_discounts(spark):
    prices = ["30.00", "30.00", "10.00", "0.30", "3000", "0"]
    outliers = audits.price_outliers(
        clean_orders(raw(spark, ORDERS, *({"unit_price": price} for price in prices)))
    )
    assert rows(outliers, "unit_price", "usual_price") == [
        (Decimal("0.30"), 30),
        (3000, 30),
    ]


def test_net_revenue_deduplicates_orders_by_latest_status(spark):
    returned = [
        {"order_id": "O2"},
        {
            "order_id": "O2",
            "order_status": "returned",
            "landed_at": datetime(2025, 4, 1),
        },
    ]
    orders = raw(
        spark, ORDERS, {}, {}, *returned, {"order_id": None}, {"order_id": None}
    )
    assert rows(redelivery.net_revenue(orders)) == [(date(2025, 3, 1), 5, 50, 3, 30)]


def test_stopped_feed_alerts_every_day(spark):
    def build_daily_feed(feed, days: int):
        return raw(
            spark,
            feed,
            *({"landed_at": MONDAY + timedelta(days=day)} for day in range(days))
        )

    feeds = {
        ORDERS: build_daily_feed(ORDERS, 35),
        CHANGES: build_daily_feed(CHANGES, 65),
    }
    alerts = monitoring.volume_alerts(feeds).filter("alert IS NOT NULL")
    assert rows(alerts, "feed", "usual_rows", "alert") == [("orders", 1, "silent")] * 30
    later_alerts = monitoring.volume_alerts(
        feeds, (MONDAY + timedelta(days=67)).date()
    ).filter("alert IS NOT NULL")
    assert rows(later_alerts.groupBy("feed").count()) == [
        ("customer_cdc", 2),
        ("orders", 32),
    ]


def test_usual_price_breaks_frequency_ties_by_distance_to_median(spark):
    prices = ["19.99", "20.49", "21.00", "1999.00"]
    outliers = audits.price_outliers(
        clean_orders(raw(spark, ORDERS, *({"unit_price": price} for price in prices)))
    )
    assert rows(outliers, "unit_price", "usual_price") == [(1999, Decimal("20.49"))]


def test_landing_time_ties_are_ordered_by_status_lifecycle(spark):
    tied = [
        {"order_status": status, "landed_at": MONDAY}
        for status in ("completed", "pending")
    ]
    sequential = [
        {"order_id": "O2", **tied[1]},
        {"order_id": "O2", "landed_at": MONDAY + timedelta(hours=6)},
    ]
    orders = raw(spark, ORDERS, *tied, *sequential)
    assert rows(redelivery.status_changes(orders)) == [
        ("pending", "completed", 2, 1, 6)
    ]
    assert rows(redelivery.net_revenue(orders), "net_sales") == [(2,)]


def test_backlog_ages_open_orders_from_first_landing_until_closed(spark):
    def make_row(
        order_id: str | None, day: int, status: str, price: str = "10"
    ) -> dict:
        return dict(
            order_id=order_id,
            landed_at=MONDAY + timedelta(days=day),
            order_status=status,
            unit_price=price,
        )

    records = [
        make_row("A", 0, "on_hold"),
        make_row("A", 7, "pending"),
        make_row("A", 30, "pending", "3"),
    ]
    records += [
        make_row("A", 32, "shipped"),
        make_row("B", 7, "pending"),
        make_row("B", 8, "pending", "0"),
    ]
    records += [make_row(None, 1, "pending")]
    backlog = redelivery.compute_open_backlog(
        raw(spark, ORDERS, *records), MONDAY.date(), date(2025, 12, 31)
    )
    assert [((day - MONDAY.date()).days, *rest) for day, *rest in rows(backlog)] == [
        (7, "0-7", 2, 20),
        *((age, "8-30", 1, 10) for age in range(8, 30)),
        (30, "8-30", 1, 3),
        (31, "31+", 1, 3),
    ]


def test_out_of_order_check_uses_only_strictly_earlier_landings(spark):
    events = [
        ("2025-03-04", 0),
        ("2025-03-02", 0),
        ("2025-03-03", 1),
        ("2025-03-04", 1),
        ("2025-3-04", 1),
    ]
    orders = raw(
        spark,
        ORDERS,
        *(
            {"order_date": day, "landed_at": MONDAY + timedelta(days=n)}
            for day, n in events
        )
    )
    assert rows(monitoring.lateness(orders, raw(spark, CHANGES)).drop("feed")) == [
        (None, 1, None, 0),
        (-1, 1, 0.25, 0),
        (0, 1, 0.5, 0),
        (1, 2, 1, 1),
    ]


def test_column_profile_counts_code_points_and_breaks_ties_by_smallest_value(spark):
    cities = ["a", "a", "B", "B", " 😀😀", None]
    orders = raw(
        spark, ORDERS, *({"shipping_city": city, "quantity": None} for city in cities)
    )
    profile = monitoring.column_profile({ORDERS: orders}).filter(
        "column_name IN ('quantity', 'shipping_city')"
    )
    assert rows(profile.drop("table_name")) == [
        ("quantity", 6, 6, 0, 0, None, None, 0),
        ("shipping_city", 6, 1, 1, 3, 3, "B", 2),
    ]


def test_duplicate_orders_report_all_but_largest_sale_as_overcounted(spark):
    variants = [
        {},
        {"landed_at": MONDAY},
        {"quantity": "01"},
        {"quantity": "3"},
        {"order_status": "pending"},
    ]
    orders = raw(
        spark, ORDERS, *variants, {"order_id": "once"}, *[{"order_id": None}] * 2
    )
    assert rows(redelivery.duplicate_orders(orders)) == [
        ("O1", 5, 4, datetime(2025, 3, 1, 12), MONDAY, 4, 30)
    ]


def test_orphan_check_requires_exact_id_match_and_never_matches_nulls(spark):
    records = [
        {},
        {"customer_id": "c1"},
        *[{"customer_id": None, "order_date": None}] * 2,
    ]
    customers = raw(spark, CUSTOMERS, {}, {"customer_id": None})
    changes = raw(spark, CHANGES, *records[1:])
    orphans = audits.find_orphan_orders(
        clean_orders(raw(spark, ORDERS, *records)), customers, changes
    )
    assert rows(orphans) == [
        (None, 2, 20, None, None, False),
        ("c1", 1, 10, date(2025, 3, 1), date(2025, 3, 1), True),
    ]


def test_duplicate_files_require_same_records_with_same_counts(spark):
    files = {
        1: ["a", "b"],
        2: ["b", "a"],
        3: ["a", "b", "b"],
        4: ["a", "a", "b"],
        5: [None],
        6: [""],
    }
    records = create_literal_df(
        spark,
        [(file, text) for file in files for text in files[file]],
        "file int, text string",
    )
    assert rows(redelivery.find_duplicate_files(records, "file", ["text"])) == [
        (2, 1, 2)
    ]
