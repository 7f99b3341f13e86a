"""Streams neither lose nor repeat rows when a batch comes twice, and late rows revise what is stored."""

import re
from datetime import date, datetime

import pytest

from tests.builders import Interrupted, raw
from tests.compare import rows
from tillhouse.feeds import CHANGES, ORDERS
from tillhouse.operators.merge import PART, touched_by
from tillhouse.plans.customer_history import StoredHistory, changes_to_events
from tillhouse.sources.replay import append_bronze_batches
from tillhouse.streaming import customers, orders, revenue, runner
from tillhouse.streaming.runner import catch_up

MARCH_1 = date(2025, 3, 1)


@pytest.fixture
def run_with_a_stop(spark, warehouse, monkeypatch):
    """Run a job on two deliveries. It stops after storing the second, before its progress is saved, and restarts."""

    def catch_up_and_stop(stream, progress_folder, store, **options):
        def store_and_stop(batch, batch_id):
            store(batch, batch_id)
            raise Interrupted

        catch_up(stream, progress_folder, store_and_stop, **options)

    def run(job, deliveries: dict):
        frames = {
            feed: [raw(spark, feed, *part) for part in parts]
            for feed, parts in deliveries.items()
        }
        arrivals = zip(
            *(
                append_bronze_batches(warehouse, feed, parts)
                for feed, parts in frames.items()
            ),
            strict=True,
        )
        job(*next(arrivals))
        tables = next(arrivals)
        with monkeypatch.context() as patch, pytest.raises(Interrupted):
            patch.setattr(runner, "catch_up", catch_up_and_stop)
            job(*tables)
        return job(*tables)

    return run


def test_daily_revenue_takes_in_late_orders(run_with_a_stop):
    result = run_with_a_stop(
        revenue.update_daily_revenue,
        {ORDERS: [[{}, {"order_date": "2025-12-01"}], [{}]]},
    )
    assert rows(result, "order_date", "Total_Revenue", "order_count") == [
        (MARCH_1, 20, 2),
        (date(2025, 12, 1), 10, 1),
    ]


def test_a_day_closes_at_the_start_of_the_fourth_day_after_it(
    warehouse, run_with_a_stop
):
    last_moment = {"landed_at": datetime(2025, 3, 4, 23, 59, 59)}
    closed = {"landed_at": datetime(2025, 3, 5)}
    result = run_with_a_stop(
        revenue.close_days,
        {ORDERS: [[{}], [last_moment, closed, closed | {"order_date": ""}]]},
    )
    assert rows(result) == [(MARCH_1, 2, 20, 1, 10)]
    assert rows(warehouse.read(revenue.LATE_SALES_TABLE), "order_date") == [
        (None,),
        (MARCH_1,),
    ]


def test_a_late_sale_lifts_a_product_into_the_periods_that_hold_both_its_sales(
    run_with_a_stop,
):
    first = [
        *({"product_id": f"P{n}", "quantity": "3"} for n in range(10)),
        {"product_id": "riser", "quantity": "2"},
    ]
    late = [{"product_id": "riser", "quantity": "2", "order_date": "2025-02-23"}]
    result = run_with_a_stop(revenue.update_trending_products, {ORDERS: [first, late]})
    assert rows(
        result.filter("product_id = 'riser'"), "period_start", "place", "revenue"
    ) == [
        *((date(2025, 2, day), 1, 20) for day in range(17, 23)),
        (date(2025, 2, 23), 1, 40),
    ]
    assert rows(
        result.filter("period_start = '2025-02-23' AND place > 1"),
        "place",
        "product_id",
    ) == [(n + 2, f"P{n}") for n in range(9)]
    assert result.count() == 7 * 10 + 6


def test_only_exact_copies_of_rows_with_an_id_are_dropped(run_with_a_stop):
    swapped = [
        {"customer_id": None, "product_id": "X"},
        {"customer_id": "X", "product_id": None},
    ]
    first = [{}, {}, {"order_id": None}, swapped[0]]
    second = [
        {"landed_at": datetime(2026, 1, 1)},
        {"order_id": None},
        swapped[1],
        swapped[1],
    ]
    result = run_with_a_stop(orders.drop_redeliveries, {ORDERS: [first, second]})
    assert rows(result, "order_id", "customer_id", "product_id") == [
        *[(None, "C1", "P1")] * 2,
        ("O1", None, "X"),
        ("O1", "C1", "P1"),
        ("O1", "X", None),
    ]


@pytest.mark.parametrize("in_first_batch", [1, 2])
def test_rows_with_equal_hashes_are_not_taken_for_copies(
    run_with_a_stop, in_first_batch
):
    # These cities are made up so that their xxHash64 values are equal under any seed.
    cities = [
        f"!!!!~~!!{'x' * 24}!!!~~~!!{'x' * 24}",
        f"!!!!zpOe{'x' * 24}/ga\\j@Xt{'x' * 24}",
    ]
    records = [{"shipping_city": city} for city in cities]
    result = run_with_a_stop(
        orders.drop_redeliveries, {ORDERS: [records[:in_first_batch], records]}
    )
    assert rows(result, "shipping_city") == sorted((city,) for city in cities)


@pytest.mark.parametrize(
    "job",
    [
        customers.emit_segment_upgrades,
        customers.match_orders_after_delete,
        revenue.update_trending_products,
    ],
)
def test_a_small_batch_meets_only_the_stored_rows_of_its_own_keys_and_partitions(
    run_with_a_stop, monkeypatch, job
):
    def watch(*arguments):
        found = touched_by(*arguments)
        met.append(
            (found.count(), found._jdf.queryExecution().executedPlan().toString())
        )
        return found

    met = []
    monkeypatch.setattr(f"{job.__module__}.touched_by", watch)
    first = [
        {"customer_id": f"C{n}", "product_id": f"P{n}", "order_date": f"2025-0{n}-15"}
        for n in range(1, 10)
    ]
    deliveries = {ORDERS: [first, first[:1]]} | (
        {CHANGES: [[{}], [{}]]} if "delete" in job.__name__ else {}
    )
    run_with_a_stop(job, deliveries)
    count, plan = met[-1]
    assert count == 1 and re.search(rf"PartitionFilters: \[[^\]]*{PART}", plan)


def test_a_stream_refuses_to_follow_a_bronze_table_that_was_rebuilt(spark, warehouse):
    (table,) = append_bronze_batches(warehouse, ORDERS, [raw(spark, ORDERS, {})])
    orders.drop_redeliveries(table)
    table.drop()
    with pytest.raises(RuntimeError, match="bronze no longer has"):
        orders.drop_redeliveries(
            *append_bronze_batches(warehouse, ORDERS, [raw(spark, ORDERS, {})])
        )


def test_every_valid_order_is_enriched_once(spark, warehouse, run_with_a_stop):
    StoredHistory(warehouse).merge(
        changes_to_events(raw(spark, CHANGES, {"tier": "plus"}))
    )
    result = run_with_a_stop(
        orders.enrich_orders,
        {ORDERS: [[{"customer_id": None}], [{}, {"quantity": "0"}]]},
    )
    assert rows(result, "customer_id", "tier", "customer_found") == [
        (None, None, False),
        ("C1", "plus", True),
    ]


def test_an_alert_is_judged_on_the_whole_day(run_with_a_stop):
    first = [{"quantity": "0", "unit_price": "0"}]
    second = [{"unit_price": "0"}, *[{}] * 18]
    result = run_with_a_stop(orders.monitor_quality, {ORDERS: [first, second]})
    assert rows(result.filter("failed > 0")) == [
        (MARCH_1, "quantity_greater_than_zero", 20, 1, False),
        (MARCH_1, "unit_price_greater_than_zero", 20, 2, True),
    ]


def test_a_landing_counts_as_one_even_if_two_batches_share_it(run_with_a_stop):
    def order(hour: int, price: int) -> dict:
        return {"landed_at": datetime(2025, 3, 1, hour), "unit_price": str(price)}

    first = [order(1, 1000), order(2, 1)]
    second = [order(2, 3999), order(3, 1), order(4, 9)]
    result = run_with_a_stop(customers.emit_segment_upgrades, {ORDERS: [first, second]})
    assert rows(result, "reached_at", "customer_segment", "running_value") == [
        (datetime(2025, 3, 1, 1), "low_value", 1000),
        (datetime(2025, 3, 1, 2), "medium_value", 5000),
        (datetime(2025, 3, 1, 3), "high_value", 5001),
    ]


def test_a_late_change_joins_two_runs_into_a_burst(run_with_a_stop):
    first = [
        {"cdc_timestamp": f"2025-06-01 {time}"}
        for time in ("10:00:00", "11:00:00", "11:30:01")
    ]
    late = [{"cdc_timestamp": "2025-06-01 10:30:00", "operation": "DELETE"}]
    result = run_with_a_stop(customers.detect_change_bursts, {CHANGES: [first, late]})
    assert rows(result) == [
        ("C1", datetime(2025, 6, 1, 10), datetime(2025, 6, 1, 11), 3, 1)
    ]


def test_orders_and_deletions_match_whichever_arrives_first(run_with_a_stop):
    def delete(moment: str) -> dict:
        return {"operation": "DELETE", "cdc_timestamp": moment}

    ordered = [
        [{"order_date": "2025-06-02"}],
        [{"order_date": "2025-06-08"}, {"order_date": "2025-06-09"}],
    ]
    deleted = [
        [delete("2025-06-02")],
        [delete("2025-06-01"), delete("2025-06-02 18:00:00")],
    ]
    result = run_with_a_stop(
        customers.match_orders_after_delete, {ORDERS: ordered, CHANGES: deleted}
    )
    assert rows(result) == [
        ("C1", date(2025, 6, 1), 2, 20),
        ("C1", date(2025, 6, 2), 2, 20),
    ]


def test_orders_are_not_shuffled_again_for_their_buckets(
    spark, warehouse, configure, shuffled_rows
):
    configure("spark.sql.shuffle.partitions", 9)
    numbered = (
        raw(spark, ORDERS, {})
        .drop("order_id")
        .selectExpr("explode(sequence(1, 100000)) AS order_id", "*")
    )
    (table,) = append_bronze_batches(
        warehouse,
        ORDERS,
        [numbered.withColumn("order_id", numbered.order_id.cast("string"))],
    )
    assert sum(shuffled_rows(lambda: orders.drop_redeliveries(table))) < 1.5 * 100_000
    kept = warehouse.read(orders.DISTINCT_ORDERS_TABLE)
    assert kept.count() == 100_000 and len(kept.inputFiles()) == 9
