"""Queries that replay the feeds through the streaming jobs.

Each feed is appended to its bronze table in three batches. After each batch, the job resumes from its saved
progress, processes the new data and stops. All records are replayed, pruned to the columns the job reads.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CHANGES, ORDERS, Feed
from tillhouse.queries.gold import GOLD_DAILY_REVENUE_SQL
from tillhouse.queries.inputs import (
    HISTORY_SQL,
    LAST_QUARTER,
    MID_YEAR,
    TYPED_ORDERS_SQL,
    parse_timestamp_sql,
    publish_history,
)
from tillhouse.queries.silver import BROKEN_ORDER_RULES_SQL
from tillhouse.sources.dataset import read_records
from tillhouse.sources.replay import append_bronze_batches, split_into_deliveries
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import customers, orders, revenue


def _replay_deliveries(
    warehouse: Warehouse, data_dir: str, job: Callable[..., DataFrame], *feeds: Feed
) -> DataFrame:
    """Run ``job`` on the feeds' bronze tables after each delivery, and return its last result."""
    records_by_feed = {
        feed: read_records(warehouse.spark, data_dir, feed) for feed in feeds
    }
    batch_iterators = [
        append_bronze_batches(
            warehouse,
            feed,
            split_into_deliveries(records_by_feed[feed], MID_YEAR, LAST_QUARTER),
        )
        for feed in feeds
    ]
    for tables in zip(*batch_iterators, strict=True):
        result = job(*tables)
    return result


def _build_orders_feed(*columns: str) -> Feed:
    return dataclasses.replace(
        ORDERS, columns=(*columns, "quantity", "unit_price", "order_date")
    )


CHANGE_TIMES_FEED = dataclasses.replace(
    CHANGES, columns=("cdc_timestamp", "operation", "customer_id")
)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue from the order stream, with no cutoff for late-arriving orders."""
    feed = _build_orders_feed(
        "order_id", "order_status", "shipping_city", "payment_method"
    )
    return _replay_deliveries(
        Warehouse.private(spark), data_dir, revenue.update_daily_revenue, feed
    )


STREAM_DAILY_REVENUE_SQL = GOLD_DAILY_REVENUE_SQL


def stream_revenue_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each day's revenue three days after the day ends, and report late-arriving sales separately."""
    return _replay_deliveries(
        Warehouse.private(spark), data_dir, revenue.close_days, ORDERS
    )


STREAM_REVENUE_DAY_CLOSE_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT order_date, count(*) FILTER (on_time) AS on_time_rows,
       coalesce(sum(total_amount) FILTER (on_time), 0)::DOUBLE AS on_time_revenue,
       count(*) FILTER (NOT on_time) AS late_rows,
       coalesce(sum(total_amount) FILTER (NOT on_time), 0)::DOUBLE AS late_revenue
FROM (SELECT *, landed_at < order_date + INTERVAL 4 DAY AS on_time FROM sales)
WHERE order_date IS NOT NULL GROUP BY order_date"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten products by revenue for each seven-day sliding window."""
    feed = _build_orders_feed("product_id", "order_status")
    return _replay_deliveries(
        Warehouse.private(spark), data_dir, revenue.update_trending_products, feed
    )


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY sum(total_amount) DESC, product_id))::INT AS place,
       product_id, sum(total_amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS items_sold
FROM (SELECT product_id, total_amount, quantity, order_date - unnest(range(7))::INT AS period_start FROM sales)
WHERE period_start IS NOT NULL AND product_id IS NOT NULL GROUP BY period_start, product_id QUALIFY place <= 10"""


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered order rows in the stream while preserving order updates."""
    return _replay_deliveries(
        Warehouse.private(spark), data_dir, orders.drop_redeliveries, ORDERS
    )


STREAM_ORDER_DEDUP_SQL = """
SELECT DISTINCT * EXCLUDE (landed_at) FROM orders_raw WHERE order_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (landed_at) FROM orders_raw WHERE order_id IS NULL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor order data quality rules per landing date, and alert when a failure rate exceeds the threshold."""
    return _replay_deliveries(
        Warehouse.private(spark),
        data_dir,
        orders.monitor_quality,
        _build_orders_feed("order_id"),
    )


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT landing_date, rule, count(*) AS row_count, count(broken) AS failed, 20 * failed > row_count AS alert
FROM (SELECT landed_at::DATE AS landing_date, unnest({BROKEN_ORDER_RULES_SQL}) AS broken,
             unnest(['order_id_is_not_null', 'quantity_greater_than_zero', 'unit_price_greater_than_zero',
                     'order_date_is_not_null']) AS rule
      FROM typed_orders)
GROUP BY landing_date, rule"""


def stream_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid order in the stream with the customer's current tier and city."""
    warehouse = Warehouse.private(spark)
    publish_history(warehouse, data_dir)
    return _replay_deliveries(
        warehouse,
        data_dir,
        orders.enrich_orders,
        _build_orders_feed("order_id", "customer_id"),
    )


STREAM_ORDERS_ENRICHED_SQL = f"""
WITH {TYPED_ORDERS_SQL}, {HISTORY_SQL}
SELECT order_id, customer_id, order_date, total_amount, tier, city, __START_AT IS NOT NULL AS customer_found
FROM valid_orders LEFT JOIN (FROM history WHERE __END_AT IS NULL) USING (customer_id)"""


def stream_segment_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event when a customer's cumulative order value first reaches a higher segment."""
    return _replay_deliveries(
        Warehouse.private(spark),
        data_dir,
        customers.emit_segment_upgrades,
        _build_orders_feed("customer_id"),
    )


STREAM_SEGMENT_UPGRADES_SQL = f"""
WITH {TYPED_ORDERS_SQL},
running AS (
    SELECT customer_id, landed_at, sum(total_amount) OVER (PARTITION BY customer_id ORDER BY landed_at) AS worth
    FROM valid_orders WHERE customer_id IS NOT NULL),
segments(customer_segment, bound) AS (VALUES ('low_value', 0), ('medium_value', 1000), ('high_value', 5000))
SELECT customer_id, customer_segment, min(landed_at) AS reached_at, arg_min(worth, landed_at)::DOUBLE AS running_value
FROM running JOIN segments ON worth > bound GROUP BY 1, 2"""


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of changes to one customer, which may indicate a faulty source or a compromised account."""
    return _replay_deliveries(
        Warehouse.private(spark),
        data_dir,
        customers.detect_change_bursts,
        CHANGE_TIMES_FEED,
    )


TIMED_CHANGES_SQL = f"""
timed_changes AS (
    SELECT customer_id, operation, {parse_timestamp_sql("cdc_timestamp")} AS moment
    FROM customer_cdc_raw WHERE customer_id IS NOT NULL AND moment IS NOT NULL)"""

STREAM_CHANGE_BURSTS_SQL = f"""
WITH {TIMED_CHANGES_SQL},
marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) + INTERVAL 30 MINUTE AS opens
    FROM timed_changes),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY moment) AS burst FROM marked)
SELECT customer_id, min(moment) AS burst_start, max(moment) AS burst_end, count(*) AS change_rows,
       count(*) FILTER (operation = 'DELETE') AS delete_rows
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 3"""


def stream_orders_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and CDC streams to find orders placed in the week after their customer was deleted."""
    feeds = _build_orders_feed("customer_id"), CHANGE_TIMES_FEED
    return _replay_deliveries(
        Warehouse.private(spark), data_dir, customers.match_orders_after_delete, *feeds
    )


STREAM_ORDERS_AFTER_DELETE_SQL = f"""
WITH {TYPED_ORDERS_SQL}, {TIMED_CHANGES_SQL}
SELECT customer_id, delete_date, count(*) AS order_rows, sum(total_amount)::DOUBLE AS amount_total
FROM (SELECT DISTINCT customer_id, moment::DATE AS delete_date FROM timed_changes WHERE operation = 'DELETE')
JOIN typed_orders USING (customer_id) WHERE order_date - delete_date BETWEEN 1 AND 7 GROUP BY 1, 2"""
