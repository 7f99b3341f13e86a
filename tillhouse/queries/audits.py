"""Audit queries for the source feeds and the medallion layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audits, monitoring, redelivery
from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, ORDERS
from tillhouse.plans import gold
from tillhouse.queries.inputs import (
    HISTORY_SQL,
    RUN_DATE,
    TYPED_ORDERS_SQL,
    parse_date_sql,
    parse_timestamp_sql,
    typed_customers,
    typed_orders,
)
from tillhouse.sources.dataset import read_records

FIRST_DAY = date(2025, 1, 1)

PROGRESS_SQL = "coalesce(list_position(['pending', 'shipped', 'completed', 'cancelled', 'returned'], order_status), 0)"
STANDING_FIRST_SQL = ", ".join(
    f"{sort_key} DESC NULLS LAST"
    for sort_key in ("landed_at", PROGRESS_SQL, "order_status", *ORDERS.columns)
)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column: null count, distinct count, maximum length and most frequent value."""
    return monitoring.column_profile(
        {feed: read_records(spark, data_dir, feed) for feed in FEEDS}
    )


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed.raw_table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
               coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
               coalesce(sum(n) FILTER (value != trim(value, ' ')), 0)::BIGINT AS padded_count,
               count(value) AS distinct_count, max(length(value))::INT AS max_length,
               first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
               coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
        FROM (SELECT {column} AS value, count(*) AS n FROM {feed.raw_table} GROUP BY 1)"""
    for feed in FEEDS
    for column in feed.columns
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order row counts and amounts from bronze to gold."""
    orders = typed_orders(spark, data_dir)
    return audits.reconcile_layers(orders, gold.daily_revenue(orders))


LAYER_RECONCILIATION_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT month_start, count(*) AS bronze_rows, count(*) FILTER (NOT is_valid) AS dropped_rows,
       count(*) FILTER (is_valid AND NOT is_fulfilled) AS unfulfilled_rows,
       count(*) FILTER (is_valid AND is_fulfilled) AS sales_rows,
       coalesce(sum(total_amount) FILTER (is_valid AND NOT is_fulfilled), 0)::DOUBLE AS unfulfilled_amount,
       coalesce(sum(total_amount) FILTER (is_valid AND is_fulfilled), 0)::DOUBLE AS sales_amount,
       coalesce(sum(total_amount) FILTER (NOT is_valid AND is_fulfilled), 0)::DOUBLE AS invalid_amount,
       coalesce(sum(total_amount) FILTER (is_fulfilled), 0)::DOUBLE AS gold_revenue
FROM typed_orders GROUP BY month_start"""


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs and the revenue that the reports overcount for them."""
    return redelivery.duplicate_orders(read_records(spark, data_dir, ORDERS))


DUPLICATE_ORDER_AUDIT_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT order_id, count(*) AS row_count,
       count(DISTINCT [{", ".join(f"raw.{column}" for column in ORDERS.columns)}]) AS variant_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(sale) AS sales_rows,
       coalesce(sum(sale) - max(sale), 0)::DOUBLE AS overcounted_revenue
FROM (SELECT *, IF(is_valid AND is_fulfilled, total_amount, NULL) AS sale FROM typed_orders)
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily gross sales with net sales after deduplicating each order to its latest status."""
    return redelivery.net_revenue(read_records(spark, data_dir, ORDERS))


NET_DAILY_REVENUE_SQL = f"""
WITH standing AS (
    FROM orders_raw
    QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY {STANDING_FIRST_SQL}) = 1),
gross AS (WITH {TYPED_ORDERS_SQL} SELECT order_date, count(*) AS n, sum(total_amount) AS amount FROM sales GROUP BY 1),
net AS (WITH orders_raw AS (FROM standing), {TYPED_ORDERS_SQL}
        SELECT order_date, count(*) AS n, sum(total_amount) AS amount FROM sales GROUP BY 1)
SELECT gross.order_date, gross.n AS gross_sales, gross.amount::DOUBLE AS gross_revenue,
       coalesce(net.n, 0) AS net_sales, coalesce(net.amount, 0)::DOUBLE AS net_revenue
FROM gross LEFT JOIN net ON gross.order_date IS NOT DISTINCT FROM net.order_date"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of pending orders by age band."""
    return redelivery.compute_open_backlog(
        read_records(spark, data_dir, ORDERS), FIRST_DAY, RUN_DATE
    )


OPEN_ORDER_BACKLOG_SQL = f"""
WITH known AS (
    SELECT *, unnest(generate_series(
                  greatest(landed_at::DATE, DATE '{FIRST_DAY}'), DATE '{RUN_DATE}', INTERVAL 1 DAY))::DATE AS day
    FROM orders_raw WHERE order_id IN (SELECT order_id FROM orders_raw WHERE order_status = 'pending')),
standing AS (
    SELECT *, day - min(landed_at::DATE) OVER (PARTITION BY order_id, day) AS age FROM known
    QUALIFY row_number() OVER (PARTITION BY order_id, day ORDER BY {STANDING_FIRST_SQL}) = 1)
SELECT day AS backlog_date, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_band,
       count(*) AS open_orders, sum(total_amount)::DOUBLE AS open_amount
FROM (WITH orders_raw AS (FROM standing), {TYPED_ORDERS_SQL} FROM valid_orders)
WHERE order_status = 'pending' GROUP BY ALL"""


def order_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that pass validation but whose unit price is an outlier for the product."""
    return audits.price_outliers(typed_orders(spark, data_dir))


ORDER_PRICE_OUTLIERS_SQL = f"""
WITH {TYPED_ORDERS_SQL},
medians AS (SELECT product_id, quantile_disc(unit_price, 0.5) AS middle FROM valid_orders GROUP BY 1),
usual AS (
    SELECT product_id, unit_price AS usual_price FROM valid_orders JOIN medians USING (product_id) GROUP BY 1, 2, middle
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id ORDER BY -count(*), abs(unit_price - middle), unit_price))
SELECT product_id, order_id, order_date, quantity, unit_price, usual_price
FROM valid_orders JOIN usual USING (product_id) WHERE unit_price > 3 * usual_price OR 3 * unit_price < usual_price"""


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions of redelivered orders, with the mean time since the previous record."""
    return redelivery.status_changes(read_records(spark, data_dir, ORDERS))


ORDER_STATUS_CHANGES_SQL = f"""
SELECT from_status, to_status, count(*) AS change_count, count(*) FILTER (together) AS same_landing_count,
       avg(seconds) FILTER (NOT together) / 3600 AS mean_hours
FROM (SELECT lag(order_status) OVER w AS from_status, order_status AS to_status,
             lag(landed_at) OVER w = landed_at AS together,
             date_sub('second', lag(landed_at) OVER w, landed_at) AS seconds
      FROM orders_raw WHERE order_id IS NOT NULL AND order_status IS NOT NULL
      WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, {PROGRESS_SQL}, order_status))
WHERE from_status != to_status GROUP BY ALL"""


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orphan orders, which the customer report omits because their customer is not in the snapshot."""
    customers, changes = (
        read_records(spark, data_dir, feed) for feed in (CUSTOMERS, CHANGES)
    )
    return audits.find_orphan_orders(typed_orders(spark, data_dir), customers, changes)


ORDERS_WITHOUT_CUSTOMER_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT customer_id, count(*) AS order_rows, sum(total_amount)::DOUBLE AS amount_total,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       coalesce(customer_id IN (SELECT customer_id FROM customer_cdc_raw), false) AS in_change_feed
FROM valid_orders ANTI JOIN customers_raw USING (customer_id) GROUP BY customer_id"""


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CDC events by outcome: applied, invalid, superseded in a tie, or inconsistent with customer state."""
    return audits.change_outcomes(
        typed_customers(spark, data_dir), read_records(spark, data_dir, CHANGES)
    )


CHANGE_SEQUENCE_AUDIT_SQL = f"""
WITH {HISTORY_SQL},
states AS (
    SELECT customer_id, __START_AT,
           lag(operation IS DISTINCT FROM 'DELETE', 1, false)
               OVER (PARTITION BY customer_id ORDER BY __START_AT) AS live
    FROM winners)
SELECT CASE WHEN customer_id IS NULL THEN 'no_key' WHEN __START_AT IS NULL THEN 'no_time'
            WHEN NOT wins THEN 'superseded' WHEN operation = 'INSERT' AND live THEN 'insert_of_live'
            WHEN operation = 'UPDATE' AND NOT live THEN 'update_of_absent'
            WHEN operation = 'DELETE' AND NOT live THEN 'delete_of_absent' ELSE 'applied' END AS outcome,
       operation, count(*) AS change_rows, count(DISTINCT customer_id) AS customer_count
FROM ranked_events LEFT JOIN states USING (customer_id, __START_AT) WHERE from_feed GROUP BY 1, 2"""


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-order row counts for the order and customer CDC feeds."""
    return monitoring.lateness(
        read_records(spark, data_dir, ORDERS), read_records(spark, data_dir, CHANGES)
    )


FEED_LATENESS_REPORT_SQL = f"""
WITH arrivals AS (
    SELECT 'orders' AS feed, customer_id, landed_at, ({parse_date_sql("order_date")})::TIMESTAMP AS happened FROM orders_raw
    UNION ALL
    SELECT 'customer_cdc', customer_id, landed_at, {parse_timestamp_sql("cdc_timestamp")} FROM customer_cdc_raw),
compared AS (
    SELECT *, max(happened) OVER (PARTITION BY feed, customer_id ORDER BY landed_at
                                  GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM arrivals),
delays AS (
    SELECT feed, (landed_at::DATE - happened::DATE)::INT AS delay_days, count(*) AS row_count,
           count(*) FILTER (customer_id IS NOT NULL AND latest_before > happened) AS out_of_order_rows
    FROM compared GROUP BY 1, 2)
SELECT feed, delay_days, row_count,
       (SELECT sum(row_count) FILTER (o.delay_days <= d.delay_days) / sum(row_count)
        FROM delays o WHERE o.feed = d.feed AND o.delay_days IS NOT NULL) AS share_within,
       out_of_order_rows
FROM delays d"""


def feed_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and landing date, flagging days with no data or a volume far from the baseline."""
    return monitoring.volume_alerts(
        {feed: read_records(spark, data_dir, feed) for feed in FEEDS}
    )


LANDING_DAYS_SQL = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, landed_at::DATE AS landing_date, count(*) AS n FROM {feed.raw_table} GROUP BY 2"
    for feed in FEEDS
)

FEED_VOLUME_ALERTS_SQL = f"""
WITH landings AS ({LANDING_DAYS_SQL}),
days AS (
    SELECT feed, landing_date, coalesce(n, 0) AS row_count, greatest(landing_date - last - 1, 0) // 7 AS weeks_dead
    FROM (SELECT feed, max(landing_date) AS last, unnest(generate_series(
                     min(landing_date), (SELECT max(landing_date) FROM landings), INTERVAL 1 DAY))::DATE AS landing_date
          FROM landings GROUP BY feed)
    LEFT JOIN landings USING (feed, landing_date)),
compared AS (
    SELECT d.feed, d.landing_date, d.row_count, IF(count(e.feed) = 4, median(e.row_count), NULL) AS usual_rows
    FROM days d
    LEFT JOIN days e ON e.feed = d.feed AND d.landing_date - e.landing_date - 7 * d.weeks_dead IN (7, 14, 21, 28)
    GROUP BY 1, 2, 3)
SELECT *, IF(usual_rows > 0, CASE WHEN row_count = 0 THEN 'silent' WHEN 2 * row_count < usual_rows THEN 'drop'
                                  WHEN row_count > 2 * usual_rows THEN 'surge' END, NULL) AS alert
FROM compared"""


def order_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in order status, payment method and shipping city."""
    return monitoring.compute_value_drift(
        read_records(spark, data_dir, ORDERS), monitoring.ORDER_CATEGORICAL_COLUMNS
    )


ORDER_FEED_DRIFT_SQL = """
WITH shares AS (
    SELECT date_trunc('month', landed_at)::DATE AS month_start, column_name, [value] AS boxed,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start, column_name) AS share
    FROM orders_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_status, payment_method, shipping_city))
    GROUP BY month_start, column_name, value),
earlier AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, column_name, boxed, share AS was FROM shares),
moves AS (
    SELECT *, coalesce(share, 0) - coalesce(was, 0) AS gain
    FROM shares FULL JOIN earlier USING (month_start, column_name, boxed))
SELECT month_start, column_name, sum(abs(gain)) / 2 AS drift, count(*) - count(was) AS new_values,
       first(boxed[1] ORDER BY gain DESC, boxed[1] NULLS FIRST) AS rising_value, max(gain) AS rise
FROM moves GROUP BY 1, 2 HAVING count(share) > 0 AND count(was) > 0"""
