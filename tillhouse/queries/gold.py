"""Queries that publish and read the gold reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import gold, validation
from tillhouse.plans.upkeep import IncrementalDailyRevenue
from tillhouse.queries.inputs import (
    HISTORY_SQL,
    LAST_QUARTER,
    RUN_DATE,
    TYPED_ORDERS_SQL,
    history,
    typed_customers,
    typed_orders,
)
from tillhouse.sources.replay import split_into_deliveries
from tillhouse.sources.warehouse import Table, Warehouse


def _publish_daily_revenue(spark: SparkSession, data_dir: str) -> Table:
    report = gold.daily_revenue(typed_orders(spark, data_dir))
    return gold.publish(Warehouse.private(spark), gold.DAILY_REVENUE_TABLE, report)


def _publish_customer_360(spark: SparkSession, data_dir: str) -> Table:
    report = gold.customer_360(
        typed_orders(spark, data_dir), typed_customers(spark, data_dir), RUN_DATE
    )
    return gold.publish(Warehouse.private(spark), gold.CUSTOMER_360_TABLE, report)


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, orders, items and average order value per day, city and payment method, sorted by date."""
    return _publish_daily_revenue(spark, data_dir).read().orderBy(*gold.REVENUE_KEYS)


def daily_revenue_sql(orders_table: str) -> str:
    return f"""
    SELECT order_date, shipping_city, payment_method, sum(total_amount)::DOUBLE AS Total_Revenue,
           count(order_id) AS order_count, sum(quantity)::BIGINT AS total_items_sold,
           Total_Revenue / nullif(order_count, 0) AS average_order_value
    FROM {orders_table} WHERE is_fulfilled GROUP BY order_date, shipping_city, payment_method"""


GOLD_DAILY_REVENUE_SQL = f"WITH {TYPED_ORDERS_SQL} {daily_revenue_sql('typed_orders')} ORDER BY order_date NULLS FIRST"


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lifetime value, order count, recency and segment for all customers, including those with no orders."""
    return _publish_customer_360(spark, data_dir).read()


GOLD_CUSTOMER_360_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT customer_id, (DATE '{RUN_DATE}' - max(order_date))::INT AS days_since_last_order,
       count(order_id) AS total_orders, coalesce(sum(total_amount), 0)::DOUBLE AS lifetime_value,
       CASE WHEN lifetime_value > 5000 THEN 'high_value' WHEN lifetime_value > 1000 THEN 'medium_value'
            WHEN lifetime_value > 0 THEN 'low_value' ELSE 'no_purchases' END AS customer_segment
FROM (SELECT DISTINCT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)
LEFT JOIN valid_orders USING (customer_id) GROUP BY customer_id"""


def gold_customer_360_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the legacy customer report, which uses unfiltered orders and has one row per customer version."""
    report = gold.build_legacy_customer_360(
        typed_orders(spark, data_dir), history(spark, data_dir).versions, RUN_DATE
    )
    return gold.publish(
        Warehouse.private(spark), gold.CUSTOMER_360_TABLE, report
    ).read()


LEGACY_CUSTOMER_REPORT_SQL = f"""
SELECT report.*
FROM (SELECT customer_id, (DATE '{RUN_DATE}' - max(order_date))::INT AS days_since_last_order,
             count(order_id) AS Total_Customer_Orders, sum(total_amount)::DOUBLE AS Lifetime_Value,
             CASE WHEN Lifetime_Value > 5000 THEN 'High Value Customer'
                  WHEN Lifetime_Value > 1000 THEN 'Medium Value Customer'
                  WHEN Lifetime_Value > 0 THEN 'Low Value Customer'
                  ELSE 'No Purchases' END AS Customer_Segmentation
      FROM typed_orders GROUP BY customer_id) report
LEFT JOIN history USING (customer_id)"""

GOLD_CUSTOMER_360_AS_CODED_SQL = (
    f"WITH {TYPED_ORDERS_SQL}, {HISTORY_SQL} {LEGACY_CUSTOMER_REPORT_SQL}"
)


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, quantity, unique buyers and revenue rank for every product sold."""
    report = gold.top_products(typed_orders(spark, data_dir))
    return gold.publish(
        Warehouse.private(spark), gold.TOP_PRODUCTS_TABLE, report
    ).read()


GOLD_TOP_PRODUCTS_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT product_id, sum(total_amount)::DOUBLE AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT customer_id) AS unique_buyers,
       (rank() OVER (ORDER BY sum(total_amount) DESC))::INT AS revenue_rank
FROM sales GROUP BY product_id"""


def gold_top_products_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the legacy product report, whose revenue calculation multiplies by quantity twice."""
    report = gold.build_legacy_top_products(typed_orders(spark, data_dir))
    return gold.publish(
        Warehouse.private(spark), gold.TOP_PRODUCTS_TABLE, report
    ).read()


GOLD_TOP_PRODUCTS_AS_CODED_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT product_id, sum(total_amount * quantity)::DOUBLE AS total_revenue
FROM typed_orders WHERE is_fulfilled GROUP BY product_id"""


def top_revenue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten groups by revenue from the published daily revenue table."""
    return validation.get_top_revenue_groups(
        _publish_daily_revenue(spark, data_dir).warehouse
    )


TOP_REVENUE_GROUPS_SQL = f"""
SELECT (row_number() OVER (ORDER BY Total_Revenue DESC NULLS LAST, order_date NULLS FIRST,
                                    shipping_city NULLS FIRST, payment_method NULLS FIRST))::INT AS place, *
FROM ({GOLD_DAILY_REVENUE_SQL}) QUALIFY place <= 10"""


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment in the published customer report."""
    return validation.count_customers_per_segment(
        _publish_customer_360(spark, data_dir).warehouse
    )


SEGMENT_COUNTS_SQL = f"SELECT customer_segment, count(*) AS customer_count FROM ({GOLD_CUSTOMER_360_SQL}) GROUP BY 1"


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue at the October cutoff, merge orders that landed later, and return the restated figures."""
    revenue = IncrementalDailyRevenue(Warehouse.private(spark))
    initial_batch, incremental_batch = split_into_deliveries(
        typed_orders(spark, data_dir), LAST_QUARTER
    )
    revenue.fold_in(initial_batch, load_id=0)
    revenue.fold_in(incremental_batch, load_id=1)
    return revenue.changes_of(load_id=1).filter(F.col("order_date") < LAST_QUARTER)


DAILY_REVENUE_RESTATEMENT_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT order_date, shipping_city, payment_method, count(*) FILTER (landed_at >= '{LAST_QUARTER}') AS late_rows,
       (sum(total_amount) FILTER (landed_at < '{LAST_QUARTER}'))::DOUBLE AS revenue_before,
       sum(total_amount)::DOUBLE AS revenue_after,
       count(order_id) FILTER (landed_at < '{LAST_QUARTER}') AS order_count_before,
       count(order_id) AS order_count_after
FROM typed_orders WHERE is_fulfilled AND order_date < '{LAST_QUARTER}' GROUP BY ALL HAVING late_rows > 0"""
