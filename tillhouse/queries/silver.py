"""Queries that publish, validate and maintain silver orders and customers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.operators.keyed import union_all
from tillhouse.operators.quality import RuleViolationError, build_rule_report
from tillhouse.plans import repair, silver, upkeep
from tillhouse.queries.inputs import (
    LAST_QUARTER,
    MID_YEAR,
    TYPED_CUSTOMERS_SQL,
    TYPED_ORDERS_SQL,
    typed_customers,
    typed_orders,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import read_records
from tillhouse.sources.replay import (
    append_bronze_batches,
    split_into_deliveries,
    filter_landed_before,
)
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all typed orders with quality rules in warn-only mode."""
    return silver.publish_orders(
        Warehouse.private(spark), read_records(spark, data_dir, ORDERS), legacy=True
    ).read()


SILVER_ORDERS_SQL = f"WITH {TYPED_ORDERS_SQL} SELECT {', '.join(silver.ORDER_COLUMNS)} FROM typed_orders"


def silver_orders_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed orders whose quantity and price are positive."""
    return silver.publish_orders(
        Warehouse.private(spark), read_records(spark, data_dir, ORDERS)
    ).read()


SILVER_ORDERS_VALIDATED_SQL = f"{SILVER_ORDERS_SQL} WHERE is_valid"


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all standardized customer records as INITIAL CDC events, with quality rules in warn-only mode."""
    raw = read_records(spark, data_dir, CUSTOMERS)
    return silver.publish_customers(Warehouse.private(spark), raw, legacy=True).read()


SILVER_CUSTOMERS_SQL = f"""
WITH {TYPED_CUSTOMERS_SQL}
SELECT customer_id, customer_name, email, signup_date, tier, city, 'true' AS is_active,
       signup_date::VARCHAR AS cdc_timestamp, 'INITIAL' AS operation
FROM typed_customers"""


def silver_customers_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh customers from three cumulative snapshots. A null ID fails the refresh, leaving the table unchanged."""
    warehouse = Warehouse.private(spark)
    raw = read_records(spark, data_dir, CUSTOMERS)
    for snapshot in (
        filter_landed_before(raw, MID_YEAR),
        filter_landed_before(raw, LAST_QUARTER),
        raw,
    ):
        try:
            silver.publish_customers(warehouse, snapshot)
        except RuleViolationError as violation:
            log.warning("%s", violation)
    table = warehouse.table(silver.CUSTOMERS_TABLE)
    return table.read() if table.exists else silver.clean_customers(raw).filter("false")


SILVER_CUSTOMERS_VALIDATED_SQL = f"""
WITH {TYPED_CUSTOMERS_SQL},
refreshes(cutoff) AS (VALUES (TIMESTAMP '{MID_YEAR}'), (TIMESTAMP '{LAST_QUARTER}'), (TIMESTAMP 'infinity')),
passed AS (FROM refreshes WHERE NOT EXISTS (FROM customers_raw WHERE customer_id IS NULL AND landed_at < cutoff))
SELECT * EXCLUDE (landed_at) FROM typed_customers WHERE landed_at < (SELECT max(cutoff) FROM passed)"""


def silver_customers_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebuild silver customers after each bronze append, then read the table with SQL."""
    warehouse = Warehouse.private(spark)
    customers = warehouse.table(silver.CUSTOMERS_TABLE)
    batches = split_into_deliveries(read_records(spark, data_dir, CUSTOMERS), MID_YEAR)
    for bronze_table in append_bronze_batches(warehouse, CUSTOMERS, batches):
        customers.drop()
        silver.publish_customers(warehouse, bronze_table.read(), legacy=True)
    return spark.sql(f"SELECT * FROM {customers.name}")


SILVER_CUSTOMERS_REBUILD_SQL = SILVER_CUSTOMERS_SQL


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store pass and fail counts for all six quality rules without enforcing them."""
    rule_reports = {
        "orders": build_rule_report(typed_orders(spark, data_dir), silver.ORDER_RULES),
        "customers": build_rule_report(
            typed_customers(spark, data_dir), silver.CUSTOMER_RULES
        ),
    }
    report = union_all(
        counts.select(F.lit(dataset).alias("dataset"), "*")
        for dataset, counts in rule_reports.items()
    )
    table = Warehouse.private(spark).table("ops.quality_report")
    return table.replace(
        report, "Passes and failures of every quality rule over all records"
    ).read()


QUALITY_RULE_REPORT_SQL = f"WITH {TYPED_ORDERS_SQL} " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{rule}' AS rule, '{action}' AS action,
               count(*) FILTER ({predicate}) AS passed, count(*) - passed AS failed FROM {table}"""
    for dataset, table, rule, action, predicate in (
        (
            "orders",
            "typed_orders",
            "order_id_is_not_null",
            "warn",
            "order_id IS NOT NULL",
        ),
        (
            "orders",
            "typed_orders",
            "quantity_greater_than_zero",
            "drop",
            "quantity > 0",
        ),
        (
            "orders",
            "typed_orders",
            "unit_price_greater_than_zero",
            "drop",
            "unit_price > 0",
        ),
        (
            "orders",
            "typed_orders",
            "order_date_is_not_null",
            "warn",
            "order_date IS NOT NULL",
        ),
        (
            "customers",
            "customers_raw",
            "customer_id_is_not_null",
            "fail",
            "customer_id IS NOT NULL",
        ),
        ("customers", "customers_raw", "email has @", "warn", "contains(email, '@')"),
    )
)


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid orders, and quarantine each order that violates a rule with its raw values and failed rules."""
    warehouse = Warehouse.private(spark)
    raw = read_records(spark, data_dir, ORDERS)
    quarantine, _ = run_concurrently(
        spark,
        lambda: silver.publish_quarantine(warehouse, raw),
        lambda: silver.publish_orders(warehouse, raw),
    )
    return quarantine.read()


BROKEN_ORDER_RULES_SQL = """[
    IF(order_id IS NULL, 'order_id_is_not_null', NULL),
    IF(quantity > 0, NULL, 'quantity_greater_than_zero'),
    IF(unit_price > 0, NULL, 'unit_price_greater_than_zero'),
    IF(order_date IS NULL, 'order_date_is_not_null', NULL)]"""

ORDERS_QUARANTINE_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT raw.*, array_to_string({BROKEN_ORDER_RULES_SQL}, ',') AS failed_rules, NOT is_valid AS dropped
FROM typed_orders WHERE failed_rules != ''"""


def order_repair_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store repairs for malformed order values, and report the sales, revenue and dates they would recover."""
    repairs = repair.publish_repairs(
        Warehouse.private(spark), read_records(spark, data_dir, ORDERS)
    )
    return repair.summarize_repair_impact(repairs.read())


ORDER_REPAIR_GAINS_SQL = rf"""
WITH mended AS (
    SELECT * REPLACE (
        upper(trim(customer_id, ' ')) AS customer_id, upper(trim(product_id, ' ')) AS product_id,
        lower(trim(order_status, ' ')) AS order_status,
        coalesce(list_position({list(repair.NUMBER_WORDS)}, lower(trim(quantity, ' ')))::TEXT, quantity) AS quantity,
        unit_price.regexp_replace('\p{{Sc}}', '', 'g').regexp_replace('^(\d+),(\d\d?)$', '\1.\2') AS unit_price,
        order_date.regexp_replace('^(\d\d?)/(\d\d?)/(\d{{4}})$', '\3-\2-\1')
                  .regexp_replace('^(\d{{4}})-(\d)-', '\1-0\2-')
                  .regexp_replace('^(\d{{4}}-\d\d)-(\d)$', '\1-0\2') AS order_date), was
    FROM orders_raw was),
repairs AS (
    SELECT *, concat_ws(',', {", ".join(f"IF({c} != was.{c}, '{c}', NULL)" for c in ORDERS.columns)})
           AS repaired_columns
    FROM mended WHERE repaired_columns != '')
FROM (WITH orders_raw AS (SELECT * EXCLUDE (was), 1 AS sign FROM repairs
                          UNION ALL SELECT was.*, repaired_columns, -1 FROM repairs),
      {TYPED_ORDERS_SQL}
      SELECT repaired_columns, count(*) // 2 AS order_rows,
             sum(IF(is_valid AND is_fulfilled, sign, 0))::BIGINT AS sales_gained,
             sum(IF(is_valid AND is_fulfilled, sign * total_amount, 0))::DOUBLE AS revenue_gained,
             sum(IF(order_date IS NULL, 0, sign))::BIGINT AS dates_gained
      FROM typed_orders GROUP BY 1)"""


def orders_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three deliveries into a table, keeping the latest row for each order."""
    warehouse = Warehouse.private(spark)
    for load_id, orders in enumerate(
        split_into_deliveries(
            read_records(spark, data_dir, ORDERS), MID_YEAR, LAST_QUARTER
        )
    ):
        latest_orders = upkeep.upsert_orders(warehouse, orders, load_id)
    return latest_orders


ORDERS_LATEST_UPSERT_SQL = """
FROM orders_raw WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_at DESC, order_status DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
             quantity DESC NULLS LAST, unit_price DESC NULLS LAST, order_date DESC NULLS LAST,
             payment_method DESC NULLS LAST, shipping_city DESC NULLS LAST)"""


def silver_orders_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders by month as of October, backfill late August and September data, and return monthly totals."""
    warehouse = Warehouse.private(spark)
    raw = read_records(spark, data_dir, ORDERS)
    upkeep.publish_orders_by_month(warehouse, filter_landed_before(raw, LAST_QUARTER))
    by_month = (
        upkeep.backfill_months(warehouse, raw, [(2025, 8), (2025, 9)])
        .read()
        .groupBy(*upkeep.MONTH_PARTITION_COLUMNS)
    )
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.sum("total_amount").cast("double").alias("amount_total"),
    )


SILVER_ORDERS_MONTH_BACKFILL_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT order_year, order_month, count(*) AS row_count, sum(total_amount)::DOUBLE AS amount_total
FROM typed_orders WHERE landed_at < '{LAST_QUARTER}' OR (order_year = 2025 AND order_month IN (8, 9))
GROUP BY ALL"""
