"""Reconciliation and data quality audits for ingested orders and CDC events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.history import START_AT
from tillhouse.operators.keyed import greatest_per_key, sum_per_key, union_all
from tillhouse.operators.skew import HotKeys, join_lookup
from tillhouse.operators.timeline import aggregate_preceding
from tillhouse.plans.customer_history import (
    CUSTOMER_CDC_CONFIG,
    changes_to_events,
    snapshot_to_events,
    filter_valid_events,
)
from tillhouse.plans.silver import IS_FULFILLED, IS_VALID, valid_orders
from tillhouse.scratch import stage


def reconcile_layers(orders: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Reconcile typed orders with gold revenue by month, splitting counts and amounts by validity and fulfillment."""
    month = month_start("order_date").alias("month_start")
    flags = F.expr(f"({IS_VALID}) IS TRUE AS valid"), F.expr(
        f"({IS_FULFILLED}) IS TRUE AS fulfilled"
    )
    classified = orders.select(month, *flags, "total_amount")
    gold_revenue = daily_revenue.select(
        month, F.col("Total_Revenue").cast("decimal(38,2)").alias("reported")
    )

    def sum_amount(amount_expr: str, alias: str) -> Column:
        return F.expr(f"double(coalesce(sum({amount_expr}), 0)) AS {alias}")

    return (
        union_all([classified, gold_revenue])
        .groupBy("month_start")
        .agg(
            F.expr("count(valid) AS bronze_rows"),
            F.expr("count_if(NOT valid) AS dropped_rows"),
            F.expr("count_if(valid AND NOT fulfilled) AS unfulfilled_rows"),
            F.expr("count_if(valid AND fulfilled) AS sales_rows"),
            sum_amount(
                "IF(valid AND NOT fulfilled, total_amount, NULL)", "unfulfilled_amount"
            ),
            sum_amount("IF(valid AND fulfilled, total_amount, NULL)", "sales_amount"),
            sum_amount(
                "IF(NOT valid AND fulfilled, total_amount, NULL)", "invalid_amount"
            ),
            sum_amount("reported", "gold_revenue"),
        )
    )


def find_orphan_orders(
    orders: DataFrame, customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Summarize valid orders for each customer ID missing from the snapshot, flagging IDs found in the CDC feed."""
    presence_dfs = [
        feed.filter("customer_id IS NOT NULL").select(
            "customer_id", F.lit(True).alias(flag)
        )
        for flag, feed in (("in_snapshot", customers), ("in_changes", changes))
    ]
    return (
        union_all(
            [
                valid_orders(orders).select(
                    "customer_id", "order_date", "total_amount"
                ),
                *presence_dfs,
            ]
        )
        .groupBy("customer_id")
        .agg(
            F.expr("count(total_amount) AS order_rows"),
            F.expr("double(sum(total_amount)) AS amount_total"),
            F.expr("min(order_date) AS first_order_date"),
            F.expr("max(order_date) AS last_order_date"),
            F.expr("count(in_changes) > 0 AS in_change_feed"),
            F.expr("count(in_snapshot) > 0 AS is_known"),
        )
        .filter("order_rows > 0 AND NOT is_known")
        .drop("is_known")
    )


def price_outliers(orders: DataFrame, factor: int = 3) -> DataFrame:
    """Return valid orders whose unit price differs from ``usual_price`` by a ratio greater than ``factor``.

    ``usual_price`` is the mode of the product's unit prices. Ties are broken by distance to the median price, then by
    lowest price. For an even number of orders, the median is the lower of the two middle values.
    """
    product_orders = valid_orders(orders).filter("product_id IS NOT NULL")
    window = Window.partitionBy("product_id")
    is_upper_half = 2 * F.sum("count").over(window.orderBy("usual_price")) >= F.sum(
        "count"
    ).over(window)
    price_counts = (
        product_orders.groupBy("product_id", F.col("unit_price").alias("usual_price"))
        .count()
        .withColumn("median", F.when(is_upper_half, F.col("usual_price")))
        .withColumn("median", F.min("median").over(window))
    )
    sort_keys = ["count", F.expr("-abs(usual_price - median)"), -F.col("usual_price")]
    modal_prices = stage(
        greatest_per_key(price_counts, ["product_id"], sort_keys).select(
            "product_id", "usual_price"
        )
    )
    facts = product_orders.select(
        "product_id", "order_id", "order_date", "quantity", "unit_price"
    )
    is_outlier = (
        f"unit_price > {factor} * usual_price OR {factor} * unit_price < usual_price"
    )
    return join_lookup(facts, modal_prices, ["product_id"], "inner").filter(is_outlier)


def change_outcomes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Count raw CDC rows by operation and outcome: invalid, superseded, inconsistent with prior state, or applied."""
    cdc_events = changes_to_events(changes)
    events = filter_valid_events(
        union_all(
            [
                snapshot_to_events(customers),
                cdc_events.withColumn("from_feed", F.lit(True)),
            ]
        )
    )
    hot_keys = HotKeys.find(events, CUSTOMER_CDC_CONFIG.keys)
    state = F.struct(START_AT, F.expr(CUSTOMER_CDC_CONFIG.is_upsert).alias("is_live"))
    deduplicated = aggregate_preceding(
        CUSTOMER_CDC_CONFIG.timeline(events, hot_keys),
        hot_keys,
        "before",
        F.max,
        state,
        START_AT,
    )

    # Count every valid row as superseded, then reclassify one row for each event that survives deduplication.
    initial_counts = cdc_events.selectExpr(
        "customer_id",
        "operation",
        f"""CASE WHEN customer_id IS NULL THEN 'no_key' WHEN {START_AT} IS NULL THEN 'no_time'
                 ELSE 'superseded' END AS outcome""",
        "1 AS rows",
    )
    outcome = """CASE WHEN operation = 'INSERT' AND before.is_live THEN 'insert_of_live'
                      WHEN operation = 'UPDATE' AND before.is_live IS NOT TRUE THEN 'update_of_absent'
                      WHEN operation = 'DELETE' AND before.is_live IS NOT TRUE THEN 'delete_of_absent'
                      ELSE 'applied' END"""
    adjustments = deduplicated.filter("from_feed").selectExpr(
        "customer_id",
        "operation",
        f"stack(2, 'superseded', -1, {outcome}, 1) AS (outcome, rows)",
    )
    return (
        sum_per_key(
            initial_counts.unionByName(adjustments),
            ["outcome", "operation", "customer_id"],
            ["rows"],
        )
        .filter("rows > 0")
        .groupBy("outcome", "operation")
        .agg(
            F.sum("rows").alias("change_rows"),
            F.count("customer_id").alias("customer_count"),
        )
    )
