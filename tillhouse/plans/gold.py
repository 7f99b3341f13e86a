"""Gold layer: daily revenue, customer value and product ranking reports built from typed orders.

Each report is built in two steps: exact aggregates, which can be persisted and updated incrementally, then the
published metrics. Monetary amounts are summed as decimals and cast to double only in the second step. The legacy
reports reproduce the first-generation reports, including their bugs, for users who need matching results.
"""

from __future__ import annotations

import dataclasses
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import days_before
from tillhouse.functions.segments import assign_segment
from tillhouse.operators.increments import Totals
from tillhouse.operators.keyed import union_all
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.skew import repeat_rows
from tillhouse.plans.silver import IS_FULFILLED, IS_SALE, IS_VALID
from tillhouse.sources.warehouse import Table, Warehouse

DAILY_REVENUE_TABLE = "gold.daily_revenue"
CUSTOMER_360_TABLE = "gold.customer_360"
TOP_PRODUCTS_TABLE = "gold.top_products"

COMMENTS = {
    DAILY_REVENUE_TABLE: "Revenue, orders and items of fulfilled orders per day, city and payment method",
    CUSTOMER_360_TABLE: "Lifetime value, orders, recency and value segment per customer",
    TOP_PRODUCTS_TABLE: "Revenue per product",
}

REVENUE_KEYS = ("order_date", "shipping_city", "payment_method")
DAILY_REVENUE_SCHEMA = """order_date date, shipping_city string, payment_method string, Total_Revenue double,
    order_count bigint, total_items_sold bigint, average_order_value double"""

# Count every row with a non-null order ID, including duplicates.
ORDER_COUNT_EXPR = "IF(order_id IS NULL, 0, 1)"

REVENUE_TOTALS = Totals(
    keys=REVENUE_KEYS,
    condition=IS_FULFILLED,
    sums={
        "_revenue": "total_amount",
        "order_count": ORDER_COUNT_EXPR,
        "total_items_sold": "quantity",
    },
)
CUSTOMER_TOTALS = Totals(
    keys=("customer_id",),
    condition=IS_VALID,
    sums={"value": "total_amount", "orders": ORDER_COUNT_EXPR},
    maxima={"last_order_date": "order_date"},
)
PURCHASE_TOTALS = Totals(
    keys=("product_id", "customer_id"),
    condition=IS_SALE,
    sums={"revenue": "total_amount", "items": "quantity"},
)
LEGACY_CUSTOMER_TOTALS = dataclasses.replace(CUSTOMER_TOTALS, condition="true")
LEGACY_PRODUCT_TOTALS = Totals(
    keys=("product_id",),
    condition=IS_FULFILLED,
    sums={"total_revenue": "total_amount * quantity"},
)


def publish(warehouse: Warehouse, table_name: str, report_df: DataFrame) -> Table:
    """Overwrite one of the three gold tables."""
    return warehouse.table(table_name).replace(report_df, COMMENTS[table_name])


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue, order and item counts, and average value of fulfilled orders by day, city and payment method."""
    return revenue_figures(REVENUE_TOTALS.of(orders))


def revenue_figures(totals: DataFrame, *keep: str) -> DataFrame:
    """Compute the ``daily_revenue`` metrics from ``REVENUE_TOTALS``, appending the passthrough columns in ``keep``."""
    return totals.selectExpr(
        *REVENUE_KEYS,
        "double(_revenue) AS Total_Revenue",
        "order_count",
        "total_items_sold",
        "try_divide(double(_revenue), order_count) AS average_order_value",
        *keep,
    )


def customer_360(
    orders: DataFrame, customers: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Summarize valid orders of any status per customer, including non-buyers. ``run_date`` defaults to today."""
    return customer_figures(CUSTOMER_TOTALS.terms(orders), customers, run_date)


def customer_figures(
    totals: DataFrame, customers: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute the ``customer_360`` metrics from ``CUSTOMER_TOTALS`` or their unaggregated terms."""
    customer_totals = _with_customer_row_counts(totals, customers).filter(
        "listings > 0"
    )
    lifetime_value = F.coalesce("value", F.lit(0))
    return customer_totals.select(
        "customer_id",
        days_before(run_date, "last_order_date").alias("days_since_last_order"),
        F.coalesce("orders", F.lit(0)).alias("total_orders"),
        lifetime_value.cast("double").alias("lifetime_value"),
        assign_segment(lifetime_value).alias("customer_segment"),
    )


def build_legacy_customer_360(
    orders: DataFrame, versions: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute customer value from all orders, valid or not. Only buyers are included, once per history version."""
    return legacy_customer_figures(
        LEGACY_CUSTOMER_TOTALS.terms(orders), versions, run_date
    )


def legacy_customer_figures(
    totals: DataFrame, versions: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute the ``build_legacy_customer_360`` metrics from ``LEGACY_CUSTOMER_TOTALS`` or their unaggregated terms."""
    buyers = _with_customer_row_counts(totals, versions).filter("orders IS NOT NULL")
    report_df = buyers.select(
        "customer_id",
        days_before(run_date, "last_order_date").alias("days_since_last_order"),
        F.col("orders").alias("Total_Customer_Orders"),
        F.col("value").cast("double").alias("Lifetime_Value"),
        assign_segment(F.col("value"), legacy=True).alias("Customer_Segmentation"),
        F.greatest("listings", F.lit(1)).alias("copies"),
    )
    return repeat_rows(report_df, "copies")


def top_products(orders: DataFrame) -> DataFrame:
    """Compute revenue, quantity and distinct buyers for each product sold. Ties in revenue share a rank."""
    return product_figures(PURCHASE_TOTALS.terms(orders))


def product_figures(totals: DataFrame) -> DataFrame:
    """Compute the ``top_products`` metrics from ``PURCHASE_TOTALS``."""
    product_totals = totals.groupBy("product_id").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("items").alias("total_quantity"),
        F.count_distinct("customer_id").alias("unique_buyers"),
    )
    ranked_df = with_rank(
        product_totals, "revenue_rank", "total_revenue", key="product_id"
    )
    return ranked_df.withColumns(
        {
            "total_revenue": F.col("total_revenue").cast("double"),
            "revenue_rank": F.col("revenue_rank").cast("int"),
        }
    )


def build_legacy_top_products(orders: DataFrame) -> DataFrame:
    """Compute unranked product revenue from fulfilled orders, keeping the legacy double multiplication by quantity."""
    return legacy_product_figures(LEGACY_PRODUCT_TOTALS.of(orders))


def legacy_product_figures(totals: DataFrame) -> DataFrame:
    """Compute the ``build_legacy_top_products`` metrics from ``LEGACY_PRODUCT_TOTALS``."""
    return totals.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def _with_customer_row_counts(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the totals (null without orders) and ``customers`` row count for each customer ID in either input.

    A union and aggregation replaces a join: it needs one shuffle, in which a skewed key contributes one row per task.
    """
    customer_rows = customers.filter("customer_id IS NOT NULL").select(
        "customer_id", F.lit(True).alias("is_listing")
    )
    return CUSTOMER_TOTALS.add_up(
        union_all([totals, customer_rows]), F.count("is_listing").alias("listings")
    )
