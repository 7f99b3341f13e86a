"""Sketch-based approximate queries. They have no exact SQL equivalent, so tests check them against error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import sketches
from tillhouse.feeds import ORDERS
from tillhouse.queries.inputs import LAST_QUARTER, typed_orders
from tillhouse.sources.dataset import read_records
from tillhouse.sources.replay import split_into_deliveries
from tillhouse.sources.warehouse import Warehouse


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product from stored sketches, merging a second batch without rereading the first."""
    buyer_sketches = sketches.ProductBuyerSketches(Warehouse.private(spark))
    for load_id, orders in enumerate(
        split_into_deliveries(typed_orders(spark, data_dir), LAST_QUARTER)
    ):
        buyer_sketches.fold_in(orders, load_id)
    return buyer_sketches.estimates()


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for each day."""
    return sketches.estimate_rolling_buyers(typed_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and payment method."""
    return sketches.order_value_quantiles(typed_orders(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: customers, products, cities and dates that account for at least 1% of order rows."""
    orders = read_records(spark, data_dir, ORDERS)
    return sketches.heavy_keys(
        orders, ["customer_id", "product_id", "shipping_city", "order_date"]
    )
