"""Entity resolution and model training queries. Models are evaluated on held-out months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.identity import identity_clusters
from tillhouse.feeds import CHANGES, CUSTOMERS
from tillhouse.models.customer_matching import match_customers
from tillhouse.models.next_quarter import predict_repurchase, predict_spend
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.return_risk import predict_returns
from tillhouse.models.revenue_forecast import forecast_revenue
from tillhouse.models.value_clusters import cluster_customers
from tillhouse.operators.keyed import union_all
from tillhouse.queries.inputs import LAST_QUARTER, RUN_DATE, typed_orders
from tillhouse.sources.dataset import read_records, read_reviews
from tillhouse.sources.warehouse import Warehouse


def _read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_records(spark, data_dir, feed) for feed in (CUSTOMERS, CHANGES)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared email addresses."""
    return identity_clusters(_read_customer_records(spark, data_dir))


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, IF(contains(email, '@'), lower(trim(email, ' ')), NULL) AS address
    FROM (FROM customers_raw UNION ALL BY NAME FROM customer_cdc_raw) WHERE customer_id IS NOT NULL),
reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN addresses a ON a.customer_id = r.other_id JOIN addresses b ON b.address = a.address)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id"""


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fuzzy matcher on name, email and city similarity, and map each customer ID to its master record."""
    records = _read_customer_records(spark, data_dir)
    reviews = read_reviews(spark, data_dir)
    return match_customers(Warehouse.private(spark), records, reviews, LAST_QUARTER)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all customers with orders into five segments by recency, frequency and monetary value."""
    return cluster_customers(
        Warehouse.private(spark), typed_orders(spark, data_dir), RUN_DATE
    )


def customer_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will order again in Q4, so that those likely to churn can be contacted."""
    return predict_repurchase(
        Warehouse.private(spark), typed_orders(spark, data_dir), LAST_QUARTER
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's Q4 spend as a forward-looking lifetime value."""
    return predict_spend(
        Warehouse.private(spark), typed_orders(spark, data_dir), LAST_QUARTER
    )


def order_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a return probability model and score Q4 orders."""
    return predict_returns(
        Warehouse.private(spark), typed_orders(spark, data_dir), LAST_QUARTER
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer who made a purchase before Q4."""
    return recommend_products(
        Warehouse.private(spark), typed_orders(spark, data_dir), LAST_QUARTER
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per city for the first four weeks of December, training on January to November."""
    orders = typed_orders(spark, data_dir)
    return forecast_revenue(
        Warehouse.private(spark),
        orders,
        since=date(2025, 1, 1),
        cutoff=date(2025, 12, 1),
    )
