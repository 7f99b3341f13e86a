"""Identity resolution for customer IDs that share email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import address
from tillhouse.operators.components import build_star_edges, with_clusters


def identity_clusters(records: DataFrame) -> DataFrame:
    """Cluster customer IDs into connected components of any size or depth, linked by shared email addresses."""
    customers = records.filter("customer_id IS NOT NULL")
    emails = customers.select(
        "customer_id", address(F.col("email")).alias("address")
    ).filter("address IS NOT NULL")
    edges = build_star_edges(emails, "customer_id", ["address"])
    return with_clusters(
        customers.select("customer_id").distinct(), "customer_id", edges
    )
