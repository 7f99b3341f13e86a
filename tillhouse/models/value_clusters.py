"""Segment customers by recency, frequency and monetary value (RFM) using k-means instead of fixed thresholds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.scratch import checkpoint, stage
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sources.warehouse import Warehouse

# Log-transformed RFM features, before standardization to mean 0 and variance 1.
FEATURE_EXPRESSIONS = (
    "ln(1 + greatest(recency_days, 0))",
    "ln(1 + order_rows)",
    "ln(1 + double(lifetime_value))",
)

# Customers are binned into grid cells of this width, in standard deviations.
CELL_WIDTH = 0.05

# K-means can converge to a poor local optimum, such as a single-outlier cluster. Keep the best of this many runs.
NUM_INITIALIZATIONS = 4


class ValueClusterModel:
    """Scaling parameters and centroids persisted in a warehouse. Both methods take ``compute_rfm_metrics`` output."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = warehouse.table("ml.value_cluster_centres")

    def fit(self, customers: DataFrame, num_clusters: int = 5) -> ValueClusterModel:
        """Fit the centroids on all customers.

        K-means runs on the means of non-empty grid cells, weighted by customer count. The number of cells plateaus as
        the data grows, and customers are scanned only twice rather than once per iteration and initialization.
        """
        means, stddevs = customers.agg(
            F.array(*(F.expr(f"coalesce(avg({x}), 0)") for x in FEATURE_EXPRESSIONS)),
            F.array(
                *(
                    F.expr(f"IF(min({x}) < max({x}), stddev_pop({x}), 1)")
                    for x in FEATURE_EXPRESSIONS
                )
            ),
        ).first()
        features = _standardize_features(means, stddevs)
        cells = customers.groupBy(*(F.floor(x / CELL_WIDTH) for x in features)).agg(
            array_to_vector(F.array(*map(F.avg, features))).alias("features"),
            F.count("*").alias("customers"),
        )
        centroids = _fit_best_centroids(
            checkpoint(cells.select("features", "customers")), num_clusters
        )
        # Number clusters by ascending monetary value so that IDs stay roughly comparable across training runs.
        rows = [
            (cluster_id, centre, means, stddevs)
            for cluster_id, centre in enumerate(
                sorted(centroids, key=_get_monetary_value)
            )
        ]
        schema = "cluster_id int, centre array<double>, means array<double>, deviations array<double>"
        comment = "Cluster centres, with the scaling of log recency, frequency and value that they are given in"
        self._table.replace(
            create_literal_df(customers.sparkSession, rows, schema).coalesce(1), comment
        )
        return self

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid."""
        centroid_rows = sorted(self._table.read().collect())
        features = _standardize_features(
            centroid_rows[0].means, centroid_rows[0].deviations
        )
        distances = F.array(
            *(
                sum((x - coord) ** 2 for x, coord in zip(features, row.centre))
                for row in centroid_rows
            )
        )
        nearest = F.expr("int(array_position(distances, array_min(distances)) - 1)")
        return (
            customers.withColumn("distances", distances)
            .withColumn("cluster_id", nearest)
            .drop("distances")
        )


def cluster_customers(
    warehouse: Warehouse, orders: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Fit and persist clusters from typed orders, then assign a cluster to each customer with a valid, dated order."""
    customers = stage(
        compute_rfm_metrics(orders, run_date).withColumn(
            "lifetime_value", F.expr("double(lifetime_value)")
        )
    )
    return ValueClusterModel(warehouse).fit(customers).assign(customers)


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.expr(x) - mean) / stddev
        for x, mean, stddev in zip(FEATURE_EXPRESSIONS, means, stddevs)
    ]


def _get_monetary_value(centre: list[float]) -> float:
    return centre[-1]


def _fit_best_centroids(cells: DataFrame, num_clusters: int) -> list[list[float]]:
    if cells.isEmpty():
        return [[0.0] * len(FEATURE_EXPRESSIONS)]
    estimators = [
        KMeans(k=num_clusters, seed=seed, weightCol="customers", maxIter=40, tol=0.01)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        cells.sparkSession, *(partial(estimator.fit, cells) for estimator in estimators)
    )
    return [
        centre.tolist()
        for centre in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]
