"""Predict the probability that an order is returned from its product, customer, payment method and amount.

Product and customer cardinality is too high for one-hot encoding, so categorical columns are target-encoded
with their historical return rates and fed to a logistic regression. Training orders use out-of-fold rates to
prevent target leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.evaluation import log_loss, record_metrics
from tillhouse.models.linear import LinearModel
from tillhouse.operators.skew import join_lookup
from tillhouse.plans.silver import valid_orders
from tillhouse.scratch import stage
from tillhouse.sources.warehouse import Warehouse

CATEGORICAL_COLUMNS = ("product_id", "customer_id", "payment_method")
FEATURES = ("log_amount", *(f"{column}_risk" for column in CATEGORICAL_COLUMNS))
NUM_FOLDS = 5

# Smooth each rate with this many pseudo-observations at the overall return rate to stabilize rare categories.
PRIOR_ORDERS = 20


class ReturnRiskModel:
    """Return risk model persisted in a warehouse. ``fit`` overwrites the stored model, and ``score`` applies it."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._counts = warehouse.table("ml.return_counts")
        self._weights = warehouse.table("ml.return_model")

    @property
    def overall_rate(self) -> float:
        """The return rate of the training orders, smoothed to lie strictly between 0 and 1."""
        return self._counts.properties["overall_rate"]

    def fit(self, orders: DataFrame) -> ReturnRiskModel:
        """Train on typed orders with a boolean ``returned`` label."""
        # Assign duplicates of an order to the same fold so they cannot leak each other's label.
        orders = orders.withColumn(
            "fold", F.pmod(F.hash("order_id", "order_date"), F.lit(NUM_FOLDS))
        )
        return_count, order_count = orders.agg(
            F.count_if("returned"), F.count("*")
        ).first()
        fold_filters = [F.col("fold") == fold for fold in range(NUM_FOLDS)]
        counts = (
            orders.unpivot(
                ["fold", "returned"], list(CATEGORICAL_COLUMNS), "trait", "value"
            )
            .groupBy("trait", "value")
            .agg(
                F.array(*map(F.count_if, fold_filters)).alias("orders"),
                F.array(
                    *(
                        F.count_if(in_fold & F.col("returned"))
                        for in_fold in fold_filters
                    )
                ).alias("returns"),
            )
        )
        comment = "Training orders and returns per fold of every product, customer and payment method"
        self._counts.replace(
            counts,
            comment,
            ["trait"],
            overall_rate=(return_count + 0.5) / (order_count + 1),
        )
        model = LinearModel.logistic(
            self._with_features(orders), FEATURES, F.col("returned")
        )
        model.save(self._weights, "Log-odds that an order is returned")
        return self

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the ``probability`` of a return to valid typed orders. Unseen categories use the overall rate."""
        features_df = self._with_features(orders.withColumn("fold", F.lit(-1)))
        return features_df.select(
            *orders.columns,
            LinearModel.load(self._weights).probability.alias("probability"),
        )

    def _with_features(self, orders: DataFrame) -> DataFrame:
        def sum_out_of_fold(counts_col: str) -> str:
            return " + ".join(
                f"IF(fold = {fold}, 0, coalesce({counts_col}[{fold}], 0))"
                for fold in range(NUM_FOLDS)
            )

        smoothed_returns = (
            f"{sum_out_of_fold('returns')} + {PRIOR_ORDERS * self.overall_rate}D"
        )
        log_odds = F.expr(
            f"ln(({smoothed_returns}) / ({sum_out_of_fold('orders')} + {PRIOR_ORDERS} - ({smoothed_returns})))"
        )
        features_df = orders.withColumn("log_amount", F.log1p("total_amount"))
        for column in CATEGORICAL_COLUMNS:
            # Join on a hash so that null is treated as a category with its own rate.
            lookup = self._counts.read().filter(F.col("trait") == column)
            lookup = lookup.select(
                F.xxhash64("value").alias("key"), "orders", "returns"
            )
            join_keys = orders.select(F.xxhash64(column).alias("key"))
            features_df = join_lookup(
                features_df.withColumn("key", F.xxhash64(column)),
                lookup,
                ["key"],
                sized_by=join_keys,
            )
            features_df = features_df.withColumn(f"{column}_risk", log_odds).drop(
                "key", "orders", "returns"
            )
        return features_df


def predict_returns(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed and returned orders dated before ``cutoff``, then score and evaluate the remaining ones."""
    labeled_df = valid_orders(orders).filter(
        "order_status IN ('completed', 'returned') AND order_date IS NOT NULL"
    )
    columns = ["order_id", "customer_id", "product_id", "order_date", "total_amount"]
    labeled_df = stage(
        labeled_df.selectExpr(
            *columns, "order_status = 'returned' AS returned", "payment_method"
        )
    )
    is_train = F.col("order_date") < cutoff
    model = ReturnRiskModel(warehouse).fit(labeled_df.filter(is_train))
    scored_df = model.score(labeled_df.filter(~is_train)).drop("payment_method")
    scored_df = (
        warehouse.table("ml.order_return_risk")
        .replace(scored_df, "The chance of a return of held-out orders")
        .read()
    )
    losses = scored_df.agg(
        log_loss(F.col("probability"), "returned").alias("model"),
        log_loss(F.lit(model.overall_rate), "returned").alias("overall_rate"),
    )
    record_metrics(warehouse, "return_risk", log_loss=losses.first().asDict())
    return scored_df
