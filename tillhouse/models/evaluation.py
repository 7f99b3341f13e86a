"""Evaluate models on held-out data and record their metrics alongside those of their baselines."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import with_running_total
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Warehouse

METRICS_TABLE = "ml.model_metrics"


def record_metrics(
    warehouse: Warehouse, model_name: str, **metrics: Mapping[str, float | None]
) -> None:
    """Append to the metrics table. Each metric maps a predictor (``"model"`` or a baseline name) to its value."""
    rows = [
        (model_name, metric, predictor, None if value is None else float(value))
        for metric, values in metrics.items()
        for predictor, value in values.items()
    ]
    metrics_df = create_literal_df(
        warehouse.spark,
        rows,
        "model string, metric string, predictor string, value double",
    )
    metrics_df = metrics_df.withColumn("measured_at", F.current_timestamp()).coalesce(1)
    comment = "Held-out quality of every trained model and of its baselines"
    warehouse.table(METRICS_TABLE).ensure(metrics_df.schema, comment).append(metrics_df)


def log_loss(probability: Column, label_column: str) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood of the true labels."""
    return F.avg(
        -F.log(F.when(F.col(label_column), probability).otherwise(1 - probability))
    )


def binary_entropy(positive_rate: float) -> float:
    """Return the log loss of the best constant predictor for the given positive rate."""
    return -sum(p * math.log(p) for p in (positive_rate, 1 - positive_rate) if p > 0)


def area_under_roc(df: DataFrame, score: Column, label_column: str) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive row outscores a negative one. Ties count as half."""
    class_counts = F.count_if(label_column).cast("double").alias("yes"), F.count_if(
        ~F.col(label_column)
    ).alias("no")
    ranked = with_running_total(
        df.groupBy(score.alias("score")).agg(*class_counts), [F.asc("score")], "no"
    )
    return ranked.selectExpr(
        "try_divide(sum(yes * (running_total - no / 2)), sum(yes) * sum(no))"
    ).first()[0]
