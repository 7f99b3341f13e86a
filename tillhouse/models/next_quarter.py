"""Predict each customer's repurchase probability and spend for the next quarter.

Models are trained on features as of one quarter before the cutoff, with labels from the quarter leading up
to it. Orders on or after the cutoff are used only for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import filter_customer_orders
from tillhouse.functions.calendar import add_months
from tillhouse.models.evaluation import (
    area_under_roc,
    binary_entropy,
    log_loss,
    record_metrics,
)
from tillhouse.models.linear import LinearModel
from tillhouse.scratch import stage
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

REPURCHASE_MODEL = "ml.repurchase_model"
SPEND_MODEL = "ml.spend_model"

# Exponential decay for ``activity``: an order's weight falls by a factor of e in this many days.
DECAY_DAYS = 90

# ``overdue`` compares the days since the last order with the customer's average interval between orders.
FEATURES = {
    "frequency": "ln(1 + past_orders)",
    "activity": "ln(1 + faded_orders)",
    "silence": f"least(days_since_last, {2 * DECAY_DAYS}) / {DECAY_DAYS}",
    "overdue": "ln(1 + days_since_last * (past_orders - 1) / (days_since_first - days_since_last + 30))",
    "order_size": "ln(1 + past_spend / past_orders)",
}


def predict_repurchase(
    warehouse: Warehouse, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the next-quarter repurchase ``probability`` for every customer with an order before ``cutoff``."""
    training, current = _build_customer_snapshots(orders, cutoff)
    model = _fit_repurchase(warehouse, training)
    scored = current.select(
        "customer_id",
        "past_orders",
        "ordered_again",
        model.probability.alias("probability"),
    )
    loss_stats = scored.agg(
        log_loss(F.col("probability"), "ordered_again"),
        F.expr("avg(int(ordered_again))"),
    )
    (loss, positive_rate), model_auc, baseline_auc = run_concurrently(
        warehouse.spark,
        lambda: loss_stats.first(),
        lambda: area_under_roc(scored, F.col("probability"), "ordered_again"),
        lambda: area_under_roc(
            scored, F.expr("past_orders / (past_orders + 100)"), "ordered_again"
        ),
    )
    record_metrics(
        warehouse,
        "repurchase",
        area_under_roc={"model": model_auc, "past_orders": baseline_auc},
        log_loss={
            "model": loss,
            "best_constant": positive_rate and binary_entropy(positive_rate),
        },
    )
    return scored


def predict_spend(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return the next-quarter ``predicted_spend`` for every customer with an order before ``cutoff``.

    The target is ``log1p(spend)``, so that a few large accounts do not dominate the fit. It is estimated as
    the repurchase probability times the expected log spend given a repurchase.
    """
    training, current = _build_customer_snapshots(orders, cutoff)
    log_spend = F.log1p("actual_spend")
    repurchase_model, spend_model = run_concurrently(
        warehouse.spark,
        lambda: _fit_repurchase(warehouse, training),
        lambda: LinearModel.least_squares(
            training.filter("ordered_again"), list(FEATURES), log_spend
        ),
    )
    spend_model.save(
        warehouse.table(SPEND_MODEL),
        "Log of next quarter's spend of a customer who orders in it",
    )
    predicted = F.expm1(
        repurchase_model.probability * F.greatest(spend_model.score, F.lit(0.0))
    )
    scored = current.select(
        "customer_id",
        "last_quarter_spend",
        "actual_spend",
        predicted.alias("predicted_spend"),
    )
    errors = scored.agg(
        F.avg((F.log1p("predicted_spend") - log_spend) ** 2).alias("model"),
        F.avg((F.log1p("last_quarter_spend") - log_spend) ** 2).alias("last_quarter"),
        F.var_pop(log_spend).alias("best_constant"),
    )
    record_metrics(warehouse, "spend", squared_log_error=errors.first().asDict())
    return scored


def _fit_repurchase(warehouse: Warehouse, training: DataFrame) -> LinearModel:
    model = LinearModel.logistic(training, list(FEATURES), F.col("ordered_again"))
    model.save(
        warehouse.table(REPURCHASE_MODEL),
        "Log-odds that a customer orders again within a quarter",
    )
    return model


def _build_customer_snapshots(
    orders: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build customer features and labels as of a quarter before ``cutoff`` and as of ``cutoff``, in a single pass."""
    if cutoff.day != 1:
        raise ValueError("A cut-off is the first day of a month.")
    amounts = filter_customer_orders(orders).select(
        "customer_id", "order_date", "total_amount"
    )
    snapshot_dates = {"training": add_months(cutoff, -3), "current": cutoff}
    snapshots = stage(
        amounts.groupBy("customer_id").agg(
            *(
                F.expr(_customer_snapshot_sql(as_of)).alias(name)
                for name, as_of in snapshot_dates.items()
            )
        )
    )
    features = {name: F.expr(expr) for name, expr in FEATURES.items()}
    training, current = (
        snapshots.select("customer_id", f"{name}.*").filter("past_orders > 0")
        for name in snapshot_dates
    )
    return training.withColumns(features), current.withColumns(features)


def _customer_snapshot_sql(as_of: date) -> str:
    """Return SQL for a struct that aggregates a customer's orders before ``as_of`` and in the following quarter."""
    age_days = f"datediff(DATE '{as_of}', order_date)"
    history_filter = f"FILTER (WHERE {age_days} > 0)"
    last_quarter_filter = f"FILTER (WHERE {age_days} > 0 AND order_date >= DATE '{add_months(as_of, -3)}')"
    next_quarter_filter = (
        f"FILTER (WHERE {age_days} <= 0 AND order_date < DATE '{add_months(as_of, 3)}')"
    )
    return f"""struct(
        count(*) {history_filter} AS past_orders,
        sum(exp(-{age_days} / {DECAY_DAYS})) {history_filter} AS faded_orders,
        min({age_days}) {history_filter} AS days_since_last,
        max({age_days}) {history_filter} AS days_since_first,
        double(sum(total_amount) {history_filter}) AS past_spend,
        double(coalesce(sum(total_amount) {last_quarter_filter}, 0)) AS last_quarter_spend,
        double(coalesce(sum(total_amount) {next_quarter_filter}, 0)) AS actual_spend,
        count(*) {next_quarter_filter} > 0 AS ordered_again)"""
