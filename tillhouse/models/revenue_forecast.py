"""Forecast daily revenue per city.

Daily revenue in small cities is too noisy to estimate a trend or weekly seasonality. Both are fitted once on
shop-wide daily totals, and the forecast is allocated to cities by their recent share of revenue.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import city_days
from tillhouse.models.evaluation import record_metrics
from tillhouse.scratch import stage
from tillhouse.sources.warehouse import Warehouse

FORECAST_TABLE = "ml.revenue_forecast"

# When computing a city's revenue share, daily weights decay by a factor of e over this many days.
DECAY_DAYS = 120

# Cap daily totals at this many median absolute residuals above the fit so that promotions do not distort it.
OUTLIER_DEVIATIONS = 6

# Minimum days of history needed to distinguish trend and seasonality from noise.
MIN_HISTORY_DAYS = 28

FIT_ITERATIONS = 10


def forecast_revenue(
    warehouse: Warehouse,
    orders: DataFrame,
    since: date,
    cutoff: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Train on sales dated in ``[since, cutoff)`` and publish a forecast for ``horizon_days`` starting at ``cutoff``.

    Each row includes ``actual_revenue``, which is 0 if ``orders`` has none for that city and day. The table also records
    the ``method``, which falls back to a flat mean if fewer than ``MIN_HISTORY_DAYS`` days have sales.
    """
    history_days = (cutoff - since).days
    daily_revenue = stage(
        city_days(orders.filter("shipping_city IS NOT NULL"))
        .select(
            "shipping_city",
            F.datediff("order_date", F.lit(cutoff)).alias("day"),
            F.col("revenue").cast("double"),
        )
        .filter(F.col("day").between(-history_days, horizon_days - 1))
    )
    train_df = daily_revenue.filter("day < 0")
    totals = dict(train_df.groupBy("day").agg(F.sum("revenue")).collect())
    decayed_total = (
        sum(revenue * np.exp(day / DECAY_DAYS) for day, revenue in totals.items())
        or 1.0
    )
    city_stats = train_df.groupBy("shipping_city").agg(
        (
            F.expr(f"sum(revenue * exp(day / {DECAY_DAYS}))") / float(decayed_total)
        ).alias("share"),
        (F.sum("revenue") / history_days).alias("daily_mean"),
    )
    forecast = (
        city_stats.select(
            "*",
            F.posexplode(
                F.lit(forecast_daily_totals(totals, horizon_days).tolist())
            ).alias("day", "shop_revenue"),
        )
        .join(daily_revenue.filter("day >= 0"), ["shipping_city", "day"], "left")
        .select(
            "shipping_city",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.expr("coalesce(revenue, 0) AS actual_revenue"),
            F.expr("share * shop_revenue AS forecast_revenue"),
            "daily_mean",
            F.lit(
                "flat_mean" if len(totals) < MIN_HISTORY_DAYS else "trend_and_weekday"
            ).alias("method"),
        )
    )
    comment = "Forecast of daily revenue per city, next to the city's past daily mean"
    forecast = warehouse.table(FORECAST_TABLE).replace(forecast, comment).read()
    errors = forecast.selectExpr(
        "sum(pow(forecast_revenue - actual_revenue, 2)) AS model",
        "sum(pow(daily_mean - actual_revenue, 2)) AS daily_mean",
    )
    record_metrics(warehouse, "revenue_forecast", squared_error=errors.first().asDict())
    return forecast.drop("daily_mean", "method")


def forecast_daily_totals(totals: dict[int, float], horizon_days: int) -> np.ndarray:
    """Fit a linear trend times weekday factors to totals keyed by negative day offset, and forecast from day 0."""
    train_days = np.arange(min(totals, default=-1), 0)
    actual = np.array([totals.get(day, 0.0) for day in train_days])
    if len(totals) < MIN_HISTORY_DAYS:
        return np.full(horizon_days, actual.mean())
    capped, seasonality = actual, np.ones(7)
    # Update the trend, weekday factors and outlier caps in turn, each with the other two held fixed.
    for _ in range(FIT_ITERATIONS):
        coefficients = np.linalg.lstsq(
            seasonality[train_days % 7, None] * np.vander(train_days, 2), capped
        )[0]
        trend = np.polyval(coefficients, train_days).clip(min=actual.mean() * 1e-6)
        seasonality = np.bincount(train_days % 7, capped) / np.bincount(
            train_days % 7, trend
        )
        fitted = trend * seasonality[train_days % 7]
        capped = np.minimum(
            actual, fitted + OUTLIER_DEVIATIONS * np.median(np.abs(actual - fitted))
        )
    forecast_days = np.arange(horizon_days)
    return (
        np.polyval(coefficients, forecast_days) * seasonality[forecast_days % 7]
    ).clip(min=0)
