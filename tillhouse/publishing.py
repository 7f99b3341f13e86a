"""Publish a report or train a model from the job's warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    audits,
    customers,
    dimension,
    monitoring,
    products,
    redelivery,
    revenue,
    sketches,
    tiers,
)
from tillhouse.analytics.identity import identity_clusters
from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, LANDED_AT, ORDERS, Feed
from tillhouse.functions.calendar import add_months
from tillhouse.models.customer_matching import REVIEWS_TABLE, match_customers
from tillhouse.models.next_quarter import predict_repurchase, predict_spend
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.return_risk import predict_returns
from tillhouse.models.revenue_forecast import forecast_revenue
from tillhouse.models.value_clusters import cluster_customers
from tillhouse.operators.history import History
from tillhouse.operators.keyed import union_all
from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.customer_history import StoredHistory
from tillhouse.session import today
from tillhouse.sources.warehouse import Table, Warehouse, drop_metadata_columns


@dataclass(frozen=True)
class Shop:
    """Inputs for reports and models: the warehouse tables and the as-of date."""

    warehouse: Warehouse
    run_date: date

    @property
    def month(self) -> date:
        """The first day of the run date's month."""
        return self.run_date.replace(day=1)

    @property
    def year_ago(self) -> date:
        return self.run_date - timedelta(days=365)

    @property
    def raw(self) -> dict[Feed, DataFrame]:
        return {
            feed: bronze.records(self.warehouse, feed).select(*feed.columns, LANDED_AT)
            for feed in FEEDS
        }

    @property
    def customer_records(self) -> DataFrame:
        """The union of all raw customer snapshot and CDC records."""
        return union_all([self.raw[CUSTOMERS], self.raw[CHANGES]])

    @property
    def reviews(self) -> DataFrame | None:
        """Manual review labels for account pairs, or ``None`` if the reviews table does not exist."""
        return (
            self.read(REVIEWS_TABLE)
            if self.warehouse.table(REVIEWS_TABLE).exists
            else None
        )

    @property
    def orders(self) -> DataFrame:
        return self.read(silver.ORDERS_TABLE)

    @property
    def customers(self) -> DataFrame:
        return self.read(silver.CUSTOMERS_TABLE)

    @property
    def history(self) -> History:
        return StoredHistory(self.warehouse).read()

    def read(self, name: str) -> DataFrame:
        return drop_metadata_columns(self.warehouse.read(name))


REPORTS: dict[str, Callable[[Shop], DataFrame]] = {
    # Revenue and products
    "revenue_rollup": lambda ctx: revenue.revenue_rollup(ctx.orders),
    "revenue_trend": lambda ctx: revenue.revenue_trend(ctx.orders),
    "revenue_anomalies": lambda ctx: revenue.find_anomalous_days(ctx.orders),
    "revenue_by_tier": lambda ctx: tiers.revenue_by_tier(ctx.orders, ctx.history),
    "net_revenue": lambda ctx: redelivery.net_revenue(ctx.raw[ORDERS]),
    "order_backlog": lambda ctx: redelivery.compute_open_backlog(
        ctx.raw[ORDERS], ctx.year_ago, ctx.run_date
    ),
    "order_value_quantiles": lambda ctx: sketches.order_value_quantiles(ctx.orders),
    "local_bestsellers": lambda ctx: products.top_products_by_city_and_month(
        ctx.orders
    ),
    "abc_classes": lambda ctx: products.abc_classes(ctx.orders),
    "status_rates": lambda ctx: products.status_rates(ctx.orders),
    "also_bought": lambda ctx: products.also_bought(ctx.orders),
    # Customers
    "active_buyers": lambda ctx: sketches.estimate_rolling_buyers(ctx.orders),
    "buyer_growth": lambda ctx: customers.buyer_growth(ctx.orders, ctx.run_date),
    "cohort_retention": lambda ctx: customers.cohort_retention(
        ctx.orders, ctx.customers
    ),
    "rfm_scores": lambda ctx: customers.rfm_scores(ctx.orders, ctx.run_date),
    "segment_migration": lambda ctx: customers.segment_migration(
        ctx.orders, ctx.customers, ctx.run_date.year
    ),
    "identity_clusters": lambda ctx: identity_clusters(ctx.customer_records),
    # History
    "conformed_history": lambda ctx: dimension.conformed_history(
        ctx.history, ctx.customers
    ),
    "orders_with_version": lambda ctx: dimension.orders_with_version(
        ctx.orders, ctx.history
    ),
    "field_changes": lambda ctx: tiers.field_changes(ctx.history),
    "tier_spells": lambda ctx: tiers.tier_spells(ctx.history),
    "tier_transitions": lambda ctx: tiers.tier_transitions(ctx.history),
    "tier_projection": lambda ctx: tiers.forecast_tier_distribution(
        ctx.history, add_months(ctx.month, -12), ctx.month, 24
    ),
    "daily_headcount": lambda ctx: tiers.daily_headcount(
        ctx.history, ctx.year_ago, ctx.run_date
    ),
    # Audits
    "column_profile": lambda ctx: monitoring.column_profile(ctx.raw),
    "lateness": lambda ctx: monitoring.lateness(ctx.raw[ORDERS], ctx.raw[CHANGES]),
    "volume_alerts": lambda ctx: monitoring.volume_alerts(ctx.raw, ctx.run_date),
    "order_drift": lambda ctx: monitoring.compute_value_drift(
        ctx.raw[ORDERS], monitoring.ORDER_CATEGORICAL_COLUMNS
    ),
    "heavy_keys": lambda ctx: sketches.heavy_keys(ctx.raw[ORDERS], ORDERS.columns),
    "duplicate_orders": lambda ctx: redelivery.duplicate_orders(ctx.raw[ORDERS]),
    "status_changes": lambda ctx: redelivery.status_changes(ctx.raw[ORDERS]),
    "price_outliers": lambda ctx: audits.price_outliers(ctx.orders),
    "unknown_customers": lambda ctx: audits.find_orphan_orders(
        ctx.orders, ctx.customers, ctx.raw[CHANGES]
    ),
    "change_outcomes": lambda ctx: audits.change_outcomes(
        ctx.customers, ctx.raw[CHANGES]
    ),
    "history_integrity": lambda ctx: ctx.history.integrity(),
    "reconciliation": lambda ctx: audits.reconcile_layers(
        silver.clean_orders(ctx.raw[ORDERS]), ctx.read(gold.DAILY_REVENUE_TABLE)
    ),
    # Models. Predictive models are trained on data before the run date or its month and evaluated on the rest.
    "master_records": lambda ctx: match_customers(
        ctx.warehouse, ctx.customer_records, ctx.reviews, ctx.run_date
    ),
    "value_clusters": lambda ctx: cluster_customers(
        ctx.warehouse, ctx.orders, ctx.run_date
    ),
    "repurchase": lambda ctx: predict_repurchase(ctx.warehouse, ctx.orders, ctx.month),
    "spend_forecast": lambda ctx: predict_spend(ctx.warehouse, ctx.orders, ctx.month),
    "return_risk": lambda ctx: predict_returns(ctx.warehouse, ctx.orders, ctx.month),
    "recommendations": lambda ctx: recommend_products(
        ctx.warehouse, ctx.orders, ctx.run_date
    ),
    "revenue_forecast": lambda ctx: forecast_revenue(
        ctx.warehouse, ctx.orders, ctx.year_ago, ctx.run_date
    ),
}


def publish_report(
    warehouse: Warehouse, name: str, run_date: date | None = None
) -> Table:
    """Run the named report from ``REPORTS`` and overwrite ``reports.<name>``. The run date defaults to today."""
    ctx = Shop(warehouse, run_date or today(warehouse.spark))
    comment = f"{name.replace('_', ' ').capitalize()} as of {ctx.run_date}"
    return warehouse.table(f"reports.{name}").replace(REPORTS[name](ctx), comment)
