"""Point-in-time joins, conformed history and backdated corrections for the customer dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMER_ATTRIBUTES
from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.history import END, START_AT, History, diff_snapshots
from tillhouse.operators.skew import HotKeys, spread
from tillhouse.plans.customer_history import CUSTOMER_CDC_CONFIG, filter_valid_events
from tillhouse.plans.silver import standardize_attributes


def orders_with_version(
    orders: DataFrame, history: History, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each typed order to its customer's tier and city as of the end of the order date."""
    facts = orders.select("order_id", "customer_id", "order_date", "total_amount")
    enriched = history.attach_to(
        facts, "order_date", ["tier", "city", START_AT], hot_keys
    )
    return enriched.select(
        *facts.columns,
        "then.tier",
        "then.city",
        F.col(f"then.{START_AT}").alias("version_start"),
    )


def conformed_history(history: History, customers: DataFrame) -> DataFrame:
    """Standardize attributes, merge consecutive unchanged versions and add the earliest signup date to each version.

    The stored history keeps changes as received, so it mixes ``PLUS`` with ``plus`` and has a signup date only
    on versions from the snapshot. ``customers`` holds the cleaned snapshot records.
    """
    versions = history.spells(
        {name: F.col(name) for name in CUSTOMER_ATTRIBUTES} | standardize_attributes()
    )
    signups = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    versions, signups, join_keys = spread(versions, signups, history.hot)
    columns = [
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "signup_date",
        START_AT,
        END,
        "version_count",
    ]
    return versions.join(signups, join_keys, "left").select(*columns)


def compute_backdated_corrections(
    known_events: DataFrame, all_events: DataFrame, as_of: date
) -> DataFrame:
    """Compute corrections for a customer snapshot at ``as_of`` that was built before late events arrived.

    Returns one INSERT, UPDATE or DELETE per affected customer, turning the ``known_events`` state into the
    ``all_events`` state.
    """

    def build_snapshot(events: DataFrame, is_stale: bool) -> DataFrame:
        latest = CUSTOMER_CDC_CONFIG.latest(
            filter_valid_events(events).filter(
                F.col(START_AT) <= timestamp_ntz_literal(as_of)
            )
        )
        return latest.filter(CUSTOMER_CDC_CONFIG.is_upsert).withColumn(
            "is_copy", F.lit(is_stale)
        )

    snapshots = build_snapshot(known_events, True).unionByName(
        build_snapshot(all_events, False)
    )
    return diff_snapshots(
        snapshots,
        CUSTOMER_CDC_CONFIG.keys,
        F.col("is_copy"),
        ~F.col("is_copy"),
        CUSTOMER_ATTRIBUTES,
    )
