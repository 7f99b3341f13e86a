"""Streaming jobs that deduplicate, enrich and monitor the bronze orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT, ORDERS
from tillhouse.operators.keyed import greatest_per_key, union_all
from tillhouse.operators.merge import (
    PART,
    MonthlyTable,
    bucket_partition,
    cluster_by_bucket,
    touched_by,
)
from tillhouse.operators.quality import build_rule_report
from tillhouse.operators.skew import HotKeys, join_lookup
from tillhouse.plans import silver
from tillhouse.plans.customer_history import StoredHistory
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, drop_metadata_columns
from tillhouse.streaming.runner import Flow

DISTINCT_ORDERS_TABLE = "silver.orders_distinct"
ENRICHED_ORDERS_TABLE = "silver.orders_enriched"
DAILY_QUALITY_TABLE = "ops.daily_order_quality"

# A rule triggers an alert when its daily failure rate exceeds this percentage.
ALERT_THRESHOLD_PERCENT = 5


def drop_redeliveries(orders: Table) -> DataFrame:
    """Deduplicate order rows, no matter how late the duplicates arrive, and return the deduplicated table.

    Rows that share an order ID but differ in any column are kept, as are all rows with a null order ID. Each batch
    is compared on all columns with the target table's rows for the same order IDs, which avoids unbounded
    streaming state.
    """
    columns_ddl = ", ".join(f"{name} string" for name in ORDERS.columns)
    table = orders.warehouse.table(DISTINCT_ORDERS_TABLE).ensure(
        f"{columns_ddl}, {PART} int, {BATCH_COLUMN} bigint",
        "Raw order rows without redelivered copies",
        [PART, BATCH_COLUMN],
        buckets=get_shuffle_partitions(orders.spark),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*(name for name in df.columns if name != BATCH_COLUMN)).agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.filter("order_id IS NOT NULL")
        if table.partitions():
            df = union_all(
                [
                    touched_by(
                        table.read().filter(F.col(BATCH_COLUMN) < batch_id),
                        df,
                        ["order_id"],
                    ),
                    df,
                ]
            )
        hot_keys = HotKeys.find(df, ["order_id"])
        df = hot_keys.gather(
            hot_keys.shrink(table.conform(df), deduplicate), F.xxhash64(*ORDERS.columns)
        )
        # Only existing rows have a batch ID, so a group with a null batch ID is new.
        new_df = deduplicate(df).filter(F.isnull(BATCH_COLUMN))
        output_df = union_all([new_df, batch_df.filter("order_id IS NULL")])
        table.append_batch(
            cluster_by_bucket(output_df, table, is_by_key=True), batch_id
        )

    flow = Flow(table, orders)
    flow.catch_up(
        flow.read(orders).select(
            *ORDERS.columns, bucket_partition(table, "order_id").alias(PART)
        ),
        process_batch,
    )
    return drop_metadata_columns(table.read())


def enrich_orders(orders: Table) -> DataFrame:
    """Append valid orders with the current tier and city from the stored customer history, and return the table."""
    table = orders.warehouse.table(ENRICHED_ORDERS_TABLE).ensure(
        f"""order_id string, customer_id string, order_date date, total_amount decimal(23,2),
            tier string, city string, customer_found boolean, {BATCH_COLUMN} bigint""",
        "Valid orders with the tier and city that their customer had when they were taken in",
        [BATCH_COLUMN],
    )
    current_df = StoredHistory(orders.warehouse).read().current()
    customers_df = current_df.selectExpr(
        "customer_id", "tier", "city", "true AS customer_found"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = silver.valid_orders(silver.clean_orders(batch_df)).drop(
            "quantity", "unit_price"
        )
        enriched_df = join_lookup(
            valid_df, customers_df, ["customer_id"], sized_by=batch_df
        )
        table.append_batch(enriched_df.fillna(False, "customer_found"), batch_id)

    flow = Flow(table, orders)
    flow.catch_up(
        flow.read(orders).select(
            "order_id", "customer_id", "order_date", "quantity", "unit_price"
        ),
        process_batch,
    )
    return drop_metadata_columns(table.read())


def monitor_quality(orders: Table) -> DataFrame:
    """Update and return failure counts and alert flags per landing date and order quality rule."""
    keys = ["landing_date", "rule"]
    quality_table = MonthlyTable.open(
        orders.warehouse.table(DAILY_QUALITY_TABLE),
        "landing_date date, rule string, row_count bigint, failed bigint, alert boolean",
        "Failures of the order rules per landing day",
        keys,
        lambda df: greatest_per_key(df, keys, [BATCH_COLUMN]),
    )
    flow = Flow(quality_table.table, orders)
    cleaned_df = silver.clean_orders(flow.read(orders)).withColumn(
        "landing_date", F.to_date(LANDED_AT)
    )
    report_df = build_rule_report(
        cleaned_df, silver.ORDER_RULES, by=["landing_date"]
    ).selectExpr(
        *keys,
        "passed + failed AS row_count",
        "failed",
        f"100 * failed > {ALERT_THRESHOLD_PERCENT} * (passed + failed) AS alert",
    )
    flow.catch_up(report_df, quality_table.merge, mode="update")
    return quality_table.read()
