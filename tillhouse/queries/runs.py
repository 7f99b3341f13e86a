"""Queries that run the job end to end on the recorded files and summarize its output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, ORDERS
from tillhouse.operators.keyed import union_all
from tillhouse.plans import bronze, gold, job, silver, validation
from tillhouse.queries.gold import (
    GOLD_CUSTOMER_360_SQL,
    GOLD_TOP_PRODUCTS_AS_CODED_SQL,
    GOLD_TOP_PRODUCTS_SQL,
    LEGACY_CUSTOMER_REPORT_SQL,
    daily_revenue_sql,
)
from tillhouse.queries.inputs import (
    LAST_QUARTER,
    RUN_DATE,
    TYPED_ORDERS_SQL,
    csv_lines_sql,
    csv_records_sql,
    parse_date_sql,
    history_sql,
    parse_timestamp_sql,
    land_all_feeds,
    land_deliveries,
)
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Warehouse


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job in legacy mode, where quality rules only warn, and return totals for its nine tables."""
    warehouse = Warehouse.private(spark)
    report = job.run(land_all_feeds(spark, data_dir), warehouse, RUN_DATE, legacy=True)
    return validation.compute_table_totals(warehouse, report.published)


def medallion_run_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job with quality rules enforced, and return totals for the successfully published tables."""
    warehouse = Warehouse.private(spark)
    report = job.run(land_all_feeds(spark, data_dir), warehouse, RUN_DATE)
    return validation.compute_table_totals(warehouse, report.published)


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table totals after each of three runs: files landed before October, remaining files, and no new files."""
    warehouse, totals = Warehouse.private(spark), []

    def run_and_record_totals(run_no: int) -> None:
        report = job.run(landing, warehouse, RUN_DATE, legacy=True)
        for row in validation.compute_table_totals(
            warehouse, report.published
        ).collect():
            totals.append((run_no, *row, report.ingested.get(row.table_name)))

    for run_no, landing in enumerate(land_deliveries(spark, data_dir, LAST_QUARTER), 1):
        run_and_record_totals(run_no)
    run_and_record_totals(3)
    schema = "run_no int, table_name string, row_count bigint, amount_total double, rows_ingested bigint"
    return create_literal_df(spark, totals, schema)


def inferred_schema_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job twice with schema inference, and report each column's type and filled, rescued and null counts."""
    warehouse, profiles = Warehouse.private(spark), []
    for landing in land_deliveries(spark, data_dir, LAST_QUARTER):
        job.run(landing, warehouse, RUN_DATE, legacy=True, infer=True)
    for feed, silver_table in (
        (ORDERS, silver.ORDERS_TABLE),
        (CUSTOMERS, silver.CUSTOMERS_TABLE),
        (CHANGES, None),
    ):
        column_stats = bronze.describe_columns(warehouse, feed).drop(
            "min_value", "max_value"
        )
        if silver_table:
            column_stats = column_stats.join(
                validation.filled_rows(warehouse, feed, silver_table), "column_name"
            )
        profiles.append(column_stats.select(F.lit(feed.name).alias("feed"), "*"))
    return union_all(profiles)


# Inject failures during ingestion, during the history update, and between two gold tables.
# Each step maps to the feed that must have records for the job to reach it.
RESTART_FAILURE_POINTS = {
    job.wrote(ORDERS): ORDERS,
    job.CHANGES_RECEIVED: CHANGES,
    job.published(gold.DAILY_REVENUE_TABLE): None,
}


class Stopped(Exception):
    """Raised to simulate a job failure during a restart test."""


def make_stop_callback(step: str) -> Callable[[str], None]:
    """Return an ``on_step`` callback that stops the job at the given step."""

    def on_step(current_step: str) -> None:
        if current_step == step:
            raise Stopped(f"Stopped on purpose after the job {step}")

    return on_step


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by injecting three failures and restarting the job after each, then return the customer report.

    Each restart reopens the warehouse folder under new catalog names, so it relies only on persisted state.
    """
    landing = land_all_feeds(spark, data_dir)
    warehouse = Warehouse.private(spark)
    for step, feed in RESTART_FAILURE_POINTS.items():
        try:
            job.run(
                landing,
                warehouse,
                RUN_DATE,
                legacy=True,
                on_step=make_stop_callback(step),
            )
        except Stopped:
            pass
        else:
            # An empty feed never reaches its failure point, so that case is not an error.
            if feed is None or not warehouse.read(feed.bronze_table).isEmpty():
                raise RuntimeError(f"The drill proves nothing: the job never {step}.")
        warehouse = Warehouse.private(spark, warehouse.folder.uri)
    job.run(landing, warehouse, RUN_DATE, legacy=True)
    customers = warehouse.read(gold.CUSTOMER_360_TABLE)
    return (
        customers.groupBy(*customers.columns)
        .count()
        .withColumnRenamed("count", "copies")
    )


def layers_sql(files: str = "true", snapshot_files: str = "true") -> str:
    """Build the typed order and history CTEs, shadowing the raw tables with records parsed from the files."""
    raw_ctes = ", ".join(
        f"{feed.raw_table} AS ({csv_records_sql(feed, files)})" for feed in FEEDS
    )
    snapshot_predicate = (
        f"file_id IN (SELECT file_id FROM customer_files WHERE {snapshot_files})"
    )
    return f"{raw_ctes}, {TYPED_ORDERS_SQL}, {history_sql(snapshot_predicate)}"


def totals_sql(tables: dict[str, tuple[str, str]]) -> str:
    """Build a SELECT of row counts and amount totals. ``tables`` maps each name to its source and amount column."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   sum({amount_column}::DECIMAL(38, 2))::DOUBLE AS amount_total FROM {source}"""
        for name, (source, amount_column) in tables.items()
    )


LEGACY_TABLES = {
    **{feed.bronze_table: (feed.raw_table, "NULL") for feed in FEEDS},
    "silver.orders": ("typed_orders", "total_amount"),
    "silver.customers": ("typed_customers", "NULL"),
    "silver.customers_stream": ("history", "NULL"),
    "gold.daily_revenue": (f"({daily_revenue_sql('typed_orders')})", "Total_Revenue"),
    "gold.customer_360": (f"({LEGACY_CUSTOMER_REPORT_SQL})", "Lifetime_Value"),
    "gold.top_products": (f"({GOLD_TOP_PRODUCTS_AS_CODED_SQL})", "total_revenue"),
}

ENFORCED_TABLES = LEGACY_TABLES | {
    "silver.orders": ("valid_orders", "total_amount"),
    "gold.daily_revenue": (f"({daily_revenue_sql('valid_orders')})", "Total_Revenue"),
    "gold.customer_360": (f"({GOLD_CUSTOMER_360_SQL})", "lifetime_value"),
    "gold.top_products": (f"({GOLD_TOP_PRODUCTS_SQL})", "total_revenue"),
}

MEDALLION_RUN_SQL = f"WITH {layers_sql()} {totals_sql(LEGACY_TABLES)}"

MEDALLION_RUN_ENFORCED_SQL = f"""
WITH {layers_sql()}
FROM ({totals_sql(ENFORCED_TABLES)})
WHERE table_name NOT IN ('silver.customers', 'silver.customers_stream', 'gold.customer_360')
   OR NOT EXISTS (FROM customers_raw WHERE customer_id IS NULL)"""

EARLY_FILES_SQL = f"landed_at < '{LAST_QUARTER}'"

MEDALLION_INCREMENTAL_RUN_SQL = f"""
WITH early AS (WITH {layers_sql(files=EARLY_FILES_SQL)} {totals_sql(LEGACY_TABLES)}),
whole AS (WITH {layers_sql(snapshot_files=EARLY_FILES_SQL)} {totals_sql(LEGACY_TABLES)})
SELECT *, IF(table_name LIKE 'bronze.%',
             row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no), NULL) AS rows_ingested
FROM (SELECT 1 AS run_no, * FROM early UNION ALL SELECT unnest([2, 3]), * FROM whole)"""

MEDALLION_RESTART_SQL = f"""
WITH {layers_sql()} SELECT *, count(*) AS copies FROM ({LEGACY_CUSTOMER_REPORT_SQL}) GROUP BY ALL"""

INFERRED_SCHEMA_RUN_SQL = rf"""
WITH lines AS ({" UNION ALL ".join(f"({csv_lines_sql(feed)})" for feed in FEEDS)}),
cells AS (
    SELECT *, min(run) OVER (PARTITION BY feed, column_name) AS first_run,
           CASE WHEN regexp_full_match(value, '[+-]?\d{{1,18}}') THEN 'bigint'
                WHEN regexp_full_match(value, '[+-]?\d+\.\d+') THEN 'double'
                WHEN lower(value) IN ('true', 'false') THEN 'boolean'
                WHEN {parse_date_sql("value")} IS NOT NULL THEN 'date'
                WHEN {parse_timestamp_sql("value")} IS NOT NULL THEN 'timestamp'
                WHEN value IS NOT NULL THEN 'string' END AS kind
    FROM (SELECT feed, IF({EARLY_FILES_SQL}, 1, 2) AS run, unnest(header) AS column_name,
                 unnest(IF(is_header, [], fields)) AS value FROM lines)
    WHERE column_name IS NOT NULL),
types AS (
    SELECT feed, column_name, first_run, list_sort(list_distinct(list(kind) FILTER (run = first_run))) AS kinds,
           CASE WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['bigint', 'double'] THEN 'double'
                WHEN kinds = ['date', 'timestamp'] THEN 'timestamp' ELSE 'string' END AS stored_type
    FROM cells GROUP BY 1, 2, 3),
judged AS (
    SELECT *, stored_type IN ('string', kind)
              OR kind || ' in ' || stored_type IN ('bigint in double', 'date in timestamp') AS fits,
           CASE feed || '.' || column_name
               WHEN 'orders.quantity'
               THEN regexp_full_match(value, '\s*[+-]?\d+\s*') AND try_cast(value AS INT) IS NOT NULL
               WHEN 'orders.unit_price' THEN regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                                             AND try_cast(value AS DECIMAL(12, 2)) IS NOT NULL
               WHEN 'orders.order_date' THEN kind = 'date'
               WHEN 'customers.signup_date' THEN kind = 'date' ELSE true END AS is_readable
    FROM types LEFT JOIN (SELECT feed, column_name, value, kind FROM cells WHERE value IS NOT NULL)
    USING (feed, column_name))
SELECT feed, column_name, stored_type, first_run, count(value) FILTER (fits) AS filled_rows,
       count(value) FILTER (NOT fits) AS rescued_rows, records - count(value) AS null_rows,
       CASE WHEN (feed, column_name) = ('customers', 'is_active') THEN records
            WHEN feed != 'customer_cdc' THEN count(value) FILTER (fits AND is_readable) END AS silver_filled_rows
FROM judged JOIN (SELECT feed, count(*) FILTER (NOT is_header) AS records FROM lines GROUP BY feed) USING (feed)
GROUP BY feed, column_name, stored_type, first_run, records"""
