"""Queries that land, ingest, validate and export CSV files."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.redelivery import find_duplicate_files
from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, LANDED_AT, ORDERS, Feed
from tillhouse.plans import bronze, file_checks
from tillhouse.queries.inputs import (
    LAST_QUARTER,
    MID_YEAR,
    csv_lines_sql,
    csv_records_sql,
    parse_date_sql,
    parse_timestamp_sql,
    land_all_feeds,
    create_landing_folders,
)
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.csv_export import csv_writer, read_csv
from tillhouse.sources.csv_lines import SOURCE_FILE_COLUMN
from tillhouse.sources.dataset import read_files, read_records
from tillhouse.sources.replay import (
    split_into_deliveries,
    file_id_from_path,
    land_files,
    filter_landed_before,
)
from tillhouse.sources.warehouse import Warehouse


def _ingest_in_two_runs(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Ingest the files landed before October, resume with the rest, then rerun with no new files."""
    warehouse = Warehouse.private(spark)
    landing_dir = create_landing_folders(spark)[feed]
    for files in split_into_deliveries(read_files(spark, data_dir, feed), LAST_QUARTER):
        land_files(files, landing_dir)
        bronze.ingest(warehouse, feed, landing_dir)
    bronze.ingest(warehouse, feed, landing_dir)
    return warehouse.read(feed.bronze_table).select(
        file_id_from_path(SOURCE_FILE_COLUMN).alias("file_id"), *feed.columns
    )


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest order files into bronze, loading each file exactly once."""
    return _ingest_in_two_runs(spark, data_dir, ORDERS)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest customer snapshot files into bronze, loading each file exactly once."""
    return _ingest_in_two_runs(spark, data_dir, CUSTOMERS)


def bronze_customer_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest customer CDC files into bronze, loading each file exactly once."""
    return _ingest_in_two_runs(spark, data_dir, CHANGES)


BRONZE_ORDERS_SQL = csv_records_sql(ORDERS)
BRONZE_CUSTOMERS_SQL = csv_records_sql(CUSTOMERS)
BRONZE_CUSTOMER_CDC_SQL = csv_records_sql(CHANGES)

ALL_LINES_SQL = " UNION ALL ".join(f"({csv_lines_sql(feed)})" for feed in FEEDS)


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column names and types from its files, without a declared schema."""
    return file_checks.infer_schemas(
        Warehouse.private(spark), land_all_feeds(spark, data_dir)
    ).read()


FEED_SCHEMA_INFERENCE_SQL = rf"""
WITH cells AS (
    SELECT feed, file_id, is_header, unnest(header) AS column_name, unnest(fields) AS value FROM ({ALL_LINES_SQL})),
kinds AS (
    SELECT feed, column_name, count(*) AS n,
           CASE WHEN regexp_full_match(value, '[+-]?\d{{1,18}}') THEN 'bigint'
                WHEN regexp_full_match(value, '[+-]?\d+\.\d+') THEN 'double'
                WHEN lower(value) IN ('true', 'false') THEN 'boolean'
                WHEN {parse_date_sql("value")} IS NOT NULL THEN 'date'
                WHEN {parse_timestamp_sql("value")} IS NOT NULL THEN 'timestamp'
                ELSE 'string' END AS kind
    FROM cells WHERE NOT is_header AND value IS NOT NULL GROUP BY ALL),
named AS (SELECT feed, column_name, count(DISTINCT file_id) AS file_count FROM cells WHERE is_header GROUP BY ALL)
SELECT feed, column_name, file_count, coalesce(sum(n), 0)::BIGINT AS value_count,
       CASE WHEN count(kind) = 1 THEN min(kind)
            WHEN list(kind ORDER BY kind) = ['bigint', 'double'] THEN 'double'
            WHEN list(kind ORDER BY kind) = ['date', 'timestamp'] THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       first(kind ORDER BY n DESC, kind) AS usual_type
FROM named LEFT JOIN kinds USING (feed, column_name)
WHERE column_name IS NOT NULL GROUP BY feed, column_name, file_count"""


def orders_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files with schema evolution and no declared columns, then profile the bronze columns."""
    feed = dataclasses.replace(ORDERS, columns=())
    warehouse = Warehouse.private(spark)
    landing_dir = create_landing_folders(spark)[ORDERS]
    files = read_files(spark, data_dir, feed)
    for batch in split_into_deliveries(files, MID_YEAR):
        land_files(batch, landing_dir)
        bronze.ingest(warehouse, feed, landing_dir, evolve=True)
    headers = (
        bronze.get_header_log_table(warehouse, feed)
        .read()
        .withColumn("file_id", file_id_from_path(SOURCE_FILE_COLUMN))
    )
    first_seen = (
        headers.join(files, "file_id")
        .groupBy("column_name")
        .agg(F.min(LANDED_AT).alias("first_landed_at"))
    )
    column_stats = bronze.describe_columns(warehouse, feed).drop(
        "stored_type", "first_run", "rescued_rows"
    )
    return first_seen.join(column_stats, "column_name")


ORDERS_SCHEMA_EVOLUTION_SQL = f"""
WITH lines AS ({csv_lines_sql(ORDERS)}),
cells AS (SELECT landed_at, unnest(header) AS column_name, unnest(IF(is_header, [], fields)) AS value FROM lines)
SELECT column_name, min(landed_at) AS first_landed_at, count(value) AS filled_rows,
       (SELECT count(*) FROM lines WHERE NOT is_header) - count(value) AS null_rows,
       min(value) AS min_value, max(value) AS max_value
FROM cells WHERE column_name IS NOT NULL GROUP BY column_name"""


def csv_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines whose field count differs from the header's, recording the file and line number."""
    quarantine = file_checks.quarantine_bad_lines(
        Warehouse.private(spark), land_all_feeds(spark, data_dir)
    )
    return quarantine.read().select(
        "feed",
        file_id_from_path(SOURCE_FILE_COLUMN).alias("file_id"),
        F.col("line_no").cast("int"),
        "expected_fields",
        "found_fields",
        "line",
    )


CSV_BAD_LINE_QUARANTINE_SQL = f"""
SELECT feed, file_id, line_no::INT AS line_no, len(header)::INT AS expected_fields,
       len(fields)::INT AS found_fields, line
FROM ({ALL_LINES_SQL}) WHERE len(fields) != len(header)"""


def redelivered_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files and find those that duplicate another file's records under a different name."""
    warehouse = Warehouse.private(spark)
    landing_dir = create_landing_folders(spark)[ORDERS]
    land_files(read_files(spark, data_dir, ORDERS), landing_dir)
    bronze.ingest(warehouse, ORDERS, landing_dir)
    records = warehouse.read(ORDERS.bronze_table).withColumn(
        "file_id", file_id_from_path(SOURCE_FILE_COLUMN)
    )
    return find_duplicate_files(records, "file_id", ORDERS.columns).withColumnRenamed(
        "original", "original_file_id"
    )


REDELIVERED_ORDER_FILES_SQL = f"""
SELECT file_id, min(file_id) OVER (PARTITION BY records) AS original_file_id, len(records) AS record_count
FROM (SELECT file_id, list_sort(list([{", ".join(ORDERS.columns)}])) AS records FROM ({BRONZE_ORDERS_SQL}) GROUP BY 1)
QUALIFY file_id != original_file_id"""


def customers_csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mid-year customer snapshot to CSV, overwrite it with the full snapshot, and read it back."""
    customers = read_records(spark, data_dir, CUSTOMERS)
    export_dir = new_scratch_path(spark, "export")
    csv_writer(
        filter_landed_before(customers, MID_YEAR).select(*CUSTOMERS.columns)
    ).save(export_dir)
    csv_writer(customers.select(*CUSTOMERS.columns)).mode("overwrite").save(export_dir)
    return read_csv(spark, export_dir, CUSTOMERS.columns)


CUSTOMERS_CSV_OVERWRITE_SQL = (
    "SELECT nullif(COLUMNS(* EXCLUDE landed_at), '') FROM customers_raw"
)


def orders_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders landed before October to CSV, append the rest as new files, and read them all back."""
    export_dir = new_scratch_path(spark, "export")
    for orders in split_into_deliveries(
        read_records(spark, data_dir, ORDERS), LAST_QUARTER
    ):
        csv_writer(orders.select(*ORDERS.columns)).mode("append").save(export_dir)
    return read_csv(spark, export_dir, ORDERS.columns)


ORDERS_CSV_APPEND_SQL = (
    "SELECT nullif(COLUMNS(* EXCLUDE landed_at), '') FROM orders_raw"
)
