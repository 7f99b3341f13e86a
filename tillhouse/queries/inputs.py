"""Shared dates, input loaders and equivalent SQL fragments for the queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, ORDERS, Feed
from tillhouse.operators.history import History
from tillhouse.operators.skew import HotKeys
from tillhouse.plans import silver
from tillhouse.plans.customer_history import (
    StoredHistory,
    customer_events,
    build_customer_history,
)
from tillhouse.plans.job import get_landing_folders
from tillhouse.scratch import new_scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import read_files, read_records
from tillhouse.sources.replay import split_into_deliveries, land_files
from tillhouse.sources.warehouse import Warehouse

# The recorded feeds cover 2025 and are replayed in deliveries split at these cutoff dates. Reports use
# a fixed run date so that results do not depend on the current time.
MID_YEAR = date(2025, 7, 1)
LAST_QUARTER = date(2025, 10, 1)
RUN_DATE = date(2026, 1, 31)


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_orders(read_records(spark, data_dir, ORDERS))


def typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_customers(read_records(spark, data_dir, CUSTOMERS))


def find_hot_customer_keys(spark: SparkSession, data_dir: str) -> HotKeys:
    """Find skewed customer keys with too many orders for one task, using the raw orders without casting."""
    return HotKeys.find(read_records(spark, data_dir, ORDERS), ["customer_id"])


def history(spark: SparkSession, data_dir: str) -> History:
    """Build customer history from the full snapshot and all CDC records without writing it."""
    return build_customer_history(
        typed_customers(spark, data_dir), read_records(spark, data_dir, CHANGES)
    )


def publish_history(warehouse: Warehouse, data_dir: str) -> StoredHistory:
    """Merge the full snapshot and all CDC records into the stored customer history."""
    spark = warehouse.spark
    stored_history = StoredHistory(warehouse)
    stored_history.merge(
        customer_events(
            typed_customers(spark, data_dir), read_records(spark, data_dir, CHANGES)
        )
    )
    return stored_history


def create_landing_folders(spark: SparkSession) -> dict[Feed, str]:
    return get_landing_folders(new_scratch_path(spark, "landing"))


def land_all_feeds(
    spark: SparkSession,
    data_dir: str,
    landing: dict[Feed, str] | None = None,
    file_filter: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> dict[Feed, str]:
    """Write the recorded files of all three feeds to landing folders (new by default) and return the folders."""
    landing = landing or create_landing_folders(spark)

    def land_feed(feed: Feed) -> None:
        land_files(file_filter(read_files(spark, data_dir, feed)), landing[feed])

    run_concurrently(spark, *(partial(land_feed, feed) for feed in FEEDS))
    return landing


def land_deliveries(
    spark: SparkSession, data_dir: str, *cutoffs: date
) -> Iterator[dict[Feed, str]]:
    """Split the recorded files at the cutoffs and land them in new folders, yielding after each delivery."""
    landing = create_landing_folders(spark)
    for index in range(len(cutoffs) + 1):
        yield land_all_feeds(
            spark,
            data_dir,
            landing,
            lambda files, index=index: split_into_deliveries(files, *cutoffs)[index],
        )


def parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'
                     THEN try_cast({expr} AS DATE) END"""


def parse_timestamp_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                          AND {expr} NOT LIKE '0000%'
                     THEN try_cast({expr} AS TIMESTAMP) END"""


TYPED_ORDERS_SQL = rf"""
parsed_orders AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(quantity, '\s*[+-]?\d+\s*') THEN try_cast(quantity AS INT) END AS quantity,
               CASE WHEN regexp_full_match(unit_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                    THEN try_cast(unit_price AS DECIMAL(12, 2)) END AS unit_price,
               {parse_date_sql("order_date")} AS order_date),
           raw
    FROM orders_raw raw),
typed_orders AS (
    SELECT *, (quantity * unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS total_amount,
           year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           date_trunc('month', order_date)::DATE AS month_start,
           coalesce(quantity > 0 AND unit_price > 0, false) AS is_valid,
           coalesce(order_status IN ('completed', 'shipped'), false) AS is_fulfilled
    FROM parsed_orders),
valid_orders AS (FROM typed_orders WHERE is_valid),
sales AS (FROM valid_orders WHERE is_fulfilled)"""

STANDARD_ATTRIBUTES_SQL = """
    upper(tier) AS tier,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(city, ' ')], ' ') AS city,
    CASE lower(trim(is_active, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active"""

TYPED_CUSTOMERS_SQL = f"""
typed_customers AS (
    SELECT * REPLACE ({parse_date_sql("signup_date")} AS signup_date, {STANDARD_ATTRIBUTES_SQL}) FROM customers_raw)"""


def history_sql(snapshot_rows: str = "true", change_rows: str = "true") -> str:
    """Build the ``events``, ``winners`` and ``history`` CTEs from snapshot and CDC rows matching the predicates."""
    return f"""{TYPED_CUSTOMERS_SQL},
events AS (
    SELECT customer_id, customer_name, email, signup_date, tier, city, 'true' AS is_active,
           'INITIAL' AS operation, signup_date::TIMESTAMP AS __START_AT, false AS from_feed
    FROM typed_customers WHERE {snapshot_rows}
    UNION ALL
    SELECT customer_id, customer_name, email, NULL, tier, city, is_active, operation,
           {parse_timestamp_sql("cdc_timestamp")}, true
    FROM customer_cdc_raw WHERE {change_rows}),
ranked_events AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, __START_AT
        ORDER BY list_position(['DELETE', 'UPDATE', 'INSERT', 'INITIAL'], operation) NULLS LAST,
                 customer_name DESC NULLS LAST, email DESC NULLS LAST, tier DESC NULLS LAST, city DESC NULLS LAST,
                 is_active DESC NULLS LAST, operation DESC NULLS LAST, signup_date DESC NULLS LAST) = 1 AS wins
    FROM events),
winners AS (
    SELECT * EXCLUDE (wins), lead(__START_AT) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS __END_AT
    FROM ranked_events WHERE wins AND customer_id IS NOT NULL AND __START_AT IS NOT NULL),
history AS (SELECT * EXCLUDE (from_feed) FROM winners WHERE operation IS DISTINCT FROM 'DELETE')"""


HISTORY_SQL = history_sql()


def effective_at_sql(alias: str, timestamp: str) -> str:
    return f"({alias}.__START_AT <= {timestamp} AND {timestamp} < coalesce({alias}.__END_AT, 'infinity'))"


def csv_lines_sql(feed: Feed, file_predicate: str = "true") -> str:
    """Build a SELECT of the non-blank lines in a feed's files, with their parsed ``fields`` and ``header``."""
    return rf"""
    SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
    FROM (SELECT '{feed.name}' AS feed, file_id, landed_at, line_no, line,
                 [nullif(IF(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
                  FOR field IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)] AS fields
          FROM (SELECT file_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
                FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines
                      FROM {feed.file_table} WHERE {file_predicate}))
          WHERE line != '')
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)"""


def csv_records_sql(feed: Feed, file_predicate: str = "true") -> str:
    """Build a SELECT of the records in a feed's files."""
    columns = ", ".join(
        f"fields[list_position(header, '{name}')] AS {name}" for name in feed.columns
    )
    return f"SELECT file_id, {columns} FROM ({csv_lines_sql(feed, file_predicate)}) WHERE NOT is_header"
