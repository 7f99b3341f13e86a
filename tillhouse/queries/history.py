"""Queries that build, maintain and read the SCD Type 2 customer history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import dimension
from tillhouse.feeds import CHANGES, CUSTOMER_ATTRIBUTES, CUSTOMERS, ORDERS
from tillhouse.operators.history import END, START_AT
from tillhouse.operators.skew import join_lookup
from tillhouse.plans import silver, validation
from tillhouse.plans.customer_history import (
    StoredHistory,
    customer_events,
    update_current_customers,
)
from tillhouse.plans.star import CUSTOMER_VERSIONS_TABLE, FACTS_TABLE, SalesStar
from tillhouse.queries.inputs import (
    HISTORY_SQL,
    LAST_QUARTER,
    MID_YEAR,
    STANDARD_ATTRIBUTES_SQL,
    TYPED_ORDERS_SQL,
    find_hot_customer_keys,
    history,
    history_sql,
    effective_at_sql,
    publish_history,
    typed_customers,
    typed_orders,
)
from tillhouse.sources.dataset import read_records
from tillhouse.sources.replay import (
    append_bronze_batches,
    split_into_deliveries,
    filter_landed_before,
)
from tillhouse.sources.warehouse import Warehouse

NEW_YEAR = date(2026, 1, 1)
ATTRIBUTES_SQL = ", ".join(CUSTOMER_ATTRIBUTES)


def silver_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 customer dimension from the snapshot and all CDC events."""
    return publish_history(Warehouse.private(spark), data_dir).read().versions


SILVER_CUSTOMER_HISTORY_SQL = f"WITH {HISTORY_SQL} FROM history"


def customer_history_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history from the mid-year snapshot. A second load with the full snapshot is a no-op."""
    warehouse = Warehouse.private(spark)
    raw_customers = read_records(spark, data_dir, CUSTOMERS)
    for snapshot in (filter_landed_before(raw_customers, MID_YEAR), raw_customers):
        stored_history = StoredHistory(warehouse)
        stored_history.load_snapshot_once(silver.clean_customers(snapshot))
    return stored_history.read().versions


MID_YEAR_ROWS_SQL = f"landed_at < '{MID_YEAR}'"
CUSTOMER_HISTORY_INITIAL_LOAD_SQL = (
    f"WITH {history_sql(MID_YEAR_ROWS_SQL, change_rows='false')} FROM history"
)


def customer_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history from the mid-year snapshot, then merge three CDC batches into it as a stream."""
    warehouse = Warehouse.private(spark)
    stored_history = StoredHistory(warehouse)
    snapshot = filter_landed_before(read_records(spark, data_dir, CUSTOMERS), MID_YEAR)
    stored_history.load_snapshot_once(silver.clean_customers(snapshot))
    change_batches = split_into_deliveries(
        read_records(spark, data_dir, CHANGES), MID_YEAR, LAST_QUARTER
    )
    for bronze_table in append_bronze_batches(warehouse, CHANGES, change_batches):
        stored_history.follow(bronze_table)
    return stored_history.read().versions


CUSTOMER_HISTORY_INCREMENTAL_SQL = f"WITH {history_sql(MID_YEAR_ROWS_SQL)} FROM history"


def customer_history_lookup(
    spark: SparkSession, data_dir: str, customer_id: str = "CUST-0001"
) -> DataFrame:
    """Return one customer's versions from the published history, oldest first."""
    return validation.versions_of(
        publish_history(Warehouse.private(spark), data_dir).warehouse, customer_id
    )


CUSTOMER_HISTORY_LOOKUP_SQL = (
    f"{SILVER_CUSTOMER_HISTORY_SQL} WHERE customer_id = 'CUST-0001' ORDER BY __START_AT"
)


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the published history for overlapping or empty validity intervals, and count gaps between versions."""
    return publish_history(Warehouse.private(spark), data_dir).read().integrity()


HISTORY_INTEGRITY_AUDIT_SQL = f"""
WITH {HISTORY_SQL}
SELECT CASE WHEN last_end = __START_AT THEN 'follows_directly' WHEN last_end < __START_AT THEN 'follows_a_gap'
            ELSE 'first' END AS finding,
       count(*) AS version_count, count(DISTINCT customer_id) AS key_count, false AS is_fault
FROM (SELECT *, lag(__END_AT) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS last_end FROM history)
GROUP BY finding"""


def customer_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches of snapshot records and CDC events into a current-state customer table."""
    warehouse = Warehouse.private(spark)
    snapshot_batches = split_into_deliveries(
        read_records(spark, data_dir, CUSTOMERS), MID_YEAR, LAST_QUARTER
    )
    change_batches = split_into_deliveries(
        read_records(spark, data_dir, CHANGES), MID_YEAR, LAST_QUARTER
    )
    for snapshot, changes in zip(snapshot_batches, change_batches):
        current_customers = update_current_customers(
            warehouse, customer_events(silver.clean_customers(snapshot), changes)
        )
    return current_customers.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col(START_AT).alias("updated_at")
    )


CUSTOMER_CURRENT_UPSERT_SQL = f"""
WITH {HISTORY_SQL} SELECT customer_id, {ATTRIBUTES_SQL}, __START_AT AS updated_at FROM history WHERE __END_AT IS NULL"""


def deleted_customer_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the names and emails of deleted customers in the stored history, keeping their versions."""
    stored_history = publish_history(Warehouse.private(spark), data_dir)
    stored_history.redact_deleted()
    return stored_history.read().versions.selectExpr(
        "customer_id",
        "customer_name",
        "email",
        "tier",
        "city",
        START_AT,
        END,
        "redacted IS TRUE AS redacted",
    )


DELETED_CUSTOMER_REDACTION_SQL = f"""
WITH {HISTORY_SQL}
SELECT customer_id, IF(redacted, NULL, customer_name) AS customer_name, IF(redacted, NULL, email) AS email,
       tier, city, __START_AT, __END_AT, redacted
FROM (SELECT *, bool_and(__END_AT IS NOT NULL) OVER (PARTITION BY customer_id) AS redacted FROM history)"""


def customers_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = MID_YEAR
) -> DataFrame:
    """Return a point-in-time snapshot of the customer table."""
    versions = history(spark, data_dir).as_of(as_of_date)
    return versions.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col(START_AT).alias("version_start")
    )


CUSTOMERS_AS_OF_SQL = f"""
WITH {HISTORY_SQL}
SELECT customer_id, {ATTRIBUTES_SQL}, __START_AT AS version_start
FROM history WHERE {effective_at_sql("history", f"TIMESTAMP '{MID_YEAR}'")}"""


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes between the mid-year and new-year customer snapshots."""
    return history(spark, data_dir).net_changes(MID_YEAR, NEW_YEAR, CUSTOMER_ATTRIBUTES)


def customer_snapshot_sql(as_of_date: date, row_filter: str = "true") -> str:
    """Build a SELECT of customers at ``as_of_date``, using the snapshot and CDC rows that match ``row_filter``."""
    as_of_filter = effective_at_sql("history", f"TIMESTAMP '{as_of_date}'")
    return f"WITH {history_sql(row_filter, row_filter)} SELECT customer_id, {ATTRIBUTES_SQL} FROM history WHERE {as_of_filter}"


def diff_snapshots_sql(earlier_sql: str, later_sql: str) -> str:
    return f"""
    WITH earlier AS ({earlier_sql}), later AS ({later_sql})
    SELECT customer_id, IF(customer_id IN (SELECT customer_id FROM earlier), 'UPDATE', 'INSERT') AS operation,
           {ATTRIBUTES_SQL}
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT customer_id, 'DELETE', {ATTRIBUTES_SQL} FROM earlier ANTI JOIN later USING (customer_id)"""


CUSTOMER_SNAPSHOT_DIFF_SQL = diff_snapshots_sql(
    customer_snapshot_sql(MID_YEAR), customer_snapshot_sql(NEW_YEAR)
)


def customer_backdated_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that late-arriving changes make to the mid-year customer snapshot."""
    snapshot, changes = (
        read_records(spark, data_dir, feed) for feed in (CUSTOMERS, CHANGES)
    )
    known_events = customer_events(
        silver.clean_customers(filter_landed_before(snapshot, MID_YEAR)),
        filter_landed_before(changes, MID_YEAR),
    )
    return dimension.compute_backdated_corrections(
        known_events,
        customer_events(silver.clean_customers(snapshot), changes),
        MID_YEAR,
    )


CUSTOMER_BACKDATED_CORRECTIONS_SQL = diff_snapshots_sql(
    customer_snapshot_sql(MID_YEAR, MID_YEAR_ROWS_SQL), customer_snapshot_sql(MID_YEAR)
)


def customer_history_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer history attributes, add the signup date to every version and collapse no-op versions."""
    return dimension.conformed_history(
        history(spark, data_dir), typed_customers(spark, data_dir)
    )


CUSTOMER_HISTORY_CONFORMED_SQL = f"""
WITH {HISTORY_SQL},
marked AS (
    SELECT *, lag(__END_AT) OVER w IS DISTINCT FROM __START_AT
              OR lag(({ATTRIBUTES_SQL})) OVER w IS DISTINCT FROM ({ATTRIBUTES_SQL}) AS opens
    FROM (SELECT * REPLACE ({STANDARD_ATTRIBUTES_SQL}) FROM history)
    WINDOW w AS (PARTITION BY customer_id ORDER BY __START_AT)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS version,
           (SELECT min(signup_date) FROM typed_customers c WHERE c.customer_id = marked.customer_id) AS signup
    FROM marked)
SELECT customer_id, {ATTRIBUTES_SQL}, signup AS signup_date, min(__START_AT) AS __START_AT,
       last(__END_AT ORDER BY numbered.__START_AT) AS __END_AT, count(*) AS version_count
FROM numbered GROUP BY customer_id, version, {ATTRIBUTES_SQL}, signup"""


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's tier and city as of the end of the order date."""
    orders = typed_orders(spark, data_dir)
    hot_keys = find_hot_customer_keys(spark, data_dir)
    return dimension.orders_with_version(orders, history(spark, data_dir), hot_keys)


END_OF_ORDER_DATE_SQL = "order_date + TIME '23:59:59'"

ORDERS_WITH_CUSTOMER_VERSION_SQL = f"""
WITH {TYPED_ORDERS_SQL}, {HISTORY_SQL}
SELECT order_id, o.customer_id, order_date, total_amount, tier, city, __START_AT AS version_start
FROM typed_orders o
LEFT JOIN history v ON v.customer_id = o.customer_id AND {effective_at_sql("v", END_OF_ORDER_DATE_SQL)}"""


def sales_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema in two runs and return the facts with their keys, flagging those re-keyed by late changes."""
    warehouse = Warehouse.private(spark)
    feed_batches = (
        split_into_deliveries(read_records(spark, data_dir, feed), LAST_QUARTER)
        for feed in (ORDERS, CUSTOMERS, CHANGES)
    )
    for load_id, (orders, snapshot, changes) in enumerate(zip(*feed_batches)):
        events = customer_events(silver.clean_customers(snapshot), changes)
        SalesStar(warehouse).load(silver.clean_orders(orders), events, load_id)
    version_starts = warehouse.read(CUSTOMER_VERSIONS_TABLE).select(
        "customer_key", F.col(START_AT).alias("version_start")
    )
    return join_lookup(
        warehouse.read(FACTS_TABLE), version_starts, ["customer_key"]
    ).selectExpr(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "total_amount",
        "customer_key",
        "product_key",
        "version_start",
        "repointed_by IS NOT NULL AS repointed",
    )


FIRST_LOAD_SQL = f"landed_at < '{LAST_QUARTER}'"

# Matches ``sales_star_load`` but omits the surrogate keys, whose values are arbitrary.
SALES_STAR_FACTS_SQL = f"""
WITH {TYPED_ORDERS_SQL},
early AS (WITH {history_sql(FIRST_LOAD_SQL, FIRST_LOAD_SQL)} FROM history), final AS (WITH {HISTORY_SQL} FROM history)
SELECT order_id, o.customer_id, product_id, order_date, total_amount, final.__START_AT AS version_start,
       o.{FIRST_LOAD_SQL} AND early.__START_AT IS DISTINCT FROM final.__START_AT AS repointed
FROM valid_orders o
LEFT JOIN early ON early.customer_id = o.customer_id AND {effective_at_sql("early", END_OF_ORDER_DATE_SQL)}
LEFT JOIN final ON final.customer_id = o.customer_id AND {effective_at_sql("final", END_OF_ORDER_DATE_SQL)}"""
