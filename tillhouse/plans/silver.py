"""Silver layer: typed orders and standardized customers, published with data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, LANDED_AT, ORDERS, Feed
from tillhouse.functions.parsing import (
    to_date,
    to_flag,
    to_price,
    to_quantity,
    cast_columns_to_string,
)
from tillhouse.operators.increments import (
    Backlog,
    recompute_revised_batches,
    get_state_fingerprint,
)
from tillhouse.operators.quality import (
    Action,
    Rule,
    RuleCount,
    RuleViolationError,
    failed_rule_names,
    keep_condition,
    warn_only,
    validate_and_write,
)
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse, is_bookkeeping

ORDERS_TABLE = "silver.orders"
CUSTOMERS_TABLE = "silver.customers"
QUARANTINE_TABLE = "silver.orders_quarantine"
QUALITY_LOG = "ops.quality_log"

ORDERS_COMMENT = (
    "Orders with typed quantity, price and date, and with their amount, year and month"
)

ORDER_COLUMNS = (*ORDERS.columns, "total_amount", "order_year", "order_month")

# Data quality rules. Reports and alerts reference them by name.
ORDER_RULES = (
    Rule("order_id_is_not_null", "order_id IS NOT NULL"),
    Rule("quantity_greater_than_zero", "quantity > 0", Action.DROP),
    Rule("unit_price_greater_than_zero", "unit_price > 0", Action.DROP),
    Rule("order_date_is_not_null", "order_date IS NOT NULL"),
)
CUSTOMER_RULES = (
    Rule("customer_id_is_not_null", "customer_id IS NOT NULL", Action.FAIL),
    Rule("email has @", "email LIKE '%@%'"),
)

# A typed order is valid if no rule drops it, and counts as revenue if it has one of these two statuses.
IS_VALID = keep_condition(ORDER_RULES)
IS_FULFILLED = "order_status IN ('completed', 'shipped')"
IS_SALE = f"{IS_FULFILLED} AND {IS_VALID}"


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse quantity, price and date, and derive amount, year and month. All rows and other columns are preserved."""
    parsers = {"quantity": to_quantity, "unit_price": to_price, "order_date": to_date}
    # With a plain projection, Spark would inline the parsing into every downstream filter and re-evaluate it. A
    # generator acts as an optimizer barrier while still allowing predicate pushdown on the other columns.
    parsed_columns = F.inline(
        F.array(F.struct(*(parse(name).alias(name) for name, parse in parsers.items())))
    )
    return raw.select(
        *(name for name in raw.columns if name not in parsers), parsed_columns
    ).selectExpr(
        *raw.columns,
        "quantity * unit_price AS total_amount",
        "year(order_date) AS order_year",
        "month(order_date) AS order_month",
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return the typed orders with a positive quantity and price."""
    return orders.filter(IS_VALID)


def filter_sales(orders: DataFrame) -> DataFrame:
    """Return the typed orders that are both fulfilled and valid."""
    return orders.filter(IS_SALE)


def get_extra_columns(raw: DataFrame, feed: Feed) -> list[str]:
    """Return the source columns that are not in the feed's declared schema. Silver passes them through unchanged."""
    return [
        name
        for name in raw.columns
        if name not in (*feed.columns, LANDED_AT) and not is_bookkeeping(name)
    ]


def clean_customers(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the signup date and active flag, and normalize the case of tier and city. Whitespace is not trimmed."""
    cleaned_columns = {
        "signup_date": to_date("signup_date"),
        **standardize_attributes(),
    }
    return raw.select(*CUSTOMERS.columns, *extra_columns).withColumns(cleaned_columns)


def standardize_attributes() -> dict[str, Column]:
    """Return expressions that uppercase the tier, title-case the city and parse the active flag as a boolean."""
    return {
        "tier": F.upper("tier"),
        "city": F.initcap("city"),
        "is_active": to_flag("is_active"),
    }


def as_initial_changes(customers: DataFrame) -> DataFrame:
    """Convert cleaned customers to initial CDC events, marked active and timestamped with the signup date."""
    return customers.withColumns(
        {
            "is_active": F.lit("true"),
            "cdc_timestamp": F.col("signup_date").cast("string"),
            "operation": F.lit("INITIAL"),
        }
    )


def publish_orders(warehouse: Warehouse, raw: DataFrame, legacy: bool = False) -> Table:
    """Overwrite silver orders. Rows without a positive quantity and price are dropped, except in legacy mode."""
    table = warehouse.table(ORDERS_TABLE)
    orders = clean_orders(raw).select(*ORDER_COLUMNS)
    rules = warn_only(ORDER_RULES) if legacy else ORDER_RULES
    write_with_quality_checks(
        warehouse,
        "orders",
        orders,
        rules,
        lambda valid_df: table.replace(valid_df, ORDERS_COMMENT),
    )
    return table


def publish_orders_incremental(
    warehouse: Warehouse, bronze: Table, legacy: bool = False
) -> Table:
    """Incrementally update silver orders from an ingested bronze table, processing only new batches.

    Cleaning is row-level, so the result matches ``publish_orders``. Batches affected by a file withdrawal are
    reprocessed. Silver gets a full refresh if it was built from a different bronze table or with different rules.
    """

    def parse_orders(records: DataFrame) -> DataFrame:
        raw = cast_columns_to_string(records, ORDERS.columns)
        return clean_orders(raw).select(
            *ORDER_COLUMNS, *get_extra_columns(raw, ORDERS), BATCH_COLUMN
        )

    table = warehouse.table(ORDERS_TABLE)
    rules = warn_only(ORDER_RULES) if legacy else ORDER_RULES
    row_filter = keep_condition(rules)
    recompute_revised_batches(
        bronze,
        table,
        row_filter,
        lambda records: parse_orders(records).filter(row_filter),
    )
    if backlog := Backlog(bronze, table, row_filter):
        is_retry = not backlog.starts_anew and table.last_batch() > table.sealed_batch
        counts = validate_and_write(
            parse_orders(backlog.rows()),
            rules,
            lambda valid_df: backlog.extend(valid_df, ORDERS_COMMENT),
        )
        # Log the counts before sealing the batches, so a failure between the two steps cannot lose them.
        if not (is_retry and _is_logged(warehouse, get_state_fingerprint(bronze))):
            log_rule_counts(warehouse, "orders", counts, get_state_fingerprint(bronze))
        backlog.clear()
    return table


def publish_customers(
    warehouse: Warehouse, raw: DataFrame, legacy: bool = False
) -> Table:
    """Overwrite silver customers, or raise ``RuleViolationError`` and leave the table unchanged if any id is null.

    In legacy mode the rules only warn, and the rows are converted with ``as_initial_changes``.
    """
    table = warehouse.table(CUSTOMERS_TABLE)
    customers = clean_customers(raw, *get_extra_columns(raw, CUSTOMERS))
    rules = CUSTOMER_RULES
    if legacy:
        customers = as_initial_changes(customers)
        rules = warn_only(rules)
    comment = "Customer snapshot records with a typed signup date and standardized tier and city"
    write_with_quality_checks(
        warehouse,
        "customers",
        customers,
        rules,
        lambda valid_df: table.replace(valid_df, comment),
    )
    return table


def publish_quarantine(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Quarantine each order that fails a rule, storing its raw values, failed rules and whether it is dropped."""
    orders = clean_orders(raw.withColumn("_raw", F.struct(*raw.columns)))
    failed_orders = orders.select(
        "_raw.*",
        failed_rule_names(ORDER_RULES).alias("failed_rules"),
        F.expr(f"({IS_VALID}) IS NOT TRUE AS dropped"),
    ).filter("failed_rules != ''")
    return warehouse.table(QUARANTINE_TABLE).replace(
        failed_orders, "Raw orders that break a quality rule"
    )


def write_with_quality_checks(
    warehouse: Warehouse,
    dataset: str,
    df: DataFrame,
    rules: Sequence[Rule],
    write: Callable[[DataFrame], object],
) -> None:
    """Apply the rules, write the retained rows and log the counts. Fatal violations are logged before raising."""
    counts = validate_and_write(df, rules, write)
    log_rule_counts(warehouse, dataset, counts)
    if any(count.is_fatal for count in counts):
        raise RuleViolationError(dataset, counts)


def log_rule_counts(
    warehouse: Warehouse,
    dataset: str,
    counts: Sequence[RuleCount],
    load_tag: str | None = None,
) -> None:
    """Append one check's pass and fail counts to the quality log. ``load_tag`` optionally identifies the load."""
    entries = create_literal_df(
        warehouse.spark,
        [
            (dataset, c.rule.name, str(c.rule.action), c.passed, c.failed, c.is_fatal)
            for c in counts
        ],
        "dataset string, rule string, action string, passed bigint, failed bigint, stopped_refresh boolean",
    ).withColumns(
        {"load": F.lit(load_tag).cast("string"), "checked_at": F.current_timestamp()}
    )
    comment = "Passes and failures of every quality rule at every check"
    warehouse.table(QUALITY_LOG).ensure(entries.schema, comment).append(
        entries.coalesce(1)
    )


def _is_logged(warehouse: Warehouse, load_tag: str) -> bool:
    log = warehouse.table(QUALITY_LOG)
    return log.exists and not log.read().filter(F.col("load") == load_tag).isEmpty()
