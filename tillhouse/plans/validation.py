"""Post-run validation queries for the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.operators.history import START_AT
from tillhouse.operators.keyed import union_all
from tillhouse.plans.bronze import get_header_names, to_column_name
from tillhouse.plans.customer_history import StoredHistory
from tillhouse.plans.gold import (
    CUSTOMER_360_TABLE,
    DAILY_REVENUE_TABLE,
    TOP_PRODUCTS_TABLE,
)
from tillhouse.plans.silver import ORDERS_TABLE
from tillhouse.session import create_literal_df
from tillhouse.sources.csv_lines import SOURCE_FILE_COLUMN
from tillhouse.sources.warehouse import CATALOG, Warehouse, is_bookkeeping

MONEY_COLUMNS = {
    ORDERS_TABLE: "total_amount",
    DAILY_REVENUE_TABLE: "Total_Revenue",
    CUSTOMER_360_TABLE: "lifetime_value",
    TOP_PRODUCTS_TABLE: "total_revenue",
}


def compute_table_totals(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return each table's ``row_count`` and the sum of its money column, if any, as ``amount_total``."""
    # Zero-count placeholder rows ensure that empty tables appear in the result.
    dfs = [
        create_literal_df(
            warehouse.spark,
            [(name, 0) for name in table_names],
            "table_name string, rows int",
        )
    ]
    for name in table_names:
        measures = (
            f"'{name}' AS table_name",
            "1 AS rows",
            f"{_money_column_sql(name)} AS amount",
        )
        dfs.append(warehouse.read(name).selectExpr(*measures))
    return (
        union_all(dfs)
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("amount").cast("double").alias("amount_total"),
        )
    )


def inspect_by_sql(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Report whether each fully qualified name resolves in SQL to a table rather than a view, and if so its totals."""
    warehouse.attach_all()
    catalog, queries = warehouse.spark.catalog, []
    for name in table_names:
        qualified_name = f"{CATALOG}.{warehouse.qualify(name)}"
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType != "VIEW"
        ):
            queries.append(
                f"SELECT '{name}', true, count(*), double(sum({_money_column_sql(name)})) FROM {qualified_name}"
            )
        else:
            queries.append(f"SELECT '{name}', false, bigint(NULL), double(NULL)")
    return warehouse.sql(" UNION ALL ".join(queries)).toDF(
        "table_name", "present", "row_count", "amount_total"
    )


def filled_rows(warehouse: Warehouse, feed: Feed, silver_table: str) -> DataFrame:
    """Count the non-null values in the silver table for each of the feed's header columns."""
    header_names = get_header_names(warehouse.table(feed.bronze_table), feed)
    counts = F.array(
        *(
            F.struct(F.lit(name), F.count(to_column_name(name, feed)))
            for name in header_names
        )
    )
    entries = counts.cast(
        "array<struct<column_name string, silver_filled_rows bigint>>"
    ).alias("entries")
    return warehouse.read(silver_table).agg(entries).select(F.inline("entries"))


def snapshot_table_contents(
    warehouse: Warehouse, table_names: Sequence[str]
) -> DataFrame:
    """Serialize every row of the given tables to JSON for ``compare_contents``. Bronze rows include their source file."""
    dfs = []
    for name in table_names:
        df = warehouse.read(name)
        content = F.to_json(
            F.struct(
                *(
                    c
                    for c in df.columns
                    if c == SOURCE_FILE_COLUMN or not is_bookkeeping(c)
                )
            )
        )
        dfs.append(
            df.select(F.lit(name), content, F.expr(_money_column_sql(name))).toDF(
                "table_name", "content", "amount"
            )
        )
    return union_all(dfs)


def compare_contents(
    before: DataFrame, after: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Diff two snapshots per table: row counts, amounts, and rows removed and added. A changed row counts as both."""
    all_tables = create_literal_df(
        before.sparkSession, [(name,) for name in table_names], "table_name string"
    )
    dfs = [
        before.withColumn("is_old", F.lit(True)),
        after.withColumn("is_old", F.lit(False)),
        all_tables,
    ]
    grouped = union_all(dfs).groupBy("table_name", "content", "amount")
    row_counts = grouped.agg(
        F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new")
    )
    return row_counts.groupBy("table_name").agg(
        F.expr("sum(old) AS rows_before"),
        F.expr("sum(new) AS rows_after"),
        F.expr("sum(greatest(old - new, 0)) AS rows_removed"),
        F.expr("sum(greatest(new - old, 0)) AS rows_added"),
        F.expr("double(sum(amount * nullif(old, 0))) AS amount_before"),
        F.expr("double(sum(amount * nullif(new, 0))) AS amount_after"),
    )


def versions_of(warehouse: Warehouse, customer_id: str) -> DataFrame:
    """Return a customer's versions, oldest first."""
    return StoredHistory(warehouse).versions_of(customer_id).orderBy(START_AT)


def get_top_revenue_groups(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the top (date, city, payment method) groups by revenue, ranked from 1 in ``place``."""
    order_by = "Total_Revenue DESC, order_date, shipping_city, payment_method"
    return warehouse.spark.sql(
        f"""SELECT row_number() OVER (ORDER BY {order_by}) AS place, *
            FROM (SELECT * FROM {warehouse.qualify(DAILY_REVENUE_TABLE)} ORDER BY {order_by} LIMIT :count)""",
        {"count": limit},
    )


def count_customers_per_segment(warehouse: Warehouse) -> DataFrame:
    """Count the customers in each value segment."""
    return warehouse.spark.sql(
        f"SELECT customer_segment, count(*) AS customer_count FROM {warehouse.qualify(CUSTOMER_360_TABLE)} GROUP BY ALL"
    )


def _money_column_sql(table_name: str) -> str:
    return f"CAST({MONEY_COLUMNS.get(table_name, 'NULL')} AS decimal(38,2))"
