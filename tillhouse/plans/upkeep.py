"""Apply late-arriving and redelivered orders to existing tables without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT, ORDERS
from tillhouse.operators.keyed import greatest_per_key
from tillhouse.operators.merge import KeyedTable, MonthlyTable, cluster_for_writing
from tillhouse.operators.skew import HotKeys, repartition_by_key
from tillhouse.plans import gold, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse

LATEST_ORDERS_TABLE = "silver.orders_latest"
LATEST_ORDER_LAYERS_TABLE = "silver.orders_latest_layers"
ORDERS_WITHOUT_ID_TABLE = "silver.orders_without_id"
MONTHLY_ORDERS_TABLE = "silver.orders_by_month"

MONTH_PARTITION_COLUMNS = ("order_year", "order_month")

# Sort columns for deduplication: the row that sorts highest is the order's latest record.
LATEST_ORDER_SORT_COLUMNS = (
    LANDED_AT,
    "order_status",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_date",
    "payment_method",
    "shipping_city",
)


def newest_per_order(raw: DataFrame) -> DataFrame:
    """Deduplicate raw orders, keeping the latest record for each order id."""
    return greatest_per_key(raw, ["order_id"], LATEST_ORDER_SORT_COLUMNS)


def upsert_orders(warehouse: Warehouse, raw: DataFrame, load_id: int) -> DataFrame:
    """Upsert raw orders, keeping the most recently landed row per order id, and return the table.

    Rows with a null order id go to a separate table. Replaying a load with the same ``load_id`` is a no-op.
    """
    orders = raw.select(*ORDERS.columns, LANDED_AT)
    schema = orders.schema.toDDL()
    comment = "The row of each order that landed last"
    latest_table = KeyedTable.open(
        warehouse.table(LATEST_ORDER_LAYERS_TABLE), schema, comment, ["order_id"]
    )
    latest_table.table.expose(LATEST_ORDERS_TABLE, "true", comment)
    null_id_table = warehouse.table(ORDERS_WITHOUT_ID_TABLE)
    null_id_table.ensure(
        f"{schema}, {BATCH_COLUMN} bigint",
        "Order rows that came without an order id",
        [BATCH_COLUMN],
    )
    orders_with_id = orders.filter("order_id IS NOT NULL")
    hot_keys = HotKeys.find(orders_with_id, ["order_id"])

    def deduplicate(df: DataFrame) -> DataFrame:
        return newest_per_order(
            repartition_by_key(
                hot_keys.shrink(df, newest_per_order), hot_keys.keys, hot_keys.total
            )
        )

    run_concurrently(
        warehouse.spark,
        lambda: latest_table.merge(orders_with_id, deduplicate, cache=False),
        lambda: null_id_table.append_batch(orders.filter("order_id IS NULL"), load_id),
    )
    return latest_table.read()


def publish_orders_by_month(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Write all typed orders partitioned by year and month, so each month can be backfilled independently."""
    orders = cluster_for_writing(
        silver.clean_orders(raw).select(*silver.ORDER_COLUMNS), MONTH_PARTITION_COLUMNS
    )
    return warehouse.table(MONTHLY_ORDERS_TABLE).replace(
        orders, silver.ORDERS_COMMENT, MONTH_PARTITION_COLUMNS
    )


def backfill_months(
    warehouse: Warehouse, raw: DataFrame, months: Sequence[tuple[int, int]]
) -> Table:
    """Overwrite the given (year, month) partitions with their rows from ``raw``. Other partitions are untouched.

    ``raw`` is append-only bronze data; a month with no rows in it is left unchanged.
    """
    # Every parseable date starts with its year and month, and this prefix filter is pushed down to the Parquet scan.
    month_filter = " OR ".join(
        f"order_date LIKE '{year:04}-{month:02}-%'" for year, month in months
    )
    orders = silver.clean_orders(raw.filter(month_filter or "false")).filter(
        "order_date IS NOT NULL"
    )
    table = warehouse.table(MONTHLY_ORDERS_TABLE)
    table.replace_partitions(
        cluster_for_writing(
            orders.select(*silver.ORDER_COLUMNS), MONTH_PARTITION_COLUMNS, len(months)
        )
    )
    return table


class IncrementalDailyRevenue:
    """Daily revenue aggregate that merges new orders without rescanning old ones.

    Alongside the published metrics, each row stores its exact revenue and its values before the last update.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "gold.daily_revenue_running"
    ) -> None:
        self._totals = MonthlyTable.open(
            warehouse.table(name),
            f"""{gold.DAILY_REVENUE_SCHEMA}, _revenue decimal(38,2), _changed_by bigint, _rows_gained bigint,
                _revenue_before double, _orders_before bigint""",
            gold.COMMENTS[gold.DAILY_REVENUE_TABLE],
            gold.REVENUE_KEYS,
            self._add_up,
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def fold_in(self, orders: DataFrame, load_id: int) -> None:
        """Merge typed orders into the totals. Load ids must increase, and a replayed load is skipped."""
        deltas = gold.REVENUE_TOTALS.of(orders, F.count("*").alias("_rows_gained"))
        self._totals.merge(deltas.withColumn("_changed_by", F.lit(load_id)), load_id)

    def changes_of(self, load_id: int) -> DataFrame:
        """Return the groups updated by ``load_id``, which must be the latest load, with before and after metrics."""
        changed = self._totals.table.read().filter(F.col("_changed_by") == load_id)
        return changed.selectExpr(
            *gold.REVENUE_KEYS,
            "_rows_gained AS late_rows",
            "_revenue_before AS revenue_before",
            "Total_Revenue AS revenue_after",
            "_orders_before AS order_count_before",
            "order_count AS order_count_after",
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        """Merge each group's stored row with its delta. Either may be absent."""
        # If both exist, the stored metrics become the previous values. A single row keeps its own previous values.
        has_both = F.count("*") > 1
        revenue_before = F.when(has_both, F.max("Total_Revenue")).otherwise(
            F.max("_revenue_before")
        )
        orders_before = F.when(
            has_both, F.min_by("order_count", "_changed_by")
        ).otherwise(F.max("_orders_before"))
        totals = gold.REVENUE_TOTALS.add_up(
            df,
            F.max("_changed_by").alias("_changed_by"),
            F.max_by("_rows_gained", "_changed_by").alias("_rows_gained"),
            revenue_before.alias("_revenue_before"),
            F.coalesce(orders_before, F.lit(0)).alias("_orders_before"),
        )
        return gold.revenue_figures(
            totals, *(name for name in totals.columns if name.startswith("_"))
        )
