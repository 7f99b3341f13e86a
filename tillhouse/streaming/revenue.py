"""Revenue tables updated incrementally from the bronze orders table.

Orders can arrive months late and must still be counted, so none of these streams uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT
from tillhouse.operators.keyed import (
    greatest_per_key,
    sum_per_key,
    top_n_per_key,
    union_all,
)
from tillhouse.operators.merge import (
    PART,
    MonthlyTable,
    cluster_for_writing,
    month_partition,
    touched_by,
)
from tillhouse.plans import gold, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import BATCH_COLUMN, Table
from tillhouse.streaming.runner import Flow

LIVE_REVENUE_TABLE = "gold.daily_revenue_live"
ON_TIME_REVENUE_TABLE = "gold.on_time_revenue"
LATE_SALES_TABLE = "gold.late_sales"
PRODUCT_DAYS_TABLE = "gold.product_daily_sales"
TRENDING_TABLE = "gold.trending_products"

# Daily revenue is finalized this many days after the day ends.
GRACE_DAYS = 3

TRENDING_DAYS = 7
TRENDING_TOP_N = 10
TRENDING_MEASURES = ("revenue", "items_sold")


def update_daily_revenue(orders: Table) -> DataFrame:
    """Incrementally update and return daily revenue.

    The streaming state has one row per day, city and payment method. Each batch upserts the groups it changed.
    """
    revenue_table = MonthlyTable.open(
        orders.warehouse.table(LIVE_REVENUE_TABLE),
        gold.DAILY_REVENUE_SCHEMA,
        gold.COMMENTS[gold.DAILY_REVENUE_TABLE],
        gold.REVENUE_KEYS,
        lambda df: greatest_per_key(df, gold.REVENUE_KEYS, [BATCH_COLUMN]),
    )
    flow = Flow(revenue_table.table, orders)
    flow.catch_up(
        gold.daily_revenue(silver.clean_orders(flow.read(orders))),
        revenue_table.merge,
        mode="update",
    )
    return revenue_table.read()


def close_days(orders: Table) -> DataFrame:
    """Aggregate daily sales that arrive within the grace period, and route late or undated sales to a separate table.

    Lateness is based on each sale's ``landed_at``. Since orders stream in landing order, a day's on-time totals
    are final once its grace period ends. Returns on-time and late row counts and revenue per day.
    """
    warehouse = orders.warehouse
    measures = ["on_time_rows", "on_time_revenue"]
    on_time_table = MonthlyTable.open(
        warehouse.table(ON_TIME_REVENUE_TABLE),
        "order_date date, on_time_rows bigint, on_time_revenue decimal(38,2)",
        "Sales per day that landed before the day closed",
        ["order_date"],
        lambda df: sum_per_key(df, ["order_date"], measures),
    )
    flow = Flow(on_time_table.table, orders)
    sales_df = silver.filter_sales(silver.clean_orders(flow.read(orders))).select(
        *silver.ORDER_COLUMNS, LANDED_AT
    )
    late_table = warehouse.table(LATE_SALES_TABLE).ensure(
        f"{sales_df.schema.toDDL()}, {BATCH_COLUMN} bigint",
        "Sales without a date or of a day that had closed",
        [BATCH_COLUMN],
    )
    is_on_time = F.expr(
        f"(datediff(to_date({LANDED_AT}), order_date) <= {GRACE_DAYS}) IS TRUE"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_date = batch_df.filter(is_on_time).groupBy("order_date")
        totals_df = by_date.agg(
            F.count("*").alias("on_time_rows"),
            F.sum("total_amount").alias("on_time_revenue"),
        )
        run_concurrently(
            warehouse.spark,
            lambda: on_time_table.merge(totals_df, batch_id),
            lambda: late_table.append_batch(batch_df.filter(~is_on_time), batch_id),
        )

    flow.catch_up(sales_df, process_batch)
    late_sales_df = late_table.read().selectExpr(
        "order_date", "1 AS late_rows", "total_amount AS late_revenue"
    )
    combined_df = union_all(
        [on_time_table.read(), late_sales_df.filter("order_date IS NOT NULL")]
    )
    return sum_per_key(
        combined_df, ["order_date"], [*measures, "late_rows", "late_revenue"]
    ).selectExpr(
        "order_date",
        "coalesce(on_time_rows, 0) AS on_time_rows",
        "coalesce(double(on_time_revenue), 0) AS on_time_revenue",
        "coalesce(late_rows, 0) AS late_rows",
        "coalesce(double(late_revenue), 0) AS late_revenue",
    )


def update_trending_products(orders: Table) -> DataFrame:
    """Update and return the top ten products by revenue for each seven-day sliding window.

    Late sales can move any product into any window's top ten, so daily totals are stored for all products. Totals
    only increase, so the only candidates are a window's previous top ten and the products with new sales in it.
    """
    warehouse = orders.warehouse
    keys = ["order_date", "product_id"]
    totals_ddl = "product_id string, revenue decimal(38,2), items_sold bigint"
    daily_table = warehouse.table(PRODUCT_DAYS_TABLE).ensure(
        f"order_date date, {totals_ddl}, {PART} int, {BATCH_COLUMN} bigint",
        "Revenue and items per product, day and batch",
        [PART, BATCH_COLUMN],
    )
    ranking_table = MonthlyTable.open(
        warehouse.table(TRENDING_TABLE),
        f"period_start date, place int, {totals_ddl}",
        "The products with the most revenue in every sliding seven-day period",
        ["period_start"],
        lambda df: _get_top_products_per_period(
            greatest_per_key(df, ["period_start", "product_id"], ["revenue"])
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = sum_per_key(batch_df, keys, TRENDING_MEASURES).withColumn(
            PART, month_partition("order_date")
        )
        daily_table.append_batch(cluster_for_writing(daily_df, [PART]), batch_id)
        ranking_table.merge(
            _get_top_products_per_period(
                _recompute_period_totals(daily_table.read(), batch_id)
            ),
            batch_id,
        )

    flow = Flow(ranking_table.table, orders)
    sales_df = silver.filter_sales(silver.clean_orders(flow.read(orders))).dropna(
        subset=keys
    )
    flow.catch_up(
        sales_df.selectExpr(*keys, "total_amount AS revenue", "quantity AS items_sold"),
        process_batch,
    )
    return ranking_table.read().withColumn("revenue", F.col("revenue").cast("double"))


def _recompute_period_totals(daily_df: DataFrame, batch_id: int) -> DataFrame:
    """Recompute the full totals for each product and sliding window with sales in this batch.

    Reads of earlier batches are limited to those products and the month partitions that overlap those windows.
    """
    max_offset = TRENDING_DAYS - 1
    new_df = daily_df.filter(F.col(BATCH_COLUMN) == batch_id)
    prior_df = daily_df.filter(F.col(BATCH_COLUMN) < batch_id)
    months = F.array_distinct(
        F.array(
            *(
                month_partition(F.date_add("order_date", offset))
                for offset in (-max_offset, max_offset)
            )
        )
    )
    overlapping_df = touched_by(
        prior_df,
        new_df.select("product_id", F.explode(months).alias(PART)),
        ["product_id", PART],
    )
    # Repartition by product first, so daily totals can be exploded into their seven windows without another shuffle.
    return (
        union_all([new_df, overlapping_df])
        .repartition("product_id")
        .withColumn("days_in", F.explode(F.sequence(F.lit(0), F.lit(max_offset))))
        .groupBy(
            F.date_sub("order_date", "days_in").alias("period_start"), "product_id"
        )
        .agg(
            *(F.sum(name).alias(name) for name in TRENDING_MEASURES),
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
        )
        .filter(F.col(BATCH_COLUMN) == batch_id)
    )


def _get_top_products_per_period(totals_df: DataFrame) -> DataFrame:
    # Doubles sort much faster than high-precision decimals, so the decimal value is only used to break ties.
    sort_order = [
        F.col("revenue").cast("double").desc(),
        F.desc("revenue"),
        F.asc("product_id"),
    ]
    return top_n_per_key(totals_df, ["period_start"], sort_order, TRENDING_TOP_N)
