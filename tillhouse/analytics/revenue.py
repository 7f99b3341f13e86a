"""Revenue by period and city, computed from the sales in typed orders.

The per-city windows run over daily totals, so a partition has at most one row per day regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.keyed import sum_per_key
from tillhouse.operators.skew import HotKeys, repartition_by_key
from tillhouse.plans.silver import filter_sales

ROLLUP_LEVELS = ("order_year", "order_month", "shipping_city", "payment_method")


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Return revenue and exact distinct buyer counts with subtotals. ``depth`` is a row's number of grouping levels.

    A buyer is counted at their first sale in each group. These counts are additive, so no task holds a set of buyers.
    """
    measures = ["total_amount", "quantity", "orders"]
    sales = filter_sales(orders).withColumn(
        "orders", F.isnotnull("order_id").cast("int")
    )
    sales = sales.select("customer_id", *ROLLUP_LEVELS, *measures)
    hot_keys = HotKeys.find(sales, ["customer_id"])
    sales = hot_keys.shrink(
        sales, lambda df: sum_per_key(df, ["customer_id", *ROLLUP_LEVELS], measures)
    )
    customer_window = Window.partitionBy("customer_id").orderBy(*ROLLUP_LEVELS)
    is_first = [F.lag("customer_id").over(customer_window).isNull()]
    for level in ROLLUP_LEVELS:
        is_first.append(
            is_first[-1] | ~F.lag(level).over(customer_window).eqNullSafe(F.col(level))
        )
    buyer_flags = {
        f"buyers_{depth}": (flag & F.isnotnull("customer_id")).cast("int")
        for depth, flag in enumerate(is_first)
    }
    # A rollup copies each row once per level, so pre-aggregate the sales to the finest grain.
    pre_aggregated = sum_per_key(
        repartition_by_key(sales, hot_keys.keys, hot_keys.total).withColumns(
            buyer_flags
        ),
        ROLLUP_LEVELS,
        [*measures, *buyer_flags],
    )
    totals = pre_aggregated.rollup(*ROLLUP_LEVELS).agg(
        (F.lit(len(ROLLUP_LEVELS)) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("total_amount").cast("double").alias("revenue"),
        F.sum("orders").alias("order_count"),
        F.sum("quantity").alias("items_sold"),
        F.array(*map(F.sum, buyer_flags)).alias("buyers"),
    )
    return totals.selectExpr(
        "depth",
        *ROLLUP_LEVELS,
        "revenue",
        "order_count",
        "items_sold",
        "buyers[depth] AS buyers",
    )


def city_days(orders: DataFrame) -> DataFrame:
    """Return the exact ``revenue`` for each city and date with a sale."""
    dated_sales = filter_sales(orders).filter("order_date IS NOT NULL")
    return dated_sales.groupBy("shipping_city", "order_date").agg(
        F.sum("total_amount").alias("revenue")
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return each city's daily revenue with its rolling 7-day total, month-to-date total and week-over-week ratio."""
    revenue = F.sum("revenue")
    epoch_day = F.unix_date("order_date")
    city_window = Window.partitionBy("shipping_city").orderBy(epoch_day)
    month_window = Window.partitionBy(
        "shipping_city", F.trunc("order_date", "month")
    ).orderBy(epoch_day)
    return city_days(orders).select(
        "shipping_city",
        "order_date",
        F.col("revenue").cast("double"),
        revenue.over(city_window.rangeBetween(-6, 0))
        .cast("double")
        .alias("revenue_7d"),
        revenue.over(month_window).cast("double").alias("revenue_month_to_date"),
        (
            F.col("revenue").cast("double")
            / revenue.over(city_window.rangeBetween(-7, -7))
        ).alias("week_ratio"),
    )


def find_anomalous_days(orders: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find days on which a city's revenue is more than ``mad_threshold`` median absolute deviations from its median.

    Medians are represented as the sum of the two middle values, which keeps the decimal comparison exact.
    """
    daily = _with_doubled_median(city_days(orders), "revenue", "median_x2")
    daily = daily.withColumn("distance_x2", F.expr("abs(2 * revenue - median_x2)"))
    daily = _with_doubled_median(daily, "distance_x2", "deviation_x4")
    return daily.filter(
        f"deviation_x4 > 0 AND 2 * distance_x2 > {mad_threshold} * deviation_x4"
    ).selectExpr(
        "shipping_city",
        "order_date",
        "double(revenue) AS revenue",
        "double(median_x2) / 2 AS median_revenue",
        "double(deviation_x4) / 4 AS median_deviation",
    )


def _with_doubled_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    rank_window = Window.partitionBy("shipping_city").orderBy(value_col)
    city_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_offset = F.abs(
        2 * F.row_number().over(rank_window) - 1 - F.count("*").over(city_window)
    )
    contribution = F.expr(
        f"CASE off_middle WHEN 0 THEN 2 * {value_col} WHEN 1 THEN {value_col} END"
    )
    return (
        df.withColumn("off_middle", middle_offset)
        .withColumn(output_col, F.sum(contribution).over(city_window))
        .drop("off_middle")
    )
