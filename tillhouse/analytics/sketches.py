"""Approximate aggregates using Spark's mergeable sketches, which scan once and shuffle only fixed-size summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.merge import KeyedTable
from tillhouse.plans.silver import filter_sales
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.warehouse import Warehouse

# A HyperLogLog sketch with 2^n registers has a standard error of about 1.04 / sqrt(2^n).
PRODUCT_SKETCH_BITS = 13
DAY_SKETCH_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def _buyer_sketch(precision_bits: int) -> Column:
    # Sketches ignore empty strings, so hash the ids first.
    return F.expr(
        f"hll_sketch_agg(IF(customer_id IS NULL, NULL, xxhash64(customer_id)), {precision_bits}) AS buyers"
    )


class ProductBuyerSketches:
    """Persisted, incrementally updated HyperLogLog sketches of each product's buyers, at most about 8 KB each."""

    def __init__(
        self, warehouse: Warehouse, name: str = "gold.product_buyer_sketches"
    ) -> None:
        self._sketches = KeyedTable.open(
            warehouse.table(name),
            "product_id string, sales_rows bigint, buyers binary",
            "Sales and a HyperLogLog sketch of the buyers of every product",
            ["product_id"],
        )

    def fold_in(self, orders: DataFrame, load_id: int) -> None:
        """Merge typed orders into the sketches. Load ids must increase, and a replayed load is ignored."""
        by_product = filter_sales(orders).groupBy("product_id")
        summaries = by_product.agg(
            F.count("*").alias("sales_rows"), _buyer_sketch(PRODUCT_SKETCH_BITS)
        )
        self._sketches.merge(summaries, self._unite, load_id)

    def estimates(self) -> DataFrame:
        estimate = F.hll_sketch_estimate("buyers").alias("approx_buyers")
        return self._sketches.read().select("product_id", "sales_rows", estimate)

    @staticmethod
    def _unite(summaries: DataFrame) -> DataFrame:
        by_product = summaries.groupBy("product_id")
        return by_product.agg(
            F.sum("sales_rows").alias("sales_rows"),
            F.hll_union_agg("buyers").alias("buyers"),
        )


def estimate_rolling_buyers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over rolling windows ending on each day with a sale, using one sketch per day."""
    daily_sketches = (
        filter_sales(orders)
        .filter("order_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("order_date")
        .agg(F.count("*").alias("sales_rows"), _buyer_sketch(DAY_SKETCH_BITS))
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, buyers, NULL))) AS buyers_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(F.expr("max(IF(age = 0, sales_rows, NULL)) AS sales_rows"), *estimates)
        .filter("sales_rows IS NOT NULL")
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate sale amount quantiles per month and payment method. Each is an observed amount, not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("total_amount").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return (
        filter_sales(orders)
        .groupBy(month_start("order_date").alias("month_start"), "payment_method")
        .agg(
            F.count("*").alias("sales_rows"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each string column's heavy hitters: all values in at least ``min_share`` of rows, and none below half that.

    A frequent-items sketch with k counters miscounts by at most 3.5 / k of the rows, here a tenth of ``min_share``.
    Sketches are merged in two stages, so that no single task has to merge one from every input split.
    """
    num_counters = math.ceil(35 / min_share)
    num_candidates = math.ceil(2 / min_share)
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .withColumn(
            "lane", F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
        )
        .groupBy("column_name", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            "rows",
            f"inline(approx_top_k_estimate(sketch, {num_candidates}))",
        )
        .filter(f"item IS NOT NULL AND count >= {0.75 * min_share} * rows")
        .selectExpr("column_name", "item AS key_value", "count AS approx_rows")
    )
