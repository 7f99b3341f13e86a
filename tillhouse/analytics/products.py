"""Product analytics: bestsellers, ABC classes, return rates and co-purchases. All functions take typed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.keyed import top_n_per_key
from tillhouse.operators.ranking import with_running_total
from tillhouse.operators.skew import join_lookup
from tillhouse.plans.silver import filter_sales, valid_orders
from tillhouse.scratch import stage
from tillhouse.session import run_concurrently, create_literal_df

ORDER_STATUSES = ("completed", "shipped", "pending", "cancelled", "returned")

# A product is in a class if higher-ranked products account for less than this percentage of revenue; otherwise in C.
ABC_PERCENT = {"A": 80, "B": 95}


def top_products_by_city_and_month(orders: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the top products by revenue for each city and month, including ties, with their revenue share."""
    group_keys = ["month_start", "shipping_city"]
    product_revenue = (
        filter_sales(orders)
        .filter("order_date IS NOT NULL AND product_id IS NOT NULL")
        .groupBy(
            month_start("order_date").alias("month_start"),
            "shipping_city",
            "product_id",
        )
        .agg(F.sum("total_amount").alias("revenue"))
    )
    # Join the total separately. A window sum would stop Spark from applying the rank limit before the shuffle.
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("revenue")))
    top_products = product_revenue.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= max_rank
    )
    totals = product_revenue.groupBy(F.struct(*group_keys).alias("market")).agg(
        F.sum("revenue").alias("total")
    )
    return (
        top_products.withColumn("market", F.struct(*group_keys))
        .join(totals, "market")
        .selectExpr(
            *group_keys,
            "product_id",
            "double(revenue) AS revenue",
            "revenue_rank",
            "double(revenue) / double(total) AS revenue_share",
        )
    )


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products by descending revenue, with their cumulative revenue share and ABC class."""
    sales = filter_sales(orders).filter("product_id IS NOT NULL")
    product_revenue = sales.groupBy("product_id").agg(
        F.sum("total_amount").alias("revenue")
    )
    when_clauses = " ".join(
        f"WHEN 100 * (running_total - revenue) < {percent} * grand_total THEN '{name}'"
        for name, percent in ABC_PERCENT.items()
    )
    return with_running_total(
        product_revenue, [F.desc("revenue"), F.asc("product_id")], "revenue"
    ).selectExpr(
        "product_id",
        "double(revenue) AS revenue",
        "place",
        "double(running_total) / double(grand_total) AS cumulative_share",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )


def status_rates(orders: DataFrame) -> DataFrame:
    """Return each product's valid order counts by status, return rate, and amount lost to returns and cancellations."""
    status = F.col("order_status")
    lost_amount = F.sum(
        F.when(status.isin("cancelled", "returned"), F.col("total_amount"))
    )
    delivered_count = F.count_if(status.isin("completed", "shipped", "returned"))
    return (
        valid_orders(orders)
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(status == name).alias(f"{name}_rows")
                for name in ORDER_STATUSES
            ),
            F.count_if(status.isNull() | ~status.isin(*ORDER_STATUSES)).alias(
                "other_rows"
            ),
            F.try_divide(F.count_if(status == "returned"), delivered_count).alias(
                "return_rate"
            ),
            F.coalesce(lost_amount.cast("double"), F.lit(0.0)).alias("lost_amount"),
        )
    )


def get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct (customer, product) pairs with at least one sale."""
    return filter_sales(orders).select("customer_id", "product_id").dropna().distinct()


def also_bought(
    orders: DataFrame, bestsellers: int = 20, companions: int = 10
) -> DataFrame:
    """Return the top co-purchased products for each of the products with the most buyers.

    Product pairs are not generated per customer. Each customer gets a bitmask of the bestsellers they bought, and
    the bits are summed over each product's buyers, so the cost is linear in a customer's number of purchases.
    """
    if not 0 < bestsellers < 64:
        raise ValueError("The bestsellers must fit the bits of one 64-bit number.")
    spark = orders.sparkSession
    purchases = stage(get_distinct_purchases(orders))
    ranked_products = (
        purchases.groupBy("product_id").count().orderBy(F.desc("count"), "product_id")
    )
    customers = purchases.select("customer_id").distinct()
    top_products, customer_count = run_concurrently(
        spark, lambda: ranked_products.take(bestsellers), lambda: customers.count()
    )
    bit_lookup = F.broadcast(
        create_literal_df(
            spark,
            [(bit, *row) for bit, row in enumerate(top_products)],
            "bit int, product_id string, buyers bigint",
        )
    )
    masks = (
        purchases.join(bit_lookup, "product_id")
        .groupBy("customer_id")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    shared_buyer_counts = F.expr(
        f"array({', '.join(f'sum(getbit(mask, {bit}))' for bit in range(bestsellers))})"
    )
    candidates = (
        join_lookup(purchases, masks, ["customer_id"])
        .groupBy(F.col("product_id").alias("other_product_id"))
        .agg(F.count("*").alias("other_buyers"), shared_buyer_counts.alias("shared"))
        .selectExpr(
            "other_product_id",
            "other_buyers",
            "posexplode(shared) AS (bit, shared_buyers)",
        )
        .join(bit_lookup, "bit")
        .filter("shared_buyers > 0 AND other_product_id != product_id")
    )
    top_pairs = top_n_per_key(
        candidates,
        ["product_id"],
        [F.desc("shared_buyers"), F.asc("other_product_id")],
        companions,
    )
    return top_pairs.selectExpr(
        "product_id",
        "other_product_id",
        "place",
        "shared_buyers",
        f"double(shared_buyers) * {customer_count} / (double(buyers) * other_buyers) AS lift",
    )
