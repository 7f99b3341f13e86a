"""Repair raw orders whose values are badly formatted but unambiguous.

Silver parses strictly, so values such as a price with a decimal comma or an uppercase status never reach the reports.
Repairs are stored separately so that the business can accept them or raise them with the upstream feed owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import sum_per_key, union_all
from tillhouse.plans import silver
from tillhouse.sources.warehouse import Table, Warehouse

REPAIRED_ORDERS_TABLE = "silver.orders_repaired"

NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)

# Regex replacements as (column, pattern, replacement), applied in order.
REPAIR_PATTERNS = (
    ("unit_price", r"\p{Sc}", ""),
    ("unit_price", r"^(\d+),(\d\d?)\z", "$1.$2"),
    ("order_date", r"^(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$2-$1"),
    ("order_date", r"^(\d{4})-(\d)-", "$1-0$2-"),
    ("order_date", r"^(\d{4}-\d\d)-(\d)\z", "$1-0$2"),
)


def repair_orders(raw_df: DataFrame) -> DataFrame:
    """Normalize raw order values, keeping them as strings.

    Convert number words to digits, strip currency symbols and replace decimal commas in prices, reformat day-first
    and unpadded dates as ``yyyy-MM-dd``, and trim IDs and statuses and normalize their case.
    """
    quantity_from_word = F.array_position(
        F.lit(list(NUMBER_WORDS)), F.lower(F.trim("quantity"))
    )
    repair_exprs = {
        "customer_id": F.upper(F.trim("customer_id")),
        "product_id": F.upper(F.trim("product_id")),
        "order_status": F.lower(F.trim("order_status")),
        "quantity": F.when(
            quantity_from_word > 0, quantity_from_word.cast("string")
        ).otherwise(F.col("quantity")),
    }
    for column, pattern, replacement in REPAIR_PATTERNS:
        repair_exprs[column] = F.regexp_replace(
            repair_exprs.get(column, column), pattern, replacement
        )
    return raw_df.withColumns(repair_exprs)


def publish_repairs(warehouse: Warehouse, raw_df: DataFrame) -> Table:
    """Write the orders changed by a repair, along with their ``repaired_columns`` and the ``original`` row."""
    changed_columns = [
        F.when(F.col(column) != F.col(f"original.{column}"), column)
        for column in raw_df.columns
    ]
    repaired_df = repair_orders(
        raw_df.withColumn("original", F.struct(*raw_df.columns))
    )
    changed_df = repaired_df.withColumn(
        "repaired_columns", F.concat_ws(",", *changed_columns)
    ).filter("repaired_columns != ''")
    return warehouse.table(REPAIRED_ORDERS_TABLE).replace(
        changed_df, "Raw orders after repair, next to what came"
    )


def summarize_repair_impact(repairs: DataFrame) -> DataFrame:
    """Return the net sales, revenue and valid dates that accepting the repairs would add, by ``repaired_columns``."""
    is_sale = F.expr(f"({silver.IS_SALE}) IS TRUE")

    def compute_deltas(raw_df: DataFrame, sign: int) -> DataFrame:
        return silver.clean_orders(raw_df).select(
            "repaired_columns",
            F.lit(max(sign, 0)).alias("order_rows"),
            (sign * is_sale.cast("int")).alias("sales_gained"),
            F.when(is_sale, sign * F.col("total_amount"))
            .otherwise(0)
            .alias("revenue_gained"),
            (sign * F.isnotnull("order_date").cast("int")).alias("dates_gained"),
        )

    deltas_df = union_all(
        [
            compute_deltas(repairs, 1),
            compute_deltas(repairs.select("original.*", "repaired_columns"), -1),
        ]
    )
    impact_df = sum_per_key(deltas_df, ["repaired_columns"], deltas_df.columns[1:])
    return impact_df.withColumn(
        "revenue_gained", F.col("revenue_gained").cast("double")
    )
