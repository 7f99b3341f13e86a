"""Detect redelivered orders and files and measure their impact on reports. All functions take raw records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT, ORDERS
from tillhouse.functions.fingerprints import fingerprint
from tillhouse.operators.keyed import greatest_per_key, sum_per_key, union_all
from tillhouse.operators.skew import HotKeys, join_lookup
from tillhouse.operators.timeline import aggregate_preceding
from tillhouse.plans.silver import IS_SALE, clean_orders, filter_sales, valid_orders
from tillhouse.plans.upkeep import LATEST_ORDER_SORT_COLUMNS
from tillhouse.scratch import stage

# Order statuses in lifecycle order. Unknown statuses rank before all of these.
STATUS_LIFECYCLE = ("pending", "shipped", "completed", "cancelled", "returned")
STATUS_RANK_EXPR = f"array_position(array{STATUS_LIFECYCLE}, order_status)"

# Age bands for open orders, in days: (label, inclusive start, exclusive end).
AGE_BANDS = (("0-7", 0, 8), ("8-30", 8, 31), ("31+", 31, None))


def get_latest_order_rows(raw_df: DataFrame, *by: str) -> DataFrame:
    """Return the latest row for each combination of order id and the ``by`` columns.

    Rows are ranked by landing time. Ties go to the status furthest along ``STATUS_LIFECYCLE``, and then to the
    lexicographically greatest row.
    """
    return greatest_per_key(
        raw_df,
        ["order_id", *by],
        [LANDED_AT, F.expr(STATUS_RANK_EXPR), *LATEST_ORDER_SORT_COLUMNS[1:]],
    )


def duplicate_orders(raw_df: DataFrame) -> DataFrame:
    """Return duplicated order ids with their number of distinct variants and their overcounted revenue."""
    variants = (
        _find_duplicate_candidates(raw_df)
        .groupBy(*ORDERS.columns)
        .agg(
            F.count("*").alias("copies"),
            F.min(LANDED_AT).alias("first"),
            F.max(LANDED_AT).alias("last"),
        )
    )
    return (
        clean_orders(variants)
        .withColumn("sale", F.when(F.expr(IS_SALE), F.col("total_amount")))
        .groupBy("order_id")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS variant_count"),
            F.expr("min(first) AS first_landed_at"),
            F.expr("max(last) AS last_landed_at"),
            F.expr("sum(IF(sale IS NULL, 0, copies)) AS sales_rows"),
            F.expr(
                "double(coalesce(sum(sale * copies) - max(sale), 0)) AS overcounted_revenue"
            ),
        )
        .filter("row_count > 1")
    )


def net_revenue(raw_df: DataFrame) -> DataFrame:
    """Return sales per order date before (gross) and after (net) deduplicating with ``get_latest_order_rows``.

    An order redelivered as returned is not a net sale. Rows without an order id are not deduplicated.
    """

    def weight_sales(df: DataFrame, gross_weight: int, net_weight: int) -> DataFrame:
        return filter_sales(clean_orders(df)).selectExpr(
            "order_date",
            f"{gross_weight} AS gross_sales",
            f"{gross_weight} * total_amount AS gross_revenue",
            f"{net_weight} AS net_sales",
            f"{net_weight} * total_amount AS net_revenue",
        )

    # Count every row, then subtract all rows of redelivered orders from the net totals and add back the latest.
    redelivered = stage(_find_duplicate_candidates(raw_df))
    entries = union_all(
        [
            weight_sales(raw_df, 1, 1),
            weight_sales(redelivered, 0, -1),
            weight_sales(get_latest_order_rows(redelivered), 0, 1),
        ]
    )
    daily_totals = sum_per_key(entries, ["order_date"], entries.columns[1:])
    return daily_totals.withColumns(
        {name: F.col(name).cast("double") for name in ("gross_revenue", "net_revenue")}
    )


def compute_open_backlog(
    raw_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the backlog of valid pending orders per day and age band, based on the rows landed as of that day.

    Age is measured from an order's first landing. Instead of being exploded into one row per day, an order emits +1
    when it enters a band and -1 when it leaves, and a running sum of these deltas gives the backlog.
    """
    end_exclusive = F.lit(last_day + timedelta(days=1))
    landed = raw_df.filter("order_id IS NOT NULL").withColumn(
        "day", F.to_date(LANDED_AT)
    )
    # This window sees at most one row per order and day, however often the order was redelivered.
    order_window = Window.partitionBy("order_id").orderBy("day")
    periods = get_latest_order_rows(landed, "day").withColumns(
        {
            "first": F.first("day").over(order_window),
            "until": F.lead("day").over(order_window),
        }
    )
    band_intervals = [
        F.struct(
            F.lit(band).alias("age_band"),
            F.greatest("day", F.date_add("first", start_age), F.lit(first_day)).alias(
                "enters"
            ),
            F.least(
                "until",
                F.date_add("first", end_age) if end_age else end_exclusive,
                end_exclusive,
            ).alias("leaves"),
        )
        for band, start_age, end_age in AGE_BANDS
    ]
    deltas = (
        valid_orders(clean_orders(periods.filter("order_status = 'pending'")))
        .select("total_amount", F.inline(F.array(*band_intervals)))
        .filter("enters < leaves")
        .selectExpr(
            "age_band",
            "stack(2, enters, 1, total_amount, leaves, -1, -total_amount) AS (day, orders, amount)",
        )
    )
    band_window = Window.partitionBy("age_band").orderBy("day")
    running_totals = sum_per_key(
        deltas, ["age_band", "day"], ["orders", "amount"]
    ).select(
        "age_band",
        "day",
        F.date_sub(F.lead("day").over(band_window), 1).alias("through"),
        F.sum("orders").over(band_window).alias("open_orders"),
        F.sum("amount").over(band_window).cast("double").alias("open_amount"),
    )
    return running_totals.filter("open_orders > 0").selectExpr(
        "explode(sequence(day, through)) AS backlog_date",
        "age_band",
        "open_orders",
        "open_amount",
    )


def status_changes(raw_df: DataFrame) -> DataFrame:
    """Return the count and mean duration in hours of each status transition among redelivered orders.

    An order's rows are sorted by landing time, then by ``STATUS_LIFECYCLE``. A transition between rows that landed
    together has an unknown duration, so it is counted in ``same_landing_count`` and excluded from the mean.
    """
    events = raw_df.select("order_id", LANDED_AT, "order_status").dropna()
    hot_keys = HotKeys.find(events, ["order_id"])
    status = F.col("order_status")
    tiebreakers = [F.expr(STATUS_RANK_EXPR), status]
    event = F.struct(LANDED_AT, *tiebreakers)
    with_previous = aggregate_preceding(
        events,
        hot_keys,
        "before",
        F.max,
        event,
        LANDED_AT,
        tiebreakers,
        shrink=lambda df: df.distinct(),
    )
    is_same_landing = F.col(LANDED_AT) == F.col(f"before.{LANDED_AT}")
    elapsed_seconds = F.expr(
        f"({LANDED_AT} - before.{LANDED_AT}) div INTERVAL '1' SECOND"
    )
    return (
        with_previous.filter("before.order_status != order_status")
        .groupBy(
            F.col("before.order_status").alias("from_status"), status.alias("to_status")
        )
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(is_same_landing).alias("same_landing_count"),
            (F.avg(F.when(~is_same_landing, elapsed_seconds)) / 3600).alias(
                "mean_hours"
            ),
        )
    )


def find_duplicate_files(
    raw_df: DataFrame, file_col: str, columns: Sequence[str]
) -> DataFrame:
    """Find files with the same records as another file, in any order. ``original`` is the match that sorts first.

    Bronze tracks ingested files by name, so an export redelivered under a new name is counted twice.
    """
    hashes = fingerprint(columns)
    hash_sums = [F.sum(value).alias(name) for name, value in hashes.items()]
    files = stage(
        raw_df.groupBy(file_col).agg(F.count("*").alias("record_count"), *hash_sums)
    )
    content_keys = ["record_count", *hashes]
    originals = files.groupBy(*content_keys).agg(F.min(file_col).alias("original"))
    duplicates = join_lookup(files, originals, content_keys).filter(
        F.col(file_col) != F.col("original")
    )
    return duplicates.select(file_col, "original", "record_count")


def _find_duplicate_candidates(raw_df: DataFrame) -> DataFrame:
    """Return rows that share an order id hash. These are rare, so hashes are counted before full rows are shuffled."""
    hashed = raw_df.filter("order_id IS NOT NULL").withColumn(
        "_id", F.xxhash64("order_id")
    )
    duplicate_hashes = stage(
        hashed.groupBy("_id").count().filter("count > 1").select("_id")
    )
    return join_lookup(hashed, duplicate_hashes, ["_id"], "semi").drop("_id")
