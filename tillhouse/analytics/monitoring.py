"""Feed-level monitoring for data quality issues that row-level rules cannot detect. All functions take raw records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import CHANGES, LANDED_AT, ORDERS, Feed
from tillhouse.functions.calendar import month_start
from tillhouse.functions.parsing import to_date, to_instant
from tillhouse.operators.keyed import sum_per_key, union_all
from tillhouse.operators.skew import HotKeys
from tillhouse.operators.timeline import aggregate_preceding

# A day's baseline volume is the median for the same weekday over this many preceding weeks.
BASELINE_WEEKS = 4

# Low-cardinality order columns whose distribution should be stable from month to month.
ORDER_CATEGORICAL_COLUMNS = ("order_status", "payment_method", "shipping_city")


def column_profile(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute exact null, padded and distinct counts, maximum length and most frequent value for each feed column."""
    columns = [(feed.raw_table, name) for feed in feeds for name in feed.columns]
    # Identify columns by index, which is cheaper to hash, shuffle and sort than table and column names.
    cell_dfs = []
    for feed, raw_df in feeds.items():
        offset = columns.index((feed.raw_table, feed.columns[0]))
        exploded = raw_df.select(
            F.posexplode(F.array(*feed.columns)).alias("number", "value")
        )
        cell_dfs.append(
            exploded.selectExpr(f"number + {offset} AS number", "value", "1 AS rows")
        )
    # Add zero-count placeholder rows so that the columns of an empty table still appear in the profile.
    cell_dfs.append(
        cell_dfs[0]
        .sparkSession.range(len(columns))
        .selectExpr("int(id) AS number", "0 AS rows")
    )
    names = F.array(*(F.lit(list(column)) for column in columns))[F.col("number")]
    most_frequent = F.expr(
        "min(struct(-rows AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return (
        sum_per_key(union_all(cell_dfs), ["number", "value"], ["rows"])
        .groupBy("number")
        .agg(
            names[0].alias("table_name"),
            names[1].alias("column_name"),
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(IF(value IS NULL, rows, 0)) AS null_count"),
            F.expr(
                "sum(IF(value LIKE ' %' OR value LIKE '% ', rows, 0)) AS padded_count"
            ),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            most_frequent["value"].alias("top_value"),
            F.expr("max(IF(value IS NULL, 0, rows)) AS top_count"),
        )
        .drop("number")
    )


def lateness(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count rows by arrival delay in days, and how many arrived after a later event for the same customer."""
    sources = [
        (ORDERS, orders, to_date("order_date").cast("timestamp_ntz")),
        (CHANGES, changes, to_instant("cdc_timestamp")),
    ]
    arrivals = union_all(
        df.select(
            F.lit(feed.name).alias("feed"),
            "customer_id",
            LANDED_AT,
            event_time.alias("happened_at"),
        )
        for feed, df, event_time in sources
    )
    keys = ["feed", "customer_id"]
    hot_keys = HotKeys.find(arrivals, keys)
    weighted = arrivals.withColumn("rows", F.lit(1))
    pre_aggregate = partial(
        sum_per_key, keys=[*keys, LANDED_AT, "happened_at"], measures=["rows"]
    )
    # Break landing-time ties by event time, so rows that landed together are never out of order with each other.
    event_ts = F.col("happened_at")
    with_latest = aggregate_preceding(
        weighted,
        hot_keys,
        "latest_seen",
        F.max,
        event_ts,
        LANDED_AT,
        [event_ts],
        shrink=pre_aggregate,
    )
    delays = with_latest.groupBy(
        "feed",
        F.datediff(F.to_date(LANDED_AT), F.to_date(event_ts)).alias("delay_days"),
    ).agg(
        F.expr("sum(rows) AS row_count"),
        F.expr(
            "sum(IF(customer_id IS NOT NULL AND latest_seen > happened_at, rows, 0)) AS out_of_order_rows"
        ),
    )
    known_delay_count = F.sum(F.expr("IF(delay_days IS NULL, NULL, row_count)"))
    feed_window = Window.partitionBy("feed")
    share = known_delay_count.over(
        feed_window.orderBy("delay_days")
    ) / known_delay_count.over(feed_window)
    return delays.select(
        "feed",
        "delay_days",
        "row_count",
        share.alias("share_within"),
        "out_of_order_rows",
    )


def volume_alerts(
    feeds: Mapping[Feed, DataFrame], run_date: date | None = None, factor: int = 2
) -> DataFrame:
    """Return daily row counts since each feed's first landing, with an ``alert`` for anomalous volumes.

    Every feed's date range ends at the latest landing of any feed, or the day before ``run_date`` if that is later.
    A day is ``silent`` if it has no rows, and a ``drop`` or ``surge`` if it deviates from its baseline (``usual_rows``)
    by more than ``factor``. Days with a zero baseline and the initial weeks raise no alert. The baseline is frozen
    after a feed's last landing, so a stale feed keeps raising alerts.
    """
    landings = union_all(
        raw_df.select(F.lit(feed.name).alias("feed"), F.to_date(LANDED_AT).alias("day"))
        for feed, raw_df in feeds.items()
    )
    gap_end = F.date_sub(
        F.lead("day").over(Window.partitionBy("feed").orderBy("day")), 1
    )
    last_day = F.greatest(
        F.max("day").over(Window.partitionBy()),
        F.lit(run_date and run_date - timedelta(days=1)),
    )
    daily_counts = (
        landings.groupBy("feed", "day")
        .count()
        .withColumns(
            {"through": F.coalesce(gap_end, last_day), "is_last": gap_end.isNull()}
        )
        .withColumn("landing_date", F.explode(F.sequence("day", "through")))
        .withColumn("is_dead", F.expr("is_last AND landing_date > day"))
        .selectExpr(
            "feed",
            "landing_date",
            "IF(landing_date = day, count, 0) AS row_count",
            "is_dead",
        )
    )
    weekday_window = Window.partitionBy("feed", F.weekday("landing_date")).orderBy(
        "landing_date"
    )
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    baseline = F.when(
        F.count("*").over(baseline_window) == BASELINE_WEEKS,
        F.percentile("row_count", 0.5).over(baseline_window),
    )
    alert_sql = f"""CASE WHEN usual_rows IS NULL OR usual_rows = 0 THEN NULL
                     WHEN row_count = 0 THEN 'silent'
                     WHEN row_count * {factor} < usual_rows THEN 'drop'
                     WHEN row_count > usual_rows * {factor} THEN 'surge'
                END"""
    frozen_baseline = F.first(
        F.when(F.col("is_dead"), F.struct("usual_rows")), ignorenulls=True
    ).over(weekday_window)
    return (
        daily_counts.withColumn("usual_rows", baseline)
        .withColumn(
            "usual_rows",
            F.when(F.col("is_dead"), frozen_baseline["usual_rows"]).otherwise(
                F.col("usual_rows")
            ),
        )
        .withColumn("alert", F.expr(alert_sql))
        .drop("is_dead")
    )


def compute_value_drift(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the drift in each string column's value distribution between consecutive landing months.

    ``drift`` is the total variation distance: the share of rows that would need a different value to restore the
    previous distribution. ``rising_value`` has the largest gain in share, ``rise``. Null is a value and wins ties.
    """
    with_month = raw_df.select(month_start(LANDED_AT).alias("month"), *columns)
    grouped = with_month.unpivot(
        "month", list(columns), "column_name", "value"
    ).groupBy("month", "column_name", "value")
    value_counts = grouped.count().join(
        with_month.groupBy("month").agg(F.count("*").alias("rows")), "month"
    )
    # Emit each share twice: as a gain in its own month and as a loss in the next.
    share_deltas = value_counts.selectExpr(
        "column_name",
        "value",
        "stack(2, month, count / rows, NULL, add_months(month, 1), NULL, count / rows) AS (month_start, gain, loss)",
    )
    return (
        sum_per_key(
            share_deltas, ["month_start", "column_name", "value"], ["gain", "loss"]
        )
        .withColumn("rise", F.expr("coalesce(gain, 0) - coalesce(loss, 0)"))
        .groupBy("month_start", "column_name")
        .agg(
            F.expr("sum(abs(rise)) / 2 AS drift"),
            F.expr("count_if(loss IS NULL) AS new_values"),
            F.expr("min(struct(-rise AS fall, value)).value AS rising_value"),
            F.expr("max(rise) AS rise"),
            F.expr("count(gain) > 0 AND count(loss) > 0 AS has_both_months"),
        )
        .filter("has_both_months")
        .drop("has_both_months")
    )
