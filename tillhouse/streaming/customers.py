"""Streaming jobs that detect customer segment upgrades, bursts of changes, and orders placed after a deletion.

Their state grows with the number of customers and never expires, so it is kept in warehouse tables, where
it is partitioned and can be queried, rather than in the streaming state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT
from tillhouse.functions.parsing import to_instant
from tillhouse.functions.segments import PAYING_SEGMENTS
from tillhouse.operators.history import START_AT
from tillhouse.operators.keyed import sum_per_key, union_all
from tillhouse.operators.merge import (
    PART,
    KeyedTable,
    bucket_partition,
    cluster_for_writing,
    month_partition,
    touched_by,
)
from tillhouse.operators.skew import HotKeys
from tillhouse.operators.timeline import Runs, aggregate_preceding
from tillhouse.plans import silver
from tillhouse.plans.customer_history import CUSTOMER_CDC_CONFIG, filter_valid_events
from tillhouse.scratch import cached
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources.warehouse import BATCH_COLUMN, Table
from tillhouse.streaming.runner import Flow

UPGRADES_TABLE = "gold.segment_upgrades"
RUNNING_VALUES_TABLE = "gold.customer_running_values"
CHANGE_SESSIONS_TABLE = "ops.change_runs"
BURSTS_TABLE = "ops.change_bursts"
CUSTOMER_DAYS_TABLE = "ops.customer_days"
AFTER_DELETE_TABLE = "ops.orders_after_delete"

# A burst is a session of at least three changes to one customer, with gaps of at most 30 minutes.
BURST_SESSIONS = Runs(
    "burst_start",
    "burst_end",
    sums=("change_rows", "delete_rows"),
    gap=timedelta(minutes=30),
)
MIN_BURST_SIZE = 3

DAYS_AFTER_DELETE = 7


def emit_segment_upgrades(orders: Table) -> DataFrame:
    """Append an event when a customer's running value first exceeds a segment threshold, and return all events.

    Orders must be appended to ``orders`` in landing order. Orders with the same landing time are summed together.
    """
    warehouse = orders.warehouse
    upgrades_table = warehouse.table(UPGRADES_TABLE).ensure(
        f"""customer_id string, customer_segment string, reached_at timestamp_ntz,
            running_value decimal(38,2), {BATCH_COLUMN} bigint""",
        "The landing at which a customer's running value entered each segment",
        [BATCH_COLUMN],
    )
    state_table = warehouse.table(RUNNING_VALUES_TABLE).ensure(
        f"""customer_id string, first_landing timestamp_ntz, first_value decimal(38,2),
            last_landing timestamp_ntz, last_value decimal(38,2), {PART} int, {BATCH_COLUMN} bigint""",
        "A customer's running value after its first and last landing in a batch, up to the highest segment",
        [PART, BATCH_COLUMN],
        buckets=get_shuffle_partitions(warehouse.spark),
    )
    bucket = bucket_partition(state_table, "customer_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = state_table.read().filter(F.col(BATCH_COLUMN) < batch_id)
        prior_df = (
            touched_by(stored_df, batch_df.withColumn(PART, bucket), ["customer_id"])
            if batch_id
            else stored_df
        )
        with cached(_aggregate_by_landing(batch_df, prior_df)) as totals_df, cached(
            _compute_running_values(totals_df)
        ) as running_df:
            state_df = running_df.groupBy("customer_id").agg(
                F.min("reached_at").alias("first_landing"),
                F.min("running_value").alias("first_value"),
                F.max("reached_at").alias("last_landing"),
                F.max("running_value").alias("last_value"),
            )
            state_df = cluster_for_writing(
                state_df.withColumn(PART, bucket),
                [PART],
                state_table.properties["buckets"],
            )
            run_concurrently(
                warehouse.spark,
                lambda: upgrades_table.append_batch(
                    _find_threshold_crossings(running_df), batch_id
                ),
                lambda: state_table.append_batch(state_df, batch_id),
            )

    flow = Flow(upgrades_table, orders)
    cleaned_df = silver.clean_orders(flow.read(orders, in_landing_order=True))
    valid_df = silver.valid_orders(cleaned_df).filter("customer_id IS NOT NULL")
    flow.catch_up(
        valid_df.selectExpr(
            "customer_id", f"{LANDED_AT} AS reached_at", "total_amount AS amount"
        ),
        process_batch,
    )

    # If orders with the same landing time span a batch boundary, the later batch has the final running value.
    by_first_landing = state_table.read().groupBy(
        "customer_id", F.col("first_landing").alias("reached_at")
    )
    return (
        upgrades_table.read()
        .join(
            by_first_landing.agg(F.max("first_value").alias("final_value")),
            ["customer_id", "reached_at"],
            "left",
        )
        .withColumn(
            "running_value", F.greatest("running_value", "final_value").cast("double")
        )
        .select("customer_id", "customer_segment", "reached_at", "running_value")
    )


def _aggregate_by_landing(batch_df: DataFrame, prior_df: DataFrame) -> DataFrame:
    """Sum ``gain`` per customer and landing time. ``amount`` also includes the prior total at its last landing time."""
    prior_totals_df = prior_df.groupBy("customer_id").agg(
        F.max("last_landing").alias("reached_at"), F.max("last_value").alias("amount")
    )
    combined_df = union_all(
        [prior_totals_df, batch_df.withColumn("gain", F.col("amount"))]
    )
    return sum_per_key(combined_df, ["customer_id", "reached_at"], ["amount", "gain"])


def _compute_running_values(totals_df: DataFrame) -> DataFrame:
    """Compute each customer's running value before and after each landing time, until it exceeds all thresholds."""
    hot_keys = HotKeys.find(totals_df, ["customer_id"])
    return (
        aggregate_preceding(
            totals_df, hot_keys, "earlier", F.sum, F.col("amount"), "reached_at"
        )
        .withColumn("earlier", F.coalesce("earlier", F.lit(0)))
        .filter(
            f"gain IS NOT NULL AND earlier <= {max(segment.above for segment in PAYING_SEGMENTS)}"
        )
        .withColumn("running_value", F.expr("earlier + amount"))
        .selectExpr(
            "customer_id",
            "reached_at",
            "running_value",
            "running_value - gain AS value_before",
        )
    )


def _find_threshold_crossings(running_df: DataFrame) -> DataFrame:
    """Return one row for each segment threshold that a running value crosses."""
    thresholds = F.array(
        *(
            F.struct(F.lit(segment.label), F.lit(segment.above))
            for segment in PAYING_SEGMENTS
        )
    )
    with_thresholds_df = running_df.select(
        "*", F.inline(thresholds).alias("customer_segment", "bound")
    )
    return with_thresholds_df.filter("value_before <= bound AND bound < running_value")


def detect_change_bursts(changes: Table) -> DataFrame:
    """Incrementally sessionize each customer's changes and return the sessions that qualify as bursts.

    Sessions of every size are stored, since a late change can turn a short one into a burst or merge two.
    """
    warehouse = changes.warehouse
    sessions_table = KeyedTable.open(
        warehouse.table(CHANGE_SESSIONS_TABLE),
        """customer_id string, burst_start timestamp_ntz, burst_end timestamp_ntz,
           change_rows bigint, delete_rows bigint""",
        "Runs of one customer's changes that follow each other closely",
        ["customer_id"],
    )
    sessions_table.table.expose(
        BURSTS_TABLE,
        f"change_rows >= {MIN_BURST_SIZE}",
        "Bursts of rapid edits to one customer",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_table.merge(
            batch_df,
            lambda df: BURST_SESSIONS.merge(df, HotKeys.find(df, sessions_table.keys)),
            batch_id,
            cache=False,
        )

    flow = Flow(sessions_table.table, changes)
    events_df = _filter_timestamped_changes(flow.read(changes)).selectExpr(
        "customer_id",
        f"{START_AT} AS burst_start",
        f"{START_AT} AS burst_end",
        "1 AS change_rows",
        f"IF({CUSTOMER_CDC_CONFIG.deletes}, 1, 0) AS delete_rows",
    )
    flow.catch_up(events_df, process_batch)
    return warehouse.read(BURSTS_TABLE)


def _filter_timestamped_changes(changes: DataFrame) -> DataFrame:
    """Return the raw CDC events that have a customer ID and a parseable timestamp."""
    return filter_valid_events(
        changes.withColumn(START_AT, to_instant("cdc_timestamp"))
    )


def match_orders_after_delete(orders: Table, changes: Table) -> DataFrame:
    """Match orders to deletions of the same customer in the preceding seven days, and return totals per deletion.

    Either side may arrive first, with unbounded lateness. Both streams are aggregated to one row per customer, day
    and batch before they are stored and joined. Each match is written by the batch in which its second side arrives.
    """
    warehouse = orders.warehouse
    measures = ["order_rows", "amount_total"]
    totals_ddl = f"order_rows bigint, amount_total decimal(38,2), {BATCH_COLUMN} bigint"
    daily_table = warehouse.table(CUSTOMER_DAYS_TABLE).ensure(
        f"customer_id string, day date, {totals_ddl}, side string, {PART} int",
        "The days on which a customer ordered or was deleted",
        ["side", PART, BATCH_COLUMN],
    )
    matches_table = warehouse.table(AFTER_DELETE_TABLE).ensure(
        f"customer_id string, delete_date date, {totals_ddl}",
        "Orders in the week after a deletion",
        [BATCH_COLUMN],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = sum_per_key(
            batch_df, ["side", "customer_id", "day"], measures
        ).withColumn(PART, month_partition("day"))
        daily_table.append_batch(
            cluster_for_writing(daily_df, ["side", PART]), batch_id
        )
        matches_table.append_batch(
            _find_new_matches(daily_table.read(), batch_id), batch_id
        )

    flow = Flow(matches_table, orders, changes)
    orders_df = silver.clean_orders(flow.read(orders)).selectExpr(
        "'order' AS side",
        "customer_id",
        "order_date AS day",
        "1 AS order_rows",
        "total_amount AS amount_total",
    )
    deletes_df = _filter_timestamped_changes(flow.read(changes)).filter(
        CUSTOMER_CDC_CONFIG.deletes
    )
    deletes_df = deletes_df.selectExpr(
        "'delete' AS side", "customer_id", f"to_date({START_AT}) AS day"
    )
    flow.catch_up(
        union_all([orders_df, deletes_df]).filter(
            "customer_id IS NOT NULL AND day IS NOT NULL"
        ),
        process_batch,
    )
    totals_df = sum_per_key(
        matches_table.read(), ["customer_id", "delete_date"], measures
    )
    return totals_df.withColumn("amount_total", F.col("amount_total").cast("double"))


def _find_new_matches(daily_df: DataFrame, batch_id: int) -> DataFrame:
    """Return totals for the matches whose orders or deletion first appear in this batch.

    Reads of earlier batches are limited to the new rows' customers and the month partitions within the join window.
    """
    new_df = daily_df.filter(F.col(BATCH_COLUMN) == batch_id)
    prior_df = daily_df.filter(F.col(BATCH_COLUMN) < batch_id)
    months = F.array(
        *(
            month_partition(F.date_add("day", offset))
            for offset in (-DAYS_AFTER_DELETE, DAYS_AFTER_DELETE)
        )
    )
    lookup_keys_df = new_df.select(
        "customer_id", F.explode(F.array_distinct(months)).alias(PART)
    )
    candidates_df = (
        union_all([new_df, touched_by(prior_df, lookup_keys_df, ["customer_id", PART])])
        if batch_id
        else new_df
    )
    delete_windows_df = (
        candidates_df.filter("side = 'delete'")
        .groupBy("customer_id", F.col("day").alias("delete_date"))
        .agg((F.min(BATCH_COLUMN) == batch_id).alias("is_new"))
        .withColumn(
            "days_after", F.explode(F.sequence(F.lit(1), F.lit(DAYS_AFTER_DELETE)))
        )
        .withColumn("day", F.date_add("delete_date", "days_after"))
    )
    matched_df = candidates_df.filter("side = 'order'").join(
        delete_windows_df, ["customer_id", "day"]
    )
    new_matches_df = matched_df.filter(
        F.col("is_new") | (F.col(BATCH_COLUMN) == batch_id)
    )
    return sum_per_key(
        new_matches_df, ["customer_id", "delete_date"], ["order_rows", "amount_total"]
    )
