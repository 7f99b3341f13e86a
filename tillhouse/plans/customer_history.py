"""SCD Type 2 customer dimension, initialized from the snapshot and maintained from the CDC feed."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CHANGES, CUSTOMER_ATTRIBUTES
from tillhouse.functions.parsing import to_instant, cast_columns_to_string
from tillhouse.operators.history import END, START_AT, CdcConfig, History
from tillhouse.operators.merge import KeyedTable
from tillhouse.operators.quality import Action, Rule, count_rule_results, keep_condition
from tillhouse.operators.skew import join_lookup
from tillhouse.plans.silver import as_initial_changes, log_rule_counts
from tillhouse.scratch import stage
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.runner import Flow

HISTORY_TABLE = "silver.customers_stream"
TIMELINE_TABLE = "silver.customers_timeline"
CURRENT_TABLE = "silver.customers_current"
LAST_EVENT_TABLE = "silver.customers_last_event"
ALIGNED_CHANGES_VIEW = "customer_cdc"

HISTORY_COMMENT = "Type 2 history of customers: one row per version, with the time that it was in force"

EVENT_TYPES = {
    "customer_id": "string",
    "customer_name": "string",
    "email": "string",
    "signup_date": "date",
    "tier": "string",
    "city": "string",
    "is_active": "string",
    "operation": "string",
    START_AT: "timestamp_ntz",
}
EVENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_TYPES.items())
TIMELINE_SCHEMA = f"{EVENT_SCHEMA}, {END} timestamp_ntz"

EVENT_RULES = (
    Rule("customer_id_is_not_null", "customer_id IS NOT NULL", Action.DROP),
    Rule("change_time_is_readable", f"{START_AT} IS NOT NULL", Action.DROP),
)

CUSTOMER_CDC_CONFIG = CdcConfig(
    keys=("customer_id",),
    deletes="operation = 'DELETE'",
    precedence=(
        "CASE operation WHEN 'DELETE' THEN 4 WHEN 'UPDATE' THEN 3 WHEN 'INSERT' THEN 2 WHEN 'INITIAL' THEN 1 END",
        *CUSTOMER_ATTRIBUTES,
        "operation",
        "signup_date",
    ),
)

PII_COLUMNS = ("customer_name", "email")

# An event that won a tie-break must still win after redaction, even though its nulled values would rank lower.
REDACTED_CDC_CONFIG = dataclasses.replace(
    CUSTOMER_CDC_CONFIG,
    precedence=(
        CUSTOMER_CDC_CONFIG.precedence[0],
        "redacted",
        *CUSTOMER_CDC_CONFIG.precedence[1:],
    ),
)


def snapshot_to_events(customers: DataFrame) -> DataFrame:
    """Convert cleaned customers to initial events, effective at midnight on their signup date."""
    initial_events = as_initial_changes(customers).withColumn(
        START_AT, F.col("signup_date").cast("timestamp_ntz")
    )
    return initial_events.select(*EVENT_TYPES)


def changes_to_events(changes: DataFrame) -> DataFrame:
    """Convert raw CDC records, batch or streaming, to events. Values are not cleaned, and the signup date is null."""
    derived_columns = {
        "signup_date": F.lit(None).cast("date"),
        START_AT: to_instant("cdc_timestamp"),
    }
    return (
        changes.select(*CHANGES.columns)
        .withColumns(derived_columns)
        .select(*EVENT_TYPES)
    )


def customer_events(customers: DataFrame, changes: DataFrame) -> DataFrame:
    return snapshot_to_events(customers).unionByName(changes_to_events(changes))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that have both a customer ID and an event timestamp."""
    return events.filter(keep_condition(EVENT_RULES))


def build_customer_history(customers: DataFrame, changes: DataFrame) -> History:
    """Build the history from cleaned customers and raw CDC records without persisting it."""
    return CUSTOMER_CDC_CONFIG.history(
        filter_valid_events(customer_events(customers, changes))
    )


class StoredHistory:
    """The published customer history, ``silver.customers_stream``.

    It exposes the versions in a persisted timeline that also retains deletes as tombstones. A tombstone must be
    retained even if it closes no version yet, because that version may arrive late.

    The history is a view by default, so a merge writes only the changed customers. ``as_table`` permanently switches
    it to a materialized table for plain Parquet readers, at the cost of a full rewrite whenever it changes.
    """

    def __init__(self, warehouse: Warehouse, as_table: bool = False) -> None:
        self.warehouse = warehouse
        self.table = warehouse.table(TIMELINE_TABLE)
        comment = "Every winning customer event, deletes included"
        self._timeline = KeyedTable.open(
            self.table, TIMELINE_SCHEMA, comment, CUSTOMER_CDC_CONFIG.keys
        )
        if as_table and not self._is_table:
            self.table.set_properties(is_table=True)
        if not self._is_table:
            self.table.expose(
                HISTORY_TABLE, CUSTOMER_CDC_CONFIG.is_upsert, HISTORY_COMMENT
            )

    @property
    def state(self) -> str:
        """A fingerprint that changes whenever the history changes."""
        return self._timeline.state

    @property
    def edition(self) -> str:
        """An identifier that changes on every full rewrite of the history, such as a repair or a redaction."""
        return (
            f"{self.table.origin} from layer {min(self._timeline.layers, default=None)}"
        )

    def timeline(self) -> DataFrame:
        """Return all versions and tombstones."""
        return self._timeline.read()

    def last_merged(self) -> DataFrame:
        """Return the timeline of every customer affected by the last merge. Other customers may be included."""
        return self._timeline.last_layer()

    def read(self) -> History:
        self.publish()
        return History(self.warehouse.read(HISTORY_TABLE), CUSTOMER_CDC_CONFIG.keys)

    def versions_of(self, customer_id: str) -> DataFrame:
        """Return one customer's versions, scanning only the files in that customer's bucket."""
        return self._timeline.lookup(customer_id).filter(CUSTOMER_CDC_CONFIG.is_upsert)

    def merge(self, events: DataFrame) -> None:
        """Merge events, tolerating late arrivals and duplicates, and log how many lack an ID or a timestamp."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self._timeline.merge(
                filter_valid_events(events),
                lambda df: self._settle(df, df),
                cache=False,
            ),
            lambda: log_rule_counts(
                self.warehouse,
                "customer_events",
                count_rule_results(events, EVENT_RULES),
            ),
        )

    def load_snapshot_once(self, customers: DataFrame) -> bool:
        """Run the initial load from cleaned customers unless it has already run. Return whether this call ran it."""
        if self.table.properties.get("snapshot_loaded"):
            return False
        self.merge(snapshot_to_events(customers))
        self.table.set_properties(snapshot_loaded=True)
        return True

    def repair(self, customers: DataFrame, revision: int, cdc_table: Table) -> None:
        """Atomically rebuild the history if rows it was built from have been removed from bronze.

        ``customers`` is the cleaned initial snapshot as of the given ``revision`` of its bronze table.
        """
        flow = Flow(self.table, cdc_table)
        if flow.is_stale or revision > self.table.properties.get(
            "snapshot_revision", 0
        ):
            events = filter_valid_events(
                customer_events(
                    customers,
                    cast_columns_to_string(cdc_table.batches(), CHANGES.columns),
                )
            )
            timeline = self._settle(self.table.conform(events), self._timeline.read())
            self._timeline.replace(
                timeline,
                taken=flow.newest,
                is_catching_up=False,
                snapshot_revision=revision,
            )

    def follow(
        self, cdc_table: Table, on_received: Callable[[], None] = lambda: None
    ) -> None:
        """Incrementally merge the rows appended to the bronze CDC table since the last call.

        ``on_received`` is called after a micro-batch is received but before it is merged.
        """
        flow = Flow(self.table, cdc_table)
        view_name = self.warehouse.schema_prefix + ALIGNED_CHANGES_VIEW
        changes_to_events(flow.read(cdc_table)).createOrReplaceTempView(view_name)

        def process_batch(events: DataFrame, _: int) -> None:
            on_received()
            self.merge(events)

        flow.catch_up(self.warehouse.spark.readStream.table(view_name), process_batch)
        self.publish()

    def redact_deleted(self) -> None:
        """Null out the name and email of customers whose latest event is a delete, and flag their rows as ``redacted``.

        The values are purged from all history data files. As long as a customer remains deleted, changes that arrive
        later are redacted before they are written.
        """
        self.table.add_columns({"redacted": "boolean"})
        timeline = self._timeline.read()
        needs_redaction = F.expr(
            f"bool_or({END} IS NULL AND {CUSTOMER_CDC_CONFIG.deletes}) AND bool_or(redacted IS NULL)"
        )
        ids_to_redact = stage(
            timeline.groupBy("customer_id")
            .agg(needs_redaction.alias("is_due"))
            .filter("is_due")
            .drop("is_due")
        )
        if not ids_to_redact.isEmpty():
            self._timeline.replace(
                _redact_pii(timeline, ids_to_redact), has_unredacted_files=True
            )
        if self.table.properties.get("has_unredacted_files"):
            self.publish()
            for table in (self.table, self.warehouse.table(HISTORY_TABLE)):
                if table.exists and not table.release_replaced_rows():
                    # Rewrites alternate between two folders, so a second rewrite redacts the other folder as well.
                    table.rewrite(table.read())
            self.table.set_properties(has_unredacted_files=False)

    def publish(self) -> None:
        """Refresh the history table if it is materialized and stale."""
        if (
            self._is_table
            and self.warehouse.table(HISTORY_TABLE).properties.get("copy_of")
            != self.state
        ):
            self.table.conceal(HISTORY_TABLE)
            versions = self._timeline.read().filter(CUSTOMER_CDC_CONFIG.is_upsert)
            self.warehouse.table(HISTORY_TABLE).replace(
                versions, HISTORY_COMMENT, copy_of=self.state
            )

    @property
    def _is_table(self) -> bool:
        return self.table.properties.get("is_table", False)

    def _settle(self, events: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Build a timeline from events. Customers redacted in ``existing_df`` stay redacted if still deleted."""
        if "redacted" not in self.table.columns:
            return CUSTOMER_CDC_CONFIG.timeline(events)
        deleted_ids = (
            REDACTED_CDC_CONFIG.latest(events)
            .filter(REDACTED_CDC_CONFIG.deletes)
            .select("customer_id")
        )
        ids_to_redact = deleted_ids.join(
            existing_df.filter("redacted").select("customer_id").distinct(),
            "customer_id",
        )
        return _redact_pii(REDACTED_CDC_CONFIG.timeline(events), stage(ids_to_redact))


def update_current_customers(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Merge events into ``silver.customers_current``, which holds the latest values of each non-deleted customer.

    A tombstone is retained for each deleted customer so that an out-of-order change cannot reinsert the customer.
    """
    comment = "The last event of every customer, deletes included"
    latest_events = KeyedTable.open(
        warehouse.table(LAST_EVENT_TABLE),
        EVENT_SCHEMA,
        comment,
        CUSTOMER_CDC_CONFIG.keys,
    )
    latest_events.table.expose(
        CURRENT_TABLE,
        CUSTOMER_CDC_CONFIG.is_upsert,
        "The latest values of every live customer",
    )
    latest_events.merge(
        filter_valid_events(events), CUSTOMER_CDC_CONFIG.latest, cache=False
    )
    return warehouse.read(CURRENT_TABLE)


def _redact_pii(timeline: DataFrame, customers: DataFrame) -> DataFrame:
    flagged_df = join_lookup(
        timeline, customers.withColumn("_due", F.lit(True)), ["customer_id"]
    )
    redacted_columns = {
        name: F.when(F.isnull("_due"), F.col(name)) for name in PII_COLUMNS
    }
    return flagged_df.withColumns(
        {**redacted_columns, "redacted": F.coalesce("_due", "redacted")}
    )
