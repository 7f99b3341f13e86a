"""End-to-end pipeline: from three landing folders through bronze and silver to customer history and gold reports.

Every step either overwrites its table atomically or is idempotent, so a single entry point handles initial loads,
incremental runs and restarts after a failure. Each run parses only the new orders and merges them into persisted
aggregates, from which the reports are published.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, ORDERS, Feed
from tillhouse.operators.increments import get_state_fingerprint
from tillhouse.operators.quality import RuleViolationError
from tillhouse.plans import bronze, file_checks, gold, silver
from tillhouse.plans.customer_history import HISTORY_TABLE, StoredHistory
from tillhouse.session import run_concurrently, today
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse

CHANGES_RECEIVED = "received customer changes"

# Aggregates persisted for each report. Distinct buyer counts are not additive, so product totals are stored per buyer.
REPORT_TOTALS = {
    gold.DAILY_REVENUE_TABLE: gold.REVENUE_TOTALS,
    gold.CUSTOMER_360_TABLE: gold.CUSTOMER_TOTALS,
    gold.TOP_PRODUCTS_TABLE: gold.PURCHASE_TOTALS,
}
LEGACY_REPORT_TOTALS = {
    gold.DAILY_REVENUE_TABLE: gold.REVENUE_TOTALS,
    gold.CUSTOMER_360_TABLE: gold.LEGACY_CUSTOMER_TOTALS,
    gold.TOP_PRODUCTS_TABLE: gold.LEGACY_PRODUCT_TOTALS,
}


def wrote(feed: Feed) -> str:
    """Return the step label emitted after a feed's batch is written but before its files are checkpointed."""
    return f"wrote a batch of {feed.bronze_table}"


def published(table_name: str) -> str:
    """Return the step label emitted once a table is up to date."""
    return f"published {table_name}"


def get_landing_folders(root: str) -> dict[Feed, str]:
    """Return the default landing layout: one folder per feed under ``root``, named after the feed."""
    return {feed: f"{root}/{feed.name}" for feed in FEEDS}


@dataclass
class RunReport:
    """Run summary: records ingested per bronze table, tables that are up to date, and any data quality violation."""

    ingested: dict[str, int] = field(default_factory=dict)
    published: list[str] = field(default_factory=list)
    violation: RuleViolationError | None = None


def run(
    landing: Mapping[Feed, str],
    warehouse: Warehouse,
    run_date: date | None = None,
    *,
    legacy: bool = False,
    evolve: bool = False,
    infer: bool = False,
    history_as_table: bool = False,
    on_step: Callable[[str], None] = lambda step: None,
) -> RunReport:
    """Ingest new files and refresh all nine tables. ``run_date`` defaults to today.

    A customer with a null ID blocks updates to silver customers, the history and the customer report, which keep their
    existing data. The other tables are still refreshed, and the violation is returned in the run report. In ``legacy``
    mode, all rules only warn and the legacy gold reports are published.

    ``evolve`` keeps undeclared CSV columns in bronze and silver. ``infer`` infers the entire bronze schema from the
    files. ``history_as_table`` materializes the history as a table instead of a view. ``on_step`` is called for every
    step, possibly from multiple threads, because the tables within a layer are processed concurrently.
    """
    spark = warehouse.spark
    steps = _PipelineSteps(warehouse, legacy, history_as_table, on_step)
    if infer:
        file_checks.infer_schemas(warehouse, landing)
    run_concurrently(
        spark,
        *(partial(steps.ingest, feed, landing[feed], evolve, infer) for feed in FEEDS),
    )
    run_concurrently(
        spark,
        steps.clean_orders_and_keep_totals,
        steps.clean_customers_and_keep_history,
    )
    run_concurrently(spark, steps.report_revenue, steps.report_products)
    if not steps.report.violation:
        steps.report_customers(run_date or today(spark))
    return steps.report


@dataclass
class _PipelineSteps:
    """The steps of a single pipeline run. Each step reads only persisted tables."""

    warehouse: Warehouse
    legacy: bool
    history_as_table: bool
    on_step: Callable[[str], None]
    report: RunReport = field(default_factory=RunReport)

    def ingest(self, feed: Feed, folder: str, evolve: bool, infer: bool) -> None:
        self.report.ingested[feed.bronze_table] = bronze.ingest(
            self.warehouse,
            feed,
            folder,
            evolve=evolve,
            types_of=(
                partial(file_checks.inferred_types, self.warehouse, feed)
                if infer
                else None
            ),
            on_written=partial(self.on_step, wrote(feed)),
        )
        self._finish(feed.bronze_table)

    def clean_orders_and_keep_totals(self) -> None:
        orders = silver.publish_orders_incremental(
            self.warehouse, self._bronze(ORDERS), self.legacy
        )
        self._finish(silver.ORDERS_TABLE)
        update_tasks = [
            partial(
                totals.keep,
                orders,
                self._totals(report_name),
                f"The exact totals behind {report_name}",
            )
            for report_name, totals in (
                LEGACY_REPORT_TOTALS if self.legacy else REPORT_TOTALS
            ).items()
        ]
        run_concurrently(self.warehouse.spark, *update_tasks)

    def clean_customers_and_keep_history(self) -> None:
        bronze_table = self._bronze(CUSTOMERS)
        customers = bronze.records(self.warehouse, CUSTOMERS)
        publish = partial(
            silver.publish_customers, self.warehouse, customers, self.legacy
        )
        try:
            self._refresh(
                silver.CUSTOMERS_TABLE, publish, get_state_fingerprint(bronze_table)
            )
        except RuleViolationError as violation:
            self.report.violation = violation
            return
        # Record the snapshot's last batch on the bronze table so that a rebuilt history starts from the same snapshot.
        if "snapshot_batch" not in bronze_table.properties:
            bronze_table.set_properties(snapshot_batch=bronze_table.sealed_batch)
        snapshot = silver.clean_customers(
            customers.filter(
                F.col(BATCH_COLUMN) <= bronze_table.properties["snapshot_batch"]
            )
        )
        history = StoredHistory(self.warehouse, self.history_as_table)
        history.load_snapshot_once(snapshot)
        history.repair(snapshot, bronze_table.revision, self._bronze(CHANGES))
        history.follow(self._bronze(CHANGES), partial(self.on_step, CHANGES_RECEIVED))
        self._finish(HISTORY_TABLE)

    def report_revenue(self) -> None:
        self._report(
            gold.DAILY_REVENUE_TABLE,
            gold.revenue_figures,
            self._totals(gold.DAILY_REVENUE_TABLE),
        )

    def report_products(self) -> None:
        build_report = (
            gold.legacy_product_figures if self.legacy else gold.product_figures
        )
        self._report(
            gold.TOP_PRODUCTS_TABLE, build_report, self._totals(gold.TOP_PRODUCTS_TABLE)
        )

    def report_customers(self, run_date: date) -> None:
        read_table = self.warehouse.read
        if self.legacy:
            build_report = partial(
                gold.legacy_customer_figures,
                versions=read_table(HISTORY_TABLE),
                run_date=run_date,
            )
            fingerprints = [StoredHistory(self.warehouse).state]
        else:
            build_report = partial(
                gold.customer_figures,
                customers=read_table(silver.CUSTOMERS_TABLE),
                run_date=run_date,
            )
            fingerprints = [get_state_fingerprint(self._bronze(CUSTOMERS))]
        self._report(
            gold.CUSTOMER_360_TABLE,
            build_report,
            self._totals(gold.CUSTOMER_360_TABLE),
            *fingerprints,
            str(run_date),
        )

    def _bronze(self, feed: Feed) -> Table:
        return self.warehouse.table(feed.bronze_table)

    def _totals(self, report_name: str) -> Table:
        return self.warehouse.table(f"{report_name}_totals")

    def _report(
        self,
        table_name: str,
        build_report: Callable[[DataFrame], DataFrame],
        source: Table,
        *extra_fingerprints: str,
    ) -> None:
        """Refresh a gold table by applying ``build_report`` to the aggregates in ``source``."""

        def publish() -> None:
            gold.publish(self.warehouse, table_name, build_report(source.read()))

        self._refresh(
            table_name, publish, get_state_fingerprint(source), *extra_fingerprints
        )

    def _refresh(
        self, table_name: str, publish: Callable[[], object], *fingerprints: str
    ) -> None:
        """Publish a table unless its input fingerprints and legacy mode are unchanged since it was last published."""
        table = self.warehouse.table(table_name)
        input_state = {"inputs": list(fingerprints), "legacy": self.legacy}
        if table.properties.get("published_from") != input_state:
            publish()
            table.set_properties(published_from=input_state)
        self._finish(table_name)

    def _finish(self, table_name: str) -> None:
        self.report.published.append(table_name)
        self.on_step(published(table_name))
