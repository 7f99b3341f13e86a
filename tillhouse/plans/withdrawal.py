"""Withdraw bad source files after their data has been published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.operators.increments import next_revision_properties
from tillhouse.plans.bronze import (
    finish_withdrawal,
    get_withdrawn_files_table,
    exclude_withdrawn_files,
)
from tillhouse.scratch import stage, generate_unique_id
from tillhouse.sources.csv_lines import SOURCE_FILE_COLUMN
from tillhouse.sources.warehouse import (
    BATCH_COLUMN,
    FIRST_BATCH_COLUMN,
    Table,
    Warehouse,
)


def withdraw_files(warehouse: Warehouse, feed: Feed, files: DataFrame) -> int:
    """Delete the bronze records of the source files listed in ``file_name`` and return the number of records deleted.

    The files can stay in the landing zone: they are recorded as withdrawn and never re-ingested. Only the affected
    batches are rewritten, here in bronze and by the next run in silver orders. That run recomputes the aggregates and
    rebuilds history if events were removed. This is idempotent, and a retry completes an interrupted withdrawal.
    """
    withdrawn_table = get_withdrawn_files_table(warehouse, feed).ensure(
        "file_name string", f"Files of the {feed.name} feed that are void"
    )
    new_files = stage(
        files.select("file_name").dropna().subtract(withdrawn_table.read())
    )
    if not new_files.isEmpty():
        withdrawn_table.append(new_files)
    table = warehouse.table(feed.bronze_table)
    if not table.exists:
        return 0
    finish_withdrawal(table)
    original_batch = F.coalesce(
        *(name for name in (FIRST_BATCH_COLUMN, BATCH_COLUMN) if name in table.columns)
    ).alias("came_in")
    counts_per_file = stage(
        table.read().groupBy(BATCH_COLUMN, original_batch, SOURCE_FILE_COLUMN).count()
    )
    withdrawn_counts = counts_per_file.subtract(
        exclude_withdrawn_files(warehouse, feed, counts_per_file)
    )
    affected_batches = (
        withdrawn_counts.groupBy(BATCH_COLUMN, "came_in")
        .agg(F.sum("count").alias("records"))
        .collect()
    )
    if affected_batches:
        revision = next_revision_properties(
            table, {row.came_in for row in affected_batches}
        )
        _write_remaining_rows(
            table,
            exclude_withdrawn_files(warehouse, feed, table.read()),
            {row[BATCH_COLUMN] for row in affected_batches},
            revision,
        )
    return sum(row.records for row in affected_batches)


def _write_remaining_rows(
    table: Table, remaining: DataFrame, batch_ids: set[int], revision: dict[str, object]
) -> None:
    """Write the ``remaining`` rows, which differ from the table's current rows only in ``batch_ids``."""
    folder = table.warehouse.folder
    changed_bytes = sum(
        folder.size(f"{table.location}/{BATCH_COLUMN}={batch_id}")
        for batch_id in batch_ids
    )
    # Replacing batches writes them twice, so a full rewrite is cheaper once at least half of the table is affected.
    if 2 * changed_bytes >= folder.size(table.location):
        table.rewrite(remaining, **revision).release_replaced_rows()
        return
    staging_dir = table.progress_folder(f"withdrawal-{generate_unique_id()}")
    folder.make_own(staging_dir)
    remaining.filter(F.col(BATCH_COLUMN).isin(batch_ids)).write.parquet(
        staging_dir, mode="append"
    )
    table.set_properties(
        draft={"folder": staging_dir, "batches": sorted(batch_ids)}, **revision
    )
    finish_withdrawal(table)
