"""Compact a table built from many small appends into fewer partitions and larger files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.operators.merge import cluster_for_writing
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import BATCH_COLUMN, FIRST_BATCH_COLUMN, Table
from tillhouse.streaming.runner import find_interrupted_consumers

TARGET_FILE_BYTES = 128 << 20


def count_files(table: Table) -> int:
    return len(table.read().inputFiles())


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> Table:
    """Compact a bronze table, a log table, or an append-only streaming sink.

    New files are written alongside the old ones before the table switches over, so readers see the same rows
    throughout and an interruption causes no data loss.
    """
    if "layers" in table.properties or (
        table.partition_by and BATCH_COLUMN not in table.partition_by
    ):
        raise ValueError(
            f"{table.name} is merged, and its partitions need no compaction."
        )
    if table.sealed_batch >= 0:
        return _compact_incremental_source(table, target_file_bytes)
    df = table.read()
    if table.partition_by:
        # Keep the latest batch separate because its stream may still replay it. Merge all earlier batches into one.
        latest_batch_id = df.agg(F.max(BATCH_COLUMN)).first()[0] or 0
        df = df.withColumn(
            BATCH_COLUMN, F.greatest(BATCH_COLUMN, F.lit(latest_batch_id - 1))
        )
    return table.rewrite(cluster_for_writing(df, table.partition_by))


def _compact_incremental_source(table: Table, target_file_bytes: int) -> Table:
    """Merge all batches into the latest partition, unless files already average at least half of ``target_file_bytes``.

    Each row retains its original batch ID, so downstream tables do not reprocess it.
    """
    table.require_sealed()
    if consumers := find_interrupted_consumers(table):
        raise RuntimeError(
            f"{', '.join(consumers)} stopped in the midst of reading {table.name}. Let it catch up first."
        )
    # Merging small files reduces their total size, so the initial file count estimate can be too high.
    while (
        count_files(table)
        > 1
        + 2
        * (total_bytes := Folder(table.spark, table.location).size())
        // target_file_bytes
    ):
        df = table.batches().withColumns(
            {
                FIRST_BATCH_COLUMN: F.col(BATCH_COLUMN),
                BATCH_COLUMN: F.lit(table.sealed_batch).cast("bigint"),
            }
        )
        table.rewrite(df.coalesce(max(1, total_bytes // target_file_bytes)))
        table.release_replaced_rows()
    return table
