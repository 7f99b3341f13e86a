"""File-level checks for landed CSV files: schema inference and malformed line detection.

Each check reads the landing folders as a single stream, so it scans every file once, in full.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.functions.csv_fields import field_value
from tillhouse.functions.parsing import kind_of
from tillhouse.operators.keyed import sum_per_key, union_all
from tillhouse.scratch import cached
from tillhouse.sources.csv_lines import SOURCE_FILE_COLUMN, CsvBatch, stream_lines
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse
from tillhouse.streaming.runner import catch_up

VALUE_KINDS_TABLE = "ops.feed_value_kinds"
SCHEMAS_TABLE = "ops.feed_schemas"
BAD_LINES_TABLE = "ops.csv_bad_lines"
LINE_COUNTS_TABLE = "ops.csv_line_counts"

# Broadcast threshold for a batch's headers, and the approximate per-name overhead used to estimate their size.
BROADCAST_HEADER_BYTES = 32 << 20
BYTES_PER_NAME = 16


def infer_schemas(warehouse: Warehouse, landing: Mapping[Feed, str]) -> Table:
    """Infer and store each feed's schema, giving every header column a type that fits all its values.

    ``usual_type`` is the most frequent value type, which shows what the column's type would be without dirty data.
    Counts per type are persisted, so later calls read only new files.
    """
    type_counts_table = warehouse.table(VALUE_KINDS_TABLE).ensure(
        f"feed string, column_name string, kind string, file_count bigint, value_count bigint, {BATCH_COLUMN} bigint",
        "Files per feed column, and values per column and type",
        [BATCH_COLUMN],
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch = CsvBatch(lines)
        with cached(batch.headers()) as headers:
            type_counts_table.append_batch(_count_value_kinds(batch, headers), batch_id)

    catch_up(
        stream_lines(warehouse.spark, landing),
        type_counts_table.progress_folder("files"),
        process_batch,
    )
    comment = "The columns of every feed and their inferred types"
    return warehouse.table(SCHEMAS_TABLE).replace(
        _infer_column_types(type_counts_table.read()), comment
    )


def inferred_types(
    warehouse: Warehouse, feed: Feed, names: Sequence[str]
) -> dict[str, str]:
    """Return the SQL types that ``infer_schemas`` stored for the given columns of a feed."""
    schema_df = warehouse.read(SCHEMAS_TABLE).filter(
        (F.col("feed") == feed.name) & F.col("column_name").isin(*names)
    )
    return {
        row.column_name: row.inferred_type.replace("timestamp", "timestamp_ntz")
        for row in schema_df.collect()
    }


def quarantine_bad_lines(warehouse: Warehouse, landing: Mapping[Feed, str]) -> Table:
    """Quarantine lines whose field count differs from their file's header, and record line counts per feed."""
    quarantine_table = warehouse.table(BAD_LINES_TABLE).ensure(
        f"""feed string, {SOURCE_FILE_COLUMN} string, line_no bigint, expected_fields int, found_fields int,
            line string, {BATCH_COLUMN} bigint""",
        "CSV lines whose number of fields differs from their header's",
        [BATCH_COLUMN],
    )
    counts_table = warehouse.table(LINE_COUNTS_TABLE).ensure(
        f"feed string, good_lines bigint, bad_lines bigint, {BATCH_COLUMN} bigint",
        "Well-formed and malformed CSV lines per feed and batch",
        [BATCH_COLUMN],
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch = CsvBatch(lines)
        with cached(batch.splits()) as splits:
            expected_counts = (
                batch.headers(splits)
                .withColumn("expected_fields", F.size("header"))
                .drop("header")
            )
            lines_with_counts = batch.data_lines(expected_counts).withColumn(
                "found_fields", F.size("fields")
            )
            malformed_lines = lines_with_counts.filter(
                "found_fields != expected_fields"
            )
            quarantine_table.append_batch(
                batch.with_line_numbers(malformed_lines, splits), batch_id
            )
            counts_table.append_batch(
                _count_lines(
                    splits,
                    quarantine_table.read().filter(F.col(BATCH_COLUMN) == batch_id),
                ),
                batch_id,
            )

    catch_up(
        stream_lines(warehouse.spark, landing),
        quarantine_table.progress_folder("files"),
        process_batch,
    )
    return quarantine_table


def _count_lines(splits: DataFrame, malformed_lines: DataFrame) -> DataFrame:
    """Count well-formed and malformed lines per feed, excluding headers and blank lines."""
    line_counts = splits.groupBy("feed", SOURCE_FILE_COLUMN).agg(
        F.expr("greatest(sum(filled_lines) - 1, 0) AS good_lines")
    )
    adjustments = malformed_lines.selectExpr(
        "feed", "-1 AS good_lines", "1 AS bad_lines"
    )
    return sum_per_key(
        union_all([line_counts, adjustments]), ["feed"], ["good_lines", "bad_lines"]
    ).fillna(0)


def _count_value_kinds(batch: CsvBatch, headers: DataFrame) -> DataFrame:
    estimated_bytes = F.sum(
        F.octet_length(F.array_join("header", ""))
        + BYTES_PER_NAME * F.size("header").cast("bigint")
    )
    should_broadcast = (
        headers.agg(estimated_bytes).first()[0] or 0
    ) <= BROADCAST_HEADER_BYTES
    file_counts = headers.selectExpr(
        "feed", "explode(array_distinct(header)) AS column_name", "1 AS file_count"
    )
    value_counts = (
        batch.data_lines(headers, should_broadcast)
        .select("feed", F.inline(F.arrays_zip("header", "fields")))
        .select(
            "feed",
            F.col("header").alias("column_name"),
            field_value(F.col("fields")).alias("value"),
        )
        # Aggregate before the union so Spark splits, types and counts in one loop without materializing a row per value.
        .groupBy("feed", "column_name", kind_of("value").alias("kind"))
        .agg(F.count("value").alias("value_count"))
        .filter("value_count > 0")
    )
    combined_counts = union_all([file_counts, value_counts]).filter("column_name != ''")
    return sum_per_key(
        combined_counts, ["feed", "column_name", "kind"], ["file_count", "value_count"]
    )


def _infer_column_types(counts: DataFrame) -> DataFrame:
    counts_by_type = sum_per_key(
        counts, ["feed", "column_name", "kind"], ["file_count", "value_count"]
    )
    return counts_by_type.groupBy("feed", "column_name").agg(
        F.sum("file_count").alias("file_count"),
        F.expr("coalesce(sum(value_count), 0) AS value_count"),
        F.expr("""CASE WHEN count(kind) = 1 THEN max(kind)
                    WHEN every(kind IN ('bigint', 'double')) THEN 'double'
                    WHEN every(kind IN ('date', 'timestamp')) THEN 'timestamp'
                    ELSE 'string'
               END AS inferred_type"""),
        F.expr("min(struct(-value_count, kind)) FILTER (WHERE kind IS NOT NULL)")[
            "kind"
        ].alias("usual_type"),
    )
