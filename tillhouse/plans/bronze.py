"""Bronze layer: ingest each record of the landed CSV files exactly once, with its source file and landing time.

Values are stored as strings, or as the types inferred for their columns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT, Feed
from tillhouse.functions.parsing import to_type, cast_columns_to_string
from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import cached
from tillhouse.sources.csv_lines import (
    FILES_PER_BATCH,
    SOURCE_FILE_COLUMN,
    CsvBatch,
    stream_lines,
)
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse
from tillhouse.streaming.runner import catch_up

# Rescued data column: maps column names to the raw values that could not be cast to the column's type.
RESCUED = "_rescued"

# Exceeding this many distinct column names indicates that files are arriving without headers.
MOST_COLUMNS = 2_000

# Names reserved for columns that the pipeline adds.
DERIVED_COLUMNS = (
    LANDED_AT,
    "total_amount",
    "order_year",
    "order_month",
    "cdc_timestamp",
    "operation",
)

# Schema of the per-column statistics returned by ``describe_columns``.
ENTRY = """struct<column_name string, stored_type string, first_run int, filled_rows bigint, rescued_rows bigint,
    null_rows bigint, min_value string, max_value string>"""

TypeLookup = Callable[[Sequence[str]], Mapping[str, str]]


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    *,
    evolve: bool = False,
    types_of: TypeLookup | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    on_written: Callable[[], None] = lambda: None,
) -> int:
    """Append records from new files in ``folder`` to the feed's bronze table and return the number appended.

    Columns are matched by header name. ``evolve`` enables schema evolution: new columns are added to the table instead
    of being dropped. ``types_of`` returns the SQL types of new columns. Passing it implies ``evolve`` and derives the
    schema from the files alone. A value that fails to cast is stored as null, with its raw text in ``RESCUED``.

    ``on_written`` is called after a batch is written but before its files are checkpointed. If the job fails at that
    point, the retry overwrites the same batch partition.
    """
    base_schema = f"{LANDED_AT} timestamp_ntz" if types_of else feed.record_schema
    table = warehouse.table(feed.bronze_table).ensure(
        f"{base_schema}, {SOURCE_FILE_COLUMN} string, {BATCH_COLUMN} bigint",
        f"Records of the {feed.name} feed, as they landed",
        [BATCH_COLUMN],
        declared=list(feed.columns),
    )
    finish_withdrawal(table)
    evolve, row_counts = evolve or types_of is not None, []

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch = CsvBatch(lines)
        headers = exclude_withdrawn_files(warehouse, feed, batch.headers())
        with cached(headers) if evolve else nullcontext():
            if evolve:
                headers, header_names = _screen_and_log_headers(
                    warehouse, feed, headers, batch_id
                )
                _evolve_schema(table, feed, header_names, types_of)
            row_counts.append(
                _append_batch(
                    table, _parse_typed_records(table, feed, batch, headers), batch_id
                )
            )
        on_written()

    catch_up(
        stream_lines(warehouse.spark, {feed: folder}, files_per_batch),
        table.progress_folder("files"),
        process_batch,
    )
    table.seal(table.last_batch())
    if evolve:
        table.set_properties(runs=table.properties.get("runs", 0) + 1)
    return sum(row_counts)


def records(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return a feed's ingested records with its declared columns cast to string."""
    return cast_columns_to_string(
        warehouse.require(feed.bronze_table).batches(), feed.columns
    )


def get_withdrawn_files_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table listing withdrawn files by ``file_name``. It does not exist until the first withdrawal."""
    return warehouse.table(f"{feed.bronze_table}_withdrawn")


def exclude_withdrawn_files(
    warehouse: Warehouse, feed: Feed, rows: DataFrame
) -> DataFrame:
    """Filter out rows whose ``SOURCE_FILE_COLUMN`` refers to a withdrawn file."""
    withdrawn_table = get_withdrawn_files_table(warehouse, feed)
    if not withdrawn_table.exists:
        return rows
    file_name = F.expr(
        f"url_decode(replace(substring_index({SOURCE_FILE_COLUMN}, '/', -1), '+', '%2B'))"
    )
    withdrawn_df = withdrawn_table.read().toDF("_file_name")
    return join_lookup(
        rows.withColumn("_file_name", file_name), withdrawn_df, ["_file_name"], "anti"
    ).drop("_file_name")


def finish_withdrawal(table: Table) -> None:
    """Overwrite batches with the copy staged by a pending withdrawal. The copy survives a failure during the swap."""
    if staged := table.properties.get("draft"):
        table.replace_batches(
            table.spark.read.schema(table.read().schema).parquet(staged["folder"]),
            staged["batches"],
        )
        table.set_properties(draft=None)
        if staging_folder := table.warehouse.folder.find_own(staged["folder"]):
            staging_folder.remove()


def get_header_log_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that logs each file's column names for a feed ingested with ``evolve``."""
    schema = f"{SOURCE_FILE_COLUMN} string, column_name string, {BATCH_COLUMN} bigint"
    comment = f"The column names in the header of each {feed.name} file"
    return warehouse.table(f"{feed.bronze_table}_headers").ensure(
        schema, comment, [BATCH_COLUMN]
    )


def get_quarantined_files_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of files skipped for having an invalid header in a batch that exceeded the column limit."""
    comment = f"Files of the {feed.name} feed that seem to lack a header"
    schema = f"{SOURCE_FILE_COLUMN} string, {BATCH_COLUMN} bigint"
    return warehouse.table(f"{feed.bronze_table}_set_aside").ensure(
        schema, comment, [BATCH_COLUMN]
    )


def describe_columns(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Profile a feed ingested with schema evolution, returning one row per header name.

    Each row has the column's type, the run in which it first appeared, its non-null, rescued and null counts, and its
    minimum and maximum values.
    """
    table = warehouse.table(feed.bronze_table)
    column_stats = []
    for name, first_run in table.properties.get("first_runs", {}).items():
        column = to_column_name(name, feed)
        dtype = table.column_types[column].removesuffix("_ntz")
        non_null_count = F.count(column)
        rescued_count = (
            F.count(F.col(RESCUED)[name]) if RESCUED in table.columns else F.lit(0)
        )
        counts = (
            non_null_count,
            rescued_count,
            F.count("*") - non_null_count - rescued_count,
        )
        column_stats.append(
            F.struct(
                *map(F.lit, (name, dtype, first_run)),
                *counts,
                F.min(column),
                F.max(column),
            ).cast(ENTRY)
        )
    return (
        table.read()
        .agg(F.array(*column_stats).cast(f"array<{ENTRY}>").alias("all"))
        .select(F.inline("all"))
    )


def to_column_name(header_name: str, feed: Feed) -> str:
    """Map a header name to its table column name.

    Headers are matched exactly, but the catalog is case-insensitive and rejects many characters. Any name that is
    reserved or is not a lowercase identifier is therefore sanitized and given a hash suffix to avoid collisions.
    """
    is_unreserved = header_name in feed.columns or header_name not in DERIVED_COLUMNS
    if is_unreserved and re.fullmatch(r"[a-z][a-z0-9_]*", header_name):
        return header_name
    tokens = re.findall(r"[a-z0-9]+", header_name.lower())
    return "_".join(
        ["column", *tokens, hashlib.sha256(header_name.encode()).hexdigest()[:12]]
    )


def get_header_names(table: Table, feed: Feed) -> list[str]:
    """Return the header names that map to existing table columns."""
    declared_names = [name for name in feed.columns if name in table.columns]
    return list(
        dict.fromkeys([*declared_names, *table.properties.get("first_runs", {})])
    )


def _screen_and_log_headers(
    warehouse: Warehouse, feed: Feed, headers: DataFrame, batch_id: int
) -> tuple[DataFrame, list[str]]:
    """Log the headers of accepted files and return them along with their distinct column names.

    If the batch exceeds the column limit, files with unknown columns in an invalid header are quarantined. A file
    with a valid header is always ingested, regardless of the rest of the batch or the width of the table.
    """

    def explode_headers(df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            SOURCE_FILE_COLUMN,
            F.explode(F.array_distinct("header")).alias("column_name"),
        )
        return exploded_df.filter("column_name != ''")

    def get_distinct_names(df: DataFrame) -> DataFrame:
        return explode_headers(df).select("column_name").distinct()

    known_names, name_rows = get_header_names(
        warehouse.table(feed.bronze_table), feed
    ), get_distinct_names(headers).take(MOST_COLUMNS + 1)
    if len({*known_names, *(name for (name,) in name_rows)}) > MOST_COLUMNS:
        all_columns_known = F.forall(
            "header", lambda name: F.coalesce(name, F.lit("")).isin("", *known_names)
        )
        is_accepted = all_columns_known | _has_valid_header(feed)
        get_quarantined_files_table(warehouse, feed).append_batch(
            headers.filter(~is_accepted), batch_id
        )
        headers = headers.filter(is_accepted)
        name_rows = get_distinct_names(headers).collect()
    get_header_log_table(warehouse, feed).append_batch(
        explode_headers(headers), batch_id
    )
    return headers, sorted(name for (name,) in name_rows)


def _has_valid_header(feed: Feed) -> Column:
    """Check that the header contains a declared column and is not an entire file with unrecognized line endings."""
    is_single_line = (F.size("header") <= MOST_COLUMNS) & ~F.array_join(
        "header", ","
    ).rlike(r"\r[^\r]")
    return is_single_line & F.exists(
        "header", lambda name: name.isNotNull() & name.isin(*feed.columns)
    )


def _evolve_schema(
    table: Table, feed: Feed, header_names: list[str], types_of: TypeLookup | None
) -> None:
    """Add new columns to the table. A column's type is fixed by the run in which it first appears."""
    first_runs = table.properties.get("first_runs", {})
    if new_names := [
        name
        for name in dict.fromkeys([*get_header_names(table, feed), *header_names])
        if name not in first_runs
    ]:
        types = types_of(new_names) if types_of else {}
        new_columns = {
            to_column_name(name, feed): types.get(name, "string") for name in new_names
        }
        table.add_columns(
            new_columns | ({RESCUED: "map<string,string>"} if types_of else {})
        )
        table.set_properties(
            first_runs=first_runs
            | dict.fromkeys(new_names, table.properties.get("runs", 0) + 1)
        )


def _parse_typed_records(
    table: Table, feed: Feed, batch: CsvBatch, headers: DataFrame
) -> DataFrame:
    column_mapping = {
        name: to_column_name(name, feed) for name in get_header_names(table, feed)
    }
    raw_df = batch.records(headers, list(column_mapping), list(column_mapping.values()))
    typed_columns = {
        name: column
        for name, column in column_mapping.items()
        if table.column_types[column] != "string"
    }
    if not typed_columns:
        return raw_df
    typed_df = raw_df.withColumns(
        {"_texts": F.struct(*typed_columns.values())}
        | {c: to_type(c, table.column_types[c]) for c in typed_columns.values()}
    )
    failed_casts = [
        F.when(F.isnull(column), F.col("_texts")[column])
        for column in typed_columns.values()
    ]
    rescued_data = F.map_filter(
        F.map_from_arrays(F.lit(list(typed_columns)), F.array(*failed_casts)),
        lambda _, value: value.isNotNull(),
    )
    return typed_df.withColumn(
        RESCUED, F.when(F.coalesce(*failed_casts).isNotNull(), rescued_data)
    )


def _append_batch(table: Table, df: DataFrame, batch_id: int) -> int:
    observation = Observation()
    table.append_batch(df.observe(observation, F.count("*").alias("rows")), batch_id)
    return observation.get["rows"]
