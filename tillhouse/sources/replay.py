"""Replay the files and records of a recorded dataset as incremental deliveries."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT, Feed
from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.scratch import generate_unique_id
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse


def filter_landed_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows that landed before the start of the ``cutoff`` date."""
    return df.filter(F.col(LANDED_AT) < timestamp_ntz_literal(cutoff))


def split_into_deliveries(df: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split ``df`` by landing time into ``len(cutoffs) + 1`` batches. Cutoffs must be in ascending order."""
    batches = []
    for start_date, end_date in pairwise([None, *cutoffs, None]):
        batch_df = filter_landed_before(df, end_date) if end_date else df
        batches.append(
            batch_df.filter(F.col(LANDED_AT) >= timestamp_ntz_literal(start_date))
            if start_date
            else batch_df
        )
    return batches


def append_bronze_batches(
    warehouse: Warehouse, feed: Feed, batches: Sequence[DataFrame]
) -> Iterator[Table]:
    """Append each batch to the feed's bronze table, yielding the table after each append.

    All batches are staged concurrently outside the table, then moved in one partition at a time.
    """
    spark = warehouse.spark
    table = warehouse.table(feed.bronze_table)
    table.ensure(
        f"{batches[0].schema.toDDL()}, {BATCH_COLUMN} bigint",
        f"Records of the {feed.name} feed",
        [BATCH_COLUMN],
    )
    staging_dirs = [
        f"{warehouse.folder.uri}/_deliveries/{generate_unique_id()}" for _ in batches
    ]
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, path)
            for df, path in zip(batches, staging_dirs, strict=True)
        ),
    )
    for batch_id, path in enumerate(staging_dirs, table.last_batch() + 1):
        warehouse.folder.move(path, f"{table.location}/{BATCH_COLUMN}={batch_id}")
        spark.sql(
            f"ALTER TABLE {table.name} ADD PARTITION ({BATCH_COLUMN} = {batch_id})"
        )
        table.seal(batch_id)
        yield table


def land_files(files_df: DataFrame, landing_dir: str) -> None:
    """Write each row's ``content``, byte for byte, to ``<landing_dir>/<file_id>.csv`` from the executors.

    Spark's text writer would append a newline, so tasks use Arrow's file system API. Each file is written to a
    temporary path and then renamed, so readers never see partial files and task retries are idempotent.
    """
    target_uri = _to_arrow_uri(Folder(files_df.sparkSession, landing_dir).create().uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["content"], strict=True
            ):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{path}/{file_id}.csv")
            yield batch.select(["file_id"])

    landed_df = files_df.select("file_id", "content").mapInArrow(
        write_partition, "file_id bigint"
    )
    landed_df.write.format("noop").mode("append").save()


def file_name_from_id(file_id_column: str) -> Column:
    """Build the file name used by ``land_files`` from a file ID column."""
    return F.concat(F.col(file_id_column).cast("string"), F.lit(".csv"))


def file_id_from_path(path_column: str) -> Column:
    """Extract the ``file_id`` from a column of landed file paths."""
    return F.substring_index(F.substring_index(path_column, "/", -1), ".", 1).try_cast(
        "bigint"
    )


def _to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for Arrow, which uses plain local paths and the ``s3:`` scheme for S3."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", hadoop_uri))
