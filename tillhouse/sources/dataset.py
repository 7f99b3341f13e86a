"""Readers for a shop's recorded feeds, stored as a directory of Parquet tables for analysis and replay.

For each feed, the directory contains ``<raw_table>.parquet`` with one row of strings per delivered record, and
``<file_table>.parquet`` with one row per delivered CSV file. Both include the landing timestamp.
``customer_pair_reviews.parquet`` contains manual review labels for account pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import LANDED_AT, Feed
from tillhouse.session import read_with_settings

# When each row holds a whole file, the default batch of 4,096 rows may not fit in memory. The text also compresses
# so well that 512 KB on disk justifies its own task.
WHOLE_FILE_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 8,
    "spark.sql.files.openCostInBytes": "512k",
}


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's records as raw string columns plus ``landed_at``."""
    return spark.read.schema(feed.record_schema).parquet(
        f"{data_dir}/{feed.raw_table}.parquet"
    )


def read_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read one row per CSV file in a feed, with ``file_id``, ``landed_at`` and the full text as ``content``."""
    schema = f"file_id bigint, {LANDED_AT} timestamp_ntz, content string"
    path = f"{data_dir}/{feed.file_table}.parquet"
    return read_with_settings(
        spark,
        WHOLE_FILE_SETTINGS,
        lambda session: session.read.schema(schema).parquet(path),
    )


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual review labels for account pairs. ``same_person`` is null if the reviewer was undecided."""
    schema = f"customer_id string, other_customer_id string, same_person boolean, {LANDED_AT} timestamp_ntz"
    return spark.read.schema(schema).parquet(
        f"{data_dir}/customer_pair_reviews.parquet"
    )
