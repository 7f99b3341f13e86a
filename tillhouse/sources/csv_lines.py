"""Stream CSV lines from a landing directory and parse each against its own file's header.

Spark's CSV source applies one schema to all files by position, so a file with reordered columns would silently
swap values. This module reads files as text, which lets Spark split large files across tasks,
and then joins each line to its file's header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.feeds import LANDED_AT, Feed
from tillhouse.functions.csv_fields import field_value, split_fields, unquote
from tillhouse.operators.keyed import union_all
from tillhouse.session import read_with_settings
from tillhouse.sources.files import Folder

SOURCE_FILE_COLUMN = "_source_file"

# Maximum files per feed in a micro-batch. This bounds the size of the per-file tables broadcast below.
FILES_PER_BATCH = 20_000

# Opening a file takes about as long as parsing this many bytes. With the 4 MB default, Spark would pack small
# files into partitions by count rather than size, putting all the largest in one task.
FILE_OPEN_COST_BYTES = 8_192

# A batch uses more tasks than this only if its size requires them, to avoid writing small files on large clusters.
SMALL_BATCH_TASKS = 64

# A single file name containing a wildcard character makes Spark's file source read every file in the batch twice.
WILDCARD_FILENAME_GLOB = r"*[\{\}\[\]\*\?\\]*"

# Above this many groups per task (default 128), object hash aggregation falls back to sort-based aggregation.
HASH_AGG_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def stream_lines(
    spark: SparkSession,
    landing_dirs: Mapping[Feed, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from the files in each feed's landing directory. Pass each micro-batch to ``CsvBatch``."""
    num_tasks = min(spark.sparkContext.defaultParallelism, SMALL_BATCH_TASKS)
    settings = {
        "spark.sql.files.openCostInBytes": FILE_OPEN_COST_BYTES,
        "spark.sql.files.minPartitionNum": num_tasks,
        # By default, Spark starts one task per file just to look up the sizes of a batch's files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
    }
    # Checkpoints identify sources by position, so the source order must not depend on the caller's ordering.
    feeds = sorted(landing_dirs, key=lambda feed: feed.name)

    def read_feeds(session: SparkSession) -> DataFrame:
        return union_all(
            _stream_feed_lines(session, feed, landing_dirs[feed], files_per_batch)
            for feed in feeds
        )

    return read_with_settings(spark, settings, read_feeds)


def _stream_feed_lines(
    spark: SparkSession, feed: Feed, landing_dir: str, files_per_batch: int
) -> DataFrame:
    if invalid_names := Folder(spark, landing_dir).glob(WILDCARD_FILENAME_GLOB):
        raise ValueError(
            f"Rename {invalid_names[0]!r} in {landing_dir}: file names must not have wildcard characters."
        )
    # By default the file source skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.text(landing_dir, lineSep="\n").selectExpr(
        f"'{feed.name}' AS feed",
        f"_metadata.file_path AS {SOURCE_FILE_COLUMN}",
        "_metadata.file_modification_time AS written_at",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


class CsvBatch:
    """Parser for the CSV files in one micro-batch of ``stream_lines``.

    A micro-batch has the same partitions on every read, and each split is always read in file
    order. A line's ``position`` is therefore deterministic across scans and task retries.
    """

    def __init__(self, lines_df: DataFrame) -> None:
        # File-level columns, which are constant across all lines of a file.
        self._file = [
            name for name in lines_df.columns if name not in ("split_start", "line")
        ]
        self._lines = lines_df.withColumn("position", F.monotonically_increasing_id())
        # A micro-batch has its own session, so this does not affect the caller's config.
        lines_df.sparkSession.conf.set(HASH_AGG_FALLBACK_SETTING, FILES_PER_BATCH)

    def splits(self) -> DataFrame:
        """Return each split's counts (``lines``, ``filled_lines``), ``last_position`` and first non-empty line."""
        first_line = F.min(F.when(F.col("line") != "", F.struct("position", "line")))
        return _hash_aggregate(
            self._lines,
            [*self._file, "split_start"],
            F.count("*").alias("lines"),
            F.count_if(F.col("line") != "").alias("filled_lines"),
            F.max("position").alias("last_position"),
            *(first_line[name].alias(name) for name in ("position", "line")),
        )

    def headers(self, splits_df: DataFrame | None = None) -> DataFrame:
        """Return one row per non-empty file, with its column names in the ``header`` array.

        Pass the batch's ``splits_df`` to avoid rescanning the files.
        """
        non_empty_df = (self._lines if splits_df is None else splits_df).filter(
            "line != ''"
        )
        first_lines_df = _hash_aggregate(
            non_empty_df,
            self._file,
            F.expr("min((split_start, position, line)) AS first"),
        )
        return first_lines_df.select(*self._file, "first.*").select(
            *self._file,
            F.col("position").alias("header_position"),
            F.transform(split_fields("line"), unquote).alias("header"),
        )

    def data_lines(
        self, headers_df: DataFrame, broadcast_headers: bool = True
    ) -> DataFrame:
        """Return the non-empty, non-header lines with their ``fields`` and the columns of ``headers_df``.

        If ``headers_df`` is too large to broadcast, set ``broadcast_headers`` to False to use a sort-merge join.
        """
        return (
            self._lines.join(
                headers_df.hint("broadcast" if broadcast_headers else "merge"),
                self._file,
            )
            .filter("line != '' AND position != header_position")
            .withColumn("fields", split_fields("line"))
        )

    def records(
        self,
        headers_df: DataFrame,
        source_columns: Sequence[str],
        target_columns: Sequence[str],
    ) -> DataFrame:
        """Return one string column per source column (null if missing), plus the source file and landing time.

        The landing time is the file's modification time in the session time zone.
        """
        column_positions = F.array(
            *(F.array_position("header", name) for name in source_columns)
        ).cast("array<int>")
        file_columns = {
            "places": column_positions,
            LANDED_AT: F.col("written_at").cast("timestamp_ntz"),
        }
        lines_df = self.data_lines(headers_df.withColumns(file_columns).drop("header"))
        field_exprs = [
            f"get(fields, places[{index}] - 1) AS `{name}`"
            for index, name in enumerate(target_columns)
        ]
        return lines_df.selectExpr(
            *field_exprs, LANDED_AT, SOURCE_FILE_COLUMN
        ).withColumns({name: field_value(F.col(name)) for name in target_columns})

    def with_line_numbers(self, lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
        """Add ``line_no``, the 1-based line number within the file, counting header and blank lines."""
        split_keys = [*self._file, "split_start"]
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy(*self._file).orderBy("split_start")
        )
        offsets_df = splits_df.select(
            *split_keys, (cumulative_lines - F.col("last_position")).alias("shift")
        )
        return (
            lines_df.join(offsets_df, split_keys)
            .withColumn("line_no", F.expr("position + shift"))
            .drop("shift")
        )


def _hash_aggregate(
    lines_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Hash-aggregate by ``keys``, which include the file-level columns, buffering only one row per group.

    Spark uses sort-based aggregation for string buffers unless an aggregate such as ``collect_set`` is present.
    To avoid the sort, ``written_at``, which is constant per file, is collected instead of used as a grouping key.
    """
    written_at = F.collect_set("written_at")[0].alias("written_at")
    return lines_df.groupBy(*(key for key in keys if key != "written_at")).agg(
        written_at, *aggregates
    )
