"""Spark session configuration and utilities."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Skew join optimization is worthwhile even when it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let streaming queries share cached generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works in any other classic session."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, Any],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files into a DataFrame bound to ``spark``, using ``settings`` as defaults for unset config keys.

    ``spark`` is not modified: a file scan uses the config of the session that created it, whichever session runs it.
    """
    reader_session = spark.newSession()
    view_name = f"opened_{uuid.uuid4().hex}"
    inherited_conf = reader_session.conf.getAll
    for key, value in {**settings, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            # The config may include application-level keys, which cannot be set per session and do not affect scans.
            with suppress(AnalysisException):
                reader_session.conf.set(key, value)
    read(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for ``rows`` without running a job. For a scan, it is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's automatic broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone."""
    return spark.sql("SELECT current_date()").first()[0]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return the results in submission order.

    All tasks finish before the first failure is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
