"""Shared scratch storage, with checkpointing, staging and caching helpers that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Only local sessions may leave the checkpoint directory unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_id() -> str:
    """Generate a random suffix that is safe to use in paths and SQL identifiers."""
    return uuid.uuid4().hex[:12]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tillhouse/{prefix}-{generate_unique_id()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new scratch directory that is deleted when the application exits.

    Unlike a checkpoint, this gives the planner accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    staging_dir = Folder(spark, new_scratch_path(spark, "stage"))
    staging_dir.make_own().remove_at_exit()
    rows.write.mode("append").parquet(staging_dir.uri)
    return spark.read.schema(rows.schema).parquet(staging_dir.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is retained so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
