"""Temporary storage for an operator's intermediate tables, and the key that joins its results back to documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import new_scratch_path, stage, generate_unique_id
from tillhouse.sources.files import Folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

KEY_COLUMNS = ["key_id", "key_check"]


class Workspace:
    """Context manager that creates a temporary directory on shared storage and deletes it on exit.

    Data written there survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, new_scratch_path(spark, purpose))

    def __enter__(self) -> Workspace:
        self._own = self._folder.make_own()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._own.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is valid until the ``with`` block exits."""
        path = f"{self._folder.uri}/{generate_unique_id()}"
        with releasing_shuffles(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is valid until the application ends."""
        with releasing_shuffles(self._spark):
            return stage(df)


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return a document's ``KEY_COLUMNS``: its integer id and a checksum to disambiguate null or duplicate ids."""
    return [
        part.alias(name)
        for part, name in zip(_key_parts(id_column, text_column), KEY_COLUMNS)
    ]


def join_document_results(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    results: DataFrame,
    output_column: str,
) -> DataFrame:
    """Left-join ``results`` to ``docs`` as the struct ``output_column``. Results must be unique on ``KEY_COLUMNS``."""
    result_structs = results.select(F.struct("*").alias(output_column))
    join_conditions = [
        part == F.col(f"{output_column}.{key}")
        for part, key in zip(_key_parts(id_column, text_column), KEY_COLUMNS)
    ]
    # Avoid a broadcast join: results compress so well that their file size underestimates the broadcast size.
    return docs.drop(output_column).join(
        result_structs.hint("shuffle_hash"), join_conditions, "left"
    )


def _key_parts(id_column: str, text_column: str) -> list[Column]:
    return [
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(0)),
        F.hash(id_column, text_column),
    ]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
