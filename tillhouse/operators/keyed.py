"""Per-key deduplication, top-N and aggregation operators. Each reduces hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the row number limit both before and after the shuffle, so each task shuffles only its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted descending on ``by``, with nulls last."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, by))
    )
    return rows.withColumn("_number", row_number).filter("_number = 1").drop("_number")


def sum_per_key(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum partial totals per key. A measure is null if all its inputs are null."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
