"""Compute exact global ranks and running totals without a single-partition window.

The rows are range partitioned into roughly equal sizes. One summary row per partition is used to compute each
partition's offset, and the window functions then run on all partitions in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import checkpoint
from tillhouse.session import create_literal_df

RANGE_COLUMN = "_range"


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], measure_col: str
) -> DataFrame:
    """Add the 1-based row number ``place``, and the inclusive ``running_total`` and ``grand_total`` of a measure.

    ``measure_col`` must be non-null, and ``order_by`` must produce no ties.
    """
    partitioned = _partition_by_range(df, order_by)
    window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumns(
            {
                "_place": F.row_number().over(window),
                "_total": F.sum(measure_col).over(window),
            }
        )
        .join(
            F.broadcast(_compute_total_offsets(partitioned, measure_col)), RANGE_COLUMN
        )
        .select(
            *df.columns,
            F.expr("_rows_before + _place AS place"),
            F.expr("_total_before + _total AS running_total"),
            "grand_total",
        )
    )


def with_rank(df: DataFrame, output_col: str, value_col: str, key: str) -> DataFrame:
    """Add a descending rank as ``output_col``: 1 plus the number of rows with a greater non-null ``value_col``.

    The unique ``key`` allows any number of tied rows to be split across partitions.
    """
    partitioned = _partition_by_range(df, [F.desc(value_col), F.asc(key)])
    return (
        partitioned.withColumn(
            "_rank",
            F.rank().over(Window.partitionBy(RANGE_COLUMN).orderBy(F.desc(value_col))),
        )
        .join(F.broadcast(_compute_rank_offsets(partitioned, value_col)), RANGE_COLUMN)
        .select(
            *df.columns,
            F.expr(
                f"IF(`{value_col}` = _last_value, _last_rank, _rows_before + _rank)"
            ).alias(output_col),
        )
    )


def _compute_total_offsets(partitioned: DataFrame, measure_col: str) -> DataFrame:
    """Return one row per partition with the row count and sum of all preceding partitions, and the grand total."""
    summary = partitioned.groupBy(RANGE_COLUMN).agg(
        F.count("*").alias("size"), F.sum(measure_col).alias("total")
    )
    partition_stats = sorted(summary.collect())
    grand_total = sum(row.total for row in partition_stats)
    offsets, rows_before, total_before = [], 0, 0
    for partition_id, row_count, total in partition_stats:
        offsets.append((partition_id, rows_before, total_before, grand_total))
        rows_before = rows_before + row_count
        total_before = total_before + total
    data_type = summary.schema["total"].dataType.simpleString()
    schema = f"{RANGE_COLUMN} int, _rows_before bigint, _total_before {data_type}, grand_total {data_type}"
    return create_literal_df(partitioned.sparkSession, offsets, schema)


def _compute_rank_offsets(partitioned: DataFrame, value_col: str) -> DataFrame:
    """Return one row per partition with the number of preceding rows, and the last preceding row's value and rank."""
    value_counts = partitioned.groupBy(RANGE_COLUMN, value_col).count()
    summary = value_counts.groupBy(RANGE_COLUMN).agg(
        F.sum("count"), F.min(value_col), F.min_by("count", value_col)
    )
    offsets = []
    rows_before = 0
    last_value = None
    last_rank = None
    for partition_id, row_count, min_value, min_value_count in sorted(
        summary.collect()
    ):
        offsets.append((partition_id, rows_before, last_value, last_rank))
        rows_before += row_count
        # A tie that continues through the entire partition keeps its rank from the previous partition.
        if min_value != last_value:
            last_value = min_value
            last_rank = rows_before - min_value_count + 1
    data_type = partitioned.schema[value_col].dataType.simpleString()
    schema = f"{RANGE_COLUMN} int, _rows_before bigint, _last_value {data_type}, _last_rank bigint"
    return create_literal_df(partitioned.sparkSession, offsets, schema)


def _partition_by_range(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range partition ``df`` into at most the shuffle partition count, and add each row's partition ID.

    Spark picks range boundaries by sampling, so a checkpoint fixes them before anything depends on them.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )
