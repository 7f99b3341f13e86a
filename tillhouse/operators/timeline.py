"""Process each key's rows in time order, without sending a hot key to a single task.

A hot key's rows are partitioned by hour and processed in parallel. Only hourly summaries are combined across
hours, so the largest group is bounded by the time range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import hour_index
from tillhouse.operators.keyed import sum_per_key
from tillhouse.operators.skew import HotKeys


def aggregate_preceding(
    df: DataFrame,
    hot: HotKeys,
    output_col: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    time_col: str,
    tiebreakers: Sequence[Column] = (),
    newest_first: bool = False,
    shrink: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``output_col``: the aggregate of ``value`` over the key's preceding rows, or null for its first row.

    Rows are ordered by the timestamp ``time_col`` and then by ``tiebreakers``. ``agg_fn`` must be able to re-aggregate
    its own results, like ``F.sum``, ``F.min`` and ``F.max``. If a hot key can have very many rows with one timestamp,
    pass a ``shrink`` function that pre-aggregates them without changing their aggregate.
    """

    def agg_over_window(
        partition_by: Sequence[str],
        leading_order: Sequence[Column],
        order_by: Sequence[Column],
    ) -> Column:
        sort_columns = [
            column.desc() if newest_first else column.asc() for column in order_by
        ]
        window = Window.partitionBy(*partition_by).orderBy(
            *leading_order, *sort_columns
        )
        return agg_fn(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    order_by = [F.col(time_col), *tiebreakers]
    if not hot:
        return df.withColumn(output_col, value).withColumn(
            output_col, agg_over_window(hot.keys, [], order_by)
        )

    # Prepend a carry-in row to each hour of a hot key, holding the aggregate of the preceding hours.
    new_columns = {output_col: value, "_hour": F.when(hot.is_hot, hour_index(time_col))}
    hourly = (
        df.filter(hot.is_hot)
        .withColumns(new_columns)
        .groupBy(*hot.keys, "_hour")
        .agg(agg_fn(output_col).alias(output_col))
    )
    df = (hot.shrink(df, shrink) if shrink else df).withColumns(new_columns)
    carry_in = hourly.withColumns(
        {
            output_col: agg_over_window(hot.keys, [], [F.col("_hour")]),
            "_carried": F.lit(True),
        }
    )
    return (
        df.unionByName(carry_in, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_over_window([*hot.keys, "_hour"], [F.desc("_carried")], order_by),
        )
        .filter("_carried IS NULL")
        .drop("_hour", "_carried")
    )


@dataclass(frozen=True)
class Runs:
    """Merges a key's intervals into runs, in which each interval starts at most ``gap`` after the latest prior end.

    A null end marks an open interval, which must be the last in its run. ``by`` lists additional grouping
    columns, and ``sums`` lists the columns to sum. Set ``disjoint`` only if intervals never overlap.
    """

    start: str
    end: str
    sums: tuple[str, ...]
    by: tuple[str, ...] = ()
    gap: timedelta = timedelta(0)
    disjoint: bool = False

    def merge(self, intervals: DataFrame, hot: HotKeys) -> DataFrame:
        """Return one row per run, with the key, ``by``, ``start``, ``end`` and ``sums`` columns."""
        group_keys = [*hot.keys, *self.by]
        if not hot:
            return self._merge_within(intervals, group_keys)
        if not self.disjoint:
            # Pre-aggregate duplicate intervals, since any number of them would land in the same hourly partition.
            interval_keys = [*group_keys, self.start, self.end]
            intervals = hot.shrink(
                intervals.select(*interval_keys, *self.sums),
                lambda df: sum_per_key(df, interval_keys, self.sums),
            )
        hour_keys = [*group_keys, "_hour"]
        runs = self._merge_within(
            intervals.withColumn("_hour", F.when(hot.is_hot, hour_index(self.start))),
            hour_keys,
        )
        if not self.disjoint:
            return self._merge_within(runs, group_keys)
        # With disjoint runs, only the first and last in each hour can merge across hours. Group the rest separately.
        start = F.col(self.start)
        hour_window = Window.partitionBy(*hour_keys)
        is_interior = (start > F.min(start).over(hour_window)) & (
            start < F.max(start).over(hour_window)
        )
        runs = runs.withColumn("_apart", F.when(is_interior, start))
        return self._merge_within(runs, [*group_keys, "_apart"]).drop("_apart")

    def _merge_within(
        self, intervals: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(self.start)
        max_prior_end = F.max(self.end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.expr(f"INTERVAL '{self.gap.total_seconds():f}' SECOND")
        is_run_start = F.coalesce(F.col(self.start) - max_prior_end > gap, F.lit(True))
        return (
            intervals.withColumn("_run", F.when(is_run_start, F.col(self.start)))
            .withColumn(self.start, F.max("_run").over(window))
            .groupBy(*group_keys, self.start)
            .agg(
                F.when(F.count(self.end) == F.count("*"), F.max(self.end)).alias(
                    self.end
                ),
                *(F.sum(name).alias(name) for name in self.sums),
            )
        )
