"""Build and query SCD Type 2 history from change events, with one row per version of a key.

A version is effective from ``__START_AT`` (inclusive) to ``__END_AT`` (exclusive); a null end marks it as current.
The history depends only on the set of events, not on their arrival order, batching or redelivery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import timestamp_ntz_literal
from tillhouse.operators.keyed import greatest_per_key
from tillhouse.operators.skew import HotKeys, repartition_by_key, spread
from tillhouse.operators.timeline import Runs, aggregate_preceding

START_AT = "__START_AT"
END = "__END_AT"


@dataclass(frozen=True)
class CdcConfig:
    """Configuration for full-row CDC events with non-null ``keys`` and an event time in ``START_AT``.

    ``deletes`` is the SQL predicate that identifies delete events; all other events are upserts. Among events with
    the same key and timestamp, the greatest by the SQL expressions in ``precedence`` is kept, with nulls lowest.
    """

    keys: tuple[str, ...]
    deletes: str
    precedence: tuple[str, ...]

    @property
    def is_upsert(self) -> str:
        return f"({self.deletes}) IS NOT TRUE"

    def timeline(self, events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Deduplicate events, including deletes, by key and timestamp, and set ``END`` to the next event's time.

        Dropping ``END`` from a timeline yields events again, so new events can be merged into a stored timeline.
        """
        hot = HotKeys.find(events, self.keys) if hot is None else hot
        tiebreakers = [F.expr(expr) for expr in self.precedence]
        deduplicate = partial(
            greatest_per_key, keys=[*self.keys, START_AT], by=tiebreakers
        )
        # A lower-precedence duplicate ends at its own start time, so one sort finds both duplicates and end times.
        intervals = aggregate_preceding(
            events,
            hot,
            END,
            F.min,
            F.col(START_AT),
            START_AT,
            tiebreakers,
            newest_first=True,
            shrink=deduplicate,
        )
        return intervals.filter(f"{END} IS DISTINCT FROM {START_AT}")

    def history(self, events: DataFrame) -> History:
        """Build the version history from events. A delete closes a version without opening a new one."""
        hot = HotKeys.find(events, self.keys)
        return History(
            self.timeline(events, hot).filter(self.is_upsert), self.keys, hot
        )

    def latest(self, events: DataFrame) -> DataFrame:
        """Return the latest event per key, including deletes, breaking ties by ``precedence``."""
        return greatest_per_key(
            events, self.keys, [F.col(START_AT), *map(F.expr, self.precedence)]
        )


def is_effective_at(timestamp: date) -> Column:
    """Check whether a version is effective at ``timestamp``. A date is treated as the start of that day."""
    timestamp_lit = timestamp_ntz_literal(timestamp)
    return (F.col(START_AT) <= timestamp_lit) & (
        F.col(END).isNull() | (F.col(END) > timestamp_lit)
    )


def diff_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    is_old: Column,
    is_new: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Return the ``operation`` for each key that differs between two snapshots. Keys must be unique per snapshot.

    ``columns`` hold the new values, or the old ones for a DELETE.
    """
    row_image = F.struct(*columns)
    image_pairs = (
        df.filter(is_old | is_new)
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_old, row_image)).alias("old"),
            F.max(F.when(is_new, row_image)).alias("new"),
        )
    )
    operation = "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END"
    return (
        image_pairs.filter("old IS DISTINCT FROM new")
        .withColumns(
            {"operation": F.expr(operation), "image": F.coalesce("new", "old")}
        )
        .select(*keys, "operation", "image.*")
    )


class History:
    """SCD Type 2 versions that never overlap within a key. Pass ``hot`` if the hot keys are known, to avoid a scan."""

    def __init__(
        self, versions: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
    ) -> None:
        self.versions = versions
        self.keys = tuple(keys)
        self._hot = hot

    @property
    def hot(self) -> HotKeys:
        if self._hot is None:
            self._hot = HotKeys.find(self.versions, self.keys)
        return self._hot

    def current(self) -> DataFrame:
        return self.versions.filter(F.col(END).isNull())

    def as_of(self, timestamp: date) -> DataFrame:
        return self.versions.filter(is_effective_at(timestamp))

    def successions(self, columns: Sequence[str]) -> DataFrame:
        """Return versions that start exactly when their predecessor ends, with its ``columns`` in the ``previous`` struct."""
        versions = self.versions.select(*self.keys, START_AT, END, *columns)
        with_previous = aggregate_preceding(
            versions, self.hot, "previous", F.max, F.struct(END, *columns), START_AT
        )
        return with_previous.filter(f"previous.{END} = {START_AT}")

    def integrity(self) -> DataFrame:
        """Count versions by continuity with their key's earlier ones. ``is_fault`` flags overlaps and empty intervals."""
        end = F.coalesce(END, timestamp_ntz_literal(datetime.max))
        with_prior_end = aggregate_preceding(
            self.versions, self.hot, "reach", F.max, end, START_AT, [end]
        )
        finding = F.expr(f"""CASE WHEN {END} <= {START_AT} THEN 'never_in_force'
                     WHEN reach > {START_AT} THEN 'overlaps_earlier'
                     WHEN reach = {START_AT} THEN 'follows_directly'
                     WHEN reach < {START_AT} THEN 'follows_a_gap'
                     ELSE 'first'
                END AS finding""")
        counts = F.count("*").alias("version_count"), F.count_distinct(
            *self.keys
        ).alias("key_count")
        is_fault = F.col("finding").isin("never_in_force", "overlaps_earlier")
        return (
            with_prior_end.groupBy(finding)
            .agg(*counts)
            .withColumn("is_fault", is_fault)
        )

    def spells(self, values: Mapping[str, Column]) -> DataFrame:
        """Merge contiguous versions with the same named ``values`` into one row with a ``version_count``."""
        periods = self.versions.withColumns({**values, "version_count": F.lit(1)})
        return Runs(
            START_AT, END, sums=("version_count",), by=tuple(values), disjoint=True
        ).merge(periods, self.hot)

    def net_changes(self, start: date, end: date, columns: Sequence[str]) -> DataFrame:
        """Return the net INSERT, UPDATE or DELETE per key between the snapshots at ``start`` and ``end``."""
        return diff_snapshots(
            self.versions,
            self.keys,
            is_effective_at(start),
            is_effective_at(end),
            columns,
        )

    def attach_to(
        self,
        facts: DataFrame,
        date_col: str,
        columns: Sequence[str],
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """As-of join versions to facts, keeping each fact exactly once and adding two structs of version ``columns``.

        ``then`` is the version effective at the end of the day in ``date_col``, and ``now`` is the current version.
        A union and window replace the join to avoid fan-out. Only versions effective at the end of some day are
        included, so a hot key replicates at most one version per day for each salt.
        Pass the ``hot`` keys of the facts if they can be computed more cheaply elsewhere.
        """
        end_of_day_versions = self.versions.filter(
            f"{END} IS NULL OR to_date({END}) > to_date({START_AT})"
        )
        version_markers = end_of_day_versions.select(
            *self.keys,
            F.to_date(START_AT).alias(date_col),
            F.struct(
                F.to_date(END).alias("until"), F.struct(*columns).alias("image")
            ).alias("_mark"),
        )
        hot = HotKeys.find(facts, self.keys) if hot is None else hot
        salted_facts, version_markers, partition_keys = spread(
            facts, version_markers, hot
        )
        window = Window.partitionBy(*partition_keys).orderBy(
            date_col, F.isnull("_mark")
        )

        def get_last_marker(frame_end: int) -> Column:
            return F.last("_mark", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        return (
            repartition_by_key(
                salted_facts.unionByName(version_markers, allowMissingColumns=True),
                partition_keys,
                hot.total,
            )
            .withColumns(
                {
                    "_then": get_last_marker(Window.currentRow),
                    "_now": get_last_marker(Window.unboundedFollowing),
                }
            )
            .filter("_mark IS NULL")
            .select(
                *facts.columns,
                F.expr(f"IF(_then.until <= `{date_col}`, NULL, _then.image)").alias(
                    "then"
                ),
                F.expr("IF(_now.until IS NULL, _now.image, NULL)").alias("now"),
            )
        )
