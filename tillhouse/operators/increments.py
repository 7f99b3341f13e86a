"""Incrementally refresh derived tables from an append-only source, reading each batch once.

A derived table records its lineage and last processed batch. It is fully refreshed if its source was rebuilt,
source rows were deleted, or its transform signature changed. Tables derived row by row can instead use
``recompute_revised_batches`` to reprocess only the batches with deleted rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.sources.warehouse import BATCH_COLUMN, Table


def get_state_fingerprint(table: Table) -> str:
    """Return a fingerprint that changes whenever the rows of a batched source or derived table change."""
    return f"{' > '.join(_get_lineage(table))} through batch {table.sealed_batch}"


def _get_lineage(table: Table) -> list[str]:
    """Return the root source table's origin, followed by the signature of each transform applied since."""
    return table.properties.get("made_from", [table.origin])


def recompute_revised_batches(
    source: Table,
    derived: Table,
    signature: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Reprocess the ``source`` batches that have had rows deleted since ``derived`` was built. Idempotent."""
    origin, *signatures = derived.properties.get("made_from", [None])
    if signatures == [signature] and (
        batch_ids := source.properties.get("revised_since", {}).get(origin)
    ):
        last_batch_id = derived.last_batch()
        if stale_batch_ids := [
            batch_id for batch_id in batch_ids if batch_id <= last_batch_id
        ]:
            derived.replace_batches(transform(source.batches()), stale_batch_ids)
        derived.set_properties(made_from=[source.origin, signature])


def next_revision_properties(source: Table, batch_ids: set[int]) -> dict[str, object]:
    """Build table properties that signal deletions in ``batch_ids`` to derived tables at any earlier revision."""
    previous_revisions = {
        **source.properties.get("revised_since", {}),
        source.origin: [],
    }
    revised_since = {
        origin: sorted(batch_ids.union(previous_ids))
        for origin, previous_ids in previous_revisions.items()
    }
    return {"revision": source.revision + 1, "revised_since": revised_since}


class Backlog:
    """Committed ``source`` batches that ``derived`` has not processed. ``signature`` is any string identifying the transform."""

    def __init__(self, source: Table, derived: Table, signature: str) -> None:
        self._source, self._derived = source, derived
        self._made_from = [*_get_lineage(source), signature]
        self.starts_anew = derived.properties.get("made_from") != self._made_from
        self._done = -1 if self.starts_anew else derived.sealed_batch
        self._newest = source.sealed_batch

    def __bool__(self) -> bool:
        return self.starts_anew or self._done < self._newest

    def rows(self) -> DataFrame:
        return self._source.batches(after=self._done)

    def replace(self, rows: DataFrame, comment: str) -> None:
        """Overwrite the derived table and clear the backlog, committing data and progress metadata together."""
        self._derived.replace(
            rows, comment, made_from=self._made_from, sealed_batch=self._newest
        )

    def extend(self, rows: DataFrame, comment: str) -> None:
        """Write rows under their source batch IDs, adding any new columns. They stay uncommitted until ``clear``."""
        if self.starts_anew:
            self._derived.replace(
                rows, comment, [BATCH_COLUMN], made_from=self._made_from
            )
        else:
            self._derived.add_columns(dict(rows.dtypes))
            self._derived.replace_partitions(rows)

    def clear(self) -> None:
        self._derived.seal(self._newest)


@dataclass(frozen=True)
class Totals:
    """Per-key aggregates of rows matching a SQL ``condition``. ``sums`` and ``maxima`` map names to SQL expressions.

    Aggregates have the same columns as their inputs, so stored totals can be re-aggregated with inputs from new rows.
    """

    keys: tuple[str, ...]
    condition: str
    sums: Mapping[str, str]
    maxima: Mapping[str, str] = field(default_factory=dict)

    def terms(self, rows: DataFrame) -> DataFrame:
        """Filter rows and select the keys and measures to aggregate."""
        measures = [
            f"{expr} AS `{name}`" for name, expr in {**self.sums, **self.maxima}.items()
        ]
        return rows.filter(self.condition).selectExpr(*self.keys, *measures)

    def add_up(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per key, including any ``extra_aggs``. A total is null if all its inputs are null."""
        sums = [F.sum(name).alias(name) for name in self.sums]
        return df.groupBy(*self.keys).agg(
            *sums, *(F.max(name).alias(name) for name in self.maxima), *extra_aggs
        )

    def of(self, rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute the totals of ``rows``, which may be a streaming DataFrame."""
        return self.add_up(self.terms(rows), *extra_aggs)

    def keep(self, source: Table, target: Table, comment: str) -> Table:
        """Incrementally refresh the totals of ``source`` stored in ``target``."""
        if backlog := Backlog(source, target, repr(self)):
            existing_totals = [] if backlog.starts_anew else [target.read()]
            backlog.replace(
                self.add_up(union_all([self.terms(backlog.rows()), *existing_totals])),
                comment,
            )
        return target
