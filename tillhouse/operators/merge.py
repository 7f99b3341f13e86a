"""Upsert batches of rows into a stored table by key, since Parquet tables do not support ``MERGE INTO``.

Date keys cluster in a few months, so a ``MonthlyTable`` overwrites the partitions that a batch affects. IDs are spread
across all partitions, so a ``KeyedTable`` writes only the rows of the affected keys, as a new layer. In both cases an
interrupted merge is safe to retry.

``combine`` receives the union of the stored and incoming rows for a set of keys, where newer rows have a higher
``BATCH_COLUMN``. It must process each key independently and return at least one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import cached, stage
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, drop_metadata_columns

PART = "_part"

# True for keyed table rows whose key is known to be absent from earlier layers, so they supersede no rows.
IS_FIRST = "_is_first"

# Maximum number of keys, or 8-byte key hashes, to broadcast.
MOST_BROADCAST_KEYS = 1_000_000

# Maximum number of partitions a task can write to before its output files become too small.
FEW_PARTITIONS = 8

# Maximum number of layers a reader has to scan. Exceeding it triggers compaction.
MOST_LAYERS = 8

CombineFn = Callable[[DataFrame], DataFrame]


def month_partition(day: Column | str) -> Column:
    """Return the month partition value, such as 202503, or 0 for a null date."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def bucket_partition(table: Table, *keys: Column | str) -> Column:
    """Return the key's hash bucket number, for use as a partition value."""
    return F.pmod(F.hash(*keys), F.lit(table.properties["buckets"]))


def cluster_for_writing(
    rows: DataFrame, partition_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Rebalance rows by partition columns to avoid small files, while letting Spark split large partitions.

    The shuffle is skipped if ``num_partitions`` is known to be small.
    """
    skip_shuffle = num_partitions is not None and num_partitions <= FEW_PARTITIONS
    return rows if skip_shuffle else rows.hint("rebalance", *partition_by)


def cluster_by_bucket(rows: DataFrame, table: Table, is_by_key: bool) -> DataFrame:
    """Apply ``cluster_for_writing`` to a bucketed table. Set ``is_by_key`` if the last shuffle was on the bucket key.

    That shuffle uses the same hash as the buckets, so no further shuffle is needed if partition and bucket counts match.
    """
    num_buckets = table.properties["buckets"]
    is_clustered = is_by_key and num_buckets == get_shuffle_partitions(
        rows.sparkSession
    )
    return rows if is_clustered else cluster_for_writing(rows, [PART], num_buckets)


def touched_by(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows for the keys in ``batch``, plus all rows of any key whose hash collides with theirs.

    If the batch has a ``PART`` column, only its partitions are read. Regardless of batch size, the stored rows are
    shuffled only if there are too many matching keys to broadcast.
    """
    stored, size = _prune_to_batch_partitions(stored, batch)
    hashes = _hash_keys(batch, keys)
    if size > MOST_BROADCAST_KEYS:
        hashes, size = _find_matching_hashes(stored, hashes, size, keys)
    return _filter_by_key_hashes(stored, hashes, size, keys)


def prune_to_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows for the keys in ``batch``, pruning others only if no shuffle is needed."""
    stored, size = _prune_to_batch_partitions(stored, batch)
    return (
        _filter_by_key_hashes(stored, _hash_keys(batch, keys), size, keys)
        if size <= MOST_BROADCAST_KEYS
        else stored
    )


def _prune_to_batch_partitions(
    stored: DataFrame, batch: DataFrame
) -> tuple[DataFrame, int]:
    """Return the stored rows in the partitions of ``batch``, and the batch's row count."""
    if PART not in batch.columns:
        return stored, batch.count()
    partition_sizes = dict(batch.groupBy(PART).count().collect())
    return stored.filter(F.col(PART).isin(*partition_sizes)), sum(
        partition_sizes.values()
    )


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*keys).alias("_key"))


def _find_matching_hashes(
    stored: DataFrame, hashes: DataFrame, size: int, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the distinct hashes that match a stored key, and their count. ``size`` is the row count of ``hashes``."""
    stored_hashes = _hash_keys(stored, keys)
    if size <= MOST_BROADCAST_KEYS:
        matched_hashes = stage(
            stored_hashes.join(F.broadcast(hashes), "_key", "semi").distinct()
        )
    else:
        matched_hashes = stage(stored_hashes.distinct().join(hashes.distinct(), "_key"))
    return matched_hashes, matched_hashes.count()


def _filter_by_key_hashes(
    stored: DataFrame, hashes: DataFrame, size: int, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key hash is in ``hashes``. ``size`` is the row count of ``hashes``."""
    stored = stored.withColumn("_key", F.xxhash64(*keys))
    if size <= MOST_BROADCAST_KEYS:
        return stored.join(F.broadcast(hashes), "_key", "semi").drop("_key")
    return join_lookup(stored, hashes, ["_key"], "semi").drop("_key")


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by the month of its first key column, which must be a date."""

    table: Table
    keys: tuple[str, ...]
    combine: CombineFn

    @classmethod
    def open(
        cls,
        table: Table,
        schema: str,
        comment: str,
        keys: Sequence[str],
        combine: CombineFn,
    ) -> MonthlyTable:
        """Open or create the table, and recover any merge that was interrupted while overwriting partitions."""
        instance = cls(
            table.ensure(
                f"{schema}, {BATCH_COLUMN} bigint, {PART} int", comment, [PART]
            ),
            tuple(keys),
            combine,
        )
        instance._apply_draft()
        return instance

    def read(self) -> DataFrame:
        return drop_metadata_columns(self.table.read())

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, filling missing columns with null. Batch IDs must increase, and replays are ignored."""
        self._apply_draft()
        metadata_columns = {
            BATCH_COLUMN: F.lit(batch_id),
            PART: month_partition(self.keys[0]),
        }
        with cached(self.table.conform(rows.withColumns(metadata_columns))) as rows:
            # Consume the whole batch even on a replay, or the stream will not commit its state.
            months = [row[PART] for row in rows.select(PART).distinct().collect()]
            if months and batch_id > self.table.properties.get("merged_batch", -1):
                merged = self.combine(
                    self.table.read().filter(F.col(PART).isin(months)).unionByName(rows)
                )
                self.table.conform(merged.withColumns(metadata_columns)).write.parquet(
                    self._draft, mode="overwrite"
                )
                self.table.set_properties(
                    merged_batch=batch_id, draft_months=len(months)
                )
                self._apply_draft()

    @property
    def _draft(self) -> str:
        return self.table.progress_folder("draft")

    def _apply_draft(self) -> None:
        """Overwrite partitions from the completed staging copy, which survives an interrupted overwrite."""
        if num_months := self.table.properties.get("draft_months"):
            staged = self.table.spark.read.schema(self.table.read().schema).parquet(
                self._draft
            )
            self.table.replace_partitions(
                cluster_for_writing(staged, [PART], num_months)
            )
            self.table.set_properties(draft_months=0)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored in layers, each holding all rows for the keys that one merge affected.

    A key's current rows are those in the latest layer that contains it, and the table's views expose only those. A
    layer is committed once it is listed in the table definition, so a partially written layer is never read.
    """

    table: Table
    keys: tuple[str, ...]

    @classmethod
    def open(
        cls,
        table: Table,
        schema: str,
        comment: str,
        keys: Sequence[str],
        bucketed: bool = True,
    ) -> KeyedTable:
        """Open or create the table. The bucket count is fixed at creation to the session's shuffle partition count.

        Only ``lookup`` and ``merge`` benefit from buckets. If ``bucketed`` is false, writes need no shuffle.
        """
        num_buckets = get_shuffle_partitions(table.spark) if bucketed else 1
        schema = f"{schema}, {IS_FIRST} boolean, {BATCH_COLUMN} bigint, {PART} int"
        table.ensure(
            schema, comment, [BATCH_COLUMN, PART], buckets=num_buckets, layers=[]
        ).add_columns({IS_FIRST: "boolean"})
        return cls(table, tuple(keys))

    @property
    def layers(self) -> list[int]:
        return self.table.properties["layers"]

    @property
    def state(self) -> str:
        """A version string that changes whenever the table's rows change."""
        return f"{self.table.origin} in layers {self.layers}"

    def read(self) -> DataFrame:
        return drop_metadata_columns(self._newest(self.table.read()))

    def last_layer(self) -> DataFrame:
        """Return the current rows for all keys affected by the last merge, and possibly for other keys."""
        return drop_metadata_columns(
            self.table.read().filter(F.col(BATCH_COLUMN).isin(*self.layers[-1:]))
        )

    def lookup(self, *key: Any) -> DataFrame:
        """Return the current rows for one key, scanning only its bucket's files."""
        values = [
            F.lit(value).cast(self.table.column_types[name])
            for name, value in zip(self.keys, key, strict=True)
        ]
        rows = self.table.read().filter(
            F.col(PART) == bucket_partition(self.table, *values)
        )
        for name, value in zip(self.keys, values):
            rows = rows.filter(F.col(name).eqNullSafe(value))
        return drop_metadata_columns(self._newest(rows))

    def has_merged(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.table.properties.get(
            "merged_batch", -1
        )

    def merge(
        self,
        rows: DataFrame,
        combine: CombineFn,
        batch_id: int | None = None,
        cache: bool = True,
    ) -> None:
        """Upsert ``rows``, filling missing columns with null.

        Pass increasing batch IDs if ``combine`` is not idempotent, as with sums; replayed batches are then ignored.
        The keys of ``rows`` are read first, in a separate pass. Disable ``cache`` if ``rows`` is a plain scan, which
        is cheaper to repeat than to cache.
        """
        if self.has_merged(batch_id):
            return
        rows = self._placed(rows, self._next_layer())
        with cached(rows) if cache and self.layers else nullcontext():
            self.put(self._combined(rows, combine), batch_id, is_by_key=True)

    def put(
        self, rows: DataFrame, batch_id: int | None = None, is_by_key: bool = False
    ) -> None:
        """Write ``rows``, replacing all stored rows with the same keys.

        Setting ``IS_FIRST`` on rows with a new key makes reads cheaper. See ``cluster_by_bucket`` for ``is_by_key``.
        """
        self._add_layer(
            rows,
            self.layers,
            is_by_key,
            **({} if batch_id is None else {"merged_batch": batch_id}),
        )
        if len(self.layers) > MOST_LAYERS:
            base_layer = self.layers[0]
            folder = Folder(self.table.spark, self.table.location)
            # Compact the base layer only once the later layers add up to at least its size.
            if folder.size() >= 2 * folder.size(f"{BATCH_COLUMN}={base_layer}"):
                self.replace(self.read())
            else:
                self._add_layer(
                    self._newest(
                        self.table.read().filter(F.col(BATCH_COLUMN) > base_layer)
                    ),
                    [base_layer],
                )

    def replace(
        self, rows: DataFrame, is_by_key: bool = False, **properties: Any
    ) -> None:
        """Overwrite the table with ``rows`` as its only layer. ``rows`` may be derived from this table."""
        layer = self._next_layer()
        self.table.rewrite(
            self._for_writing(rows, layer, is_by_key),
            **self._listing([layer]),
            **properties,
        )

    def _combined(self, rows: DataFrame, combine: CombineFn) -> DataFrame:
        """Combine ``rows`` with the stored rows for their keys. If few keys match, flag new keys with ``IS_FIRST``."""
        if not self.layers:
            return combine(rows.drop(PART, IS_FIRST))
        stored, size = _prune_to_batch_partitions(self.table.read(), rows)
        hashes, size = _find_matching_hashes(
            stored, _hash_keys(rows, self.keys), size, self.keys
        )
        unioned = self._newest(
            _filter_by_key_hashes(stored, hashes, size, self.keys)
        ).unionByName(rows)
        combined = combine(unioned.drop(PART, IS_FIRST))
        if size > MOST_BROADCAST_KEYS:
            return combined
        existing_hashes = F.broadcast(hashes.toDF("_known"))
        joined = combined.join(
            existing_hashes, F.xxhash64(*self.keys) == F.col("_known"), "left"
        )
        return joined.withColumn(IS_FIRST, F.isnull("_known"))

    def _next_layer(self) -> int:
        """Return the next unused layer ID, also skipping the IDs of uncommitted layers."""
        return max([self.table.last_batch(), *self.layers]) + 1

    def _placed(self, rows: DataFrame, layer: int) -> DataFrame:
        rows = self.table.conform(rows.withColumn(BATCH_COLUMN, F.lit(layer)))
        return rows.withColumn(PART, bucket_partition(self.table, *self.keys))

    def _for_writing(self, rows: DataFrame, layer: int, is_by_key: bool) -> DataFrame:
        clustered = cluster_by_bucket(self._placed(rows, layer), self.table, is_by_key)
        return clustered.sortWithinPartitions(BATCH_COLUMN, PART, *self.keys)

    def _add_layer(
        self,
        rows: DataFrame,
        prior_layers: list[int],
        is_by_key: bool = False,
        **properties: Any,
    ) -> None:
        layer = self._next_layer()
        self.table.replace_partitions(self._for_writing(rows, layer, is_by_key))
        has_rows = self.table.last_batch() == layer
        self.table.set_properties(
            **self._listing([*prior_layers, layer] if has_rows else prior_layers),
            **properties,
        )

    def _listing(self, layers: list[int]) -> dict[str, Any]:
        """Build the table properties that list the committed layers and select the current rows.

        Only keys that may supersede earlier rows are aggregated. If they can be broadcast, reads shuffle no other rows.
        """

        def layer_filter(layer_ids: list[int]) -> str:
            return (
                f"{BATCH_COLUMN} IN ({', '.join(map(str, layer_ids))})"
                if layer_ids
                else "false"
            )

        query = f"SELECT * FROM {{stored}} WHERE {layer_filter(layers)}"
        if layers[1:]:
            keys = [f"`{key}`" for key in self.keys]
            may_supersede = f"{layer_filter(layers[1:])} AND {IS_FIRST} IS NOT TRUE"
            latest_query = f"SELECT {', '.join(keys)}, max({BATCH_COLUMN}) AS layer FROM {{stored}} WHERE {may_supersede}"
            join_condition = " AND ".join(
                f"listed.{key} <=> newest.{key}" for key in keys
            )
            hint = (
                "/*+ BROADCAST(newest) */"
                if self.table.read().filter(may_supersede).count()
                <= MOST_BROADCAST_KEYS
                else ""
            )
            query = f"""SELECT {hint} * FROM ({query}) listed
                LEFT ANTI JOIN ({latest_query} GROUP BY ALL) newest ON {join_condition} AND listed.{BATCH_COLUMN} < newest.layer"""
        return {"layers": layers, "current_rows": query}

    def _newest(self, stored: DataFrame) -> DataFrame:
        """Return the current rows in ``stored``, which must hold all stored rows for each of its keys."""
        properties = self.table.properties if self.layers else self._listing([])
        return stored.sparkSession.sql(properties["current_rows"], stored=stored)
