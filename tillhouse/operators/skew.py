"""Handle data skew by detecting hot keys and salting them across multiple tasks.

A guest account or a placeholder address can make up a large share of a table. Aggregations tolerate this,
since they partially aggregate before the shuffle; joins and windows do not. These operators first count rows by
key hash, which reads only the key columns. If no key is hot they run the unsalted plan, and otherwise
only the hot keys incur the cost of salting. The result is the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import fits_broadcast_threshold, get_shuffle_partitions

# A key is hot if its row count exceeds both this session setting and half the average shuffle partition size.
HOT_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_ROWS = 25_000

# Hash slots per shuffle partition. Counting rows by slot keeps the aggregation small regardless of key cardinality.
SLOTS_PER_PARTITION = 1_024

# A hot key is divided into splits, sized so that about this many fill an average shuffle partition.
PIECES_PER_PARTITION = 16

# Approximate maximum number of rows per task when sorting or grouping by key.
ROWS_PER_TASK = 500_000

SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the ``keys`` columns. ``slot`` is the SQL expression for a row's hash slot.

    ``tasks`` maps each hot slot to the number of tasks it needs. Keys that share a hot key's slot are also salted,
    which is harmless. ``total`` is the total row count, or 0 if there are too few rows for any key to be hot.
    """

    keys: tuple[str, ...]
    slot: str
    tasks: Mapping[int, int]
    total: int = 0

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by eagerly counting the rows per hash slot in a single pass."""
        threshold = _get_hot_key_threshold(rows.sparkSession)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        slot_expr = f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {SLOTS_PER_PARTITION * num_partitions})"
        large_slots = (
            rows.rollup(F.expr(slot_expr).alias("slot"))
            .count()
            .filter(F.col("count") > threshold)
        )
        # Fewer than 2 * num_partitions slots can exceed half the average partition size, so no hot slot is missed.
        slot_sizes = dict(
            large_slots.orderBy(F.desc("count"), "slot").take(2 * num_partitions + 1)
        )
        total = slot_sizes.pop(None, 0)
        avg_size = total / num_partitions
        split_size = max(threshold, avg_size / PIECES_PER_PARTITION)
        tasks = {
            slot_id: math.ceil(size / split_size)
            for slot_id, size in slot_sizes.items()
            if size > avg_size / 2
        }
        return cls(tuple(keys), slot_expr, tasks, total)

    def __bool__(self) -> bool:
        return bool(self.tasks)

    @property
    def is_hot(self) -> Column:
        return F.expr(
            f"{self.slot} IN ({', '.join(map(str, self.tasks))})" if self else "false"
        )

    @property
    def task_count(self) -> Column:
        """The number of tasks that a row's key is distributed across."""
        entries = ", ".join(
            f"{slot_id}L, {num_tasks}" for slot_id, num_tasks in self.tasks.items()
        )
        return F.when(self.is_hot, F.expr(f"map({entries})[{self.slot}]")).otherwise(1)

    def gather(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Repartition rows by key, and hot keys also by ``salt``. Callers should group by the keys and ``SALT``."""
        # A null salt does not change the hash, so non-hot keys are partitioned as if unsalted.
        salted = rows.withColumn(SALT, F.when(self.is_hot, salt))
        return repartition_by_key(
            salted, [*self.keys, SALT] if self else self.keys, self.total
        )

    def shrink(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate only the rows of hot keys with ``combine``, so the other rows avoid its shuffle."""
        return (
            rows.filter(~self.is_hot).unionByName(combine(rows.filter(self.is_hot)))
            if self
            else rows
        )


def repartition_by_key(rows: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Repartition about ``total`` rows by key into partitions of bounded size, for downstream windows and aggregations.

    Nothing is sorted or aggregated before this shuffle, so hot keys must be pre-aggregated or salted first. The output
    partition count is a multiple of the shuffle partition count, so each holds keys from just one shuffle partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    multiplier = math.ceil(total / (num_partitions * ROWS_PER_TASK))
    return (
        rows.repartition(num_partitions * multiplier, *keys)
        if multiplier > 1
        else rows.repartition(*keys)
    )


def spread(
    facts: DataFrame, lookup: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``facts``, and replicate their ``lookup`` rows once per salt value.

    Returns both sides and the join keys. The salt is derived from a row's content and input partition, never
    from randomness or row order, so it is deterministic across task retries.
    """
    if not hot:
        return facts, lookup, list(hot.keys)
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), hot.task_count)
    all_salts = F.explode(F.sequence(F.lit(0), hot.task_count - 1))
    return (
        facts.withColumn(SALT, salt),
        lookup.withColumn(SALT, all_salts),
        [*hot.keys, SALT],
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed facts to a lookup table of any size that has few rows per key.

    ``how`` must be a join type driven by the fact side: left, inner, semi or anti. If ``hot`` is omitted, hot keys
    are detected in ``facts``, or in ``sized_by`` if given, which should have the same keys and be cheaper to scan.
    """
    if fits_broadcast_threshold(lookup):
        return facts.join(lookup, list(keys), how)
    if hot is None:
        hot = HotKeys.find(facts if sized_by is None else sized_by, keys)
    facts, lookup, join_keys = spread(facts, lookup, hot)
    return facts.join(lookup, join_keys, how).drop(SALT)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, splitting large counts across tasks. Counts must be positive."""
    chunk_size = _get_hot_key_threshold(rows.sparkSession)
    chunks = rows.withColumn(
        "_made", F.explode(F.expr(f"sequence(0L, `{count_col}` - 1, {chunk_size}L)"))
    )
    copy_indices = F.expr(f"sequence(1L, least({chunk_size}L, `{count_col}` - _made))")
    # An explicit partition count stops AQE from coalescing the chunks, which are small until they are exploded.
    chunks = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_made", "_copy"
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
