"""Mix sources by target weight into shards of fixed-length blocks, using only DataFrame functions.

1. Concatenate each source's documents in pseudorandom order and split them into numbered blocks of words.
2. Sample the number of slots per source in each shard. Sampling is multinomial, conditioned on the per-source totals
   across all shards, so shard composition varies while each source meets its target word count exactly.
3. Assign each source's blocks to its slots with a keyed permutation that changes every epoch.
4. Join slots to blocks on source and block number.

Nothing depends on partitioning or RNG state, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.llm.workspace import KEY_COLUMNS, document_key
from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import stage
from tillhouse.session import get_shuffle_partitions

# Hash buckets per source for computing offsets. Each is summed by one task, so a large source is not a hot key.
LANES = 4_096

# Batch size for generating a source's slots.
SLOT_BATCH_SIZE = 65_536

SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the input word count, using each word at most ``max_epochs`` times."""

    share: float = 1.5
    max_epochs: int = 2
    block_words: int = 2_048
    shard_blocks: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The mixed dataset and the statistics used to plan it.

    - ``sizes``: one row per input row, with ``doc_id``, ``source`` and ``size`` in words.
    - ``targets``: one row per source, with ``source``, ``source_size``, ``weight`` and ``target``.
    - ``blocks``: one row per ``shard`` and ``slot``, with ``source``, ``epoch``, ``block`` number, ``n_words``,
      single-spaced ``text``, and the contributing ``doc_ids`` with their word counts in ``doc_words``.
    """

    sizes: DataFrame
    targets: DataFrame
    blocks: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's statistics and the number of words ``taken``, including repeats.

        Rows of a source with the same id, or with a null id, split their total in proportion to their sizes.
        """
        segments = self.blocks.select(
            "source", F.inline(F.arrays_zip("doc_ids", "doc_words"))
        )
        sampled = segments.select(
            F.struct("source", F.col("doc_ids").alias("doc_id")).alias("name"),
            "doc_words",
        )
        keyed = self.sizes.withColumns(
            {"name": F.struct("source", "doc_id"), "stream": _source_join_key("source")}
        )
        totals = (
            keyed.select("name", "size")
            .unionByName(sampled, allowMissingColumns=True)
            .groupBy("name")
            .agg(F.sum("size").alias("offered"), F.sum("doc_words").alias("drawn"))
        )
        targets = self.targets.select(
            _source_join_key("source").alias("stream"), "source_size", "target"
        )
        return join_lookup(
            join_lookup(keyed, totals, ["name"]), targets, ["stream"], sized_by=keyed
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(CAST(drawn AS decimal(19)) * size DIV nullif(offered, 0), 0) AS taken",
            "source",
        )

    def write(self, path: str) -> None:
        """Write the blocks to a new Parquet directory, with one file per shard, sorted by slot."""
        self.blocks.repartition("shard").sortWithinPartitions(
            "shard", "slot"
        ).write.parquet(path, partitionBy="shard")


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixResult:
    """Mix ``docs`` so that each source contributes words in proportion to ``weight``, an expression over ``source``.

    Words are delimited by ASCII whitespace. Each source is capped at ``max_epochs`` times its size, and any shortfall
    is redistributed to the others by weight. Sources with a null or non-positive weight contribute nothing. All blocks
    are full, except a source's last block in each epoch and its last block in the mix.

    Null or blank texts have size 0 and appear in no block; long texts span as many blocks as needed. A null source is
    treated as a regular source. Duplicate rows are each counted, and the integer id may be null or non-unique. Other
    columns are ignored, and empty input produces an empty mix.
    """
    docs = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.regexp_replace(text, r"[\x09-\x0D]", " ").alias("text"),
        *document_key(id_column, text),
    ).withColumn(
        "text",
        F.expr("trim(IF(contains(text, '  '), regexp_replace(text, ' +', ' '), text))"),
    )
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    n_words = F.when(F.col("text") != "", n_spaces + 1).otherwise(0).cast("bigint")
    sizes = stage(docs.withColumn("size", n_words).drop("text"))
    targets = stage(_targets(sizes, weight, config))

    slots = _assign_blocks(_sample_slot_counts(targets, config), config)
    blocks = _pack_blocks(
        docs, _compute_doc_offsets(sizes, config.seed), config.block_words
    )
    sampled_blocks = blocks.join(
        slots.hint("shuffle_hash"), ["stream", "block"]
    ).withColumns(
        {
            "text": F.array_join("pieces.text", " "),
            "pieces": F.expr("filter(pieces, piece -> piece.at < n_words)"),
        }
    )
    shards = sampled_blocks.selectExpr(
        "shard",
        "slot",
        "source",
        "epoch",
        "block",
        "n_words",
        f"IF(n_words = {config.block_words}, text, substring_index(text, ' ', n_words)) AS text",
        "pieces.doc_id AS doc_ids",
        "transform(pieces, piece -> least(piece.words, n_words - piece.at)) AS doc_words",
    )
    return MixResult(sizes.drop(*KEY_COLUMNS), targets, shards)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is a bijection for any size.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - position, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _source_join_key(source: str) -> Column:
    """Build a non-null join key for a source, so that null sources match in equi-joins."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def _targets(sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Compute target word counts by water-filling: equal words per unit of weight, up to each source's capacity.

    Sources saturate in order of capacity per weight. Each position in that order gives a candidate level, assuming
    that only the preceding sources saturate. The actual level is the maximum of these candidates.
    """
    all_sources = Window.partitionBy()
    by_capacity = Window.orderBy(F.try_divide("room", "weight"), "source")
    remaining_words = config.share * F.sum("source_size").over(
        all_sources
    ) - _exclusive_prefix_sum("room", by_capacity)
    remaining_weight = F.sum("weight").over(all_sources) - _exclusive_prefix_sum(
        "weight", by_capacity
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "room", F.expr(f"IF(weight > 0, {config.max_epochs} * source_size, 0)")
        )
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            F.least("room", F.col("weight") * F.max("level").over(all_sources)),
        )
        .drop("room", "level")
    )


def _sample_slot_counts(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the slot ``count`` for each source and ``shard``.

    Each source gets one global index (``ticket``) per required block. Permuting all indices assigns them to shards.
    """
    block_size = config.block_words
    quotas = (
        targets.selectExpr(
            "source", "source_size", "CAST(round(target) AS bigint) AS quota"
        )
        .filter("quota > 0")
        .withColumn(
            "epoch_slots", F.expr(f"(source_size + {block_size - 1}) DIV {block_size}")
        )
        .withColumn(
            "last_slots",
            F.expr(f"(quota % source_size + {block_size - 1}) DIV {block_size}"),
        )
        .withColumn(
            "tickets", F.expr("quota DIV source_size * epoch_slots + last_slots")
        )
        .withColumn("first", _exclusive_prefix_sum("tickets", Window.orderBy("source")))
        .withColumn("all_tickets", F.sum("tickets").over(Window.partitionBy()))
    )
    permuted_index = permute_index(
        F.col("ticket"), F.col("all_tickets"), F.lit(config.seed)
    )
    return (
        quotas.withColumn(
            "lot",
            F.explode(
                F.expr(f"sequence(first, first + tickets - 1, {SLOT_BATCH_SIZE})")
            ),
        )
        .repartition(get_shuffle_partitions(targets.sparkSession), "lot")
        .withColumn(
            "ticket",
            F.explode(
                F.expr(
                    f"sequence(lot, least(lot + {SLOT_BATCH_SIZE}, first + tickets) - 1)"
                )
            ),
        )
        .withColumn("shard", F.floor(permuted_index / config.shard_blocks))
        .groupBy("source", "source_size", "quota", "epoch_slots", "shard")
        .count()
    )


def _assign_blocks(slot_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per slot, with its assigned ``block`` and the ``n_words`` to use from that block.

    Each epoch is a permutation of the source's full blocks, followed by its final partial block.
    """
    block_size = config.block_words
    index = F.col("turn")
    full_blocks = F.col("full_blocks")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw"), "source", "draw"
    )
    return (
        slot_counts.withColumn(
            "drawn",
            _exclusive_prefix_sum(
                "count", Window.partitionBy("source").orderBy("shard")
            ),
        )
        .repartition("shard")
        .withColumn("draw", F.explode(F.expr("sequence(drawn, drawn + count - 1)")))
        .selectExpr(
            "*",
            "draw DIV epoch_slots AS epoch",
            "draw % epoch_slots AS turn",
            f"source_size DIV {block_size} AS full_blocks",
        )
        .withColumn(
            "key", F.xxhash64(F.lit(config.seed), _source_join_key("source"), "epoch")
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source",
            _source_join_key("source").alias("stream"),
            "epoch",
            F.when(index < full_blocks, permute_index(index, full_blocks, F.col("key")))
            .otherwise(index)
            .alias("block"),
            F.expr(
                f"int(least({block_size}, least(source_size, quota - epoch * source_size) - turn * {block_size})) n_words"
            ),
        )
    )


def _compute_doc_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Compute the ``offset`` of each document's first word within its source's ``stream``."""
    docs = sizes.filter("size > 0").withColumns(
        {
            "stream": _source_join_key("source"),
            "lot": F.xxhash64(F.lit(seed), *KEY_COLUMNS),
        }
    )
    docs = docs.withColumn("lane", F.pmod("lot", F.lit(LANES)))
    bucket_sizes = docs.groupBy("stream", "lane").agg(F.sum("size").alias("size"))
    bucket_offset = _exclusive_prefix_sum(
        "size", Window.partitionBy("stream").orderBy("lane")
    )
    return (
        docs.withColumn(
            "in_lane",
            _exclusive_prefix_sum(
                "size",
                Window.partitionBy("stream", "lane").orderBy("lot", *KEY_COLUMNS),
            ),
        )
        .join(
            bucket_sizes.select("stream", "lane", bucket_offset.alias("before_lane")),
            ["stream", "lane"],
        )
        .selectExpr(*KEY_COLUMNS, "doc_id", "stream", "before_lane + in_lane AS offset")
    )


def _pack_blocks(docs: DataFrame, doc_offsets: DataFrame, block_size: int) -> DataFrame:
    """Pack documents into one row per ``stream`` and ``block``, with the ordered document segments in ``pieces``."""
    return (
        docs.select(*KEY_COLUMNS, "text")
        .dropDuplicates(KEY_COLUMNS)
        .join(doc_offsets.hint("shuffle_hash"), KEY_COLUMNS)
        .withColumn("words", F.split("text", " "))
        .selectExpr(
            "*",
            f"explode(sequence(offset DIV {block_size}, (offset + size(words) - 1) DIV {block_size})) AS block",
        )
        .withColumn(
            "skipped", F.expr(f"int(greatest(block * {block_size} - offset, 0))")
        )
        .withColumn("at", F.expr(f"int(offset + skipped - block * {block_size})"))
        .withColumn("taken", F.expr(f"least(size(words) - skipped, {block_size} - at)"))
        .selectExpr(
            "stream",
            "block",
            "(at, doc_id, taken AS words, concat_ws(' ', slice(words, skipped + 1, taken)) AS text) AS piece",
        )
        .repartition("stream", "block")
        .groupBy("stream", "block")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )
