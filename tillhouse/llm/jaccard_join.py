"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix trees.

1. Approximate corpus-wide frequencies define a global shingle order, rarest first. Two similar sets must then share
   some of their leading shingles (prefix filtering). Identical sets are deduplicated and carry a copy count.
2. Each set's home bucket is its most widely shared prefix shingle, so near-duplicates cluster in a few buckets. A set
   is a candidate for a bucket, even its own, only if its prefix overlaps the residents' early enough for a match.
3. In a large bucket, the sets closest to the centroid are guaranteed to match each other. This core is linked as a star
   and its links are counted directly, avoiding pairwise comparison of large near-duplicate groups. If link counts are
   not needed, the core's radius doubles to cover every set guaranteed to match the one closest to the centroid.
4. For all other links, each bucket indexes its resident sets in a trie, probed by both residents and visitors
   (candidates from other buckets). Large buckets are split into tiles of bounded size. Each tile returns link counts
   and a spanning forest, never pairs.
5. The stars and forests are merged into connected components.

Shingles are compared by 56-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    mix64,
)
from tillhouse.llm.batches import (
    Columns,
    split_batches_by_bytes,
    map_batches,
    sum_partition_vectors,
    rebatch_by_group,
    with_computed_columns,
)
from tillhouse.llm.prefix_tree import join_similar_sets
from tillhouse.llm.text import TextBatch, window_hashes
from tillhouse.llm.workspace import KEY_COLUMNS, Workspace, document_key
from tillhouse.operators.components import connected_components
from tillhouse.operators.keyed import top_n_per_key
from tillhouse.operators.skew import HotKeys, join_lookup
from tillhouse.session import get_shuffle_partitions

# Number of frequency counters used for the global shingle order. Affects only the cost of the join, not its result.
COUNTERS = 1 << 22

# Prefixes are extended so that similar sets share this many shingles, which rarely happens by chance.
PREFIX_MATCHES = 4

# Approximate number of shingles on each side of a tile, and the fixed processing cost of a set, in shingles.
TILE_SHINGLES = 1 << 20
SET_OVERHEAD = 512

# Buckets with over CROWD residents get a centroid by majority vote of VOTERS sets. Any centroid gives the same result.
CROWD = 100
VOTERS = 9


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )


def find_jaccard_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per document with its integer id, ``n_shingles``, ``component_id`` and ``n_links``.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle width forms
    a single shingle. ``n_links`` is the number of other rows that a row matches, and ``component_id`` is the minimum
    id in its connected component, including its own.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated. Duplicate rows match each
    other. Null ids are ignored when labelling a component, so ``component_id`` is null only if all its ids are null.
    Other columns are ignored, and empty input returns no rows.
    """
    groups = _group_similar_docs(
        docs, similarity, id_column, text, tile_shingles, count_links=True
    )
    return groups.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each component of ``find_jaccard_groups``, preserving all columns.

    Null ids sort last, and a checksum of the text breaks ties. Rows with the same id and text are deduplicated.
    """
    groups = _group_similar_docs(
        docs, similarity, id_column, text, TILE_SHINGLES, count_links=False
    )
    representatives = (
        groups.filter("n_shingles > 0")
        .groupBy("component")
        .agg(F.min(F.struct(F.isnull("id"), *KEY_COLUMNS)).alias("row"))
    )
    retained_keys = (
        representatives.select("row.*")
        .select(KEY_COLUMNS)
        .unionByName(groups.filter("n_shingles = 0").select(KEY_COLUMNS))
    )
    keyed_docs = docs.select(*document_key(id_column, text), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(KEY_COLUMNS)
        .join(retained_keys, KEY_COLUMNS, "semi")
        .select("row.*")
    )


def _group_similar_docs(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text: str,
    tile_shingles: int,
    count_links: bool,
) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(
        F.col(id_column).alias("id"),
        F.col(text).alias("text"),
        *document_key(id_column, text),
    )
    levels = spark.sparkContext.broadcast(
        _estimate_frequency_levels(docs, similarity.width)
    )
    with Workspace(spark, "jaccard") as workspace:
        signatures = workspace.stage(_compute_set_signatures(docs, similarity, levels))
        sets = workspace.stage(_deduplicate_sets(signatures))
        postings = sets.select(
            "set", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        hot = HotKeys.find(postings, ["shingle"])
        assignments = workspace.stage(
            _assign_candidate_buckets(
                workspace.stage(_filter_shared_postings(postings, hot)),
                hot,
                similarity.percent,
            )
        )
        members = workspace.stage(_with_texts(assignments, sets, docs))
        centroids = workspace.stage(
            _compute_centroids(members, similarity.width, levels)
        )
        members = workspace.stage(_with_slack(members, centroids, similarity, levels))
        members = (
            _with_clique_as_core(members)
            if count_links
            else _with_star_as_core(members, workspace)
        )
        tile_links = _join_tiles(
            _assign_tiles(members, tile_shingles), similarity, levels
        )
        links = workspace.stage(tile_links.unionByName(_link_cores(members)))
        labelled = _label_documents(
            signatures.drop("prefix"), workspace.stage(_with_components(sets, links))
        )
        return workspace.keep(labelled if count_links else labelled.drop("n_links"))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in order of occurrence, with per-text offsets."""
    words = TextBatch.of(texts).lower().split()
    remaining_words = words.left_in_text()
    is_shingle_start = remaining_words >= width
    is_shingle_start[words.bounds[:-1][words.counts() > 0]] = True
    hashes = mix64(
        window_hashes(words.hashes(), remaining_words, width)[is_shingle_start]
    )
    return hashes.view(np.int64), lengths_to_offsets(
        row_sums(is_shingle_start, words.bounds)
    )


def _build_ordered_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in global order, as hashes with the frequency level in the top byte."""
    hashes, offsets = _hash_shingles(texts, width)
    keys = (
        levels[_counter_index(hashes)].astype(np.int64) << 56 | hashes & (1 << 56) - 1
    )
    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    distinct_indices = find_run_offsets(keys, offsets_to_row_indices(offsets))[:-1]
    return keys[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 42) & COUNTERS - 1


def _estimate_frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Quantize each counter's shingle count to one byte on a log scale, with the finest resolution near the minimum."""

    def count_shingles(counters: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in split_batches_by_bytes(batches, "text"):
            np.add.at(
                counters, _counter_index(_hash_shingles(batch["text"], width)[0]), 1.0
            )

    counts = sum_partition_vectors(docs.select("text"), count_shingles, COUNTERS)
    return (np.minimum(8 * np.log2(1 + counts - counts.min()), 255) - 128).astype(
        np.int8
    )


def _compute_set_signatures(
    docs: DataFrame, similarity: SimilarityConfig, levels: Broadcast
) -> DataFrame:
    """Replace each text with the ``size``, ``digest`` and ``prefix`` of its shingle set."""

    def compute_signatures(texts: pa.Array) -> Columns:
        keys, offsets = _build_ordered_shingle_sets(
            texts, similarity.width, levels.value
        )
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes, sizes * (100 - similarity.percent) // 100 + PREFIX_MATCHES
        )
        return {
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(keys[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "prefix": to_list_array(
                keys[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
        }

    return with_computed_columns(
        docs,
        ["text"],
        compute_signatures,
        "size bigint, digest binary, prefix array<bigint>",
    ).drop("text")


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a unique id and the key of a representative document."""
    sets = (
        rows.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("least_id"),
            F.first(F.struct(*KEY_COLUMNS, "prefix")).alias("example"),
        )
    )
    return sets.select(
        F.monotonically_increasing_id().alias("set"), "*", "example.*"
    ).drop("example")


def _filter_shared_postings(postings: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep postings whose shingle occurs in multiple prefixes, adding the number of prefixes as ``popularity``."""
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("popularity"))
        .filter("popularity > 1")
    )
    return join_lookup(
        postings, shared_shingles.hint("shuffle_hash"), ["shingle"], "inner", hot=hot
    )


def _assign_candidate_buckets(
    postings: DataFrame, hot: HotKeys, percent: int
) -> DataFrame:
    """Return ``(set, size, home, resident)`` for each bucket in which a set may have a match.

    Sets from two different buckets are compared in the one with higher ``popularity``. Sets with no candidates are
    dropped. The positional filter (Xiao, Wang, Lin and Yu, 2008) bounds the overlap of two sets by the shingles
    remaining from their first common one, which prunes near-duplicates with too many unique shingles.
    """
    positional_filter = F.expr(
        f"{100 + percent} * (size - position) >= {percent} * (size + least)"
    )
    home_buckets = postings.groupBy("set").agg(
        F.max(F.struct("popularity", "shingle")).alias("own")
    )
    bucketed_postings = postings.drop("popularity").join(home_buckets, "set")
    bucket_stats = bucketed_postings.groupBy(
        "shingle", F.col("own").alias("other")
    ).agg(
        F.count("*").alias("sets"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    candidates = (
        join_lookup(bucketed_postings, bucket_stats, ["shingle"], "inner", hot=hot)
        .filter(
            f"(own != other OR sets > 1) AND 100 * size >= {percent} * least AND 100 * most >= {percent} * size"
        )
        .groupBy("set", "size", "own", "other")
        .agg(
            F.count("*").alias("matches"),
            F.bool_or(positional_filter).alias("in_reach"),
        )
        .filter(
            f"in_reach AND (matches >= {PREFIX_MATCHES} OR 100 * matches >= {percent} * size)"
        )
    )
    home_assignment = "(own.shingle AS home, true AS resident)"
    candidate_assignment = (
        "(greatest(own, other).shingle AS home, other <= own AS resident)"
    )
    return candidates.selectExpr(
        "set", "size", f"inline(array({home_assignment}, {candidate_assignment}))"
    ).distinct()


def _with_texts(places: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the set's ``copies`` and ``text`` to each bucket assignment."""
    candidate_sets = places.groupBy("set").agg(
        F.collect_list(F.struct("home", "resident")).alias("places")
    )
    candidate_sets = candidate_sets.join(
        sets.select("set", "size", "copies", *KEY_COLUMNS), "set"
    )
    candidate_docs = docs.join(
        candidate_sets.hint("shuffle_hash"), KEY_COLUMNS
    ).dropDuplicates(KEY_COLUMNS)
    return candidate_docs.selectExpr("set", "size", "copies", "text", "inline(places)")


def _compute_centroids(members: DataFrame, width: int, levels: Broadcast) -> DataFrame:
    """Compute each large bucket's centroid (``centre``): the shingles found in a majority of its sampled sets."""

    def select_majority_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch, bucket_offsets in rebatch_by_group(
            split_batches_by_bytes(batches, "text"), ["home"]
        ):
            keys, offsets = _build_ordered_shingle_sets(
                batch["text"], width, levels.value
            )
            shingle_counts = (
                np.unique(keys[start:end], return_counts=True)
                for start, end in pairwise(offsets[bucket_offsets])
            )
            centroids = [
                shingles[2 * counts > sample_size]
                for (shingles, counts), sample_size in zip(
                    shingle_counts, np.diff(bucket_offsets)
                )
            ]
            yield {"home": batch["home"].take(bucket_offsets[:-1]), "centre": centroids}

    residents = members.filter("resident")
    large_buckets = residents.groupBy("home").count().filter(F.col("count") > CROWD)
    sampled_sets = top_n_per_key(
        join_lookup(residents, large_buckets, ["home"], "semi"),
        ["home"],
        [F.asc("set")],
        VOTERS,
    )
    return map_batches(
        sampled_sets.sortWithinPartitions("home"),
        select_majority_shingles,
        "home bigint, centre array<bigint>",
    )


def _with_slack(
    members: DataFrame,
    centroids: DataFrame,
    similarity: SimilarityConfig,
    levels: Broadcast,
) -> DataFrame:
    """Add ``slack`` for members of buckets with a centroid. Two sets match if their slacks sum to zero or more.

    The intersection of two sets is at least the sum of their overlaps with the centroid, minus the centroid's size.
    Slack is a set's overlap, minus half the centroid's size, minus the set's share of the intersection required for
    a match, scaled to an integer.
    """

    def compute_slack(texts: pa.Array, centroids: pa.Array) -> Columns:
        keys, offsets = _build_ordered_shingle_sets(
            texts, similarity.width, levels.value
        )
        sizes = np.diff(offsets)
        margins = np.zeros(len(texts), np.int64)
        for row in np.flatnonzero(sizes):
            shingles = keys[offsets[row] : offsets[row + 1]]
            centroid = np.asarray(centroids[row].values)
            margins[row] = 2 * len(
                np.intersect1d(shingles, centroid, assume_unique=True)
            ) - len(centroid)
        slack = (100 + similarity.percent) * margins - 2 * similarity.percent * sizes
        return {"slack": pa.array(slack, mask=sizes == 0)}

    inputs = [F.expr("IF(centre IS NOT NULL, text, NULL)"), "centre"]
    return with_computed_columns(
        join_lookup(members, centroids, ["home"]), inputs, compute_slack, "slack bigint"
    ).drop("centre")


def _with_clique_as_core(members: DataFrame) -> DataFrame:
    """Assign roles so that each core is a clique, whose links can be counted without comparing sets."""
    return _with_member_roles(members, "resident AND slack >= 0")


def _with_star_as_core(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign roles so that each core is connected through its highest-slack member, but need not be a clique."""
    hubs = workspace.stage(
        members.filter("slack >= 0")
        .groupBy("home")
        .agg(F.max("slack").alias("hub_slack"))
    )
    return _with_member_roles(
        join_lookup(members, hubs, ["home"]), "slack + hub_slack >= 0"
    )


def _with_member_roles(members: DataFrame, core_condition: str) -> DataFrame:
    """Add each member's ``role`` in its bucket: ``core``, ``fringe`` (non-core residents) or ``visitor``."""
    role_expr = f"CASE WHEN {core_condition} THEN 'core' WHEN resident THEN 'fringe' ELSE 'visitor' END AS role"
    return members.selectExpr("home", role_expr, "set", "size", "copies", "text")


def _link_cores(members: DataFrame) -> DataFrame:
    """Return ``(set, links, leader)`` for each set in a core of two or more sets."""
    cores = members.filter("role = 'core'").select("home", "set", "copies")
    totals = cores.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("set").alias("leader")
    )
    linked_sets = join_lookup(cores, totals, ["home"]).filter("total > copies")
    return linked_sets.selectExpr("set", "total - copies AS links", "leader")


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate each set's text to every tile ``(home, low, high)`` that it belongs to.

    A bucket's shards are numbered by role: fringe, then core, then visitors. Fringe shards are paired with all shards,
    and the rest only with shards of other roles. Each tile indexes shard ``low`` and probes it with shard ``high``.
    """

    def count_shards(role: str) -> Column:
        load = f"sum(IF(role = '{role}', size + {SET_OVERHEAD}, 0)) / {tile_shingles}"
        return F.expr(f"int(least(ceil({load}), count_if(role = '{role}'))) AS {role}")

    shard_counts = members.groupBy("home").agg(
        *map(count_shards, ("fringe", "core", "visitor"))
    )
    return (
        join_lookup(members, shard_counts, ["home"], "inner")
        .withColumn(
            "first", F.expr("decode(role, 'fringe', 0, 'core', fringe, fringe + core)")
        )
        .withColumn(
            "alike", F.expr("decode(role, 'fringe', fringe, 'core', core, visitor)")
        )
        .withColumn("shard", F.expr("first + pmod(hash(set), alike)"))
        .withColumn("skipped", F.expr("IF(role = 'fringe', 0, alike)"))
        .filter("fringe + core + visitor > skipped")
        .withColumn(
            "partner",
            F.explode(F.expr("sequence(0, fringe + core + visitor - skipped - 1)")),
        )
        .withColumn(
            "partner", F.expr("IF(partner < first, partner, partner + skipped)")
        )
        .selectExpr(
            "home",
            "least(shard, partner) AS low",
            "greatest(shard, partner) AS high",
            "shard <= partner AS stored",
            "set",
            "copies",
            "text",
        )
    )


def _join_tiles(
    tiles: DataFrame, similarity: SimilarityConfig, levels: Broadcast
) -> DataFrame:
    """Run the similarity join within each tile, returning ``(set, links, leader)`` per tile for sets with matches."""
    tile_keys = ["home", "low", "high"]

    def with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = to_list_array(
            *_build_ordered_shingle_sets(batch["text"], similarity.width, levels.value)
        )
        return batch.drop_columns("text").append_column("shingles", shingles)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, tile_offsets in rebatch_by_group(
            map(with_shingles, split_batches_by_bytes(batches, "text")), tile_keys
        ):
            set_ids, is_indexed, copies, low, high = (
                np.asarray(batch[c]) for c in ("set", "stored", "copies", "low", "high")
            )
            shingles = np.asarray(batch["shingles"].values)
            offsets = np.asarray(batch["shingles"].offsets, np.int64)
            link_counts = np.zeros(len(set_ids), np.int64)
            root_ids = set_ids.copy()
            for start, end in pairwise(tile_offsets.tolist()):
                rows = slice(start, end)
                set_offsets = offsets[start : end + 1]
                # A two-shard tile has nothing to join if its probe shard is empty.
                if end - start > 1 and (
                    low[start] == high[start] or not is_indexed[rows].all()
                ):
                    elements = shingles[set_offsets[0] : set_offsets[-1]]
                    link_counts[rows], root_indices = join_similar_sets(
                        elements,
                        set_offsets - set_offsets[0],
                        is_indexed[rows],
                        copies[rows],
                        similarity.percent,
                    )
                    root_ids[rows] = set_ids[rows][root_indices]
            yield {
                "set": set_ids[link_counts > 0],
                "links": link_counts[link_counts > 0],
                "leader": root_ids[link_counts > 0],
            }

    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *tile_keys
    ).sortWithinPartitions(*tile_keys)
    return map_batches(
        partitioned_tiles, join_partition, "set bigint, links bigint, leader bigint"
    )


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Label each set with its connected ``component`` and the ``n_links`` of each of its copies."""
    components = connected_components(
        links.filter("set != leader").selectExpr("set AS a", "leader AS b")
    )
    link_counts = links.groupBy("set").agg(F.sum("links").alias("links"))
    linked_sets = link_counts.join(components.withColumnRenamed("node", "set"), "set")
    return sets.join(linked_sets, "set", "left").selectExpr(
        "digest",
        "least_id",
        "coalesce(component, set) AS component",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )


def _label_documents(rows: DataFrame, sets: DataFrame) -> DataFrame:
    component_ids = sets.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return join_lookup(
        rows, join_lookup(sets, component_ids, ["component"]), ["digest"]
    ).selectExpr(
        "id",
        *KEY_COLUMNS,
        "size AS n_shingles",
        "component",
        "coalesce(component_id, id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
