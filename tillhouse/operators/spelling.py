"""Fuzzy match strings within an edit distance of two, using symmetric deletion to avoid comparing all pairs.

Two strings within edit distance k become equal after deleting at most k characters from each. The same holds for
their prefixes of any fixed length, so a join on the deletion variants of those prefixes misses no matching pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import stage
from tillhouse.session import get_shuffle_partitions

# A fuzzy match allows one edit per this many characters of the shorter string, up to a maximum of two.
CHARACTERS_PER_EDIT = 5

# Prefix length used to generate join keys. It trades key count against comparisons and never changes the result.
KEYED_CHARACTERS = 24

# A string generates hundreds of join keys, so comparing all pairs is cheaper in blocks of up to this many strings.
FEW_SPELLINGS = 64


def is_fuzzy_match(left: str, right: str) -> str:
    """Return a SQL predicate that is true if two strings differ but are within the allowed edit distance."""
    max_edits = f"least(length({left}), length({right})) DIV {CHARACTERS_PER_EDIT}"
    return f"levenshtein({left}, {right}, 2) BETWEEN 1 AND {max_edits}"


def find_similar_spellings(rows: DataFrame) -> DataFrame:
    """Pair each distinct ``block`` and ``spelling`` in ``rows`` with every fuzzy match in that block, as ``other``."""
    # Generate variants by deleting the characters at offsets i and j + 1. An offset past the end deletes nothing.
    j_offsets = f"sequence(IF(length(spelling) < {2 * CHARACTERS_PER_EDIT}, length(head), i), length(head))"
    key = "xxhash64(left(head, i) || substr(head, i + 2, j - i) || substr(head, j + 3))"
    keys = f"array_distinct(flatten(transform(sequence(0, length(head)), i -> transform({j_offsets}, j -> {key}))))"
    spellings = (
        rows.filter(F.length("spelling") >= CHARACTERS_PER_EDIT)
        .select("block", "spelling")
        .distinct()
    )
    spellings = stage(spellings)
    block_sizes = stage(
        spellings.groupBy("block").agg(F.count("*").alias("size")).filter("size > 1")
    )
    spellings = join_lookup(spellings, block_sizes, ["block"], "inner")
    # An explicit partition count stops AQE from coalescing partitions, which are small until the keys are exploded.
    spellings = spellings.repartition(
        get_shuffle_partitions(rows.sparkSession), "spelling"
    )
    prefixes = spellings.withColumn(
        "head", F.substring("spelling", 1, KEYED_CHARACTERS)
    )
    exploded_keys = f"explode(IF(size <= {FEW_SPELLINGS}, array(0L), {keys})) AS key"
    keyed = stage(prefixes.selectExpr("block", exploded_keys, "spelling"))
    candidate_pairs = join_lookup(
        keyed, keyed.withColumnRenamed("spelling", "other"), ["block", "key"], "inner"
    )
    return (
        candidate_pairs.filter(
            f"spelling != other AND {is_fuzzy_match('spelling', 'other')}"
        )
        .drop("key")
        .distinct()
    )
