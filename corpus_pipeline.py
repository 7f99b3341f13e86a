"""Five-stage pipeline from raw documents to a weighted mix of training blocks. Part of ``tillhouse.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``benchmark`` tables. All stages except the last preserve their input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.quality_rules import filter_by_policy
from tillhouse.llm.queries import SOURCE_WEIGHTS, read_table
from tillhouse.llm.suffix_dedup import remove_repeats
from tillhouse.llm.workspace import Workspace


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality policy.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_policy(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Texts without words never match
    and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and update ``n_chars`` for the modified texts.

    Documents left without words are dropped, including duplicate rows of 200 bytes or more. Null and empty texts are
    kept.
    """
    deduped_df = remove_repeats(
        _pack_row_struct(docs), id_column="row.doc_id", text="row.text"
    )
    updated_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    df = deduped_df.filter(r"n_removed = 0 OR clean_text RLIKE '\\S'")
    return df.select(
        F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document containing a benchmark passage, since the text around a question often includes its answer.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    annotated_df = decontaminate(
        _pack_row_struct(docs), read_table(spark, sf_dir, "benchmark"), text="row.text"
    )
    return annotated_df.filter("n_hit = 0").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight into training blocks keyed by shard and slot, each with its text and document ids.

    Texts without words are excluded, a null source is treated as its own source, and duplicate rows count separately.
    """
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS)).blocks


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with Workspace(spark, "pipeline") as workspace:
        for stage_fn in filter_stages:
            docs = workspace.stage(stage_fn(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct so that an operator's output columns cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"))
