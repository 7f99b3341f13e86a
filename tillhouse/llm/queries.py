"""Predefined queries that run each operator over a stored corpus, as functions of ``(spark, data_dir)``.

``data_dir`` holds Parquet tables: ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)``,
``benchmark (item_id, text)`` and ``pages (page_id, url, html)``. Each query returns one small row per input row, with
digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import chat, quality_rules, warc
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jaccard_join import SimilarityConfig, find_jaccard_groups
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.lattice import PieceTrie
from tillhouse.llm.lm_scoring import LanguageModel
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.quality_classifier import QualityClassifier
from tillhouse.llm.suffix_dedup import remove_repeats
from tillhouse.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored quality metrics and its results under the base and current policies."""
    metrics = quality_rules.write_quality_metrics(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "ledger")
    )
    return quality_rules.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.accepts).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 90% over three-word shingles."""
    return find_jaccard_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=3, percent=90)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    model = LanguageModel.train(docs.filter("NOT held_out"), PieceTrie.load())
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's removal counts and remaining-bytes digest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(1, 3).alias("held_out"), "text", "lang"
    )
    identifier = LanguageIdentifier.train(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations and return digests of the turns and loss targets recovered from their windows.

    Computing a digest requires the whole conversation in one row, which ``chat.format_windows`` avoids.
    """
    turns = F.flatten(F.transform("windows", chat.new_turns))
    targets = F.array_join(F.flatten(F.transform("windows", chat.loss_targets)), "")
    conversations = chat.format_conversations(messages).withColumns(
        {"turns": turns, "targets": targets}
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(targets)) AS loss_chars",
        "sha2(targets, 256) AS loss_sha256",
        "aggregate(windows, 0L, (total, window) -> total + length(window.text)) AS formatted_chars",
        "bigint(size(windows)) AS n_windows",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage across the blocks of a weighted source mix."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cyclic_weights(*SOURCE_WEIGHTS)
    ).usage()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return the catalogue entry for each page."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_catalogue(warc.read_archives(spark, archive_dir)).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(original_page_id) AS refers_to",
        "fault",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four of five folds of the labels."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(0, 5).alias("held_out"), "text"
    )
    classifier = QualityClassifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(docs).select("doc_id", "held_out", "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""
