from collections import Counter

from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    physical_plan,
    generate_text,
    fetch_sql_rows,
    words,
)
from tillhouse.llm import quality_rules as quality
from tillhouse.llm.queries import quality_verdicts

# Synthetic low-quality texts, one for each rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_phrases": f"{generate_text(2, 16)} {generate_text(3, 60)} {generate_text(2, 16)}",
    "many_symbols": generate_text(4, 40).replace(" ", "# "),
    "repeated_lines": generate_text(5, 99) + "\nhome\nhome\nhome\nhome",
    "odd_word_length": generate_text(6, 40).replace(" ", "x" * 20 + " "),
    "few_letter_words": " ".join(map(str, range(100, 140))),
    "shouting": generate_text(7, 40).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(8, 20).split()),
    "abusive": generate_text(9, 40) + " Stupid, worthless idiot!",
}


def reference_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a\n \n \na\na\r\n a",
        "a " * 8,
        "a " * 9,
        generate_text(1, 8),
        generate_text(1, 8),
    ]
    texts += [generate_text(seed, 400, vocabulary=2) for seed in range(3)] + [
        generate_text(0, 500_000, vocabulary=5)
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, texts))
    expected = [
        (doc_id, *reference_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(metrics_df, "doc_id", *quality.METRIC_COLUMNS[:5]) == expected


def test_each_rule_violation_sets_only_its_own_bit(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), generate_text(0, 20)])
    )
    assert rows(metrics_df, "doc_id", "failed_bits") == list(
        enumerate([*map(quality.rule_bit, LOW_QUALITY_TEXTS), 0])
    )


def test_repeated_word_ratio_of_exactly_thirty_percent_passes(spark):
    texts = [
        f"{generate_text(1, 15)} {generate_text(2, gap_words)} {generate_text(1, 15)}"
        for gap_words in (70, 69)
    ]
    assert rows(quality.filter_by_policy(documents(spark, texts)), "doc_id") == [(0,)]


def test_policies_and_ablations_read_only_stored_metrics(spark, tmp_path):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_text(0, 30),
        generate_text(0, 5).upper(),
    ]
    metrics_df = quality.write_quality_metrics(
        documents(spark, texts), str(tmp_path / "ledger")
    )
    assert "text" not in metrics_df.columns
    pass_counts = [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in quality.POLICIES
    ]
    assert pass_counts == [8, 2, 1]
    ablations = {row[:2]: row[2:] for row in rows(quality.ablate_rules(metrics_df))}
    assert ablations[1, "too_short"] == (8, 2, 2, 24)
    assert ablations[3, "too_short"] == (1, 2, 1, 19)
    assert ablations[3, "shouting"] == (1, 2, 1, 40)
    assert (2, "abusive") not in ablations


def test_filter_preserves_colliding_columns_and_duplicates_and_computes_metrics_once(
    spark,
):
    docs_df = make_docs_df(
        spark, [(None, generate_text(0, 30))] * 2 + [(1, None)]
    ).withColumn("failed_bits", F.lit("mine"))
    filtered_df = quality.filter_by_policy(docs_df.withColumn("row", F.lit(7)))
    assert rows(filtered_df) == [(None, generate_text(0, 30), "mine", 7)] * 2
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(filtered_df)
    assert rows(quality.compute_quality_metrics(docs_df), "failed_bits") == [
        (0,),
        (0,),
        (1,),
    ]


def test_handles_empty_input(spark):
    assert quality.ablate_rules(
        quality.compute_quality_metrics(documents(spark, []))
    ).isEmpty()


def test_verdicts_match_recorded_labels(spark, recorded_data):
    verdicts = dict(
        rows(
            quality_verdicts(spark, recorded_data).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = fetch_sql_rows(
        "SELECT doc_id, quality FROM labels WHERE toxic = 0", recorded_data
    )
    matches = [
        verdicts[doc_id] == bool(label)
        for doc_id, label in labels
        if doc_id in verdicts
    ]
    assert sum(matches) >= 0.98 * len(matches)
