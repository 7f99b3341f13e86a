"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, physical_plan, generate_text
from tillhouse.llm.chat import (
    CONTROL_STRINGS,
    WindowBudget,
    escape,
    format_conversations,
    format_windows,
    parse_windows,
    unescape,
)
from tillhouse.llm.queries import conversation_digests
from tillhouse.session import create_literal_df


def make_conversations_df(spark, records):
    return create_literal_df(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, "\\", "<", "<\\/s>", "s>", "[", "\n", "$0", "😀"]
    df = create_literal_df(
        spark,
        [("".join(rng.choices(fragments, k=6)),) for _ in range(500)],
        "text string",
    )
    for text, escaped, restored in rows(
        df.select("text", escape(F.col("text")), unescape(escape(F.col("text"))))
    ):
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_formats_example_conversation_into_windows(spark):
    turns = [
        ("system", "s"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    turns += [("user", "q3"), ("assistant", "</s>")]
    turns_df = make_conversations_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    windows_df = format_windows(
        turns_df, WindowBudget(tokens=35, history_tokens=10, history_turns=1)
    )
    first, second = windows_df.orderBy("first_turn").collect()
    assert (first.n_repeated, first.n_tokens, len(first.loss_spans)) == (0, 25, 2)
    assert second.text == (
        "<s>system<|text|>s</s><s>assistant<|text|>a2</s><s>user<|text|>q3</s><s>assistant<|text|><\\/s></s>"
    )
    assert (second.first_turn, second.n_repeated, second.n_tokens) == (5, 2, 20)
    assert [second.text[start:end] for start, end in second.loss_spans] == ["<\\/s>"]
    assert not re.search("Python|Arrow|Pandas", physical_plan(windows_df))


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(100, 30, 3),
        WindowBudget(40, 100, 9),
        WindowBudget(60, 0, 0),
        WindowBudget(5),
    ],
)
def test_windows_respect_budget_and_target_each_assistant_turn_once(
    spark, as_on_a_cluster, budget
):
    rng, conversations = random.Random(1), {}
    for conv_id, length in enumerate([1, 1, 2, 9, 40, 900]):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "tool"], k=length - conv_id % 2
        )
        sizes = [3] + rng.choices(
            [0, 1, 5, 12, 30, 150], [2, 5, 9, 5, 2, 1], k=length - 1
        )
        conversations[conv_id] = [
            (role, generate_text(rng.random(), size))
            for role, size in zip(roles, sizes)
        ]
    records = [
        (conv_id, 3 * i - 300, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(records)
    windows_df = parse_windows(
        format_windows(make_conversations_df(spark, records), budget)
    ).orderBy("conv_id", "first_turn")

    actual = {
        conv_id: list(group)
        for conv_id, group in groupby(
            windows_df.collect(), lambda window: window.conv_id
        )
    }
    for conv_id, turns in conversations.items():
        assert [
            tuple(turn) for window in actual[conv_id] for turn in window.turns
        ] == turns
        for window in actual[conv_id]:
            rendered = re.findall(r"<s>(.*?)<\|text\|>(.*?)</s>", window.text)
            system_turns = turns[: conv_id % 2]
            history = rendered[len(system_turns) : window.n_repeated]
            assert rendered[: len(system_turns)] == system_turns
            assert (
                history == turns[window.first_turn - len(history) : window.first_turn]
            )
            assert len(history) <= budget.history_turns
            assert (
                sum(len(text.split()) + 4 for _, text in history)
                <= budget.history_tokens
            )
            assert window.targets == [
                text for role, text in window.turns if role == "assistant"
            ]
            assert window.n_tokens == sum(len(text.split()) + 4 for _, text in rendered)
            assert (
                window.n_tokens <= budget.tokens
                or window.over_budget
                and len(rendered) <= len(system_turns) + 1
            )
    if budget.tokens == 100:
        assert sum(window.n_repeated > 1 for window in actual[5]) > len(actual[5]) / 3


def test_format_conversations_matches_format_windows_for_any_turn_numbering(
    spark, as_on_a_cluster
):
    turns = [("system", "s")] + [
        (("user", "assistant")[i % 2], generate_text(i, 9)) for i in range(30)
    ]
    records = [
        (step, step * i, *turn)
        for step in (1, 20, 1_000)
        for i, turn in enumerate(turns)
    ]
    turns_df = make_conversations_df(spark, records)
    budget = WindowBudget(80, 30, 2)
    nested = dict(format_conversations(turns_df, budget).collect())
    assert len(nested[1]) > 3 and nested[1] == nested[20] == nested[1_000]
    flat = format_windows(turns_df, budget).orderBy("conv_id", "first_turn").collect()
    assert list(map(tuple, flat)) == [
        (conv_id, *window) for conv_id in sorted(nested) for window in nested[conv_id]
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = generate_text(1, 200_000)
    records = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, None, None),
    ]
    records += [(1, 0, "assistant", long_text)] * 2 + [
        (2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [(3, 0, "</s>\n", "<|text|>\\")]
    turns_df = make_conversations_df(spark, records).withColumns(
        {"tokens": F.lit("mine"), "section": F.lit(0)}
    )
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    assert rows(
        conversation_digests(turns_df),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    ) == [
        (None, 4, sha256("\n\nuser\na\nuser\nb\nassistant\nlast\n"), 4, sha256("last")),
        (
            1,
            2,
            sha256(f"assistant\n{long_text}\n" * 2),
            2 * len(long_text),
            sha256(long_text * 2),
        ),
        (
            2,
            len(edge_cases),
            sha256("".join(f"assistant\n{text}\n" for text in edge_cases)),
            len("".join(edge_cases)),
            sha256("".join(edge_cases)),
        ),
        (3, 1, sha256("</s>\n\n<|text|>\\\n"), 0, sha256("")),
    ]


def test_handles_empty_input(spark):
    assert conversation_digests(make_conversations_df(spark, [])).isEmpty()
