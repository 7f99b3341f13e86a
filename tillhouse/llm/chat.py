"""Format conversations as training windows within a token budget, using only built-in DataFrame functions.

Prefix sums of token counts give each turn an offset in its conversation, and offsets are split into fixed-width
buckets. Turns that start in the same bucket are the new turns of one window, except that a turn that would exceed the
budget gets its own window. Each window starts with the conversation's system turn and fills any remaining capacity with
the preceding turns. The loss mask covers only new assistant turns, so each response is trained on exactly once.

No step depends on the previous window, so long conversations are partitioned by section across many tasks. Only their
turns need a second shuffle, to group them by window. Single-section conversations need no further shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Chat template delimiters that surround a turn's role and text.
TURN_START = "<s>"
TEXT_START = "<|text|>"
TURN_END = "</s>"

# Strings a tokenizer may treat as special tokens: the delimiters of this and other common chat templates.
CONTROL_STRINGS = (
    TURN_START,
    TEXT_START,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

# Tokens used by each turn's delimiters and role.
TURN_OVERHEAD = 4

# Prefix sums are computed in two stages: within sections of this many turn numbers, then across sections.
TURNS_PER_SECTION = 256


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on total ``tokens``, and on the history tokens and turns repeated from earlier windows."""

    tokens: int = 1_024
    history_tokens: int = 256
    history_turns: int = 4


def escape(text: Column) -> Column:
    """Escape text by doubling backslashes and inserting one after the first character of each control string."""
    control_pattern = "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def format_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into one row per training window, with these columns:

    - ``conv_id``, and ``first_turn``, the zero-based index of the window's first new turn in the conversation;
    - ``text``, in which the first ``n_repeated`` turns are the system turn and history from earlier windows;
    - ``loss_spans``: the text of each new assistant turn, as ``[start, end)`` code point offsets;
    - ``n_tokens``, and ``over_budget`` if one turn plus the system turn exceeds the budget. Turns are never truncated.

    ``token_count`` is the number of tokens in a row's text and defaults to its word count. Only a conversation's first
    row can be its system turn. A null role or text is treated as empty, null turn numbers sort last, and ties are
    broken by role, then text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    short_df, long_df = _build_short_and_long_windows(turns_df, budget, token_count)
    return (
        short_df.drop("section")
        .unionByName(long_df)
        .select("conversation.conv_id", "window.*")
    )


def format_conversations(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the output of ``format_windows`` as one row per ``conv_id``, with an ordered ``windows`` array.

    This saves a shuffle for callers that need whole conversations, but each conversation must fit in a single row.
    """
    short_df, long_df = _build_short_and_long_windows(turns_df, budget, token_count)
    sorted_windows = F.sort_array(F.collect_list("window")).alias("windows")
    short_df = (
        short_df.groupBy("conversation", "section").agg(sorted_windows).drop("section")
    )
    return short_df.unionByName(
        long_df.groupBy("conversation").agg(sorted_windows)
    ).select("conversation.conv_id", "windows")


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse rendered windows, adding ``turns`` (from ``new_turns``) and ``targets`` (from ``loss_targets``)."""
    window = F.struct("text", "n_repeated", "loss_spans")
    return windows_df.withColumns(
        {"turns": new_turns(window), "targets": loss_targets(window)}
    )


def new_turns(window: Column) -> Column:
    """Parse a window's text into ``(role, text)`` structs, excluding turns repeated from earlier windows."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(TURN_START) + 1)), re.escape(TEXT_START)
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    raw_turns = F.split(window["text"], re.escape(TURN_END))
    return F.transform(
        F.filter(raw_turns, lambda turn, i: (i >= window["n_repeated"]) & (turn != "")),
        parse_turn,
    )


def loss_targets(window: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""

    def extract_target(span: Column) -> Column:
        return unescape(
            window["text"].substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform(window["loss_spans"], extract_target)


def _build_short_and_long_windows(
    turns_df: DataFrame, budget: WindowBudget, token_count: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Return the windows of single-section conversations (still partitioned by section) and of multi-section ones."""
    text_tokens = count_words(F.col("text")) if token_count is None else token_count
    turns_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.expr(f"coalesce(turn DIV {TURNS_PER_SECTION}, {2**63 - 1}) AS section"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.greatest(text_tokens.cast("bigint"), F.lit(0)) + TURN_OVERHEAD).alias(
            "tokens"
        ),
    )
    offsets_df = _with_prefix_sums(turns_df)

    def build_windows(df: DataFrame, *keys: str) -> DataFrame:
        return _render_windows(
            _select_window_turns(_assign_candidate_windows(df, budget), keys, budget),
            keys,
            budget,
        )

    is_long = F.expr("goes_on OR turns_before > 0")
    return build_windows(
        offsets_df.filter(~is_long), "conversation", "section"
    ), build_windows(offsets_df.filter(is_long), "conversation")


def _section_window_spec() -> WindowSpec:
    return Window.partitionBy("conversation", "section")


def _with_prefix_sums(turns_df: DataFrame) -> DataFrame:
    """Add each turn's index (``place``), its token offset (``start``), and its conversation's ``system`` turn.

    Token offsets exclude the system turn, since it is included in every window.
    """
    across_sections = (
        Window.partitionBy("conversation")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_turn = F.first("opening").over(across_sections)
    sections_df = (
        turns_df.groupBy("conversation", "section")
        .agg(
            F.count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            F.expr(
                "min((turn, role, IF(role = 'system', text, NULL) AS text, tokens)) AS opening"
            ),
        )
        .select(
            "conversation",
            "section",
            (F.sum("turns").over(across_sections) - F.col("turns")).alias(
                "turns_before"
            ),
            (F.sum("tokens").over(across_sections) - F.col("tokens")).alias(
                "tokens_before"
            ),
            F.expr(
                "lead(section) OVER (PARTITION BY conversation ORDER BY section) IS NOT NULL AS goes_on"
            ),
            F.when(first_turn["role"] == "system", first_turn).alias("system"),
        )
    )
    within_section = (
        _section_window_spec()
        .orderBy("turn", "role", "text", "tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        turns_df.withColumns(
            {
                "number": F.row_number().over(within_section),
                "through": F.sum("tokens").over(within_section),
            }
        )
        .join(sections_df.hint("merge"), ["conversation", "section"])
        .withColumn("system_tokens", F.expr("coalesce(system.tokens, 0)"))
        .withColumn("place", F.expr("turns_before + number - 1"))
        .withColumn("end", F.expr("tokens_before + through - system_tokens"))
        .withColumn("start", F.expr("greatest(end - tokens, 0)"))
    )


def _assign_candidate_windows(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Explode each turn into one row for its own ``window`` and one per later window that may use it as history.

    Bucket ``b`` maps to window ``2b``, and to overflow window ``2b + 1`` for a last turn that exceeds the budget.
    """
    ordered_section = _section_window_spec().orderBy("place")
    lookahead_window_id = F.lead("own", budget.history_turns).over(ordered_section)
    last_window_id = F.max("own").over(_section_window_spec())
    return (
        turns_df.withColumn(
            "room", F.expr(f"greatest({budget.tokens} - system_tokens, 1)")
        )
        .withColumn("history", F.expr(f"least({budget.history_tokens}, room DIV 2)"))
        .withColumn("stride", F.expr("room - history"))
        .withColumn(
            "own",
            F.expr(
                "2 * (start DIV stride) + int(start > 0 AND end > start DIV stride * stride + room)"
            ),
        )
        .withColumns(
            {
                "by_turns": F.coalesce(
                    lookahead_window_id, F.when(~F.col("goes_on"), last_window_id)
                ),
                "by_tokens": F.expr(
                    "IF(end = 0 OR tokens > history, own, 2 * ((start + history) DIV stride) + 1)"
                ),
                "opens": ~F.col("own").eqNullSafe(F.lag("own").over(ordered_section)),
            }
        )
        .withColumn(
            "window", F.explode(F.expr("sequence(own, least(by_turns, by_tokens))"))
        )
        .select(
            "conversation",
            "section",
            "window",
            "room",
            "history",
            F.when(F.expr("opens AND window = own AND own > 0"), F.col("system")).alias(
                "system"
            ),
            F.expr(
                "(place, start, end, window = own AS is_new, role, text, tokens) AS turn"
            ),
        )
    )


def _select_window_turns(
    candidates_df: DataFrame, keys: Sequence[str], budget: WindowBudget
) -> DataFrame:
    """Select each window's ``turns``: the system turn, as much history as the budget allows, and the new turns."""
    within_budget_sql = f"""turn.place >= new[0].place - {budget.history_turns}
        AND turn.start >= greatest(new[0].start - history, element_at(new, -1).end - room)"""
    system_turn_sql = "(-1L AS place, 0L AS start, 0L AS end, false AS is_new, 'system' AS role, system.text, system.tokens)"
    return (
        candidates_df.groupBy(*keys, "window", "room", "history")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("system").alias("system"),
        )
        .filter("array_contains(turns.is_new, true)")
        .withColumn("new", F.expr("filter(turns, turn -> turn.is_new)"))
        .withColumn(
            "turns",
            F.expr(f"filter(turns, turn -> turn.is_new OR {within_budget_sql})"),
        )
        .selectExpr(
            *keys,
            "new[0].place AS first_turn",
            f"IF(system IS NULL, turns, array({system_turn_sql}) || turns) AS turns",
        )
    )


def _render_windows(
    windows_df: DataFrame, keys: Sequence[str], budget: WindowBudget
) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), escape(turn["role"]), F.lit(TEXT_START)).alias(
                "head"
            ),
            escape(turn["text"]).alias("body"),
            (turn["is_new"] & (turn["role"] == "assistant")).alias("is_target"),
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_target"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    initial_acc = F.expr(
        "(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    turn_texts = F.transform(
        "written", lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    rendered_df = windows_df.withColumn(
        "written", F.transform("turns", render_turn)
    ).select(
        *keys,
        "first_turn",
        F.array_join(turn_texts, "").alias("text"),
        F.aggregate("written", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
        F.expr("int(array_position(turns.is_new, true)) - 1 AS n_repeated"),
        F.expr(
            "aggregate(turns.tokens, 0L, (total, tokens) -> total + tokens) AS n_tokens"
        ),
    )
    over_budget = (F.col("n_tokens") > budget.tokens).alias("over_budget")
    return rendered_df.select(
        *keys, F.struct(*rendered_df.drop(*keys).columns, over_budget).alias("window")
    )
