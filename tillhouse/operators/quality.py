"""Named data-quality rules that warn, drop a row or fail a refresh."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class Action(StrEnum):
    """The action to take when a row violates a rule. Violations are always counted."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should satisfy. A null result counts as a violation."""

    name: str
    condition: str
    action: Action = Action.WARN

    @property
    def broken(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


@dataclass(frozen=True)
class RuleCount:
    rule: Rule
    passed: int
    failed: int

    @property
    def is_fatal(self) -> bool:
        return self.rule.action == Action.FAIL and self.failed > 0


class RuleViolationError(Exception):
    """Raised when rows violate a ``FAIL`` rule. ``counts`` holds the violated rules and their row counts."""

    def __init__(self, dataset: str, counts: Sequence[RuleCount]) -> None:
        self.dataset = dataset
        self.counts = [count for count in counts if count.is_fatal]
        violations = ", ".join(
            f"{count.failed} rows break {count.rule.name!r}" for count in self.counts
        )
        super().__init__(f"{dataset} was not refreshed: {violations}")


def warn_only(rules: Sequence[Rule]) -> tuple[Rule, ...]:
    """Return copies of the rules with the ``WARN`` action, so they are counted but not enforced."""
    return tuple(replace(rule, action=Action.WARN) for rule in rules)


def keep_condition(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true for rows that pass every ``DROP`` rule, and false or null otherwise."""
    return (
        " AND ".join(
            f"({rule.condition})" for rule in rules if rule.action == Action.DROP
        )
        or "true"
    )


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, in order, or an empty string for a valid row."""
    return F.concat_ws(",", *(F.when(rule.broken, rule.name) for rule in rules))


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per group and rule in a single pass. ``df`` may be a streaming DataFrame.

    Without ``by``, the result has one row per rule even for empty input.
    """
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(str(rule.action)).alias("action"),
            F.expr(f"rows - failed_{index} AS passed"),
            F.col(f"failed_{index}").alias("failed"),
        )
        for index, rule in enumerate(rules)
    ]
    return (
        df.groupBy(*by)
        .agg(*_build_count_columns(rules))
        .select(*by, F.inline(F.array(*rule_structs)))
    )


def validate_and_write(
    df: DataFrame, rules: Sequence[Rule], write: Callable[[DataFrame], object]
) -> list[RuleCount]:
    """Write the rows that pass all ``DROP`` rules, unless a ``FAIL`` rule is violated. Counts include dropped rows.

    With no ``FAIL`` rules, the counts are observed during the write and need no extra pass. ``write``
    must then consume all rows in a single action.
    """
    if any(rule.action == Action.FAIL for rule in rules):
        counts = count_rule_results(df, rules)
        if not any(count.is_fatal for count in counts):
            write(df.filter(keep_condition(rules)))
        return counts
    observation = Observation()
    write(
        df.observe(observation, *_build_count_columns(rules)).filter(
            keep_condition(rules)
        )
    )
    return _to_rule_counts(rules, observation.get)


def count_rule_results(df: DataFrame, rules: Sequence[Rule]) -> list[RuleCount]:
    """Eagerly count passed and failed rows per rule, reading only the columns that the rules reference."""
    return _to_rule_counts(rules, df.agg(*_build_count_columns(rules)).first().asDict())


def _build_count_columns(rules: Sequence[Rule]) -> list[Column]:
    failure_counts = [
        F.count_if(rule.broken).alias(f"failed_{index}")
        for index, rule in enumerate(rules)
    ]
    return [F.count("*").alias("rows"), *failure_counts]


def _to_rule_counts(
    rules: Sequence[Rule], metrics: Mapping[str, int]
) -> list[RuleCount]:
    failure_counts = [metrics[f"failed_{index}"] for index in range(len(rules))]
    return [
        RuleCount(rule, metrics["rows"] - failed, failed)
        for rule, failed in zip(rules, failure_counts)
    ]
