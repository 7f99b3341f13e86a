"""Analyze tier and attribute changes in customer history. Tiers are compared in upper case, without trimming."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMER_ATTRIBUTES
from tillhouse.functions.calendar import add_months, timestamp_ntz_literal, month_start
from tillhouse.operators.history import END, START_AT, History, is_effective_at
from tillhouse.operators.keyed import sum_per_key, union_all
from tillhouse.operators.skew import HotKeys
from tillhouse.plans.silver import filter_sales
from tillhouse.scratch import stage

# Attributes for which a case-only difference does not count as a change.
CASE_INSENSITIVE_ATTRIBUTES = ("tier", "city", "is_active")

# Number of forecast months between materializations, which keep the query plan small.
MONTHS_PER_STAGE = 4


def tier_spells(history: History) -> DataFrame:
    """Return one row per continuous period that a customer spent in a tier."""
    return history.spells({"tier": F.upper("tier")}).selectExpr(
        "customer_id",
        "tier",
        f"{START_AT} AS spell_start",
        f"{END} AS spell_end",
        "version_count",
    )


def tier_transitions(history: History) -> DataFrame:
    """Count monthly transitions between each pair of tiers, excluding first versions and reinserts after a delete."""
    transitions = history.successions(["tier"]).select(
        "customer_id",
        month_start(START_AT).alias("month_start"),
        F.upper("previous.tier").alias("from_tier"),
        F.upper("tier").alias("to_tier"),
    )
    return (
        transitions.filter("from_tier IS DISTINCT FROM to_tier")
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def field_changes(history: History) -> DataFrame:
    """Return an audit trail with one row per attribute that changed between consecutive versions."""
    stack_args = []
    for name in CUSTOMER_ATTRIBUTES:
        old, new = F.col(f"previous.{name}"), F.col(name)
        is_unchanged = (
            F.upper(old).eqNullSafe(F.upper(new))
            if name in CASE_INSENSITIVE_ATTRIBUTES
            else old.eqNullSafe(new)
        )
        stack_args += [F.lit(name), old, new, is_unchanged]
    fields = F.stack(F.lit(len(CUSTOMER_ATTRIBUTES)), *stack_args).alias(
        "field_name", "old_value", "new_value", "same"
    )
    version_pairs = history.successions(CUSTOMER_ATTRIBUTES)
    return (
        version_pairs.select("customer_id", F.col(START_AT).alias("changed_at"), fields)
        .filter("NOT same")
        .drop("same")
    )


def daily_headcount(history: History, first_day: date, last_day: date) -> DataFrame:
    """Count existing and active customers per tier at the start of each day.

    Instead of being exploded into one row per day, a version emits +1 on its first day and -1 after its last,
    and a running sum of these deltas gives the counts.
    """
    end_exclusive = F.lit(last_day + timedelta(days=1))

    def ceil_to_date(timestamp_col: str) -> Column:
        return F.expr(f"date_add(to_date({timestamp_col} - INTERVAL 1 MICROSECOND), 1)")

    intervals = history.versions.select(
        F.upper("tier").alias("tier"),
        F.greatest(ceil_to_date(START_AT), F.lit(first_day)).alias("since"),
        F.least(ceil_to_date(END), end_exclusive).alias("until"),
        F.expr("IF(lower(is_active) = 'true', 1, 0) AS active"),
    ).filter("since < until")
    deltas = intervals.selectExpr(
        "tier",
        "stack(2, since, 1, active, until, -1, -active) AS (day, customers, active)",
    )
    tier_window = Window.partitionBy("tier").orderBy("day")
    running_totals = sum_per_key(
        deltas, ["tier", "day"], ["customers", "active"]
    ).select(
        "tier",
        "day",
        F.date_sub(F.lead("day").over(tier_window), 1).alias("through"),
        F.sum("customers").over(tier_window).alias("customer_count"),
        F.sum("active").over(tier_window).alias("active_count"),
    )
    return running_totals.filter("customer_count > 0").selectExpr(
        "explode(sequence(day, through)) AS count_date",
        "tier",
        "customer_count",
        "active_count",
    )


def revenue_by_tier(
    orders: DataFrame, history: History, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Aggregate monthly sales by the customer's tier as of the order date and their current tier."""
    dated_sales = (
        filter_sales(orders)
        .filter("order_date IS NOT NULL")
        .select("customer_id", "order_date", "total_amount")
    )
    return (
        history.attach_to(dated_sales, "order_date", ["tier"], hot_keys)
        .groupBy(
            month_start("order_date").alias("month_start"),
            F.upper("then.tier").alias("tier_then"),
            F.upper("now.tier").alias("tier_now"),
        )
        .agg(
            F.count("*").alias("sales_rows"),
            F.sum("total_amount").cast("double").alias("revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )


def forecast_tier_distribution(
    history: History, first_month: date, last_month: date, months_ahead: int
) -> DataFrame:
    """Forecast customers per state after ``last_month``, using the transition rates observed since ``first_month``.

    A state is a tier, ``none`` for a version without one, or ``gone`` after a delete. The monthly transitions
    form a Markov chain, initialized with the counts on the first day of ``last_month``.
    """
    rates = stage(_compute_transition_rates(history, first_month, last_month))
    forecast = rates.filter("customers IS NOT NULL").selectExpr(
        "state", "array(double(customers)) AS expected"
    )
    for month in range(1, months_ahead + 1):
        # Every state has a self-transition row, which carries its earlier months forward.
        append_month_sql = "array_append(max(IF(state = next_state, expected, NULL)), sum(element_at(expected, -1) * rate))"
        forecast = (
            rates.join(forecast, "state")
            .groupBy("next_state")
            .agg(F.expr(append_month_sql))
            .toDF("state", "expected")
        )
        if month % MONTHS_PER_STAGE == 0:
            forecast = stage(forecast)
    exploded = forecast.select(
        "state", F.posexplode("expected").alias("months_ahead", "expected_customers")
    )
    return exploded.select("months_ahead", "state", "expected_customers")


def _compute_transition_rates(
    history: History, first_month: date, last_month: date
) -> DataFrame:
    """Return the ``rate`` per (``state``, ``next_state``). Self-transition rows hold the latest ``customers`` count."""
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    month_starts = [add_months(first_month, index) for index in range(num_months)]
    by_customer = history.versions.withColumn(
        "state", F.expr("coalesce(upper(tier), 'none')")
    ).groupBy(*history.keys)
    states = [
        F.coalesce(
            F.max(F.when(is_effective_at(start), F.col("state"))),
            F.when(F.min(START_AT) <= timestamp_ntz_literal(start), "gone"),
        )
        for start in month_starts
    ]
    monthly_states = by_customer.agg(F.array(*states).alias("path")).selectExpr(
        "path", "posexplode(path) AS (month, state)"
    )
    transitions = monthly_states.filter("state IS NOT NULL").selectExpr(
        "state", "get(path, month + 1) AS next_state"
    )
    transition_counts = transitions.groupBy("state", "next_state").count()
    totals = transition_counts.groupBy("state").agg(
        F.expr("sum(IF(next_state IS NULL, 0, count)) AS moves"),
        F.expr("sum(IF(next_state = state, count, 0)) AS stays"),
        F.expr("sum(IF(next_state IS NULL, count, 0)) AS customers"),
    )
    self_transitions = totals.selectExpr(
        "state",
        "state AS next_state",
        "IF(moves = 0, 1, stays / moves) AS rate",
        "customers",
    )
    state_changes = transition_counts.filter("next_state != state").join(
        totals, "state"
    )
    return union_all(
        [
            self_transitions,
            state_changes.selectExpr("state", "next_state", "count / moves AS rate"),
        ]
    )
