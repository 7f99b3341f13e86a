"""Queries on changes to customer tiers and attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import tiers
from tillhouse.queries.history import END_OF_ORDER_DATE_SQL
from tillhouse.queries.inputs import (
    HISTORY_SQL,
    TYPED_ORDERS_SQL,
    find_hot_customer_keys,
    history,
    effective_at_sql,
    typed_orders,
)

SUCCESSIONS_SQL = "history v JOIN history p ON p.customer_id = v.customer_id AND p.__END_AT = v.__START_AT"


def revenue_by_tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's tier at order time and their current tier."""
    orders_df = typed_orders(spark, data_dir)
    hot_keys = find_hot_customer_keys(spark, data_dir)
    return tiers.revenue_by_tier(orders_df, history(spark, data_dir), hot_keys)


REVENUE_BY_TIER_AT_ORDER_TIME_SQL = f"""
WITH {TYPED_ORDERS_SQL}, {HISTORY_SQL}
SELECT month_start, upper(v.tier) AS tier_then, upper(c.tier) AS tier_now, count(*) AS sales_rows,
       sum(total_amount)::DOUBLE AS revenue, count(DISTINCT s.customer_id) AS buyers
FROM sales s
LEFT JOIN history v ON v.customer_id = s.customer_id AND {effective_at_sql("v", END_OF_ORDER_DATE_SQL)}
LEFT JOIN (FROM history WHERE __END_AT IS NULL) c ON c.customer_id = s.customer_id
WHERE order_date IS NOT NULL GROUP BY ALL"""


def customer_tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contiguous period that a customer spent in a tier."""
    return tiers.tier_spells(history(spark, data_dir))


CUSTOMER_TIER_SPELLS_SQL = f"""
WITH {HISTORY_SQL},
marked AS (
    SELECT *, lag(__END_AT) OVER w IS DISTINCT FROM __START_AT
              OR lag(upper(tier)) OVER w IS DISTINCT FROM upper(tier) AS opens
    FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY __START_AT)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS spell FROM marked)
SELECT customer_id, min(upper(tier)) AS tier, min(__START_AT) AS spell_start,
       last(__END_AT ORDER BY __START_AT) AS spell_end, count(*) AS version_count
FROM numbered GROUP BY customer_id, spell"""


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly upgrades and downgrades between each pair of tiers."""
    return tiers.tier_transitions(history(spark, data_dir))


TIER_TRANSITIONS_SQL = f"""
WITH {HISTORY_SQL}
SELECT date_trunc('month', v.__START_AT)::DATE AS month_start, upper(p.tier) AS from_tier, upper(v.tier) AS to_tier,
       count(*) AS move_count, count(DISTINCT v.customer_id) AS customer_count
FROM {SUCCESSIONS_SQL} WHERE from_tier IS DISTINCT FROM to_tier GROUP BY ALL"""


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer attribute change with its timestamp, old value and new value."""
    return tiers.field_changes(history(spark, data_dir))


CUSTOMER_FIELD_CHANGES_SQL = f"WITH {HISTORY_SQL} " + " UNION ALL ".join(
    f"""SELECT v.customer_id, v.__START_AT AS changed_at, '{name}' AS field_name,
               p.{name} AS old_value, v.{name} AS new_value
        FROM {SUCCESSIONS_SQL} WHERE {normalize_fn}(p.{name}) IS DISTINCT FROM {normalize_fn}(v.{name})"""
    for name, normalize_fn in dict(
        customer_name="", email="", tier="upper", city="upper", is_active="upper"
    ).items()
)


def daily_customer_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active customers per tier for each day of 2025."""
    return tiers.daily_headcount(
        history(spark, data_dir), date(2025, 1, 1), date(2025, 12, 31)
    )


DAILY_CUSTOMER_HEADCOUNT_SQL = f"""
WITH {HISTORY_SQL}
SELECT midnight::DATE AS count_date, upper(tier) AS tier, count(*) AS customer_count,
       count(*) FILTER (lower(is_active) = 'true') AS active_count
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) days(midnight)
JOIN history ON {effective_at_sql("history", "midnight")} GROUP BY 1, 2"""


def tier_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast customers per tier for 24 months, assuming 2025 transition and churn rates continue."""
    return tiers.forecast_tier_distribution(
        history(spark, data_dir), date(2025, 1, 1), date(2026, 1, 1), months_ahead=24
    )


TIER_MIX_PROJECTION_SQL = f"""
WITH RECURSIVE {HISTORY_SQL},
states AS (
    SELECT c.customer_id, moment, IF(v.customer_id IS NULL, 'gone', coalesce(upper(v.tier), 'none')) AS state
    FROM (SELECT customer_id, min(__START_AT) AS first_start FROM history GROUP BY 1) c
    JOIN generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) starts(moment)
      ON first_start <= moment
    LEFT JOIN history v ON v.customer_id = c.customer_id AND {effective_at_sql("v", "moment")}),
moves AS (
    SELECT a.state, b.state AS next_state, count(*) AS n
    FROM states a JOIN states b ON a.customer_id = b.customer_id AND b.moment = a.moment + INTERVAL 1 MONTH
    GROUP BY 1, 2),
rates AS (
    SELECT state, next_state, n / sum(n) OVER (PARTITION BY state) AS rate FROM moves
    UNION ALL SELECT DISTINCT state, state, 1 FROM states ANTI JOIN moves USING (state)),
projection AS (
    SELECT 0 AS months_ahead, state, (count(*) FILTER (moment = '2026-01-01'))::DOUBLE AS expected_customers
    FROM states GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_customers * rate)
    FROM projection JOIN rates USING (state) WHERE months_ahead < 24 GROUP BY 1, 2)
FROM projection"""
