"""Customer analytics on typed orders: cohort retention, buyer growth, RFM scores and segment migration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    days_before,
    month_start,
    calendar_months_between,
)
from tillhouse.functions.segments import NO_PURCHASES, PAYING_SEGMENTS
from tillhouse.operators.keyed import sum_per_key, union_all
from tillhouse.operators.ranking import with_running_total
from tillhouse.plans.silver import filter_sales, valid_orders
from tillhouse.scratch import stage

RFM_SCORE_LEVELS = 5

# Maps each score column to its metric expression. Recency is negated so that higher is always better.
RFM_SCORE_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_rows",
    "value_score": "lifetime_value",
}


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyer count, buyer share and revenue for each monthly signup cohort, by months since signup."""
    customer_cohorts = (
        customers.filter("customer_id IS NOT NULL AND signup_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    customer_months = (
        filter_sales(orders)
        .filter("order_date IS NOT NULL")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return (
        customer_months.join(customer_cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("buyers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "buyers / cohort_size AS buyer_share",
            "revenue",
        )
    )


def buyer_growth(orders: DataFrame, run_date: date) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month. Lapsed buyers bought last month but not this month.

    Each month, buyers = previous month's buyers + new + returning - lapsed. Sales dated after ``run_date`` are
    excluded. ``lapsed_buyers`` is null for the month of the run date because that month is incomplete.
    """
    sales_to_date = filter_sales(orders).filter(F.col("order_date") <= run_date)
    is_complete_month = F.col("month_start") < run_date.replace(day=1)
    active_months = (
        sales_to_date.select("customer_id", month_start("order_date").alias("month"))
        .dropna()
        .distinct()
    )
    prev_active_month = F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    gap_groups = active_months.withColumn("previous", prev_active_month).groupBy(
        "month", calendar_months_between("previous", "month").alias("pause")
    )
    # Emit each buyer count twice: as active in its own month and as expected in the next.
    stack_expr = "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month_start, buying, expected)"
    return (
        gap_groups.count()
        .selectExpr("pause", stack_expr)
        .groupBy("month_start")
        .agg(
            F.expr("sum(buying) AS buyers"),
            F.expr("sum(IF(pause IS NULL, buying, 0)) AS new_buyers"),
            F.expr("sum(IF(pause = 1, buying, 0)) AS retained_buyers"),
            F.expr("sum(IF(pause > 1, buying, 0)) AS returning_buyers"),
            F.when(
                is_complete_month, F.expr("sum(expected - IF(pause = 1, buying, 0))")
            ).alias("lapsed_buyers"),
        )
        .filter(is_complete_month | (F.col("buyers") > 0))
    )


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """Return valid orders with a non-null customer ID and order date."""
    return valid_orders(orders).filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    )


def compute_rfm_metrics(orders: DataFrame, run_date: date | None = None) -> DataFrame:
    """Compute recency, frequency and exact lifetime value for each customer with a valid, dated order."""
    return (
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            days_before(run_date, F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_rows"),
            F.sum("total_amount").alias("lifetime_value"),
        )
    )


def rfm_scores(orders: DataFrame, run_date: date | None = None) -> DataFrame:
    """Score recency, frequency and value from 1 to 5 by the exact share of customers with a strictly worse metric.

    To avoid ranking every customer, a cumulative count over each metric's distinct values finds the minimum
    value for each score level. Customers are then scored against this small set of thresholds.
    """
    metrics = stage(compute_rfm_metrics(orders, run_date))
    score_inputs = metrics.selectExpr(
        *(
            f"CAST({expr} AS decimal(38,2)) AS {score}"
            for score, expr in RFM_SCORE_METRICS.items()
        )
    )
    value_counts = (
        score_inputs.unpivot([], list(RFM_SCORE_METRICS), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    # Each metric counts every customer once, so the running total modulo the customer count resets for each metric.
    customer_count = f"(grand_total div {len(RFM_SCORE_METRICS)})"
    level = F.expr(
        f"1 + {RFM_SCORE_LEVELS} * ((running_total - count) % {customer_count}) div {customer_count} AS grade"
    )
    cumulative_counts = with_running_total(
        value_counts, [F.asc("score"), F.asc("merit")], "count"
    )
    thresholds = (
        cumulative_counts.groupBy("score", level)
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(score: str) -> Column:
        levels = [
            F.when(F.expr(RFM_SCORE_METRICS[score]) >= row.least, row.grade)
            for row in thresholds
            if row.score == score
        ]
        return F.array_max(F.array(F.lit(1), *levels))

    scores = {score: build_score_column(score) for score in RFM_SCORE_METRICS}
    return metrics.withColumns(
        {**scores, "lifetime_value": F.col("lifetime_value").cast("double")}
    )


def segment_migration(orders: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Count customer transitions between value segments for each month of ``year``, including unchanged segments.

    Lifetime value never decreases, so the months in which a customer crossed each threshold determine all transitions.
    Customers are aggregated by those three months first, and only the counts are exploded across the year.
    """
    year_start = F.lit(date(year, 1, 1))
    month_offset = F.greatest(
        calendar_months_between(year_start, "order_date"), F.lit(-1)
    ).alias("month")
    customer_orders = filter_customer_orders(orders).filter(F.col("order_year") <= year)
    # After the union, a null month identifies a row from the customer snapshot.
    combined = union_all(
        [
            customer_orders.select("customer_id", month_offset, "total_amount"),
            customers.select("customer_id"),
        ]
    )
    running_value = F.sum("total_amount").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    entry_months = {
        s.label: F.min(F.when(F.col("value") > s.above, F.col("month")))
        for s in PAYING_SEGMENTS
    }
    entry_counts = (
        sum_per_key(
            combined.filter("customer_id IS NOT NULL"),
            ["customer_id", "month"],
            ["total_amount"],
        )
        .withColumn("value", running_value)
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.isnull("month")).alias("is_customer"),
            *(month.alias(s) for s, month in entry_months.items()),
        )
        .filter("is_customer")
        .groupBy(*entry_months)
        .count()
    )

    def get_segment_before(month: Column) -> Column:
        return F.coalesce(
            *(F.when(F.col(label) < month, label) for label in entry_months),
            F.lit(NO_PURCHASES.label),
        )

    return (
        entry_counts.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(
            F.add_months(year_start, "month").alias("month_start"),
            get_segment_before(F.col("month")).alias("from_segment"),
            get_segment_before(F.col("month") + 1).alias("to_segment"),
        )
        .agg(F.sum("count").alias("customer_count"))
    )
