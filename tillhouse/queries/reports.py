"""Queries that report on revenue, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, products, revenue
from tillhouse.queries.inputs import (
    RUN_DATE,
    TYPED_CUSTOMERS_SQL,
    TYPED_ORDERS_SQL,
    typed_customers,
    typed_orders,
)

CITY_DAYS_SQL = f"""{TYPED_ORDERS_SQL},
city_days AS (
    SELECT shipping_city, order_date, month_start, sum(total_amount) AS revenue
    FROM sales WHERE order_date IS NOT NULL GROUP BY ALL)"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct buyers with subtotals by year, month, city and payment method."""
    return revenue.revenue_rollup(typed_orders(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT (4 - bit_count(grouping(order_year, order_month, shipping_city, payment_method)))::INT AS depth,
       order_year, order_month, shipping_city, payment_method, sum(total_amount)::DOUBLE AS revenue,
       count(order_id) AS order_count, sum(quantity)::BIGINT AS items_sold, count(DISTINCT customer_id) AS buyers
FROM sales GROUP BY ROLLUP (order_year, order_month, shipping_city, payment_method) HAVING count(*) > 0"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city with rolling 7-day and month-to-date totals and a week-over-week ratio."""
    return revenue.revenue_trend(typed_orders(spark, data_dir))


REVENUE_TREND_SQL = f"""
WITH {CITY_DAYS_SQL}
SELECT d.shipping_city, d.order_date, d.revenue::DOUBLE AS revenue,
       (sum(e.revenue) FILTER (d.order_date - e.order_date < 7))::DOUBLE AS revenue_7d,
       (sum(e.revenue) FILTER (d.month_start = e.month_start))::DOUBLE AS revenue_month_to_date,
       d.revenue::DOUBLE / sum(e.revenue) FILTER (d.order_date - e.order_date = 7) AS week_ratio
FROM city_days d
JOIN city_days e ON d.shipping_city IS NOT DISTINCT FROM e.shipping_city AND e.order_date <= d.order_date
GROUP BY d.shipping_city, d.order_date, d.revenue"""


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each city's daily revenue, such as those caused by a promotion or a bad load."""
    return revenue.find_anomalous_days(typed_orders(spark, data_dir))


REVENUE_ANOMALY_DAYS_SQL = f"""
WITH {CITY_DAYS_SQL},
medians AS (SELECT *, median(revenue::DECIMAL(37, 4)) OVER (PARTITION BY shipping_city) AS middle FROM city_days),
spreads AS (SELECT *, median(abs(revenue - middle)) OVER (PARTITION BY shipping_city) AS spread FROM medians)
SELECT shipping_city, order_date, revenue::DOUBLE AS revenue, middle::DOUBLE AS median_revenue,
       spread::DOUBLE AS median_deviation
FROM spreads WHERE spread > 0 AND abs(revenue - middle) > 6 * spread"""


def top_products_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each city and month, with their revenue share."""
    return products.top_products_by_city_and_month(typed_orders(spark, data_dir))


TOP_PRODUCTS_BY_CITY_MONTH_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT month_start, shipping_city, product_id, sum(total_amount)::DOUBLE AS revenue,
       (rank() OVER (PARTITION BY month_start, shipping_city ORDER BY sum(total_amount) DESC))::INT AS revenue_rank,
       revenue / sum(sum(total_amount)) OVER (PARTITION BY month_start, shipping_city) AS revenue_share
FROM sales WHERE order_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY month_start, shipping_city, product_id QUALIFY revenue_rank <= 3"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products as A, B or C by their cumulative share of revenue."""
    return products.abc_classes(typed_orders(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {TYPED_ORDERS_SQL},
totals AS (SELECT product_id, sum(total_amount) AS amount FROM sales WHERE product_id IS NOT NULL GROUP BY 1),
running AS (
    SELECT *, row_number() OVER w AS place, sum(amount) OVER w AS through, sum(amount) OVER () AS everything
    FROM totals WINDOW w AS (ORDER BY amount DESC, product_id))
SELECT product_id, amount::DOUBLE AS revenue, place, through::DOUBLE / everything AS cumulative_share,
       CASE WHEN 100 * (through - amount) < 80 * everything THEN 'A'
            WHEN 100 * (through - amount) < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM running"""


def product_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's order counts by status, return rate, and amount lost to returns and cancellations."""
    return products.status_rates(typed_orders(spark, data_dir))


PRODUCT_STATUS_RATES_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT product_id, count(*) FILTER (order_status = 'completed') AS completed_rows,
       count(*) FILTER (order_status = 'shipped') AS shipped_rows,
       count(*) FILTER (order_status = 'pending') AS pending_rows,
       count(*) FILTER (order_status = 'cancelled') AS cancelled_rows,
       count(*) FILTER (order_status = 'returned') AS returned_rows,
       count(*) - completed_rows - shipped_rows - pending_rows - cancelled_rows - returned_rows AS other_rows,
       returned_rows / nullif(completed_rows + shipped_rows + returned_rows, 0) AS return_rate,
       coalesce(sum(total_amount) FILTER (order_status IN ('cancelled', 'returned')), 0)::DOUBLE AS lost_amount
FROM valid_orders GROUP BY product_id"""


def bestseller_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-purchased products for each of the twenty products with the most buyers."""
    return products.also_bought(typed_orders(spark, data_dir))


BESTSELLER_ALSO_BOUGHT_SQL = f"""
WITH {TYPED_ORDERS_SQL},
bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)),
best AS (SELECT DISTINCT product_id, buyers FROM bought ORDER BY buyers DESC, product_id LIMIT 20)
SELECT a.product_id, b.product_id AS other_product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS place,
       count(*) AS shared_buyers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id != b.product_id
WHERE a.product_id IN (SELECT product_id FROM best)
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers QUALIFY place <= 10"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention and revenue for each signup-month cohort."""
    return customers.cohort_retention(
        typed_orders(spark, data_dir), typed_customers(spark, data_dir)
    )


SIGNUP_COHORT_RETENTION_SQL = f"""
WITH {TYPED_ORDERS_SQL}, {TYPED_CUSTOMERS_SQL},
members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM typed_customers WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS buyer_share,
       sum(total_amount)::DOUBLE AS revenue
FROM sales JOIN members USING (customer_id) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""


def monthly_buyer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly buyer growth into new, retained, returning and lapsed buyers."""
    return customers.buyer_growth(typed_orders(spark, data_dir), RUN_DATE)


MONTHLY_BUYER_GROWTH_SQL = f"""
WITH {TYPED_ORDERS_SQL},
buying AS (
    SELECT DISTINCT customer_id, month_start, month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_new
    FROM sales WHERE customer_id IS NOT NULL AND order_date <= '{RUN_DATE}'),
expected AS (SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_buying FROM buying)
SELECT month_start, count(is_new) AS buyers, count(*) FILTER (is_new) AS new_buyers,
       count(is_new) FILTER (was_buying) AS retained_buyers, buyers - new_buyers - retained_buyers AS returning_buyers,
       IF(month_start + INTERVAL 1 MONTH <= '{RUN_DATE}', count(*) - buyers, NULL) AS lapsed_buyers
FROM buying FULL JOIN expected USING (customer_id, month_start)
GROUP BY month_start HAVING buyers > 0 OR lapsed_buyers > 0"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign recency, frequency and monetary value (RFM) quintile scores from 1 to 5 to each customer with orders."""
    return customers.rfm_scores(typed_orders(spark, data_dir), RUN_DATE)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {TYPED_ORDERS_SQL}
SELECT customer_id, (DATE '{RUN_DATE}' - max(order_date))::INT AS recency_days, count(*) AS order_rows,
       sum(total_amount)::DOUBLE AS lifetime_value,
       (1 + 5 * (rank() OVER (ORDER BY max(order_date)) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sum(total_amount)) - 1) // count(*) OVER ())::INT AS value_score
FROM valid_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between value segments for each month of 2025."""
    return customers.segment_migration(
        typed_orders(spark, data_dir), typed_customers(spark, data_dir), 2025
    )


def segment_sql(value: str) -> str:
    return f"""CASE WHEN {value} > 5000 THEN 'high_value' WHEN {value} > 1000 THEN 'medium_value'
                    WHEN {value} > 0 THEN 'low_value' ELSE 'no_purchases' END"""


SEGMENT_MIGRATION_SQL = f"""
WITH {TYPED_ORDERS_SQL},
customer_months AS (
    SELECT DISTINCT customer_id, make_date(2025, unnest(range(1, 13)), 1) AS first_day
    FROM customers_raw WHERE customer_id IS NOT NULL),
worth AS (
    SELECT customer_id, first_day, sum(total_amount) FILTER (month_start < first_day) AS opening,
           sum(total_amount) FILTER (month_start <= first_day) AS closing
    FROM customer_months LEFT JOIN valid_orders USING (customer_id) GROUP BY 1, 2)
SELECT first_day AS month_start, {segment_sql("opening")} AS from_segment, {segment_sql("closing")} AS to_segment,
       count(*) AS customer_count
FROM worth GROUP BY 1, 2, 3"""
