"""Tests that estimates stay within their error bounds of exact counts on recorded, edge-case and empty data."""

from tests.compare import connect_duckdb
from tillhouse.analytics.sketches import ProductBuyerSketches
from tillhouse.queries import estimates
from tillhouse.queries.inputs import TYPED_ORDERS_SQL, typed_orders


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {TYPED_ORDERS_SQL} {query}").fetchall()


def is_close(estimate: int, exact: int, rel_tol: float, abs_tol: int) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_product_buyers_within_error_bounds(spark, any_data):
    exact_rows = run_exact_query(
        any_data,
        "SELECT product_id, count(*), count(DISTINCT customer_id) FROM sales GROUP BY 1",
    )
    actual = {
        row.product_id: row
        for row in estimates.approx_product_buyers(spark, any_data).collect()
    }
    assert {product: row.sales_rows for product, row in actual.items()} == {
        product: n for product, n, _ in exact_rows
    }
    pairs = [
        (actual[product].approx_buyers, buyers) for product, _, buyers in exact_rows
    ]
    assert all(is_close(*pair, 0.15, 3) for pair in pairs)
    assert sum(is_close(*pair, 0.05, 2) for pair in pairs) >= 0.99 * len(pairs)


def test_sketch_merge_deduplicates_buyers_and_is_idempotent_per_load(
    spark, warehouse, odd_data
):
    sketches = ProductBuyerSketches(warehouse)
    orders_df = typed_orders(spark, odd_data)
    sketches.fold_in(orders_df, load_id=0)
    baseline = sketches.estimates().collect()
    sketches.fold_in(orders_df, load_id=1)
    sketches.fold_in(orders_df, load_id=1)
    assert set(sketches.estimates().collect()) == {
        (product, 2 * sales, buyers) for product, sales, buyers in baseline
    }


def test_approx_rolling_buyers_within_error_bounds(spark, any_data):
    exact_rows = run_exact_query(
        any_data,
        """, bought AS (SELECT order_date, customer_id, count(*) AS n FROM sales
                       WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
           SELECT day, sum(n) FILTER (order_date = day), count(DISTINCT customer_id) FILTER (order_date = day),
                  count(DISTINCT customer_id) FILTER (order_date > day - 7), count(DISTINCT customer_id)
           FROM (SELECT DISTINCT order_date AS day FROM bought) JOIN bought ON order_date BETWEEN day - 29 AND day
           GROUP BY day ORDER BY day""",
    )
    for actual, expected in zip(
        sorted(estimates.approx_rolling_buyers(spark, any_data).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            is_close(*pair, 0.05, 2)
            for pair in zip(actual[2:], expected[2:], strict=True)
        )


def test_approx_order_value_quantiles_within_error_bounds(spark, any_data):
    amounts_by_group = dict(
        run_exact_query(
            any_data,
            "SELECT (month_start, payment_method), list(total_amount) FROM sales GROUP BY 1",
        )
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_order_value_quantiles(spark, any_data).collect()
    }
    assert actual.keys() == amounts_by_group.keys()
    for group, row in actual.items():
        amounts = list(map(float, amounts_by_group[group]))
        assert row.sales_rows == len(amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts)
                <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(amount <= value for amount in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_approx_heavy_keys_within_error_bounds(spark, any_data):
    ((total,),) = run_exact_query(any_data, "SELECT count(*) FROM orders_raw")
    unpivot_sql = "orders_raw UNPIVOT (value FOR name IN (customer_id, product_id, shipping_city, order_date))"
    exact_counts = dict(
        run_exact_query(
            any_data, f"SELECT (name, value), count(*) FROM {unpivot_sql} GROUP BY 1"
        )
    )
    approx_counts = {
        row[:2]: row.approx_rows
        for row in estimates.approx_heavy_keys(spark, any_data).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total
