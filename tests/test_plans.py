"""Test that queries produce physical plans that scale on a cluster."""

import re

import pytest

from tillhouse.feeds import ORDERS
from tillhouse.plans import file_checks, gold
from tillhouse.queries import history, inputs, reports
from tillhouse.queries.inputs import typed_customers, typed_orders
from tillhouse.session import create_literal_df
from tillhouse.sources.csv_lines import (
    HASH_AGG_FALLBACK_SETTING,
    SOURCE_FILE_COLUMN,
    CsvBatch,
)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_daily_revenue_pushes_down_filters_prunes_columns_and_parses_once(
    spark, recorded_data, plan
):
    plan_text = plan(gold.daily_revenue(typed_orders(spark, recorded_data)))
    assert "PushedFilters: [In(order_status, [completed,shipped])]" in plan_text
    scanned_columns = re.findall(
        r"(\w+):string", re.search("ReadSchema: .*", plan_text)[0]
    )
    assert set(ORDERS.columns) - set(scanned_columns) == {"customer_id", "product_id"}
    assert plan_text.count("try_cast(quantity") == 1
    assert count_plan_nodes(plan_text, "Exchange") == 1


def test_customer_360_uses_one_shuffle_and_no_join(spark, recorded_data, plan):
    plan_text = plan(
        gold.customer_360(
            typed_orders(spark, recorded_data), typed_customers(spark, recorded_data)
        )
    )
    assert count_plan_nodes(plan_text, "Exchange") == 1 and "Join" not in plan_text


def test_history_without_hot_keys_uses_one_shuffle_and_one_sort(
    spark, recorded_data, plan
):
    plan_text = plan(inputs.history(spark, recorded_data).versions)
    assert (
        count_plan_nodes(plan_text, "Exchange")
        == count_plan_nodes(plan_text, "Sort")
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, recorded_data, plan):
    assert re.search(
        r"rank\(.*\), 3, Partial",
        plan(reports.top_products_by_city_month(spark, recorded_data)),
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.product_abc_classes,
        reports.customer_rfm_scores,
        reports.bestseller_also_bought,
        reports.segment_migration,
        history.orders_with_customer_version,
    ],
)
def test_rankings_and_joins_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, recorded_data, plan, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python",
        plan(query(spark, recorded_data)),
    )


def test_schema_inference_splits_lines_and_counts_values_in_same_stage(
    spark, configure
):
    configure(HASH_AGG_FALLBACK_SETTING, 128)
    schema = f"feed string, {SOURCE_FILE_COLUMN} string, written_at bigint, split_start bigint, line string"
    lines = create_literal_df(
        spark,
        [("orders", "a.csv", 0, 0, line) for line in ("a,b", "1,", "2,FALSE")],
        schema,
    )
    batch = CsvBatch(lines)
    counts = file_checks._count_value_kinds(batch, batch.headers())
    actual = {(row.column_name, row.kind): row.value_count for row in counts.collect()}
    assert actual == {
        ("a", None): None,
        ("a", "bigint"): 2,
        ("b", None): None,
        ("b", "boolean"): 1,
    }
    assert re.search(
        r"Union.*partial_count\(value",
        counts._jdf.queryExecution().executedPlan().toString(),
        re.DOTALL,
    )
