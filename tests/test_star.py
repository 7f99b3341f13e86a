"""Tests that facts reference stable surrogate keys and are re-keyed when customer changes arrive late."""

from datetime import date, datetime

import pytest

from tests.builders import raw
from tests.compare import assert_matches_sql, snapshot_data_files, rows
from tillhouse.feeds import CHANGES, CUSTOMERS, ORDERS
from tillhouse.operators.history import START_AT
from tillhouse.plans import silver, star
from tillhouse.plans.customer_history import StoredHistory, changes_to_events
from tillhouse.queries.history import SALES_STAR_FACTS_SQL, sales_star_load
from tillhouse.sources.replay import append_bronze_batches


def test_late_changes_rekey_only_affected_facts(spark, warehouse):
    batches_by_feed = {
        ORDERS: [
            [{"order_date": f"2025-0{month}-15"} for month in (3, 5, 7)],
            [{"product_id": None}],
        ],
        CUSTOMERS: [[{}], []],
        CHANGES: [
            [{}],
            [{"cdc_timestamp": "2025-05-15 23:59:59"}, {"operation": "DELETE"}],
        ],
    }
    dfs_by_feed = {
        feed: [raw(spark, feed, *batch) for batch in batches]
        for feed, batches in batches_by_feed.items()
    }
    keys = []
    for tables in zip(
        *(
            append_bronze_batches(warehouse, feed, dfs)
            for feed, dfs in dfs_by_feed.items()
        )
    ):
        facts = star.update_sales_star(*tables)
        keys.append(
            dict(
                rows(
                    warehouse.read(star.CUSTOMER_VERSIONS_TABLE),
                    START_AT,
                    "customer_key",
                )
            )
        )
    signup_key = keys[0][datetime(2022, 1, 1)]
    late_key = keys[1][datetime(2025, 5, 15, 23, 59, 59)]
    assert late_key > max(keys[0].values()) and keys[1].keys() & keys[0].keys() == {
        None,
        datetime(2022, 1, 1),
    }
    assert rows(
        facts.selectExpr(
            "order_date", "product_key > 0", "customer_key", "repointed_by"
        )
    ) == [
        (date(2025, 3, 1), False, signup_key, None),
        (date(2025, 3, 15), True, signup_key, None),
        (date(2025, 5, 15), True, late_key, 1),
        (date(2025, 7, 15), True, star.UNKNOWN_KEY, 1),
    ]
    assert warehouse.read(star.FACT_LAYERS_TABLE).count() == 3 + 3

    files_before = snapshot_data_files(warehouse.folder.uri)
    sales_star = star.SalesStar(warehouse)
    sales_star.load(
        silver.clean_orders(dfs_by_feed[ORDERS][1]),
        changes_to_events(dfs_by_feed[CHANGES][1]),
        1,
    )
    assert snapshot_data_files(warehouse.folder.uri) == files_before
    products = warehouse.table(star.PRODUCTS_TABLE)
    products.rewrite(products.read().filter("product_key = 0"))
    with pytest.raises(RuntimeError, match="no dimension has"):
        sales_star.check_keys()


def test_load_writes_only_affected_customers_until_history_is_redacted(
    spark, warehouse
):
    def load(load_id, *changes):
        orders = silver.clean_orders(
            raw(spark, ORDERS, {"customer_id": "C3", "order_date": "2025-12-01"})
        )
        star.SalesStar(warehouse).load(
            orders, changes_to_events(raw(spark, CHANGES, *changes)), load_id
        )
        return warehouse.read(star.CUSTOMER_VERSIONS_TABLE)

    load(0, *({"customer_id": f"C{i}"} for i in range(1, 101)))
    # The first delete supersedes C1's only version; the second closes C2's version.
    delete = {"operation": "DELETE"}
    versions = load(
        1, delete, delete | {"customer_id": "C2", "cdc_timestamp": "2025-11-01"}
    )
    assert rows(versions, "customer_id") == [
        (None,),
        *sorted((f"C{i}",) for i in range(2, 101)),
    ]
    assert warehouse.read(star.CUSTOMER_LAYERS_TABLE).count() == 101 + 3

    StoredHistory(warehouse).redact_deleted()
    versions = load(2)
    assert rows(versions.filter("email IS NULL"), "customer_id") == [(None,), ("C2",)]
    buyer_keys = rows(versions.filter("customer_id = 'C3'"), "customer_key")
    assert rows(warehouse.read(star.FACTS_TABLE), "customer_key") == buyer_keys * 3


@pytest.mark.parametrize("any_data", ["odd", "empty"], indirect=True)
def test_facts_match_sql_and_surrogate_keys_are_one_to_one(spark, any_data):
    facts = sales_star_load(spark, any_data)
    assert_matches_sql(
        facts.drop("customer_key", "product_key"), SALES_STAR_FACTS_SQL, any_data
    )
    fact_rows = facts.collect()
    products = {(row.product_key, row.product_id) for row in fact_rows}
    versions = {
        (row.customer_key, row.version_start and (row.customer_id, row.version_start))
        for row in fact_rows
    }
    for members in (products, versions):
        assert (
            len(members)
            == len({key for key, _ in members})
            == len({member for _, member in members})
        )
        assert all(
            key >= 0 and (key == 0) == (member is None) for key, member in members
        )


def test_load_does_not_shuffle_unaffected_stored_facts(
    spark, warehouse, as_on_a_cluster, shuffled_rows
):
    def load(load_id, orders, *changes):
        orders_df = silver.clean_orders(raw(spark, ORDERS, *orders))
        star.SalesStar(warehouse).load(
            orders_df, changes_to_events(raw(spark, CHANGES, *changes)), load_id
        )

    march_order = {"order_date": "2025-03-01"}
    unmatched_orders = [
        {"customer_id": "C2", "order_date": f"2025-0{month}-15"} for month in (2, 4, 6)
    ]
    load(0, [march_order] * 1_000 + unmatched_orders, {"cdc_timestamp": "2025-01-01"})
    upsert = {"customer_id": "C2", "cdc_timestamp": "2025-04-01"}
    delete = {"customer_id": "C2", "cdc_timestamp": "2025-05-01", "operation": "DELETE"}
    assert (
        max(
            shuffled_rows(
                lambda: load(
                    1, [march_order], {"cdc_timestamp": "2025-11-01"}, upsert, delete
                )
            )
        )
        < 100
    )
    facts = warehouse.read(star.FACTS_TABLE)
    assert facts.count() == 1_004 and rows(
        facts.filter("repointed_by = 1"), "order_date"
    ) == [(date(2025, 4, 15),)]
