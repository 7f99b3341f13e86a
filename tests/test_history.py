"""Tests that customer history depends only on the set of CDC events, not their order, batching or redelivery."""

import random
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import raw
from tests.compare import snapshot_data_files, rows
from tillhouse.feeds import CHANGES, CUSTOMERS, ORDERS
from tillhouse.operators.history import END, START_AT, CdcConfig, History
from tillhouse.plans import silver, validation
from tillhouse.plans.customer_history import (
    StoredHistory,
    changes_to_events,
    build_customer_history,
    update_current_customers,
)
from tillhouse.session import create_literal_df

SIGNUP = datetime(2022, 1, 1)


def june(day: int) -> datetime:
    return datetime(2025, 6, day)


def make_changes_df(spark, *changes: tuple):
    """Build a raw CDC DataFrame from (customer_id, timestamp, operation, tier) tuples."""
    columns = ("customer_id", "cdc_timestamp", "operation", "tier")
    return raw(
        spark,
        CHANGES,
        *(
            dict(zip(columns, (customer_id, str(timestamp), *rest)))
            for customer_id, timestamp, *rest in changes
        ),
    )


def make_snapshot_df(spark, *ids: str):
    return silver.clean_customers(
        raw(spark, CUSTOMERS, *({"customer_id": customer_id} for customer_id in ids))
    )


def test_merge_handles_late_arriving_changes_ties_and_deletes(spark, warehouse):
    history = StoredHistory(warehouse)
    history.load_snapshot_once(
        make_snapshot_df(spark, "late", "returns", "stays gone", "quiet")
    )
    first_batch = [
        ("late", june(3), "UPDATE", "elite"),
        ("returns", june(2), "DELETE", None),
        ("stays gone", june(2), "DELETE", None),
        ("tied", june(1), "UPDATE", "plus"),
        ("unknown", june(4), "DELETE", None),
    ]
    second_batch = [
        ("late", june(1), "UPDATE", "plus"),
        ("late", june(3), "UPDATE", "elite"),
        ("returns", june(5), "INSERT", "plus"),
        ("stays gone", june(1), "UPDATE", "plus"),
        ("tied", june(1), "DELETE", None),
        ("unknown", june(1), "UPSERT", "plus"),
    ]
    for batch in (first_batch, second_batch):
        history.merge(changes_to_events(make_changes_df(spark, *batch)))
    assert rows(history.read().versions, "customer_id", START_AT, END, "tier") == [
        ("late", SIGNUP, june(1), "BASIC"),
        ("late", june(1), june(3), "plus"),
        ("late", june(3), None, "elite"),
        ("quiet", SIGNUP, None, "BASIC"),
        ("returns", SIGNUP, june(2), "BASIC"),
        ("returns", june(5), None, "plus"),
        ("stays gone", SIGNUP, june(1), "BASIC"),
        ("stays gone", june(1), june(2), "plus"),
        ("unknown", june(1), june(4), "plus"),
    ]
    assert [
        row.tier for row in validation.versions_of(warehouse, "late").collect()
    ] == ["BASIC", "plus", "elite"]
    assert validation.versions_of(warehouse, "' OR true --").isEmpty()


@pytest.mark.parametrize("seed", [1, 2])
def test_batched_merges_match_applying_changes_sequentially(
    spark, warehouse, as_on_a_cluster, seed
):
    rng = random.Random(seed)
    operations = ["INSERT", "UPDATE", "DELETE"]
    changes = [
        (
            rng.choice(["guest", f"C{rng.randrange(25)}"]),
            june(1) + timedelta(minutes=20 * rng.randrange(40)),
            rng.choice(operations),
            rng.choice(["basic", "plus"]),
        )
        for _ in range(150)
    ]
    expected = []
    for customer_id, timestamp, operation, tier in sorted(
        changes, key=lambda c: (c[0], c[1], operations.index(c[2]), c[3])
    ):
        if expected and expected[-1][0] == customer_id and expected[-1][2] is None:
            _, start, _, old_tier = expected.pop()
            expected += (
                [(customer_id, start, timestamp, old_tier)] if start < timestamp else []
            )
        expected += (
            [(customer_id, timestamp, None, tier)] if operation != "DELETE" else []
        )

    history = StoredHistory(warehouse)
    for batch in (changes[:70], changes[50:], rng.sample(changes, 3)):
        events_df = changes_to_events(make_changes_df(spark, *batch))
        history.merge(events_df)
        current_df = update_current_customers(warehouse, events_df)
    assert (
        rows(history.read().versions, "customer_id", START_AT, END, "tier") == expected
    )
    assert rows(current_df, "customer_id", "tier") == [
        (customer_id, tier) for customer_id, _, end, tier in expected if end is None
    ]


def test_snapshot_is_loaded_once_and_invalid_events_are_counted(spark, warehouse):
    assert StoredHistory(warehouse).load_snapshot_once(
        make_snapshot_df(spark, "C1", None)
    )
    assert not StoredHistory(warehouse).load_snapshot_once(
        make_snapshot_df(spark, "C2")
    )
    assert rows(StoredHistory(warehouse).read().versions, "customer_id") == [("C1",)]
    assert rows(warehouse.read(silver.QUALITY_LOG), "rule", "passed", "failed") == [
        ("change_time_is_readable", 2, 0),
        ("customer_id_is_not_null", 1, 1),
    ]


@pytest.mark.parametrize("is_later_process", [False, True])
def test_redaction_removes_deleted_customer_pii_from_data_files(
    spark, warehouse, restart, is_later_process
):
    def read_pii_from_disk() -> set[tuple]:
        files = snapshot_data_files(f"{warehouse.folder.uri}/silver")
        records = [
            row for path, _ in files for row in pq.ParquetFile(path).read().to_pylist()
        ]
        return {
            (row["customer_id"], row["customer_name"], row["email"]) for row in records
        }

    history = StoredHistory(warehouse, as_table=is_later_process)
    history.load_snapshot_once(make_snapshot_df(spark, "gone", "back"))
    tied_updates = [
        ("gone", june(1), "UPDATE", "plus"),
        ("gone", june(1), "UPDATE", "basic"),
    ]
    deletes = [
        ("gone", june(3), "DELETE"),
        ("back", june(1), "DELETE"),
        ("back", june(2), "INSERT"),
    ]
    history.merge(changes_to_events(make_changes_df(spark, *tied_updates, *deletes)))
    history.read()
    if is_later_process:
        restart()
    history.redact_deleted()
    files = snapshot_data_files(warehouse.folder.uri)
    expected_pii = {("gone", None, None), ("back", "Ren Okafor", "ren@shop.example")}
    history.redact_deleted()
    assert (
        read_pii_from_disk() == expected_pii
        and snapshot_data_files(warehouse.folder.uri) == files
    )

    history.merge(
        changes_to_events(
            make_changes_df(spark, tied_updates[1], ("gone", june(2), "UPDATE", "late"))
        )
    )
    deleted_customer_df = history.read().versions.filter("customer_id = 'gone'")
    assert rows(deleted_customer_df, START_AT, "tier", "redacted")[1:] == [
        (june(1), "plus", True),
        (june(2), "late", True),
    ]
    assert read_pii_from_disk() == expected_pii
    history.merge(
        changes_to_events(
            make_changes_df(spark, tied_updates[0], ("gone", june(9), "INSERT", "new"))
        )
    )
    assert rows(history.versions_of("gone"), "customer_name") == [(None,)] * 3 + [
        ("Ren Okafor",)
    ]


def test_customer_lookup_uses_partition_pruning(spark, warehouse):
    StoredHistory(warehouse).load_snapshot_once(
        make_snapshot_df(spark, *(f"CUST-{i:04}" for i in range(40)))
    )
    StoredHistory(warehouse).merge(
        changes_to_events(
            make_changes_df(spark, ("CUST-0007", june(1), "UPDATE", "plus"))
        )
    )
    versions_df = validation.versions_of(warehouse, "CUST-0007")
    scans = re.findall(
        r"PartitionFilters: \[.*",
        versions_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert len(scans) == 2 and all(
        re.search(r"\(_part#\d+ = \d+\)", scan) for scan in scans
    )
    assert [version.tier for version in versions_df.collect()] == ["BASIC", "plus"]


def test_point_in_time_join_uses_version_valid_at_end_of_order_date(spark):
    history = build_customer_history(
        make_snapshot_df(spark, "C1"),
        make_changes_df(
            spark,
            ("C1", "2025-06-02 23:59:59", "UPDATE", "plus"),
            ("C1", "2025-06-04 00:00:00", "DELETE", None),
            ("C1", "2025-06-05 10:00:00", "INSERT", "premier"),
            ("C1", "2025-06-05 11:00:00", "UPDATE", "elite"),
        ),
    )
    order_dates = [None, *(f"2025-06-0{day}" for day in range(1, 6))]
    orders_df = silver.clean_orders(
        raw(spark, ORDERS, *({"order_date": order_date} for order_date in order_dates))
    )
    joined_rows = rows(
        history.attach_to(orders_df, "order_date", ["tier"]),
        "order_date",
        "then.tier",
        "now.tier",
    )
    assert [tier for _, tier, _ in joined_rows] == [
        None,
        "BASIC",
        "plus",
        "plus",
        None,
        "elite",
    ]
    assert {tier for *_, tier in joined_rows} == {"elite"}
    assert history.as_of(date(2025, 6, 4)).isEmpty()
    assert rows(history.as_of(datetime(2025, 6, 5, 10)), "tier") == [("premier",)]


def test_history_supports_arbitrary_schema(spark):
    prices = [
        ("north", 1, june(1), 5),
        ("north", 1, june(1), 6),
        ("north", 1, june(3), None),
        ("south", 1, june(2), 7),
    ]
    events_df = create_literal_df(
        spark, prices, f"shop string, item int, {START_AT} timestamp_ntz, price int"
    )
    history = CdcConfig(
        keys=("shop", "item"), deletes="price IS NULL", precedence=("price",)
    ).history(events_df)
    assert rows(history.versions) == [
        ("north", 1, june(1), 6, june(3)),
        ("south", 1, june(2), 7, None),
    ]


def test_integrity_check_detects_overlapping_and_zero_length_versions(spark):
    periods = [
        (1, june(1), None),
        (1, june(2), june(3)),
        (1, june(3), None),
        (2, june(2), june(2)),
    ]
    versions_df = create_literal_df(
        spark, periods, f"id int, {START_AT} timestamp_ntz, {END} timestamp_ntz"
    )
    findings_df = History(versions_df, ["id"]).integrity()
    assert rows(findings_df) == [
        ("first", 1, 1, False),
        ("never_in_force", 1, 1, True),
        ("overlaps_earlier", 2, 1, True),
    ]
