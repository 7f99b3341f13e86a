"""Tests that text round-trips through CSV export unchanged, using synthetic edge-case values."""

from itertools import product

import pytest

from tests.builders import raw
from tests.compare import snapshot_data_files, rows
from tillhouse.feeds import ORDERS
from tillhouse.plans import bronze
from tillhouse.session import create_literal_df
from tillhouse.sources.csv_export import csv_writer, read_csv

SCHEMA = "a string, b string"


def test_round_trip_preserves_edge_case_text(spark, tmp_path):
    alphabet = ['"', "\\", ",", "\n", "\r", " ", "x"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    texts += [None, "", "a", "007", "null", "#1", "\t", "Zoë\U0001f600", "y" * 100_000]
    records = [*((text, "b") for text in texts), *((None, text) for text in texts)]
    export_dir = str(tmp_path / "export")
    csv_writer(create_literal_df(spark, records, SCHEMA)).save(export_dir)
    expected_df = create_literal_df(
        spark, [(a or None, b or None) for a, b in records], SCHEMA
    )
    assert rows(read_csv(spark, export_dir, ["a", "b"])) == rows(expected_df)


def test_append_preserves_existing_files_and_overwrite_replaces_them(spark, tmp_path):
    def export(value: str, mode: str) -> set:
        csv_writer(create_literal_df(spark, [(value, None)], SCHEMA)).mode(mode).save(
            str(tmp_path)
        )
        return snapshot_data_files(tmp_path, "*.csv")

    initial_files = export("1", "append")
    files_after_append = export("2", "append")
    assert initial_files < files_after_append
    assert all(path.read_text().startswith("a,b\n") for path, _ in files_after_append)
    assert export("3", "overwrite").isdisjoint(files_after_append)
    assert rows(read_csv(spark, str(tmp_path), ["a", "b"])) == [("3", None)]


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_orders_appended_to_landing_dir_are_ingested_into_bronze_unchanged(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    cities = ['Aldwick, "Old Town"', " Évry ", None]
    orders_df = raw(
        spark, ORDERS, *({"shipping_city": city} for city in cities)
    ).select(*ORDERS.columns)
    for _ in range(2):
        csv_writer(orders_df).mode("append").save(landing_dir)
        assert bronze.ingest(warehouse, ORDERS, landing_dir) == len(cities)
    assert rows(warehouse.read(ORDERS.bronze_table), *ORDERS.columns) == rows(
        orders_df.union(orders_df)
    )
