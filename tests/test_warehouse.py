"""Tests for atomic table publishing, discovery from a new session, and deleting only files this process created."""

from types import SimpleNamespace

import pytest

from tests.compare import snapshot_data_files, rows
from tillhouse.scratch import SHARED_FOLDER_SETTING, get_shared_folder, stage
from tillhouse.sources.warehouse import BATCH_COLUMN, Warehouse

NAME = "gold.numbers"


def reopen(warehouse: Warehouse) -> Warehouse:
    return Warehouse.private(warehouse.spark, warehouse.folder.uri)


def test_replace_overwrites_rows_and_keeps_name_and_comment(spark, warehouse):
    table = warehouse.table(NAME)
    for start in (0, 10, 20):
        table.replace(spark.range(start, start + 2), "The shop's numbers")
        assert rows(spark.sql(f"SELECT * FROM {table.name}")) == [
            (start,),
            (start + 1,),
        ]
    assert spark.catalog.getTable(table.name).description == "The shop's numbers"
    table.replace(table.read().selectExpr("string(id) AS text"), "Now as text")
    assert rows(table.read(), "text") == [("20",), ("21",)]


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(NAME).replace(spark.range(1), "Numbers")
    with pytest.raises(Exception, match="too large"):
        table.replace(
            spark.range(100).filter("assert_true(id < 99, 'too large') IS NULL"),
            "Numbers",
        )
    assert rows(table.read()) == rows(reopen(warehouse).table(NAME).read()) == [(0,)]


def test_new_catalog_recovers_tables_partitions_views_and_properties(spark, warehouse):
    table = warehouse.table(NAME).ensure(
        f"id bigint, {BATCH_COLUMN} bigint", "Numbers", [BATCH_COLUMN], colour="red"
    )
    for batch_id, last_id in ((0, 2), (1, 9), (1, 3)):
        table.append_batch(spark.range(last_id - 1, last_id + 1), batch_id)
    table.expose("gold.even_numbers", "id % 2 = 0", "Even numbers")
    reopened = reopen(warehouse)
    (attached_table,) = reopened.attach_all()
    assert (attached_table.properties, attached_table.last_batch()) == (
        {"colour": "red"},
        1,
    )
    assert rows(reopened.read("gold.even_numbers")) == [(2,), (2,)]


def test_view_resolves_by_name_and_is_dropped_with_its_table(spark, warehouse):
    warehouse.table(NAME).replace(spark.range(3), "Numbers").expose(
        "gold.odd_numbers", "id % 2 = 1", "Odd numbers"
    )
    assert rows(reopen(warehouse).read("gold.odd_numbers")) == [(1,)]
    warehouse.find("gold.odd_numbers").drop()
    for name in (NAME, "gold.odd_numbers"):
        with pytest.raises(LookupError, match=name):
            warehouse.read(name)


def test_drop_deletes_files_created_by_current_process(spark, warehouse):
    source_table = warehouse.table("bronze.numbers").replace(spark.range(1), "Numbers")
    table = warehouse.table(NAME).replace(source_table.read(), "Numbers")
    location = table.location
    table = reopen(warehouse).table(NAME)
    table.drop()
    table.drop()
    assert not (
        snapshot_data_files(location)
        or spark.catalog.tableExists(table.name)
        or reopen(warehouse).table(NAME).exists
    )
    assert rows(source_table.read()) == [(0,)]


def test_drop_keeps_but_no_longer_reads_files_from_earlier_process(
    spark, warehouse, caplog, restart
):
    location = warehouse.table(NAME).replace(spark.range(1), "Numbers").location
    restart()
    table = reopen(warehouse).table(NAME)
    table.drop()
    assert snapshot_data_files(location)
    assert "Nothing reads" in caplog.text
    assert rows(table.ensure("id bigint", "Numbers").read()) == []


def test_replace_rejects_table_owned_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.table(NAME).replace(spark.range(1), "Numbers")
    with pytest.raises(ValueError, match="already names a table"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.schema_prefix).table(
            NAME
        ).replace(spark.range(2), "")
    assert rows(warehouse.read(NAME)) == [(0,)]


@pytest.mark.parametrize("name", ["numbers", "gold.../numbers", "gold.a b"])
def test_rejects_names_not_in_layer_dot_table_format(warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.table(name)


def test_stage_writes_to_configured_shared_folder(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    get_shared_folder(spark)
    configure(SHARED_FOLDER_SETTING, str(tmp_path))
    assert rows(stage(spark.range(2))) == [(0,), (1,)]
    assert snapshot_data_files(tmp_path)


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
