"""Tests for exactly-once CSV ingestion into bronze and column mapping. The malformed lines are synthetic."""

import gzip
import os
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.builders import Interrupted, interrupt, write_landing_file
from tests.compare import rows
from tillhouse.feeds import Feed
from tillhouse.plans import bronze, file_checks
from tillhouse.session import create_literal_df
from tillhouse.sources.csv_lines import CsvBatch, stream_lines
from tillhouse.sources.replay import land_files
from tillhouse.streaming.runner import catch_up

FEED = Feed("parts", "parts_raw", "part_files", ("id", "name"))


@pytest.fixture
def folder(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


def stored(warehouse, *columns: str) -> list[tuple]:
    return rows(warehouse.read(FEED.bronze_table), *(columns or FEED.columns))


def test_columns_are_mapped_by_header_per_file(warehouse, folder):
    write_landing_file(folder, "plain.csv", "id,name\n1,bolt\n\nid,name\n")
    write_landing_file(
        folder, "reordered (2).csv", 'name,other,id\r\n"nut, large",x,2\r\nwasher'
    )
    write_landing_file(folder, "narrow.csv", "id,Name\n3,pin,surplus\n")
    write_landing_file(folder, "header only.csv", "id,name\n")
    write_landing_file(folder, "empty.csv", "")
    write_landing_file(folder, "packed.csv.gz", "").write_bytes(
        gzip.compress(b"name,id\ncog,4\n")
    )
    assert bronze.ingest(warehouse, FEED, folder) == 6
    assert stored(warehouse) == [
        (None, "washer"),
        ("1", "bolt"),
        ("2", "nut, large"),
        ("3", None),
        ("4", "cog"),
        ("id", "name"),
    ]


@pytest.mark.parametrize("name", ["b [2].csv", "{b}.csv", "b?.csv", "b\\.csv"])
def test_file_name_with_glob_characters_is_rejected_until_renamed(
    warehouse, folder, name
):
    write_landing_file(folder, "a.csv", "id\n1\n")
    invalid_path = write_landing_file(folder, name, "id\n2\n")
    with pytest.raises(ValueError, match="wildcard"):
        bronze.ingest(warehouse, FEED, folder)
    invalid_path.rename(invalid_path.with_name("b.csv"))
    assert bronze.ingest(warehouse, FEED, folder) == 2


def test_each_file_is_ingested_once_regardless_of_age(warehouse, folder, configure):
    configure("spark.sql.session.timeZone", "UTC")
    assert bronze.ingest(warehouse, FEED, folder) == 0
    write_landing_file(folder, "a.csv", "id\n1\n")
    assert bronze.ingest(warehouse, FEED, folder) == 1
    old_mtime = datetime(2020, 5, 17, 8, tzinfo=UTC)
    os.utime(
        write_landing_file(folder, "b.csv", "id\n1\n"),
        (old_mtime.timestamp(), old_mtime.timestamp()),
    )
    assert bronze.ingest(warehouse, FEED, folder) == 1
    assert bronze.ingest(warehouse, FEED, folder) == 0
    assert stored(warehouse, "id") == [("1",), ("1",)]
    assert stored(warehouse, "landed_at")[0] == (old_mtime.replace(tzinfo=None),)


def test_written_but_uncommitted_batch_is_not_duplicated(warehouse, folder):
    write_landing_file(folder, "a.csv", "id\n1\n")
    write_landing_file(folder, "b.csv", "id\n2\n")
    with pytest.raises(Interrupted):
        bronze.ingest(warehouse, FEED, folder, files_per_batch=1, on_written=interrupt)
    assert len(stored(warehouse)) == 1
    with pytest.raises(RuntimeError, match="interrupted"):
        warehouse.table(FEED.bronze_table).read_stream()
    bronze.ingest(warehouse, FEED, folder, files_per_batch=1)
    assert stored(warehouse, "id") == [("1",), ("2",)]


def test_large_file_splits_preserve_header_and_line_numbers(
    warehouse, folder, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4_096)
    lines = [
        "name,id",
        *(f"part {n},{n}" + ",surplus" * (n % 500 == 0) for n in range(2, 2_001)),
    ]
    write_landing_file(folder, "large.csv", "\r\n".join(lines))
    bronze.ingest(warehouse, FEED, folder)
    assert stored(warehouse) == sorted((str(n), f"part {n}") for n in range(2, 2_001))
    bad_lines_df = file_checks.quarantine_bad_lines(warehouse, {FEED: folder}).read()
    assert rows(bad_lines_df, "line_no", "line") == [
        (n, lines[n - 1]) for n in (500, 1_000, 1_500, 2_000)
    ]
    assert rows(
        warehouse.read(file_checks.LINE_COUNTS_TABLE), "good_lines", "bad_lines"
    ) == [(1_995, 4)]


def test_header_detection_skips_blank_splits_without_sorting(
    spark, folder, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 4_096)
    write_landing_file(
        folder, "late.csv", "\n" * 10_000 + "name,id\n" + "bolt,1\n" * 2_000
    )
    headers, plans = [], []

    def inspect_batch(lines_df, batch_id):
        batch = CsvBatch(lines_df)
        headers.extend(row.header for row in batch.headers().collect())
        plans.extend(
            df._jdf.queryExecution().executedPlan().toString()
            for df in (batch.headers(), batch.splits())
        )

    catch_up(
        stream_lines(spark, {FEED: folder}), str(tmp_path / "progress"), inspect_batch
    )
    assert headers == [["name", "id"]]
    assert not any("Sort" in plan for plan in plans)


def test_large_files_are_balanced_across_tasks_without_changing_session_config(
    spark, warehouse, folder
):
    for index in range(32):
        write_landing_file(
            folder,
            f"{index}.csv",
            "id,name\n" + "1,a part with a long name\n" * (20_000 if index < 4 else 1),
        )
    original_conf = spark.conf.getAll
    total_rows = bronze.ingest(warehouse, FEED, folder)
    rows_per_task = rows(
        warehouse.read(FEED.bronze_table).groupBy("_metadata.file_path").count(),
        "count",
    )
    assert max(rows_per_task)[0] <= 1.5 * total_rows / min(
        spark.sparkContext.defaultParallelism, 4
    )
    assert spark.conf.getAll == original_conf


def test_ingestion_is_listed_in_active_streams_of_caller_session(
    spark, warehouse, folder
):
    write_landing_file(folder, "a.csv", "id\n1\n")
    active_queries = []
    bronze.ingest(
        warehouse,
        FEED,
        folder,
        on_written=lambda: active_queries.extend(spark.streams.active),
    )
    assert len(active_queries) == 1


def test_schema_evolution_adds_new_columns(warehouse, folder):
    write_landing_file(folder, "a.csv", "id,name\n1,bolt\n")
    bronze.ingest(warehouse, FEED, folder, evolve=True)
    new_columns = ["colour", "ID", "unit price (net)", "landed_at", "_batch"]
    write_landing_file(
        folder, "b.csv", f"id,{','.join(new_columns)}\n2,red,two,9.99,noon,7\n"
    )
    bronze.ingest(warehouse, FEED, folder, evolve=True)
    assert stored(
        warehouse,
        "id",
        "name",
        *(bronze.to_column_name(name, FEED) for name in new_columns),
    ) == [
        ("1", "bolt", None, None, None, None, None),
        ("2", None, "red", "two", "9.99", "noon", "7"),
    ]


def test_headerless_file_is_quarantined_without_blocking_other_files(warehouse, folder):
    write_landing_file(
        folder, "a.csv", ",".join(map(str, range(bronze.MOST_COLUMNS + 1))) + "\n1\n"
    )
    write_landing_file(folder, "b.csv", "id\n2\n")
    assert bronze.ingest(warehouse, FEED, folder, evolve=True) == 1
    ((path, _),) = rows(bronze.get_quarantined_files_table(warehouse, FEED).read())
    assert path.endswith("/a.csv") and stored(warehouse) == [("2", None)]


@pytest.mark.parametrize("infer", [False, True])
@pytest.mark.parametrize("fault", ["one long line", "shorter lines", "no header"])
def test_valid_file_evolves_schema_when_batched_with_malformed_files(
    warehouse, folder, fault, infer
):
    def build_csv_with_cr_endings(ids: range) -> str:
        return "\r".join(["id,name", *(f"{n},part {n}" for n in ids)])

    id_ranges = [range(start, bronze.MOST_COLUMNS + 1, 3) for start in range(3)]
    malformed = {
        "one long line": [build_csv_with_cr_endings(range(bronze.MOST_COLUMNS))],
        "shorter lines": [build_csv_with_cr_endings(ids) for ids in id_ranges],
        "no header": ["," + ",".join(map(str, ids)) + "\n1\n" for ids in id_ranges],
    }[fault]
    bad_files = [
        write_landing_file(folder, f"bad{index}.csv", text).name
        for index, text in enumerate(malformed)
    ]
    write_landing_file(folder, "sound.csv", "id,coupon_code\nA1,SPRING\n")
    if infer:
        file_checks.infer_schemas(warehouse, {FEED: folder})
    get_types = partial(file_checks.inferred_types, warehouse, FEED) if infer else None
    assert bronze.ingest(warehouse, FEED, folder, evolve=True, types_of=get_types) == 1
    assert stored(warehouse, "id", "coupon_code") == [("A1", "SPRING")]
    assert [
        Path(path).name
        for path, _ in rows(bronze.get_quarantined_files_table(warehouse, FEED).read())
    ] == bad_files


def test_columns_from_earlier_malformed_file_do_not_block_valid_files(
    warehouse, folder, monkeypatch
):
    monkeypatch.setattr(bronze, "MOST_COLUMNS", 4)
    write_landing_file(folder, "a.csv", "7,bolt\n")
    bronze.ingest(warehouse, FEED, folder, evolve=True)
    write_landing_file(folder, "b.csv", "id,coupon_code\nA1,SPRING\n")
    assert bronze.ingest(warehouse, FEED, folder, evolve=True) == 1
    assert stored(warehouse, "id", "coupon_code") == [("A1", "SPRING")]


def test_inferred_types_widen_with_new_files_and_can_be_applied(warehouse, folder):
    def infer_column_types() -> list[tuple]:
        schemas_df = file_checks.infer_schemas(warehouse, {FEED: folder}).read()
        return rows(
            schemas_df, "column_name", "file_count", "inferred_type", "usual_type"
        )

    write_landing_file(folder, "a.csv", "id,name\n1,2025-01-01\n2,2025-01-02\n")
    assert infer_column_types() == [
        ("id", 1, "bigint", "bigint"),
        ("name", 1, "date", "date"),
    ]
    write_landing_file(folder, "b.csv", "name,id\n2025-01-03 10:00:00,2.5\n")
    assert infer_column_types() == [
        ("id", 2, "double", "bigint"),
        ("name", 2, "timestamp", "date"),
    ]
    bronze.ingest(
        warehouse,
        FEED,
        folder,
        types_of=partial(file_checks.inferred_types, warehouse, FEED),
    )
    assert stored(warehouse)[-1] == (2.5, datetime(2025, 1, 3, 10))


def test_land_files_preserves_bytes_and_is_idempotent(spark, folder):
    contents = {-1: "", 0: "id\r\n1", 7: "id,name\n2,Zoë\n\n", 8: "x" * 3_000_000}
    for _ in range(2):
        land_files(
            create_literal_df(
                spark, contents.items(), "file_id bigint, content string"
            ),
            folder,
        )
    landed_files = {
        path.name: path.read_bytes().decode() for path in Path(folder).iterdir()
    }
    assert landed_files == {
        f"{file_id}.csv": text for file_id, text in contents.items()
    }
