"""Test that every report and model runs on the job's persisted tables after the warehouse is reopened."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.compare import rows
from tillhouse.plans import job
from tillhouse.publishing import REPORTS, publish_report
from tillhouse.queries.inputs import land_all_feeds
from tillhouse.sources.dataset import read_files
from tillhouse.sources.warehouse import Warehouse

RUN_DATE = date(2025, 10, 1)

# Both train and persist the repurchase model, so they must not run concurrently.
SEQUENTIAL_MODELS = ("repurchase", "spend_forecast")


@pytest.fixture(scope="module")
def landing(spark, recorded_data):
    """Write the recorded files to their landing folders, setting each file's mtime to its landing time."""
    folders = land_all_feeds(spark, recorded_data)
    for feed, folder in folders.items():
        for file_id, landed_at in rows(
            read_files(spark, recorded_data, feed), "file_id", "landed_at"
        ):
            os.utime(
                f"{folder.removeprefix('file:')}/{file_id}.csv",
                (landed_at.timestamp(),) * 2,
            )
    return folders


@pytest.fixture(scope="module")
def published(spark, landing):
    """Publish every report and return the futures by name. Reports run concurrently, as small jobs mostly wait."""
    job_warehouse = Warehouse.private(spark)
    job.run(landing, job_warehouse, RUN_DATE, legacy=True)
    warehouse = Warehouse.private(spark, job_warehouse.folder.uri)
    with ThreadPoolExecutor(3) as pool, ThreadPoolExecutor(1) as serial_pool:
        return {
            name: (serial_pool if name in SEQUENTIAL_MODELS else pool).submit(
                publish_report, warehouse, name, RUN_DATE
            )
            for name in REPORTS
        }


@pytest.mark.parametrize("name", REPORTS)
def test_published_report_is_not_empty(published, name):
    table = published[name].result()
    assert table.name.endswith(f"reports.{name}")
    assert not table.read().isEmpty()


def test_stored_revenue_reconciles_with_bronze(published):
    months = rows(
        published["reconciliation"].result().read(),
        "gold_revenue",
        "sales_amount",
        "invalid_amount",
    )
    assert [gold for gold, *_ in months] == pytest.approx(
        [sales + invalid for _, sales, invalid in months]
    )


def test_stored_history_passes_integrity_checks(published):
    assert published["history_integrity"].result().read().filter("is_fault").isEmpty()
