"""Test that every query with reference SQL matches DuckDB's result on recorded, edge-case and empty data."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import CLUSTER_LIKE_SETTINGS, DATA_SETS
from tillhouse.queries import find_queries

QUERIES = find_queries()
EXPECTED_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=DATA_SETS)
def comparisons(request, spark):
    """Submit the selected comparisons for one dataset. They run concurrently, as small jobs mostly wait."""
    session = spark.newSession()
    data_dir = request.getfixturevalue(f"{request.param}_data")
    if request.param == "odd":
        for key, value in CLUSTER_LIKE_SETTINGS.items():
            session.conf.set(key, value)

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](session, data_dir), EXPECTED_SQL[name], data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case["name"]: pool.submit(compare, case["name"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
