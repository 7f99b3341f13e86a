"""Tests that derived tables process each batch once and fully refresh after a source rebuild or definition change."""

import dataclasses

import pytest

from tests.compare import snapshot_data_files, rows
from tillhouse.operators.increments import Backlog, Totals
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import BATCH_COLUMN

SCHEMA = "key string, amount int"
TOTALS = Totals(
    ("key",),
    "amount IS DISTINCT FROM 0",
    sums={"total": "amount", "rows": "1"},
    maxima={"top": "amount"},
)


@pytest.fixture
def load(spark, warehouse):
    """Provide a function that appends a batch to the source table and returns the table."""

    def add_batch(*records: tuple, seal: bool = True):
        table = warehouse.table("silver.amounts").ensure(
            f"{SCHEMA}, {BATCH_COLUMN} bigint", "Amounts", [BATCH_COLUMN]
        )
        table.append_batch(
            create_literal_df(spark, records, SCHEMA), table.sealed_batch + 1
        )
        if seal:
            table.seal(table.last_batch())
        return table

    return add_batch


@pytest.fixture
def totals(warehouse):
    return warehouse.table("gold.totals")


def test_new_batches_are_aggregated_exactly_once(load, totals):
    TOTALS.keep(load(("a", 5), (None, 1), ("unknown", None)), totals, "Totals")
    load(("a", 2), ("skipped", 0))
    source = load((None, 3))
    assert rows(Backlog(source, totals, repr(TOTALS)).rows(), BATCH_COLUMN) == [
        (1,),
        (1,),
        (2,),
    ]
    expected = [(None, 4, 2, 3), ("a", 7, 2, 5), ("unknown", None, 1, None)]
    assert (
        rows(TOTALS.keep(source, totals, "Totals").read())
        == rows(TOTALS.of(source.read()))
        == expected
    )
    files_before = snapshot_data_files(totals.warehouse.folder.uri)
    TOTALS.keep(source, totals, "Totals")
    assert snapshot_data_files(totals.warehouse.folder.uri) == files_before


def test_uncommitted_batch_is_not_aggregated_or_streamed(load, totals):
    load(("a", 1))
    source = load(("a", 100), seal=False)
    assert rows(TOTALS.keep(source, totals, "Totals").read(), "total") == [(1,)]
    with pytest.raises(RuntimeError, match="interrupted"):
        source.read_stream()
    assert rows(TOTALS.keep(load(("a", 10)), totals, "Totals").read(), "total") == [
        (11,)
    ]


def test_totals_are_recomputed_after_definition_change_or_source_rebuild(load, totals):
    source = load(("a", 1), ("a", 2))
    TOTALS.keep(source, totals, "Totals")
    large_only = dataclasses.replace(TOTALS, condition="amount > 1")
    assert rows(large_only.keep(source, totals, "Totals").read(), "total") == [(2,)]
    source.drop()
    assert rows(large_only.keep(load(("a", 7)), totals, "Totals").read(), "total") == [
        (7,)
    ]
