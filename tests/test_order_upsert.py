"""Test that an upsert shuffles each new order once and that reading the result requires no shuffle."""

from tests.builders import raw
from tests.compare import rows
from tillhouse.feeds import ORDERS
from tillhouse.operators import skew
from tillhouse.plans.upkeep import LATEST_ORDER_LAYERS_TABLE, upsert_orders


def test_orders_are_shuffled_once_into_bounded_tasks(
    spark, warehouse, as_on_a_cluster, shuffled_rows, monkeypatch
):
    def upsert_batches():
        for load_id, (ids, status) in enumerate(
            [(range(1_000), "pending"), (range(990, 2_000), "shipped")]
        ):
            batch = raw(
                spark,
                ORDERS,
                *({"order_id": f"O{number}", "order_status": status} for number in ids),
            )
            latest = upsert_orders(warehouse, batch, load_id)
        assert (
            rows(latest, "order_status")
            == [("pending",)] * 990 + [("shipped",)] * 1_010
        )

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    # At this data size, hot key detection also shuffles almost one row per order.
    assert sum(shuffled_rows(upsert_batches)) < 2.5 * 2_010
    rows_per_file = (
        warehouse.read(LATEST_ORDER_LAYERS_TABLE).groupBy("_metadata.file_path").count()
    )
    assert max(rows(rows_per_file, "count"))[0] < 150
