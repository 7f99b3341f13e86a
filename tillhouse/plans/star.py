"""Star schema for reporting: an order fact table with a product dimension and an SCD Type 2 customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import ORDERS
from tillhouse.operators.history import START_AT, History
from tillhouse.operators.keyed import union_all
from tillhouse.operators.merge import (
    IS_FIRST,
    KeyedTable,
    prune_to_batch_keys,
    touched_by,
)
from tillhouse.operators.skew import SALT, HotKeys, join_lookup
from tillhouse.plans.customer_history import (
    CUSTOMER_CDC_CONFIG,
    TIMELINE_SCHEMA,
    StoredHistory,
    customer_events,
    filter_valid_events,
)
from tillhouse.plans.silver import clean_customers, clean_orders, valid_orders
from tillhouse.scratch import stage
from tillhouse.session import run_concurrently, create_literal_df
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse
from tillhouse.streaming.runner import Flow

FACTS_TABLE = "gold.fact_orders"
FACT_LAYERS_TABLE = "gold.fact_orders_layers"
PRODUCTS_TABLE = "gold.dim_product"
CUSTOMER_VERSIONS_TABLE = "gold.dim_customer_version"
CUSTOMER_LAYERS_TABLE = "gold.dim_customer_version_layers"
CUSTOMER_KEYS_TABLE = "gold.customer_version_keys"

# Surrogate key of the unknown member in both dimensions, used for facts with no matching dimension row.
UNKNOWN_KEY = 0

FACT_SCHEMA = """load_id bigint, row_no bigint, order_id string, customer_id string, product_id string, order_date date,
    order_status string, quantity int, total_amount decimal(23,2), customer_key bigint, product_key bigint,
    repointed_by bigint"""

# Order columns copied to the fact table.
ORDER_FACTS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "order_status",
    "quantity",
    "total_amount",
)


class SalesStar:
    """Maintains ``gold.fact_orders`` and its dimensions ``gold.dim_product`` and ``gold.dim_customer_version``.

    Surrogate keys are never changed or reused, even when a late-arriving delete removes a version.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        comment = "Valid orders, each with the keys of its product and of its customer's version on the order date"
        layers = warehouse.table(FACT_LAYERS_TABLE)
        self._facts = KeyedTable.open(
            layers, FACT_SCHEMA, comment, ["load_id", "row_no"], bucketed=False
        )
        self._facts.table.expose(FACTS_TABLE, "true", comment)
        schema = f"{TIMELINE_SCHEMA}, customer_key bigint"
        comment = "Every version of every customer"
        self._versions = KeyedTable.open(
            warehouse.table(CUSTOMER_LAYERS_TABLE),
            schema,
            comment,
            CUSTOMER_CDC_CONFIG.keys,
        )
        self._versions.table.expose(
            CUSTOMER_VERSIONS_TABLE, "customer_key IS NOT NULL", comment
        )

    def load(self, orders: DataFrame, events: DataFrame, load_id: int) -> None:
        """Load new typed orders and customer events. Load ids must increase, and a replayed load is skipped.

        Rewrites only the customers that have events, and the facts whose version those events supersede or close.
        """
        if self._facts.has_merged(load_id):
            return
        new_facts = self._facts.table.conform(valid_orders(orders)).select(*ORDER_FACTS)
        products, versions, hot_keys = run_concurrently(
            self.warehouse.spark,
            lambda: self._extend_products(new_facts),
            lambda: self._extend_customers(events),
            lambda: HotKeys.find(new_facts, ["product_id"]),
        )
        keys = CUSTOMER_CDC_CONFIG.keys
        rekey_candidates = self._outdated_facts(versions, filter_valid_events(events))
        customer_ids = union_all(
            df.select(*keys) for df in (new_facts, rekey_candidates)
        )
        new_facts = join_lookup(
            new_facts, products, ["product_id"], hot=hot_keys
        ).fillna(UNKNOWN_KEY, "product_key")
        upserts = _find_facts_to_rekey(
            union_all([new_facts, rekey_candidates]),
            prune_to_batch_keys(versions, customer_ids, keys),
            customer_ids,
        )
        is_new = F.isnull("customer_key")
        column_updates = {
            "load_id": F.coalesce("load_id", F.lit(load_id)),
            "row_no": F.coalesce("row_no", F.monotonically_increasing_id()),
            "customer_key": F.col("other_key"),
            "repointed_by": F.when(~is_new, load_id),
            IS_FIRST: is_new,
        }
        self._facts.put(upserts.withColumns(column_updates), load_id)
        self.check_keys()

    def follow(self, orders: Table, customers: Table, changes: Table) -> None:
        """Incrementally load the rows added to the three bronze tables since the last call."""
        flow = Flow(self._facts.table, orders, customers, changes)
        events = customer_events(
            clean_customers(flow.read(customers)), flow.read(changes)
        )
        order_stream = flow.read(orders).select(
            *ORDERS.columns, F.lit(True).alias("is_order")
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            new_events = batch.filter("is_order IS NULL").select(events.columns)
            self.load(clean_orders(batch.filter("is_order")), new_events, batch_id)

        flow.catch_up(union_all([order_stream, events]), process_batch)

    def check_keys(self) -> None:
        """Check referential integrity, raising if any fact references a key missing from its dimension."""
        facts = self._facts.read()
        dimensions = {
            "product_key": PRODUCTS_TABLE,
            "customer_key": CUSTOMER_VERSIONS_TABLE,
        }
        orphans = [
            facts.select(k).distinct().join(self.warehouse.read(d), k, "anti")
            for k, d in dimensions.items()
        ]
        if orphan := union_all(orphans).first():
            raise RuntimeError(
                f"{FACTS_TABLE} points to a member that no dimension has: {orphan}"
            )

    def _outdated_facts(self, versions: DataFrame, events: DataFrame) -> DataFrame:
        """For customers with ``events``, return the stored facts with a stale customer key and those sharing it."""
        facts = self._facts.read()
        keys = CUSTOMER_CDC_CONFIG.keys
        version_columns = ["customer_id", "customer_key"]
        if not self._facts.layers:
            return facts
        # A version valid on its facts' first and last dates is valid in between. Unknown keys need every date checked.
        unmatched_date = F.when(
            F.col("customer_key") == UNKNOWN_KEY, F.col("order_date")
        )
        date_bounds = F.array_distinct(
            F.array(F.min("order_date"), F.max("order_date"))
        ).alias("days")
        date_ranges = stage(
            prune_to_batch_keys(facts, events, keys)
            .groupBy(*version_columns, unmatched_date.alias("day"))
            .agg(date_bounds)
        )
        dates_to_check = touched_by(date_ranges, events, keys).select(
            *version_columns, F.explode("days").alias("order_date")
        )
        stale_keys = (
            _find_facts_to_rekey(
                dates_to_check, prune_to_batch_keys(versions, events, keys), date_ranges
            )
            .select(version_columns)
            .distinct()
        )
        return touched_by(facts, stage(stale_keys), version_columns)

    def _extend_products(self, facts: DataFrame) -> DataFrame:
        table = self.warehouse.table(PRODUCTS_TABLE)
        table.ensure(
            f"product_id string, product_key bigint, {BATCH_COLUMN} bigint",
            "Every product ordered",
            [BATCH_COLUMN],
        )
        return _assign_surrogate_keys(
            table, stage(facts.select("product_id").dropna().distinct()), "product_key"
        )

    def _extend_customers(self, events: DataFrame) -> DataFrame:
        """Merge events into the customer history and dimension, and return all versions with their surrogate keys."""
        history = StoredHistory(self.warehouse)
        previous_layer_count = len(history.table.properties["layers"])
        history.merge(events)
        history.publish()
        if self._versions.table.properties.get("edition") == history.edition:
            affected_rows = history.last_merged()
            # If the merge did not add a layer, the last layer also contains unaffected customers.
            if len(history.table.properties["layers"]) <= previous_layer_count:
                affected_rows = stage(
                    touched_by(
                        affected_rows,
                        filter_valid_events(events),
                        CUSTOMER_CDC_CONFIG.keys,
                    )
                )
            self._versions.put(self._with_version_keys(affected_rows), is_by_key=True)
        else:
            unknown_member = create_literal_df(
                self.warehouse.spark, [(UNKNOWN_KEY,)], "customer_key bigint"
            )
            members = union_all(
                [self._with_version_keys(history.timeline()), unknown_member]
            )
            self._versions.replace(members, is_by_key=True, edition=history.edition)
            self._versions.table.release_replaced_rows()
        return self._versions.read().filter(F.col("customer_key") != UNKNOWN_KEY)

    def _with_version_keys(self, timeline: DataFrame) -> DataFrame:
        """Add surrogate keys. Deletes stay as keyless tombstones, masking a customer's stored versions if none remain."""
        table = self.warehouse.table(CUSTOMER_KEYS_TABLE)
        natural_key = ["customer_id", START_AT]
        schema = f"customer_id string, {START_AT} timestamp_ntz, customer_key bigint, {BATCH_COLUMN} bigint"
        table.ensure(
            schema,
            "The key of every customer version that there ever was",
            [BATCH_COLUMN],
        )
        key_mapping = _assign_surrogate_keys(
            table,
            timeline.filter(CUSTOMER_CDC_CONFIG.is_upsert).select(natural_key),
            "customer_key",
        )
        # Unlike a join on the natural key, this keeps each customer's rows co-located, matching the dimension's layout.
        hot_keys = HotKeys.find(timeline, CUSTOMER_CDC_CONFIG.keys)
        combined = union_all(
            [
                timeline,
                prune_to_batch_keys(
                    key_mapping, timeline, natural_key
                ).withColumnRenamed("customer_key", "given"),
            ]
        )
        combined = hot_keys.gather(combined, F.col(START_AT))
        surrogate_key = F.when(
            F.expr(CUSTOMER_CDC_CONFIG.is_upsert),
            F.max("given").over(Window.partitionBy(*natural_key, SALT)),
        )
        return (
            combined.withColumn("customer_key", surrogate_key)
            .filter("given IS NULL")
            .drop("given", SALT)
        )


def update_sales_star(orders: Table, customers: Table, changes: Table) -> DataFrame:
    """Incrementally update the star schema from bronze and return the fact table."""
    SalesStar(orders.warehouse).follow(orders, customers, changes)
    return orders.warehouse.read(FACTS_TABLE)


def _find_facts_to_rekey(
    facts: DataFrame, versions: DataFrame, skew_source: DataFrame
) -> DataFrame:
    """Return facts whose customer key is missing or wrong as of the order date, with the correct key as ``other_key``.

    Hot keys are detected from ``skew_source``, which is cheaper to read.
    """
    hot_keys = HotKeys.find(skew_source, CUSTOMER_CDC_CONFIG.keys)
    joined = History(versions, hot_keys.keys).attach_to(
        facts, "order_date", ["customer_key"], hot_keys
    )
    expected_key = F.coalesce("then.customer_key", F.lit(UNKNOWN_KEY))
    return joined.withColumn("other_key", expected_key).filter(
        "other_key IS DISTINCT FROM customer_key"
    )


def _assign_surrogate_keys(
    table: Table, members: DataFrame, key_column: str
) -> DataFrame:
    """Append the distinct ``members`` missing from a key table and return it. New keys exceed its maximum, with gaps."""
    max_key = table.read().agg(F.max(key_column)).first()[0]
    new_members = members.join(
        prune_to_batch_keys(table.read(), members, members.columns),
        members.columns,
        "anti",
    )
    new_members = new_members.withColumn(
        key_column, (max_key or UNKNOWN_KEY) + 1 + F.monotonically_increasing_id()
    )
    if max_key is None:
        new_members = union_all(
            [
                new_members,
                create_literal_df(
                    table.spark, [(UNKNOWN_KEY,)], f"{key_column} bigint"
                ),
            ]
        )
    table.append_batch(new_members, table.last_batch() + 1)
    return table.read().drop(BATCH_COLUMN)
