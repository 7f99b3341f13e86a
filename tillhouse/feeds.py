"""Source feed definitions: the three CSV feeds a shop delivers and their columns."""

from __future__ import annotations

from dataclasses import dataclass

LANDED_AT = "landed_at"


@dataclass(frozen=True)
class Feed:
    """A CSV source feed. ``name`` is also its landing directory, and ``raw_table`` stores its records as strings."""

    name: str
    raw_table: str
    file_table: str
    columns: tuple[str, ...]

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.raw_table}"

    @property
    def record_schema(self) -> str:
        """DDL schema of a raw record: the feed's columns as strings, plus the file's arrival timestamp."""
        return ", ".join(
            [*(f"{name} string" for name in self.columns), f"{LANDED_AT} timestamp_ntz"]
        )


ORDERS = Feed(
    name="orders",
    raw_table="orders_raw",
    file_table="order_files",
    columns=(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "order_status",
        "order_date",
        "payment_method",
        "shipping_city",
    ),
)

CUSTOMERS = Feed(
    name="customers",
    raw_table="customers_raw",
    file_table="customer_files",
    columns=(
        "customer_id",
        "customer_name",
        "email",
        "signup_date",
        "tier",
        "city",
        "is_active",
    ),
)

# Customer attributes included in each CDC event.
CUSTOMER_ATTRIBUTES = ("customer_name", "email", "tier", "city", "is_active")

CHANGES = Feed(
    name="customer_cdc",
    raw_table="customer_cdc_raw",
    file_table="customer_cdc_files",
    columns=("cdc_timestamp", "operation", "customer_id", *CUSTOMER_ATTRIBUTES),
)

FEEDS = (ORDERS, CUSTOMERS, CHANGES)
