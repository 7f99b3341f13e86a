"""Builders for small test inputs. All names, addresses and malformed values are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, ORDERS, Feed

DEFAULT_RECORD = {
    "order_id": "O1",
    "customer_id": "C1",
    "product_id": "P1",
    "quantity": "1",
    "unit_price": "10.00",
    "order_status": "completed",
    "order_date": "2025-03-01",
    "payment_method": "card",
    "shipping_city": "Aldwick",
    "customer_name": "Ren Okafor",
    "email": "ren@shop.example",
    "signup_date": "2022-01-01",
    "tier": "basic",
    "city": "aldwick",
    "is_active": "true",
    "cdc_timestamp": "2025-06-01 00:00:00",
    "operation": "UPDATE",
    "landed_at": datetime(2025, 3, 1, 12),
}


class Interrupted(Exception):
    """Raised by a test to interrupt a job deliberately."""


def interrupt() -> None:
    raise Interrupted


def build_record_table(feed: Feed, records: Sequence[dict]) -> pa.Table:
    """Build an Arrow table of feed records. Each dict overrides fields of ``DEFAULT_RECORD``."""
    schema = pa.schema(
        [
            *((name, pa.string()) for name in feed.columns),
            ("landed_at", pa.timestamp("us")),
        ]
    )
    return pa.Table.from_pylist([DEFAULT_RECORD | record for record in records], schema)


def raw(spark: SparkSession, feed: Feed, *records: dict) -> DataFrame:
    return spark.createDataFrame(build_record_table(feed, records), feed.record_schema)


def to_csv_text(columns: Sequence[str], records: Sequence[dict]) -> str:
    def format_field(value: str | None) -> str:
        return (
            '"' + value.replace('"', '\\"') + '"'
            if value and set(value) & set(',"')
            else value or ""
        )

    lines = [
        columns,
        *(
            [(DEFAULT_RECORD | record).get(name) for name in columns]
            for record in records
        ),
    ]
    return "".join(",".join(map(format_field, line)) + "\n" for line in lines)


def write_landing_file(folder: Path | str, name: str, text: str) -> Path:
    Path(folder).mkdir(parents=True, exist_ok=True)
    path = Path(folder) / name
    path.write_bytes(text.encode())
    return path


def write_data_set(
    folder: Path, records: dict[Feed, list[dict]], files: dict[Feed, list[dict]]
) -> str:
    file_schema = pa.schema(
        [
            ("file_id", pa.int64()),
            ("landed_at", pa.timestamp("us")),
            ("content", pa.string()),
        ]
    )
    for feed in FEEDS:
        pq.write_table(
            build_record_table(feed, records.get(feed, [])),
            folder / f"{feed.raw_table}.parquet",
        )
        pq.write_table(
            pa.Table.from_pylist(files.get(feed, []), file_schema),
            folder / f"{feed.file_table}.parquet",
        )
    review = {
        "customer_id": "CUST-0002",
        "other_customer_id": "cust-0002",
        "same_person": True,
    }
    reviews = [review | {"landed_at": datetime(2025, month, 1)} for month in (1, 12)]
    pq.write_table(
        pa.Table.from_pylist(reviews)[: len(records)],
        folder / "customer_pair_reviews.parquet",
    )
    return str(folder)


class EdgeCaseDataGenerator:
    """Generate feeds dominated by edge cases.

    Covers nulls, blanks, extreme values, ties, duplicates, and a hot key that accounts for a third of the rows.
    """

    # Cutoff dates, month starts, and an hour skipped by daylight saving time in the test session's time zone.
    MOMENTS = [
        datetime(2025, *day)
        for day in ((1, 1), (3, 31), (7, 1), (8, 1), (9, 7), (10, 1), (12, 31))
    ]
    ODD_TEXT = [
        None,
        "",
        " ",
        'say "hi", twice',
        "back\\slash",
        "Zoë",
        "\U0001f600",
        "～",
        "x" * 3000,
    ]
    ODD_DATES = [
        None,
        "",
        "2025-02-30",
        "2025-3-07",
        "17/03/2025",
        "0000-01-01",
        "2025-03-01 ",
        "1999-12-31",
    ]

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        specs = {
            ORDERS: (self.order, 900),
            CUSTOMERS: (self.customer, 60),
            CHANGES: (self.change, 400),
        }
        records = {
            feed: self.with_copies([factory() for _ in range(count)])
            for feed, (factory, count) in specs.items()
        }
        files = {feed: self.files(feed, records[feed]) for feed in FEEDS}
        records[CUSTOMERS].append(
            {"customer_id": None, "landed_at": datetime(2025, 11, 1)}
        )
        return write_data_set(folder, records, files)

    def pick(self, typical_values: Sequence, edge_cases: Sequence = ODD_TEXT):
        return self.random.choice(
            edge_cases if self.random.random() < 0.15 else typical_values
        )

    def moment(self) -> datetime:
        seconds = self.random.choice(
            [0, 0, -1, 1, 600, 1800, 1801, 3599, 3600, 5400, 86399]
        )
        return self.random.choice(self.MOMENTS) + timedelta(
            days=self.pick([0], range(-8, 9)), seconds=seconds
        )

    def customer_id(self) -> str | None:
        other_id = self.pick(
            [f"CUST-{number:04}" for number in range(2, 45)],
            [None, "", "cust-0002", " CUST-0002 "],
        )
        return self.random.choice(["CUST-0001", other_id, other_id])

    def order(self) -> dict:
        order_date = self.moment() + timedelta(days=self.random.randrange(-8, 9))
        return {
            "order_id": self.pick(
                [f"ORD-{number}" for number in range(0, 70_000_000, 100_001)],
                [None, "", "ORD-1"],
            ),
            "customer_id": self.customer_id(),
            "product_id": self.pick([f"PROD-{number}" for number in range(30)]),
            "quantity": self.pick(
                "1125",
                [
                    None,
                    "0",
                    "-2",
                    "+3",
                    " 04\t",
                    "1.5",
                    "two",
                    "2147483647",
                    "2147483648",
                ],
            ),
            "unit_price": self.pick(
                ["250.00", "500", "0.10", "19.99"],
                [
                    None,
                    "0",
                    "-5",
                    "0.004",
                    "0.005",
                    "1e3",
                    ".5",
                    "7.",
                    "9,99",
                    "NaN",
                    "99999.99",
                    "10000000000",
                ],
            ),
            "order_status": self.pick(
                [
                    "completed",
                    "completed",
                    "shipped",
                    "pending",
                    "cancelled",
                    "returned",
                ],
                [None, "Completed", ""],
            ),
            "order_date": self.pick(
                [f"{order_date:%Y-%m-%d}"], [*self.ODD_DATES, "2026-02-15"]
            ),
            "payment_method": self.pick(["card", "cash"], [None, "CARD"]),
            "shipping_city": self.pick(["Aldwick", "Brineholt"]),
            "landed_at": self.moment(),
        }

    def person(self) -> dict:
        return {
            "customer_name": self.pick(["Ren Okafor", "Okafor, Ren", "Sam Ito"]),
            "email": self.pick(
                [f"p{self.random.randrange(4000)}@shop.example"],
                [None, "none", " P1@Shop.example"],
            ),
            "tier": self.pick(["basic", "Basic", "plus"], [None, "élite", " plus", ""]),
            "city": self.pick(
                ["new aldwick", "stoke-on-sea", "o'HARA  bay", "évry"], [None, "", " x"]
            ),
            "is_active": self.pick(
                ["true", "false"], [None, "TRUE", " False ", "unknown"]
            ),
            "landed_at": self.moment(),
        }

    def customer(self) -> dict:
        signup_date = self.pick(
            ["2023-05-17", f"{self.moment():%Y-%m-%d}"], self.ODD_DATES
        )
        return self.person() | {
            "customer_id": self.customer_id() or "CUST-0099",
            "signup_date": signup_date,
        }

    def change(self) -> dict:
        edge_cases = [
            *self.ODD_DATES,
            "2025-07-01",
            "0000-00-00 00:00:00",
            "2025-07-01 24:00:00",
            "2025-07-01T01:00:00",
        ]
        return self.person() | {
            "customer_id": self.customer_id(),
            "cdc_timestamp": self.pick(
                [f"{self.moment():%Y-%m-%d %H:%M:%S}"], edge_cases
            ),
            "operation": self.pick(
                ["UPDATE", "UPDATE", "INSERT", "DELETE"],
                [None, "delete", "UPSERT", "INITIAL"],
            ),
        }

    def with_copies(self, records: list[dict]) -> list[dict]:
        duplicates = (
            self.random.choices(records, k=len(records) // 10) + records[:1] * 30
        )
        return records + [
            duplicate | {"landed_at": self.moment()} for duplicate in duplicates
        ]

    def files(self, feed: Feed, records: list[dict]) -> list[dict]:
        extras = {
            "Gift Wrap": ["true", "FALSE"],
            "fee": ["1", "2.50"],
            "sent": ["2025-01-01", "2025-01-01 10:00:00"],
        }
        contents = ["", "\n\r\n", "only,a.header"]
        for index in range(6):
            columns = [
                *feed.columns,
                *list(extras)[: index // 2],
                *(["sent", "Customer_ID"] if index == 5 else []),
            ]
            columns = self.random.sample(columns, len(columns) - (index == 3))
            extended = [
                record | {name: self.pick(extras[name], [None]) for name in extras}
                for record in records
            ]
            header, *lines = (
                to_csv_text(columns, extended[index::6]).removesuffix("\n").split("\n")
            )
            lines += ["", lines[0] + ",surplus", lines[1] + ","]
            if feed != CUSTOMERS:
                lines += [header, "short", " "]
            self.random.shuffle(lines)
            line_end = "\r\n" if index % 2 else "\n"
            contents.append(line_end.join([header, *lines]) + line_end * (index % 3))
        contents.append(contents[-1])
        landing_times = [datetime(2025, 3 + index, 1) for index in range(len(contents))]
        return [
            {"file_id": i - 1, "landed_at": landing_times[i], "content": text}
            for i, text in enumerate(contents)
        ]
