"""Test that raw text parses to a typed value or null without raising. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import field_value, split_fields
from tillhouse.functions.names import address, mailbox, normalize_name
from tillhouse.functions.parsing import (
    kind_of,
    to_date,
    to_flag,
    to_instant,
    to_price,
    to_quantity,
)
from tillhouse.session import create_literal_df


def invalid_cases(*texts: str) -> dict:
    return dict.fromkeys([None, *texts])


PARSING_CASES = {
    to_quantity: {"3": 3, "03": 3, " +4\t": 4, "-2": -2, "2147483647": 2**31 - 1}
    | invalid_cases("", "1.5", "1.0", "two", "2147483648", "1e2", "1 2", "٣"),
    to_price: {
        "9.99": Decimal("9.99"),
        " 7. ": Decimal("7.00"),
        ".5": Decimal("0.50"),
        "0.004": Decimal("0.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "1.5E2": Decimal("150.00"),
        "1e-99999999": Decimal("0.00"),
        "9999999999.99": Decimal("9999999999.99"),
    }
    | invalid_cases(
        "",
        ".",
        "9,99",
        "¤5",
        "NaN",
        "Infinity",
        "1.2.3",
        "9999999999.995",
        "1e99999999",
        "5d",
    ),
    to_date: {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    | invalid_cases(
        "",
        "2025-02-29",
        "2025-3-07",
        "17/03/2025",
        "2025-03-01 ",
        "2025-03-01\n",
        "0000-01-01",
        "2025",
    ),
    to_instant: {
        "2025-09-07 00:30:00": datetime(2025, 9, 7, 0, 30),
        "2025-09-07": datetime(2025, 9, 7),
    }
    | invalid_cases(
        "2025-07-01 24:00:00",
        "2025-07-01T01:00:00",
        "2025-07-01 01:00",
        "0000-00-00 00:00:00",
    ),
    to_flag: {"true": True, " FALSE ": False}
    | invalid_cases("", "unknown", "1", "yes"),
    kind_of: {
        None: None,
        "-12": "bigint",
        "1" * 19: "string",
        "+1.50": "double",
        "1.": "string",
        " 1": "string",
        "tRuE": "boolean",
        "2025-01-31": "date",
        "2025-02-31": "string",
        "2025-01-31 23:59:59": "timestamp",
    },
}


def apply(spark, column, texts) -> dict:
    return dict(
        create_literal_df(spark, [(text,) for text in texts], "text string")
        .select("text", column)
        .collect()
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("read", PARSING_CASES)
def test_text_is_parsed_strictly(spark, configure, read, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert apply(spark, read("text"), PARSING_CASES[read]) == PARSING_CASES[read]


def test_lines_are_split_at_commas_outside_quotes(spark):
    long_text = 'a, "b" ' * 20_000
    expected = {
        "a,b": ["a", "b"],
        ",, x ,": [None, None, " x ", None],
        r'"Ito, Sam","say \"hi\", twice",""': ["Ito, Sam", 'say "hi", twice', None],
        r"back\slash,1": [r"back\slash", "1"],
        '"' + long_text.replace('"', r"\"") + '",end': [long_text, "end"],
    }
    assert (
        apply(spark, F.transform(split_fields("text"), field_value), expected)
        == expected
    )


def test_name_variants_normalize_to_same_value(spark):
    variants = [
        "Zoë Lindqvist",
        " ZOE  LINDQVIST ",
        "Lindqvist, Zoë",
        'Zoë "Zo" Lindqvist',
    ]
    assert set(apply(spark, normalize_name(F.col("text")), variants).values()) == {
        "zoe lindqvist"
    }


def test_email_is_parsed_into_normalized_address_and_mailbox(spark):
    email_parts = F.array(address(F.col("text")), mailbox(F.col("text")))
    expected = {
        " Sam.Ito+x@Shop.example": ["sam.ito+x@shop.example", "samito"],
        "sam at shop": [None, None],
    }
    assert apply(spark, email_parts, expected) == expected
