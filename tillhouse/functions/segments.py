"""Customer value segments."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Segment(NamedTuple):
    """A lifetime value segment with exclusive lower bound ``above``. The highest matching segment applies."""

    above: int | None
    label: str
    legacy_label: str


# Thresholds and labels published in the customer reports, in descending order.
PAYING_SEGMENTS = (
    Segment(5000, "high_value", "High Value Customer"),
    Segment(1000, "medium_value", "Medium Value Customer"),
    Segment(0, "low_value", "Low Value Customer"),
)
NO_PURCHASES = Segment(None, "no_purchases", "No Purchases")


def assign_segment(lifetime_value: Column, legacy: bool = False) -> Column:
    """Return the segment label for a lifetime value. Zero, negative and null values map to ``NO_PURCHASES``."""

    def get_label(segment: Segment) -> Column:
        return F.lit(segment.legacy_label if legacy else segment.label)

    cases = [
        F.when(lifetime_value > segment.above, get_label(segment))
        for segment in PAYING_SEGMENTS
    ]
    return F.coalesce(*cases, get_label(NO_PURCHASES))
