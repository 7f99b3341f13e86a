"""Hash-based row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return the columns' SHA-256 digest as four numbers, whose sums over rows form an order-independent checksum."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    chunks = (F.conv(F.substring(digest, 16 * i + 1, 16), 16, 10) for i in range(4))
    return {
        f"_digest_{i}": chunk.cast("decimal(20,0)") for i, chunk in enumerate(chunks)
    }
