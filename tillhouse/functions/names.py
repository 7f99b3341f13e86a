"""Normalize names and email addresses so that variants of the same value compare equal."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Translation table from accented Latin letters to their unaccented equivalents.
ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x250))
    if c.islower() and unicodedata.normalize("NFD", c) != c
)
UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED)


def normalize_text(text: Column) -> Column:
    """Lowercase text, strip accents and punctuation, and collapse whitespace. Return null if the result is empty."""
    cleaned = F.regexp_replace(
        F.translate(F.lower(text), ACCENTED, UNACCENTED), r"[^\p{L}\p{N}\s]", ""
    )
    return F.nullif(F.trim(F.regexp_replace(cleaned, r"\s+", " ")), F.lit(""))


def normalize_name(name: Column) -> Column:
    """Remove quoted nicknames, reorder "Last, First" to "First Last", and apply ``normalize_text``."""
    return normalize_text(
        F.regexp_replace(
            F.regexp_replace(name, '"[^"]*"', " "), "^([^,]*),([^,]*)$", "$2 $1"
        )
    )


def address(email: Column) -> Column:
    """Lowercase and trim an email address. Return null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def mailbox(email: Column) -> Column:
    """Return an email's lowercased local part without punctuation or a ``+tag``, or null if there is none."""
    local_part = F.regexp_extract(F.lower(email), r"^([^@+]*)[^@]*@", 1)
    return F.nullif(F.regexp_replace(local_part, r"[^\p{L}\p{N}]", ""), F.lit(""))
