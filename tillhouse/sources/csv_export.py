"""CSV exports that round-trip strings exactly, except that empty strings are read back as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit their size.
ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV files with headers. Call ``.mode(...).save(path)`` on it to write.

    The caller decides whether to overwrite or append; by default the output directory must not exist.
    """
    return df.write.format("csv").options(
        maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV export as string columns. The read fails if a file's header does not match ``columns``."""
    reader = spark.read.schema(", ".join(f"`{name}` string" for name in columns))
    return reader.options(multiLine=True, enforceSchema=False, **CSV_OPTIONS).csv(path)
