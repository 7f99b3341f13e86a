"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two WORDS",
    "a b c\x1cd \x00",
    "İ É ß 日本語 😀😀",
    "123 !!!",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate deterministic text of random alphabetic words. Different seeds are unlikely to share long passages."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        "w" + str(word_id).translate(str.maketrans(string.digits, "aeioulmnrs"))
        for word_id in word_ids
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_docs_df(spark, list(enumerate(texts)))


def make_docs_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return sorted(connection.sql(sql).fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
