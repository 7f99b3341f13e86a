"""Maintenance queries that drop tables, withdraw files or compact a populated warehouse, then rerun the job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CHANGES, FEEDS, ORDERS
from tillhouse.operators.compaction import compact, count_files
from tillhouse.operators.keyed import union_all
from tillhouse.plans import job, silver, validation
from tillhouse.plans.withdrawal import withdraw_files
from tillhouse.queries.inputs import (
    LAST_QUARTER,
    MID_YEAR,
    RUN_DATE,
    land_all_feeds,
    land_deliveries,
)
from tillhouse.queries.runs import (
    LEGACY_TABLES,
    MEDALLION_RUN_SQL,
    layers_sql,
    totals_sql,
)
from tillhouse.scratch import stage
from tillhouse.session import create_literal_df
from tillhouse.sources.dataset import read_files
from tillhouse.sources.replay import split_into_deliveries, file_name_from_id
from tillhouse.sources.warehouse import CATALOG, Warehouse

SECOND_QUARTER_START = date(2025, 4, 1)
AUGUST_START = date(2025, 8, 1)


def catalog_sql_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect the nine tables with SQL after publishing, after a DROP TABLE, and after a rerun rebuilds that table.

    Each step reopens the warehouse folder under new catalog names, so it relies only on persisted state.
    """
    landing = land_all_feeds(spark, data_dir)
    root = Warehouse.private(spark).folder.uri

    def run_job() -> list[str]:
        return job.run(
            landing,
            Warehouse.private(spark, root),
            RUN_DATE,
            legacy=True,
            history_as_table=True,
        ).published

    def inspect_tables(stage_no: int) -> DataFrame:
        table_stats = validation.inspect_by_sql(
            Warehouse.private(spark, root), table_names
        )
        return stage(table_stats.select(F.lit(stage_no).alias("stage"), "*"))

    table_names = run_job()
    after_publish = inspect_tables(1)
    warehouse = Warehouse.private(spark, root)
    warehouse.sql(f"DROP TABLE {CATALOG}.{warehouse.qualify(silver.CUSTOMERS_TABLE)}")
    after_drop = inspect_tables(2)
    run_job()
    return union_all([after_publish, after_drop, inspect_tables(3)])


CATALOG_SQL_MAINTENANCE_SQL = f"""
SELECT stage, table_name, (stage, table_name) != (2, 'silver.customers') AS present,
       IF(present, row_count, NULL) AS row_count, IF(present, amount_total, NULL) AS amount_total
FROM (SELECT unnest([1, 2, 3]) AS stage, * FROM ({MEDALLION_RUN_SQL}))"""


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back July's order and CDC files after publishing, rerun the job, and report how each table changed."""
    landing = land_all_feeds(spark, data_dir)
    warehouse = Warehouse.private(spark)
    table_names = job.run(landing, warehouse, RUN_DATE, legacy=True).published
    before = stage(validation.snapshot_table_contents(warehouse, table_names))
    for feed in (ORDERS, CHANGES):
        _, july_files, _ = split_into_deliveries(
            read_files(spark, data_dir, feed), MID_YEAR, AUGUST_START
        )
        withdraw_files(
            warehouse,
            feed,
            july_files.select(file_name_from_id("file_id").alias("file_name")),
        )
    job.run(landing, warehouse, RUN_DATE, legacy=True)
    return validation.compare_contents(
        before, validation.snapshot_table_contents(warehouse, table_names), table_names
    )


def table_contents_sql(side: str) -> str:
    """Build a SELECT of every row of the nine tables as text. Only bronze rows include their source file ID."""
    sources = {name: source for name, (source, _) in LEGACY_TABLES.items()} | {
        "silver.orders": "(SELECT * EXCLUDE (file_id, raw) FROM typed_orders)",
        "silver.customers": "(SELECT * EXCLUDE (file_id) FROM typed_customers)",
    }
    return " UNION ALL ".join(
        f"SELECT '{side}' AS side, '{name}' AS table_name, t::VARCHAR AS content FROM {source} t"
        for name, source in sources.items()
    )


WITHOUT_JULY_SQL = ", ".join(
    f"{feed.file_table} AS (FROM main.{feed.file_table} WHERE landed_at < '{MID_YEAR}' OR landed_at >= '{AUGUST_START}')"
    for feed in (ORDERS, CHANGES)
)

DELIVERY_ROLLBACK_SQL = f"""
WITH before AS ({MEDALLION_RUN_SQL}),
after AS (WITH {WITHOUT_JULY_SQL}, {layers_sql()} {totals_sql(LEGACY_TABLES)}),
gains AS (
    SELECT table_name, sum(IF(side = 'after', 1, -1)) AS gain
    FROM ((WITH {layers_sql()} {table_contents_sql("before")})
          UNION ALL (WITH {WITHOUT_JULY_SQL}, {layers_sql()} {table_contents_sql("after")}))
    GROUP BY table_name, content)
SELECT table_name, before.row_count AS rows_before, after.row_count AS rows_after,
       sum(greatest(-gain, 0))::BIGINT AS rows_removed, sum(greatest(gain, 0))::BIGINT AS rows_added,
       before.amount_total AS amount_before, after.amount_total AS amount_after
FROM before JOIN after USING (table_name) LEFT JOIN gains USING (table_name) GROUP BY ALL"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bronze tables after three runs, and show that a fourth run ingests only new files."""
    warehouse = Warehouse.private(spark)
    deliveries = land_deliveries(
        spark, data_dir, SECOND_QUARTER_START, MID_YEAR, LAST_QUARTER
    )
    for _ in range(3):
        job.run(next(deliveries), warehouse, RUN_DATE, legacy=True)
    tables = {feed.bronze_table: warehouse.table(feed.bronze_table) for feed in FEEDS}
    compaction_stats = {}
    for name, table in tables.items():
        files_before = count_files(table)
        compaction_stats[name] = (
            files_before,
            count_files(compact(table)),
            table.read().count(),
        )
    ingested = job.run(next(deliveries), warehouse, RUN_DATE, legacy=True).ingested
    return create_literal_df(
        spark,
        [
            (name, *compaction_stats[name], ingested[name], table.read().count())
            for name, table in tables.items()
        ],
        """table_name string, files_before bigint, files_after bigint, compacted_rows bigint, rows_ingested bigint,
           final_rows bigint""",
    )
