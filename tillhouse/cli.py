"""Run the job, a stream or a report on a warehouse, look into it, or try a query on a recorded data set."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.feeds import CHANGES, CUSTOMERS, FEEDS, ORDERS
from tillhouse.operators.compaction import TARGET_FILE_BYTES, compact
from tillhouse.plans import file_checks, job
from tillhouse.plans.customer_history import StoredHistory
from tillhouse.plans.star import update_sales_star
from tillhouse.plans.withdrawal import withdraw_files
from tillhouse.publishing import REPORTS, publish_report
from tillhouse.queries import find_queries
from tillhouse.session import build_session, create_literal_df
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import customers, orders, revenue

# Each streaming job's function, followed by the feeds whose bronze tables it reads.
STREAMS = {
    "daily-revenue": (revenue.update_daily_revenue, ORDERS),
    "day-close": (revenue.close_days, ORDERS),
    "trending-products": (revenue.update_trending_products, ORDERS),
    "order-dedup": (orders.drop_redeliveries, ORDERS),
    "orders-enriched": (orders.enrich_orders, ORDERS),
    "quality-monitor": (orders.monitor_quality, ORDERS),
    "segment-upgrades": (customers.emit_segment_upgrades, ORDERS),
    "change-bursts": (customers.detect_change_bursts, CHANGES),
    "orders-after-delete": (customers.match_orders_after_delete, ORDERS, CHANGES),
    "sales-star": (update_sales_star, ORDERS, CUSTOMERS, CHANGES),
}

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

FILE_CHECKS = {
    "schemas": file_checks.infer_schemas,
    "bad-lines": file_checks.quarantine_bad_lines,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if a quality rule stopped part of the job."""
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _run(options: argparse.Namespace) -> int:
    report = job.run(
        job.get_landing_folders(options.landing),
        _open_warehouse(options),
        options.run_date,
        legacy=options.legacy,
        evolve=options.evolve,
        infer=options.infer,
        history_as_table=options.history_as_table,
        on_step=lambda step: sys.stdout.write(f"{step}\n"),
    )
    for table, count in sorted(report.ingested.items()):
        print(f"{count} new records in {table}")
    if report.violation:
        print(report.violation, file=sys.stderr)
    return 1 if report.violation else 0


def _stream(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    run_stream, *feeds = STREAMS[options.name]
    _write_or_show(
        run_stream(*(warehouse.require(feed.bronze_table) for feed in feeds)), options
    )


def _report(options: argparse.Namespace) -> None:
    _write_or_show(
        publish_report(_open_warehouse(options), options.name, options.run_date).read(),
        options,
    )


def _check(options: argparse.Namespace) -> None:
    _write_or_show(
        FILE_CHECKS[options.name](
            _open_warehouse(options), job.get_landing_folders(options.landing)
        ).read(),
        options,
    )


def _redact(options: argparse.Namespace) -> None:
    StoredHistory(_open_warehouse(options)).redact_deleted()


def _withdraw(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    files_df = create_literal_df(
        warehouse.spark, [(name,) for name in options.files], "file_name string"
    )
    removed_count = withdraw_files(warehouse, FEEDS_BY_NAME[options.feed], files_df)
    print(
        f"{removed_count} records withdrawn. The next run repairs the tables that were made from them."
    )


def _tables(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    for schema in sorted(
        {table.name.partition(".")[0] for table in warehouse.attach_all()}
    ):
        for table in warehouse.spark.catalog.listTables(schema):
            if not table.isTemporary:
                print(f"{schema}.{table.name}: {table.description}")


def _sql(options: argparse.Namespace) -> None:
    _write_or_show(_open_warehouse(options).sql(options.statement), options)


def _compact(options: argparse.Namespace) -> None:
    compact(_open_warehouse(options).require(options.table), options.file_bytes)


def _drop(options: argparse.Namespace) -> None:
    _open_warehouse(options).find(options.table).drop()


def _query(options: argparse.Namespace) -> None:
    _write_or_show(find_queries()[options.name](build_session(), options.data), options)


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(find_queries().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.schema_prefix)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the root folder of the tables"
    )
    warehouse_args.add_argument(
        "--schema-prefix",
        default="",
        help="put before bronze, silver and gold in the catalog",
    )
    landing_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    landing_args.add_argument(
        "--landing",
        required=True,
        help="the folder that holds orders, customers and customer_cdc",
    )
    table_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    table_args.add_argument("table", help="written layer.table")
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day to look back from; today by default",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    output_args.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[landing_args, date_args],
        help="ingest new files and bring all tables up to date",
    )
    run_parser.add_argument(
        "--legacy",
        action="store_true",
        help="let rules only warn, and publish the legacy reports",
    )
    run_parser.add_argument(
        "--evolve",
        action="store_true",
        help="keep CSV columns that a feed does not declare",
    )
    run_parser.add_argument(
        "--infer",
        action="store_true",
        help="take bronze columns and their types from the files",
    )
    run_parser.add_argument(
        "--history-as-table",
        action="store_true",
        help="publish history as a table, not as a view",
    )
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[warehouse_args, output_args],
        help="let a streaming job catch up with bronze",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.set_defaults(command=_stream)

    report_parser = subparsers.add_parser(
        "report",
        parents=[warehouse_args, date_args, output_args],
        help="publish a report or train a model",
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.set_defaults(command=_report)

    check_parser = subparsers.add_parser(
        "check",
        parents=[landing_args, output_args],
        help="check the landed files themselves",
    )
    check_parser.add_argument("name", choices=FILE_CHECKS)
    check_parser.set_defaults(command=_check)

    redact_parser = subparsers.add_parser(
        "redact",
        parents=[warehouse_args],
        help="blank deleted customers' personal data in history",
    )
    redact_parser.set_defaults(command=_redact)

    withdraw_parser = subparsers.add_parser(
        "withdraw",
        parents=[warehouse_args],
        help="take the records of faulty files out of bronze",
    )
    withdraw_parser.add_argument("feed", choices=FEEDS_BY_NAME)
    withdraw_parser.add_argument(
        "files", nargs="+", help="their names in the feed's landing folder"
    )
    withdraw_parser.set_defaults(command=_withdraw)

    subparsers.add_parser(
        "tables", parents=[warehouse_args], help="list the stored tables"
    ).set_defaults(command=_tables)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_args, output_args],
        help="run a SQL statement on the stored tables",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_sql)

    compact_parser = subparsers.add_parser(
        "compact", parents=[table_args], help="merge the small files of a table"
    )
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size to give bronze files",
    )
    compact_parser.set_defaults(command=_compact)

    drop_parser = subparsers.add_parser(
        "drop",
        parents=[table_args],
        help="drop a table, so that the next run rebuilds it",
    )
    drop_parser.set_defaults(command=_drop)

    query_parser = subparsers.add_parser(
        "query",
        parents=[output_args],
        help="run a ready-made query on a recorded data set",
    )
    query_parser.add_argument("name", choices=find_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of the data set's Parquet tables"
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser
