"""Command-line interface: ``python -m starmart <command>``. Can be invoked from any job scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.calendar import extend_calendar
from starmart.plans.dimensions import DIM_PASSENGER
from starmart.plans.fact import FACT_BOARDINGS, PENDING_SEGMENTS, STAGED_SEGMENTS
from starmart.plans.flight_changes import STAGED_FLIGHTS, apply_flight_updates
from starmart.plans.late_keys import repair_missing_keys
from starmart.plans.maintenance import (
    compact_table,
    count_stored_rows,
    find_unreferenced_folders,
)
from starmart.plans.refresh import refresh
from starmart.plans.retention import erase_inactive_pii
from starmart.plans.sales import reload_sales
from starmart.report_index import REPORTS
from starmart.session import build_session
from starmart.sources.database import Database
from starmart.sources.extracts import COLUMNS, get_database_sources, get_extract_sources
from starmart.sources.warehouse import Warehouse
from starmart.streaming.disruptions import DISRUPTION_EPISODES, DISRUPTION_MESSAGES
from starmart.streaming.flights import FLIGHT_STATE, FLIGHT_UPDATE_LOG
from starmart.streaming.segments import CHECK_IN_COUNTS, compact_check_ins

# Tables that feeds and streams update incrementally.
APPENDED_TABLES = (
    FACT_BOARDINGS,
    DIM_PASSENGER,
    STAGED_FLIGHTS,
    STAGED_SEGMENTS,
    PENDING_SEGMENTS,
    FLIGHT_STATE,
    FLIGHT_UPDATE_LOG,
    DISRUPTION_MESSAGES,
    DISRUPTION_EPISODES,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if (result := args.run(spark, args)) is not None:
        print(json.dumps(result, indent=2))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    if args.source.startswith("jdbc:"):
        jdbc_options = (
            json.loads(args.jdbc_options.read_text(encoding="utf-8"))
            if args.jdbc_options
            else {}
        )
        sources = get_database_sources(
            Database(args.source, jdbc_options, args.connections), args.schema
        )
    else:
        sources = get_extract_sources(args.source)
    return refresh(
        sources.values(),
        Warehouse(spark, args.warehouse),
        args.run_time,
        strict=args.strict,
        strict_keys=args.strict_keys,
        retry_delay=timedelta(minutes=args.retry_minutes),
    )


def _run_apply_feed(spark: SparkSession, args: argparse.Namespace) -> dict:
    updates = spark.read.schema(COLUMNS["flight_updates"]).parquet(args.feed)
    with Warehouse(spark, args.warehouse).load() as load:
        return {
            "fact rows rebuilt": apply_flight_updates(
                load, updates, load.layer("staging")
            )
        }


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> dict:
    with Warehouse(spark, args.warehouse).load() as load:
        staged = load.layer("staging")
        return {
            "calendar days added": extend_calendar(load, staged["flights"]),
            "fact rows repaired": repair_missing_keys(load, staged).count(),
        }


def _run_load_sales(spark: SparkSession, args: argparse.Namespace) -> dict:
    with Warehouse(spark, args.warehouse).load() as load:
        return {"sales rows": reload_sales(load, load.layer("staging"))}


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> dict:
    cutoff = args.cutoff if args.cutoff.tzinfo else args.cutoff.replace(tzinfo=UTC)
    erasure = erase_inactive_pii(Warehouse(spark, args.warehouse), cutoff)
    return {"rows erased": erasure.rows, "folders to expire": erasure.folders_to_expire}


def _run_status(spark: SparkSession, args: argparse.Namespace) -> dict:
    warehouse = Warehouse(spark, args.warehouse)
    counts = {
        f"{layer}.{table}": count
        for layer, table, count in sorted(count_stored_rows(warehouse).collect())
    }
    return {
        "rows": counts,
        "notes": warehouse.snapshot().notes,
        "superseded folders": find_unreferenced_folders(warehouse),
    }


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    with Warehouse(spark, args.warehouse).load() as load:
        row_counts = {
            table.name: compact_table(load, table)
            for table in APPENDED_TABLES
            if table.name in load.tables
        }
        if CHECK_IN_COUNTS.name in load.tables:
            row_counts[CHECK_IN_COUNTS.name] = compact_check_ins(load)
        return row_counts


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(REPORTS[args.name](spark, args.folder), args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).snapshot().register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _describe_reports() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(report).splitlines()[0]}"
        for name, report in REPORTS.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Load and query the airline booking warehouse."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh_cmd = subparsers.add_parser(
        "refresh", help="run the daily job, or finish a run that stopped"
    )
    refresh_cmd.add_argument(
        "source", help="a folder of Parquet extracts, or a JDBC URL"
    )
    refresh_cmd.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time that stamps the rows and identifies the run (default: now); repeat it to finish a stopped run",
    )
    refresh_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on values that do not survive their cast",
    )
    refresh_cmd.add_argument(
        "--strict-keys",
        action="store_true",
        help="fail on a passenger with several tickets",
    )
    refresh_cmd.add_argument(
        "--retry-minutes",
        type=float,
        default=5,
        help="wait before a failed step's second attempt",
    )
    refresh_cmd.add_argument(
        "--schema", default="bookings", help="database schema of the source tables"
    )
    refresh_cmd.add_argument(
        "--connections", type=int, default=8, help="database connections per table"
    )
    refresh_cmd.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file with JDBC options such as user and password",
    )

    feed_cmd = subparsers.add_parser(
        "apply-feed", help="merge flight changes into staging and the fact"
    )
    feed_cmd.add_argument("feed", help="Parquet file or folder of change messages")
    repair_cmd = subparsers.add_parser(
        "repair", help="extend the calendar and fill the fact's missing dimension keys"
    )
    status_cmd = subparsers.add_parser(
        "status", help="show row counts, finished steps and folders that can be expired"
    )
    compact_cmd = subparsers.add_parser(
        "compact",
        help="merge the small files of streams and feeds, without retired rows",
    )
    sql_cmd = subparsers.add_parser(
        "sql",
        help="run Spark SQL over the tables, which are named like mart_fact_boardings",
    )
    sql_cmd.add_argument("statement")
    sales_cmd = subparsers.add_parser(
        "load-sales", help="reload the fact of charged amounts per ticket"
    )
    erase_cmd = subparsers.add_parser(
        "erase", help="remove the personal data of passengers inactive since a cutoff"
    )
    erase_cmd.add_argument(
        "cutoff",
        type=datetime.fromisoformat,
        help="ISO time; UTC unless it has an offset",
    )
    handlers = {
        refresh_cmd: _run_refresh,
        feed_cmd: _run_apply_feed,
        repair_cmd: _run_repair,
        status_cmd: _run_status,
        compact_cmd: _run_compact,
        sql_cmd: _run_sql,
        sales_cmd: _run_load_sales,
        erase_cmd: _run_erase,
    }
    for command, handler in handlers.items():
        command.add_argument("warehouse", help="the warehouse folder")
        command.set_defaults(run=handler)

    report_cmd = subparsers.add_parser(
        "report",
        help="run a report, audit or model",
        epilog=_describe_reports(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_cmd.add_argument(
        "name",
        choices=sorted(REPORTS),
        metavar="name",
        help="one of those listed below",
    )
    report_cmd.add_argument(
        "folder", help="a warehouse, or a folder of Parquet extracts"
    )
    report_cmd.set_defaults(run=_run_report)
    for command in (sql_cmd, report_cmd):
        command.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet (default: print some rows)",
        )
    return parser
