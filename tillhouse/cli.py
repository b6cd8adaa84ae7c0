"""Command-line interface with one subcommand per scheduled job, plus commands for inspecting results."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.audit.events import RUN_EVENTS
from tillhouse.audit.telemetry import log_job_summaries
from tillhouse.config import Config, load_config
from tillhouse.governance.relations import check_enforcement
from tillhouse.governance.rollout import read_as, restore_sql_policies
from tillhouse.governance.verification import CheckResult, verify
from tillhouse.jobs import refresh
from tillhouse.jobs.bronze import BronzeJob
from tillhouse.jobs.downstream import update_copies
from tillhouse.jobs.erasure import erase_customers
from tillhouse.jobs.live import LIVE_TABLES, compact_live_tables, update_live_table
from tillhouse.jobs.reports import REPORTS, publish_reports
from tillhouse.jobs.retention import find_expired_folders
from tillhouse.session import build_session
from tillhouse.sinks.table import LAYERS, Table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.csv_types import explode_rescued_data


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and print all governance check results. Return exit code 1 if any check failed."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if not options.config.endswith(".toml"):
        parser.error("--config must name a .toml file")
    config = load_config(options.config)
    if not config.root:
        parser.error(f"{options.config} must set warehouse.root")
    warehouse = Warehouse(
        build_session(options.master, config.spark), config.root, config.catalog
    )
    warehouse.attach()
    checks = _run(options, warehouse, config)
    for check in checks:
        print(f"{'ok' if check.passed else 'FAILED':6} {check.name}: {check.detail}")
    return 0 if all(check.passed for check in checks) else 1


def _run(
    options: argparse.Namespace, warehouse: Warehouse, config: Config
) -> list[CheckResult]:
    spark = warehouse.spark
    governance = config.governance
    match options.command:
        case "refresh":
            return refresh.refresh(warehouse, config)
        case "govern":
            return refresh.apply_governance(warehouse, config)
        case "verify":
            return verify(warehouse, governance, governance.verify_as or None)
        case "audit-views":
            restore_sql_policies(warehouse, governance)
            return check_enforcement(warehouse, governance)
        case "erase":
            counts_df, remaining_folders = erase_customers(
                warehouse, config, spark.read.parquet(options.ids)
            )
            counts_df.show(truncate=False)
            return [
                CheckResult("Still to be removed", False, folder)
                for folder in remaining_folders
            ]
        case "copy":
            update_copies(
                warehouse, Warehouse(spark, options.root, options.catalog)
            ).show(truncate=False)
        case "rescued":
            explode_rescued_data(
                warehouse.read(config.files[options.feed].bronze_table)
            ).show(options.rows, truncate=False)
        case "bronze":
            refresh.load_bronze(warehouse, config)
        case "silver":
            refresh.build_silver(warehouse, config)
        case "gold":
            refresh.build_gold(warehouse, config)
        case "infer-schemas":
            BronzeJob(warehouse, config).infer_schemas()
        case "live":
            update_live_table(warehouse, config, options.table)
        case "compact":
            for name, removed_count in compact_live_tables(warehouse).items():
                print(f"{name}: {removed_count} superseded rows fewer")
        case "telemetry":
            events_df = (
                spark.read.parquet(options.events)
                if options.events
                else warehouse.read(RUN_EVENTS)
            )
            log_job_summaries(warehouse, events_df, options.job_id)
        case "report":
            for table in publish_reports(warehouse, options.config, options.names):
                print(warehouse.sql_name(table))
        case "preview":
            table = Table(options.area, options.table)
            read_as(warehouse, governance, table, options.reader).show(
                options.rows, truncate=False
            )
        case "sql":
            restore_sql_policies(warehouse, governance)
            spark.sql(options.statement).show(options.rows, truncate=False)
        case "expired":
            for folder in find_expired_folders(warehouse, options.keep):
                print(folder)
    return []


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    parser.add_argument("--config", required=True, help="the deployment's TOML file")
    parser.add_argument(
        "--master", help="a Spark master, if not started by spark-submit"
    )
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command("refresh", help="run bronze, silver, gold and govern in order")
    add_command("bronze", help="load unseen files, messages and snapshots")
    add_command("silver", help="conform, validate and historize the bronze tables")
    add_command("gold", help="publish the dimensions and facts")
    add_command(
        "govern", help="install tags, grants, policies and views, then verify them"
    )
    add_command(
        "verify",
        help="verify an earlier rollout; needs a catalog that outlives the session",
    )
    add_command(
        "audit-views",
        help="query every governed view as every reader, and check what it returns",
    )
    add_command(
        "compact",
        help="fold the older updates of the live tables; run it between their updates",
    )
    add_command(
        "infer-schemas", help="profile all landed CSV files and remember their types"
    )

    erase = add_command(
        "erase",
        help="erase customers from all tables, and list the old folders that still hold them",
    )
    erase.add_argument("ids", help="Parquet files with a column customer_id")

    copy = add_command(
        "copy",
        help="bring copies of the gold tables up to date from their change feeds",
    )
    copy.add_argument("root", help="the folder of the downstream warehouse")
    copy.add_argument(
        "--catalog", default="downstream", help="the prefix of its SQL databases"
    )

    rescued = add_command(
        "rescued",
        help="show the cells and lines of a CSV feed that did not fit its schema",
    )
    rescued.add_argument("feed")
    rescued.add_argument("--rows", type=int, default=20)

    live = add_command("live", help="bring one live table up to date")
    live.add_argument("table", choices=LIVE_TABLES)

    telemetry = add_command(
        "telemetry", help="append summaries of job event logs to the audit log"
    )
    telemetry.add_argument(
        "events",
        nargs="?",
        help="event logs as Parquet; by default the warehouse's own",
    )
    telemetry.add_argument("--job-id", help="only this job")

    report = add_command(
        "report", help="publish reports and models from the stored tables"
    )
    report.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )

    preview = add_command(
        "preview", help="show some rows of a table as a reader sees them"
    )
    preview.add_argument("area", choices=LAYERS)
    preview.add_argument("table")
    preview.add_argument("--reader", required=True, help="the reader's e-mail address")
    preview.add_argument("--rows", type=int, default=5)

    sql = add_command("sql", help="run a SQL statement on the stored tables")
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20)

    expired = add_command(
        "expired",
        help="list the data folders that can be deleted; deletes nothing itself",
    )
    expired.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of each table to keep readable",
    )
    return parser
