"""Run the full refresh: bronze, silver, gold and governance. Layers exchange data only through stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.audit.events import recorded_run
from tillhouse.audit.log import AuditLog
from tillhouse.config import Config
from tillhouse.governance.catalog import describe_warehouse
from tillhouse.governance.rollout import roll_out
from tillhouse.governance.verification import CheckResult, checks_to_df, verify
from tillhouse.jobs.bronze import BronzeJob
from tillhouse.jobs.gold import GoldJob
from tillhouse.jobs.silver import SilverJob
from tillhouse.plans.tables import audit_table
from tillhouse.sinks.warehouse import Warehouse

JOB_NAME = "refresh"
GOVERNANCE_CHECKS = audit_table(
    "governance_checks", "The outcome of every check after every rollout"
)


def refresh(warehouse: Warehouse, config: Config) -> list[CheckResult]:
    """Run all layers in order, and return the results of the governance checks.

    A failed layer is logged and stops downstream layers, while every table keeps its last committed version.
    Reruns are idempotent: they load only new files and messages, and rebuild only the affected data.
    """
    warehouse.attach()
    load_bronze(warehouse, config)
    build_silver(warehouse, config)
    build_gold(warehouse, config)
    return apply_governance(warehouse, config) if config.governance.enabled else []


def load_bronze(warehouse: Warehouse, config: Config) -> None:
    """Load every configured feed. Each load writes its own audit row."""
    BronzeJob(warehouse, config).run()


def build_silver(warehouse: Warehouse, config: Config) -> None:
    """Run the silver job. Its audit row counts the rows stored and the rows dropped by quality rules."""
    run_layer(warehouse, config, "silver", SilverJob(warehouse, config))


def build_gold(warehouse: Warehouse, config: Config) -> None:
    """Run the gold job. Its audit row counts the rows stored and the rows with no matching product."""
    run_layer(warehouse, config, "gold", GoldJob(warehouse, config))


def run_layer(
    warehouse: Warehouse, config: Config, layer: str, job: SilverJob | GoldJob
) -> None:
    """Run a layer's job as an audited task, and record its states and flows in the event log."""
    with (
        AuditLog(warehouse).task(JOB_NAME, layer) as metrics,
        recorded_run(warehouse, layer, config.governance.tag_catalog) as record_flow,
    ):
        job.run()
        for table in job.tables:
            row_count = warehouse.row_count(table)
            record_flow(table, job.inputs(table), row_count)
            metrics.processed += row_count
        metrics.failed = job.dropped_rows()


def apply_governance(warehouse: Warehouse, config: Config) -> list[CheckResult]:
    """Apply the configured tags and grants, then verify the result. Failed checks are stored, not raised."""
    settings = config.governance
    spark = warehouse.spark
    with AuditLog(warehouse).task(JOB_NAME, "governance") as metrics:
        if settings.tags:
            tags_df = spark.read.parquet(settings.tags)
        else:
            tags_df = describe_warehouse(
                warehouse, settings.tag_catalog, settings.assignments
            )
        roll_out(warehouse, tags_df, spark.read.parquet(settings.grants), settings)
        checks = verify(warehouse, settings, settings.verify_as or None)
        warehouse.append(
            GOVERNANCE_CHECKS,
            checks_to_df(spark, checks).withColumn("checked_at", F.current_timestamp()),
        )
        metrics.processed, metrics.failed = len(checks), sum(
            not check.passed for check in checks
        )
    return checks
