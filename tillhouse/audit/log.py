"""Append-only audit log with one row per task run, whether it succeeded or failed."""

from __future__ import annotations

import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import seconds_between
from tillhouse.operators.conform import conform
from tillhouse.plans.tables import audit_table
from tillhouse.session import create_literal_df
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.secrets import redact

SUCCESS, FAILED = "SUCCESS", "FAILED"

AUDIT_LOGS = audit_table("audit_logs", "One row per run of a task")
SCHEMA = """log_id string, job_name string, task_name string, execution_status string, start_time timestamp,
    end_time timestamp, duration_seconds double, records_processed bigint, records_failed bigint,
    error_message string, stack_trace string, executed_by string, log_timestamp timestamp"""
_OUTCOME_SCHEMA = """job_name string, task_name string, start_time timestamp, execution_status string,
    records_processed bigint, records_failed bigint, error_message string, stack_trace string, end_time timestamp"""


@dataclass
class TaskMetrics:
    """Counts of processed and rejected rows, populated by the task."""

    processed: int = 0
    failed: int = 0


class AuditLog:
    """The audit table of a warehouse. Secrets are redacted from error messages and stack traces before storage."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @contextmanager
    def task(self, job_name: str, task_name: str) -> Iterator[TaskMetrics]:
        """Log the block as SUCCESS with its metrics, or as FAILED with zero counts if it raises or is interrupted."""
        started_at = datetime.now(UTC)
        task_metrics = TaskMetrics()

        def log_outcome(
            status: str,
            metrics: TaskMetrics,
            message: str | None = None,
            stack_trace: str | None = None,
        ) -> None:
            outcome = (
                job_name,
                task_name,
                started_at,
                status,
                metrics.processed,
                metrics.failed,
                message,
                stack_trace,
            )
            self.append(
                create_literal_df(
                    self._warehouse.spark,
                    [(*outcome, datetime.now(UTC))],
                    _OUTCOME_SCHEMA,
                )
            )

        try:
            yield task_metrics
        except (Exception, KeyboardInterrupt) as error:
            log_outcome(
                FAILED,
                TaskMetrics(),
                redact(str(error) or repr(error)),
                redact(traceback.format_exc()),
            )
            raise
        log_outcome(SUCCESS, task_metrics)

    def append(self, outcomes_df: DataFrame, load_id: str | None = None) -> int:
        """Append task outcomes that have start and end times, adding a log ID, duration and executing user."""
        entries_df = outcomes_df.select(
            "*",
            F.expr("uuid() AS log_id"),
            F.expr("end_time AS log_timestamp"),
            seconds_between("start_time", "end_time").alias("duration_seconds"),
            F.expr("coalesce(nullif(current_user(), ''), 'system') AS executed_by"),
        )
        return self._warehouse.append(AUDIT_LOGS, conform(entries_df, SCHEMA), load_id)

    def read(self) -> DataFrame:
        return self._warehouse.read(AUDIT_LOGS)

    def numbered(self) -> DataFrame:
        """Return the log with a leading ``run_no`` column that numbers each task's runs from 1."""
        task_window = Window.partitionBy("job_name", "task_name").orderBy(
            "start_time", "log_id"
        )
        return self.read().select(F.row_number().over(task_window).alias("run_no"), "*")
