"""Run metrics derived from the event logs of refresh jobs."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.events import (
    COMPLETED,
    FAILED,
    FLOW_PROGRESS,
    STARTING,
    STATE_CHANGE,
)
from tillhouse.audit.log import AUDIT_LOGS, SUCCESS, AuditLog
from tillhouse.functions.columns import total
from tillhouse.functions.parsing import whole_number
from tillhouse.functions.times import SECONDS_PER_DAY, period_number, seconds_between
from tillhouse.operators.payloads import with_json
from tillhouse.operators.running import with_running_aggregates
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import Warehouse

# Appended to a job ID to form its audit task name.
TASK_SUFFIX = "_dlt_run"
TERMINAL_STATES = (COMPLETED, FAILED)

_DETAILS_SCHEMA = """struct<pipeline_state_change: struct<state: string>,
    flow_progress: struct<flow_name: string, metrics: struct<num_output_rows: string>>>"""


def parse_run_events(events_df: DataFrame) -> DataFrame:
    """Filter to run start, run end and row count events, parsing ``state`` or ``rows`` from their details."""
    filtered_df = events_df.filter(
        F.col("event_type").isin(STATE_CHANGE, FLOW_PROGRESS)
    )
    is_progress = F.col("event_type") == FLOW_PROGRESS
    row_count = whole_number(
        F.col("parsed.flow_progress.metrics.num_output_rows"), "bigint"
    )
    parsed_df = with_json(
        filtered_df, "parsed", F.col("details"), _DETAILS_SCHEMA
    ).select(
        "job_id",
        "event_ts",
        "event_id",
        F.when(~is_progress, F.col("parsed.pipeline_state_change.state")).alias(
            "state"
        ),
        F.when(is_progress, row_count).alias("rows"),
        "parsed.flow_progress.flow_name",
    )
    return parsed_df.filter(
        F.col("state").isin(STARTING, *TERMINAL_STATES) | F.isnotnull("rows")
    )


def _aggregate_outcomes(parsed_df: DataFrame, *keys: str) -> DataFrame:
    return parsed_df.groupBy(*keys).agg(
        F.max(F.when(F.col("state") == STARTING, F.col("event_ts"))).alias(
            "start_time"
        ),
        F.max(
            F.when(
                F.col("state").isin(*TERMINAL_STATES),
                F.struct("event_ts", "event_id", "state"),
            )
        ).alias("final"),
        total("rows").alias("rows"),
    )


def summarize_jobs(
    events_df: DataFrame, clock: datetime, default_status: str = SUCCESS
) -> DataFrame:
    """Return each job's latest start time (``clock`` if none), latest terminal state and total rows across runs."""
    # Include every job ID so that jobs with no relevant events still get a row.
    parsed_df = parse_run_events(events_df).unionByName(
        events_df.select("job_id").distinct(), allowMissingColumns=True
    )
    return _aggregate_outcomes(parsed_df, "job_id").select(
        "job_id",
        F.concat("job_id", F.lit(TASK_SUFFIX)).alias("task_name"),
        F.coalesce("final.state", F.lit(default_status)).alias("execution_status"),
        F.coalesce("start_time", F.lit(clock)).alias("start_time"),
        F.col("rows").alias("records_processed"),
        F.lit(0).cast("bigint").alias("records_failed"),
    )


def log_job_summaries(
    warehouse: Warehouse,
    events_df: DataFrame,
    job_id: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Append summaries for one job or all jobs to the audit log, and return the appended rows."""
    clock = clock or datetime.now(UTC)
    job_events_df = (
        events_df if job_id is None else events_df.filter(F.col("job_id") == job_id)
    )
    load_id = f"telemetry-{uuid.uuid4().hex}"
    outcomes_df = (
        summarize_jobs(job_events_df, clock)
        .withColumnRenamed("job_id", "job_name")
        .withColumn("end_time", F.lit(clock))
    )
    AuditLog(warehouse).append(outcomes_df, load_id)
    return warehouse.read_load(AUDIT_LOGS, load_id)


def summarize_job_runs(events_df: DataFrame) -> DataFrame:
    """Return one row per run, delimited by the job's start events. Runs with no terminal state are UNFINISHED."""
    numbered_df = with_running_aggregates(
        materialize(parse_run_events(events_df).drop("flow_name")),
        {"run_no": (F.sum, F.when(F.col("state") == STARTING, 1))},
        keys=["job_id"],
        order=["event_ts", "event_id"],
        block=period_number("event_ts", SECONDS_PER_DAY),
    )
    return _aggregate_outcomes(
        numbered_df.filter("run_no IS NOT NULL"), "job_id", "run_no"
    ).select(
        "job_id",
        F.col("run_no").cast("int"),
        "start_time",
        F.col("final.event_ts").alias("end_time"),
        F.coalesce("final.state", F.lit("UNFINISHED")).alias("execution_status"),
        seconds_between("start_time", "final.event_ts").alias("duration_seconds"),
        F.col("rows").alias("rows_written"),
    )


def count_rows_by_flow(events_df: DataFrame) -> DataFrame:
    """Return the total rows written by each flow across all jobs and runs."""
    progress_df = parse_run_events(events_df).filter("rows IS NOT NULL")
    return progress_df.groupBy("flow_name").agg(F.sum("rows").alias("rows_written"))
