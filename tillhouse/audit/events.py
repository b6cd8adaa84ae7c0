"""Event log for each layer of a refresh: state changes, output tables, their inputs and row counts.

Telemetry and lineage read this log. They also accept logs from other jobs that use the same schema.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from tillhouse.plans.tables import audit_table
from tillhouse.session import create_literal_df
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse

RUN_EVENTS = audit_table(
    "run_events", "The states and flows of every run of every layer"
)
SCHEMA = "event_id bigint, job_id string, event_ts timestamp, event_type string, details string"

# Event types, and the initial and terminal states of a run.
STATE_CHANGE = "pipeline_state_change"
FLOW_DEFINITION = "flow_definition"
FLOW_PROGRESS = "flow_progress"
STARTING = "INITIALIZING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

FlowRecorder = Callable[[Table, Iterable[Table], int], None]


@contextmanager
def recorded_run(
    warehouse: Warehouse, job_id: str, catalog: str
) -> Iterator[FlowRecorder]:
    """Log the block as one job run, yielding a callback to record each output table, its inputs and its row count.

    Events are appended in one batch on exit, even if the block raises. Table names are qualified with ``catalog``.
    """
    first_event_id, events = time.time_ns(), []

    def record_event(event_type: str, **details: Any) -> None:
        details_json = json.dumps({event_type: details})
        events.append(
            (
                first_event_id + len(events),
                job_id,
                datetime.now(UTC),
                event_type,
                details_json,
            )
        )

    def get_qualified_name(table: Table) -> str:
        return f"{catalog}.{table.area}.{table.name}"

    def record_flow(table: Table, inputs: Iterable[Table], row_count: int) -> None:
        record_event(
            FLOW_DEFINITION,
            output_dataset=get_qualified_name(table),
            input_datasets=sorted(map(get_qualified_name, inputs)),
        )
        record_event(
            FLOW_PROGRESS,
            flow_name=get_qualified_name(table),
            metrics={"num_output_rows": row_count},
        )

    record_event(STATE_CHANGE, state=STARTING)
    terminal_state = FAILED
    try:
        yield record_flow
        terminal_state = COMPLETED
    finally:
        record_event(STATE_CHANGE, state=terminal_state)
        warehouse.append(RUN_EVENTS, create_literal_df(warehouse.spark, events, SCHEMA))
