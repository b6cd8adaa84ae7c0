"""Tests for SCD Type 2 history and as-of joins, using a pure Python reference implementation."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.frames import create_df
from tillhouse.operators.history import (
    START_AT_COLUMN,
    HistorySpec,
    join_as_of,
    build_history,
    current,
    get_latest_records,
)
from tillhouse.sinks.table import Table

SCHEMA = "id int, seen int, price int, name int"
TRACKING = HistorySpec(keys=("id",), sequence="seen", tracked=("price",))
HISTORY = Table("silver", "history", key=("id", START_AT_COLUMN))
REWRITTEN = Table("silver", "rewritten_history")

value = st.none() | st.integers(0, 1)
snapshot_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, 3, None]),
        st.sampled_from([1, 2, 3, 4, 5, 6, None]),
        value,
        value,
    ),
    min_size=5,
    max_size=20,
)


def reference_versions(rows):
    versions = []
    for key in {row[0] for row in rows} - {None}:
        rows_by_sequence = {}
        for row in sorted(
            rows, key=lambda row: [(field is None, field or 0) for field in row]
        ):
            if row[0] == key and row[1] is not None:
                rows_by_sequence.setdefault(row[1], row)
        runs = [
            list(run)
            for _, run in groupby(rows_by_sequence.values(), key=lambda row: row[2])
        ]
        starts = [run[0][1] for run in runs]
        versions += [
            (*run[-1], start, end)
            for run, start, end in zip(runs, starts, [*starts[1:], None])
        ]
    return versions


@given(rows=snapshot_rows)
def test_history_matches_reference_implementation(spark, rows):
    assert_same_rows(
        build_history(create_df(spark, SCHEMA, rows), TRACKING),
        reference_versions(rows),
    )


@given(rows=snapshot_rows)
def test_latest_records_match_current_versions(spark, rows):
    current_rows = [
        values for *values, _, end in reference_versions(rows) if end is None
    ]
    assert_same_rows(
        get_latest_records(create_df(spark, SCHEMA, rows), TRACKING), current_rows
    )


def test_only_tracked_column_changes_create_versions(spark):
    rows = [(1, 1, 5, 0), (1, 2, 5, 9), (1, 3, None, 9), (1, 4, 5, 9), (2, 1, 7, 0)]
    history_df = build_history(create_df(spark, SCHEMA, rows), TRACKING)
    current_rows = [(1, 4, 5, 9, 4, None), (2, 1, 7, 0, 1, None)]
    assert_same_rows(
        history_df, [(1, 2, 5, 9, 1, 3), (1, 3, None, 9, 3, 4), *current_rows]
    )
    assert_same_rows(current(history_df), current_rows)


def test_as_of_join_is_start_inclusive_and_end_exclusive(spark):
    history_df = build_history(
        create_df(spark, SCHEMA, [(1, 2, 10, 0), (1, 4, 20, 0)]), TRACKING
    )
    sales_df = create_df(
        spark,
        "id string, sold int",
        [("1", sold_at) for sold_at in (1, 2, 3, 4, 9, None)] + [(None, 3)],
    )
    priced_df = join_as_of(sales_df, history_df, "id", "sold", "price").select(
        "sold", "price"
    )
    assert_same_rows(
        priced_df,
        [(1, None), (2, 10), (3, 10), (4, 20), (9, 20), (None, None), (3, None)],
    )
