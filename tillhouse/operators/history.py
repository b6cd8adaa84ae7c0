"""SCD Type 2 history: convert snapshots of keyed rows into versions with validity intervals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.joins import enrich

START_AT_COLUMN = "__start_at"
END_AT_COLUMN = "__end_at"


@dataclass(frozen=True)
class HistorySpec:
    """SCD Type 2 settings: the key columns, the sequence column, and the columns whose changes open a new version."""

    keys: tuple[str, ...]
    sequence: str
    tracked: tuple[str, ...]


def deduplicate_observations(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep one row per key and sequence value, dropping rows where either is null."""
    dedup_keys = [*spec.keys, spec.sequence]
    return deduplicate_by_key(df.dropna(subset=dedup_keys), dedup_keys)


def build_history(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per version, valid from ``__start_at`` (inclusive) to ``__end_at`` (exclusive).

    A version opens at a key's first row and whenever a tracked value differs from the previous row. It
    holds the values of its latest row, so untracked changes update it in place. A key that is absent
    from later snapshots stays open. Rows are deduplicated before being partitioned by key, so each
    window partition has at most one row per snapshot, regardless of duplicates in the input.
    """
    return _merge_unchanged_versions(
        deduplicate_observations(df, spec).withColumn(
            START_AT_COLUMN, F.col(spec.sequence)
        ),
        spec,
    )


def find_late_keys(
    history: DataFrame, incoming: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return keys with late-arriving rows, whose sequence value is at or before the key's latest in ``history``."""
    watermarks = current(history).select(
        *spec.keys, F.col(spec.sequence).alias("_seen_until")
    )
    late_rows = incoming.join(watermarks, list(spec.keys)).filter(
        F.col(spec.sequence) <= F.col("_seen_until")
    )
    return late_rows.select(*spec.keys).distinct()


def extend_history(
    history: DataFrame, incoming: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Incrementally update a history with the output of :func:`deduplicate_observations`.

    ``incoming`` must not contain late-arriving rows; see :func:`find_late_keys`.
    """
    new_versions = incoming.withColumn(START_AT_COLUMN, F.col(spec.sequence))
    return _merge_unchanged_versions(
        history.drop(END_AT_COLUMN).unionByName(new_versions, allowMissingColumns=True),
        spec,
    )


def _merge_unchanged_versions(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge consecutive rows with equal tracked values, keeping the first row's start and the last row's values."""
    window = Window.partitionBy(*spec.keys).orderBy(START_AT_COLUMN)
    state = F.struct(*spec.tracked)
    value_cols = [quoted(name) for name in df.columns if name != START_AT_COLUMN]
    flagged_df = df.withColumn(
        "_opens",
        F.when(~state.eqNullSafe(F.lag(state).over(window)), F.col(START_AT_COLUMN)),
    )
    intervals_df = flagged_df.select(
        *value_cols,
        F.max("_opens")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias(START_AT_COLUMN),
        F.lead("_opens").over(window).alias(END_AT_COLUMN),
        F.isnull(F.lead(START_AT_COLUMN).over(window)).alias("_newest"),
    )
    return intervals_df.filter(F.isnotnull(END_AT_COLUMN) | F.col("_newest")).drop(
        "_newest"
    )


def current(history: DataFrame) -> DataFrame:
    """Return the current (open-ended) version of each key."""
    return history.filter(F.isnull(END_AT_COLUMN))


def get_latest_records(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest snapshot record per key, equivalent to :func:`current` without the validity interval.

    Each task keeps one row per key before the only shuffle, so this is much cheaper than building the history.
    """
    return deduplicate_by_key(
        df.dropna(subset=[*spec.keys, spec.sequence]),
        spec.keys,
        highest=[spec.sequence],
    )


def valid_at(time_col: str) -> Column:
    """Return a condition that is true when a version's validity interval contains ``time_col``."""
    return (F.col(START_AT_COLUMN) <= F.col(time_col)) & (
        F.isnull(END_AT_COLUMN) | (F.col(time_col) < F.col(END_AT_COLUMN))
    )


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, time_col: str, *attributes: str
) -> DataFrame:
    """Add ``__start_at`` and ``attributes`` from the version valid at each row's ``time_col``, or null if none was.

    This is an equi-join on the key, so each row is compared only with its own key's versions, at most one per
    snapshot. Validity intervals never overlap, so the join cannot fan out.
    """
    return enrich(
        df,
        history,
        key,
        START_AT_COLUMN,
        END_AT_COLUMN,
        *attributes,
        only_if=valid_at(time_col),
    ).drop(END_AT_COLUMN)
