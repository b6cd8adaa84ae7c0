"""Snapshot diagnostics that SCD history does not surface: missing keys, conflicting documents and change causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators.history import END_AT_COLUMN, START_AT_COLUMN, HistorySpec
from tillhouse.operators.joins import attach


def vanished_keys(documents: DataFrame, key: str, taken_at: str) -> DataFrame:
    """Return keys that are missing from the latest snapshot, with the number of snapshots since each was last seen."""
    # This window runs over one row per snapshot, not per document.
    latest_first_window = Window.partitionBy(F.isnull("last_seen")).orderBy(
        F.desc("last_seen")
    )
    snapshots_df = documents.select(F.col(taken_at).alias("last_seen")).distinct()
    ranked_df = snapshots_df.withColumn(
        "snapshots_missed", F.row_number().over(latest_first_window).cast("bigint") - 1
    )
    seen_keys_df = (
        documents.filter(F.isnotnull(key))
        .groupBy(F.col(key).alias("entity_id"))
        .agg(F.min(taken_at).alias("first_seen"), F.max(taken_at).alias("last_seen"))
    )
    return attach(seen_keys_df, ranked_df.filter("snapshots_missed > 0"), ["last_seen"])


def conflicting_documents(documents: DataFrame, key: str, taken_at: str) -> DataFrame:
    """Return keys with conflicting documents in a snapshot (history keeps only one) and the fields that differ."""
    fields = [name for name in documents.columns if name not in (key, taken_at)]
    differing_fields = F.concat_ws(
        ",",
        *(F.when(_has_multiple_values(F.col(quoted(name))), name) for name in fields),
    )
    return (
        documents.filter(F.isnotnull(key))
        .groupBy(F.col(key).alias("entity_id"), F.col(taken_at).alias("snapshot_ts"))
        .agg(
            F.count("*").alias("documents"), differing_fields.alias("differing_fields")
        )
        .filter("differing_fields != ''")
    )


def _has_multiple_values(column: Column) -> Column:
    """Check whether a group has more than one distinct value, counting null as a value."""
    return (F.count(column) > 0) & (
        (F.count(column) < F.count("*")) | (F.min(column) != F.max(column))
    )


def count_attribute_changes(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count, per snapshot, the new versions in which each tracked attribute was changed, filled or cleared.

    This exposes exports that drop or reformat a field, since they create a new version for every key.
    """
    attributes = F.struct(*spec.tracked)
    before_df = history_df.select(
        *spec.keys,
        F.col(END_AT_COLUMN).alias("snapshot_ts"),
        attributes.alias("before"),
    )
    after_df = history_df.select(
        *spec.keys,
        F.col(START_AT_COLUMN).alias("snapshot_ts"),
        attributes.alias("after"),
    )
    attribute_counts = []
    for name in spec.tracked:
        before = F.col("before")[name]
        after = F.col("after")[name]
        conditions = {
            "changed": before != after,
            "filled": before.isNull() & after.isNotNull(),
            "cleared": before.isNotNull() & after.isNull(),
        }
        count_exprs = [
            F.count_if(condition).alias(change_type)
            for change_type, condition in conditions.items()
        ]
        attribute_counts.append(F.struct(F.lit(name).alias("attribute"), *count_exprs))
    return (
        before_df.join(after_df, [*spec.keys, "snapshot_ts"])
        .groupBy("snapshot_ts")
        .agg(F.array(*attribute_counts).alias("causes"))
        .select("snapshot_ts", F.inline("causes"))
        .filter("changed + filled + cleared > 0")
    )
