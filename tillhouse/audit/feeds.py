"""Raw feed diagnostics: offset gaps, schema drift, delivery lag and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import is_in
from tillhouse.functions.parsing import business_time
from tillhouse.functions.times import (
    MICROS_PER_SECOND,
    floor_divide,
    micros_between,
    utc_month,
)
from tillhouse.operators.payloads import explode_json_fields
from tillhouse.operators.running import with_running_aggregates
from tillhouse.sources.topics import SENT_AT

OFFSETS_PER_BLOCK = 2**16
LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
LAG_ACCURACY = 10_000


def find_offset_gaps(
    messages_df: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the missing offset ranges in each partition, with the message timestamps before and after each gap."""
    with_previous_df = with_running_aggregates(
        messages_df.select("msg_partition", "msg_offset", "msg_timestamp"),
        {"previous": (F.max, F.struct("msg_offset", "msg_timestamp"))},
        keys=["msg_partition"],
        order=["msg_offset"],
        block=floor_divide(F.col("msg_offset"), offsets_per_block),
        include_current=False,
    )
    return with_previous_df.filter("previous.msg_offset + 1 < msg_offset").selectExpr(
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous.msg_offset AS missing_messages",
        "previous.msg_timestamp AS time_before",
        "msg_timestamp AS time_after",
    )


def detect_schema_drift(messages_df: DataFrame, payload_schema: str) -> DataFrame:
    """Count messages by top-level field and value type, flagging whether the schema declares each field."""
    is_declared = (
        F.col("field_name")
        .isin(StructType.fromDDL(payload_schema).names)
        .eqNullSafe(True)
    )
    fields_df = explode_json_fields(messages_df, F.col("msg_value").cast("string"))
    return fields_df.groupBy("field_name", "value_kind").agg(
        is_declared.alias("declared"),
        F.count("*").alias("messages"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )


def profile_date_strings(
    df: DataFrame, column: str, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct date string with its timestamp and row count, parsing it only once, after aggregation."""
    counts_df = df.groupBy(F.col(column).alias("raw_date")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select(
        "raw_date",
        business_time(F.col("raw_date"), day_formats).alias("parsed_at"),
        "row_count",
    )


def estimate_delivery_lag(
    decoded_df: DataFrame, date_column: str, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Estimate monthly quantiles of the lag from business date to send time, in whole seconds."""
    lag_seconds = floor_divide(
        micros_between("business_time", SENT_AT), MICROS_PER_SECOND
    )
    quantiles = F.percentile_approx(
        lag_seconds, list(LAG_QUANTILES.values()), LAG_ACCURACY
    )
    return (
        decoded_df.withColumn(
            "business_time", business_time(F.col(date_column), day_formats)
        )
        .groupBy(utc_month(SENT_AT).alias("sent_month"))
        .agg(F.count("business_time").alias("messages"), quantiles.alias("lags"))
        .filter("messages > 0")
        .select(
            "sent_month",
            "messages",
            *(F.col("lags")[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find values of 64-bit ID columns that occur in at least ``1 / inverse_support`` of the rows.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The
    second pass counts only those candidates, which gives exact counts without shuffling the many rare values.
    """
    candidates = df.stat.freqItems(list(columns), 1 / (2 * inverse_support)).first()
    candidate_exprs = [
        F.when(is_in(name, set(values) - {None}), F.col(name)).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(*candidate_exprs)
        .unpivot([], list(columns), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("key_column"))
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
        )
    )
