"""Read message topics, either live from Kafka or replayed from an archive of the same messages."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.config import Endpoint, TopicFeed
from tillhouse.operators.payloads import with_json
from tillhouse.sources.file_streams import create_file_stream_reader
from tillhouse.sources.secrets import (
    escape_string,
    resolve_secrets,
    resolve_secret_options,
)

KAFKA = "kafka"
MESSAGE_SCHEMA = "msg_offset bigint, msg_partition bigint, msg_timestamp timestamp, msg_key binary, msg_value binary"
SENT_AT = "kafka_timestamp"

# Large topic partitions are split across tasks in chunks of at most this many messages.
MESSAGES_PER_TASK = 1_000_000
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def read_topic_stream(
    spark: SparkSession, broker: Endpoint, feed: TopicFeed
) -> DataFrame:
    """Stream a topic from the earliest offset, with the columns of ``MESSAGE_SCHEMA``."""
    if broker.format == KAFKA:
        return rename_kafka_columns(
            spark.readStream.load(
                format=KAFKA, **build_kafka_options(broker, feed.topic)
            )
        )
    # A file stream only accepts a single file as a glob pattern. The same glob also matches a directory.
    parent_dir, _, name = feed.path.rstrip("/").rpartition("/")
    reader = create_file_stream_reader(spark, broker.format, MESSAGE_SCHEMA).options(
        **resolve_secret_options(broker.options)
    )
    return reader.load(f"{parent_dir or '.'}/{{{name}}}")


def read_topic_batch(
    spark: SparkSession, broker: Endpoint, feed: TopicFeed
) -> DataFrame:
    """Read all retained messages in a topic as one batch, with the columns of ``MESSAGE_SCHEMA``."""
    if broker.format == KAFKA:
        return rename_kafka_columns(
            spark.read.load(format=KAFKA, **build_kafka_options(broker, feed.topic))
        )
    reader = spark.read.option("recursiveFileLookup", True).options(
        **resolve_secret_options(broker.options)
    )
    return reader.load(feed.path, broker.format, MESSAGE_SCHEMA)


def build_kafka_options(broker: Endpoint, topic: str) -> dict[str, Any]:
    """Build options to read from the earliest offset and tolerate data loss, using SASL over TLS if a user is set."""
    options = {
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": MESSAGES_PER_TASK,
    }
    if broker.user:
        user = escape_string(resolve_secrets(broker.user))
        password = escape_string(resolve_secrets(broker.password))
        options["kafka.security.protocol"] = "SASL_SSL"
        options["kafka.sasl.mechanism"] = "PLAIN"
        options["kafka.sasl.jaas.config"] = (
            f'{_PLAIN_LOGIN_MODULE} required username="{user}" password="{password}";'
        )
    return options | resolve_secret_options(broker.options)


def rename_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the archive schema."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "CAST(partition AS bigint) AS msg_partition",
        "timestamp AS msg_timestamp",
        "key AS msg_key",
        "value AS msg_value",
    )


def decode_messages(
    messages_df: DataFrame, payload_schema: str, *extra_columns: str
) -> DataFrame:
    """Decode each message into its string key, declared payload fields and timestamp.

    Malformed payloads yield nulls, so no message is dropped. ``extra_columns`` names message columns to pass through.
    """
    decoded_df = with_json(
        messages_df,
        "_payload",
        F.col("msg_value").cast("string"),
        f"struct<{payload_schema}>",
    )
    return decoded_df.selectExpr(
        "make_valid_utf8(CAST(msg_key AS string)) AS record_key",
        "_payload.*",
        f"msg_timestamp AS {SENT_AT}",
        *extra_columns,
    )
