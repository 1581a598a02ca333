"""Reading and parsing CDC messages from the broker: envelopes of `before`, `after`, `source` and `op`."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, VariantType

from tallyloom.operators.records import with_json_object
from tallyloom.schemas import TEXT, TOPIC_PREFIX, layout
from tallyloom.session import stream_session

CAPTURED_TOPICS = re.escape(TOPIC_PREFIX) + ".*"

# Columns that uniquely identify a message.
OFFSET_COLUMNS = ("topic", "partition_no", "log_offset")

# Metadata fields added to each flattened record, mapped to their source expressions.
_METADATA_FIELDS = {
    "__op": "envelope.op",
    "__table": "envelope.source.table",
    "__lsn": "envelope.source.lsn",
    "__source_ts_ms": "envelope.source.ts_ms",
    "__deleted": "CAST(is_deleted AS STRING)",
}
_GENERIC_IMAGE_TYPE = MapType(TEXT, VariantType())


def subscribe(
    spark: SparkSession, servers: str, topic_pattern: str = CAPTURED_TOPICS
) -> DataFrame:
    """Read a stream of CDC messages from Kafka. Spark's Kafka connector must be on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
    }
    return from_kafka_rows(
        stream_session(spark).readStream.format("kafka").options(**options).load()
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the change message schema."""
    return df.selectExpr(
        "topic",
        "`partition` AS partition_no",
        "`offset` AS log_offset",
        "CAST(key AS STRING) AS message_key",
        "CAST(value AS STRING) AS message_value",
        "`timestamp` AS record_ts",
    )


def select_topics(
    messages: DataFrame, topic_pattern: str = CAPTURED_TOPICS
) -> DataFrame:
    """Return messages whose topic fully matches the pattern, excluding tombstones."""
    return messages.filter(
        _is_captured_topic(topic_pattern) & F.isnotnull("message_value")
    )


def _is_captured_topic(topic_pattern: str) -> Column:
    return F.col("topic").rlike(rf"(?s)^(?:{topic_pattern})\z")


def parse_envelopes(
    messages: DataFrame, image_type: DataType, value_type: DataType = TEXT
) -> DataFrame:
    """Add the parsed `envelope`, `is_deleted` and the row `image`: `before` for a delete, otherwise `after`.

    Messages that are not complete JSON objects, or that have no row image, are dropped.
    """
    return _with_envelopes(messages, image_type, value_type).filter("image IS NOT NULL")


def _with_envelopes(
    messages: DataFrame, image_type: DataType, value_type: DataType
) -> DataFrame:
    source_schema = layout(table=value_type, lsn=value_type, ts_ms=value_type)
    envelope_schema = layout(
        before=image_type, after=image_type, source=source_schema, op=value_type
    )
    return (
        with_json_object(messages, "message_value", envelope_schema, "envelope")
        .withColumn("is_deleted", F.expr("CAST(envelope.op AS STRING) <=> 'd'"))
        .withColumn("image", F.expr("if(is_deleted, envelope.before, envelope.after)"))
    )


def get_message_skip_reasons(
    messages: DataFrame, topic_pattern: str = CAPTURED_TOPICS
) -> DataFrame:
    """Return each distinct topic, partition and offset with its skip reason in `skipped_as`, or null if not skipped."""
    reason = (
        F.when(~_is_captured_topic(topic_pattern), "foreign_topic")
        .when(F.isnull("message_value"), "tombstone")
        .when(F.isnull("image"), "unreadable")
    )
    return (
        _with_envelopes(messages, _GENERIC_IMAGE_TYPE, VariantType())
        .select(*OFFSET_COLUMNS, reason.alias("skipped_as"))
        .distinct()
    )


def unwrap_changes(messages: DataFrame) -> DataFrame:
    """Flatten each envelope to `OFFSET_COLUMNS`, `record_ts` and a JSON `record`.

    The record preserves every row image field and its JSON type, including unknown fields, so a new upstream
    column needs no change here. Supports both streaming and batch DataFrames.
    """
    parsed = parse_envelopes(messages, _GENERIC_IMAGE_TYPE, VariantType())
    data = F.map_filter("image", lambda name, _: ~name.isin(*_METADATA_FIELDS))
    metadata = F.struct(
        *[
            F.expr(expression).alias(name)
            for name, expression in _METADATA_FIELDS.items()
        ]
    )
    parts = parsed.withColumns(
        {
            "own": F.to_json(data),
            "added": F.to_json(metadata, {"ignoreNullFields": "false"}),
        }
    )
    # Merge the two JSON objects as strings. Merging them as maps would fail the stream on an image with duplicate keys.
    record_expr = "if(own = '{}', added, concat(left(own, length(own) - 1), ',', substr(added, 2))) AS record"
    return parts.selectExpr(*OFFSET_COLUMNS, "record_ts", record_expr)
