"""Checks on the message topic: what decoding would drop or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.payload import payload_kind
from trailmark.schema import EVENT_FIELDS


def malformed_payload_counts(messages: DataFrame) -> DataFrame:
    """Records per payload kind: null, not_utf8, not_json, not_object, object."""
    return messages.groupBy(payload_kind("value").alias("kind")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def unknown_payload_keys(messages: DataFrame) -> DataFrame:
    """Top-level payload keys the event schema does not know, with the number
    of records whose object has them.  Case matters; nested names are not
    counted."""
    objects = messages.where(payload_kind("value") == "object")
    names = objects.select(
        F.explode(F.array_distinct(F.json_object_keys(F.col("value").cast("string")))).alias("key_name")
    )
    return (
        names.where(~F.col("key_name").isin(*EVENT_FIELDS))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Records sent more than once: same key and value bytes at several offsets."""
    return (
        messages.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )


def topic_partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps and time range."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .withColumn(
            "missing_offsets",
            F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            "missing_offsets",
            "first_timestamp",
            "last_timestamp",
        )
    )
