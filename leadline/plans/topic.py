"""Batch jobs over the event topic table (``feed_messages``) in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.functions.time import parse_event_time as parse_time
from leadline.operators import messages as ops
from leadline.session import scratch_folder, use_utc
from leadline.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "feed_messages")


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record's message text with its position."""
    return ops.payload_decode(_messages(spark, folder))


def mixed_event_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message parsed against the union of the four feed schemas."""
    return ops.mixed_event_parse(_messages(spark, folder))


def bad_message_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write usable and bad messages to separate folders; return the quarantined rows as written."""
    out = out or scratch_folder(spark, "quarantine")
    ops.write_quarantine(_messages(spark, folder), out)
    return ops.quarantined_messages(spark, out)


def message_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered two or more times, with copies, positions and send times."""
    return ops.message_redeliveries(_messages(spark, folder))


def topic_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset and time ranges, records and out-of-order rows."""
    return ops.topic_offset_ranges(_messages(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records sent more than a day after the event they carry."""
    return ops.late_messages(_messages(spark, folder))


def topic_replay_from_time(spark: SparkSession, folder: str, start: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Replay of every partition from its first record sent at or after ``start``."""
    return ops.replay_from_time(_messages(spark, folder), parse_time(F.lit(start)))


def restated_monthly_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's lead time figure as known when the month ended, next to what all messages give now."""
    return ops.restated_monthly_lead_time(_messages(spark, folder))
