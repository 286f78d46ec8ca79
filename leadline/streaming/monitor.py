"""The live lead time job with an eye on its topic: what each micro-batch updated and what it carried.

The figures of the messages are kept in the job's own state beside the issues, one row per kind of
message. They are therefore exact also when tasks or whole micro-batches are run again, which
counters on the side of a job are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadline.operators.lead_time import milestone_aggregates
from leadline.schemas import RESULT_COLUMNS
from leadline.streaming.lead_time import _start, _trigger, message_feed, milestone_times, parsed_topic
from leadline.streaming.sinks import PartedWriter


def watched_lead_time(records: DataFrame) -> DataFrame:
    """Per issue its lead time, and per kind of message how many there were so far.

    Rows ``about`` 'issues' have the columns of the live lead time. Rows ``about`` 'messages' have
    ``kind``: the feed, 'other' for an event of none, or 'unreadable' for what is no JSON object.
    """
    kind = F.when(F.col("m").isNull(), F.lit("unreadable")).otherwise(F.coalesce(message_feed(), F.lit("other")))
    issue = parsed_topic(records, "timestamp").select("timestamp", "m.issue_id", kind.alias("kind"), *milestone_times())
    times = ("created", "committed", "built", "deployed")
    nothing = {name: F.lit(None).cast(kind) for name, kind in (("text", "string"), ("time", "timestamp"), ("flag", "boolean"))}
    rows = issue.select(F.inline(F.array(
        F.struct(F.lit("issues").alias("about"), "issue_id", nothing["text"].alias("kind"), *times,
                 nothing["time"].alias("sent"), nothing["flag"].alias("keyless")),
        F.struct(F.lit("messages").alias("about"), nothing["text"].alias("issue_id"), "kind", *[nothing["time"].alias(t) for t in times],
                 F.col("timestamp").alias("sent"), F.col("issue_id").isNull().alias("keyless")))))
    return rows.groupBy("about", "issue_id", "kind").agg(
        *milestone_aggregates(), F.count("keyless").alias("messages"), F.count_if("keyless").alias("keyless"), F.max("sent").alias("last_sent"))


def start_watched_lead_time(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                            state_partitions: int | None = None, show: int = 20) -> StreamingQuery:
    """Run the live lead time job, print up to ``show`` issues that each micro-batch updated, and store all.

    ``path/about=issues`` is a change log of the issues, ``path/about=messages`` one of the figures.
    """
    writer = (watched_lead_time(records).writeStream.outputMode("update")
              .foreachBatch(PartedWriter(path, "about", show, "issues", RESULT_COLUMNS)).option("checkpointLocation", checkpoint))
    return _start(_trigger(writer, trigger), records.sparkSession, state_partitions)


def issue_log(spark: SparkSession, path: str) -> DataFrame:
    """The change log of the issues, as the plain live job keeps it."""
    return spark.read.parquet(f"{path}/about=issues").select(*RESULT_COLUMNS, "batch_id")


def batch_figures(spark: SparkSession, path: str) -> DataFrame:
    """What each micro-batch carried: ``batch_id, kind, messages, keyless, last_sent``.

    The job stores what there was up to each batch; a batch's own figures are what it added.
    """
    so_far = spark.read.parquet(f"{path}/about=messages")
    before = Window.partitionBy("kind").orderBy("batch_id")  # a row per micro-batch
    added = [(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in ("messages", "keyless")]
    return so_far.select("batch_id", "kind", *added, "last_sent")


def message_figures(spark: SparkSession, path: str) -> DataFrame:
    """The figures of all micro-batches together, per kind of message."""
    return batch_figures(spark, path).groupBy("kind").agg(
        F.sum("messages").alias("messages"), F.sum("keyless").alias("keyless"), F.max("last_sent").alias("last_sent"))
