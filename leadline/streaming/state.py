"""What a live lead time job remembers: reading it, and moving it to another number of partitions.

The number of state partitions is fixed when a job first starts. As the state of an issue is made of
earliest and latest times only, it can be told again as events: a new checkpoint is started from
these, with as many partitions as wanted, and then takes over the old job's place on its topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.streaming.lead_time import keyed_events_stream, live_lead_time, start_update_changelog
from leadline.streaming.sinks import committed_batches

# the times that are kept per issue, in the order of the aggregates of the lead time
KEPT = ("last_created_time", "last_commit_time", "last_build_end_time", "last_deploy_end_time", "first_created_time")


def issue_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per issue key, NULL included, from the last finished micro-batch of a lead time job.

    Neither the job nor its topic is needed, and the state is not changed.
    """
    saved = spark.read.format("statestore").load(checkpoint)
    times = F.col("value").cast(f"struct<{','.join(f'{name}:timestamp' for name in KEPT)}>")
    return saved.select("key.issue_id", times.alias("t")).select("issue_id", "t.first_created_time", *[f"t.{c}" for c in KEPT[:-1]])


def move_state(spark: SparkSession, checkpoint: str, new_checkpoint: str, new_changelog: str, partitions: int) -> None:
    """Start ``new_checkpoint`` from the state of a stopped job, with another number of state partitions.

    ``start_lead_time`` then goes on from there, with the new checkpoint and change log. The new
    change log begins with the current row of every issue. The old checkpoint stays as it is.
    """
    state = issue_state(spark, checkpoint)
    latest = F.struct(F.col("last_created_time").alias("created"), F.col("last_commit_time").alias("committed"),
                      F.col("last_build_end_time").alias("built"), F.col("last_deploy_end_time").alias("deployed"))
    nothing = F.lit(None).cast("timestamp")
    first = F.struct(F.col("first_created_time").alias("created"), nothing.alias("committed"), nothing.alias("built"), nothing.alias("deployed"))
    events = f"{new_checkpoint.rstrip('/')}-events"
    state.select("issue_id", F.inline(F.array(latest, first))).write.parquet(events)
    query = start_update_changelog(live_lead_time(keyed_events_stream(spark, events)), new_changelog, new_checkpoint,
                                   {"availableNow": True}, state_partitions=partitions)
    query.awaitTermination()
    _take_place(spark, checkpoint.rstrip("/"), new_checkpoint.rstrip("/"))


def _take_place(spark: SparkSession, old: str, new: str) -> None:
    """Let a checkpoint of one micro-batch continue where another one stood in its sources.

    An offset file has a version, the settings of the query, and a line for the place in each source.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    files = path(old).getFileSystem(conf)

    def lines(name: str) -> list[str]:
        return [r["value"] for r in spark.read.text(name, wholetext=True).collect()][0].rstrip("\n").split("\n")

    last = committed_batches(spark, old)[-1]
    text = "\n".join([*lines(f"{new}/offsets/0")[:2], *lines(f"{old}/offsets/{last}")[2:]])
    target = path(new).getFileSystem(conf)
    out = target.create(path(f"{new}/offsets/0"), True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    target.delete(path(f"{new}/sources"), True)  # of the events, which this run wrote
    if files.exists(path(f"{old}/sources")):
        jvm.org.apache.hadoop.fs.FileUtil.copy(files, path(f"{old}/sources"), target, path(f"{new}/sources"), False, conf)
