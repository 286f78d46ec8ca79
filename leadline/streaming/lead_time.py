"""Live lead time from the mixed event topic, and the other stream jobs over it.

Each function takes a streaming DataFrame of topic records (``value``, ``partition``,
``offset``, ``timestamp`` ...) from :mod:`leadline.streaming.sources` and either returns the
streaming result, or starts a query that writes it (``start_*``), given a checkpoint location
and a trigger. Aggregations use update mode with no watermark: state is kept per key without
eviction, so data of any lateness still counts, and results depend only on max/min, so order
and repeats never change them. For large state choose the RocksDB state store (see
:func:`use_rocksdb_state`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadline.functions.messages import decode_payload, parse_union
from leadline.functions.time import parse_event_time
from leadline.operators.lead_time import lead_time_from_milestones, milestone_rows, union_milestones
from leadline.schemas import FEED_FIELDS, RESULT_COLUMNS, UNION_FIELDS
from leadline.session import ROCKSDB_PROVIDER
from leadline.sources.tables import Feeds
from leadline.streaming.sinks import ChangelogWriter, PartedWriter

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) instead of the in-memory default.

    Changelog checkpointing makes each micro-batch commit upload only the changed keys rather
    than state snapshots. Rows in state are not counted, since the count costs a lookup for every row
    written. The settings apply to queries started afterwards with a new checkpoint.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None) or "HDFSBacked" in spark.conf.get(STATE_PROVIDER_CONF):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def parsed_topic(records: DataFrame, *extra: str) -> DataFrame:
    """Records with the union of feed fields parsed from their JSON value (one parse per record).

    The text and the parsed message each come out of a list of one, as Spark would otherwise decode the
    text wherever the parse names it, and parse again in each filter on a plain column.
    """
    texts = records.select(*extra, F.explode(F.array(decode_payload("value"))).alias("text"))
    return texts.select(*extra, F.explode(F.array(parse_union("text"))).alias("m"))


def topic_milestones(records: DataFrame) -> DataFrame:
    """One sparse milestone row per message: its issue key and the four milestone instants."""
    p = parsed_topic(records)
    return p.select(F.col("m.issue_id").alias("issue_id"),
                    *milestone_times())


def milestone_times() -> list[Column]:
    """The four milestone instants of a parsed message ``m``."""
    return [parse_event_time(f"m.{column}").alias(name) for name, column in (
        ("created", "issue_created_time"), ("committed", "commit_time"), ("built", "build_end_time"), ("deployed", "deploy_end_time"))]


def live_lead_time(milestones: DataFrame) -> DataFrame:
    """Per issue key (NULL included): latest milestones and earliest-creation-to-latest-deploy hours."""
    return lead_time_from_milestones(milestones, ["issue_id"]).select(*RESULT_COLUMNS)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"}))


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query, with ``state_partitions`` as its shuffle and state partition count.

    The count is fixed by the query's first start (it is kept in the checkpoint), so size it to
    the state: many for millions of keys, few for small local runs. The session setting is
    restored afterwards.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, old)


def start_update_changelog(result: DataFrame, changelog: str, checkpoint: str,
                           trigger: dict | None = None, name: str | None = None,
                           state_partitions: int | None = None, log_files: int | None = None) -> StreamingQuery:
    """Run an aggregation in update mode, storing every micro-batch's rows in a change log
    (at most ``log_files`` files per batch when given)."""
    w = (result.writeStream.outputMode("update").foreachBatch(ChangelogWriter(changelog, log_files))
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _start(_trigger(w, trigger), result.sparkSession, state_partitions)


def start_append_table(result: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes it exactly-once."""
    w = (result.writeStream.outputMode("append").format("parquet")
         .option("path", path).option("checkpointLocation", checkpoint))
    return _start(_trigger(w, trigger), result.sparkSession, state_partitions)


def start_lead_time(records: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """The live lead time job: topic records to per-issue rows, every touched issue per batch."""
    return start_update_changelog(live_lead_time(topic_milestones(records)), changelog, checkpoint, trigger,
                                  state_partitions=state_partitions)


def build_messages(records: DataFrame) -> DataFrame:
    p = parsed_topic(records, "partition", "offset")
    return (p.where(F.col("m.build_id").isNotNull())
            .select("partition", "offset", F.col("m.build_id").alias("build_id"),
                    F.col("m.commit_id").alias("commit_id"),
                    parse_event_time("m.build_end_time").alias("ci_build_completion_time")))


def commit_messages(records: DataFrame) -> DataFrame:
    p = parsed_topic(records)
    return (p.where(F.col("m.issue_id").isNotNull() & F.col("m.commit_id").isNotNull())
            .select(F.col("m.commit_id").alias("commit_id"), F.col("m.issue_id").alias("issue_id")))


def attributed_builds(builds: DataFrame, commits: DataFrame) -> DataFrame:
    """Each build message with the issue of every commit message of its commit.

    A stream-stream inner join without watermark: both sides stay in state, so a build is
    matched whether it arrives before or after its commit.
    """
    j = builds.join(commits, "commit_id", "inner")
    return j.select("partition", "offset", "build_id", "commit_id", "issue_id", "ci_build_completion_time")


def start_build_attribution(builds_records: DataFrame, commits_records: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append attributed builds to a table. The two record streams may read the same topic."""
    return start_append_table(attributed_builds(build_messages(builds_records), commit_messages(commits_records)),
                              path, checkpoint, trigger, state_partitions)


EVENT_COLUMNS = ("issue_id string, commit_id string, build_id string, created timestamp, committed timestamp, "
                 "built timestamp, deployed timestamp")


def event_columns(records: DataFrame) -> DataFrame:
    """The keys and milestone instants of each message: all that the attributed figures need."""
    return parsed_topic(records).select(
        "m.issue_id", "m.commit_id", "m.build_id", *milestone_times())


def event_columns_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stored event columns read back as a stream (only committed files)."""
    return spark.readStream.schema(EVENT_COLUMNS).parquet(path)


def keyed_events(events: DataFrame, build_events: DataFrame, commit_events: DataFrame) -> DataFrame:
    """Milestones of messages with an issue key, plus builds attributed to their commits' issues.

    Takes event columns; the three frames may read the same table. Only (commit_id, build end)
    and (commit_id, issue_id) enter the join, so its unbounded state holds two short columns per
    message, and a build is matched whether it arrives before or after its commit.
    """
    keyed = events.where(F.col("issue_id").isNotNull())
    builds = build_events.where(F.col("build_id").isNotNull() & F.col("commit_id").isNotNull()).select("commit_id", "built")
    commits = (commit_events.where(F.col("issue_id").isNotNull() & F.col("commit_id").isNotNull())
               .select("commit_id", "issue_id"))
    return union_milestones(keyed.select("issue_id", "created", "committed", "built", "deployed"),
                            builds.join(commits, "commit_id", "inner").select("issue_id", "built"))


def start_event_columns(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """First step of the attributed live job: each message is read and parsed once, into a table."""
    return start_append_table(event_columns(records), path, checkpoint, trigger)


def start_keyed_events(spark: SparkSession, events: str, path: str, checkpoint: str, trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Second step: keyed milestone events from the table of event columns, appended to a table."""
    return start_append_table(keyed_events(*[event_columns_stream(spark, events) for _ in range(3)]), path,
                              checkpoint, trigger, state_partitions)


def keyed_events_stream(spark: SparkSession, path: str) -> DataFrame:
    """The keyed milestone table read back as a stream (only committed files)."""
    schema = "issue_id string, created timestamp, committed timestamp, built timestamp, deployed timestamp"
    return spark.readStream.schema(schema).parquet(path)


def start_attributed_lead_time(spark: SparkSession, keyed_path: str, changelog: str, checkpoint: str,
                               trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Last step: per-issue lead time over the keyed milestone table, into a change log."""
    return start_update_changelog(live_lead_time(keyed_events_stream(spark, keyed_path)), changelog, checkpoint,
                                  trigger, state_partitions=state_partitions)


def message_rate(records: DataFrame) -> DataFrame:
    """Messages and keyless messages per UTC clock hour of the send time; late rows update old hours."""
    p = parsed_topic(records, "timestamp")
    g = p.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count("*").alias("messages"), F.count(F.when(F.col("m.issue_id").isNull(), True)).alias("keyless"))
    return g.select(F.col("w.start").alias("window_start"), "messages", "keyless")


def milestone_landing(records: DataFrame) -> DataFrame:
    """Sparse milestone rows (texts unchanged) with their topic position, one per record."""
    p = parsed_topic(records, "partition", "offset")
    return p.select("partition", "offset", *[F.col(f"m.{c}").alias(c) for c in
                                             ("issue_id", "issue_created_time", "commit_id", "commit_time",
                                              "build_end_time", "deploy_end_time")])


def feed_issue_state(issues: DataFrame, commits: DataFrame, builds: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per (tenant, issue) lead time over the four feed tables read as streams and merged."""
    events = milestone_rows(Feeds(issues, commits, builds, deployments))
    return lead_time_from_milestones(events, ["tenant_id", "issue_id"]).select("tenant_id", *RESULT_COLUMNS)


def reconcile(stream_rows: DataFrame, batch_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ between a live result and a batch recomputation.

    ``side`` is 'stream' or 'batch' for a key present on one side only, 'both' when values
    differ. Keys and values compare NULL-safely.
    """
    values = [c for c in stream_rows.columns if c not in keys]
    s = stream_rows.select(*keys, *[F.col(c).alias(f"s_{c}") for c in values]).withColumn("_s", F.lit(True))
    b = batch_rows.select(*[F.col(k).alias(f"b_{k}") for k in keys],
                          *[F.col(c).alias(f"b_{c}") for c in values]).withColumn("_b", F.lit(True))
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"b_{k}"))
        cond = e if cond is None else cond & e
    j = s.join(b, cond, "full_outer")
    differs = None
    for c in values:
        d = ~F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))
        differs = d if differs is None else differs | d
    side = (F.when(F.col("_b").isNull(), F.lit("stream"))
            .when(F.col("_s").isNull(), F.lit("batch"))
            .when(differs, F.lit("both")))
    out = j.select(*[F.coalesce(F.col(k), F.col(f"b_{k}")).alias(k) for k in keys], side.alias("side"))
    return out.where(F.col("side").isNotNull())


OWN_IDS = {feed: FEED_FIELDS[feed][0] for feed in ("builds", "deployments", "commits", "issues")}


def message_feed() -> Column:
    """The feed of a parsed message ``m``, told by the id that it carries, else NULL.

    Builds and deployments also name other keys, so their own ids are looked for first.
    """
    return F.coalesce(*[F.when(F.col(f"m.{own}").isNotNull(), F.lit(feed)) for feed, own in OWN_IDS.items()])


def feed_records(records: DataFrame) -> DataFrame:
    """The newest version of every record on the topic: ``feed``, ``record_id`` and the feed's fields.

    The message sent last counts as a whole (ties: the later place on the topic), so neither order
    of arrival nor repeats change the result.
    """
    p = parsed_topic(records, "timestamp", "topic", "partition", "offset")
    p = p.withColumn("feed", message_feed()).where(F.col("feed").isNotNull())
    record_id = F.coalesce(*[F.col(f"m.{own}") for own in OWN_IDS.values()])
    fields = [F.when(F.col("feed").isin(*[f for f in OWN_IDS if c in FEED_FIELDS[f]]), F.col(f"m.{c}")).alias(c)
              for c in UNION_FIELDS]
    newest = p.groupBy("feed", record_id.alias("record_id")).agg(
        F.max_by(F.struct(*fields), F.struct("timestamp", "topic", "partition", "offset")).alias("r"))
    return newest.select("feed", "record_id", *[F.col(f"r.{c}").alias(c) for c in UNION_FIELDS])


def start_feed_tables(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Keep a table per feed under ``path`` current with the newest version of every record."""
    w = (feed_records(records).writeStream.outputMode("update").foreachBatch(PartedWriter(path, "feed"))
         .option("checkpointLocation", checkpoint))
    return _start(_trigger(w, trigger), records.sparkSession, state_partitions)
