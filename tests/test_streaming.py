"""Live jobs: final rows equal a batch computation, whatever the order, repeats or restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadline.sources.tables import read_table
from leadline.streaming import lead_time as live
from leadline.streaming.sinks import latest_rows, read_changelog
from leadline.streaming.sources import kafka_options, segment_topic_stream
from tests.compare import same_rows

ONCE = {"availableNow": True}


def run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def land(df, folder, files=4):
    df.repartition(files).write.mode("append").parquet(folder)


def test_lead_time_stream_equals_batch_after_restarts(spark, sf0001, work):
    topic = read_table(spark, sf0001, "feed_messages")
    newest_first = topic.orderBy(F.col("timestamp").desc())
    parts = newest_first.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts + [topic.limit(50)]):
        land(part, f"{work}/topic")
        run(live.start_lead_time(segment_topic_stream(spark, f"{work}/topic", 1),
                                 f"{work}/log", f"{work}/ck", ONCE))
    log = read_changelog(spark, f"{work}/log")
    assert log.select("batch_id").distinct().count() >= 4
    streamed = latest_rows(log, ["issue_id"])
    batch = live.live_lead_time(live.topic_milestones(topic))
    same_rows(streamed.collect(), batch.collect())
    assert live.reconcile(streamed, batch, ["issue_id"]).count() == 0


def test_change_log_file_cap(spark, work):
    from leadline.streaming.sinks import ChangelogWriter
    ChangelogWriter(f"{work}/log", files=2)(spark.range(100).repartition(10).selectExpr("id AS issue_id"), 3)
    assert len(spark.read.parquet(f"{work}/log").inputFiles()) == 2


def test_retried_batch_replaces_its_entry(spark, work):
    from leadline.streaming.sinks import ChangelogWriter
    w = ChangelogWriter(f"{work}/log")
    df = spark.createDataFrame([("A", 1)], "issue_id string, v int")
    w(df, 0)
    w(spark.createDataFrame([("A", 2)], "issue_id string, v int"), 0)
    assert [tuple(r) for r in read_changelog(spark, f"{work}/log").collect()] == [("A", 2, 0)]


SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def msg(offset, payload):
    return (None, bytearray(payload.encode()), "t", 0, offset, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=offset), 0)


def test_builds_before_their_commit_are_attributed(spark, work):
    first = spark.createDataFrame([msg(0, '{"build_id":"B1","commit_id":"C1","build_end_time":"2025-01-02T00:00:00"}'),
                                   msg(1, '{"issue_id":"I-1","issue_created_time":"2025-01-01T00:00:00"}')], SCHEMA)
    later = spark.createDataFrame([msg(2, '{"commit_id":"C1","issue_id":"I-1","commit_time":"2025-01-01T06:00:00"}'),
                                   msg(3, '{"deployment_id":"D1","issue_id":"I-1","deploy_end_time":"2025-01-03T00:00:00"}'),
                                   msg(4, '{"build_id":"B2","commit_id":"C1","build_end_time":"2025-01-02T12:00:00"}')],
                                  SCHEMA)
    for part in (first, later):
        land(part, f"{work}/topic", 1)
        src = [segment_topic_stream(spark, f"{work}/topic") for _ in range(3)]
        run(live.start_event_columns(src[0], f"{work}/events", f"{work}/ck0", ONCE))
        run(live.start_keyed_events(spark, f"{work}/events", f"{work}/keyed", f"{work}/ck1", ONCE))
        run(live.start_attributed_lead_time(spark, f"{work}/keyed", f"{work}/log", f"{work}/ck2", ONCE))
        run(live.start_build_attribution(src[1], src[2], f"{work}/builds", f"{work}/ck3", ONCE))
    rows = latest_rows(read_changelog(spark, f"{work}/log"), ["issue_id"]).collect()
    assert len(rows) == 1 and rows[0].issue_id == "I-1"
    assert rows[0].ci_build_completion_time == dt.datetime(2025, 1, 2, 12)
    assert rows[0].total_lead_time_hours == 48.0
    pairs = sorted((r.build_id, r.issue_id) for r in spark.read.parquet(f"{work}/builds").collect())
    assert pairs == [("B1", "I-1"), ("B2", "I-1")]


def test_message_rate_counts_late_rows_in_their_hour(spark, work):
    a = spark.createDataFrame([msg(0, '{"issue_id":"I"}'), msg(7200, '{"build_id":"B"}')], SCHEMA)
    late = spark.createDataFrame([msg(1, "oops")], SCHEMA)
    for part in (a, late):
        land(part, f"{work}/topic", 1)
        run(live.start_update_changelog(live.message_rate(segment_topic_stream(spark, f"{work}/topic")),
                                        f"{work}/log", f"{work}/ck", ONCE))
    got = sorted(tuple(r) for r in latest_rows(read_changelog(spark, f"{work}/log"), ["window_start"]).collect())
    assert got == [(dt.datetime(2025, 1, 1, 0), 2, 1), (dt.datetime(2025, 1, 1, 2), 1, 1)]


def test_landing_is_exactly_once_across_restarts(spark, sf0001, work):
    topic = read_table(spark, sf0001, "feed_messages")
    a, b = topic.randomSplit([1.0, 1.0], seed=5)
    for part in (a, b):
        land(part, f"{work}/topic")
        run(live.start_append_table(live.milestone_landing(segment_topic_stream(spark, f"{work}/topic", 1)),
                                    f"{work}/table", f"{work}/ck", ONCE))
    run(live.start_append_table(live.milestone_landing(segment_topic_stream(spark, f"{work}/topic", 1)),
                                f"{work}/table", f"{work}/ck", ONCE))
    assert spark.read.parquet(f"{work}/table").count() == topic.count()


def test_kafka_options_take_everything_as_parameters():
    o = kafka_options("broker:9092", "events", starting_offsets="earliest", security_protocol="SASL_PLAINTEXT",
                      sasl_mechanism="SCRAM-SHA-256", username="u", password="p")
    assert o["subscribe"] == "events" and o["startingOffsets"] == "earliest"
    assert o["kafka.sasl.jaas.config"].startswith("org.apache.kafka.common.security.scram.ScramLoginModule required")
    assert "kafka.sasl.jaas.config" not in kafka_options("b:1", "t")


def test_compacted_log_reads_the_same_newest_rows(spark, sf0001, work):
    from leadline.streaming.sinks import compact_changelog, latest_rows_compacted
    topic = read_table(spark, sf0001, "feed_messages")
    parts = topic.randomSplit([1.0, 1.0, 1.0], seed=11)
    for k, part in enumerate(parts):
        land(part, f"{work}/topic", 2)
        run(live.start_lead_time(segment_topic_stream(spark, f"{work}/topic", 1), f"{work}/log", f"{work}/ck", ONCE))
        if k < 2:
            assert compact_changelog(spark, f"{work}/log", f"{work}/snap", ["issue_id"]) is not None
    full = latest_rows(read_changelog(spark, f"{work}/log"), ["issue_id"]).collect()
    same_rows(latest_rows_compacted(spark, f"{work}/log", f"{work}/snap", ["issue_id"]).collect(), full)
    same_rows(full, live.live_lead_time(live.topic_milestones(topic)).collect())


def test_compaction_leaves_an_unfinished_batch_for_later(spark, work):
    from leadline.streaming.sinks import compact_changelog, latest_rows_compacted
    log, snap = f"{work}/half/log", f"{work}/half/snap"
    rows = spark.createDataFrame([("A", 1), ("B", 1)], "issue_id string, v int")
    rows.where("v = 0 OR issue_id = 'A'").write.parquet(f"{log}/batch_id=0")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")  # as if the write broke off
    try:
        rows.where("issue_id = 'A'").write.parquet(f"{log}/batch_id=1")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert compact_changelog(spark, log, snap, ["issue_id"]) == 0
    rows.write.mode("overwrite").parquet(f"{log}/batch_id=1")  # the retry
    assert {r.issue_id for r in latest_rows_compacted(spark, log, snap, ["issue_id"]).collect()} == {"A", "B"}


def test_feed_tables_keep_the_newest_version_of_a_record(spark, work):
    new, old = '{"issue_id":"I","status":"Done"}', '{"issue_id":"I","status":"Open","issue_created_time":"2025"}'
    for part in ([msg(5, new), msg(6, '{"build_id":"B","commit_id":"C","issue_id":"I"}')], [msg(1, old), msg(2, "oops")]):
        land(spark.createDataFrame(part, SCHEMA), f"{work}/feeds/topic", 1)
        run(live.start_feed_tables(segment_topic_stream(spark, f"{work}/feeds/topic"), f"{work}/feeds/t", f"{work}/feeds/ck", ONCE))
    rows = {r.record_id: r for r in latest_rows(read_changelog(spark, f"{work}/feeds/t"), ["feed", "record_id"]).collect()}
    assert set(rows) == {"I", "B"}
    assert (rows["I"].status, rows["I"].issue_created_time) == ("Done", None)
    assert (rows["B"].feed, rows["B"].commit_id, rows["B"].issue_id) == ("builds", "C", None)


def test_feed_tables_are_compacted_up_to_the_jobs_last_batch(spark, work):
    from leadline.streaming.sinks import compact_changelog, latest_rows_compacted
    for k, status in enumerate(("Open", "Done", "Closed")):
        land(spark.createDataFrame([msg(k, f'{{"issue_id":"I","status":"{status}"}}'), msg(10 + k, f'{{"issue_id":"I-{k}"}}')], SCHEMA), f"{work}/topic", 1)
        run(live.start_feed_tables(segment_topic_stream(spark, f"{work}/topic"), f"{work}/t", f"{work}/ck", ONCE, 2))
        if k < 2:
            assert compact_changelog(spark, f"{work}/t/feed=issues", f"{work}/snap", ["record_id"], f"{work}/ck") == k
    snapshot = spark.read.parquet(f"{work}/snap/upto=1")
    assert {r.record_id: r.status for r in snapshot.collect()} == {"I": "Done", "I-0": None, "I-1": None}
    rows = latest_rows_compacted(spark, f"{work}/t/feed=issues", f"{work}/snap", ["record_id"]).collect()
    assert {r.record_id: r.status for r in rows} == {"I": "Closed", "I-0": None, "I-1": None, "I-2": None}


def test_a_message_is_parsed_once_for_all_its_columns(spark):
    records = spark.createDataFrame([(0, 0, bytearray(b"{}"))], "partition int, offset long, value binary")
    plan = live.build_messages(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_newest_rows_are_dealt_out_by_key_before_they_are_sorted(spark, work):
    spark.createDataFrame([(None, "a", 0), (None, "b", 1), ("k", "c", 0)], "key string, value string, batch_id int").write.parquet(f"{work}/log")
    newest = latest_rows(read_changelog(spark, f"{work}/log"), ["key"])
    below = newest._jdf.queryExecution().executedPlan().toString().partition("hashpartitioning")[2]
    assert below and "max_by" not in below
    assert sorted(map(tuple, newest.collect()), key=str) == [("k", "c"), (None, "b")]


def test_messages_are_decoded_once(spark, sf0001):
    plan = live.event_columns(read_table(spark, sf0001, "feed_messages"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(value#") == 1


def test_rows_in_state_are_not_counted(spark):
    session = spark.newSession()
    live.use_rocksdb_state(session)
    assert session.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
