"""Watching the live job, reading its saved state, and moving that state to other partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadline.sources.tables import read_table
from leadline.streaming import lead_time as live
from leadline.streaming.monitor import batch_figures, issue_log, message_figures, start_watched_lead_time
from leadline.streaming.sinks import latest_rows, read_changelog
from leadline.streaming.sources import segment_topic_stream
from leadline.streaming.state import issue_state, move_state
from tests.compare import same_rows
from tests.test_streaming import ONCE, SCHEMA, land, msg, run

# made-up messages: of each feed, without a feed, unreadable, and repeated
PAYLOADS = ['{"issue_id":"A","issue_created_time":"2025-01-01"}', '{"commit_id":"c","issue_id":"A"}', '{"commit_id":"c"}',
            '{"build_id":"b","commit_id":"c"}', '{"deployment_id":"d","issue_id":"A"}', '{"status":"x"}', "oops", '{"issue_id":"A"}] junk', ""]


def test_a_moved_job_goes_on_with_other_partitions(spark, sf0001, tmp_path):
    topic = read_table(spark, sf0001, "feed_messages")
    first = topic.where("offset % 3 != 0")
    land(first, f"{tmp_path}/topic")
    run(live.start_lead_time(segment_topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/log", f"{tmp_path}/old", ONCE, 2))
    move_state(spark, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/new-log", 5)
    same_rows(issue_state(spark, f"{tmp_path}/new").collect(), issue_state(spark, f"{tmp_path}/old").collect())
    rest = topic.where("offset % 3 = 0")
    land(rest, f"{tmp_path}/topic")
    query = live.start_lead_time(segment_topic_stream(spark, f"{tmp_path}/topic"), f"{tmp_path}/new-log", f"{tmp_path}/new", ONCE)
    run(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == rest.count()  # nothing is read again
    saved = spark.read.format("statestore").load(f"{tmp_path}/new")
    assert saved.select("partition_id").distinct().count() == 5
    want = live.live_lead_time(live.topic_milestones(topic))
    same_rows(latest_rows(read_changelog(spark, f"{tmp_path}/new-log"), ["issue_id"]).collect(), want.collect())
    state = issue_state(spark, f"{tmp_path}/new").select("issue_id", *[f"last_{x}_time" for x in ("created", "commit", "build_end", "deploy_end")])
    same_rows(state.collect(), want.drop("total_lead_time_hours").collect())


def test_message_figures_add_up_over_batches_and_retries(spark, tmp_path, capsys):
    messages = [msg(k, p) for k, p in enumerate(PAYLOADS + PAYLOADS[:2])] + [(None, None, "t", 0, 99, msg(99, "")[5], 0)]
    topic = spark.createDataFrame(messages, SCHEMA)
    for part in ("offset < 4", "offset >= 4"):
        land(topic.where(part), f"{tmp_path}/topic", 2)
        run(start_watched_lead_time(segment_topic_stream(spark, f"{tmp_path}/topic", 1), f"{tmp_path}/log", f"{tmp_path}/ck", ONCE, 2))
    got = {r.kind: (r.messages, r.keyless) for r in message_figures(spark, f"{tmp_path}/log").collect()}
    assert got == {"issues": (2, 0), "commits": (3, 1), "builds": (1, 1), "deployments": (1, 0), "other": (1, 1), "unreadable": (4, 4)}
    figures = batch_figures(spark, f"{tmp_path}/log")
    assert figures.select("batch_id").distinct().count() > 1 and figures.agg(F.sum("messages")).first()[0] == len(messages)
    same_rows(latest_rows(issue_log(spark, f"{tmp_path}/log"), ["issue_id"]).collect(),
              live.live_lead_time(live.topic_milestones(topic)).collect())
    shown = capsys.readouterr().out
    assert "Batch 0" in shown and "total_lead_time_hours" in shown and "2025-01-01" in shown
