"""Physical plans stay in the JVM, prune their scans and never pair rows without a key."""

from __future__ import annotations

import re

import pytest

from leadline.plans import batch, topic

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    batch.lead_time_paths, batch.lead_time_by_issue, batch.lead_time_by_issue_attributed, batch.lead_time_fanout,
    batch.incomplete_issues, batch.orphan_references, batch.slowest_issues_per_tenant, batch.time_text_quality,
    topic.mixed_event_parse, topic.topic_offset_ranges, topic.late_messages, topic.topic_replay_from_time,
], ids=lambda f: f.__name__)
def test_no_python_and_no_keyless_pairing(spark, sf0001, job, capsys):
    text = plan_text(job(spark, sf0001), capsys)
    assert not [w for w in FORBIDDEN if w in text]


def test_flagship_scans_read_only_needed_columns(spark, sf0001, capsys):
    text = plan_text(batch.lead_time_paths(spark, sf0001), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert not cols & {"issue_resolved_time", "status", "branch", "build_start_time", "build_status",
                           "deploy_start_time", "deploy_status"}, s
    assert "IsNotNull(issue_id)" in text and "IsNotNull(commit_id)" in text


def test_top_k_is_limited_before_the_shuffle(spark, sf0001, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(batch.slowest_issues_per_tenant(spark, sf0001), capsys)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_topic_records_are_parsed_once(spark, sf0001, capsys):
    text = plan_text(topic.mixed_event_parse(spark, sf0001), capsys)
    assert len(re.findall(r"from_json\(", text.split("===")[0] if "===" in text else text)) >= 1
    project = [l for l in text.splitlines() if "from_json(" in l]
    assert all(l.count("from_json(") == 1 for l in project)


def test_live_aggregation_combines_before_the_state_shuffle(spark, sf0001, tmp_path, capsys):
    from leadline.sources.tables import read_table
    from leadline.streaming import lead_time as live
    from leadline.streaming.sources import segment_topic_stream
    read_table(spark, sf0001, "feed_messages").write.parquet(str(tmp_path / "topic"))
    result = live.live_lead_time(live.topic_milestones(segment_topic_stream(spark, str(tmp_path / "topic"))))
    text = plan_text(result, capsys)
    assert "StateStoreSave" in text and "partial_max" in text
    assert text.index("StateStoreSave") < text.index("partial_max")
    assert not [w for w in FORBIDDEN if w in text]
