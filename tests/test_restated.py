"""Each batch job equals its SQL restatement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from leadline.plans import batch, batch_sql, topic, topic_sql
from tests.compare import assert_same

CASES = [
    (batch.lead_time_paths, batch_sql.LEAD_TIME_PATHS_SQL),
    (batch.lead_time_by_issue, batch_sql.LEAD_TIME_BY_ISSUE_SQL),
    (batch.lead_time_by_issue_attributed, batch_sql.LEAD_TIME_BY_ISSUE_ATTRIBUTED_SQL),
    (batch.issue_commit_join, batch_sql.ISSUE_COMMIT_JOIN_SQL),
    (batch.commit_build_join, batch_sql.COMMIT_BUILD_JOIN_SQL),
    (batch.issue_deployment_join, batch_sql.ISSUE_DEPLOYMENT_JOIN_SQL),
    (batch.lead_time_percentiles, batch_sql.LEAD_TIME_PERCENTILES_SQL),
    (batch.tenant_lead_time_summary, batch_sql.TENANT_LEAD_TIME_SUMMARY_SQL),
    (batch.monthly_lead_time_trend, batch_sql.MONTHLY_LEAD_TIME_TREND_SQL),
    (batch.slowest_issues_per_tenant, batch_sql.SLOWEST_ISSUES_PER_TENANT_SQL),
    (batch.lead_time_fanout, batch_sql.LEAD_TIME_FANOUT_SQL),
    (batch.incomplete_issues, batch_sql.INCOMPLETE_ISSUES_SQL),
    (batch.negative_lead_times, batch_sql.NEGATIVE_LEAD_TIMES_SQL),
    (batch.stage_durations, batch_sql.STAGE_DURATIONS_SQL),
    (batch.feed_duplicate_rows, batch_sql.FEED_DUPLICATE_ROWS_SQL),
    (batch.orphan_references, batch_sql.ORPHAN_REFERENCES_SQL),
    (batch.issue_key_variants, batch_sql.ISSUE_KEY_VARIANTS_SQL),
    (batch.cross_tenant_keys, batch_sql.CROSS_TENANT_KEYS_SQL),
    (batch.issue_created_twice, batch_sql.ISSUE_CREATED_TWICE_SQL),
    (batch.time_text_quality, batch_sql.TIME_TEXT_QUALITY_SQL),
    (batch.parse_event_time, batch_sql.PARSE_EVENT_TIME_SQL),
    (batch.table_row_count, batch_sql.TABLE_ROW_COUNT_SQL),
    (batch.deployment_frequency, batch_sql.DEPLOYMENT_FREQUENCY_SQL),
    (batch.build_outcomes, batch_sql.BUILD_OUTCOMES_SQL),
    (batch.stage_breakdown, batch_sql.STAGE_BREAKDOWN_SQL),
    (batch.change_lead_time, batch_sql.CHANGE_LEAD_TIME_SQL),
    (batch.time_to_restore, batch_sql.TIME_TO_RESTORE_SQL),
    (batch.delivery_scorecard, batch_sql.DELIVERY_SCORECARD_SQL),
    (batch.issue_backlog_by_day, batch_sql.ISSUE_BACKLOG_BY_DAY_SQL),
    (batch.review_wait, batch_sql.REVIEW_WAIT_SQL),
    (batch.tenant_sla_breaches, batch_sql.TENANT_SLA_BREACHES_SQL),
    (batch.lead_time_path_percentiles, batch_sql.LEAD_TIME_PATH_PERCENTILES_SQL),
    (batch.flaky_commits, batch_sql.FLAKY_COMMITS_SQL),
    (batch.build_load_peaks, batch_sql.BUILD_LOAD_PEAKS_SQL),
    (batch.undelivered_share_by_age, batch_sql.UNDELIVERED_SHARE_BY_AGE_SQL),
    (batch.delivery_routes, batch_sql.DELIVERY_ROUTES_SQL),
    (topic.restated_monthly_lead_time, topic_sql.RESTATED_MONTHLY_LEAD_TIME_SQL),
    (topic.message_redeliveries, topic_sql.MESSAGE_REDELIVERIES_SQL),
    (topic.topic_offset_ranges, topic_sql.TOPIC_OFFSET_RANGES_SQL),
    (topic.late_messages, topic_sql.LATE_MESSAGES_SQL),
    (topic.topic_replay_from_time, topic_sql.TOPIC_REPLAY_FROM_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql_on_odd_rows(spark, odd, job, sql):
    """The same on a small copy full of NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, odd), sql, odd)


TOPIC_CASES = [
    (topic.mixed_event_parse, topic_sql.MIXED_EVENT_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", TOPIC_CASES, ids=[c[0].__name__ for c in TOPIC_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_job_equals_sql(spark, scale, job, sql):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_definitions_equal_sql(spark, scale):
    """The live jobs' final rows are these batch definitions over the topic (checked elsewhere)."""
    import os
    from leadline.sources.tables import read_table
    from leadline.streaming import lead_time as live
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    m = read_table(spark, folder, "feed_messages")
    assert_same(live.live_lead_time(live.topic_milestones(m)), topic_sql.STREAM_LEAD_TIME_SQL, folder)
    assert_same(live.live_lead_time(live.keyed_events(*[live.event_columns(m)] * 3)), topic_sql.STREAM_LEAD_TIME_ATTRIBUTED_SQL, folder)
    assert_same(live.attributed_builds(live.build_messages(m), live.commit_messages(m)),
                topic_sql.STREAM_BUILD_ATTRIBUTION_SQL, folder)
    assert_same(live.message_rate(m), topic_sql.STREAM_MESSAGE_RATE_SQL, folder)
    assert_same(live.milestone_landing(m), topic_sql.STREAM_MILESTONE_LANDING_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_scan_equals_sql(spark, scale):
    import os
    from leadline.plans import landing
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(landing.feed_document_scan(spark, folder), topic_sql.FEED_DOCUMENT_SCAN_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_validation_equals_sql(spark, scale):
    import os
    from leadline.plans import landing
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(landing.feed_file_validation(spark, folder), topic_sql.FEED_FILE_VALIDATION_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_files_equal_sql(spark, scale):
    import os
    from leadline.plans import landing
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(landing.duplicate_landing_files(spark, folder), topic_sql.DUPLICATE_LANDING_FILES_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_inference_equals_sql(spark, scale):
    import os
    from leadline.plans import landing
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(landing.feed_schema_inference(spark, folder), topic_sql.FEED_SCHEMA_INFERENCE_SQL, folder)
