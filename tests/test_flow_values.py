"""Delivery figures worked out by hand on a few made-up rows with ties, NULLs and repeated rows."""

from __future__ import annotations

import datetime as dt

import pytest

from leadline.operators import flow
from leadline.operators.messages import restated_monthly_lead_time
from leadline.sources.tables import Feeds
from tests.test_streaming import SCHEMA

ISSUE = "tenant_id string, issue_id string, issue_created_time string, issue_resolved_time string, status string"
COMMIT = "tenant_id string, commit_id string, issue_id string, commit_time string, branch string"
BUILD = "tenant_id string, build_id string, commit_id string, build_start_time string, build_end_time string, build_status string"
DEPLOYMENT = "tenant_id string, deployment_id string, issue_id string, deploy_start_time string, deploy_end_time string, deploy_status string"


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_scorecard(spark):
    commits = spark.createDataFrame([("t", "c1", "A", "2025-01-01T00:00:00", "m"), ("t", "c2", "A", "2025-01-01T06:00:00", "m"),
                                     ("t", "c2", "A", "2025-01-01T06:00:00", "m"), ("t", "c3", "B", "soon", "m")], COMMIT)
    failed = ("t", "d1", "A", None, "2025-01-01T10:00:00", " Failure ")
    deployments = spark.createDataFrame([failed, failed, ("t", "d2", "A", None, "2025-01-01T12:00:00", "SUCCESS"), ("t", "d3", "B", None, "never", "failure"),
                                         ("t", "d4", "B", None, "2025-02-01T00:00:00Z", "running")], DEPLOYMENT)
    # both commits reach the deployment at 10:00, after 10 and 4 hours; it was mended two hours later
    assert rows(flow.delivery_scorecard(commits, deployments)) == [("t", day("2025-01-01"), 2, 0.5, 7.0, 2.0), ("t", day("2025-02-01"), 1, None, None, None)]


def test_next_deployments_are_found_without_a_join(spark):
    commits = spark.createDataFrame([("t", "c1", "A", "2025-01-01T10:30:00", "m"), ("t", "c1", "A", "2025-01-01T10:30:00", "m"), ("t", "c2", "A", "2025-01-01T10:50:00", "m"),
                                     ("t", "c3", "A", "2025-01-01T12:00:00", "m"), ("t", "c4", "A", "2025-01-03", "m"), ("t", "c5", "A", "soon", "m"), ("t", None, "A", "2025-01-01", "m"),
                                     ("u", "c1", "A", "2025-01-01", "m"), (None, "c1", "A", "2025-01-01", "m"), ("t", "c6", None, "2025-01-01", "m")], COMMIT)
    deployments = spark.createDataFrame([(t, f"d{i}", issue, None, end, status) for i, (t, issue, end, status) in enumerate([
        ("t", "A", "2025-01-01T10:30:00", "failure"), ("t", "A", "2025-01-01T10:30:00", "success"), ("t", "A", "2025-01-01T12:00:00", "failure"),
        ("t", "A", "2025-01-02T09:00:00", "success"), ("t", "A", "never", "failure"), ("t", None, "2025-01-01", "failure"), ("t", None, "2025-01-02", "success"),
        (None, "A", "2025-01-01", "failure"), (None, "A", "2025-01-02", "success"), ("u", "B", "2025-01-02", "success")])], DEPLOYMENT)
    change, restore = flow.change_lead_time(commits, deployments), flow.time_to_restore(deployments.union(deployments))
    # an end at the time of a commit counts for it; that of a failure does not end the failure
    assert rows(change.select("tenant_id", "commit_id", "deployed_at", "hours")) == sorted([
        ("t", "c1", at("2025-01-01 10:30"), 0.0), ("t", "c2", at("2025-01-01 12:00"), 1.17), ("t", "c3", at("2025-01-01 12:00"), 0.0), ("t", "c4", None, None),
        ("t", "c5", None, None), ("t", None, at("2025-01-01 10:30"), 10.5), ("u", "c1", None, None), (None, "c1", None, None)], key=str)
    assert rows(restore.select("deployment_id", "failed_at", "restored_at", "hours")) == [
        ("d0", at("2025-01-01 10:30"), at("2025-01-02 09:00"), 22.5), ("d2", at("2025-01-01 12:00"), at("2025-01-02 09:00"), 21.0),
        ("d4", None, None, None), ("d5", at("2025-01-01"), None, None), ("d7", at("2025-01-01"), None, None)]
    for result in (change, restore):
        assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_backlog(spark):
    issues = spark.createDataFrame([("t", "A", "2025-01-01T10:00:00", None, "x"), ("t", "A", "2025-01-03", "2025-01-02T09:00:00", "x"),
                                    ("t", "B", "2025-01-02T23:30:00-01:00", "2025-01-01", "x"), ("t", "C", "2025-01-02", "no", None), ("t", "C", "2025-01-02", "no", None),
                                    ("t", "D", None, "2025-01-01", "x"), ("u", "A", "2025-01-05", None, "x")], ISSUE)
    # B opens on the 3rd, an hour zone away, and closes when it opens
    assert rows(flow.issue_backlog_by_day(issues)) == [
        ("t", day("2025-01-01"), 1, 0, 1), ("t", day("2025-01-02"), 1, 1, 1), ("t", day("2025-01-03"), 1, 1, 1), ("u", day("2025-01-05"), 1, 0, 1)]


def test_review_wait(spark):
    commits = spark.createDataFrame([("t", "b", "A", "2025-01-01T10:00:00", "m"), ("t", "a", "A", "2025-01-01T10:00:00Z", "m"), ("t", "0", "A", "2025-01-01", "m"),
                                     ("t", "z", "B", "?", "m"), ("t", "c", None, "2025-01-01", "m"), ("t", "d", "C", "2025-01-02", "m")], COMMIT)
    builds = spark.createDataFrame([("t", "1", "a", "2025-01-01T12:30:00", None, "success "), ("t", "2", "a", "2025-01-01T11:00:00", None, "Failure"),
                                    ("t", "3", "a", "2025-01-01T13:00:00", None, "SUCCESS"), ("t", "4", "b", "2025-01-01T10:00:01", None, "Success"),
                                    ("u", "5", "d", "2025-01-03", None, "Success")], BUILD)
    assert rows(flow.review_wait(commits, builds)) == [
        ("t", "A", "a", at("2025-01-01 10:00:00"), at("2025-01-01 12:30:00"), 2.5), ("t", "B", None, None, None, None),
        ("t", "C", "d", at("2025-01-02 00:00:00"), None, None)]


def test_target_breaches(spark):
    by_issue = spark.createDataFrame([("t", "A", 10.0), ("t", "B", 10.01), ("t", None, 99.0), ("t", "C", None), ("u", "A", 99.0), ("v", "A", 99.0)],
                                     "tenant_id string, issue_id string, total_lead_time_hours double")
    settings = spark.createDataFrame([("t", 10.0), ("u", None)], "tenant_id string, lead_time_target_hours double")
    assert rows(flow.tenant_sla_breaches(by_issue, settings)) == [("t", "B", 10.01, 10.0)]


@pytest.fixture
def builds(spark):
    one = ("t", "1", "c", "2025-01-01T10:00:00", "2025-01-01T10:30:00", "failure")
    return spark.createDataFrame([
        one, one, ("t", "2", "c", "2025-01-01T10:30:00", "2025-01-01T12:00:00", " SUCCESS"), ("t", "3", "c", "2025-01-01T10:10:00", "2025-01-01T10:00:00", "Failure"),
        ("t", "4", "d", "2025-01-01T10:20:00.5", "2025-01-02T00:00:01", "failure"), ("t", "5", None, "2025-01-02T00:00:00", "2025-01-02T01:00:00", "success"),
        ("t", "6", "d", "2025-01-02T00:00:01", "2025-01-02T01:00:00", None), ("u", "7", "c", "?", "2025-01-02", "success")], BUILD)


def test_flaky_commits(builds):
    assert rows(flow.flaky_commits(builds)) == [("t", "c", 2, 1, 0.5)]


def test_load_peaks(builds):
    # at 10:30 the first build no longer runs; on the 2nd the long one still does at midnight, and not a second later
    assert rows(flow.build_load_peaks(builds)) == [("t", day("2025-01-01"), 3, 2, at("2025-01-01 10:20:00.5")), ("t", day("2025-01-02"), 2, 2, at("2025-01-02 00:00:00"))]


def test_undelivered_share(spark):
    issues = spark.createDataFrame([("t", k, t, None, None) for k, t in (("A", "2025-01-01"), ("A", "2025-01-09"), ("B", "2025-01-01"), ("C", "2025-01-03"), ("D", "2025-01-08"),
                                                                         ("E", "2025-02-01"), ("F", None))] + [("u", "A", "2025-01-01", None, None)], ISSUE)
    deployments = spark.createDataFrame([("t", "1", "A", None, "2025-01-02T23:59:59", "failure"), ("t", "2", "B", None, "2024-12-01", "success"),
                                         ("t", "3", "C", None, "2025-01-08", "success"), ("t", "4", None, None, "2025-01-09", None)], DEPLOYMENT)
    # ages: A delivered at 1 day, C at 5; B followed for 8 days and D for 1; E starts after the last deployment
    assert [(*r[:4], round(r[4], 9)) for r in rows(flow.undelivered_share_by_age(issues, deployments))] == [("t", 1, 4, 1, 0.75), ("t", 5, 2, 1, 0.375)]


def test_routes(spark):
    feeds = Feeds(
        spark.createDataFrame([("t", "A", "2025-01-01", None, None), ("t", "B", None, None, None), ("t", "C", "2025-01-05", None, None)], ISSUE),
        spark.createDataFrame([("t", "c", "A", "2025-01-01", "m"), ("t", "c", "A", "2025-01-02T10:00:00", "m"), ("t", "d", "A", "2025-01-03", "m"), ("t", "e", "Z", "2025-01-03", "m")], COMMIT),
        spark.createDataFrame([("t", "1", "c", None, "2025-01-02T12:00:00", "Failure"), ("t", "2", "c", None, "2025-01-02T12:00:00", "x"), ("t", "3", "d", None, "2025-01-04", None)], BUILD),
        spark.createDataFrame([("t", "1", "A", None, "2025-01-04", "rolledback"), ("t", "2", "C", None, "2025-01-04", "failed")], DEPLOYMENT))
    assert rows(flow.delivery_routes(feeds)) == [
        ("t", "", 1), ("t", "created > commit > build > build failed > commit > build > deploy failed", 1), ("t", "deploy > created", 1)]


def test_restated_months(spark):
    def sent(offset, when, payload):
        return (None, bytearray(payload.encode()), "t", 0, offset, at(when), 0)

    messages = [sent(0, "2025-01-10", '{"issue_id":"A","issue_created_time":"2025-01-10T00:00:00"}'),
                sent(1, "2025-01-20", '{"issue_id":"A","deployment_id":"d","deploy_end_time":"2025-01-10T10:00:00"}'),
                sent(2, "2025-02-05", '{"issue_id":"A","issue_created_time":"2025-01-09T14:00:00"}'),  # late: created ten hours before
                sent(3, "2025-03-01", '{"issue_id":"B","issue_created_time":"2025-02-01T00:00:00"}'),
                sent(4, "2025-03-01", '{"issue_id":"B","deployment_id":"d","deploy_end_time":"2025-02-01T02:00:00"}')]
    got = rows(restated_monthly_lead_time(spark.createDataFrame(messages + messages[:2], SCHEMA)))
    assert got == [(day("2025-01-01"), 1, 10.0, 1, 20.0), (day("2025-02-01"), 0, None, 1, 2.0)]


def test_routes_read_times_once(spark, tmp_path):
    tables = {}
    for name, columns in (("issues", ISSUE), ("commits", COMMIT), ("builds", BUILD), ("deployments", DEPLOYMENT)):
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / name))
        tables[name] = spark.read.parquet(str(tmp_path / name))
    plan = flow.delivery_routes(Feeds(**tables))._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "Relation" in line]
    assert [sum(time in line for line in reads) for time in ("issue_created_time", "build_end_time", "deploy_end_time")] == [1, 1, 1]
