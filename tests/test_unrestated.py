"""Queries without a SQL restatement: checked against exact counts, brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadline.operators.lead_time import lead_time_by_issue, lead_time_paths
from leadline.operators.models import build_failure_model, lead_time_forecast
from leadline.operators.quality import distinct_issue_estimate, issue_key_rows
from leadline.sources.tables import Feeds, read_table
from leadline.streaming import lead_time as live
from leadline.streaming.sinks import latest_rows, read_changelog
from leadline.streaming.sources import feed_table_stream
from leadline.schemas import FEED_FIELDS, FEEDS
from tests.compare import same_rows
from tests.test_lead_time import BUILDS, COMMITS, DEPLOYS, ISSUES


def test_distinct_estimate_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        f = Feeds.read(spark, folder)
        exact = {r.tenant_id: r.n for r in issue_key_rows(f).groupBy("tenant_id")
                 .agg(F.countDistinct("issue_id").alias("n")).collect()}
        for r in distinct_issue_estimate(f, read_table(spark, folder, "tenants")).collect():
            n = exact.get(r.tenant_id, 0)
            assert (r.issues_estimate == 0) if n == 0 else abs(r.issues_estimate - n) <= 0.05 * n


def test_feed_tables_as_streams_equal_batch(spark, odd, tmp_path):
    for feed in FEEDS:
        read_table(spark, odd, feed).repartition(3).write.parquet(str(tmp_path / feed))
    streams = [feed_table_stream(spark, str(tmp_path / feed), ["tenant_id", *FEED_FIELDS[feed]], 1) for feed in FEEDS]
    q = live.start_update_changelog(live.feed_issue_state(*streams), str(tmp_path / "log"), str(tmp_path / "ck"),
                                    {"availableNow": True})
    q.awaitTermination()
    got = latest_rows(read_changelog(spark, str(tmp_path / "log")), ["tenant_id", "issue_id"]).collect()
    same_rows(got, lead_time_by_issue(Feeds.read(spark, odd)).collect())


def _made_up_history(spark, n=600):
    """Made-up builds: release branches fail, main passes; lead time grows with commit count."""
    issues, commits, builds, deploys = [], [], [], []
    t0 = dt.datetime(2025, 1, 1)
    for k in range(n):
        key, tenant = f"ISS-{k}", "t1" if k % 2 else "t2"
        n_commits = 1 + k % 4
        created = t0 + dt.timedelta(hours=k)
        issues.append((key, created.isoformat(), None, "Done", tenant))
        for c in range(n_commits):
            cid = f"{key}-c{c}"
            branch = "release/1" if (k + c) % 3 == 0 else "main"
            commits.append((cid, key, (created + dt.timedelta(hours=1)).isoformat(), branch, tenant))
            status = "Failure" if branch.startswith("release") else "Success"
            start = created + dt.timedelta(hours=2)
            builds.append((f"{cid}-b", cid, start.isoformat(), (start + dt.timedelta(minutes=10)).isoformat(), status, tenant))
        if k % 5:
            deploys.append((f"{key}-d", key, None, (created + dt.timedelta(hours=20 * n_commits)).isoformat(), "Success", tenant))
    return Feeds(spark.createDataFrame(issues, ISSUES), spark.createDataFrame(commits, COMMITS),
                 spark.createDataFrame(builds, BUILDS), spark.createDataFrame(deploys, DEPLOYS))


def test_failure_model_learns_a_planted_signal(spark):
    f = _made_up_history(spark)
    scores = build_failure_model(f.builds, f.commits, f.builds, f.commits).collect()
    assert len(scores) == f.builds.count() and scores[0].held_out_auc > 0.9


def test_forecast_beats_the_median_and_takes_odd_spans(spark):
    f = _made_up_history(spark)
    # made-up deployments before the issue's creation and two years after it
    odd = f.deployments.withColumn("deploy_end_time", F.when(F.col("issue_id") == "ISS-1", "2020-01-01")
                                   .when(F.col("issue_id") == "ISS-2", "2027-01-01").otherwise(F.col("deploy_end_time")))
    rows = lead_time_forecast(Feeds(f.issues, f.commits, f.builds, odd), f).collect()
    assert rows[0].held_out_error < 0.6 * rows[0].median_error
    assert len(rows) == f.issues.count() - f.deployments.count()
