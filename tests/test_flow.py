"""Next deployments of a busy issue, against a search through all of them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from leadline.operators.flow import build_load_peaks, change_lead_time, time_to_restore

START = dt.datetime(2024, 1, 1)


@pytest.fixture
def small_tasks(spark):
    """Joins shuffle, and small partitions stay apart, as with large tables."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_busy_issue_is_spread_over_tasks(spark, small_tasks):
    rng = random.Random(6)

    def times(n):
        return [START + dt.timedelta(minutes=10 * rng.randrange(3000)) for _ in range(n)]

    made, ended = times(400), times(300)
    status = [rng.choice(("success", "failure")) for _ in ended]
    commits = spark.createDataFrame([("t", f"c{i}", "busy", t.isoformat()) for i, t in enumerate(made)]
                                    + [("t", "unread", "busy", "soon"), (None, "nobody", "busy", made[0].isoformat())],
                                    "tenant_id string, commit_id string, issue_id string, commit_time string")
    deployments = spark.createDataFrame(
        [("t", f"d{i}", "busy", t.isoformat(), s) for i, (t, s) in enumerate(zip(ended, status))]
        + [(None, "nobody", "busy", ended[0].isoformat(), "success"), ("t", "loose", None, ended[0].isoformat(), "failure")],
        "tenant_id string, deployment_id string, issue_id string, deploy_end_time string, deploy_status string")

    def found(result, key, time):
        rows = result.select(key, F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss").alias("time"),
                             F.spark_partition_id().alias("task")).collect()
        assert len({r.task for r in rows}) > 4
        return {r[key]: r.time and dt.datetime.fromisoformat(r.time) for r in rows}

    assert found(change_lead_time(commits, deployments), "commit_id", "deployed_at") == {
        f"c{i}": min((e for e in ended if e >= t), default=None) for i, t in enumerate(made)} | {"unread": None, "nobody": None}
    passed = [e for e, s in zip(ended, status) if s == "success"]
    assert found(time_to_restore(deployments), "deployment_id", "restored_at") == {
        f"d{i}": min((e for e in passed if e > t), default=None)
        for i, (t, s) in enumerate(zip(ended, status)) if s == "failure"} | {"loose": None}


def test_load_peaks_read_each_time_once(spark):
    builds = spark.createDataFrame([("b", "c", "2025-01-01", "2025-01-02", "success", "t")],
                                   "build_id string, commit_id string, build_start_time string, build_end_time string, build_status string, tenant_id string")
    plan = build_load_peaks(builds)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == plan.count("Relation") + plan.count("LogicalRDD")  # once for each scan
