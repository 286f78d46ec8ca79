"""Lead time per combination and per issue on hand-made feeds with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadline.operators import joins
from leadline.operators.lead_time import (
    lead_time_by_issue, lead_time_by_issue_attributed, lead_time_paths,
)
from leadline.operators.skew import find_hot_keys, salted_join, skew_safe_join
from leadline.sources.tables import Feeds, read_table
from tests.compare import same_rows

ISSUES = "issue_id string, issue_created_time string, issue_resolved_time string, status string, tenant_id string"
COMMITS = "commit_id string, issue_id string, commit_time string, branch string, tenant_id string"
BUILDS = ("build_id string, commit_id string, build_start_time string, build_end_time string, "
          "build_status string, tenant_id string")
DEPLOYS = ("deployment_id string, issue_id string, deploy_start_time string, deploy_end_time string, "
           "deploy_status string, tenant_id string")


def feeds(spark, issues, commits, builds, deploys) -> Feeds:
    return Feeds(spark.createDataFrame(issues, ISSUES), spark.createDataFrame(commits, COMMITS),
                 spark.createDataFrame(builds, BUILDS), spark.createDataFrame(deploys, DEPLOYS))


def ts(s):
    return dt.datetime.fromisoformat(s)


def sample(spark) -> Feeds:
    """Two issues, each with one commit, build and deployment."""
    t = "t1"
    return feeds(
        spark,
        [("ISSUE-1001", "2024-10-01T10:30:00", "2024-10-05T12:45:00", "Resolved", t),
         ("ISSUE-1002", "2024-10-02T09:00:00", "2024-10-06T14:15:00", "Resolved", t)],
        [("COMMIT-abc123", "ISSUE-1001", "2024-10-03T11:45:00", "feature-1", t),
         ("COMMIT-def456", "ISSUE-1002", "2024-10-04T14:30:00", "feature-2", t)],
        [("BUILD-001", "COMMIT-abc123", "2024-10-03T12:00:00", "2024-10-03T12:30:00", "Success", t),
         ("BUILD-002", "COMMIT-def456", "2024-10-04T15:00:00", "2024-10-04T15:25:00", "Success", t)],
        [("DEPLOY-001", "ISSUE-1001", "2024-10-05T13:00:00", "2024-10-05T13:30:00", "Success", t),
         ("DEPLOY-002", "ISSUE-1002", "2024-10-06T15:00:00", "2024-10-06T15:45:00", "Success", t)],
    )


def test_golden_sample(spark):
    got = lead_time_paths(sample(spark)).collect()
    same_rows(got, [
        ("t1", "ISSUE-1001", ts("2024-10-01 10:30:00"), ts("2024-10-03 11:45:00"), ts("2024-10-03 12:30:00"),
         ts("2024-10-05 13:30:00"), 99.0),
        ("t1", "ISSUE-1002", ts("2024-10-02 09:00:00"), ts("2024-10-04 14:30:00"), ts("2024-10-04 15:25:00"),
         ts("2024-10-06 15:45:00"), 102.75),
    ])


def edge_feeds(spark) -> Feeds:
    """One issue per edge case; each needs a commit, build and deployment unless it is the case."""
    t = "t1"
    issues, commits, builds, deploys = [], [], [], []

    def full(key, created, end, builds_per_commit=(1,), deploy_ends=None):
        if created is not None:
            for c in created if isinstance(created, list) else [created]:
                issues.append((key, c, None, "Done", t))
        for n, nb in enumerate(builds_per_commit):
            cid = f"{key}-C{n}"
            commits.append((cid, key, "2025-03-01T00:00:00", "main", t))
            for b in range(nb):
                builds.append((f"{cid}-B{b}", cid, None, "2025-03-01T00:10:00", "Success" if b else "Failure", t))
        for k, e in enumerate(deploy_ends if deploy_ends is not None else ([end] if end else [])):
            deploys.append((f"{key}-D{k}", key, None, e, "Failed" if k == 1 else "Success", t))

    full("FANOUT", "2025-03-01T00:00:00", None, (2, 1), ["2025-03-02T00:00:00", "2025-03-03T00:00:00"])
    full("NO-COMMIT", "2025-03-01T00:00:00", "2025-03-01T12:00:00", ())
    full("NO-BUILD", "2025-03-01T00:00:00", "2025-03-01T06:00:00", (0,))
    full("NO-DEPLOY", "2025-03-01T00:00:00", None)
    full("NO-ISSUE", None, "2025-03-02T00:00:00")
    full("TWO-CREATED", ["2025-03-01T00:00:00", "2025-03-02T00:00:00"], "2025-03-03T00:00:00")
    full("BAD-TIME", "2025-02-30T00:00:00", "2025-03-02T00:00:00")
    full("OFFSET", "2025-03-01T02:00:00+02:00", "2025-03-01T01:00:00Z")
    full("FRACTION", "2025-03-01T00:00:00.9", "2025-03-01T00:00:18.1")
    full("NEGATIVE", "2025-03-01T01:30:00", "2025-03-01T00:00:00")
    full("TIE", "2025-03-01T00:00:00", "2025-03-01T00:08:42")
    return feeds(spark, issues, commits, builds, deploys)


def _hours(rows):
    out = {}
    for r in rows:
        out.setdefault(r.issue_id, []).append(r.total_lead_time_hours)
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


def test_edge_cases_per_combination(spark):
    got = _hours(lead_time_paths(edge_feeds(spark)).collect())
    assert got == {
        "FANOUT": [24.0, 24.0, 24.0, 48.0, 48.0, 48.0],
        "TWO-CREATED": [24.0, 48.0],
        "BAD-TIME": [None], "OFFSET": [1.0], "FRACTION": [0.01], "NEGATIVE": [-1.5], "TIE": [0.15],
    }


def test_edge_cases_per_issue(spark):
    rows = lead_time_by_issue(edge_feeds(spark)).collect()
    got = {r.issue_id: r.total_lead_time_hours for r in rows}
    assert got == {"FANOUT": 48.0, "NO-COMMIT": 12.0, "NO-BUILD": 6.0, "NO-DEPLOY": None, "NO-ISSUE": None,
                   "TWO-CREATED": 48.0, "BAD-TIME": None, "OFFSET": 1.0, "FRACTION": 0.01, "NEGATIVE": -1.5,
                   "TIE": 0.15, None: None}
    two = [r for r in rows if r.issue_id == "TWO-CREATED"][0]
    assert two.jira_created_time == ts("2025-03-02 00:00:00")
    null_group = [r for r in rows if r.issue_id is None][0]
    assert null_group.ci_build_completion_time == ts("2025-03-01 00:10:00")
    assert all(r.ci_build_completion_time is None for r in rows if r.issue_id is not None)


def test_attributed_builds_reach_their_issues(spark):
    rows = lead_time_by_issue_attributed(edge_feeds(spark)).collect()
    by = {r.issue_id: r for r in rows}
    assert None not in by
    assert by["FANOUT"].ci_build_completion_time == ts("2025-03-01 00:10:00")
    assert by["NO-BUILD"].ci_build_completion_time is None
    assert by["NO-ISSUE"].ci_build_completion_time == ts("2025-03-01 00:10:00")


def test_keys_never_match_across_tenants(spark):
    f = feeds(spark, [("WEB-1", "2025-01-01", None, None, "a"), ("WEB-1", "2025-01-02", None, None, "b")],
              [("c1", "WEB-1", "2025-01-03", None, "a")], [("b1", "c1", None, "2025-01-04", None, "a")],
              [("d1", "WEB-1", None, "2025-01-05", None, "a"), ("d2", "WEB-1", None, "2025-01-06", None, "b")])
    rows = lead_time_paths(f).collect()
    assert [(r.tenant_id, r.total_lead_time_hours) for r in rows] == [("a", 96.0)]


def test_salted_joins_equal_plain_joins(spark, odd):
    """Force every key hot: salting must not change a single row."""
    f = Feeds.read(spark, odd)
    plain = lead_time_paths(f, salted=False).collect()
    salted = lead_time_paths(f, share=0.001).collect()
    assert len(plain) > 0
    same_rows(salted, plain)
    for fn, x, y in ((joins.issue_commit_join, f.issues, f.commits), (joins.commit_build_join, f.commits, f.builds),
                     (joins.issue_deployment_join, f.issues, f.deployments)):
        same_rows(fn(x, y).collect(), fn(x, y, salted=False).collect())


def test_salted_join_spreads_a_hot_key(spark):
    big = spark.range(1000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3)], "k string, w int")
    hot = find_hot_keys({"big": (big, ["k"])})["big"]
    assert hot == [(("hot",), 8)]  # as many salts as there are shuffle partitions
    out = salted_join(big, small, ["k"], hot)
    assert out.count() == 2000
    assert out.columns == ["k", "v", "w"]
    assert skew_safe_join(big, small, ["k"], salted=False).count() == 2000


def test_key_hot_on_both_sides_meets_every_pair_once(spark):
    left = spark.range(300).select(F.when(F.col("id") < 200, "hot").otherwise("cold").alias("k"), F.col("id").alias("v"))
    right = spark.range(50).select(F.when(F.col("id") < 40, "hot").otherwise("cold").alias("k"), F.col("id").alias("w"))
    hot = find_hot_keys({"l": (left, ["k"]), "r": (right, ["k"])}, 0.5)
    assert hot == {"l": [(("hot",), 6)], "r": [(("hot",), 7)]}
    got = salted_join(left, right, ["k"], hot["l"], hot["r"])
    same_rows(got.collect(), left.join(right, "k").collect())
    assert skew_safe_join(left, right, ["k"], share=0.5).count() == 200 * 40 + 100 * 10


def test_stage_parts_add_up_to_the_lead_time(spark, sf001):
    from leadline.operators.delivery import stage_breakdown
    rows = stage_breakdown(Feeds.read(spark, sf001)).collect()
    assert rows
    for r in rows:
        assert r.coding_seconds + r.build_seconds + r.release_seconds == r.lead_time_seconds


def test_salted_anti_and_semi_joins_equal_plain(spark, odd):
    from leadline.operators.quality import orphan_references
    f = Feeds.read(spark, odd)
    same_rows(orphan_references(f).collect(), orphan_references(f, salted=False).collect())
    left = spark.range(500).select(F.when(F.col("id") < 400, "hot").otherwise(F.col("id").cast("string")).alias("k"),
                                   F.col("id").alias("v"))
    right = spark.createDataFrame([("hot",), ("450",)], "k string")
    hot = find_hot_keys({"l": (left, ["k"])}, 0.1)["l"]
    for how in ("left_semi", "left_anti"):
        same_rows(salted_join(left, right, ["k"], hot, how=how).collect(), left.join(right, "k", how).collect())


def test_one_very_hot_issue_gives_the_same_rows_salted(spark):
    hot = spark.range(30_000).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("commit_id"), F.lit("OPS-1").alias("issue_id"),
        F.lit("2025-01-02T00:00:00").alias("commit_time"), F.lit("main").alias("branch"), F.lit("t").alias("tenant_id"))
    builds = hot.select(F.concat(F.lit("B"), "commit_id").alias("build_id"), "commit_id",
                        F.lit(None).cast("string").alias("build_start_time"),
                        F.lit("2025-01-02T01:00:00").alias("build_end_time"), F.lit("Success").alias("build_status"),
                        "tenant_id")
    f = Feeds(spark.createDataFrame([("OPS-1", "2025-01-01T00:00:00", None, None, "t"),
                                     ("OPS-1", "2025-01-01T12:00:00", None, None, "t")], ISSUES),
              hot, builds,
              spark.createDataFrame([(f"D{k}", "OPS-1", None, f"2025-01-0{3 + k}T00:00:00", None, "t")
                                     for k in range(3)], DEPLOYS))
    plain = lead_time_paths(f, salted=False).groupBy("total_lead_time_hours").count().collect()
    salted = lead_time_paths(f).groupBy("total_lead_time_hours").count().collect()
    assert sum(r["count"] for r in plain) == 2 * 30_000 * 3
    same_rows(salted, plain)
