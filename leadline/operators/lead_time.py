"""Lead time: per combination (the flagship paths) and per issue (latest milestones).

Two questions, two shapes:

* ``lead_time_paths`` answers "how long did each change take": one row per issue row x commit
  row x build row x deployment row of one tenant, nothing deduplicated.
* ``lead_time_by_issue`` answers "what is the issue's figure now": one row per issue key with
  its latest milestones and the hours from its earliest creation to its latest deployment end.
  It is computed from the union of the feeds (never by aggregating the paths, which are larger
  and leave out incomplete issues), so it is the same definition the live job keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.time import lead_hours, parse_event_time
from leadline.operators.joins import COMMIT_KEY, ISSUE_KEY
from leadline.operators.skew import find_hot_keys, merge_hot, salted_join
from leadline.sources.tables import Feeds

PATH_COLUMNS = [
    "tenant_id", "issue_id", "jira_created_time", "github_commit_time",
    "ci_build_completion_time", "cd_deployed_time", "total_lead_time_hours",
]

_TS = "timestamp"


def lead_time_paths(feeds: Feeds, *, salted: bool = True, share: float | None = None) -> DataFrame:
    """Milestones and lead time of every complete issue/commit/build/deployment combination.

    Times are parsed once per input row, before any fan-out, and hours are computed on the
    issue x deployment pairs, so the largest join only copies finished values. Commits join
    builds on the high-cardinality commit key first; the result then meets the issue x
    deployment pairs on the issue key. Hot keys of every join (such as the chore ticket every
    team commits against) are found by a sketch and salted; ``salted=False`` skips that.
    Bad times give NULL values, never a dropped row.
    """
    i = (feeds.issues.where(F.col("issue_id").isNotNull())
         .select(*ISSUE_KEY, parse_event_time("issue_created_time").alias("jira_created_time")))
    c = (feeds.commits.where(F.col("issue_id").isNotNull() & F.col("commit_id").isNotNull())
         .select(*ISSUE_KEY, "commit_id", parse_event_time("commit_time").alias("github_commit_time")))
    b = (feeds.builds.where(F.col("commit_id").isNotNull())
         .select(*COMMIT_KEY, parse_event_time("build_end_time").alias("ci_build_completion_time")))
    d = (feeds.deployments.where(F.col("issue_id").isNotNull())
         .select(*ISSUE_KEY, parse_event_time("deploy_end_time").alias("cd_deployed_time")))

    sides = {"builds@commit": (b, COMMIT_KEY), "commits@commit": (c, COMMIT_KEY),
             "deployments@issue": (d, ISSUE_KEY), "issues@issue": (i, ISSUE_KEY), "commits@issue": (c, ISSUE_KEY)}
    hot = find_hot_keys(sides, share) if salted else {k: [] for k in sides}
    commit_builds = (salted_join(b, c, COMMIT_KEY, hot["builds@commit"], hot["commits@commit"])
                     .select(*ISSUE_KEY, "github_commit_time", "ci_build_completion_time"))
    issue_deploys = (salted_join(d, i, ISSUE_KEY, hot["deployments@issue"], hot["issues@issue"])
                     .withColumn("total_lead_time_hours",
                                 lead_hours("jira_created_time", "cd_deployed_time")))
    paths = salted_join(commit_builds, issue_deploys, ISSUE_KEY, hot["commits@issue"],
                        merge_hot(hot["deployments@issue"], hot["issues@issue"]))
    return paths.select(*PATH_COLUMNS)


def milestone_rows(feeds: Feeds) -> DataFrame:
    """The feeds as one sparse stream of milestone events keyed by (tenant_id, issue_id).

    Builds carry no issue key, so their rows fall in the tenant's NULL group.
    """
    return union_milestones(
        feeds.issues.select("tenant_id", "issue_id", parse_event_time("issue_created_time").alias("created")),
        feeds.commits.select("tenant_id", "issue_id", parse_event_time("commit_time").alias("committed")),
        feeds.builds.select("tenant_id", F.lit(None).cast("string").alias("issue_id"),
                            parse_event_time("build_end_time").alias("built")),
        feeds.deployments.select("tenant_id", "issue_id", parse_event_time("deploy_end_time").alias("deployed")),
    )


MILESTONES = ("created", "committed", "built", "deployed")


def union_milestones(*frames: DataFrame) -> DataFrame:
    """Union frames that each carry some of the milestone columns; absent ones become NULL."""
    out = None
    for f in frames:
        for m in MILESTONES:
            if m not in f.columns:
                f = f.withColumn(m, F.lit(None).cast(_TS))
        out = f if out is None else out.unionByName(f)
    return out


def milestone_aggregates() -> list[Column]:
    """Aggregates of one issue's milestone events: latest of each, and the lead time.

    Only max and min are used, so order, repeats and lateness of events never change the result.
    """
    return [
        F.max("created").alias("jira_created_time"),
        F.max("committed").alias("github_commit_time"),
        F.max("built").alias("ci_build_completion_time"),
        F.max("deployed").alias("cd_deployed_time"),
        lead_hours(F.min("created"), F.max("deployed")).alias("total_lead_time_hours"),
    ]


def lead_time_from_milestones(events: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: latest milestones and hours from earliest creation to latest deployment."""
    return events.groupBy(*keys).agg(*milestone_aggregates())


def lead_time_by_issue(feeds: Feeds) -> DataFrame:
    """Per (tenant_id, issue_id): latest milestones, hours from earliest creation to latest deployment.

    Builds and keyless rows form each tenant's NULL group. One shuffle, with map-side partial
    aggregation, which also collapses hot keys before they move.
    """
    return lead_time_from_milestones(milestone_rows(feeds), ISSUE_KEY).select(*PATH_COLUMNS)


def attributed_builds(commits: DataFrame, builds: DataFrame) -> DataFrame:
    """Each issue named by a commit, with the latest end time of that commit's builds.

    Builds are reduced to one row per commit before the join, so the join is one-to-few and
    neither a busy commit nor a busy issue concentrates rows in one task.
    """
    per_commit = (builds.where(F.col("commit_id").isNotNull())
                  .groupBy(*COMMIT_KEY).agg(F.max(parse_event_time("build_end_time")).alias("built")))
    commit_issues = (commits.where(F.col("commit_id").isNotNull() & F.col("issue_id").isNotNull())
                     .select(*COMMIT_KEY, "issue_id").distinct())
    return per_commit.join(commit_issues, COMMIT_KEY, "inner").select(*ISSUE_KEY, "built")


def lead_time_by_issue_attributed(feeds: Feeds) -> DataFrame:
    """As ``lead_time_by_issue``, but builds count for the issues their commits name; no NULL group."""
    keyed = union_milestones(
        feeds.issues.where(F.col("issue_id").isNotNull())
        .select(*ISSUE_KEY, parse_event_time("issue_created_time").alias("created")),
        feeds.commits.where(F.col("issue_id").isNotNull())
        .select(*ISSUE_KEY, parse_event_time("commit_time").alias("committed")),
        feeds.deployments.where(F.col("issue_id").isNotNull())
        .select(*ISSUE_KEY, parse_event_time("deploy_end_time").alias("deployed")),
        attributed_builds(feeds.commits, feeds.builds),
    )
    return lead_time_from_milestones(keyed, ISSUE_KEY).select(*PATH_COLUMNS)
