"""Delivery health beyond lead time: deployment frequency, change failures, build outcomes,
and where an issue's lead time is spent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import trimmed
from leadline.functions.time import epoch_seconds, parse_event_time, utc_day, utc_month
from leadline.operators.flow import FAILED, SUCCEEDED
from leadline.operators.joins import ISSUE_KEY
from leadline.operators.lead_time import attributed_builds, union_milestones
from leadline.sources.tables import Feeds

# Status texts (compared trimmed and lower-case) and the outcome each stands for.
DEPLOY_OUTCOMES = {
    "success": SUCCEEDED,
    "failure": FAILED,
    "running": ("inprogress", "in progress", "running"),
}
BUILD_OUTCOMES = {
    "success": ("success", "succeeded", "passed"),
    "failure": ("failure", "failed", "error"),
    "unstable": ("unstable",),
    "aborted": ("aborted", "cancelled", "canceled"),
    "running": ("running", "inprogress", "in progress"),
}


def outcome(status, outcomes: dict[str, tuple[str, ...]]) -> Column:
    """Normalised outcome of a free-text status; 'other' when unknown or missing."""
    s = F.lower(trimmed(status))
    expr = None
    for name, texts in outcomes.items():
        expr = F.when(s.isin(*texts), F.lit(name)) if expr is None else expr.when(s.isin(*texts), F.lit(name))
    return expr.otherwise(F.lit("other"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def deployment_frequency(deployments: DataFrame) -> DataFrame:
    """Per tenant and UTC week (Monday) of deployment end: deployments, successes, failures and
    the change failure rate (failures over finished deployments)."""
    d = deployments.select("tenant_id", parse_event_time("deploy_end_time").alias("end"),
                           outcome("deploy_status", DEPLOY_OUTCOMES).alias("outcome"))
    g = (d.where(F.col("end").isNotNull())
         .groupBy("tenant_id", F.trunc(utc_day("end"), "week").alias("week"))
         .agg(F.count("*").alias("deployments"),
              F.count(F.when(F.col("outcome") == "success", True)).alias("succeeded"),
              F.count(F.when(F.col("outcome") == "failure", True)).alias("failed")))
    return g.withColumn("change_failure_rate", _ratio(F.col("failed"), F.col("succeeded") + F.col("failed")))


def build_outcomes(builds: DataFrame) -> DataFrame:
    """Per tenant and UTC month of build start: builds by normalised outcome and the success rate
    of finished builds (success over success, failure and unstable)."""
    b = builds.select("tenant_id", parse_event_time("build_start_time").alias("start"),
                      outcome("build_status", BUILD_OUTCOMES).alias("outcome"))
    names = ["success", "failure", "unstable", "aborted", "running", "other"]
    g = (b.where(F.col("start").isNotNull())
         .groupBy("tenant_id", utc_month("start").alias("month"))
         .agg(F.count("*").alias("builds"),
              *[F.count(F.when(F.col("outcome") == n, True)).alias(n) for n in names]))
    finished = F.col("success") + F.col("failure") + F.col("unstable")
    return g.withColumn("success_rate", _ratio(F.col("success"), finished))


def stage_breakdown(feeds: Feeds) -> DataFrame:
    """Where each shipped issue's lead time goes: creation to first commit, first commit to its
    latest build end, and latest build end to latest deployment end (builds reach issues through
    their commits). A stage that left no trace takes no time, and the next one starts where the
    last known one ended, so the three parts, in whole seconds, add up to the lead time."""
    keyed = union_milestones(
        feeds.issues.where(F.col("issue_id").isNotNull())
        .select(*ISSUE_KEY, parse_event_time("issue_created_time").alias("created")),
        feeds.commits.where(F.col("issue_id").isNotNull())
        .select(*ISSUE_KEY, parse_event_time("commit_time").alias("committed")),
        feeds.deployments.where(F.col("issue_id").isNotNull())
        .select(*ISSUE_KEY, parse_event_time("deploy_end_time").alias("deployed")),
        attributed_builds(feeds.commits, feeds.builds),
    )
    g = keyed.groupBy(*ISSUE_KEY).agg(
        F.min("created").alias("created"), F.min("committed").alias("first_commit"),
        F.max("built").alias("last_build"), F.max("deployed").alias("deployed"))
    shipped = g.where(F.col("created").isNotNull() & F.col("deployed").isNotNull()).select(
        *ISSUE_KEY, epoch_seconds("created").alias("start"), epoch_seconds("deployed").alias("end"),
        epoch_seconds(F.coalesce("first_commit", "created")).alias("coded"),
        epoch_seconds(F.coalesce("last_build", "first_commit", "created")).alias("built"))
    return shipped.select(*ISSUE_KEY, (F.col("coded") - F.col("start")).alias("coding_seconds"),
                          (F.col("built") - F.col("coded")).alias("build_seconds"),
                          (F.col("end") - F.col("built")).alias("release_seconds"),
                          (F.col("end") - F.col("start")).alias("lead_time_seconds"))
