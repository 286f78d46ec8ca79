"""How changes flow through delivery: lead time for changes, recovery, waiting, backlog and targets.

Keys compare exactly and within a tenant, repeated rows change nothing, and times are read as
everywhere (see :mod:`leadline.functions.time`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.text import trimmed
from leadline.functions.time import elapsed_hours, epoch_seconds, lead_hours, parse_event_time, utc_day, utc_month
from leadline.operators.joins import COMMIT_KEY, ISSUE_KEY
from leadline.sources.tables import Feeds

SUCCEEDED = ("success", "succeeded")
FAILED = ("failure", "rolledback")
HOUR = 3_600_000_000  # microseconds
KINDS = 8  # room for the kinds of steps of a route, a power of two


def status_in(status: str, texts: tuple[str, ...]) -> Column:
    """Whether a status is one of the texts, without surrounding white space and ignoring case."""
    return F.coalesce(F.lower(trimmed(status)).isin(*texts), F.lit(False))


def _next_ends(rows: DataFrame, deployments: DataFrame) -> DataFrame:
    """The rows with ``next_end``: their issue's first deployment end at or after ``at`` (microseconds).

    An issue can hold a large share of all rows, so its times are spread by hour. Where an hour has
    no later end, the first end of the issue's next hour with one counts; only hours meet in one task.
    Rows and ends lie in one frame, so that no join by time is needed.
    """
    hour = F.floor(F.col("at") / HOUR).alias("hour")
    ended = F.unix_micros(parse_event_time("deploy_end_time"))
    # keys match within a tenant, and never where one is missing
    ends = (deployments.where("tenant_id IS NOT NULL AND issue_id IS NOT NULL")
            .select(*ISSUE_KEY, ended.alias("at")).select(*ISSUE_KEY, "at", hour, F.col("at").alias("end")))
    asked = rows.select("*", hour, F.lit(None).cast("long").alias("end"), F.lit(True).alias("asked"))
    times = asked.unionByName(ends, allowMissingColumns=True)
    in_later = Window.partitionBy(*ISSUE_KEY).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = (times.where("tenant_id IS NOT NULL").groupBy(*ISSUE_KEY, "hour").agg(F.min("end").alias("first"), F.max("asked").alias("asked"))
             .withColumn("end", F.min("first").over(in_later)).where("asked AND hour IS NOT NULL AND end IS NOT NULL")
             .select(*ISSUE_KEY, "hour", ((F.col("hour") + 1) * HOUR).alias("at"), "end"))  # after all times of the hour
    # latest first, as a frame that grows from its start costs one step a row; of equal times, the ends first
    in_hour = Window.partitionBy(*ISSUE_KEY, "hour").orderBy(F.desc("at"), F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    return (times.unionByName(later, allowMissingColumns=True)
            .withColumn("next_end", F.timestamp_micros(F.min("end").over(in_hour))).where("asked").select(*rows.columns, "next_end"))


def change_lead_time(commits: DataFrame, deployments: DataFrame) -> DataFrame:
    """Hours from each commit of an issue to the issue's first deployment at or after it."""
    committed = (commits.where(F.col("issue_id").isNotNull()).groupBy("tenant_id", "commit_id", "issue_id")
                 .agg(F.unix_micros(F.min(parse_event_time("commit_time"))).alias("at")))
    return (_next_ends(committed, deployments)
            .select("tenant_id", "commit_id", "issue_id", F.timestamp_micros("at").alias("committed_at"), F.col("next_end").alias("deployed_at"))
            .withColumn("hours", lead_hours("committed_at", "deployed_at")))


def time_to_restore(deployments: DataFrame) -> DataFrame:
    """Hours from each failed deployment to the next successful one of the same issue."""
    failed_at = F.unix_micros(parse_event_time("deploy_end_time"))
    failed = (deployments.distinct().where(status_in("deploy_status", FAILED))
              .select("tenant_id", "deployment_id", "issue_id", (failed_at + 1).alias("at")))  # the next one ends later, not at the same time
    return (_next_ends(failed, deployments.where(status_in("deploy_status", SUCCEEDED)))
            .select("tenant_id", "deployment_id", "issue_id", F.timestamp_micros(F.col("at") - 1).alias("failed_at"),
                    F.col("next_end").alias("restored_at"))
            .withColumn("hours", lead_hours("failed_at", "restored_at")))


def delivery_scorecard(commits: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per tenant and UTC month: deployments, failure rate, and median hours to deploy and to restore."""
    keys = ["tenant_id", "month"]
    ended = deployments.distinct().withColumn("month", utc_month(parse_event_time("deploy_end_time")))
    failures = F.count(F.when(status_in("deploy_status", FAILED), True))
    finished = failures + F.count(F.when(status_in("deploy_status", SUCCEEDED), True))
    counts = ended.where(F.col("month").isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("deployments"), F.when(finished > 0, failures / finished).alias("failure_rate"))
    change = (change_lead_time(commits, deployments).groupBy("tenant_id", utc_month("deployed_at").alias("month"))
              .agg(F.median("hours").alias("median_change_hours")))
    restore = (time_to_restore(deployments).groupBy("tenant_id", utc_month("failed_at").alias("month"))
               .agg(F.median("hours").alias("median_restore_hours")))
    return (counts.join(change, keys, "left").join(restore, keys, "left")
            .select(*keys, "deployments", "failure_rate", "median_change_hours", "median_restore_hours"))


def issue_backlog_by_day(issues: DataFrame) -> DataFrame:
    """Issues opened, closed and left open per tenant, on each UTC day with a change.

    An issue opens at its earliest creation and closes at its latest resolution, but not before
    it opened.
    """
    spans = (issues.groupBy(*ISSUE_KEY)
             .agg(F.min(parse_event_time("issue_created_time")).alias("opened"),
                  F.max(parse_event_time("issue_resolved_time")).alias("resolved"))
             .where(F.col("opened").isNotNull()))
    # greatest() skips NULLs, so an issue without a resolution needs its own case
    closed = F.when(F.col("resolved").isNotNull(), F.greatest("opened", "resolved"))
    changes = F.array(F.struct(utc_day("opened").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                      F.struct(utc_day(closed).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    days = (spans.select("tenant_id", F.explode(changes).alias("c")).where(F.col("c.day").isNotNull())
            .groupBy("tenant_id", F.col("c.day").alias("day"))
            .agg(F.sum("c.opened").alias("opened"), F.sum("c.closed").alias("closed")))
    so_far = Window.partitionBy("tenant_id").orderBy("day")  # one row per day, however many issues
    return days.withColumn("open_issues", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def review_wait(commits: DataFrame, builds: DataFrame) -> DataFrame:
    """Hours from each issue's last commit to the start of that commit's first successful build."""
    named = commits.where(F.col("issue_id").isNotNull()).withColumn("at", parse_event_time("commit_time"))
    # the smallest of these is the latest commit, and of equally late ones the lowest id
    order = F.when(F.col("at").isNotNull(), F.struct((-F.unix_micros("at")).alias("age"), "commit_id", "at"))
    last = named.groupBy(*ISSUE_KEY).agg(F.min(order).alias("last")).select(
        *ISSUE_KEY, "last.commit_id", F.col("last.at").alias("last_commit_time"))
    passed = (builds.where(F.col("commit_id").isNotNull() & status_in("build_status", ("success",)))
              .groupBy(*COMMIT_KEY).agg(F.min(parse_event_time("build_start_time")).alias("first_success_start")))
    return (last.join(passed, COMMIT_KEY, "left")
            .select("tenant_id", "issue_id", "commit_id", "last_commit_time", "first_success_start")
            .withColumn("wait_hours", lead_hours("last_commit_time", "first_success_start")))


def tenant_sla_breaches(by_issue: DataFrame, settings: DataFrame) -> DataFrame:
    """Issues whose lead time is above their tenant's own target."""
    targets = settings.select("tenant_id", F.col("lead_time_target_hours").alias("target_hours"))
    return (by_issue.where(F.col("issue_id").isNotNull()).join(targets, "tenant_id")
            .where(F.col("total_lead_time_hours") > F.col("target_hours"))
            .select("tenant_id", "issue_id", "total_lead_time_hours", "target_hours"))


def flaky_commits(builds: DataFrame) -> DataFrame:
    """Commits with both failed and successful builds, and the hours that the failures took.

    Equal rows count once. A failure without readable times, or that ends before it starts, took no time.
    """
    failed, passed = (status_in("build_status", (text,)) for text in ("failure", "success"))
    start, end = (epoch_seconds(parse_event_time(f"build_{x}_time")) for x in ("start", "end"))
    rows = builds.where(F.col("commit_id").isNotNull() & (failed | passed)).distinct().select(
        *COMMIT_KEY, failed.alias("failed"), F.greatest(F.coalesce(end - start, F.lit(0)), F.lit(0)).alias("seconds"))
    counts = rows.groupBy(*COMMIT_KEY).agg(F.count_if("failed").alias("failures"), F.count_if(~F.col("failed")).alias("successes"),
                                           F.coalesce(F.sum(F.when(F.col("failed"), F.col("seconds"))), F.lit(0)).alias("lost"))
    return (counts.where("failures > 0 AND successes > 0")
            .select(*COMMIT_KEY, "failures", "successes", elapsed_hours(F.lit(0), "lost").alias("lost_hours")))


def build_load_peaks(builds: DataFrame) -> DataFrame:
    """Per tenant and UTC day with a build start: builds started, the most that ran at once, and when first.

    A build runs up to its end, which no longer counts. Starts and ends are first added up per
    instant and per hour, so that no task orders all instants of a tenant: an hour's running
    builds begin from what the hours before it left running.
    """
    # read as a list, each time is read once; a filter on plain columns would have Spark read it again
    times = F.transform(F.array("build_start_time", "build_end_time"), lambda t: F.unix_micros(parse_event_time(t)))
    ran = (builds.distinct().select("tenant_id", F.explode(F.array(times)).alias("times"))
           .select("tenant_id", F.col("times")[0].alias("start"), F.col("times")[1].alias("end")).where(F.col("end") > F.col("start")))
    changes = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change")),
                      F.struct(F.col("end").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change")))
    instants = (ran.select("tenant_id", F.inline(changes)).groupBy("tenant_id", "at")
                .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
                .withColumn("hour", F.floor(F.col("at") / HOUR)))
    before = Window.partitionBy("tenant_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (instants.groupBy("tenant_id", "hour").agg(F.sum("change").alias("change"))
             .select("tenant_id", "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("running_before")))
    in_hour = Window.partitionBy("tenant_id", "hour").orderBy("at")
    running = (instants.withColumn("running", F.sum("change").over(in_hour)).join(hours, ["tenant_id", "hour"])
               .where("started > 0").withColumn("running", F.col("running") + F.col("running_before")))
    at = F.timestamp_micros("at")
    return running.groupBy("tenant_id", utc_day(at).alias("day")).agg(
        F.sum("started").alias("started"), F.max("running").alias("peak"),
        F.timestamp_micros(-F.max(F.struct("running", (-F.col("at")).alias("early")))["early"]).alias("peak_at"))


def undelivered_share_by_age(issues: DataFrame, deployments: DataFrame) -> DataFrame:
    """Share of issues still undelivered at each age in days, with open issues counted while they are known.

    An issue is followed from its first creation to its first deployment from then on, or else to
    the tenant's latest deployment. The share is the Kaplan-Meier estimate.
    """
    issue = (issues.where(F.col("issue_id").isNotNull()).groupBy(*ISSUE_KEY)
             .agg(F.min(F.unix_micros(parse_event_time("issue_created_time"))).alias("at")).where(F.col("at").isNotNull()))
    last = deployments.groupBy("tenant_id").agg(F.max(parse_event_time("deploy_end_time")).alias("last"))  # one row per tenant
    followed = _next_ends(issue, deployments).join(F.broadcast(last), "tenant_id")
    seconds = epoch_seconds(F.coalesce("next_end", "last")) - epoch_seconds(F.timestamp_micros("at"))
    ages = (followed.where(F.coalesce("next_end", "last") >= F.timestamp_micros("at"))
            .groupBy("tenant_id", F.floor(seconds / 86400).alias("age_days"))
            .agg(F.count("*").alias("issues"), F.count("next_end").alias("delivered")))
    by_age = Window.partitionBy("tenant_id").orderBy("age_days")  # one row per day of age
    at_risk = F.sum("issues").over(Window.partitionBy("tenant_id").orderBy(F.desc("age_days")))
    return (ages.withColumn("at_risk", at_risk).where("delivered > 0")
            .select("tenant_id", "age_days", "at_risk", "delivered",
                    F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_age).alias("open_share")))


def delivery_routes(feeds: Feeds) -> DataFrame:
    """How many issues of each tenant took each route of steps from creation to deployment.

    A step is a number that sorts by time, then by kind. Steps of one kind in a row count as one:
    they are dropped within each hour of an issue first, and only the steps that stay meet to form
    the route. Issues go the same way as their steps, so that no join by issue is needed.
    """
    def step(time: str, kind: Column) -> Column:
        return (F.unix_micros(parse_event_time(time)) * KINDS + kind).alias("step")

    created = (feeds.issues.where(F.col("issue_id").isNotNull()).groupBy(*ISSUE_KEY)
               .agg(F.min(step("issue_created_time", F.lit(0))).alias("step")))
    commits, deployments = (rows.where("tenant_id IS NOT NULL AND issue_id IS NOT NULL") for rows in (feeds.commits, feeds.deployments))
    named = commits.where(F.col("commit_id").isNotNull()).select(*COMMIT_KEY, "issue_id").distinct()
    built = (feeds.builds.where(F.col("commit_id").isNotNull())
             .select(*COMMIT_KEY, step("build_end_time", F.when(status_in("build_status", ("failure",)), 3).otherwise(2))))
    steps = (commits.select(*ISSUE_KEY, step("commit_time", F.lit(1)))
             .union(built.join(named, COMMIT_KEY).select(*ISSUE_KEY, "step"))
             .union(deployments.select(*ISSUE_KEY, step("deploy_end_time", F.when(status_in("deploy_status", FAILED), 5).otherwise(4)))))
    # an issue without a tenant has no steps, as keys match within a tenant
    rows = (created.select(*ISSUE_KEY, F.when(F.col("tenant_id").isNotNull(), F.col("step")).alias("step"), F.lit(True).alias("known"))
            .union(steps.select(*ISSUE_KEY, "step", F.lit(False))))
    in_hour = Window.partitionBy(*ISSUE_KEY, F.floor(F.col("step") / (KINDS * HOUR))).orderBy("step")
    kind = F.col("step").bitwiseAND(KINDS - 1)
    turns = rows.withColumn("before", F.lag(kind).over(in_hour)).where(F.col("known") | ~kind.eqNullSafe(F.col("before")))
    kinds = F.transform(F.sort_array(F.collect_list("step")), lambda s: s.bitwiseAND(KINDS - 1))
    issues = turns.groupBy(*ISSUE_KEY).agg(F.bool_or("known").alias("known"), kinds.alias("kinds")).where("known")
    changed = F.filter("kinds", lambda k, i: ~k.eqNullSafe(F.get("kinds", i - 1)))
    names = F.array(*[F.lit(x) for x in ("created", "commit", "build", "build failed", "deploy", "deploy failed")])
    route = F.concat_ws(" > ", F.transform(changed, lambda k: F.get(names, k.cast("int"))))
    return issues.select("tenant_id", route.alias("route")).groupBy("tenant_id", "route").agg(F.count("*").alias("issues"))
