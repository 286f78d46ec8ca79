"""Batch lead time jobs and data quality reports over the delivery tables in a folder.

Each job takes ``(spark, folder)``, where ``folder`` holds one Parquet dataset per table
(``issues.parquet``, ``commits.parquet``, ...), and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.operators import delivery, flow, joins, lead_time, models, quality, reports
from leadline.schemas import FEEDS
from leadline.session import use_utc
from leadline.sources.tables import DELIVERY_TABLES, Feeds, read_table


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    use_utc(spark)
    return Feeds.read(spark, folder)


def _past_feeds(spark: SparkSession, folder: str) -> Feeds:
    """The feeds of the year before, for learning."""
    return Feeds(*[read_table(spark, folder, f"past_{feed}") for feed in FEEDS])


def lead_time_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Milestones and hours of every complete issue/commit/build/deployment combination."""
    return lead_time.lead_time_paths(_feeds(spark, folder))


def lead_time_by_issue(spark: SparkSession, folder: str) -> DataFrame:
    """One lead time row per (tenant, issue); builds fall in the tenant's NULL group."""
    return lead_time.lead_time_by_issue(_feeds(spark, folder))


def lead_time_by_issue_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Per-issue lead time with builds counted for the issues their commits name."""
    return lead_time.lead_time_by_issue_attributed(_feeds(spark, folder))


def issue_commit_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each issue row paired with each commit row naming it, within a tenant."""
    f = _feeds(spark, folder)
    return joins.issue_commit_join(f.issues, f.commits)


def commit_build_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each commit row paired with each build row of that commit, within a tenant."""
    f = _feeds(spark, folder)
    return joins.commit_build_join(f.commits, f.builds)


def issue_deployment_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each issue row paired with each deployment row of that issue, within a tenant."""
    f = _feeds(spark, folder)
    return joins.issue_deployment_join(f.issues, f.deployments)


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of per-issue lead time per tenant."""
    return reports.lead_time_percentiles(lead_time.lead_time_by_issue(_feeds(spark, folder)))


def tenant_lead_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: issues, issues with a lead time, and mean, minimum, maximum and negative counts."""
    f = _feeds(spark, folder)
    return reports.tenant_lead_time_summary(lead_time.lead_time_by_issue(f), read_table(spark, folder, "tenants"))


def monthly_lead_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and UTC month of deployment: issues shipped, mean and longest lead time."""
    return reports.monthly_lead_time_trend(lead_time.lead_time_by_issue(_feeds(spark, folder)))


def slowest_issues_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """The ten issues with the longest lead time in each tenant."""
    return reports.slowest_issues(lead_time.lead_time_by_issue(_feeds(spark, folder)), 10)


def lead_time_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue, how many flagship rows it produces, counted without producing them."""
    return reports.lead_time_fanout(_feeds(spark, folder))


def incomplete_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue, which delivery stages exist and whether the flagship result includes it."""
    return reports.incomplete_issues(_feeds(spark, folder))


def negative_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship combinations whose deployment ended before the issue was created."""
    return reports.negative_lead_times(lead_time.lead_time_paths(_feeds(spark, folder)))


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each build and each deployment took from start to end."""
    f = _feeds(spark, folder)
    return reports.stage_durations(f.builds, f.deployments)


def result_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 flagship rows as text cut to 20 characters, for reading."""
    return reports.result_preview(reports.some_paths(_feeds(spark, folder)))


def feed_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows occurring two or more times, identical in every column, per feed table."""
    return quality.feed_duplicate_rows(_feeds(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose issue or commit reference matches nothing in the tenant."""
    return quality.orphan_references(_feeds(spark, folder))


def issue_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Issue keys written several ways (case, surrounding spaces) that exact matching splits."""
    return quality.issue_key_variants(_feeds(spark, folder))


def cross_tenant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Issue keys used by two or more tenants."""
    return quality.cross_tenant_keys(_feeds(spark, folder).issues)


def issue_created_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Issues recorded with two or more distinct creation instants."""
    return quality.issue_created_twice(_feeds(spark, folder).issues)


def time_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per time column: rows, NULLs, unreadable, zoned and fractional texts."""
    return quality.time_text_quality(_feeds(spark, folder))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct time text of the feed tables, read as an instant and as epoch seconds."""
    return quality.parse_time_texts(quality.time_texts(_feeds(spark, folder)))


def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each delivery table, repeats included."""
    return quality.table_row_counts({n: read_table(spark, folder, n) for n in DELIVERY_TABLES})


def distinct_issue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct issue keys mentioned per tenant (within a few per cent)."""
    f = _feeds(spark, folder)
    return quality.distinct_issue_estimate(f, read_table(spark, folder, "tenants"))


def build_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of every build from a classifier trained on the builds of the year before."""
    past, now = _past_feeds(spark, folder), _feeds(spark, folder)
    return models.build_failure_model(past.builds, past.commits, now.builds, now.commits)


def lead_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast lead time of open issues, learned from the issues of the year before."""
    return models.lead_time_forecast(_past_feeds(spark, folder), _feeds(spark, folder))


def deployment_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly deployments per tenant with the change failure rate."""
    return delivery.deployment_frequency(_feeds(spark, folder).deployments)


def build_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly builds per tenant by outcome, with the success rate of finished builds."""
    return delivery.build_outcomes(_feeds(spark, folder).builds)


def stage_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Coding, build and release time of each shipped issue."""
    return delivery.stage_breakdown(_feeds(spark, folder))


def change_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each commit to the first deployment that can contain it."""
    f = _feeds(spark, folder)
    return flow.change_lead_time(f.commits, f.deployments)


def time_to_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each failed deployment to the next successful one of its issue."""
    return flow.time_to_restore(_feeds(spark, folder).deployments)


def delivery_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deployments, failure rate and median change and recovery times per tenant."""
    f = _feeds(spark, folder)
    return flow.delivery_scorecard(f.commits, f.deployments)


def issue_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Issues opened, closed and left open per tenant and day."""
    return flow.issue_backlog_by_day(_feeds(spark, folder).issues)


def review_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each issue's last commit to its first successful build."""
    f = _feeds(spark, folder)
    return flow.review_wait(f.commits, f.builds)


def tenant_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Issues whose lead time is above their tenant's target."""
    return flow.tenant_sla_breaches(lead_time.lead_time_by_issue(_feeds(spark, folder)),
                                    read_table(spark, folder, "tenant_settings"))


def lead_time_path_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles of lead time over all flagship combinations of each tenant."""
    return reports.lead_time_path_percentiles(_feeds(spark, folder))


def flaky_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commits whose builds both failed and succeeded, and the hours those failures took."""
    return flow.flaky_commits(_feeds(spark, folder).builds)


def build_load_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most builds of a tenant that ran at once on each day."""
    return flow.build_load_peaks(_feeds(spark, folder).builds)


def undelivered_share_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Share of issues still undelivered at each age, open issues counted."""
    f = _feeds(spark, folder)
    return flow.undelivered_share_by_age(f.issues, f.deployments)


def delivery_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The routes that issues take from creation to deployment, with their numbers."""
    return flow.delivery_routes(_feeds(spark, folder))
