"""The three equi-joins that link the feeds, always within one tenant.

Keys compare exactly (case and white space matter) and NULL never matches; the not-NULL
filters are stated so that they reach the Parquet scans. Repeated rows multiply, as in any
inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.operators.skew import skew_safe_join

ISSUE_KEY = ["tenant_id", "issue_id"]
COMMIT_KEY = ["tenant_id", "commit_id"]


def issue_commit_join(issues: DataFrame, commits: DataFrame, *, salted: bool = True) -> DataFrame:
    """Each issues row paired with each commits row naming it."""
    i = issues.where(F.col("issue_id").isNotNull()).select(*ISSUE_KEY, "issue_created_time")
    c = commits.where(F.col("issue_id").isNotNull()).select(*ISSUE_KEY, "commit_id", "commit_time")
    j = skew_safe_join(i, c, ISSUE_KEY, salted=salted)
    return j.select("tenant_id", "issue_id", "issue_created_time", "commit_id", "commit_time")


def commit_build_join(commits: DataFrame, builds: DataFrame, *, salted: bool = True) -> DataFrame:
    """Each commits row paired with each builds row of that commit: a build's only route to an issue."""
    c = commits.where(F.col("commit_id").isNotNull()).select(*COMMIT_KEY, "issue_id")
    b = builds.where(F.col("commit_id").isNotNull()).select(*COMMIT_KEY, "build_id", "build_end_time")
    j = skew_safe_join(c, b, COMMIT_KEY, salted=salted)
    return j.select("tenant_id", "commit_id", "issue_id", "build_id", "build_end_time")


def issue_deployment_join(issues: DataFrame, deployments: DataFrame, *, salted: bool = True) -> DataFrame:
    """Each issues row paired with each deployments row of that issue."""
    i = issues.where(F.col("issue_id").isNotNull()).select(*ISSUE_KEY, "issue_created_time")
    d = deployments.where(F.col("issue_id").isNotNull()).select(*ISSUE_KEY, "deployment_id", "deploy_end_time")
    j = skew_safe_join(i, d, ISSUE_KEY, salted=salted)
    return j.select("tenant_id", "issue_id", "issue_created_time", "deployment_id", "deploy_end_time")
