"""Feed, message and result schemas shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

FEEDS = ("issues", "commits", "builds", "deployments")

# Fields of each feed as they arrive in landing files and on the topic, in file order.
FEED_FIELDS: dict[str, tuple[str, ...]] = {
    "issues": ("issue_id", "issue_created_time", "issue_resolved_time", "status"),
    "commits": ("commit_id", "issue_id", "commit_time", "branch"),
    "builds": ("build_id", "commit_id", "build_start_time", "build_end_time", "build_status"),
    "deployments": ("deployment_id", "issue_id", "deploy_start_time", "deploy_end_time", "deploy_status"),
}

# The 15 distinct field names of the four feeds, in the order issues, commits, builds, deployments.
UNION_FIELDS: tuple[str, ...] = (
    "issue_id", "issue_created_time", "issue_resolved_time", "status",
    "commit_id", "commit_time", "branch",
    "build_id", "build_start_time", "build_end_time", "build_status",
    "deployment_id", "deploy_start_time", "deploy_end_time", "deploy_status",
)

# Every time column of the feed tables, as (table, column).
TIME_COLUMNS: tuple[tuple[str, str], ...] = (
    ("issues", "issue_created_time"),
    ("issues", "issue_resolved_time"),
    ("commits", "commit_time"),
    ("builds", "build_start_time"),
    ("builds", "build_end_time"),
    ("deployments", "deploy_start_time"),
    ("deployments", "deploy_end_time"),
)

# Names of the lead time result columns (the output columns of batch and stream jobs).
RESULT_COLUMNS: tuple[str, ...] = (
    "issue_id", "jira_created_time", "github_commit_time",
    "ci_build_completion_time", "cd_deployed_time", "total_lead_time_hours",
)


def string_struct(fields) -> T.StructType:
    """A struct of nullable string fields, in the given order."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


UNION_SCHEMA = string_struct(UNION_FIELDS)


# Kafka-shaped record as a message source returns it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
