"""Questions in SQL over the feed tables, under names of the asker's choice.

For teams that keep their metrics as SQL text. Each table is offered with its own columns and,
beside every time column, the instant it stands for (``commit_time`` and ``commit_time_at``), so
the text needs no rules for reading times. Catalyst plans it like any other query, and tables may
be streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.time import parse_event_time
from leadline.schemas import FEEDS
from leadline.session import use_utc
from leadline.sources.tables import Feeds

# Rows per shipped change: builds first find their commits, deployments their issues, and the
# hours are worked out on the shorter side before the two meet.
LEAD_TIME_QUESTION = """
WITH built AS (
  SELECT tenant_id, issue_id, commit_time_at, build_end_time_at
  FROM builds JOIN commits USING (tenant_id, commit_id)
), shipped AS (
  SELECT tenant_id, issue_id, issue_created_time_at, deploy_end_time_at,
         unix_seconds(deploy_end_time_at) - unix_seconds(issue_created_time_at) AS seconds
  FROM deployments JOIN issues USING (tenant_id, issue_id)
)
SELECT tenant_id, issue_id,
       issue_created_time_at AS jira_created_time,
       commit_time_at AS github_commit_time,
       build_end_time_at AS ci_build_completion_time,
       deploy_end_time_at AS cd_deployed_time,
       CAST(round(CAST(seconds AS DECIMAL(20, 0)) / 3600, 2) AS DOUBLE) AS total_lead_time_hours
FROM shipped JOIN built USING (tenant_id, issue_id)
"""


def with_instants(table: DataFrame) -> DataFrame:
    """A table with a column ``<name>_at`` for each text column ``<name>`` that holds times."""
    times = [c for c in table.columns if c.endswith("_time")]
    return table.withColumns({f"{c}_at": parse_event_time(c) for c in times})


def answer(spark: SparkSession, tables: dict[str, DataFrame], question: str) -> DataFrame:
    """The result of a SQL text that refers to the tables by the given names.

    The names exist only while the text is read; views of the session under the same names are
    replaced and then gone.
    """
    for name, table in tables.items():
        with_instants(table).createOrReplaceTempView(name)
    try:
        return spark.sql(question)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


def lead_time_sql(spark: SparkSession, folder: str, question: str = LEAD_TIME_QUESTION,
                  names: tuple[str, ...] = FEEDS) -> DataFrame:
    """Answer a SQL text over the four feed tables; by default, the lead time of every combination."""
    use_utc(spark)
    feeds = Feeds.read(spark, folder)
    return answer(spark, {name: feeds[feed] for name, feed in zip(names, FEEDS)}, question)
