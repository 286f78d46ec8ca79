"""The batch jobs restated as DuckDB SQL over views named like the tables.

An independent engine computing the same definitions; tests compare each job with its
statement. Time parsing and hour rounding expand to the same rules as the Spark functions.
"""

from __future__ import annotations

from leadline.functions.text import SPACE
from leadline.functions.time import duckdb_hours_sql as H
from leadline.functions.time import duckdb_time_sql as T


def S(instant: str) -> str:
    """Whole seconds since 1970 of an instant."""
    return f"CAST(floor(epoch_us({instant}) / 1000000.0) AS BIGINT)"


_TS = "CAST(NULL AS TIMESTAMP)"

LEAD_TIME_PATHS_SQL = f"""
SELECT i.tenant_id, i.issue_id,
       {T('i.issue_created_time')} AS jira_created_time,
       {T('c.commit_time')} AS github_commit_time,
       {T('b.build_end_time')} AS ci_build_completion_time,
       {T('d.deploy_end_time')} AS cd_deployed_time,
       {H(T('i.issue_created_time'), T('d.deploy_end_time'))} AS total_lead_time_hours
FROM issues i
JOIN commits c ON c.tenant_id = i.tenant_id AND c.issue_id = i.issue_id
JOIN builds b ON b.tenant_id = c.tenant_id AND b.commit_id = c.commit_id
JOIN deployments d ON d.tenant_id = i.tenant_id AND d.issue_id = i.issue_id
"""

_MILESTONES = f"""
SELECT tenant_id, issue_id, {T('issue_created_time')} AS created, {_TS} AS committed, {_TS} AS built, {_TS} AS deployed FROM issues
UNION ALL SELECT tenant_id, issue_id, {_TS}, {T('commit_time')}, {_TS}, {_TS} FROM commits
UNION ALL SELECT tenant_id, CAST(NULL AS VARCHAR), {_TS}, {_TS}, {T('build_end_time')}, {_TS} FROM builds
UNION ALL SELECT tenant_id, issue_id, {_TS}, {_TS}, {_TS}, {T('deploy_end_time')} FROM deployments
"""

_AGG = f"""
max(created) AS jira_created_time, max(committed) AS github_commit_time,
max(built) AS ci_build_completion_time, max(deployed) AS cd_deployed_time,
{H('min(created)', 'max(deployed)')} AS total_lead_time_hours
"""

LEAD_TIME_BY_ISSUE_SQL = f"""
SELECT tenant_id, issue_id, {_AGG} FROM ({_MILESTONES}) ev GROUP BY tenant_id, issue_id
"""

LEAD_TIME_BY_ISSUE_ATTRIBUTED_SQL = f"""
SELECT tenant_id, issue_id, {_AGG} FROM (
  SELECT tenant_id, issue_id, {T('issue_created_time')} AS created, {_TS} AS committed, {_TS} AS built, {_TS} AS deployed
  FROM issues WHERE issue_id IS NOT NULL
  UNION ALL SELECT tenant_id, issue_id, {_TS}, {T('commit_time')}, {_TS}, {_TS} FROM commits WHERE issue_id IS NOT NULL
  UNION ALL SELECT tenant_id, issue_id, {_TS}, {_TS}, {_TS}, {T('deploy_end_time')} FROM deployments WHERE issue_id IS NOT NULL
  UNION ALL SELECT c.tenant_id, c.issue_id, {_TS}, {_TS}, {T('b.build_end_time')}, {_TS}
  FROM builds b JOIN commits c ON b.tenant_id = c.tenant_id AND b.commit_id = c.commit_id
  WHERE c.issue_id IS NOT NULL
) ev GROUP BY tenant_id, issue_id
"""

ISSUE_COMMIT_JOIN_SQL = """
SELECT i.tenant_id, i.issue_id, i.issue_created_time, c.commit_id, c.commit_time
FROM issues i JOIN commits c ON c.tenant_id = i.tenant_id AND c.issue_id = i.issue_id
"""

COMMIT_BUILD_JOIN_SQL = """
SELECT c.tenant_id, c.commit_id, c.issue_id, b.build_id, b.build_end_time
FROM commits c JOIN builds b ON b.tenant_id = c.tenant_id AND b.commit_id = c.commit_id
"""

ISSUE_DEPLOYMENT_JOIN_SQL = """
SELECT i.tenant_id, i.issue_id, i.issue_created_time, d.deployment_id, d.deploy_end_time
FROM issues i JOIN deployments d ON d.tenant_id = i.tenant_id AND d.issue_id = i.issue_id
"""

_WITH_HOURS = f"""
(SELECT * FROM ({LEAD_TIME_BY_ISSUE_SQL}) WHERE issue_id IS NOT NULL AND total_lead_time_hours IS NOT NULL)
"""


def _rank(pct: int) -> str:
    return f"max(CASE WHEN rn = (n * {pct} + 99) // 100 THEN h END)"


LEAD_TIME_PERCENTILES_SQL = f"""
SELECT tenant_id, any_value(n) AS n, {_rank(50)} AS p50_hours, {_rank(90)} AS p90_hours, {_rank(99)} AS p99_hours
FROM (SELECT tenant_id, total_lead_time_hours AS h,
             row_number() OVER (PARTITION BY tenant_id ORDER BY total_lead_time_hours) AS rn,
             count(*) OVER (PARTITION BY tenant_id) AS n
      FROM {_WITH_HOURS}) r
GROUP BY tenant_id
"""

TENANT_LEAD_TIME_SUMMARY_SQL = f"""
SELECT t.tenant_id, coalesce(s.issues, 0) AS issues, coalesce(s.with_hours, 0) AS with_hours,
       s.avg_hours, s.min_hours, s.max_hours, coalesce(s.negative, 0) AS negative
FROM tenants t LEFT JOIN (
  SELECT tenant_id, count(*) AS issues, count(total_lead_time_hours) AS with_hours,
         avg(total_lead_time_hours) AS avg_hours, min(total_lead_time_hours) AS min_hours,
         max(total_lead_time_hours) AS max_hours, count(*) FILTER (WHERE total_lead_time_hours < 0) AS negative
  FROM ({LEAD_TIME_BY_ISSUE_SQL}) WHERE issue_id IS NOT NULL GROUP BY tenant_id) s
ON s.tenant_id = t.tenant_id
"""

MONTHLY_LEAD_TIME_TREND_SQL = f"""
SELECT tenant_id, CAST(date_trunc('month', cd_deployed_time) AS DATE) AS month, count(*) AS issues,
       avg(total_lead_time_hours) AS avg_hours, max(total_lead_time_hours) AS max_hours
FROM {_WITH_HOURS} GROUP BY 1, 2
"""

SLOWEST_ISSUES_PER_TENANT_SQL = f"""
SELECT tenant_id, rank, issue_id, jira_created_time, github_commit_time, ci_build_completion_time,
       cd_deployed_time, total_lead_time_hours
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id
                     ORDER BY total_lead_time_hours DESC, issue_id ASC) AS INTEGER) AS rank
      FROM {_WITH_HOURS}) WHERE rank <= 10
"""

LEAD_TIME_FANOUT_SQL = """
WITH i AS (SELECT tenant_id, issue_id, count(*) AS issue_rows FROM issues WHERE issue_id IS NOT NULL GROUP BY 1, 2),
cb AS (SELECT c.tenant_id, c.issue_id, count(*) AS commit_builds FROM commits c
       JOIN builds b ON b.tenant_id = c.tenant_id AND b.commit_id = c.commit_id
       WHERE c.issue_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT tenant_id, issue_id, count(*) AS deployments FROM deployments WHERE issue_id IS NOT NULL GROUP BY 1, 2)
SELECT i.tenant_id, i.issue_id, issue_rows, commit_builds, deployments, issue_rows * commit_builds * deployments AS paths
FROM i JOIN cb USING (tenant_id, issue_id) JOIN d USING (tenant_id, issue_id)
"""

INCOMPLETE_ISSUES_SQL = """
SELECT *, has_commit AND has_build AND has_deployment AS complete FROM (
SELECT tenant_id, issue_id,
  EXISTS (SELECT 1 FROM commits c WHERE c.tenant_id = k.tenant_id AND c.issue_id = k.issue_id) AS has_commit,
  EXISTS (SELECT 1 FROM commits c JOIN builds b ON b.tenant_id = c.tenant_id AND b.commit_id = c.commit_id
          WHERE c.tenant_id = k.tenant_id AND c.issue_id = k.issue_id) AS has_build,
  EXISTS (SELECT 1 FROM deployments d WHERE d.tenant_id = k.tenant_id AND d.issue_id = k.issue_id) AS has_deployment
FROM (SELECT DISTINCT tenant_id, issue_id FROM issues WHERE issue_id IS NOT NULL) k)
"""

NEGATIVE_LEAD_TIMES_SQL = f"SELECT * FROM ({LEAD_TIME_PATHS_SQL}) WHERE total_lead_time_hours < 0"

STAGE_DURATIONS_SQL = f"""
SELECT tenant_id, 'build' AS stage, build_id AS id, {H(T('build_start_time'), T('build_end_time'))} AS hours FROM builds
UNION ALL
SELECT tenant_id, 'deploy', deployment_id, {H(T('deploy_start_time'), T('deploy_end_time'))} FROM deployments
"""


def _dups(table: str, cols: str, first: str) -> str:
    return (f"SELECT '{table}' AS table_name, tenant_id, {first} AS row_id, count(*) AS copies "
            f"FROM {table} GROUP BY {cols} HAVING count(*) >= 2")


FEED_DUPLICATE_ROWS_SQL = " UNION ALL ".join([
    _dups("issues", "issue_id, issue_created_time, issue_resolved_time, status, tenant_id", "issue_id"),
    _dups("commits", "commit_id, issue_id, commit_time, branch, tenant_id", "commit_id"),
    _dups("builds", "build_id, commit_id, build_start_time, build_end_time, build_status, tenant_id", "build_id"),
    _dups("deployments", "deployment_id, issue_id, deploy_start_time, deploy_end_time, deploy_status, tenant_id",
          "deployment_id"),
])

ORPHAN_REFERENCES_SQL = """
SELECT tenant_id, 'commit_issue' AS kind, commit_id AS row_id, issue_id AS reference FROM commits c
WHERE issue_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.tenant_id = c.tenant_id AND i.issue_id = c.issue_id)
UNION ALL
SELECT tenant_id, 'deployment_issue', deployment_id, issue_id FROM deployments d
WHERE issue_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.tenant_id = d.tenant_id AND i.issue_id = d.issue_id)
UNION ALL
SELECT tenant_id, 'build_commit', build_id, commit_id FROM builds b
WHERE commit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM commits c WHERE c.tenant_id = b.tenant_id AND c.commit_id = b.commit_id)
"""

ISSUE_KEY_VARIANTS_SQL = f"""
WITH k AS (
  SELECT tenant_id, issue_id FROM issues WHERE issue_id IS NOT NULL
  UNION ALL SELECT tenant_id, issue_id FROM commits WHERE issue_id IS NOT NULL
  UNION ALL SELECT tenant_id, issue_id FROM deployments WHERE issue_id IS NOT NULL),
r AS (SELECT tenant_id, issue_id, upper(regexp_replace(issue_id, '^{SPACE}+|{SPACE}+$', '', 'g')) AS norm_key, count(*) AS n
      FROM k GROUP BY 1, 2)
SELECT tenant_id, norm_key, list_sort(list(issue_id)) AS variants, sum(n) AS rows
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
"""

CROSS_TENANT_KEYS_SQL = """
SELECT issue_id, list_sort(list(DISTINCT tenant_id)) AS tenants, count(DISTINCT tenant_id) AS tenant_count
FROM issues WHERE issue_id IS NOT NULL GROUP BY issue_id HAVING count(DISTINCT tenant_id) >= 2
"""

ISSUE_CREATED_TWICE_SQL = f"""
SELECT tenant_id, issue_id, min({T('issue_created_time')}) AS first_created,
       max({T('issue_created_time')}) AS last_created, count(*) AS rows
FROM issues WHERE issue_id IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT {T('issue_created_time')}) >= 2
"""


def _quality(table: str, col: str) -> str:
    from leadline.functions.time import TIME_TEXT_PATTERN
    pat = TIME_TEXT_PATTERN.replace("'", "''")
    ts = T(col)
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {col} IS NULL) AS nulls,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {ts} IS NULL) AS unreadable,
  count(*) FILTER (WHERE {ts} IS NOT NULL AND regexp_extract({col}, '{pat}', 8) <> '') AS zoned,
  count(*) FILTER (WHERE {ts} IS NOT NULL AND regexp_extract({col}, '{pat}', 7) <> '') AS fractional
FROM {table}"""


_TIME_COLUMNS = [("issues", "issue_created_time"), ("issues", "issue_resolved_time"), ("commits", "commit_time"),
                 ("builds", "build_start_time"), ("builds", "build_end_time"),
                 ("deployments", "deploy_start_time"), ("deployments", "deploy_end_time")]

TIME_TEXT_QUALITY_SQL = " UNION ALL ".join(_quality(t, c) for t, c in _TIME_COLUMNS)

PARSE_EVENT_TIME_SQL = f"""
SELECT text, {T('text')} AS ts, CAST(floor(epoch_us({T('text')}) / 1000000.0) AS BIGINT) AS epoch_seconds
FROM (SELECT DISTINCT text FROM (
  {" UNION ALL ".join(f"SELECT {c} AS text FROM {t}" for t, c in _TIME_COLUMNS)}) WHERE text IS NOT NULL)
"""

TABLE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("tenants", "issues", "commits", "builds", "deployments", "feed_files", "feed_messages"))


def _outcome(col: str, outcomes: dict) -> str:
    cases = " ".join(f"WHEN lower(regexp_replace({col}, '^{SPACE}+|{SPACE}+$', '', 'g')) IN ({', '.join(repr(t) for t in texts)}) THEN '{name}'"
                     for name, texts in outcomes.items())
    return f"(CASE {cases} ELSE 'other' END)"


def _delivery_sql():
    from leadline.operators.delivery import BUILD_OUTCOMES, DEPLOY_OUTCOMES
    dep = f"""
SELECT tenant_id, week, count(*) AS deployments,
       count(*) FILTER (WHERE o = 'success') AS succeeded, count(*) FILTER (WHERE o = 'failure') AS failed,
       CASE WHEN count(*) FILTER (WHERE o IN ('success', 'failure')) > 0
            THEN count(*) FILTER (WHERE o = 'failure') / count(*) FILTER (WHERE o IN ('success', 'failure')) END
         AS change_failure_rate
FROM (SELECT tenant_id, CAST(date_trunc('week', {T('deploy_end_time')}) AS DATE) AS week,
             {_outcome('deploy_status', DEPLOY_OUTCOMES)} AS o
      FROM deployments WHERE {T('deploy_end_time')} IS NOT NULL)
GROUP BY tenant_id, week
"""
    names = ["success", "failure", "unstable", "aborted", "running", "other"]
    counts = ", ".join(f"count(*) FILTER (WHERE o = '{n}') AS {n}" for n in names)
    builds = f"""
SELECT tenant_id, month, count(*) AS builds, {counts},
       CASE WHEN count(*) FILTER (WHERE o IN ('success', 'failure', 'unstable')) > 0
            THEN count(*) FILTER (WHERE o = 'success') / count(*) FILTER (WHERE o IN ('success', 'failure', 'unstable'))
       END AS success_rate
FROM (SELECT tenant_id, CAST(date_trunc('month', {T('build_start_time')}) AS DATE) AS month,
             {_outcome('build_status', BUILD_OUTCOMES)} AS o
      FROM builds WHERE {T('build_start_time')} IS NOT NULL)
GROUP BY tenant_id, month
"""
    return dep, builds


DEPLOYMENT_FREQUENCY_SQL, BUILD_OUTCOMES_SQL = _delivery_sql()

STAGE_BREAKDOWN_SQL = f"""
SELECT tenant_id, issue_id,
       {S('coalesce(first_commit, created)')} - {S('created')} AS coding_seconds,
       {S('coalesce(last_build, first_commit, created)')} - {S('coalesce(first_commit, created)')} AS build_seconds,
       {S('deployed')} - {S('coalesce(last_build, first_commit, created)')} AS release_seconds,
       {S('deployed')} - {S('created')} AS lead_time_seconds
FROM (
  SELECT tenant_id, issue_id, min(created) AS created, min(committed) AS first_commit,
         max(built) AS last_build, max(deployed) AS deployed
  FROM (
    SELECT tenant_id, issue_id, {T('issue_created_time')} AS created, {_TS} AS committed, {_TS} AS built, {_TS} AS deployed
    FROM issues WHERE issue_id IS NOT NULL
    UNION ALL SELECT tenant_id, issue_id, {_TS}, {T('commit_time')}, {_TS}, {_TS} FROM commits WHERE issue_id IS NOT NULL
    UNION ALL SELECT tenant_id, issue_id, {_TS}, {_TS}, {_TS}, {T('deploy_end_time')} FROM deployments WHERE issue_id IS NOT NULL
    UNION ALL SELECT c.tenant_id, c.issue_id, {_TS}, {_TS}, {T('b.build_end_time')}, {_TS}
    FROM builds b JOIN commits c ON b.tenant_id = c.tenant_id AND b.commit_id = c.commit_id
    WHERE c.issue_id IS NOT NULL
  ) ev GROUP BY tenant_id, issue_id
) WHERE created IS NOT NULL AND deployed IS NOT NULL
"""

_FAILED = "lower(regexp_replace({}, '^[ ]+|[ ]+$', '', 'g')) IN ('failure', 'rolledback')"
_PASSED = "lower(regexp_replace({}, '^[ ]+|[ ]+$', '', 'g')) IN ('success', 'succeeded')"

CHANGE_LEAD_TIME_SQL = f"""
SELECT *, {H('committed_at', 'deployed_at')} AS hours FROM (
  SELECT c.tenant_id, c.commit_id, c.issue_id, c.committed_at, min(d.ended) AS deployed_at
  FROM (SELECT tenant_id, commit_id, issue_id, min({T('commit_time')}) AS committed_at
        FROM commits WHERE issue_id IS NOT NULL GROUP BY 1, 2, 3) c
  LEFT JOIN (SELECT DISTINCT tenant_id, issue_id, {T('deploy_end_time')} AS ended FROM deployments) d
  ON d.tenant_id = c.tenant_id AND d.issue_id = c.issue_id AND d.ended >= c.committed_at
  GROUP BY 1, 2, 3, 4)
"""

TIME_TO_RESTORE_SQL = f"""
SELECT tenant_id, deployment_id, issue_id, failed_at, restored_at, {H('failed_at', 'restored_at')} AS hours FROM (
  SELECT f.*, (SELECT min({T('s.deploy_end_time')}) FROM deployments s
               WHERE s.tenant_id = f.tenant_id AND s.issue_id = f.issue_id AND {_PASSED.format('s.deploy_status')}
                 AND {T('s.deploy_end_time')} > f.failed_at) AS restored_at
  FROM (SELECT *, {T('deploy_end_time')} AS failed_at FROM (SELECT DISTINCT * FROM deployments)
        WHERE {_FAILED.format('deploy_status')}) f)
"""

DELIVERY_SCORECARD_SQL = f"""
WITH ended AS (SELECT *, CAST(date_trunc('month', {T('deploy_end_time')}) AS DATE) AS month
               FROM (SELECT DISTINCT * FROM deployments) WHERE {T('deploy_end_time')} IS NOT NULL),
counts AS (SELECT tenant_id, month, count(*) AS deployments,
                  count(*) FILTER (WHERE {_FAILED.format('deploy_status')})
                  / nullif(count(*) FILTER (WHERE {_FAILED.format('deploy_status')} OR {_PASSED.format('deploy_status')}), 0)
                    AS failure_rate
           FROM ended GROUP BY 1, 2),
change AS (SELECT tenant_id, CAST(date_trunc('month', deployed_at) AS DATE) AS month, median(hours) AS h
           FROM ({CHANGE_LEAD_TIME_SQL}) GROUP BY 1, 2),
restore AS (SELECT tenant_id, CAST(date_trunc('month', failed_at) AS DATE) AS month, median(hours) AS h
            FROM ({TIME_TO_RESTORE_SQL}) GROUP BY 1, 2)
SELECT tenant_id, month, deployments, failure_rate, c.h AS median_change_hours, r.h AS median_restore_hours
FROM counts LEFT JOIN change c USING (tenant_id, month) LEFT JOIN restore r USING (tenant_id, month)
"""

ISSUE_BACKLOG_BY_DAY_SQL = f"""
WITH spans AS (
  SELECT tenant_id, CAST(opened AS DATE) AS opened,
         CAST(CASE WHEN resolved < opened THEN opened ELSE resolved END AS DATE) AS closed
  FROM (SELECT tenant_id, issue_id, min({T('issue_created_time')}) AS opened, max({T('issue_resolved_time')}) AS resolved
        FROM issues GROUP BY 1, 2) WHERE opened IS NOT NULL),
days AS (SELECT tenant_id, opened AS day FROM spans UNION SELECT tenant_id, closed FROM spans WHERE closed IS NOT NULL)
SELECT d.tenant_id, d.day, count(*) FILTER (WHERE s.opened = d.day) AS opened,
       count(*) FILTER (WHERE s.closed = d.day) AS closed,
       count(*) FILTER (WHERE s.opened <= d.day AND (s.closed IS NULL OR s.closed > d.day)) AS open_issues
FROM days d JOIN spans s ON s.tenant_id = d.tenant_id GROUP BY 1, 2
"""

REVIEW_WAIT_SQL = f"""
WITH named AS (SELECT tenant_id, issue_id, commit_id, {T('commit_time')} AS made FROM commits WHERE issue_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tenant_id, issue_id ORDER BY made DESC NULLS LAST, commit_id) AS n FROM named),
last AS (SELECT tenant_id, issue_id, CASE WHEN made IS NOT NULL THEN commit_id END AS commit_id, made AS last_commit_time
         FROM ranked WHERE n = 1),
passed AS (SELECT tenant_id, commit_id, min({T('build_start_time')}) AS first_success_start FROM builds
           WHERE lower(trim(build_status)) = 'success' GROUP BY 1, 2)
SELECT l.tenant_id, l.issue_id, l.commit_id, l.last_commit_time, p.first_success_start, {H('last_commit_time', 'first_success_start')} AS wait_hours
FROM last l LEFT JOIN passed p USING (tenant_id, commit_id)
"""

TENANT_SLA_BREACHES_SQL = f"""
SELECT b.tenant_id, b.issue_id, b.total_lead_time_hours, s.lead_time_target_hours AS target_hours
FROM ({LEAD_TIME_BY_ISSUE_SQL}) b JOIN tenant_settings s ON s.tenant_id = b.tenant_id
WHERE b.issue_id IS NOT NULL AND b.total_lead_time_hours > s.lead_time_target_hours
"""

LEAD_TIME_PATH_PERCENTILES_SQL = f"""
WITH ranked AS (SELECT tenant_id, total_lead_time_hours AS hours, row_number() OVER (PARTITION BY tenant_id ORDER BY total_lead_time_hours) AS k,
                       count(*) OVER (PARTITION BY tenant_id) AS n
                FROM ({LEAD_TIME_PATHS_SQL}) WHERE total_lead_time_hours IS NOT NULL)
SELECT tenant_id, n, min(hours) FILTER (k * 100 >= n * 50) AS p50_hours, min(hours) FILTER (k * 100 >= n * 90) AS p90_hours,
       min(hours) FILTER (k * 100 >= n * 99) AS p99_hours
FROM ranked GROUP BY tenant_id, n
"""

_STATUS = "lower(regexp_replace({}, '^[ ]+|[ ]+$', '', 'g'))"

FLAKY_COMMITS_SQL = f"""
WITH own AS (SELECT tenant_id, commit_id, {_STATUS.format('build_status')} AS status,
                    floor(epoch_us({T('build_end_time')}) / 1e6) - floor(epoch_us({T('build_start_time')}) / 1e6) AS seconds
             FROM (SELECT DISTINCT * FROM builds) WHERE commit_id IS NOT NULL)
SELECT tenant_id, commit_id, count(*) FILTER (status = 'failure') AS failures, count(*) FILTER (status = 'success') AS successes,
       CAST(round(coalesce(sum(seconds) FILTER (status = 'failure' AND seconds > 0), 0) / 36.0) AS BIGINT) / 100.0 AS lost_hours
FROM own GROUP BY 1, 2 HAVING failures > 0 AND successes > 0
"""

BUILD_LOAD_PEAKS_SQL = f"""
WITH ran AS (SELECT tenant_id, s, e FROM (SELECT tenant_id, {T('build_start_time')} AS s, {T('build_end_time')} AS e
                                          FROM (SELECT DISTINCT * FROM builds)) WHERE e > s),
started AS (SELECT tenant_id, s, count(*) AS n FROM ran GROUP BY 1, 2),
load AS (SELECT a.tenant_id, a.s, a.n, count(*) AS running
         FROM started a JOIN ran r ON r.tenant_id = a.tenant_id AND r.s <= a.s AND r.e > a.s GROUP BY 1, 2, 3)
SELECT tenant_id, CAST(s AS DATE) AS day, CAST(sum(n) AS BIGINT) AS started, max(running) AS peak,
       arg_max(s, (running, -epoch_us(s))) AS peak_at
FROM load GROUP BY 1, 2
"""

UNDELIVERED_SHARE_BY_AGE_SQL = f"""
WITH issue AS (SELECT tenant_id, issue_id, min({T('issue_created_time')}) AS s FROM issues WHERE issue_id IS NOT NULL GROUP BY 1, 2),
ended AS (SELECT tenant_id, issue_id, {T('deploy_end_time')} AS e FROM deployments),
followed AS (SELECT i.*, (SELECT min(e) FROM ended d WHERE d.tenant_id = i.tenant_id AND d.issue_id = i.issue_id AND e >= s) AS done,
                    (SELECT max(e) FROM ended d WHERE d.tenant_id = i.tenant_id) AS last FROM issue i WHERE s IS NOT NULL),
aged AS (SELECT tenant_id, done, CAST(floor((floor(epoch_us(coalesce(done, last)) / 1e6) - floor(epoch_us(s) / 1e6)) / 86400) AS BIGINT) AS age
         FROM followed WHERE coalesce(done, last) >= s),
days AS (SELECT tenant_id, age, count(*) AS delivered FROM aged WHERE done IS NOT NULL GROUP BY 1, 2),
risk AS (SELECT d.tenant_id, d.age, d.delivered, count(*) AS at_risk FROM days d JOIN aged a ON a.tenant_id = d.tenant_id AND a.age >= d.age GROUP BY 1, 2, 3)
SELECT r.tenant_id, r.age AS age_days, r.at_risk, r.delivered,
       (SELECT product(1 - b.delivered / b.at_risk) FROM risk b WHERE b.tenant_id = r.tenant_id AND b.age <= r.age) AS open_share
FROM risk r
"""

DELIVERY_ROUTES_SQL = f"""
WITH issue AS (SELECT tenant_id, issue_id, min({T('issue_created_time')}) AS t FROM issues WHERE issue_id IS NOT NULL GROUP BY 1, 2),
steps AS (SELECT tenant_id, issue_id, t, 1 AS k, 'created' AS step FROM issue
          UNION ALL SELECT tenant_id, issue_id, {T('commit_time')}, 2, 'commit' FROM commits
          UNION ALL SELECT c.tenant_id, c.issue_id, {T('b.build_end_time')}, CASE WHEN {_STATUS.format('b.build_status')} = 'failure' THEN 4 ELSE 3 END,
                           CASE WHEN {_STATUS.format('b.build_status')} = 'failure' THEN 'build failed' ELSE 'build' END
                    FROM commits c JOIN builds b ON b.tenant_id = c.tenant_id AND b.commit_id = c.commit_id
          UNION ALL SELECT tenant_id, issue_id, {T('deploy_end_time')}, CASE WHEN {_FAILED.format('deploy_status')} THEN 6 ELSE 5 END,
                           CASE WHEN {_FAILED.format('deploy_status')} THEN 'deploy failed' ELSE 'deploy' END FROM deployments),
turns AS (SELECT *, lag(step) OVER (PARTITION BY tenant_id, issue_id ORDER BY t, k) AS before FROM steps WHERE t IS NOT NULL AND issue_id IS NOT NULL),
routes AS (SELECT tenant_id, issue_id, string_agg(step, ' > ' ORDER BY t, k) AS route FROM turns WHERE before IS DISTINCT FROM step GROUP BY 1, 2)
SELECT i.tenant_id, coalesce(r.route, '') AS route, count(*) AS issues FROM issue i LEFT JOIN routes r USING (tenant_id, issue_id) GROUP BY 1, 2
"""
