"""Topic jobs restated as DuckDB SQL over a ``feed_messages`` view, for testing."""

from __future__ import annotations

from leadline.functions.time import duckdb_time_sql as T

MESSAGE_REDELIVERIES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT (partition, "offset")) AS positions,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM feed_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       count(DISTINCT "offset") AS distinct_offsets, min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(*) FILTER (WHERE timestamp < prev) AS out_of_order
FROM (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM feed_messages) GROUP BY topic, partition
"""


def _field(name: str) -> str:
    return (f"(CASE WHEN json_valid(txt) AND try(json_type(txt)) = 'OBJECT' "
            f"THEN try(json_extract_string(txt, '$.\"{name}\"')) END)")


LATE_MESSAGES_SQL = f"""
SELECT partition, "offset", event_time, timestamp,
       (epoch_us(timestamp) - epoch_us(event_time)) / 3600000000.0 AS delay_hours
FROM (SELECT partition, "offset", timestamp,
             coalesce({T(_field('issue_created_time'))}, {T(_field('commit_time'))},
                      {T(_field('build_end_time'))}, {T(_field('deploy_end_time'))}) AS event_time
      FROM (SELECT partition, "offset", timestamp, try(decode(value)) AS txt FROM feed_messages))
WHERE event_time IS NOT NULL AND epoch_us(timestamp) - epoch_us(event_time) > 86400000000
"""

TOPIC_REPLAY_FROM_TIME_SQL = """
SELECT m.key, m.value, m.topic, m.partition, m."offset", m.timestamp, m.timestampType
FROM feed_messages m JOIN (
  SELECT topic, partition, min("offset") AS start_offset FROM feed_messages
  WHERE timestamp >= TIMESTAMP '2025-07-01 00:00:00' GROUP BY topic, partition) s
ON s.topic = m.topic AND s.partition = m.partition WHERE m."offset" >= s.start_offset
"""

_UNION = ("issue_id", "issue_created_time", "issue_resolved_time", "status", "commit_id", "commit_time", "branch",
          "build_id", "build_start_time", "build_end_time", "build_status", "deployment_id", "deploy_start_time",
          "deploy_end_time", "deploy_status")

PARSED_TOPIC = f"""
(SELECT partition, "offset", timestamp, coalesce(json_valid(txt) AND try(json_type(txt)) = 'OBJECT', false) AS is_object,
        {", ".join(f"{_field(f)} AS {f}" for f in _UNION)}
 FROM (SELECT partition, "offset", timestamp, try(decode(value)) AS txt FROM feed_messages))
"""

MIXED_EVENT_PARSE_SQL = f"SELECT partition, \"offset\", {', '.join(_UNION)} FROM {PARSED_TOPIC}"


def _hours(start: str, end: str) -> str:
    from leadline.functions.time import duckdb_hours_sql
    return duckdb_hours_sql(start, end)


def _live(events: str) -> str:
    return f"""
SELECT issue_id, max(created) AS jira_created_time, max(committed) AS github_commit_time,
       max(built) AS ci_build_completion_time, max(deployed) AS cd_deployed_time,
       {_hours('min(created)', 'max(deployed)')} AS total_lead_time_hours
FROM {events} GROUP BY issue_id
"""


TOPIC_MILESTONES = f"""
(SELECT issue_id, {T('issue_created_time')} AS created, {T('commit_time')} AS committed,
        {T('build_end_time')} AS built, {T('deploy_end_time')} AS deployed FROM {PARSED_TOPIC})
"""

STREAM_LEAD_TIME_SQL = _live(TOPIC_MILESTONES)

_ATTRIBUTED = f"""
(SELECT issue_id, created, committed, built, deployed FROM {TOPIC_MILESTONES} WHERE issue_id IS NOT NULL
 UNION ALL
 SELECT c.issue_id, NULL, NULL, {T('b.build_end_time')}, NULL
 FROM {PARSED_TOPIC} b JOIN {PARSED_TOPIC} c ON b.commit_id = c.commit_id
 WHERE b.build_id IS NOT NULL AND c.issue_id IS NOT NULL)
"""

STREAM_LEAD_TIME_ATTRIBUTED_SQL = _live(_ATTRIBUTED)

STREAM_BUILD_ATTRIBUTION_SQL = f"""
SELECT b.partition, b."offset", b.build_id, b.commit_id, c.issue_id, {T('b.build_end_time')} AS ci_build_completion_time
FROM {PARSED_TOPIC} b JOIN {PARSED_TOPIC} c ON b.commit_id = c.commit_id
WHERE b.build_id IS NOT NULL AND c.issue_id IS NOT NULL
"""

STREAM_MESSAGE_RATE_SQL = f"""
SELECT date_trunc('hour', timestamp) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE issue_id IS NULL) AS keyless
FROM {PARSED_TOPIC} GROUP BY 1
"""

STREAM_MILESTONE_LANDING_SQL = f"""
SELECT partition, "offset", issue_id, issue_created_time, commit_id, commit_time, build_end_time, deploy_end_time
FROM {PARSED_TOPIC}
"""

_DOCS = """
(SELECT file_path, CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS doc
 FROM feed_files WHERE content IS NOT NULL)
"""

_SCAN_FIELDS = ", ".join(f"json_extract_string(el, '$.\"{f}\"') AS {f}" for f in _UNION)

FEED_DOCUMENT_SCAN_SQL = f"""
SELECT file_path, position, {_SCAN_FIELDS}
FROM (SELECT file_path, CAST(i AS BIGINT) AS position, json_extract(doc, '$[' || i || ']') AS el
      FROM (SELECT file_path, doc FROM {_DOCS} WHERE json_valid(doc) AND try(json_type(doc)) = 'ARRAY'),
           range(CAST(json_array_length(doc) AS BIGINT)) t(i))
WHERE json_type(el) = 'OBJECT'
"""


def _feed_fields_sql() -> str:
    from leadline.schemas import FEED_FIELDS
    arms = " ".join(f"WHEN '{feed}' THEN [{', '.join(repr(f) for f in fields)}]" for feed, fields in FEED_FIELDS.items())
    return f"(CASE feed {arms} END)"


FEED_FILE_VALIDATION_SQL = f"""
SELECT file_path, tenant_id, feed, reason IS NULL AS valid, reason FROM (
  SELECT file_path, tenant_id, feed,
    CASE WHEN content IS NULL THEN 'null'
         WHEN regexp_full_match(doc, '\\s*') THEN 'empty'
         WHEN NOT json_valid(doc) THEN 'not_json'
         WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
         WHEN json_array_length(doc) = 0 THEN 'no_records'
         WHEN list_bool_or(list_transform(els, lambda e: json_type(e) <> 'OBJECT')) THEN 'not_object'
         WHEN list_bool_or(list_transform(els, lambda e: len(list_filter(fields, lambda f: NOT list_contains(json_keys(e), f))) > 0))
           THEN 'missing_field'
         WHEN list_bool_or(list_transform(els, lambda e: len(list_filter(json_keys(e), lambda k: NOT list_contains(fields, k))) > 0))
           THEN 'extra_field'
         WHEN list_bool_or(list_transform(els, lambda e: list_bool_or(list_transform(json_keys(e),
                lambda k: json_type(json_extract(e, '$."' || k || '"')) NOT IN ('VARCHAR', 'NULL')))))
           THEN 'not_string'
    END AS reason
  FROM (SELECT *, CASE WHEN json_valid(doc) AND json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS els
        FROM (SELECT file_path, tenant_id, feed, content, {_feed_fields_sql()} AS fields,
                     CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS doc
              FROM feed_files)))
"""

DUPLICATE_LANDING_FILES_SQL = """
SELECT tenant_id, feed, list_sort(list(file_path)) AS paths, count(*) AS files, min(landed_at) AS first_landed
FROM feed_files WHERE content IS NOT NULL GROUP BY tenant_id, feed, content HAVING count(*) >= 2
"""

FEED_SCHEMA_INFERENCE_SQL = f"""
WITH els AS (
  SELECT file_path, unnest(json_extract(doc, '$[*]')) AS e
  FROM {_DOCS} WHERE json_valid(doc) AND try(json_type(doc)) = 'ARRAY'),
ok AS (SELECT file_path FROM els GROUP BY file_path HAVING bool_and(json_type(e) = 'OBJECT')),
kv AS (
  SELECT file_path, k, json_type(json_extract(e, '$."' || k || '"')) AS t
  FROM (SELECT file_path, e, unnest(json_keys(e)) AS k FROM els WHERE file_path IN (SELECT file_path FROM ok)))
SELECT file_path, k AS field_name,
  CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
       WHEN bool_and(t IN ('BIGINT', 'UBIGINT')) FILTER (WHERE t <> 'NULL') THEN 'bigint'
       WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (WHERE t <> 'NULL') THEN 'double'
       WHEN bool_and(t = 'BOOLEAN') FILTER (WHERE t <> 'NULL') THEN 'boolean'
       WHEN bool_and(t = 'OBJECT') FILTER (WHERE t <> 'NULL') THEN 'struct'
       WHEN bool_and(t = 'ARRAY') FILTER (WHERE t <> 'NULL') THEN 'array'
       ELSE 'string' END AS data_type
FROM kv GROUP BY file_path, k
"""

RESTATED_MONTHLY_LEAD_TIME_SQL = f"""
WITH events AS (SELECT issue_id, timestamp, {T('issue_created_time')} AS created, {T('deploy_end_time')} AS deployed
                FROM {PARSED_TOPIC} WHERE issue_id IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', deployed) AS m FROM events WHERE deployed IS NOT NULL),
known AS (SELECT m, issue_id, max(deployed) AS d, {_hours('min(created)', 'max(deployed)')} AS hours
          FROM months JOIN events ON timestamp < m + INTERVAL 1 MONTH GROUP BY 1, 2),
now AS (SELECT issue_id, max(deployed) AS d, {_hours('min(created)', 'max(deployed)')} AS hours FROM events GROUP BY 1),
rows AS (SELECT m, hours, true AS past FROM known WHERE hours IS NOT NULL AND date_trunc('month', d) = m
         UNION ALL SELECT date_trunc('month', d), hours, false FROM now WHERE hours IS NOT NULL)
SELECT CAST(m AS DATE) AS month, count(*) FILTER (past) AS issues_then, avg(hours) FILTER (past) AS mean_hours_then,
       count(*) FILTER (NOT past) AS issues_now, avg(hours) FILTER (NOT past) AS mean_hours_now
FROM rows GROUP BY m
"""
