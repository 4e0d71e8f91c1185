"""DuckDB reference SQL for the expected results of the streaming queries."""

from lakeward.entities import CHILD, PARENT
from lakeward.expected import (
    CHILD_LAKE_PROJECTION,
    DISTINCT_CHANGES,
    PARENT_LAKE_PROJECTION,
    PARENT_IS_VALID,
    changelog,
    last_changelog_rows,
    quote_columns,
    at_shanghai_time_zone,
)

_IMAGE = quote_columns(PARENT.columns)
_MESSAGE_FIELDS = ", ".join(
    (
        f"if(json_type(image, '$.{name}') LIKE '%BIGINT', make_timestamp((image ->> '{name}')::BIGINT), NULL) AS {name}"
        if name in CHILD.time_columns
        else f"image ->> '{name}' AS {name}"
    )
    for name in CHILD.columns
)
_VALID_MESSAGES = f"""(
    SELECT message_id, TRY_CAST(body ->> 'seq' AS BIGINT) AS seq, body ->> 'op' AS op, {_MESSAGE_FIELDS}
    FROM (
        SELECT *, CASE WHEN (body ->> 'op') = 'd' THEN body -> 'before' ELSE body -> 'after' END AS image
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM result_messages)
    )
    WHERE json_type(body, '$.seq') LIKE '%BIGINT' AND (body ->> 'op') IN ('r', 'c', 'u', 'd')
      AND json_type(image, '$.id') = 'VARCHAR'
)"""
_LAST_PER_CHILD = (
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, message_id DESC) = 1"
)
_LAST_PER_PARENT = (
    "QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY seq DESC) = 1"
)

CHANGELOG_SOURCE = f"""
SELECT message_id, v.id IS NOT NULL AS is_valid, seq, op, {quote_columns(CHILD.columns)}
FROM result_messages LEFT JOIN {_VALID_MESSAGES} v USING (message_id)
"""

TO_CHANGELOG = f"SELECT seq, kind, {_IMAGE} FROM {changelog('workflow_changes')}"

SUPPRESS_DELETES = f"{TO_CHANGELOG} WHERE kind <> '-D'"

CUSTOM_CHANGE_FILTER = f"""
SELECT 'no_deletes' AS filter_name, seq, kind, workflow_id, create_time FROM {changelog()} WHERE kind <> '-D'
UNION ALL
SELECT 'no_expired_deletes', seq, kind, workflow_id, create_time
FROM {changelog()} WHERE kind <> '-D' OR create_time >= TIMESTAMP '2023-09-11'
"""

MATERIALIZE_CHANGELOG = (
    f"SELECT {_IMAGE}, seq FROM {last_changelog_rows()} WHERE is_live"
)

CDC_SOFT_DELETE = f"""
SELECT {_IMAGE}, seq, NOT is_live AS is_deleted, CASE WHEN NOT is_live THEN committed_at END AS deleted_at
FROM {last_changelog_rows()}
"""

CDC_ARCHIVE = f"""
SELECT {PARENT_LAKE_PROJECTION}, seq FROM {changelog()} WHERE is_live AND {PARENT_IS_VALID} {_LAST_PER_PARENT}
"""

STREAM_UPSERT_SINK = f"""
WITH changed AS ({CDC_ARCHIVE})
FROM changed UNION ALL SELECT *, NULL FROM lake_workflows ANTI JOIN changed USING (workflow_id)
"""

CDC_ARCHIVE_CHILDREN = f"""
SELECT {CHILD_LAKE_PROJECTION}, seq FROM {_VALID_MESSAGES} WHERE op <> 'd' AND create_time IS NOT NULL {_LAST_PER_CHILD}
"""

STREAM_CHANGE_COUNTS = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', committed_at))) AS hour_start,
       count(*) FILTER (op = 'r') AS snapshot_reads, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (op NOT IN ('r', 'c', 'u', 'd')) AS other_ops,
       count(*) FILTER (captured_at > committed_at + INTERVAL 1 HOUR) AS late_changes
FROM {DISTINCT_CHANGES} GROUP BY ALL
"""

STREAM_CHANGE_SESSIONS = f"""
SELECT workflow_id, min(committed_at) AS first_change_at, max(committed_at) AS last_change_at,
       count(*) AS changes, max(seq) AS last_seq
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY workflow_id ORDER BY committed_at, seq) AS burst
    FROM (
        SELECT after.workflow_id AS workflow_id, seq, committed_at,
               epoch_us(committed_at) - epoch_us(lag(committed_at) OVER w) AS pause
        FROM {DISTINCT_CHANGES} WHERE op IN ('c', 'u') AND after.workflow_id IS NOT NULL
        WINDOW w AS (PARTITION BY after.workflow_id ORDER BY committed_at, seq)
    )
)
GROUP BY workflow_id, burst
"""

STREAM_DELETE_GUARD = f"""
SELECT seq, before.workflow_id AS workflow_id, committed_at AS deleted_at, count(l.workflow_id) AS lake_copies,
       CASE WHEN lake_copies = 0 THEN 'unarchived'
            WHEN bool_or(l.update_time IS NOT DISTINCT FROM {at_shanghai_time_zone("before.update_time")}) THEN 'archived'
            ELSE 'outdated' END AS status
FROM {DISTINCT_CHANGES} LEFT JOIN lake_workflows l ON l.workflow_id = before.workflow_id
WHERE op = 'd' AND before.workflow_id IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_CHILDREN_BY_PARENT_DAY = f"""
SELECT id, workflow_id_id, c.seq, p.create_time::DATE AS archive_day
FROM (FROM {_VALID_MESSAGES} WHERE op <> 'd' {_LAST_PER_CHILD}) c
LEFT JOIN (FROM {changelog()} WHERE is_live {_LAST_PER_PARENT}) p ON workflow_id = workflow_id_id
"""
