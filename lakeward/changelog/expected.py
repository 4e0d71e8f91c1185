"""DuckDB reference SQL defining the expected results of this package's queries."""

from lakeward.entities import PARENT
from lakeward.expected import (
    DISTINCT_CHANGES,
    changelog,
    last_changelog_rows,
    quote_columns,
    at_shanghai_time_zone,
)

_IMAGE_COLUMNS = quote_columns(PARENT.columns)
_EARLIER_CHANGES = f"(FROM {DISTINCT_CHANGES} WHERE {at_shanghai_time_zone('committed_at')} < TIMESTAMP '2023-12-05')"
_DIFFERING_FIELDS = ", ".join(
    f"""CASE WHEN c."{name}" IS DISTINCT FROM s."{name}" THEN '{name}' END"""
    for name in PARENT.columns
)
_DIFFERS_FROM_PREVIOUS = " OR ".join(
    f'"{name}" IS DISTINCT FROM lag("{name}") OVER w' for name in PARENT.columns
)

CDC_STATE_AS_OF = f"SELECT {_IMAGE_COLUMNS}, seq FROM {last_changelog_rows(_EARLIER_CHANGES)} WHERE is_live"

CDC_VERSION_HISTORY = f"""
SELECT {_IMAGE_COLUMNS}, seq, row_number() OVER (PARTITION BY workflow_id ORDER BY seq) AS version_no,
       committed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(committed_at) OVER (PARTITION BY workflow_id ORDER BY seq, is_live) AS valid_to FROM {changelog()})
WHERE is_live
"""

CDC_NET_CHANGES = f"""
SELECT workflow_id, day, CASE WHEN existed AND is_live THEN 'u' WHEN is_live THEN 'c' ELSE 'd' END AS net_op,
       changes, seq AS last_seq, workflow_status, update_time
FROM (
    SELECT *, NOT first_value(is_live) OVER w AS existed,
           count(DISTINCT seq) OVER (PARTITION BY workflow_id, day) AS changes
    FROM (SELECT *, {at_shanghai_time_zone("committed_at")}::DATE AS day FROM {changelog()})
    WINDOW w AS (PARTITION BY workflow_id, day ORDER BY seq, is_live)
    QUALIFY lead(seq) OVER w IS NULL
)
WHERE existed OR is_live
"""

CDC_KEY_LINEAGE = """
WITH RECURSIVE links AS (
    SELECT seq, before.workflow_id AS old_key, after.workflow_id AS new_key
    FROM workflow_changes WHERE op = 'u' AND before.workflow_id <> after.workflow_id
), steps AS (SELECT old_key AS a, new_key AS b FROM links UNION SELECT new_key, old_key FROM links),
reach AS (SELECT a AS workflow_id, a AS other FROM steps UNION SELECT workflow_id, b FROM reach JOIN steps ON a = other)
SELECT workflow_id, arg_max(new_key, seq) AS latest_id, count(DISTINCT other) AS group_keys,
       workflow_id <> latest_id AS is_superseded
FROM reach LEFT JOIN links ON new_key = other GROUP BY workflow_id
"""

CDC_CONTINUITY_AUDIT = f"""
SELECT seq, kind, workflow_id,
       CASE WHEN is_live THEN 'already_live' WHEN was_live THEN 'image_differs' ELSE 'not_live' END AS problem
FROM (
    SELECT *, coalesce(lag(is_live) OVER w, false) AS was_live, {_DIFFERS_FROM_PREVIOUS} AS differs
    FROM {changelog()} WINDOW w AS (PARTITION BY workflow_id ORDER BY seq, is_live)
)
WHERE is_live = was_live OR (was_live AND differs)
"""

CDC_RECONCILE_SOURCE = f"""
SELECT workflow_id, seq AS last_seq,
       CASE WHEN NOT is_live THEN 'missed_insert' WHEN held THEN 'missed_update' ELSE 'missed_delete' END AS status,
       CASE WHEN is_live AND held THEN fields END AS differing_fields
FROM (
    SELECT c.workflow_id, seq, is_live, s.workflow_id IS NOT NULL AS held, concat_ws(',', {_DIFFERING_FIELDS}) AS fields
    FROM {last_changelog_rows()} c LEFT JOIN src_workflow s ON s.workflow_id = c.workflow_id
)
WHERE is_live <> held OR (is_live AND fields <> '')
"""
