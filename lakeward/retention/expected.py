"""DuckDB SQL that computes the expected results of this package's queries."""

from lakeward.entities import CHILD, PARENT
from lakeward.expected import (
    CHILD_LAKE_PROJECTION,
    FAMILY_ROWS,
    LAKE_ROWS,
    ZONE_CONVERTED_TIMESTAMPS,
    PARENT_LAKE_PROJECTION,
    deduplicate_sql,
    in_purge_range,
    null_safe_equals_sql,
    time_series_sql,
    within,
)

_SOURCE_ROWS = """(
    SELECT 'parent' AS entity, workflow_id AS row_key, workflow_id, create_time FROM src_workflow
    UNION ALL SELECT 'child', id, workflow_id_id, create_time FROM src_result
)"""
_PURGED_PARENTS = f"""(
    SELECT * FROM {deduplicate_sql("lake_workflows", PARENT.lake_columns)} ANTI JOIN src_workflow USING (workflow_id)
)"""

CASCADE_PURGE = f"""
SELECT * FROM {_SOURCE_ROWS}
ANTI JOIN (SELECT workflow_id FROM src_workflow WHERE {in_purge_range("create_time")}) USING (workflow_id)
"""

RETENTION_PURGE = f"""
SELECT entity, row_key, workflow_id, create_time
FROM {FAMILY_ROWS} WHERE {within("parent_time", "2023-09-10", "2023-09-11")}
"""

PURGE_DRY_RUN = f"""
SELECT parent_time::DATE AS day, count(*) FILTER (entity = 'parent') AS parents,
       count(*) FILTER (entity = 'child') AS children,
       count(*) FILTER (entity = 'parent' AND NOT held) AS unarchived_parents,
       count(*) FILTER (entity = 'child' AND NOT held) AS unarchived_children,
       count(DISTINCT workflow_id) FILTER (NOT held) AS unsafe_families
FROM {FAMILY_ROWS} WHERE {in_purge_range("parent_time")} GROUP BY ALL
"""

RETENTION_CATCH_UP = f"""
SELECT parent_time::DATE AS day,
       count(*) FILTER (safe AND entity = 'parent') AS purged_parents,
       count(*) FILTER (safe AND entity = 'child') AS purged_children,
       count(*) FILTER (NOT safe AND entity = 'parent') AS spared_parents,
       count(*) FILTER (NOT safe AND entity = 'child') AS spared_children
FROM (SELECT *, bool_and(held) OVER (PARTITION BY workflow_id) AS safe FROM {FAMILY_ROWS})
WHERE parent_time < TIMESTAMP '2023-09-11' GROUP BY ALL
"""

ARCHIVE_THEN_PURGE = f"""
WITH wrong AS (
    SELECT 'parent' AS entity, workflow_id AS row_key, true AS differs
    FROM (SELECT {PARENT_LAKE_PROJECTION} FROM src_workflow) s JOIN lake_workflows l USING (workflow_id)
    WHERE NOT {null_safe_equals_sql(PARENT.lake_columns, "s", "l")}
    UNION
    SELECT 'child', id, true FROM (SELECT {CHILD_LAKE_PROJECTION} FROM src_result) s JOIN lake_results l USING (id)
    WHERE NOT {null_safe_equals_sql(CHILD.lake_columns, "s", "l")}
)
SELECT workflow_id, count(*) FILTER (entity = 'child') AS children, count(*) FILTER (fit AND NOT held) AS appended_rows,
       count(*) FILTER (NOT fit OR differs) AS unverified_rows, unverified_rows = 0 AS purged
FROM {FAMILY_ROWS} LEFT JOIN wrong USING (entity, row_key)
WHERE {in_purge_range("parent_time")} GROUP BY workflow_id
"""

ORPHAN_SWEEP = """
SELECT id, workflow_id_id,
       CASE WHEN NOT expired THEN 'kept' WHEN copies > 0 THEN 'purged' ELSE 'archived_and_purged' END AS action,
       greatest(copies, expired::BIGINT) AS lake_copies
FROM (
    SELECT id, workflow_id_id, coalesce(c.create_time < TIMESTAMP '2023-09-11', false) AS expired,
           (SELECT count(*) FROM lake_results l WHERE l.id = c.id) AS copies
    FROM src_result c ANTI JOIN src_workflow ON workflow_id = workflow_id_id
)
"""

DAILY_LIFECYCLE = f"""
SELECT as_of, entity, count(*) FILTER (is_new AND day = as_of - 31) AS appended_rows,
       count(*) FILTER (day = as_of - 91) AS purged_rows, count(*) FILTER (day = as_of - 91 AND NOT held) AS lost_rows,
       any_value(source_size) - count(*) FILTER (day BETWEEN DATE '2023-09-10' AND as_of - 91) AS source_rows,
       any_value(lake_size) + count(*) FILTER (is_new AND day BETWEEN DATE '2023-11-09' AND as_of - 31) AS lake_rows
FROM (
    SELECT *, (SELECT count(*) FROM {_SOURCE_ROWS} s WHERE s.entity = r.entity) AS source_size,
           (SELECT count(*) FROM {LAKE_ROWS} l WHERE l.entity = r.entity) AS lake_size
    FROM (
        SELECT t::DATE AS as_of, unnest(['parent', 'child']) AS entity
        FROM {time_series_sql("2023-12-10", "2023-12-17", "1 day")}
    ) r
)
LEFT JOIN (SELECT entity, parent_time::DATE AS day, held, fit AND NOT held AS is_new FROM {FAMILY_ROWS}) USING (entity)
GROUP BY as_of, entity
"""

KEY_LOOKUP = """
SELECT request_id, r.workflow_id,
       CASE WHEN s.workflow_id IS NULL THEN if(copies IS NULL, 'neither', 'lake')
            ELSE if(copies IS NULL, 'source', 'both') END AS found_in,
       workflow_status, create_time, update_time, coalesce(copies, 0) AS lake_copies
FROM requested_keys r
LEFT JOIN src_workflow s ON s.workflow_id = r.workflow_id
LEFT JOIN (SELECT workflow_id, count(*) AS copies FROM lake_workflows GROUP BY ALL) l ON l.workflow_id = r.workflow_id
"""

SOURCE_AND_LAKE_VIEW = f"""
SELECT *, 'source' AS tier FROM src_workflow
UNION ALL SELECT * REPLACE ({ZONE_CONVERTED_TIMESTAMPS}), 'lake' FROM {_PURGED_PARENTS}
"""

RESTORE_FAMILIES = f"""
WITH restored AS (SELECT * FROM {_PURGED_PARENTS} SEMI JOIN requested_keys USING (workflow_id))
SELECT 'parent' AS entity, workflow_id AS row_key, workflow_id, {ZONE_CONVERTED_TIMESTAMPS}, log, metric FROM restored
UNION ALL
SELECT 'child', id, workflow_id_id, {ZONE_CONVERTED_TIMESTAMPS}, log, metric
FROM {deduplicate_sql("lake_results", CHILD.lake_columns)}
WHERE workflow_id_id IN (SELECT workflow_id FROM restored) AND id NOT IN (SELECT id FROM src_result)
"""
