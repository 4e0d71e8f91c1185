"""DuckDB SQL that computes the expected results of this package's queries."""

from lakeward.entities import CHILD, PARENT
from lakeward.expected import (
    CHILD_LAKE_PROJECTION,
    CHILDREN_WITH_PARENT_TIME,
    ENTITIES,
    FAMILY_ROWS,
    PARENT_LAKE_PROJECTION,
    PARENT_IS_VALID,
    TTL_OVERFLOWS,
    null_safe_equals_sql,
    time_series_sql,
    at_shanghai_time_zone,
    within,
)

JDBC_TABLE_SCAN = "SELECT * FROM src_workflow"

JDBC_QUERY_SCAN = f"""
SELECT * EXCLUDE (parent_time)
FROM {CHILDREN_WITH_PARENT_TIME} WHERE {within("parent_time", "2023-12-05", "2023-12-07")}
"""

JDBC_SLICED_SCAN = f"""
SELECT *, date_trunc('hour', create_time) AS slice_start
FROM src_workflow WHERE {within("create_time", "2023-12-05", "2023-12-10")}
"""

JDBC_DELETE_BY_KEY = """
SELECT entity, row_key
FROM (
    SELECT 'parent' AS entity, workflow_id AS row_key, workflow_id FROM src_workflow
    UNION ALL SELECT 'child', id, workflow_id_id FROM src_result
) ANTI JOIN requested_keys USING (workflow_id)
"""

JDBC_VERIFY_ARCHIVE = f"""
WITH counted AS (SELECT entity, parent_time::DATE AS day, count(*) AS n FROM {FAMILY_ROWS} GROUP BY ALL),
checked AS (
    SELECT 'parent' AS entity, {at_shanghai_time_zone("l.create_time")}::DATE AS day, s.workflow_id IS NULL AS missing,
           overflows OR NOT {null_safe_equals_sql(PARENT.lake_columns, "s", "l")} AS differs
    FROM lake_workflows l LEFT JOIN (SELECT {PARENT_LAKE_PROJECTION}, {TTL_OVERFLOWS} AS overflows FROM src_workflow) s
      ON s.workflow_id = l.workflow_id
    UNION ALL
    SELECT 'child', {at_shanghai_time_zone("l.create_time")}::DATE, s.id IS NULL, NOT {null_safe_equals_sql(CHILD.columns, "s", "l")}
    FROM lake_results l LEFT JOIN (SELECT {CHILD_LAKE_PROJECTION} FROM src_result) s ON s.id = l.id
)
SELECT entity, day, coalesce(any_value(n), 0) AS source_rows, count(missing) AS lake_rows,
       source_rows = lake_rows AS is_match,
       count(*) FILTER (missing) AS missing_rows, count(*) FILTER (differs AND NOT missing) AS differing_rows
FROM (SELECT entity, t::DATE AS day FROM {ENTITIES}, {time_series_sql("2022-04-05", "2023-12-11", "1 day")})
LEFT JOIN counted USING (entity, day) LEFT JOIN checked USING (entity, day)
GROUP BY entity, day
"""

LAKE_SQL_SCAN = f"""
SELECT w."user", count(DISTINCT workflow_id) AS workflows, count(DISTINCT id) AS results
FROM (SELECT DISTINCT workflow_id, "user" FROM lake_workflows WHERE {within(at_shanghai_time_zone("create_time"))}) w
LEFT JOIN lake_results ON workflow_id_id = workflow_id
GROUP BY ALL
"""

LAKE_INSERT_SELECT = (
    f"SELECT {PARENT_LAKE_PROJECTION} FROM src_workflow WHERE {PARENT_IS_VALID}"
)

TEMP_VIEW_SQL = f"""
SELECT workflow_type, workflow_status, count(*) AS workflows, max({at_shanghai_time_zone("update_time")}) AS last_edit
FROM src_workflow WHERE {PARENT_IS_VALID} GROUP BY ALL
"""
