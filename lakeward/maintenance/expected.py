"""DuckDB SQL defining the expected results of this package's queries."""

from lakeward.entities import CHILD
from lakeward.expected import (
    CHILD_LAKE_PROJECTION,
    CHILDREN_WITH_PARENT_TIME,
    PARENT_IS_VALID,
    deduplicate_sql,
    null_safe_equals_sql,
    at_shanghai_time_zone,
    within,
)

_CHILD_COPIES = "(SELECT id, count(*) AS copies FROM lake_results GROUP BY id)"

LAKE_DEDUPLICATE = f"SELECT * FROM {deduplicate_sql('lake_results', CHILD.lake_columns)} JOIN {_CHILD_COPIES} USING (id)"

LAKE_REPAIR = f"""
WITH wanted AS (
    SELECT {CHILD_LAKE_PROJECTION} FROM {CHILDREN_WITH_PARENT_TIME}
    WHERE {within("parent_time", end="2023-11-10")} AND create_time IS NOT NULL
), alike AS (SELECT id FROM wanted w JOIN lake_results l USING (id) WHERE {null_safe_equals_sql(CHILD.columns, "w", "l")})
SELECT w.*, CASE WHEN copies IS NULL THEN 'inserted'
                 WHEN copies = 1 AND id IN (SELECT id FROM alike) THEN 'verified' ELSE 'replaced' END AS action
FROM wanted w LEFT JOIN {_CHILD_COPIES} USING (id)
UNION ALL SELECT *, 'untouched' FROM lake_results ANTI JOIN wanted USING (id)
"""

LAKE_INCREMENTAL_MERGE = f"""
SELECT workflow_id,
       CASE WHEN NOT {PARENT_IS_VALID} THEN 'rejected' WHEN copies IS NULL THEN 'inserted'
            WHEN edited >= {at_shanghai_time_zone("update_time")} THEN 'skipped' ELSE 'updated' END AS action,
       if(action IN ('inserted', 'updated'), 1, coalesce(copies, 0)) AS lake_copies,
       if(action IN ('inserted', 'updated'), {at_shanghai_time_zone("update_time")}, edited) AS lake_update_time
FROM src_workflow
LEFT JOIN (SELECT workflow_id, count(*) AS copies, max(update_time) AS edited FROM lake_workflows GROUP BY ALL)
USING (workflow_id)
WHERE update_time >= TIMESTAMP '2023-11-10'
"""

LAKE_REFRESH_DAYS = f"""
WITH fit AS (SELECT workflow_id, create_time::DATE AS day FROM src_workflow WHERE {PARENT_IS_VALID}),
archived AS (SELECT workflow_id, {at_shanghai_time_zone("create_time")}::DATE AS day FROM lake_workflows)
SELECT day, count(*) FILTER (kind = 'at risk') AS keys_at_risk, keys_at_risk = 0 AS refreshed,
       count(*) FILTER (kind = 'archived') AS rows_before,
       if(refreshed, count(*) FILTER (kind = 'fit'), rows_before) AS rows_after
FROM (
    SELECT day, 'fit' AS kind FROM fit UNION ALL SELECT day, 'archived' FROM archived
    UNION ALL SELECT day, 'at risk' FROM (FROM archived EXCEPT FROM fit)
) GROUP BY day
"""

LAKE_PARTITION_BY_PARENT_DAY = f"""
SELECT archive_day, count(*) AS lake_rows, count(DISTINCT workflow_id_id) AS families,
       sum(strlen(concat({", ".join(CHILD.text_columns)})))::BIGINT AS text_bytes
FROM lake_results
LEFT JOIN (SELECT workflow_id, {at_shanghai_time_zone("min(create_time)")}::DATE AS archive_day FROM lake_workflows GROUP BY ALL)
  ON workflow_id = workflow_id_id
GROUP BY archive_day
"""
