"""DuckDB SQL that computes the expected results of this package's queries."""

from lakeward.expected import (
    CHILD_LAKE_PROJECTION,
    CHILDREN_WITH_PARENT_TIME,
    ENTITIES,
    FAMILY_ROWS,
    BISECTED_ROWS,
    LAKE_ROWS,
    PARENT_LAKE_PROJECTION,
    PARENT_IS_VALID,
    TTL_OVERFLOWS,
    time_series_sql,
    at_shanghai_time_zone,
    within,
)

BACKFILL_PARENTS = f"""
SELECT {PARENT_LAKE_PROJECTION}, create_time::DATE AS archive_day
FROM src_workflow WHERE {within("create_time")} AND {PARENT_IS_VALID}
"""

BACKFILL_CHILDREN = f"""
SELECT {CHILD_LAKE_PROJECTION}, parent_time::DATE AS archive_day
FROM {CHILDREN_WITH_PARENT_TIME} WHERE {within("parent_time")} AND create_time IS NOT NULL
"""

PROCESSED_ROW_COUNTS = f"""
SELECT entity, copied_rows, copied_rows + (SELECT count(*) FROM {LAKE_ROWS} l WHERE l.entity = c.entity) AS lake_rows
FROM (
    SELECT entity, count(row_key) FILTER (fit AND NOT held AND {within("parent_time")}) AS copied_rows
    FROM {ENTITIES} LEFT JOIN {FAMILY_ROWS} USING (entity) GROUP BY ALL
) c
"""

BACKFILL_REPORT = f"""
SELECT t AS slice_start, t + INTERVAL 1 HOUR AS slice_end, n AS expected_rows, if(dated < n, 0, n) AS written_rows,
       CASE WHEN n = 0 THEN 'empty' WHEN dated < n THEN 'failed' ELSE 'copied' END AS status
FROM (
    SELECT t, count(id) AS n, count(create_time) AS dated
    FROM {time_series_sql("2022-04-05", "2023-12-11", "1 hour")}
    LEFT JOIN {CHILDREN_WITH_PARENT_TIME} ON date_trunc('hour', parent_time) = t
    GROUP BY t
)
"""

BACKFILL_RESUME = f"""
SELECT entity, row_key, workflow_id, parent_time::DATE AS archive_day, {at_shanghai_time_zone("create_time")} AS create_time
FROM {FAMILY_ROWS} f
WHERE {within("parent_time")} AND fit AND NOT held AND NOT EXISTS (
    FROM copy_log l
    WHERE l.entity = f.entity AND outcome = 'done' AND slice_start <= parent_time AND parent_time < slice_end
)
"""

SNAPSHOT_COPY = """
SELECT * REPLACE (
    strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') AS create_time,
    strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') AS update_time
)
FROM src_result
"""

ROLLING_ARCHIVE = f"""
SELECT entity, row_key, workflow_id,
       CASE WHEN held THEN 'present' WHEN fit THEN 'appended' ELSE 'rejected' END AS action,
       if(held, copies, fit::BIGINT) AS lake_copies,
       CASE WHEN held THEN first_created WHEN fit THEN {at_shanghai_time_zone("create_time")} END AS lake_create_time
FROM {FAMILY_ROWS} WHERE {within("parent_time", "2023-11-09", "2023-11-10")}
"""

RANGE_ARCHIVE = f"""
SELECT entity, parent_time::DATE AS archive_day, count(*) AS source_rows, count(*) FILTER (held) AS present_rows,
       count(*) FILTER (NOT held AND NOT fit) AS rejected_rows, count(*) FILTER (NOT held AND fit) AS appended_rows
FROM {FAMILY_ROWS} WHERE {within("parent_time", "2023-08-01", "2023-12-01")} GROUP BY ALL
"""

LATE_CHILDREN_SWEEP = f"""
SELECT {CHILD_LAKE_PROJECTION}, archive_day
FROM src_result
JOIN (SELECT workflow_id, {at_shanghai_time_zone("min(create_time)")}::DATE AS archive_day FROM lake_workflows GROUP BY ALL)
  ON workflow_id = workflow_id_id
WHERE create_time IS NOT NULL AND id NOT IN (SELECT id FROM lake_results)
"""

VALIDATE_REQUIRED_FIELDS = f"""
SELECT 'parent' AS entity, workflow_id AS row_key, 'null_create_time' AS rule
FROM src_workflow WHERE create_time IS NULL
UNION ALL SELECT 'parent', workflow_id, 'upload_ttl_out_of_range' FROM src_workflow WHERE {TTL_OVERFLOWS}
UNION ALL SELECT 'child', id, 'null_create_time' FROM src_result WHERE create_time IS NULL
"""

PAGED_BACKFILL = f"""{BISECTED_ROWS},
split AS (SELECT DISTINCT entity, cap, low, width FROM placed WHERE n > cap AND width > 2),
slices AS (
    SELECT entity, cap, low AS slice_start, low + to_seconds(width) AS slice_end
    FROM (
        SELECT entity, unnest([5000, 50]) AS cap, t AS low, 3600 AS width
        FROM {ENTITIES}, {time_series_sql("2022-04-05", "2023-12-11", "1 hour")}
        UNION ALL SELECT entity, cap, low, width // 2 FROM split
        UNION ALL SELECT entity, cap, low + to_seconds(width // 2), width - width // 2 FROM split
    ) ANTI JOIN split USING (entity, cap, low, width)
), paged AS (
    SELECT entity, cap, slice_start, fit,
           (row_number() OVER (PARTITION BY entity, cap, slice_start ORDER BY row_key) - 1) // cap * cap AS first_row
    FROM final JOIN {FAMILY_ROWS} USING (entity, row_key)
)
SELECT entity, cap AS page_size, slice_start, slice_end, coalesce(first_row, 0) AS page_offset,
       count(*) FILTER (NOT fit) AS rejected_rows, count(*) FILTER (fit) AS lake_rows
FROM slices LEFT JOIN paged USING (entity, cap, slice_start)
GROUP BY ALL
"""

QUARANTINE_RELEASE = f"""
WITH logged AS (SELECT entity, row_key, count(*) AS entries FROM quarantine_log GROUP BY ALL),
live AS (
    SELECT 'parent' AS entity, workflow_id AS row_key, create_time, {TTL_OVERFLOWS} AS overflows FROM src_workflow
    UNION ALL SELECT 'child', id, create_time, false FROM src_result
), held AS (SELECT entity, row_key, count(*) AS copies, min(create_time) AS earliest FROM {LAKE_ROWS} GROUP BY ALL)
SELECT entity, row_key, entries,
       CASE WHEN overflows IS NULL THEN 'gone' WHEN create_time IS NULL OR overflows THEN 'unfit'
            WHEN copies > 0 THEN 'present' ELSE 'released' END AS action,
       if(action = 'unfit', if(create_time IS NULL, 'null_create_time', 'upload_ttl_out_of_range'), NULL) AS reason,
       if(action = 'released', 1, coalesce(copies, 0)) AS lake_copies,
       if(action = 'released', {at_shanghai_time_zone("create_time")}, earliest) AS lake_create_time
FROM logged LEFT JOIN live USING (entity, row_key) LEFT JOIN held USING (entity, row_key)
"""
