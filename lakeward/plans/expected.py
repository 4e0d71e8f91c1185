"""DuckDB SQL that produces the expected results of this package's queries."""

from lakeward.expected import (
    CHILDREN_WITH_PARENT_TIME,
    ENTITIES,
    FAMILY_ROWS,
    BISECTED_ROWS,
    time_series_sql,
    within,
)

_FAMILY_SIZES = """(
    SELECT create_time, (SELECT count(*) FROM src_result WHERE workflow_id_id = workflow_id) AS n FROM src_workflow
)"""


def _slice_counts_sql(start: str, end: str, step: str) -> str:
    return f"""(
        SELECT row_number() OVER (ORDER BY slice_start) - 1 AS slice_no, slice_start, slice_end, count(n) AS parents,
               coalesce(sum(n), 0)::BIGINT AS children, coalesce(max(n), 0) AS max_children
        FROM (
            SELECT t AS slice_start, least(t + INTERVAL '{step}', TIMESTAMP '{end}') AS slice_end
            FROM {time_series_sql(start, end, step)}
        )
        LEFT JOIN {_FAMILY_SIZES} ON create_time >= slice_start AND create_time < slice_end
        GROUP BY slice_start, slice_end
    )"""


_HOURS = _slice_counts_sql("2022-04-05", "2023-12-11", "1 hour")

COUNT_IN_WINDOW = (
    f"SELECT count(*) AS parents FROM src_workflow WHERE {within('create_time')}"
)

COUNT_CHILDREN_IN_WINDOW = f"SELECT count(*) AS children FROM {CHILDREN_WITH_PARENT_TIME} WHERE {within('parent_time')}"

HOURLY_GRID = f"SELECT slice_start, slice_end, parents FROM {_HOURS}"

HOURLY_TO_DAILY_COUNTS = f"""
SELECT slice_start AS hour_start, slice_start::DATE AS day, parents, children,
       (sum(parents) OVER d)::BIGINT AS day_parents, (sum(children) OVER d)::BIGINT AS day_children
FROM {_HOURS} WINDOW d AS (PARTITION BY slice_start::DATE)
"""

STEPPED_SLICES = f"""
SELECT slice_no AS step_no, slice_start, slice_end, parents, children
FROM {_slice_counts_sql("2023-11-20 17:08:00", "2023-12-01", "1 hour")}
"""

EQUAL_SLICES = f"SELECT * FROM {_slice_counts_sql('2023-11-20 17:08:00', '2023-12-01', '35 hours 16 minutes')}"

ROW_BOUNDED_SLICES = f"""{BISECTED_ROWS}
SELECT DISTINCT entity, cap, slice_start, slice_end, n AS slice_rows, n > cap AS needs_paging FROM final
"""

PAGINATE = f"""{BISECTED_ROWS}
SELECT entity, cap, slice_start, slice_end, page_offset, count(*) AS page_rows,
       min(row_key) AS first_key, max(row_key) AS last_key
FROM (
    SELECT *,
           (row_number() OVER (PARTITION BY entity, cap, slice_start ORDER BY row_key) - 1) // cap * cap AS page_offset
    FROM final WHERE n > cap
)
GROUP BY ALL
"""

KEY_BATCHES = """
SELECT workflow_id, archive_day, batch_no, count(*) OVER (PARTITION BY archive_day, batch_no) AS batch_size,
       strftime(create_time, '%Y-%m-%d %H:%M:%S') AS created_text
FROM (
    SELECT *, create_time::DATE AS archive_day,
           (row_number() OVER (PARTITION BY create_time::DATE ORDER BY workflow_id) - 1) // 200 AS batch_no
    FROM src_workflow WHERE create_time IS NOT NULL
)
"""

EVERY_NTH_ROW = "SELECT row_number() OVER (ORDER BY id) - 1 AS row_no, * FROM src_result QUALIFY row_no % 100 = 0"

PREVIEW_ROWS = """
(SELECT 'parent' AS entity, workflow_id AS row_key, log, metric, create_time, update_time
 FROM src_workflow ORDER BY workflow_id LIMIT 1)
UNION ALL (SELECT 'child', id, log, metric, create_time, update_time FROM src_result ORDER BY id LIMIT 1)
"""

BACKFILL_GAPS = f"""
WITH done AS (SELECT * FROM copy_log WHERE outcome = 'done' AND slice_start < slice_end),
starts AS (
    SELECT entity, TIMESTAMP '2022-04-05' AS gap_start FROM {ENTITIES}
    UNION SELECT entity, slice_end FROM done WHERE entity IN ('parent', 'child') AND {within("slice_end")}
), gaps AS (
    SELECT *, least(
        (SELECT min(slice_start) FROM done d WHERE d.entity = s.entity AND slice_start > gap_start),
        TIMESTAMP '2023-12-11'
    ) AS gap_end
    FROM starts s
    WHERE NOT EXISTS (FROM done d WHERE d.entity = s.entity AND slice_start <= gap_start AND gap_start < slice_end)
)
SELECT *,
    (SELECT count(*) FROM {FAMILY_ROWS} f
     WHERE f.entity = g.entity AND parent_time >= gap_start AND parent_time < gap_end) AS waiting_rows,
    (SELECT count(*) FROM copy_log l
     WHERE l.entity = g.entity AND outcome IS DISTINCT FROM 'done'
       AND slice_start >= gap_start AND slice_start < gap_end) AS failed_attempts
FROM gaps g
"""
