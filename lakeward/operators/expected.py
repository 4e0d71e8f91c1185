"""DuckDB SQL that produces the expected results of this package's queries."""

from lakeward.expected import (
    CHILDREN_WITH_PARENT_TIME,
    PARENT_LAKE_PROJECTION,
    PARENT_IS_VALID,
    in_purge_range,
    within,
)

_CLOSED_DAYS = "BETWEEN TIMESTAMP '2023-11-08' AND TIMESTAMP '2023-11-09 23:59:59'"

PROJECT_COLUMNS = "SELECT workflow_id, create_time FROM src_workflow"

MAP_TO_LAKE_SCHEMA = (
    f"SELECT {PARENT_LAKE_PROJECTION} FROM src_workflow WHERE {PARENT_IS_VALID}"
)

REQUIRE_NOT_NULL = "SELECT * FROM src_result WHERE create_time IS NOT NULL"

TIME_RANGE_FILTER = f"SELECT * FROM src_workflow WHERE {within('create_time')}"

ZONED_RANGE_FILTER = """
SELECT zone, id, create_time, timezone(zone, create_time) AS local_create_time,
       timezone(zone, update_time) AS local_update_time
FROM (SELECT *, unnest(['Asia/Shanghai', 'America/New_York']) AS zone FROM lake_results)
WHERE create_time >= timezone(zone, TIMESTAMP '2023-11-05') AND create_time < timezone(zone, TIMESTAMP '2023-11-25')
"""

CLOSED_DAY_FILTER = f"SELECT * FROM src_workflow WHERE create_time {_CLOSED_DAYS}"

CLOSED_DAY_CHILDREN = f"""
SELECT * EXCLUDE (parent_time) FROM {CHILDREN_WITH_PARENT_TIME} WHERE parent_time {_CLOSED_DAYS}
"""

KEY_IN_FILTER = "SELECT * FROM src_workflow WHERE workflow_status IN ('success', 'failed', 'cancelled')"

CHILDREN_IN_PARENT_WINDOW = f"""
SELECT * EXCLUDE (parent_time), parent_time::DATE AS archive_day
FROM {CHILDREN_WITH_PARENT_TIME} WHERE {within("parent_time")}
"""

CHILDREN_BY_PARENT_KEYS = "SELECT * FROM src_result WHERE workflow_id_id IN (SELECT workflow_id FROM requested_keys)"

ROWS_SURVIVING_PURGE = f"""
SELECT * FROM src_result c
WHERE NOT EXISTS (FROM src_workflow p WHERE p.workflow_id = c.workflow_id_id AND {in_purge_range("p.create_time")})
"""
