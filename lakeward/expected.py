"""SQL fragments shared by each package's ``expected`` module, which defines expected query results in DuckDB SQL.

The statements run against views named after the exported tables and are independent of the library's logic.
"""

from __future__ import annotations

from lakeward.entities import CHILD, PARENT


def within(column: str, start: str = "2022-04-05", end: str = "2023-12-11") -> str:
    return f"({column} >= TIMESTAMP '{start}' AND {column} < TIMESTAMP '{end}')"


def in_purge_range(column: str) -> str:
    return within(column, "2023-11-20 17:08:00", "2023-12-01")


def at_shanghai_time_zone(column: str) -> str:
    """Return SQL that converts a Shanghai wall-clock time to an instant, or vice versa."""
    return f"timezone('Asia/Shanghai', {column})"


def quote_columns(columns: list[str], table: str = "") -> str:
    return ", ".join(f'{table}{"." if table else ""}"{name}"' for name in columns)


def null_safe_equals_sql(columns: list[str], left: str, right: str) -> str:
    return (
        "("
        + " AND ".join(
            f'{left}."{name}" IS NOT DISTINCT FROM {right}."{name}"' for name in columns
        )
        + ")"
    )


def deduplicate_sql(table: str, columns: list[str]) -> str:
    order_by = ", ".join(
        f'"{name}" DESC NULLS LAST' for name in ["update_time", *columns]
    )
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {columns[0]} ORDER BY {order_by}) = 1)"


def time_series_sql(start: str, end: str, step: str) -> str:
    """Return a subquery that generates timestamps ``t`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    return f"(SELECT range AS t FROM range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL '{step}'))"


TTL_OVERFLOWS = (
    "coalesce(round(upload_ttl) NOT BETWEEN -2147483648 AND 2147483647, false)"
)
ROUNDED_TTL = f"CASE WHEN NOT {TTL_OVERFLOWS} THEN round(upload_ttl)::INT END"
PARENT_IS_VALID = f"(create_time IS NOT NULL AND NOT {TTL_OVERFLOWS})"
ZONE_CONVERTED_TIMESTAMPS = f"{at_shanghai_time_zone('create_time')} AS create_time, {at_shanghai_time_zone('update_time')} AS update_time"

_LAKE_COLUMN_EXPRESSIONS = {
    "tag": "tag AS _tag",
    "upload_ttl": f"{ROUNDED_TTL} AS upload_ttl",
    "create_time": f"{at_shanghai_time_zone('create_time')} AS create_time",
    "update_time": f"{at_shanghai_time_zone('update_time')} AS update_time",
}
PARENT_LAKE_PROJECTION = ", ".join(
    _LAKE_COLUMN_EXPRESSIONS.get(name, f'"{name}"') for name in PARENT.columns
)
CHILD_LAKE_PROJECTION = ", ".join(
    _LAKE_COLUMN_EXPRESSIONS.get(name, f'"{name}"') for name in CHILD.columns
)

CHILDREN_WITH_PARENT_TIME = """(
    SELECT c.*, p.create_time AS parent_time FROM src_result c JOIN src_workflow p ON p.workflow_id = c.workflow_id_id
)"""

LAKE_ROWS = """(
    SELECT 'parent' AS entity, workflow_id AS row_key, create_time FROM lake_workflows
    UNION ALL SELECT 'child', id, create_time FROM lake_results
)"""

# All parents and non-orphaned children, flagged as valid for the lake (fit) and present in the lake (held).
FAMILY_ROWS = f"""(
    SELECT f.*, l.row_key IS NOT NULL AS held, coalesce(l.copies, 0) AS copies, l.first_created
    FROM (
        SELECT 'parent' AS entity, workflow_id AS row_key, workflow_id, create_time AS parent_time,
               create_time, update_time, {PARENT_IS_VALID} AS fit
        FROM src_workflow
        UNION ALL
        SELECT 'child', id, workflow_id_id, parent_time, create_time, update_time, create_time IS NOT NULL
        FROM {CHILDREN_WITH_PARENT_TIME}
    ) f
    LEFT JOIN (
        SELECT entity, row_key, count(*) AS copies, min(create_time) AS first_created FROM {LAKE_ROWS} GROUP BY ALL
    ) l ON l.entity = f.entity AND l.row_key = f.row_key
)"""

# Recursively bisect windows that exceed the row limit, assigning each row to the half that contains it.
BISECTED_ROWS = f"""
WITH RECURSIVE placed AS (
    SELECT *, count(*) OVER (PARTITION BY entity, cap, low) AS n
    FROM (
        SELECT entity, unnest([5000, 50]) AS cap, row_key, parent_time,
               date_trunc('hour', parent_time)::TIMESTAMP AS low, 3600 AS width
        FROM {FAMILY_ROWS} WHERE {within("parent_time")}
    )
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY entity, cap, half_low)
    FROM (
        SELECT entity, cap, row_key, parent_time, if(parent_time < middle, low, middle) AS half_low,
               if(parent_time < middle, width // 2, width - width // 2)
        FROM (SELECT *, low + to_seconds(width // 2) AS middle FROM placed WHERE n > cap AND width > 2)
    )
), final AS (
    SELECT entity, cap, low AS slice_start, low + to_seconds(width) AS slice_end, n, row_key
    FROM placed WHERE n <= cap OR width <= 2
)"""

ENTITIES = "(SELECT unnest(['parent', 'child']) AS entity)"
DISTINCT_CHANGES = (
    "(SELECT * FROM workflow_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
)


def changelog(changes: str = DISTINCT_CHANGES) -> str:
    return f"""(
        SELECT seq, CASE op WHEN 'u' THEN '-U' ELSE '-D' END AS kind, false AS is_live, committed_at, unnest(before)
        FROM {changes} WHERE op IN ('u', 'd') AND before.workflow_id IS NOT NULL
        UNION ALL
        SELECT seq, CASE op WHEN 'u' THEN '+U' ELSE '+I' END, true, committed_at, unnest(after)
        FROM {changes} WHERE op IN ('r', 'c', 'u') AND after.workflow_id IS NOT NULL
    )"""


def last_changelog_rows(changes: str = DISTINCT_CHANGES) -> str:
    window_spec = "PARTITION BY workflow_id ORDER BY seq DESC, is_live DESC"
    return f"(SELECT * FROM {changelog(changes)} QUALIFY row_number() OVER ({window_spec}) = 1)"
