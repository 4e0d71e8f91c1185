"""DuckDB SQL that computes the expected results of this package's queries."""

from lakeward.entities import CHILD, PARENT, Entity
from lakeward.expected import (
    CHILD_LAKE_PROJECTION,
    CHILDREN_WITH_PARENT_TIME,
    LAKE_ROWS,
    PARENT_LAKE_PROJECTION,
    TTL_OVERFLOWS,
    null_safe_equals_sql,
    time_series_sql,
    at_shanghai_time_zone,
    within,
)

_DAYS = f"(SELECT t::DATE AS day FROM {time_series_sql('2022-04-05', '2023-12-11', '1 day')})"
_MAPPED_PARENTS = f"""(
    SELECT {PARENT_LAKE_PROJECTION}, {TTL_OVERFLOWS} AS overflows, create_time::DATE AS day FROM src_workflow
)"""
_MAPPED_CHILDREN = (
    f"(SELECT {CHILD_LAKE_PROJECTION}, create_time::DATE AS day FROM src_result)"
)


def _as_text_sql(entity: Entity, table_alias: str, column: str) -> str:
    column_ref = f'{table_alias}."{column}"'
    if column in entity.time_columns:
        return f"strftime({at_shanghai_time_zone(column_ref)}, '%Y-%m-%d %H:%M:%S.%f')"
    if column in entity.rounded and table_alias == "s":
        return f"if(overflows, 'out_of_range', {column_ref}::VARCHAR)"
    return f"{column_ref}::VARCHAR"


def _compared_values_sql(entity: Entity, source: str, lake: str) -> str:
    """Build a subquery with one row per field for each lake row that has a matching source key."""
    fields = ", ".join(
        f"{{field: '{column}', source_value: {_as_text_sql(entity, 's', column)}, lake_value: {_as_text_sql(entity, 'l', column)}}}"
        for column in entity.lake_columns[1:]
    )
    return f"""(
        SELECT {entity.key}, day, unnest([{fields}], recursive := true)
        FROM {source} s JOIN {lake} l USING ({entity.key})
    )"""


def _findings_sql(entity: Entity, source: str, lake: str) -> str:
    key = entity.key
    return f"""
        SELECT {key}, 'mismatch' AS status, field, source_value, lake_value
        FROM {_compared_values_sql(entity, source, lake)} WHERE source_value IS DISTINCT FROM lake_value
        UNION SELECT {key}, 'missing_in_lake', NULL, NULL, NULL FROM {source} ANTI JOIN {lake} USING ({key})
        UNION SELECT {key}, 'missing_in_source', NULL, NULL, NULL FROM {lake} ANTI JOIN {source} USING ({key})
        UNION SELECT {key}, 'duplicate_key', NULL, NULL, NULL FROM {lake} GROUP BY {key} HAVING count(*) > 1
    """


def _orphans_sql(side: str, children: str, parents: str, other_parents: str) -> str:
    return f"""
        SELECT '{side}' AS side, id, workflow_id_id, count(*) AS copies,
               CASE WHEN workflow_id_id IS NULL THEN 'null_key'
                    WHEN workflow_id_id IN (SELECT workflow_id FROM {other_parents}) THEN 'parent_on_other_side'
                    ELSE 'unknown_parent' END AS reason
        FROM {children} ANTI JOIN {parents} ON workflow_id = workflow_id_id GROUP BY id, workflow_id_id
    """


RECONCILE_COUNTS = f"""
WITH parent_days AS (
    SELECT workflow_id AS workflow_id_id, coalesce(s.create_time, l.earliest)::DATE AS day
    FROM src_workflow s
    FULL JOIN (SELECT workflow_id, {at_shanghai_time_zone("min(create_time)")} AS earliest FROM lake_workflows GROUP BY ALL) l
    USING (workflow_id)
), placed AS (
    SELECT 'parent' AS entity, create_time::DATE AS day, 'source' AS side FROM src_workflow
    UNION ALL SELECT 'parent', {at_shanghai_time_zone("create_time")}::DATE, 'lake' FROM lake_workflows
    UNION ALL SELECT 'child', day, 'source' FROM src_result JOIN parent_days USING (workflow_id_id)
    UNION ALL SELECT 'child', day, 'lake' FROM lake_results JOIN parent_days USING (workflow_id_id)
)
SELECT entity, day, count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'lake') AS lake_rows,
       source_rows = lake_rows AS is_match
FROM (SELECT unnest(['parent', 'child']) AS entity, day FROM {_DAYS}) LEFT JOIN placed USING (entity, day)
GROUP BY entity, day
"""

RECONCILE_COUNTS_OWN_TIME = f"""
SELECT day, count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'lake') AS lake_rows,
       source_rows = lake_rows AS is_match, count(*) FILTER (own_day <> day) AS off_day_rows
FROM {_DAYS} LEFT JOIN (
    SELECT 'source' AS side, parent_time::DATE AS day, create_time::DATE AS own_day FROM {CHILDREN_WITH_PARENT_TIME}
    UNION ALL SELECT 'lake', {at_shanghai_time_zone("create_time")}::DATE, NULL FROM lake_results
) USING (day)
GROUP BY day
"""

RECONCILE_FAMILY_COUNTS = f"""
SELECT workflow_id_id AS workflow_id, count(s.id) AS source_rows, coalesce(sum(copies), 0)::BIGINT AS lake_rows,
       count(*) FILTER (l.id IS NULL) AS missing_ids, count(*) FILTER (s.id IS NULL) AS surplus_ids,
       lake_rows - count(l.id) AS extra_copies
FROM src_result s
FULL JOIN (SELECT id, workflow_id_id, count(*) AS copies FROM lake_results GROUP BY ALL) l USING (id, workflow_id_id)
WHERE workflow_id_id IN (SELECT p.workflow_id FROM src_workflow p WHERE {within("p.create_time")})
GROUP BY workflow_id_id HAVING missing_ids + surplus_ids + extra_copies > 0
"""

RECONCILE_BISECT = f"""
WITH RECURSIVE placed AS (
    SELECT t, in_lake, t::DATE::TIMESTAMP AS low, 86400 AS width, 0 AS depth,
           count(*) FILTER (NOT in_lake) OVER (PARTITION BY t::DATE) AS source_rows,
           count(*) FILTER (in_lake) OVER (PARTITION BY t::DATE) AS lake_rows
    FROM (
        SELECT create_time AS t, false AS in_lake FROM src_workflow
        UNION ALL SELECT {at_shanghai_time_zone("create_time")}, true FROM lake_workflows
    ) WHERE {within("t")}
    UNION ALL
    SELECT *, count(*) FILTER (NOT in_lake) OVER (PARTITION BY half_low),
           count(*) FILTER (in_lake) OVER (PARTITION BY half_low)
    FROM (
        SELECT t, in_lake, if(t < middle, low, middle) AS half_low, if(t < middle, width // 2, width - width // 2),
               depth + 1
        FROM (
            SELECT *, low + to_seconds(width // 2) AS middle
            FROM placed WHERE source_rows <> lake_rows AND least(source_rows, lake_rows) > 0 AND width > 2
        )
    )
)
SELECT DISTINCT low AS window_start, low + to_seconds(width) AS window_end, depth, source_rows, lake_rows
FROM placed WHERE source_rows <> lake_rows AND (least(source_rows, lake_rows) = 0 OR width <= 2)
"""

PAIR_BY_KEY = f"""
SELECT id, bool_or(s.id IS NOT NULL) AS in_source, count(l.id) AS lake_copies,
       bool_or(s.id IS NOT NULL AND l.id IS NOT NULL AND NOT {null_safe_equals_sql(CHILD.columns, "s", "l")}) AS differs
FROM {_MAPPED_CHILDREN} s FULL JOIN lake_results l USING (id) GROUP BY id
"""

RECONCILE_CHILD_FIELDS = _findings_sql(CHILD, _MAPPED_CHILDREN, "lake_results")

RECONCILE_PARENT_FIELDS = _findings_sql(PARENT, _MAPPED_PARENTS, "lake_workflows")

RECONCILE_FIELD_SUMMARY = f"""
SELECT day, field, count(*) AS pairs, count(*) FILTER (differs) AS differing,
       count(*) FILTER (differs AND lake_value IS NULL) AS null_in_lake,
       count(*) FILTER (differs AND source_value IS NULL) AS null_in_source
FROM (
    SELECT *, source_value IS DISTINCT FROM lake_value AS differs
    FROM {_compared_values_sql(PARENT, _MAPPED_PARENTS, "lake_workflows")}
)
GROUP BY day, field HAVING differing > 0
"""

# The digests use Spark-specific hashes, so this query covers only the other columns.
DAYS_WITH_EQUAL_PARENTS = f"""
SELECT day, sum(in_source)::BIGINT AS source_rows, sum(in_lake)::BIGINT AS lake_rows,
       bool_and(in_source = in_lake) AS is_match
FROM (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS in_source, count(*) FILTER (side = 'lake') AS in_lake
    FROM (
        SELECT *, 'source' AS side FROM {_MAPPED_PARENTS} WHERE day IS NOT NULL
        UNION ALL SELECT *, false, {at_shanghai_time_zone("create_time")}::DATE, 'lake' FROM lake_workflows
    ) GROUP BY ALL
) GROUP BY day
"""

RECONCILE_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{column}' AS field, count(*) AS total_rows, count(*) - count({column}) AS null_values,
           count(*) FILTER ({column} = '') AS empty_values, count(DISTINCT {column}) AS distinct_values,
           max(strlen({column})) AS max_bytes
    FROM {table}"""
    for side, table in (("source", "src_result"), ("lake", "lake_results"))
    for column in CHILD.text_columns
)

ZONE_SHIFT_AUDIT = f"""
SELECT entity, day, shift // 3600000000 AS shift_hours, count(*) AS shifted_rows,
       count(*) FILTER (lake_day <> day) AS wrong_day_rows
FROM (
    SELECT entity, s.create_time::DATE AS day, {at_shanghai_time_zone("l.create_time")}::DATE AS lake_day,
           epoch_us(l.create_time) - epoch_us({at_shanghai_time_zone("s.create_time")}) AS shift
    FROM (
        SELECT 'parent' AS entity, workflow_id AS row_key, create_time FROM src_workflow
        UNION ALL SELECT 'child', id, create_time FROM src_result
    ) s JOIN {LAKE_ROWS} l USING (entity, row_key)
)
WHERE shift <> 0 AND shift % 3600000000 = 0 GROUP BY ALL
"""

ORPHAN_AUDIT = f"""
{_orphans_sql("source", "src_result", "src_workflow", "lake_workflows")}
UNION ALL {_orphans_sql("lake", "lake_results", "lake_workflows", "src_workflow")}
"""

EARLY_DELETE_AUDIT = f"""
SELECT * FROM (
    SELECT workflow_id, archive_day, workflow_id NOT IN (SELECT workflow_id FROM src_workflow) AS parent_gone,
           (SELECT count(DISTINCT id) FROM lake_results
            WHERE workflow_id_id = workflow_id AND id NOT IN (SELECT id FROM src_result)) AS children_gone
    FROM (SELECT workflow_id, {at_shanghai_time_zone("min(create_time)")}::DATE AS archive_day FROM lake_workflows GROUP BY ALL)
)
WHERE archive_day >= DATE '2023-09-11' AND (parent_gone OR children_gone > 0)
"""
