"""Expected results of this package's queries, in DuckDB SQL."""

from lakeward.expected import ROUNDED_TTL, TTL_OVERFLOWS, at_shanghai_time_zone

ROUND_TO_INT = f"SELECT workflow_id, {ROUNDED_TTL} AS rounded_ttl, {TTL_OVERFLOWS} AS overflows FROM src_workflow"

TIMESTAMP_TO_STRING = """
SELECT id, strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') AS create_time,
       strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') AS update_time
FROM src_result
"""

NORMALIZE_TIME_ZONE = f"""
SELECT id, create_time, {at_shanghai_time_zone("create_time")} AS created_at, timezone('UTC', created_at) AS utc_time FROM src_result
"""

AGED_DAY_WINDOW = """
SELECT workflow_id, create_time::DATE + 31 AS archive_on, create_time::DATE + 91 AS purge_on,
       archive_on = DATE '2023-12-10' AS archived_today, purge_on = DATE '2023-12-10' AS purged_today
FROM src_workflow WHERE create_time IS NOT NULL
"""

FORMAT_PARSE_TIME = """
SELECT workflow_id, strftime(create_time, '%Y-%m-%d %H:%M:%S') AS created_text,
       date_trunc('second', create_time) AS parsed_time
FROM src_workflow
"""

INTERVAL_ARITHMETIC = """
SELECT workflow_id, (span - (span % 1000000 + 1000000) % 1000000) // 1000000 AS span_seconds,
       create_time + to_microseconds((span_seconds >> 1) * 1000000) AS midpoint,
       least(create_time + INTERVAL 1 HOUR, update_time) AS first_step_end
FROM (SELECT *, epoch_us(update_time) - epoch_us(create_time) AS span FROM src_workflow)
WHERE span IS NOT NULL
"""
