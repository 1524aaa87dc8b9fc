"""DuckDB reference SQL for the queries in `history`."""

from airtally.queries.common_sql import (
    HISTORY_CTE,
    LANDED_CTE,
    OBSERVATION_COLUMNS,
    VALID_OBSERVATIONS_CTE,
    capture_time_sql,
    service_time_sql,
)
from airtally.schemas import OBSERVATION_SCHEMA

HISTORY_TSV_ROUNDTRIP = f"WITH {HISTORY_CTE} SELECT * FROM history"

REPAIR_HISTORY = f"""
WITH {HISTORY_CTE}, {LANDED_CTE} SELECT {OBSERVATION_COLUMNS} FROM loaded EXCEPT SELECT * FROM history
"""

LANDING_HISTORY_BALANCE = f"""
WITH {HISTORY_CTE}, {LANDED_CTE},
landed AS (SELECT {OBSERVATION_COLUMNS} FROM loaded),
placed AS (
    SELECT 'both' AS place, captured_at FROM (FROM landed INTERSECT FROM history)
    UNION ALL SELECT 'landed', captured_at FROM (FROM landed EXCEPT FROM history)
    UNION ALL SELECT 'history', captured_at FROM (FROM history EXCEPT FROM landed)),
timed AS (SELECT place, date_trunc('hour', {capture_time_sql("captured_at")}) AS hour_start FROM placed)
SELECT hour_start, count(*) FILTER (place = 'both') AS in_both,
       count(*) FILTER (place = 'landed') AS only_landed,
       count(*) FILTER (place = 'history') AS only_in_history
FROM timed
WHERE date(hour_start) IN (SELECT date(hour_start) FROM timed WHERE place <> 'history')
GROUP BY hour_start
"""

COMPACT_HISTORY = f"""
WITH {HISTORY_CTE}
SELECT *, CAST({capture_time_sql("captured_at")} AS DATE) AS capture_date, count(*) AS copies
FROM history GROUP BY ALL
"""

PROMOTE_TYPED_OBSERVATIONS = f"""
WITH {VALID_OBSERVATIONS_CTE}
SELECT capture_date, * EXCLUDE (capture_date, hour_start) REPLACE (
    {service_time_sql("streamer_start_time")} AS streamer_start_time,
    CASE maturity WHEN 'True' THEN true WHEN 'False' THEN false END AS maturity)
FROM usable
"""

OBSERVATION_REJECTS = rf"""
WITH {HISTORY_CTE}
SELECT *, concat_ws(',',
    CASE WHEN {capture_time_sql("captured_at")} IS NULL THEN 'bad_time' END,
    CASE WHEN stream_id = '' THEN 'no_stream_id' END,
    CASE WHEN streamer_user_id = '' THEN 'no_streamer_id' END,
    CASE WHEN NOT regexp_full_match(viewer_count, '\d{{1,12}}') THEN 'bad_viewer_count' END
) AS reasons
FROM history WHERE reasons <> ''
"""

HISTORY_QUALITY_PROFILE = rf"""
WITH {HISTORY_CTE}
SELECT column_name, count(text) AS row_count, count(*) FILTER (text = '') AS blank_count,
       count(*) FILTER (text <> '' AND CASE column_name
           WHEN 'captured_at' THEN {capture_time_sql("text")} IS NULL
           WHEN 'streamer_start_time' THEN {service_time_sql("text")} IS NULL
           WHEN 'maturity' THEN text NOT IN ('True', 'False')
           WHEN 'viewer_count' THEN NOT regexp_full_match(text, '\d{{1,12}}') END
       ) AS malformed_count,
       count(DISTINCT nullif(text, '')) AS distinct_count,
       CAST(coalesce(max(length(text)), 0) AS INTEGER) AS max_length
FROM (SELECT unnest({OBSERVATION_SCHEMA.names}) AS column_name)
LEFT JOIN (SELECT * FROM history UNPIVOT (text FOR column_name IN ({OBSERVATION_COLUMNS})))
    USING (column_name)
GROUP BY column_name
"""

CAPTURE_GAPS = f"""
WITH captured AS (
    SELECT DISTINCT date_trunc('hour', {capture_time_sql("captured_at")}) AS hour_start
    FROM stream_history WHERE hour_start IS NOT NULL)
SELECT hour_start + INTERVAL 1 HOUR AS gap_start,
       lead(hour_start) OVER (ORDER BY hour_start) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM captured QUALIFY missing_hours > 0
"""

HOURLY_BROADCAST_CHURN = f"""
WITH {VALID_OBSERVATIONS_CTE},
sets AS (SELECT hour_start, list(DISTINCT stream_id) AS ids FROM usable GROUP BY hour_start),
steps AS (
    SELECT *, lag(hour_start) OVER in_order AS previous_hour,
           coalesce(lag(ids) OVER in_order, []) AS previous_ids
    FROM sets WINDOW in_order AS (ORDER BY hour_start))
SELECT hour_start, previous_hour, len(ids) AS live, len(ids) - shared AS appeared,
       shared AS continued, len(previous_ids) - shared AS vanished
FROM (SELECT *, len(list_intersect(ids, previous_ids)) AS shared FROM steps)
"""
