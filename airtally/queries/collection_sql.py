"""DuckDB reference SQL for the queries in `collection`."""

from airtally.queries.common_sql import (
    PAGE_CHAINS_CTE,
    OBSERVATION_COLUMNS,
    RESPONSES_CTE,
)
from airtally.schemas import ITEM_FIELDS

_EXPECTED_FIELDS = str([field.name for field in ITEM_FIELDS.values()])

COLLECT_SNAPSHOTS = f"WITH RECURSIVE {PAGE_CHAINS_CTE} SELECT * FROM collected"

# A scan makes at most three attempts per cursor, even if a later recorded attempt succeeded.
COLLECT_LIVE_FEED = f"""
WITH RECURSIVE {PAGE_CHAINS_CTE},
reached AS (
    SELECT * FROM chain QUALIFY max(attempt) OVER (PARTITION BY run_id ORDER BY page_no) <= 3),
scans AS (
    SELECT run_id, count(page_no) AS page_count, coalesce(sum(attempt), 0) AS answered_requests,
           CAST(coalesce(sum(reached.item_count), 0) AS BIGINT) AS item_count,
           CASE WHEN count(page_no) = runs.page_count THEN run_state ELSE 'broken' END AS run_state,
           coalesce(arg_max(next_cursor, page_no), '') AS last_cursor
    FROM runs LEFT JOIN reached USING (run_id) GROUP BY run_id, runs.page_count, runs.run_state)
SELECT run_id, run_state,
       CAST(answered_requests + IF(run_state = 'broken', 3, 0) AS BIGINT) AS requests,
       requests - page_count AS failures, page_count, item_count,
       CASE WHEN run_state = 'broken' THEN last_cursor END AS resume_cursor
FROM scans
"""

RESUME_COLLECTION = f"""
WITH RECURSIVE {PAGE_CHAINS_CTE}
SELECT run_id, run_state, page_count AS pages_kept, item_count AS rows_kept,
       CASE WHEN run_state = 'broken' THEN last_cursor END AS resume_cursor
FROM runs WHERE run_state <> 'complete'
"""

FLATTEN_FEED_PAGES = (
    f"WITH {RESPONSES_CTE} SELECT fetch_id, item_no, {OBSERVATION_COLUMNS} FROM items"
)

FEED_PAGE_STATUS = f"""
WITH {RESPONSES_CTE}
SELECT fetch_id,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT is_good THEN 'bad_body'
            WHEN coalesce(json_type(envelope, '$.data'), 'NULL') = 'NULL' THEN 'no_data'
            WHEN item_count = 0 THEN 'empty'
            ELSE 'items' END AS outcome,
       item_count, next_cursor, next_cursor IS NOT NULL AS has_next
FROM responses
"""

COLLECTION_RUN_METRICS = f"""
WITH RECURSIVE {PAGE_CHAINS_CTE},
timed AS (
    SELECT run_id, count(*) AS requests, count(*) FILTER (NOT is_good) AS failures,
           (epoch_us(max(fetched_at)) - epoch_us(min(run_started_at))) / 1e6 AS elapsed_seconds
    FROM responses GROUP BY run_id)
SELECT run_id, requests, failures, item_count AS rows_saved, elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN item_count / elapsed_seconds END AS rows_per_second,
       run_state = 'complete' AS is_complete
FROM timed JOIN runs USING (run_id)
"""

CURSOR_CHAIN_POSITIONS = f"""
WITH RECURSIVE {PAGE_CHAINS_CTE}
SELECT fetch_id, responses.run_id,
       CASE WHEN page_no IS NOT NULL THEN 'chain'
            WHEN fetch_id IN (SELECT fetch_id FROM first_answers) THEN 'orphan'
            ELSE 'superseded' END AS page_role,
       page_no
FROM responses LEFT JOIN chain USING (fetch_id) WHERE is_good
"""

CROSS_PAGE_REPEATS = f"""
WITH RECURSIVE {PAGE_CHAINS_CTE}
SELECT run_id, stream_id, count(*) AS sightings, count(DISTINCT fetch_id) AS page_count
FROM items WHERE stream_id <> '' AND fetch_id IN (SELECT fetch_id FROM chain)
GROUP BY ALL HAVING count(*) >= 2
"""

FEED_SCHEMA_DRIFT = f"""
WITH {RESPONSES_CTE},
objects AS (
    SELECT CAST(fetched_at AS DATE) AS fetch_date, item FROM items
    WHERE json_type(item) = 'OBJECT'),
fields AS (
    SELECT DISTINCT fetch_date, unnest(json_keys(item) || {_EXPECTED_FIELDS}) AS field_name
    FROM objects),
kinds AS (
    SELECT fetch_date, field_name, json_type(item, '/' || field_name) AS kind
    FROM objects JOIN fields USING (fetch_date))
SELECT fetch_date, field_name, list_contains({_EXPECTED_FIELDS}, field_name) AS is_expected,
       count(*) FILTER (kind <> 'NULL') AS items_with_value,
       count(*) FILTER (kind = 'NULL') AS items_null,
       count(*) FILTER (kind IS NULL) AS items_absent
FROM kinds GROUP BY ALL
"""
