"""DuckDB SQL that computes the final results of the queries in `streams`."""

from airtally.queries.common_sql import (
    PAGE_CHAINS_CTE,
    HISTORY_CTE,
    LANDED_CTE,
    LOOKUPS_CTE,
    RESPONSES_CTE,
    VALID_OBSERVATIONS_CTE,
    capture_time_sql,
)

STREAMING_LANDING_LOAD = f"""
WITH {LANDED_CTE}
SELECT file_name, count(*) FILTER (len(fields) = 14) AS loaded_rows,
       count(*) FILTER (len(fields) <> 14) AS rejected_rows,
       count(DISTINCT fields[3]) FILTER (len(fields) = 14) AS streamers
FROM snapshots LEFT JOIN records USING (file_name) GROUP BY file_name
"""

STREAMING_RUN_STATUS = f"""
WITH RECURSIVE {PAGE_CHAINS_CTE} SELECT run_id, run_state, page_count, item_count FROM runs
"""

STREAMING_PROFILE_REFRESH = f"""
WITH {RESPONSES_CTE}, {LOOKUPS_CTE}
SELECT * FROM found ANTI JOIN user_profiles USING (user_id)
WHERE user_id IN (SELECT streamer_user_id FROM items)
"""

STREAMING_UNKNOWN_STREAMERS = f"""
WITH {HISTORY_CTE}
SELECT streamer_user_id, count(*) AS observations,
       min({capture_time_sql("captured_at")}) AS first_seen,
       max({capture_time_sql("captured_at")}) AS last_seen
FROM history ANTI JOIN user_profiles ON user_id = streamer_user_id GROUP BY streamer_user_id
"""

STREAMING_STREAMER_STATE = f"""
WITH {VALID_OBSERVATIONS_CTE}
SELECT streamer_user_id, captured_at AS last_seen, stream_id, game_id, streamer_title, viewer_count
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY streamer_user_id
    ORDER BY captured_at DESC, viewer_count DESC, stream_id DESC, game_id DESC, streamer_title DESC
) = 1
"""

STREAMING_LANGUAGE_AUDIENCE = f"""
WITH {VALID_OBSERVATIONS_CTE}
SELECT hour_start - to_hours(hours_back) AS window_start, stream_language,
       count(*) AS observations, avg(viewer_count) AS mean_viewers,
       max(viewer_count) AS peak_viewers
FROM (SELECT *, unnest(range(6)) AS hours_back FROM usable) GROUP BY ALL
"""

STREAMING_STREAMER_SESSIONS = f"""
WITH {VALID_OBSERVATIONS_CTE},
marked AS (
    SELECT *, captured_at - lag(captured_at) OVER (
        PARTITION BY streamer_user_id ORDER BY captured_at) > INTERVAL 150 MINUTES AS after_gap
    FROM usable),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY streamer_user_id ORDER BY captured_at) AS session_no
    FROM marked)
SELECT streamer_user_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT stream_id) AS broadcasts, max(viewer_count) AS peak_viewers
FROM numbered GROUP BY streamer_user_id, session_no
"""

STREAMING_LATE_PROFILE_JOIN = f"""
WITH {VALID_OBSERVATIONS_CTE}, {LOOKUPS_CTE}
SELECT DISTINCT stream_id, lookup_id, streamer_user_id, fetched_at, broadcaster_type
FROM usable JOIN lookups ON user_id = streamer_user_id
WHERE is_hit AND fetched_at BETWEEN captured_at AND captured_at + INTERVAL 24 HOURS
"""
