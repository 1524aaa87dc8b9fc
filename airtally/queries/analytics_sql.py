"""DuckDB reference SQL for the queries in `analytics`."""

from string import ascii_lowercase, ascii_uppercase

from airtally.queries.common_sql import (
    LOOKUPS_CTE,
    PROFILES_CTE,
    VALID_OBSERVATIONS_CTE,
    service_time_sql,
)


def _viewer_hours_cte(group_by: str) -> str:
    return f"""viewer_hours AS (
        SELECT {group_by}, CAST(sum(viewers) AS BIGINT) AS viewer_hours
        FROM (SELECT {group_by}, max(viewer_count) AS viewers FROM usable WHERE game_id <> ''
              GROUP BY {group_by}, stream_id, hour_start)
        GROUP BY ALL)"""


ENRICH_OBSERVATIONS = f"""
WITH {VALID_OBSERVATIONS_CTE}, {PROFILES_CTE}
SELECT captured_at, stream_id, streamer_user_id, game_id, viewer_count,
       user_id IS NOT NULL AS has_profile, display_name, broadcaster_type,
       CAST(capture_date - CAST({service_time_sql("created_at")} AS DATE) AS INTEGER)
           AS account_age_days
FROM usable LEFT JOIN one_profile ON user_id = streamer_user_id
"""

ENRICH_OBSERVATIONS_ASOF = f"""
WITH {VALID_OBSERVATIONS_CTE}, {LOOKUPS_CTE}
SELECT streamer_user_id, stream_id, captured_at, fetched_at AS profile_fetched_at,
       login, broadcaster_type
FROM (SELECT DISTINCT streamer_user_id, stream_id, captured_at FROM usable)
ASOF LEFT JOIN (
    SELECT * FROM lookups WHERE is_hit
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY user_id, fetched_at)
) ON user_id = streamer_user_id AND captured_at >= fetched_at
"""

BROADCAST_SUMMARY = f"""
WITH {VALID_OBSERVATIONS_CTE},
watched AS (
    SELECT stream_id, streamer_user_id, CAST(sum(viewers) AS BIGINT) AS viewer_hours
    FROM (SELECT stream_id, streamer_user_id, hour_start, max(viewer_count) AS viewers
          FROM usable GROUP BY ALL)
    GROUP BY ALL)
SELECT stream_id, streamer_user_id, min({service_time_sql("streamer_start_time")}) AS started_at,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT hour_start) AS hours_seen, count(DISTINCT nullif(game_id, '')) AS games,
       max(viewer_count) AS peak_viewers, viewer_hours
FROM usable JOIN watched USING (stream_id, streamer_user_id) GROUP BY ALL
"""

STREAMER_LOGIN_CHANGES = f"""
WITH {VALID_OBSERVATIONS_CTE},
captures AS (
    SELECT streamer_user_id, captured_at, max(streamer_login_name) AS login
    FROM usable WHERE streamer_login_name <> '' GROUP BY ALL)
SELECT streamer_user_id, captured_at AS changed_at,
       lag(captured_at) OVER in_order AS previous_seen_at,
       lag(login) OVER in_order AS old_login, login AS new_login
FROM captures WINDOW in_order AS (PARTITION BY streamer_user_id ORDER BY captured_at)
QUALIFY old_login <> new_login
"""

STREAMER_RETENTION = f"""
WITH {VALID_OBSERVATIONS_CTE},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM (SELECT streamer_user_id, min(capture_date) AS cohort_date FROM usable GROUP BY ALL))
SELECT cohort_date, CAST(capture_date - cohort_date AS INTEGER) AS day_offset,
       count(DISTINCT streamer_user_id) AS active_streamers, cohort_size,
       active_streamers / cohort_size AS retention
FROM usable JOIN cohorts USING (streamer_user_id) GROUP BY cohort_date, day_offset, cohort_size
"""

LOGIN_IDENTITY_GROUPS = f"""
WITH RECURSIVE claims AS (
    SELECT DISTINCT user_id, translate(login, '{ascii_uppercase}', '{ascii_lowercase}') AS login
    FROM (SELECT user_id, login FROM user_profiles
          UNION SELECT streamer_user_id, streamer_login_name FROM stream_history)
    WHERE user_id <> '' AND login <> ''),
reach AS (
    SELECT user_id, user_id AS reached FROM claims
    UNION
    SELECT reach.user_id, far.user_id
    FROM reach JOIN claims near ON near.user_id = reached JOIN claims far ON far.login = near.login)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
"""

GAME_DIMENSION = f"""
WITH {VALID_OBSERVATIONS_CTE}
SELECT game_id,
       last(game_name ORDER BY captured_at, game_name) FILTER (game_name <> '') AS game_name,
       count(DISTINCT nullif(game_name, '')) AS name_count,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT streamer_user_id) AS streamers, count(DISTINCT stream_id) AS broadcasts
FROM usable WHERE game_id <> '' GROUP BY game_id
"""

GAME_SWITCHES = f"""
WITH {VALID_OBSERVATIONS_CTE},
captures AS (
    SELECT * FROM usable WHERE game_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY stream_id, captured_at ORDER BY viewer_count DESC, game_id DESC) = 1),
steps AS (
    SELECT lag(game_id) OVER in_order AS from_game_id, game_id AS to_game_id,
           viewer_count - lag(viewer_count) OVER in_order AS gain
    FROM captures WINDOW in_order AS (PARTITION BY stream_id ORDER BY captured_at))
SELECT from_game_id, to_game_id, count(*) AS switches, CAST(sum(gain) AS BIGINT) AS viewer_change
FROM steps WHERE from_game_id <> to_game_id GROUP BY ALL
"""

GAME_STREAMER_OVERLAP = f"""
WITH {VALID_OBSERVATIONS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS streamers
    FROM (SELECT DISTINCT game_id, streamer_user_id FROM usable WHERE game_id <> ''))
SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared_streamers,
       count(*) / (min(a.streamers) + min(b.streamers) - count(*)) AS jaccard
FROM members a JOIN members b ON a.streamer_user_id = b.streamer_user_id AND a.game_id < b.game_id
GROUP BY ALL HAVING count(*) >= 2
"""

HOURLY_GAME_AUDIENCE = f"""
WITH {VALID_OBSERVATIONS_CTE},
games AS (
    SELECT hour_start, game_id, count(*) AS broadcasts, CAST(sum(reading) AS BIGINT) AS viewers,
           max(reading) AS top_viewers
    FROM (SELECT hour_start, game_id, stream_id, max(viewer_count) AS reading
          FROM usable GROUP BY ALL)
    GROUP BY ALL)
SELECT *, viewers / nullif(sum(viewers) OVER (PARTITION BY hour_start), 0) AS audience_share
FROM games
"""

DAILY_TOP_GAMES = f"""
WITH {VALID_OBSERVATIONS_CTE}, {_viewer_hours_cte("capture_date, game_id")},
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY capture_date ORDER BY viewer_hours DESC, game_id) AS INTEGER) AS game_rank
    FROM viewer_hours)
SELECT today.capture_date, today.game_rank, today.game_id, today.viewer_hours,
       earlier.game_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier
  ON earlier.game_id = today.game_id AND earlier.capture_date = today.capture_date - 1
WHERE today.game_rank <= 10
"""

TOP_STREAMERS_BY_GAME = f"""
WITH {VALID_OBSERVATIONS_CTE}, {PROFILES_CTE}, {_viewer_hours_cte("game_id, streamer_user_id")}
SELECT game_id,
       CAST(row_number() OVER (PARTITION BY game_id ORDER BY viewer_hours DESC, streamer_user_id)
            AS INTEGER) AS streamer_rank,
       streamer_user_id, viewer_hours, display_name, broadcaster_type
FROM viewer_hours LEFT JOIN one_profile ON user_id = streamer_user_id
QUALIFY streamer_rank <= 5
"""

AUDIENCE_BY_SEGMENT = f"""
WITH {VALID_OBSERVATIONS_CTE}, {PROFILES_CTE},
types AS (SELECT user_id, max(broadcaster_type) AS stored_type FROM profiles GROUP BY user_id),
readings AS (
    SELECT stream_id, hour_start, streamer_user_id, stream_language, maturity,
           coalesce(stored_type, 'no_profile') AS broadcaster_type, max(viewer_count) AS viewers
    FROM usable LEFT JOIN types ON user_id = streamer_user_id GROUP BY ALL)
SELECT stream_language, maturity, broadcaster_type, count(*) AS readings,
       CAST(sum(viewers) AS BIGINT) AS viewer_hours, count(DISTINCT streamer_user_id) AS streamers
FROM readings GROUP BY CUBE (stream_language, maturity, broadcaster_type) HAVING count(*) > 0
"""
