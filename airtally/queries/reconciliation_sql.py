"""DuckDB reference SQL for the queries in `reconciliation`."""

from airtally.queries.common_sql import (
    HISTORY_CTE,
    MISSING_IDS_CTE,
    PROFILES_CTE,
    VALID_OBSERVATIONS_CTE,
)

FIND_MISSING_STREAMERS = (
    f"WITH {MISSING_IDS_CTE} SELECT user_id AS streamer_user_id FROM missing"
)

MATCHED_STREAMER_IDS = f"""
WITH {HISTORY_CTE} SELECT streamer_user_id FROM history INTERSECT SELECT user_id FROM user_profiles
"""

RECONCILIATION_COUNTS = f"""
WITH {HISTORY_CTE}, {MISSING_IDS_CTE}
SELECT (SELECT count(DISTINCT user_id) FROM user_profiles) AS known_ids,
       (SELECT count(DISTINCT streamer_user_id) FROM history) AS seen_ids,
       (SELECT count(*) FROM missing) AS missing_ids
"""

MISSING_KEY_PAIRS = f"""
WITH {HISTORY_CTE}, {PROFILES_CTE}
SELECT *, streamer_user_id IN (SELECT user_id FROM profiles) AS id_known
FROM (SELECT streamer_user_id, streamer_login_name FROM history
      EXCEPT SELECT user_id, login FROM profiles)
"""

DISTINCT_KEY_TUPLES = (
    f"WITH {HISTORY_CTE} SELECT DISTINCT game_id, streamer_user_id FROM history"
)

PROFILE_COVERAGE_DAILY = f"""
WITH {VALID_OBSERVATIONS_CTE},
sightings AS (
    SELECT *, min(capture_date) OVER (PARTITION BY streamer_user_id) AS first_date,
           streamer_user_id IN (SELECT user_id FROM user_profiles) AS is_known
    FROM usable)
SELECT capture_date, count(DISTINCT streamer_user_id) AS seen_ids,
       count(DISTINCT streamer_user_id) FILTER (capture_date = first_date) AS new_ids,
       count(DISTINCT streamer_user_id) FILTER (NOT is_known) AS missing_ids,
       (seen_ids - missing_ids) / seen_ids AS coverage
FROM sightings GROUP BY capture_date
"""
