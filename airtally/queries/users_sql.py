"""DuckDB SQL equivalents of the queries in `users`."""

from airtally.queries.common_sql import (
    HISTORY_CTE,
    LANDED_CTE,
    LOOKUPS_CTE,
    MISSING_IDS_CTE,
    PROFILE_COLUMNS,
    PROFILE_VALUES,
    PROFILES_CTE,
)
from airtally.schemas import PROFILE_FIELDS

_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END" for name in PROFILE_FIELDS
)

_FIRST_SUCCESS_CTE = f"""{LOOKUPS_CTE},
first_good AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at, lookup_id) AS attempt
        FROM lookups)
    WHERE is_good AND attempt <= 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY user_id))"""

REFRESH_USER_PROFILES = f"""
WITH {PROFILES_CTE}, {MISSING_IDS_CTE}, {LOOKUPS_CTE}
SELECT *, false AS is_new FROM profiles
UNION ALL SELECT *, true FROM found SEMI JOIN missing USING (user_id)
"""

BOOTSTRAP_USER_PROFILES = f"""
WITH {LANDED_CTE}, {LOOKUPS_CTE} SELECT * FROM found WHERE user_id IN (SELECT streamer_user_id FROM loaded)
"""

FETCH_LIVE_PROFILES = f"""
WITH {MISSING_IDS_CTE}, {_FIRST_SUCCESS_CTE}
SELECT {PROFILE_COLUMNS} FROM first_good SEMI JOIN missing USING (user_id) WHERE is_hit
"""

THROTTLED_PROFILE_LOOKUP = f"""
WITH {MISSING_IDS_CTE}, {_FIRST_SUCCESS_CTE}
SELECT user_id AS requested_id, CAST(coalesce(attempt, 3) AS INTEGER) AS attempts,
       CASE WHEN is_hit THEN 'hit' WHEN is_good THEN 'miss' ELSE 'failed' END AS outcome,
       CASE WHEN is_hit THEN login END AS login
FROM missing LEFT JOIN first_good USING (user_id)
"""

LOOKUP_PROFILES_LEFT = f"""
WITH {HISTORY_CTE}, {LOOKUPS_CTE}
SELECT streamer_user_id AS user_id, found.user_id IS NOT NULL AS is_found, {PROFILE_VALUES}
FROM (SELECT DISTINCT streamer_user_id FROM history)
LEFT JOIN found ON found.user_id = streamer_user_id
"""

LOOKUP_RUN_METRICS = f"""
WITH {LOOKUPS_CTE},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, date_trunc('second', fetched_at)) AS in_second
    FROM (SELECT *, strftime(run_started_at, '%Y%m%d%H%M%S') AS run_id FROM lookups))
SELECT run_id, count(*) AS requests, count(*) FILTER (is_hit) AS hits,
       count(*) FILTER (is_good AND NOT is_hit) AS misses,
       count(*) FILTER (NOT is_good) AS failures,
       count(*) FILTER (http_status = 429) AS throttled,
       (epoch_us(max(fetched_at)) - epoch_us(min(run_started_at))) / 1e6 AS elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN hits / elapsed_seconds END AS users_per_second,
       max(in_second) AS peak_per_second
FROM paced GROUP BY run_id
"""

LOOKUP_QUOTA_AUDIT = """
WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, lookup_id) AS sent
    FROM (SELECT DISTINCT strftime(run_started_at, '%Y%m%d%H%M%S') AS run_id, fetched_at, lookup_id
          FROM user_lookups)),
bursts AS (
    SELECT this.run_id, this.fetched_at,
           max((this.sent - since.sent + 1) * 100000
               - (epoch_us(this.fetched_at) - epoch_us(since.fetched_at))) / 100000 AS burst
    FROM requests this JOIN requests since ON since.run_id = this.run_id AND since.sent <= this.sent
    GROUP BY this.run_id, this.fetched_at, this.sent)
SELECT run_id, count(*) AS requests, max(burst) AS peak_burst,
       count(*) FILTER (burst > 30) AS over_quota,
       min(fetched_at) FILTER (burst > 30) AS first_over_quota_at
FROM bursts GROUP BY run_id
"""

UNRESOLVED_STREAMER_BACKLOG = f"""
WITH {HISTORY_CTE}, {MISSING_IDS_CTE}, {LOOKUPS_CTE}
SELECT user_id AS streamer_user_id,
       CASE WHEN count(lookup_id) = 0 THEN 'never_asked'
            WHEN bool_or(is_good) THEN 'not_found'
            ELSE 'only_failures' END AS reason,
       count(lookup_id) AS attempts, max(fetched_at) AS last_asked_at, observations
FROM (SELECT streamer_user_id AS user_id, count(*) AS observations FROM history GROUP BY ALL)
SEMI JOIN missing USING (user_id) ANTI JOIN found USING (user_id) LEFT JOIN lookups USING (user_id)
GROUP BY user_id, observations
"""

UPSERT_USER_PROFILES = f"""
WITH {PROFILES_CTE}, {LOOKUPS_CTE},
changed AS (SELECT * FROM found EXCEPT SELECT * FROM one_profile)
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM profiles) THEN 'updated' ELSE 'inserted' END
              AS merge_action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM one_profile ANTI JOIN changed USING (user_id)
"""

DUPLICATE_PROFILE_AUDIT = f"""
WITH {PROFILES_CTE}
SELECT user_id, count(*) AS row_count, count(DISTINCT [{PROFILE_VALUES}]) AS variants,
       concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_columns
FROM profiles GROUP BY user_id HAVING count(*) > 1
"""

PROFILE_VERSIONS = f"""
WITH {LOOKUPS_CTE},
openings AS (
    SELECT * FROM (SELECT *, [login, display_name, broadcaster_type, description] AS tracked
                   FROM lookups WHERE is_hit)
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY user_id ORDER BY fetched_at, lookup_id))
SELECT user_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       login, display_name, broadcaster_type, description,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM openings WINDOW in_order AS (PARTITION BY user_id ORDER BY fetched_at, lookup_id)
"""
