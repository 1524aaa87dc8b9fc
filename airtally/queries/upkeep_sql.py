"""DuckDB SQL equivalents of the queries in `upkeep`."""

from airtally.queries.common_sql import HISTORY_CTE, LANDED_CTE, LOOKUPS_CTE

ADOPT_FLAT_FILES = f"""
WITH {HISTORY_CTE}, {LANDED_CTE},
ids AS (
    SELECT streamer_user_id AS user_id, 'history' AS origin FROM history
    UNION ALL SELECT streamer_user_id, 'staging' FROM loaded
    UNION ALL SELECT user_id, 'users' FROM user_profiles)
SELECT user_id, count(*) FILTER (origin = 'history') AS history_rows,
       count(*) FILTER (origin = 'staging') AS staged_rows,
       count(*) FILTER (origin = 'users') AS profile_rows
FROM ids GROUP BY user_id
"""

PLAIN_STAGING_DAMAGE = rf"""
WITH {LANDED_CTE},
lines AS (
    SELECT file_name,
           unnest(regexp_extract_all(file_text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS line
    FROM snapshots),
readings AS (
    SELECT file_name, string_split(rtrim(line, chr(13) || chr(10)), chr(9))[1:14] AS fields,
           true AS is_plain
    FROM lines
    UNION ALL SELECT file_name, fields, false FROM records WHERE len(fields) = 14),
tallies AS (
    SELECT file_name, count(*) FILTER (is_plain) AS plain, count(*) FILTER (NOT is_plain) AS quoted,
           CASE WHEN regexp_full_match(fields[14], '[0-9]{{1,12}}')
                THEN CAST(fields[14] AS BIGINT) END AS viewers
    FROM readings GROUP BY file_name, fields)
SELECT file_name, CAST(coalesce(sum(plain), 0) AS BIGINT) AS plain_rows,
       CAST(coalesce(sum(quoted), 0) AS BIGINT) AS true_rows,
       CAST(coalesce(sum(least(plain, quoted)), 0) AS BIGINT) AS intact_rows,
       CAST(coalesce(sum(plain * viewers), 0) AS BIGINT) AS plain_viewers,
       CAST(coalesce(sum(quoted * viewers), 0) AS BIGINT) AS true_viewers
FROM snapshots LEFT JOIN tallies USING (file_name) GROUP BY file_name
"""

ERASE_CLOSED_ACCOUNTS = f"""
WITH {LOOKUPS_CTE}
SELECT user_id, fetched_at AS confirmed_at,
       (SELECT count(*) FROM stream_history WHERE streamer_user_id = answers.user_id)
           AS observations_removed,
       (SELECT count(*) FROM user_profiles WHERE user_profiles.user_id = answers.user_id)
           AS profiles_removed
FROM answers WHERE user_id <> '' AND NOT is_hit
"""
