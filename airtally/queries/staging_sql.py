"""DuckDB SQL equivalents of the queries in `staging`."""

from airtally.queries.common_sql import (
    PAGE_CHAINS_CTE,
    LANDED_CTE,
    LOOKUPS_CTE,
    OBSERVATION_COLUMNS,
)

LOAD_STAGING = f"WITH {LANDED_CTE} SELECT {OBSERVATION_COLUMNS} FROM loaded"

STAGING_DAILY_LOADS = f"""
WITH {LANDED_CTE},
load_dates AS (
    SELECT CAST(landed_at AS DATE) AS load_date FROM landing_files
    UNION SELECT CAST(max(landed_at) AS DATE) + 1 FROM landing_files HAVING count(*) > 0),
loads AS (
    SELECT load_date, count(DISTINCT snapshots.file_name) AS files_loaded,
           count(loaded.file_name) AS rows_loaded
    FROM load_dates
    LEFT JOIN snapshots ON CAST(landed_at AS DATE) = load_date
    LEFT JOIN loaded ON loaded.file_name = snapshots.file_name
    GROUP BY load_date)
SELECT *, CAST(sum(rows_loaded) OVER (ORDER BY load_date) AS BIGINT) AS staged_rows,
       files_loaded = 0 AS skipped
FROM loads
"""

INGEST_END_TO_END = f"""
WITH RECURSIVE {PAGE_CHAINS_CTE}, {LANDED_CTE}, {LOOKUPS_CTE},
staged AS (
    SELECT streamer_user_id FROM loaded
    UNION ALL
    SELECT streamer_user_id FROM collected
    WHERE 'stream_' || run_id || '.tsv' NOT IN (SELECT file_name FROM landing_files)),
streamers AS (
    SELECT streamer_user_id, count(*) AS staged_rows,
           streamer_user_id IN (SELECT user_id FROM user_profiles) AS is_known
    FROM staged GROUP BY streamer_user_id)
SELECT streamer_user_id, staged_rows,
       CASE WHEN is_known THEN 'known' WHEN login IS NULL THEN 'unresolved' ELSE 'added' END
           AS profile_state,
       CASE WHEN NOT is_known THEN login END AS added_login
FROM streamers LEFT JOIN found ON user_id = streamer_user_id
"""

LANDING_INVENTORY = r"""
SELECT file_name, strlen(file_text) AS size_bytes, ends_with(file_name, '.tsv') AS loadable,
       nullif(regexp_extract(file_name, '^stream_(\d{14})\.tsv$', 1), '') AS run_id,
       CAST(floor((epoch_us(landed_at) - epoch_us(try_strptime(run_id, '%Y%m%d%H%M%S'))) / 1e6)
            AS BIGINT) AS delay_seconds
FROM landing_files
"""

LANDING_QUARANTINE = f"""
WITH {LANDED_CTE}
SELECT file_name, record_no, CAST(len(fields) AS INTEGER) AS field_count
FROM records WHERE len(fields) <> 14
"""

LANDING_DUPLICATE_FILES = f"""
WITH {LANDED_CTE}
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY file_text ORDER BY landed_at, file_name)
           AS original_file,
       repeated_rows
FROM snapshots
JOIN (SELECT file_name, count(*) AS repeated_rows FROM loaded GROUP BY ALL) USING (file_name)
QUALIFY file_name <> original_file
"""
