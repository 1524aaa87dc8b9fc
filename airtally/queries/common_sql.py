"""DuckDB expressions and common table expressions (CTEs) shared by the reference SQL."""

from airtally.schemas import (
    ITEM_FIELDS,
    OBSERVATION_SCHEMA,
    PROFILE_SCHEMA,
    PROFILE_FIELDS,
)

OBSERVATION_COLUMNS = ", ".join(OBSERVATION_SCHEMA.names)
PROFILE_COLUMNS = ", ".join(PROFILE_SCHEMA.names)
PROFILE_VALUES = ", ".join(PROFILE_FIELDS)

_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def capture_time_sql(column: str) -> str:
    return _parse_timestamp_sql(column, rf"\d{{4}}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}")


def service_time_sql(column: str) -> str:
    return _parse_timestamp_sql(column, rf"\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY_PATTERN}Z")


def _parse_timestamp_sql(column: str, pattern: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
                    THEN TRY_CAST(left({column}, 19) AS TIMESTAMP) END"""


def _json_text_sql(json_column: str, field_path: str) -> str:
    value_sql = f"json_extract_string({json_column}, '$.{field_path}')"
    if field_path == "is_mature":
        return f"CASE {value_sql} WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE '' END"
    return f"coalesce({value_sql}, '')"


_ITEM_COLUMNS = ", ".join(
    f"{_json_text_sql('item', field.name)} AS {name}"
    for name, field in ITEM_FIELDS.items()
)
_RECORD_COLUMNS = ", ".join(
    f"{_json_text_sql('envelope', f'data[0].{field.name}')} AS {name}"
    for name, field in PROFILE_FIELDS.items()
)
_FIELD_COLUMNS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(OBSERVATION_SCHEMA.names, 1)
)
_ENVELOPE_SQL = r"""CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                     THEN body END"""

HISTORY_CTE = "history AS (SELECT coalesce(COLUMNS(*), '') FROM stream_history)"

VALID_OBSERVATIONS_CTE = rf"""{HISTORY_CTE},
usable AS (
    SELECT *, CAST(captured_at AS DATE) AS capture_date,
           date_trunc('hour', captured_at) AS hour_start
    FROM (SELECT * REPLACE ({capture_time_sql("captured_at")} AS captured_at,
                            TRY_CAST(viewer_count AS BIGINT) AS viewer_count)
          FROM history
          WHERE stream_id <> '' AND streamer_user_id <> ''
            AND regexp_full_match(viewer_count, '\d{{1,12}}'))
    WHERE captured_at IS NOT NULL)"""

PROFILES_CTE = f"""profiles AS (SELECT coalesce(COLUMNS(*), '') FROM user_profiles),
one_profile AS (
    SELECT * FROM profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY [{PROFILE_VALUES}] DESC) = 1)"""

MISSING_IDS_CTE = """missing AS (
    SELECT coalesce(streamer_user_id, '') AS user_id FROM stream_history
    EXCEPT SELECT user_id FROM user_profiles)"""

LOOKUPS_CTE = f"""lookups AS (
    SELECT lookup_id, run_started_at, requested_id AS user_id, fetched_at, http_status,
           envelope IS NOT NULL AS is_good,
           coalesce(json_array_length(envelope, '$.data'), 0) > 0 AS is_hit, {_RECORD_COLUMNS}
    FROM (SELECT DISTINCT *, {_ENVELOPE_SQL} AS envelope FROM user_lookups)),
answers AS (
    SELECT * FROM lookups WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, lookup_id DESC) = 1),
found AS (SELECT {PROFILE_COLUMNS} FROM answers WHERE is_hit)"""

RESPONSES_CTE = f"""responses AS (
    SELECT *, strftime(run_started_at, '%Y%m%d%H%M%S') AS run_id, envelope IS NOT NULL AS is_good,
           coalesce(after_cursor, '') AS asked,
           CAST(coalesce(json_array_length(envelope, '$.data'), 0) AS INTEGER) AS item_count,
           nullif(json_extract_string(envelope, '$.pagination.cursor'), '') AS next_cursor
    FROM (SELECT *, {_ENVELOPE_SQL} AS envelope FROM feed_pages)),
items AS (
    SELECT run_id, fetch_id, fetched_at, item, CAST(place - 1 AS INTEGER) AS item_no,
           strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS captured_at, {_ITEM_COLUMNS}
    FROM (SELECT run_id, fetch_id, fetched_at, unnest(elements) AS item,
                 generate_subscripts(elements, 1) AS place
          FROM (SELECT *, json_extract(envelope, '$.data[*]') AS elements FROM responses)))"""

PAGE_CHAINS_CTE = f"""{RESPONSES_CTE},
attempts AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_id, asked ORDER BY fetched_at, fetch_id) AS attempt
    FROM responses),
first_answers AS (
    SELECT run_id, fetch_id, asked, next_cursor, item_count, attempt FROM attempts WHERE is_good
    QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, asked)),
chain AS (
    SELECT *, 1 AS page_no, [asked] AS followed FROM first_answers WHERE asked = ''
    UNION ALL
    SELECT page.*, chain.page_no + 1, list_append(chain.followed, page.asked)
    FROM chain JOIN first_answers page
      ON page.run_id = chain.run_id AND page.asked = chain.next_cursor
    WHERE NOT list_contains(chain.followed, page.asked)),
runs AS (
    SELECT run_id, count(page_no) AS page_count,
           CAST(coalesce(sum(item_count), 0) AS BIGINT) AS item_count,
           CASE WHEN bool_or(page_no > 0 AND next_cursor IS NULL) THEN 'complete'
                WHEN bool_or(list_contains(followed, next_cursor)) THEN 'looped'
                ELSE 'broken' END AS run_state,
           coalesce(arg_max(next_cursor, page_no), '') AS last_cursor
    FROM (SELECT DISTINCT run_id FROM responses) LEFT JOIN chain USING (run_id) GROUP BY run_id),
collected AS (
    SELECT run_id, {OBSERVATION_COLUMNS} FROM items
    WHERE fetch_id IN (SELECT fetch_id FROM chain)
      AND run_id IN (SELECT run_id FROM runs WHERE run_state = 'complete'))"""

LANDED_CTE = rf"""snapshots AS (SELECT * FROM landing_files WHERE ends_with(file_name, '.tsv')),
records AS (
    SELECT file_name, place - 1 AS record_no,
           list_transform(
               regexp_extract_all(chr(9) || record, '\t("(?:[^"]|"")*"?|[^\t]*)', 1),
               lambda field: CASE WHEN starts_with(field, '"')
                   THEN replace(regexp_extract(field, '"((?:[^"]|"")*)', 1), '""', '"')
                   ELSE field END) AS fields
    FROM (SELECT file_name, unnest(texts) AS record, generate_subscripts(texts, 1) AS place
          FROM (SELECT file_name,
                       regexp_extract_all(file_text, '(?:"[^"]*"?|[^"\r\n])+') AS texts
                FROM snapshots))
    WHERE place > 1),
loaded AS (SELECT file_name, {_FIELD_COLUMNS} FROM records WHERE len(fields) = 14)"""
