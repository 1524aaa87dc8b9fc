"""Test data builders and helpers. All names, IDs and responses are synthetic."""

import csv
import io
import itertools
import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airtally import schemas
from airtally.sources.files import Location
from airtally.sources.frames import from_rows

TABLE_SCHEMAS = {
    "stream_history": schemas.OBSERVATION_SCHEMA,
    "landing_files": schemas.LANDED_FILE_SCHEMA,
    "feed_pages": schemas.FEED_PAGE_SCHEMA,
    "user_profiles": schemas.PROFILE_SCHEMA,
    "user_lookups": schemas.USER_LOOKUP_SCHEMA,
}

# This local time falls in a DST gap, so it does not exist in the test session's time zone.
RUN_STARTED_AT = datetime(2024, 3, 10, 2, 30)

EDGE_CASE_TEXTS = [
    "a\tb",
    'say "hi"',
    '"lead',
    "l1\nl2",
    "c\r\nd",
    "\r\n\r\n",
    "e\rf",
    "back\\",
    '\\"',
    "\\N",
    "null",
    " outer ",
    "日本語 🎮 e\u0301",
    "\ufeffmark",
    "nul\x00\t",
    "#tag",
    "",
]

_ids = itertools.count(1)


def observation(
    at="2024-03-01 10:00:00", stream="s1", streamer="1", viewers="5", **others
):
    return {
        "captured_at": at,
        "stream_id": stream,
        "streamer_user_id": streamer,
        "viewer_count": viewers,
        **others,
    }


def profile(user_id, **others):
    return {"user_id": user_id, "login": f"login{user_id}", **others}


def item(stream, streamer="1", **others):
    return {
        "id": stream,
        "user_id": streamer,
        "is_mature": False,
        "viewer_count": 3,
        **others,
    }


def page(after, cursor, items=(), run=RUN_STARTED_AT, second=1.5, status=200, **others):
    return {
        "fetch_id": next(_ids),
        "run_started_at": run,
        "after_cursor": after,
        "fetched_at": run + timedelta(seconds=second),
        "http_status": status,
        "body": json.dumps({"data": list(items), "pagination": {"cursor": cursor}}),
        **others,
    }


def lookup(user_id, *records, at=RUN_STARTED_AT, status=200, **others):
    return {
        "lookup_id": next(_ids),
        "run_started_at": at.replace(minute=0, second=0, microsecond=0),
        "requested_id": user_id,
        "fetched_at": at,
        "http_status": status,
        "body": json.dumps({"data": list(records)}),
        **others,
    }


def fields(row):
    """Convert an observation to a tuple of its 14 TSV fields."""
    return tuple(row.get(name) or "" for name in schemas.OBSERVATION_SCHEMA.names)


def to_tsv(records):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter="\t").writerows(records)
    return buffer.getvalue()


def parse_tsv(text):
    return [
        tuple(r) for r in csv.reader(io.StringIO(text, newline=""), delimiter="\t") if r
    ]


def read_tsv_file(path: Path):
    return parse_tsv(path.read_bytes().decode())


def snapshot_text(*observations):
    return to_tsv([schemas.SNAPSHOT_HEADER, *map(fields, observations)])


def land_snapshot(folder: Path, name, *observations, tail=""):
    (folder / name).write_bytes((snapshot_text(*observations) + tail).encode())


def make_df(spark, table, rows):
    schema = TABLE_SCHEMAS[table]
    return from_rows(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_table(path: Path, table, rows):
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dataset(folder: Path, **tables) -> str:
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(folder, sql):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection.sql(sql).to_arrow_table()


def to_tuples(rows):
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(rows):
    """Collect rows as a multiset of tuples, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in to_tuples(rows)
    )


def column(rows, name):
    return sorted(value for (value,) in to_tuples(rows.select(name)))


def plan_text(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def read_all_files(*folders: Path):
    """Return a mapping of path to bytes for every file under `folders`."""
    paths = (path for folder in folders for path in folder.rglob("*"))
    return {path: path.read_bytes() for path in paths if path.is_file()}


class Stop(Exception):
    """Raised to simulate a job crash."""


def fail_nth_rename(monkeypatch, n):
    """Make the nth rename (1-based) raise `Stop` before it takes effect. Later renames succeed."""
    countdown = iter(range(n, 0, -1))
    original_move_to = Location.move_to

    def failing_move_to(source, target):
        if next(countdown, 0) == 1:
            raise Stop(target.uri)
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", failing_move_to)
