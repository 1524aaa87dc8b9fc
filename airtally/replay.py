"""Replay recorded data through the jobs, for backfills and for testing without a live service.

Each function converts a stored table to the input format that a job receives in production.
"""

import uuid
from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.functions.tab_format import format_record
from airtally.functions.text import null_to_empty
from airtally.operators.joins import semi_join_keys
from airtally.plans import feed
from airtally.plans.feed_scan import PAGES_PER_PASS
from airtally.plans.loader import StagingTable
from airtally.scratch import materialize
from airtally.sources.files import Location, write_files, write_single_file
from airtally.sources.service import RequestPolicy, Request, Response, Service
from airtally.sources.tables import Table
from airtally.streaming.job import StreamingJob, read_parquet_stream

# Replays put no load on a real service, so raise the rate limit and disable backoff.
REPLAY_POLICY = RequestPolicy(
    requests_per_second=1_000_000, burst=100_000, backoff_seconds=0
)


def create_working_copy(df: DataFrame, folder: Location) -> Table:
    """Create a table that a job can append to, with `df` as batch 0."""
    table = Table(df.sparkSession, folder, df.schema)
    table.append(df, 0)
    return table


def write_single_tsv(df: DataFrame, file: Location) -> Location:
    """Write `df` as a single TSV file without a header and return `file`."""
    write_single_file(df.select(format_record(df.columns).alias("line")), file)
    return file


def create_staging_table(spark: SparkSession, folder: Location) -> StagingTable:
    """Return a handle to a not-yet-created staging table in its own database under `folder`."""
    table_name = f"replay_{uuid.uuid4().hex}.observations"
    return StagingTable(
        spark, table_name, folder / "staging", database_location=folder / "database"
    )


def encode_file_name() -> Column:
    """Escape `file_name` so it is not treated as a path or hidden file. Plain names are unchanged."""
    return F.regexp_replace(F.url_encode("file_name"), r"\A(?![^._])", "~").alias(
        "file_name"
    )


def decode_file_name() -> Column:
    """Restore the original `file_name`. This is the inverse of `encode_file_name`."""
    return F.url_decode(F.regexp_replace("file_name", r"\A~", "")).alias("file_name")


def restore_files(files_df: DataFrame, folder: Location) -> Location:
    """Write each recorded landing file in `files_df` to `folder` and return `folder`."""
    write_files(files_df.withColumn("file_path", encode_file_name()), folder)
    return folder


def land_files_by_day(files_df: DataFrame, landing_dir: Location) -> Iterator[date]:
    """Yield each arrival date once its files are in `landing_dir`, then the day after the last."""
    pending_dir = landing_dir / "_waiting"
    dated_path = F.concat_ws("/", F.to_date("landed_at"), encode_file_name())
    write_files(files_df.withColumn("file_path", dated_path), pending_dir)
    days = pending_dir.folder_names()
    for day in days:
        for file in (pending_dir / day).files():
            (pending_dir / day / file.name).move_to(landing_dir / file.name)
        yield date.fromisoformat(day)
    if days:
        yield date.fromisoformat(days[-1]) + timedelta(days=1)


def replay_as_stream(
    job: StreamingJob, *input_dfs: DataFrame, deliveries: int = 3
) -> DataFrame:
    """Feed `input_dfs` to `job` as streams and return the job's result.

    Rows are hash-partitioned into `deliveries` batches, so they arrive out of order. The job stops
    after each batch and resumes from its checkpoint for the next one.
    """
    input_dirs = [job.folder / f"input_{index}" for index in range(len(input_dfs))]
    streams = []
    for df, input_dir in zip(input_dfs, input_dirs):
        delivery_id = F.pmod(F.xxhash64(*df.columns), F.lit(deliveries))
        writer = df.withColumn("delivery", delivery_id).write.partitionBy("delivery")
        writer.parquet((input_dir / "waiting").uri)
        (input_dir / "arrived").make_folder()
        streams.append(
            read_parquet_stream(df.sparkSession, input_dir / "arrived", df.schema)
        )
    for partition in (f"delivery={index}" for index in range(deliveries)):
        for input_dir in input_dirs:
            if (input_dir / "waiting" / partition).exists():
                (input_dir / "waiting" / partition).move_to(
                    input_dir / "arrived" / partition
                )
        job.catch_up(*streams)
    return job.result()


def replay_user_service(
    lookups_df: DataFrame, policy: RequestPolicy = REPLAY_POLICY
) -> Service:
    """Replay an id's nth recorded response for its nth request, or an empty one if none is left."""

    def attach_responses(requests_df: DataFrame) -> DataFrame:
        matched_df = semi_join_keys(lookups_df, requests_df.select("requested_id"))
        recorded_df = matched_df.distinct().withColumn("asked", F.col("requested_id"))
        attempts_df = _limit_attempts(
            recorded_df, ["requested_id"], "lookup_id", policy.attempts
        )
        return requests_df.join(
            _collect_replay_context(attempts_df, "requested_id"), "requested_id", "left"
        )

    return Service(
        lambda request: _replay_response(request, request.params["id"]),
        policy,
        attach_responses,
    )


def replay_feed_service(
    pages_df: DataFrame,
    policy: RequestPolicy = REPLAY_POLICY,
    pages_per_pass: int = PAGES_PER_PASS,
) -> Service:
    """Replay the nth recorded response for the nth request with the same run and cursor.

    Each task receives only the responses that one pass of `pages_per_pass` pages can request.
    """
    recorded_df = pages_df.withColumns(
        {"run_id": feed.run_id(), "asked": null_to_empty("after_cursor")}
    )
    chain_df = feed.build_page_chain(feed.read_links(pages_df))
    cursors_df = materialize(
        chain_df.selectExpr("run_id", "next_cursor AS asked", "page_no AS place")
        .union(recorded_df.selectExpr("run_id", "''", "0"))
        .groupBy("run_id", "asked")
        .agg(F.min("place").alias("place"))
    )

    def attach_responses(requests_df: DataFrame) -> DataFrame:
        next_cursors_df = (
            cursors_df.toDF("run_id", "resume_cursor", "start")
            .join(requests_df, ["run_id", "resume_cursor"], "semi")
            .withColumn(
                "place",
                F.expr(f"explode(sequence(start, start + {pages_per_pass - 1}))"),
            )
            .join(cursors_df, ["run_id", "place"])
        )
        matched_df = recorded_df.join(next_cursors_df, ["run_id", "asked"], "semi")
        attempts_df = _limit_attempts(
            matched_df, ["run_id", "asked"], "fetch_id", policy.attempts
        )
        return requests_df.join(
            _collect_replay_context(attempts_df, "run_id"), "run_id", "left"
        )

    return Service(
        lambda request: _replay_response(request, request.params.get("after", "")),
        policy,
        attach_responses,
    )


def _limit_attempts(
    recorded_df: DataFrame, key_columns: list[str], tiebreaker: str, max_attempts: int
) -> DataFrame:
    attempt = F.row_number().over(
        Window.partitionBy(key_columns).orderBy("fetched_at", tiebreaker)
    )
    return recorded_df.withColumn("attempt", attempt).filter(
        F.col("attempt") <= max_attempts
    )


def _collect_replay_context(attempts_df: DataFrame, key_column: str) -> DataFrame:
    response = F.struct("asked", "attempt", "http_status", "body")
    return attempts_df.groupBy(key_column).agg(
        F.collect_list(response).alias("context")
    )


def _replay_response(request: Request, request_key: str) -> Response:
    for recorded in request.context or ():
        if (recorded["asked"], recorded["attempt"]) == (request_key, request.attempt):
            return Response(recorded["http_status"], recorded["body"])
    return Response()
