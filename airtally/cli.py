"""CLI for `python -m airtally <command>`. Standard Spark configuration determines where it runs."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from airtally import schemas
from airtally.functions.times import time_literal, utc_now
from airtally.plans import adoption, collector, erasure, history, landing_checks, loader
from airtally.plans.feed_scan import resume_runs, scan_feed
from airtally.plans.ingest import ingest
from airtally.plans.plain_staging import measure_parsing_errors
from airtally.plans.reconcile import reconcile_files
from airtally.plans.refresh import (
    LookupSource,
    live_lookup_source,
    refresh,
    stored_lookup_source,
)
from airtally.queries.catalog import get_all_queries
from airtally.sources.frames import from_rows
from airtally.sources.landing import list_folder
from airtally.sources.service import HttpGet, RequestPolicy, Service
from airtally.sources.tables import Table, TsvTable
from airtally.sources.tsv import Header, OnMalformed
from airtally.streaming.feed import RunStatus
from airtally.streaming.job import read_parquet_stream
from airtally.streaming.landing import LandingLoad
from airtally.streaming.late_profiles import LateProfileJoin
from airtally.streaming.observations import (
    HourlyDeduplication,
    LanguageAudience,
    StreamerState,
)
from airtally.streaming.sessions import StreamerSessions

Arguments = argparse.Namespace

# Streaming jobs that depend only on their input streams: name -> (job class, input schemas).
_STREAMS = {
    "dedup": (HourlyDeduplication, [schemas.OBSERVATION_SCHEMA]),
    "state": (StreamerState, [schemas.OBSERVATION_SCHEMA]),
    "languages": (LanguageAudience, [schemas.OBSERVATION_SCHEMA]),
    "sessions": (StreamerSessions, [schemas.OBSERVATION_SCHEMA]),
    "late-profiles": (
        LateProfileJoin,
        [schemas.OBSERVATION_SCHEMA, schemas.USER_LOOKUP_SCHEMA],
    ),
    "runs": (RunStatus, [schemas.FEED_PAGE_SCHEMA]),
}

_OPTIONS = {
    "--pages": dict(required=True, help="Parquet table of the feed's responses"),
    "--lookups": dict(
        required=True, help="Parquet table of the user service's responses"
    ),
    "--snapshots": dict(required=True, help="folder that keeps every run's snapshot"),
    "--history": dict(required=True, help="TSV file or folder of all observations"),
    "--landing": dict(
        required=True, help="folder in which snapshots wait to be loaded"
    ),
    "--users": dict(required=True, help="TSV folder of profiles"),
    "--history-header": dict(
        action="store_true", help="the history's files begin with a header"
    ),
    "--no-users-header": dict(
        action="store_true", help="the user table's files have no header"
    ),
    "--old-history": dict(required=True, help="the single history file to take over"),
    "--old-users": dict(required=True, help="the single user file to take over"),
    "--old-staging": dict(
        required=True, help="folder of snapshots that served as a text table"
    ),
    "--old-history-header": dict(
        action="store_true", help="--old-history begins with a header"
    ),
    "--old-users-header": dict(
        action="store_true", help="--old-users begins with a header"
    ),
    "--ledger": dict(required=True, help="folder of the ledger of erased accounts"),
    "--table": dict(
        required=True, help="catalog name of the staging table, as database.table"
    ),
    "--location": dict(required=True, help="folder of the staging table"),
    "--strict": dict(
        action="store_true", help="fail on malformed records instead of quarantining"
    ),
    "--malformed": dict(
        choices=get_args(OnMalformed),
        default="fail",
        help="what to do with a torn record of the history or the user table",
    ),
    "--stream-key": dict(
        type=int, nargs="+", default=[2], help="key positions in the history"
    ),
    "--user-key": dict(
        type=int, nargs="+", default=[0], help="key positions in the user table"
    ),
    "--feed-url": dict(required=True, help="address of the feed"),
    "--users-url": dict(
        help="address of the user service; without it, --lookups answers"
    ),
    "--headers-file": dict(
        type=Path, help="JSON object of request headers, such as credentials"
    ),
    "--rate": dict(
        type=float,
        default=RequestPolicy.requests_per_second,
        help="requests per second",
    ),
    "--burst": dict(
        type=int, default=RequestPolicy.burst, help="requests that may be sent at once"
    ),
    "--resume": dict(
        type=datetime.fromisoformat, help="UTC start of a stopped run to go on with"
    ),
    "--since": dict(
        type=datetime.fromisoformat, help="skip the runs started before this UTC time"
    ),
    "--output": dict(
        help="new folder for the whole result as Parquet; by default it is shown"
    ),
    "--target": dict(required=True, help="folder of the table or job to write"),
    "--quarantine": dict(
        required=True, help="folder for the rows that cannot be typed"
    ),
    "--dates": dict(
        type=date.fromisoformat, nargs="+", help="capture dates; by default, all"
    ),
    "--inputs": dict(
        required=True, nargs="+", help="folders in which Parquet files arrive"
    ),
    "--every": dict(help="keep running at this interval, such as '5 minutes'"),
    "job": dict(choices=_STREAMS),
    "name": dict(help="one of the names that `list` prints"),
    "folder": dict(help="folder that holds the five tables"),
}
_SERVICE_OPTIONS = "--headers-file --rate --burst"
_HISTORY_OPTIONS = "--history --history-header --malformed"
_USERS_OPTIONS = "--users --no-users-header"
_COLLECT_OPTIONS = "--pages --snapshots --history --landing"
_REFRESH_OPTIONS = f"{_USERS_OPTIONS} --lookups --users-url --resume {_SERVICE_OPTIONS}"


def _build_service(url: str, args: Arguments) -> Service:
    headers = json.loads(args.headers_file.read_text()) if args.headers_file else {}
    return Service(HttpGet(url, headers), RequestPolicy(args.rate, args.burst))


def _resolve_run_start(args: Arguments) -> datetime:
    started_at = args.resume or utc_now().replace(microsecond=0)
    print(f"run started at {started_at.isoformat()}")
    return started_at


def _build_lookup_source(spark: SparkSession, args: Arguments) -> LookupSource:
    lookups_table = Table(spark, args.lookups, schemas.USER_LOOKUP_SCHEMA)
    if not args.users_url:
        return stored_lookup_source(lookups_table.read())
    return live_lookup_source(
        _build_service(args.users_url, args), lookups_table, _resolve_run_start(args)
    )


def _read_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    pages_df = Table(spark, args.pages, schemas.FEED_PAGE_SCHEMA).read()
    return (
        pages_df.filter(pages_df.run_started_at >= time_literal(args.since))
        if args.since
        else pages_df
    )


def _history_header(args: Arguments) -> Header:
    return schemas.SNAPSHOT_HEADER if args.history_header else None


def _users_header(args: Arguments) -> Header:
    return None if args.no_users_header else schemas.USER_HEADER


def _open_history_table(spark: SparkSession, args: Arguments) -> Table:
    tsv_options = dict(header=_history_header(args), malformed=args.malformed)
    return TsvTable(spark, args.history, schemas.OBSERVATION_SCHEMA, **tsv_options)


def _users(spark: SparkSession, args: Arguments) -> Table:
    tsv_options = dict(header=_users_header(args), malformed=args.malformed)
    return TsvTable(spark, args.users, schemas.PROFILE_SCHEMA, **tsv_options)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _scan(spark: SparkSession, args: Arguments) -> None:
    """Page through the live feed and store every response."""
    run_df = from_rows(
        spark,
        [(_resolve_run_start(args),)],
        schemas.struct(run_started_at=schemas.TIME),
    )
    pages_table = Table(spark, args.pages, schemas.FEED_PAGE_SCHEMA)
    print(
        f"{scan_feed(run_df, _build_service(args.feed_url, args), pages_table)} requests"
    )


def _run_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Run the hourly job: scan the live feed, then collect and publish that run."""
    args.since = args.resume = args.resume or utc_now().replace(microsecond=0)
    _scan(spark, args)
    _run_collect(spark, args)


def _run_resume(spark: SparkSession, args: Arguments) -> None:
    """List the incomplete runs and resume the broken ones."""
    incomplete_runs_df = collector.write_resume_list(
        _read_pages(spark, args), args.target
    )
    pages_table = Table(spark, args.pages, schemas.FEED_PAGE_SCHEMA)
    print(
        f"{resume_runs(incomplete_runs_df, _build_service(args.feed_url, args), pages_table)} requests"
    )


def _run_collect(spark: SparkSession, args: Arguments) -> None:
    """Write snapshots and history for the complete runs, and publish them."""
    print(
        collector.collect(
            _read_pages(spark, args), args.snapshots, args.history, args.landing
        )
    )


def _run_inventory(spark: SparkSession, args: Arguments) -> None:
    """List the landing folder and tell whether a load is needed."""
    listing = list_folder(spark, args.landing)
    print(
        "a load is needed"
        if landing_checks.has_loadable_files(listing)
        else "nothing to load"
    )
    _write_or_show(landing_checks.inventory(listing), args)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Move snapshots from the landing folder into the staging table."""
    staging_table = loader.StagingTable(spark, args.table, args.location)
    report = loader.load(args.landing, staging_table, args.strict)
    print("nothing to load" if report.skipped else report.counts)
    staging_table.preview().show()


def _run_watch(spark: SparkSession, args: Arguments) -> None:
    """Load snapshots as they arrive and record each one in the ledger."""
    job = LandingLoad(
        args.landing, loader.StagingTable(spark, args.table, args.location), args.target
    )
    if args.every:
        job.watch(args.every).awaitTermination()
    else:
        job.sweep()
    _write_or_show(job.result(), args)


def _run_missing(spark: SparkSession, args: Arguments) -> None:
    """List the history keys that are missing from the user table."""
    result = reconcile_files(
        spark,
        args.history,
        args.users,
        args.stream_key,
        args.user_key,
        stream_header=_history_header(args),
        user_header=_users_header(args),
        malformed=args.malformed,
    )
    print(result)
    _write_or_show(result.missing, args)


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Append profiles for streamers that are missing from the user table."""
    print(
        refresh(
            _open_history_table(spark, args).read(),
            _users(spark, args),
            _build_lookup_source(spark, args),
        )
    )


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Run the collect, load and refresh steps as one pipeline."""
    report = ingest(
        _read_pages(spark, args),
        _build_lookup_source(spark, args),
        snapshots=args.snapshots,
        history=args.history,
        landing=args.landing,
        staging=loader.StagingTable(spark, args.table, args.location),
        users=_users(spark, args),
    )
    print(report)


def _run_repair(spark: SparkSession, args: Arguments) -> None:
    """Backfill missing history records from the landing folder."""
    print(
        f"{history.repair(_open_history_table(spark, args), args.landing).count()} rows appended"
    )


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Write the deduplicated history, partitioned by capture date."""
    print(
        f"{history.compact(_open_history_table(spark, args).read(), args.target).count()} distinct rows"
    )


def _run_promote(spark: SparkSession, args: Arguments) -> None:
    """Write the valid history rows to a typed table, partitioned by capture date."""
    typed_df = history.promote(
        _open_history_table(spark, args).read(),
        args.target,
        args.quarantine,
        args.dates,
    )
    print(f"{typed_df.count()} typed rows")


def _run_adopt(spark: SparkSession, args: Arguments) -> None:
    """Migrate a legacy history file, user file and text staging folder."""
    legacy_paths = args.old_history, args.old_users, args.old_staging
    report = adoption.adopt(
        adoption.LegacyInstallation(
            *legacy_paths, args.old_history_header, args.old_users_header
        ),
        TsvTable(spark, args.history, schemas.OBSERVATION_SCHEMA, header=None),
        TsvTable(spark, args.users, schemas.PROFILE_SCHEMA, header=_users_header(args)),
        loader.StagingTable(spark, args.table, args.location),
    )
    print(report)


def _run_damage(spark: SparkSession, args: Arguments) -> None:
    """Report per-snapshot parsing errors caused by a text table that ignores quotes and headers."""
    _write_or_show(measure_parsing_errors(spark, args.old_staging), args)


def _run_erase(spark: SparkSession, args: Arguments) -> None:
    """Delete closed accounts from the history and the user table, and record them in a ledger."""
    lookups_df = Table(spark, args.lookups, schemas.USER_LOOKUP_SCHEMA).read()
    print(
        erasure.erase(
            _open_history_table(spark, args),
            _users(spark, args),
            lookups_df,
            args.ledger,
        )
    )
    _write_or_show(erasure.read_ledger(spark, args.ledger), args)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    job_class, input_schemas = _STREAMS[args.job]
    if len(args.inputs) != len(input_schemas):
        raise SystemExit(f"{args.job} reads {len(input_schemas)} input folder(s)")
    job = job_class(spark, args.target)
    streams = [
        read_parquet_stream(spark, folder, schema)
        for folder, schema in zip(args.inputs, input_schemas)
    ]
    job.start(*streams, every=args.every).awaitTermination()
    _write_or_show(job.result(), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a folder of tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.folder), args)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "scan": (_scan, f"--feed-url --pages --resume {_SERVICE_OPTIONS}"),
    "resume": (_run_resume, f"--feed-url --pages --since --target {_SERVICE_OPTIONS}"),
    "collect": (_run_collect, f"{_COLLECT_OPTIONS} --since"),
    "snapshot": (
        _run_snapshot,
        f"--feed-url {_COLLECT_OPTIONS} --resume {_SERVICE_OPTIONS}",
    ),
    "inventory": (_run_inventory, "--landing --output"),
    "load": (_load, "--landing --table --location --strict"),
    "watch": (_run_watch, "--landing --table --location --target --every --output"),
    "missing": (
        _run_missing,
        f"{_HISTORY_OPTIONS} {_USERS_OPTIONS} --stream-key --user-key --output",
    ),
    "refresh": (_run_refresh, f"{_HISTORY_OPTIONS} {_REFRESH_OPTIONS}"),
    "ingest": (
        _run_ingest,
        f"{_COLLECT_OPTIONS} --since --table --location --malformed {_REFRESH_OPTIONS}",
    ),
    "repair": (_run_repair, f"{_HISTORY_OPTIONS} --landing"),
    "compact": (_run_compact, f"{_HISTORY_OPTIONS} --target"),
    "promote": (_run_promote, f"{_HISTORY_OPTIONS} --target --quarantine --dates"),
    "adopt": (
        _run_adopt,
        "--old-history --old-history-header --old-users --old-users-header --old-staging"
        f" --history {_USERS_OPTIONS} --table --location",
    ),
    "damage": (_run_damage, "--old-staging --output"),
    "erase": (
        _run_erase,
        f"{_HISTORY_OPTIONS} {_USERS_OPTIONS} --lookups --ledger --output",
    ),
    "stream": (_run_stream, "job --inputs --target --every --output"),
    "query": (_run_query, "name folder --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtally")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return
    if args.command == "query" and args.name not in get_all_queries():
        parser.error(f"there is no query {args.name!r}")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName(f"airtally {args.command}")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
    args.run(builder.getOrCreate(), args)
