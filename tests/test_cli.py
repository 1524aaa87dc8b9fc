import json
import uuid
from datetime import timedelta

import pytest

from airtally import cli
from airtally.sources.service import Response
from tests.builders import (
    RUN_STARTED_AT,
    land_snapshot,
    lookup,
    observation,
    page,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(command_line):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def services(monkeypatch, tmp_path):
    """Stub the HTTP client and write a headers file containing a fake token."""
    (tmp_path / "headers.json").write_text(
        '{"Authorization": "Bearer not-a-real-token"}'
    )

    def make_fake_client(url, headers):
        assert "Authorization" in headers
        record = {"id": "s", "user_id": "7"} if url == "feed" else {"login": "seven"}
        return lambda request: Response(200, json.dumps({"data": [record]}))

    monkeypatch.setattr(cli, "HttpGet", make_fake_client)


def test_pipeline_commands_run_end_to_end(run, services, landing):
    collect_args = (
        "--pages @pages --snapshots @snapshots --history @history --landing @landing"
    )
    staging_args = f"--table db_{uuid.uuid4().hex}.staged --location @staged"
    assert "1 requests" in run(
        "scan --feed-url feed --headers-file @headers.json --pages @pages"
    )
    assert "rows_saved=1" in run(f"collect {collect_args}")
    assert "a load is needed" in run("inventory --landing @landing")
    assert "rows=1" in run(f"load --landing @landing {staging_args}")
    assert "missing_ids=1" in run("missing --history @history --users @users")
    assert "users_saved=1" in run(
        "refresh --history @history --users @users --lookups @lookups"
        " --users-url users --headers-file @headers.json"
    )
    assert "missing_ids=0" in run("missing --history @history --users @users")
    land_snapshot(landing, "late.tsv", observation(streamer="8"))
    assert "1 rows appended" in run("repair --history @history --landing @landing")
    assert "seen_ids=2" in run(
        f"ingest {collect_args} {staging_args} --users @users --lookups @lookups"
    )
    assert "2 distinct rows" in run("compact --history @history --target @compact")
    assert "1 typed rows" in run(
        "promote --history @history --target @typed --quarantine @unusable --dates 2024-03-01"
    )
    assert "2024-03-01 10:00:00" in run("stream state --inputs @staged --target @state")


def test_snapshot_fetches_feed_and_publishes_to_landing(run, services, landing):
    path_args = (
        "--pages @pages --snapshots @snapshots --history @history --landing @landing"
    )
    output = run(f"snapshot --feed-url feed --headers-file @headers.json {path_args}")
    assert "1 requests" in output and "runs_published=1" in output
    assert len(list(landing.iterdir())) == 1


def test_headers_are_optional_and_refresh_rejects_single_user_file(run, tmp_path):
    land_snapshot(tmp_path, "history.tsv", observation(streamer="7"))
    (tmp_path / "users.tsv").write_bytes(b"7" + b"\t" * 9 + b"\r\n")
    file_args = (
        "--history @history.tsv --history-header --users @users.tsv --no-users-header"
    )
    assert "known_ids=1, seen_ids=1, missing_ids=0" in run(f"missing {file_args}")
    with pytest.raises(NotADirectoryError, match="move it into a folder"):
        run(f"refresh {file_args} --lookups @lookups")


def test_migrates_flat_files_then_erases_closed_accounts(run, landing, tmp_path):
    land_snapshot(
        tmp_path, "history.tsv", observation(streamer="7"), observation(streamer="8")
    )
    land_snapshot(landing, "staged.tsv", observation(streamer="7"))
    (tmp_path / "users.tsv").write_bytes(b"7" + b"\t" * 9 + b"\r\n")
    write_table(tmp_path / "lookups.parquet", "user_lookups", [lookup("7")])
    legacy_args = (
        "--old-history @history.tsv --old-history-header --old-users @users.tsv"
    )
    staging_args = f"--old-staging @landing --table db_{uuid.uuid4().hex}.staged --location @staged"
    table_args = "--history @history --users @users"
    assert "staged.tsv" in run("damage --old-staging @landing")
    assert "history=Totals(rows=2, rejected=0)" in run(
        f"adopt {legacy_args} {staging_args} {table_args}"
    )
    output = run(f"erase {table_args} --lookups @lookups.parquet --ledger @ledger")
    assert "observations_removed=1, profiles_removed=1" in output
    run(f"adopt {legacy_args} {staging_args} {table_args}")
    assert "known_ids=0, seen_ids=1" in run(f"missing {table_args}")


def test_resumes_incomplete_runs(run, services, tmp_path):
    (tmp_path / "pages").mkdir()
    recorded_pages = [
        page("", "lost"),
        page("", None, run=RUN_STARTED_AT + timedelta(hours=1)),
    ]
    write_table(tmp_path / "pages" / "earlier.parquet", "feed_pages", recorded_pages)
    command = "resume --feed-url feed --headers-file @headers.json --pages @pages --target @list"
    assert [run(command), run(command)] == ["1 requests\n", "0 requests\n"]


def test_watch_loads_new_landing_files(spark, run, landing):
    table_name = f"db_{uuid.uuid4().hex}.staged"
    for name in ("first file.tsv", "second.tsv"):
        land_snapshot(landing, name, observation())
        output = run(
            f"watch --landing @landing --table {table_name} --location @staged --target @job"
        )
        assert name in output
    assert spark.table(table_name).count() == 2
    assert list(landing.iterdir()) == []


def test_lists_and_runs_queries_by_name(spark, run, sample, tmp_path):
    assert "capture_gaps" in run("list")
    run(f"query reconciliation_counts {sample} --output @counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 1
    with pytest.raises(SystemExit):
        run(f"query unknown {sample}")
