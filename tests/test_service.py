"""Tests for feed and user service requests. No test opens a network connection."""

import io
import json
import math
import time
from datetime import timedelta
from urllib import error, parse, response

import pytest
from pyspark import TaskContext

from airtally import replay
from airtally.plans import feed
from airtally.plans.feed_scan import scan_feed, read_stored_pages
from airtally.plans.profile_requests import (
    audit_quota,
    summarize_request_outcomes,
    build_request_plan,
    request_profiles,
)
from airtally.schemas import FEED_PAGE_SCHEMA, USER_LOOKUP_SCHEMA, text_struct
from airtally.sources.frames import from_rows
from airtally.sources.service import (
    HttpGet,
    KeepAliveOpener,
    RateLimitedClient,
    RequestPolicy,
    Request,
    Response,
    Service,
)
from airtally.sources.tables import Table
from tests.builders import (
    RUN_STARTED_AT,
    Stop,
    to_multiset,
    column,
    read_all_files,
    make_df,
    item,
    lookup,
    page,
    plan_text,
    fail_nth_rename,
    to_tuples,
)

# Dummy token for tests; not a real credential.
TOKEN = "Bearer not-a-real-token"


class FakeClock:
    now = 0.0

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def make_lane(handler, policy=RequestPolicy(), lanes=1, idle_seconds=math.inf):
    clock, sent_at = FakeClock(), []

    def send(request):
        sent_at.append(clock.now)
        return handler(request)

    return (
        RateLimitedClient(send, policy, lanes, idle_seconds, clock, clock.sleep),
        sent_at,
    )


def respects_rate_limit(timestamps, policy, slack=1e-6):
    timestamps, rate = sorted(timestamps), policy.requests_per_second
    return all(
        last - first + 1 <= policy.burst + rate * (timestamps[last] - start) + slack
        for first, start in enumerate(timestamps)
        for last in range(first, len(timestamps))
    )


def ids(spark, values):
    return from_rows(spark, [(str(value),) for value in values], text_struct(["id"]))


def test_client_throttles_after_exhausting_burst():
    client, sent_at = make_lane(lambda _: Response(200, "{}"))
    for _ in range(40):
        client.ask({})
    assert sent_at == pytest.approx([0] * 30 + [n / 10 for n in range(1, 11)], abs=1e-9)


@pytest.mark.parametrize("lanes", [2, 7, 30])
def test_parallel_clients_respect_shared_rate_limit(lanes):
    client, sent_at = make_lane(lambda _: Response(200, "{}"), lanes=lanes)
    for _ in range(20):
        client.ask({})
    assert respects_rate_limit(sent_at * lanes, RequestPolicy())


def test_restarted_client_has_no_burst_capacity():
    client, sent_at = make_lane(lambda _: Response(200, "{}"), idle_seconds=0)
    for _ in range(3):
        client.ask({})
    assert sent_at == pytest.approx([0.1, 0.2, 0.3])


def test_client_starts_with_burst_capacity_accrued_while_idle():
    client, sent_at = make_lane(lambda _: Response(200, "{}"), idle_seconds=0.5)
    for _ in range(7):
        client.ask({})
    assert sent_at == pytest.approx([0] * 5 + [0.1, 0.2], abs=1e-9)


def test_reuses_connection_and_reconnects_after_reset(monkeypatch):
    monkeypatch.setattr("urllib.request.getproxies", dict)
    connections = []

    class FakeConnection(list):
        def __init__(self, host, timeout):
            connections.append(self)

        def request(self, method, target, headers):
            if len(self) == 2:
                raise ConnectionResetError
            self.append((target, headers["Authorization"]))

        def getresponse(self):
            return response.addinfourl(io.BytesIO(b"{}"), {}, "", 200)

        def close(self):
            self.append("closed")

    opener = KeepAliveOpener({"https": FakeConnection})
    client = HttpGet(
        "https://api.example/users", {"Authorization": TOKEN}, opener=opener
    )
    assert [client(Request({"id": n})) for n in range(3)] == [(200, "{}")] * 3
    first, second, third = ((f"/users?id={n}", TOKEN) for n in range(3))
    assert connections == [[first, second, "closed"], [third]]


def test_consecutive_calls_share_burst_capacity(spark, tmp_path):
    policy = RequestPolicy(requests_per_second=1, burst=8)
    service = Service(lambda _: Response(200, "{}"), policy)
    table = Table(spark, tmp_path / "responses", USER_LOOKUP_SCHEMA)
    for call in range(2):
        request_profiles(
            ids(spark, range(8 * call, 8 * call + 8)), service, table, RUN_STARTED_AT
        )
    assert to_tuples(
        audit_quota(table.read(), policy).select("requests", "over_quota")
    ) == [(16, 0)]


def test_retries_failures_with_backoff_but_not_empty_results():
    client, sent_at = make_lane(lambda _: Response(503, "{}"))
    assert [attempt.envelope for attempt in client.ask({})] == [None] * 3
    assert sent_at == [0, 1, 3]
    client, _ = make_lane(
        lambda request: Response(200, ["{", '{"data": []}'][request.attempt - 1])
    )
    assert [attempt.envelope for attempt in client.ask({})] == [None, {"data": []}]


def test_http_requests_are_url_encoded_and_include_headers():
    def opener(request, timeout):
        echo = f"{request.full_url} {request.unredirected_hdrs['Authorization']}"
        return response.addinfourl(io.BytesIO(echo.encode()), {}, request.full_url, 200)

    client = HttpGet(
        "https://api.example/users", {"Authorization": TOKEN}, opener=opener
    )
    assert client(Request({"id": "a &é"})) == (
        200,
        f"{client.url}?id=a+%26%C3%A9 {TOKEN}",
    )
    assert TOKEN not in repr(Service(client))


@pytest.mark.parametrize(
    "failure, expected",
    [
        (
            error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_errors_are_returned_as_responses(failure, expected):
    def opener(request, timeout):
        raise failure

    assert HttpGet("https://api.example/users", opener=opener)(Request({})) == expected


def test_job_shares_rate_limit_and_does_not_store_credentials(spark, tmp_path):
    request_log = tmp_path / "sent"

    def opener(request, timeout):
        with request_log.open("a") as log_file:
            log_file.write(f"{time.time()}\n")
        (requested_id,) = parse.parse_qs(parse.urlsplit(request.full_url).query)["id"]
        body = json.dumps({"data": [{"login": requested_id}]})
        return response.addinfourl(io.BytesIO(body.encode()), {}, request.full_url, 200)

    policy = RequestPolicy(requests_per_second=40, burst=8)
    client = HttpGet(
        "https://api.example/users", {"Authorization": TOKEN}, opener=opener
    )
    table = Table(spark, tmp_path / "responses", USER_LOOKUP_SCHEMA)
    responses_df = request_profiles(
        ids(spark, range(80)), Service(client, policy), table, None, 1
    )
    assert to_multiset(summarize_request_outcomes(responses_df)) == {
        (str(n), 1, "hit", str(n)): 1 for n in range(80)
    }
    assert TOKEN not in repr(to_tuples(responses_df))
    sent_at = [float(line) for line in request_log.read_text().split()]
    assert len(sent_at) == 80
    # The slack allows for the delay between the rate limiter releasing a request and its log entry.
    assert respects_rate_limit(sent_at, policy, slack=2)


def test_resumed_lookup_run_skips_stored_requests(spark, tmp_path, monkeypatch):
    service = Service(
        lambda _: Response(200, "{}"), RequestPolicy(requests_per_second=1000)
    )
    table = Table(spark, tmp_path / "responses", USER_LOOKUP_SCHEMA)
    fail_nth_rename(monkeypatch, 2)
    with pytest.raises(Stop):
        request_profiles(
            ids(spark, range(30)), service, table, RUN_STARTED_AT, seconds_per_wave=0.01
        )
    assert 0 < table.read().count() < 30
    responses_df = request_profiles(
        ids(spark, range(30)), service, table, RUN_STARTED_AT
    )
    assert column(responses_df, "requested_id") == sorted(map(str, range(30)))


def test_task_retry_stores_each_response_once(spark, tmp_path):
    def send(request):
        if request.params["id"] == "900" and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")
        return Response(200, "{}")

    service = Service(send, RequestPolicy(requests_per_second=1e6, burst=1))
    table = Table(spark, tmp_path / "responses", USER_LOOKUP_SCHEMA)
    responses_df = request_profiles(ids(spark, range(1000)), service, table)
    assert column(responses_df, "requested_id") == sorted(map(str, range(1000)))


def test_audit_detects_requests_over_quota(spark):
    def timestamp_at(seconds):
        return RUN_STARTED_AT + timedelta(seconds=seconds)

    # Exhaust the burst, send two requests at the allowed rate, then send one too early.
    offsets = [0] * 30 + [0.1, 0.2, 0.25] + [100] * 30
    lookups_df = make_df(
        spark,
        "user_lookups",
        [lookup("1", at=timestamp_at(seconds)) for seconds in offsets],
    )
    assert to_tuples(audit_quota(lookups_df.union(lookups_df)).drop("run_id")) == [
        (63, 30.5, 1, timestamp_at(0.25))
    ]


def test_request_plan_numbers_and_schedules_every_id(spark):
    edge_cases = {"": "", "a b": "a+b", "é~&": "%C3%A9%7E%26", ".-*_": ".-*_"}
    encoded = edge_cases | {str(n): str(n) for n in range(3000)}
    plan = to_tuples(
        build_request_plan(ids(spark, encoded), "https://api.example/users")
    )
    assert {
        row[0]: row[1].removeprefix("https://api.example/users?id=") for row in plan
    } == encoded
    assert sorted(row[2:] for row in plan) == [
        (number, 100 * max(0, number - 30)) for number in range(1, len(encoded) + 1)
    ]


class TestFeedScan:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        return Table(spark, tmp_path / "pages", FEED_PAGE_SCHEMA)

    @pytest.fixture
    def scan(self, spark, stored):
        def run_scan(recorded_pages, pages_per_pass=100):
            recorded_pages = make_df(spark, "feed_pages", recorded_pages)
            service = replay.replay_feed_service(
                recorded_pages, pages_per_pass=pages_per_pass
            )
            runs_df = recorded_pages.select("run_started_at")
            return scan_feed(runs_df, service, stored, pages_per_pass=pages_per_pass)

        return run_scan

    @staticmethod
    def states(pages_table):
        runs_df = feed.compute_run_states(feed.read_links(pages_table.read()))
        return to_tuples(
            runs_df.orderBy("run_id").select("run_state", "page_count", "requests")
        )

    def test_requests_full_pages_with_pagination_cursor(self, spark, stored):
        def send(request):
            cursor = None if "after" in request.params else "next"
            return Response(
                200, json.dumps({"pagination": {"cursor": cursor}, **request.params})
            )

        runs_df = make_df(spark, "feed_pages", [page("", "")]).select("run_started_at")
        scan_feed(runs_df, Service(send), stored)
        bodies = map(json.loads, column(stored.read(), "body"))
        request_params = [(body["first"], body.get("after")) for body in bodies]
        assert request_params == [(100, None), (100, "next")]

    def test_resumes_broken_run_and_skips_completed_run(self, scan, stored, tmp_path):
        first_page = page("", "a", [item("1")])
        assert scan([first_page, page("a", None, status=500)]) == 4
        assert self.states(stored) == [("broken", 1, 4)]
        assert scan([first_page, page("a", "b"), page("b", None)]) == 2
        assert self.states(stored) == [("complete", 3, 6)]
        files_before = read_all_files(tmp_path)
        assert scan([first_page]) == 0
        assert read_all_files(tmp_path) == files_before

    @pytest.mark.parametrize(
        "pages_per_pass, passes", [(1, 5), (2, 3), (3, 2), (500, 1)]
    )
    def test_run_states_are_independent_of_pages_per_pass(
        self, scan, stored, pages_per_pass, passes
    ):
        cursors = ["", "a", "b", "c", "d"]
        looping_run = RUN_STARTED_AT + timedelta(hours=1)
        failing_run = RUN_STARTED_AT + timedelta(hours=2)
        scan(
            [
                *[page(*link) for link in zip(cursors, [*cursors[1:], None])],
                *[
                    page(*link, run=looping_run)
                    for link in zip(cursors, ["a", "b", "c", "a"])
                ],
                page("", "a", run=failing_run),
            ],
            pages_per_pass,
        )
        assert self.states(stored) == [
            ("complete", 5, 5),
            ("looped", 4, 4),
            ("broken", 1, 4),
        ]
        assert len(stored.numbers()) == passes

    def test_cursor_cycle_spanning_passes_is_fetched_once(self, scan, stored):
        cursors = ["", *map(str, range(1, 501)), "1"]
        assert scan([page(*link) for link in zip(cursors, cursors[1:])], 500) == 501
        assert to_multiset(stored.read().select("http_status")) == {(200,): 501}

    def test_resumed_run_stops_at_previously_visited_cursor(
        self, scan, stored, configure
    ):
        initial_pages = [page("", "a"), page("a", "b")]
        scan(initial_pages)
        assert scan([*initial_pages, page("b", "a")]) == 1
        assert self.states(stored) == [("looped", 3, 6)]
        configure("spark.sql.maxMetadataStringLength", 2000)
        query_plan = plan_text(
            read_stored_pages(stored, "20240310023000", "20240310023000")
        )
        assert (
            "GreaterThanOrEqual(run_started_at"
            in query_plan.partition("PushedFilters")[2]
        )

    def test_single_run_uses_full_quota(self, spark, stored):
        def send(request):
            page_number = int(request.params.get("after", 0)) + 1
            cursor = str(page_number) if page_number < 25 else None
            return Response(200, json.dumps({"pagination": {"cursor": cursor}}))

        runs_df = make_df(spark, "feed_pages", [page("", "")]).select("run_started_at")
        assert scan_feed(runs_df, Service(send), stored) == 25
        fetch_times = column(stored.read(), "fetched_at")
        assert fetch_times[-1] - fetch_times[0] < timedelta(seconds=1)
