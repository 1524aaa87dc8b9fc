from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airtally.functions import times
from airtally.plans import feed
from airtally.schemas import TEXT, TIME, struct
from airtally.sources.frames import from_rows
from airtally.sources.service import Response
from tests.builders import RUN_STARTED_AT, make_df, item, page, to_tuples


def evaluate(spark, column_fn, values, data_type=TEXT):
    df = from_rows(spark, zip(values), struct(value=data_type))
    return [result for (result,) in to_tuples(df.select(column_fn(F.col("value"))))]


def test_parse_capture_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_values = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01T10:00:00",
        "2024-3-01 10:00:00",
        " 2024-03-01 10:00:00",
        "2024-03-01 10:00:00\n",
        "2024-03-01 10:00:00.5",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    parsed = evaluate(
        spark, times.parse_capture_time, ["2024-03-10 02:30:00", *invalid_values]
    )
    assert parsed == [RUN_STARTED_AT] + [None] * len(invalid_values)


def test_parses_service_times_and_run_ids(spark):
    service_times = [
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00+00:00",
    ]
    assert evaluate(spark, times.parse_service_time, service_times) == [
        RUN_STARTED_AT,
        None,
        None,
    ]
    run_ids = ["20240310023000", "20241310023000", "2024-03-10 02:30:00"]
    assert evaluate(spark, times.parse_run_id, run_ids) == [RUN_STARTED_AT, None, None]


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    timestamps = [RUN_STARTED_AT.replace(microsecond=999_999)]
    assert evaluate(spark, times.format_capture_time, timestamps, TIME) == [
        "2024-03-10 02:30:00"
    ]
    assert evaluate(spark, times.format_run_id, timestamps, TIME) == ["20240310023000"]
    assert evaluate(spark, times.hour_start, timestamps, TIME) == [
        datetime(2024, 3, 10, 2)
    ]


# Maps each response body to its expected validity. The malformed bodies are synthetic.
BODIES = {
    '{"data":[{"id":"1"}]},{"last":true}]} junk': False,
    "{}": True,
    '{"last": "page"}': True,
    ' {"data": []}\n': True,
    '{"data": [{"viewer_count": "many"}], "pagination": []}': True,
    '{"data": [{"title": "\\ud83c\\udfae"}]}': True,
    None: False,
    "": False,
    "null": False,
    "5": False,
    "[{}]": False,
    "{} x": False,
    "{}{}": False,
    "{}}": False,
    '{},"more":1': False,
    "{},{}": False,
    "{}]}": False,
    '{"data": []': False,
    '{"data": [],}': False,
    "{'data': []}": False,
    '{"data": [{"viewer_count": NaN}]}': False,
    '{"data": [{"title": "raw\ttab"}]}': False,
    '{"data": [{"other": "bad \\q escape"}]}': False,
}


def test_spark_and_python_parsers_agree_on_response_validity(spark):
    pages_df = make_df(
        spark, "feed_pages", [page("", None, body=body) for body in BODIES]
    )
    decoded_df = feed.decode_pages(pages_df, ["streamer_title", "viewer_count"]).select(
        "is_good"
    )
    assert (
        dict(zip(BODIES, (is_valid for (is_valid,) in to_tuples(decoded_df)))) == BODIES
    )
    assert {
        body: Response(200, body).envelope() is not None for body in BODIES
    } == BODIES


@pytest.mark.parametrize(
    "sent, stored",
    [
        ({"is_mature": True, "viewer_count": 0}, ("s", "True", "0")),
        ({"is_mature": False, "viewer_count": 10**12}, ("s", "False", "1000000000000")),
        ({"is_mature": None, "viewer_count": None}, ("s", "", "")),
        ({"is_mature": "yes", "viewer_count": 7}, ("s", "", "7")),
    ],
)
def test_flatten_casts_item_fields_to_strings(spark, sent, stored):
    flattened_df = feed.flatten(
        make_df(spark, "feed_pages", [page("", None, [item("s", **sent)])])
    )
    assert to_tuples(flattened_df.select("stream_id", "maturity", "viewer_count")) == [
        stored
    ]
