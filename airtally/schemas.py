"""Explicit schemas for every table and payload. The library never uses schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()

# Join key from an observation to its profile.
STREAMER_ID_COLUMN = "streamer_user_id"


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_struct(names: Iterable[str]) -> StructType:
    return struct(**dict.fromkeys(names, TEXT))


# Observation columns in file order, mapped to their names in the snapshot header.
HEADER_NAMES = {
    "captured_at": "Timestamp",
    "stream_id": "StreamID",
    "streamer_user_id": "StreamerUserID",
    "streamer_login_name": "StreamerLoginName",
    "streamer_display_name": "StreamerDisplayName",
    "streamer_start_time": "StreamerStartTime",
    "streamer_title": "StreamerTitle",
    "game_id": "GameID",
    "game_name": "GameName",
    "stream_type": "StreamType",
    "stream_language": "StreamLanguage",
    "maturity": "Maturity",
    "thumbnail_url": "ThumbnailURL",
    "viewer_count": "ViewerCount",
}

# Source field in a feed item for each observation column. The collector sets `captured_at` itself.
ITEM_FIELDS = {
    "stream_id": StructField("id", TEXT),
    "streamer_user_id": StructField("user_id", TEXT),
    "streamer_login_name": StructField("user_login", TEXT),
    "streamer_display_name": StructField("user_name", TEXT),
    "streamer_start_time": StructField("started_at", TEXT),
    "streamer_title": StructField("title", TEXT),
    "game_id": StructField("game_id", TEXT),
    "game_name": StructField("game_name", TEXT),
    "stream_type": StructField("type", TEXT),
    "stream_language": StructField("language", TEXT),
    "maturity": StructField("is_mature", BooleanType()),
    "thumbnail_url": StructField("thumbnail_url", TEXT),
    "viewer_count": StructField("viewer_count", LongType()),
}

# Source field in a user record for each profile column. The `user_id` key is the requested id.
PROFILE_FIELDS = {
    "login": StructField("login", TEXT),
    "display_name": StructField("display_name", TEXT),
    "user_type": StructField("type", TEXT),
    "broadcaster_type": StructField("broadcaster_type", TEXT),
    "description": StructField("description", TEXT),
    "profile_image_url": StructField("profile_image_url", TEXT),
    "offline_image_url": StructField("offline_image_url", TEXT),
    "view_count": StructField("view_count", LongType()),
    "created_at": StructField("created_at", TEXT),
}

SNAPSHOT_HEADER = tuple(HEADER_NAMES.values())
USER_HEADER = ("id", *(field.name for field in PROFILE_FIELDS.values()))

OBSERVATION_SCHEMA = text_struct(HEADER_NAMES)
PROFILE_SCHEMA = text_struct(["user_id", *PROFILE_FIELDS])

LANDED_FILE_SCHEMA = struct(file_name=TEXT, landed_at=TIME, file_text=TEXT)

FEED_PAGE_SCHEMA = struct(
    fetch_id=LongType(),
    run_started_at=TIME,
    after_cursor=TEXT,
    fetched_at=TIME,
    http_status=IntegerType(),
    body=TEXT,
)

USER_LOOKUP_SCHEMA = struct(
    lookup_id=LongType(),
    run_started_at=TIME,
    requested_id=TEXT,
    fetched_at=TIME,
    http_status=IntegerType(),
    body=TEXT,
)
