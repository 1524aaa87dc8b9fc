"""Readers for the five tables in a deployment's dataset, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import schemas


def _read(
    spark: SparkSession, folder: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table_name}.parquet")


def stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw observations: one row per live broadcast and capture time, all as strings."""
    return _read(spark, folder, "stream_history", schemas.OBSERVATION_SCHEMA)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the copy of the landing directory: each file's name, arrival time and contents."""
    return _read(spark, folder, "landing_files", schemas.LANDED_FILE_SCHEMA)


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all recorded feed responses, including failures."""
    return _read(spark, folder, "feed_pages", schemas.FEED_PAGE_SCHEMA)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the append-only user table."""
    return _read(spark, folder, "user_profiles", schemas.PROFILE_SCHEMA)


def user_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Read all recorded user service responses, including failures."""
    return _read(spark, folder, "user_lookups", schemas.USER_LOOKUP_SCHEMA)
