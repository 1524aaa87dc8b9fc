"""Reports on feed responses and collector runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from airtally.functions.responses import decode
from airtally.functions.times import seconds_between
from airtally.plans import feed
from airtally.schemas import ITEM_FIELDS, TEXT
from airtally.scratch import checkpoint


def rate_per_second(count_col: str, seconds_col: str) -> Column:
    """Return the count per second, or null if the elapsed time is not positive."""
    return F.when(F.col(seconds_col) > 0, F.col(count_col) / F.col(seconds_col))


def get_page_status(pages: DataFrame) -> DataFrame:
    """Classify the outcome of each response and flag whether it has a next page."""
    outcome = F.expr("""CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status != 200 THEN 'http_error'
                WHEN NOT is_good THEN 'bad_body'
                WHEN data IS NULL THEN 'no_data'
                WHEN item_count = 0 THEN 'empty'
                ELSE 'items' END""")
    return feed.decode_pages(pages).select(
        "fetch_id",
        outcome.alias("outcome"),
        "item_count",
        "next_cursor",
        F.col("next_cursor").isNotNull().alias("has_next"),
    )


def compute_run_metrics(pages: DataFrame) -> DataFrame:
    """Compute each run's requests, failures, rows and throughput, timed from start to last response."""
    runs = feed.compute_run_states(feed.read_links(pages))
    elapsed = seconds_between(F.col("run_started_at"), F.col("last_fetched_at")).cast(
        "double"
    )
    return runs.withColumn("elapsed_seconds", elapsed).select(
        "run_id",
        "requests",
        "failures",
        F.col("item_count").alias("rows_saved"),
        "elapsed_seconds",
        rate_per_second("item_count", "elapsed_seconds").alias("rows_per_second"),
        (F.col("run_state") == "complete").alias("is_complete"),
    )


def compute_page_positions(pages: DataFrame) -> DataFrame:
    """Return each successful response's position on its run's chain, or the reason it has none.

    It is `superseded` if its cursor has an earlier successful response, or an `orphan` if the chain
    never reaches its cursor.
    """
    links = feed.read_links(pages).filter("is_good")
    response_keys = ["run_id", "fetch_id"]
    first_responses = feed.first_answers(links).select(*response_keys, "cursor")
    chain_pages = feed.build_page_chain(links).select(*response_keys, "page_no")
    combined = (
        links.select(response_keys)
        .unionByName(first_responses, allowMissingColumns=True)
        .unionByName(chain_pages, allowMissingColumns=True)
    )
    page_role = F.expr("""CASE WHEN count(page_no) > 0 THEN 'chain'
                WHEN count(cursor) > 0 THEN 'orphan'
                ELSE 'superseded' END""")
    return combined.groupBy("fetch_id", "run_id").agg(
        page_role.alias("page_role"), F.max("page_no").alias("page_no")
    )


def find_duplicate_broadcasts(pages: DataFrame) -> DataFrame:
    """Find broadcasts collected more than once in a run because the feed shifted during pagination."""
    decoded = checkpoint(feed.decode_pages(pages).filter("is_good"))
    chain_pages = decoded.select(feed.run_id(), "fetch_id", "data.id").join(
        feed.build_page_chain(feed.page_links(decoded)), ["run_id", "fetch_id"], "semi"
    )
    return (
        chain_pages.select("run_id", "fetch_id", F.explode("id").alias("stream_id"))
        .filter("stream_id != ''")
        .groupBy("run_id", "stream_id")
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct("fetch_id").alias("page_count"),
        )
        .filter("sightings >= 2")
    )


def compute_schema_drift(pages: DataFrame) -> DataFrame:
    """Count, per date and field, the items in which the field is populated, null or absent."""
    expected_fields = [field.name for field in ITEM_FIELDS.values()]
    items = decode(pages, MapType(TEXT, TEXT)).select(
        F.to_date("fetched_at").alias("fetch_date"), F.explode("data").alias("item")
    )
    # Items have few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        items.filter("item IS NOT NULL")
        .groupBy(
            "fetch_date",
            F.map_keys("item").alias("sent"),
            F.map_keys(F.map_filter("item", lambda _, value: value.isNull())).alias(
                "nulls"
            ),
        )
        .agg(F.count("*").alias("items"))
    )
    field_counts = (
        schema_counts.withColumn(
            "field_name", F.explode(F.array_union("sent", F.lit(expected_fields)))
        )
        .groupBy("fetch_date", "field_name")
        .agg(
            F.sum("items").alias("listed"),
            F.expr("sum(IF(array_contains(sent, field_name), items, 0))").alias(
                "items_sent"
            ),
            F.expr("sum(IF(array_contains(nulls, field_name), items, 0))").alias(
                "items_null"
            ),
        )
    )
    # Expected fields are listed for every item, so max(listed) is the total item count for the date.
    return field_counts.select(
        "fetch_date",
        "field_name",
        F.col("field_name").isin(expected_fields).alias("is_expected"),
        F.expr("items_sent - items_null").alias("items_with_value"),
        "items_null",
        F.expr("max(listed) OVER (PARTITION BY fetch_date) - items_sent").alias(
            "items_absent"
        ),
    )
