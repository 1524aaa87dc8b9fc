"""Flatten stored feed responses into observations and reconstruct each run's pagination chain.

A run's *chain* starts at its request with no cursor. The *page* for a cursor is the run's earliest
successful response to it, and that page's next cursor is followed in turn. A run is `complete` if
the chain ends with no next cursor, `looped` if it ends at a cursor already visited, and `broken` if
it ends at a cursor with no successful response.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.responses import decode
from airtally.functions.text import fields_as_text, null_to_empty
from airtally.functions.times import format_capture_time, format_run_id
from airtally.operators.chains import compute_chain_positions
from airtally.operators.keys import min_row_per_key
from airtally.schemas import ITEM_FIELDS
from airtally.scratch import checkpoint


def run_id() -> Column:
    return format_run_id(F.col("run_started_at")).alias("run_id")


def decode_pages(
    pages: DataFrame, columns: Sequence[str] = ("stream_id",)
) -> DataFrame:
    """Decode responses, parsing only the item fields needed for the observation `columns`."""
    return decode(pages, StructType([ITEM_FIELDS[name] for name in columns]))


def flatten(
    pages: DataFrame,
    keep: Sequence[str] = ("fetch_id",),
    columns: Sequence[str] = tuple(ITEM_FIELDS),
    outer: bool = False,
) -> DataFrame:
    """Explode successful responses into one string-typed observation per item.

    The `keep` columns and `item_no` come first. The capture time is the response's stored fetch
    time, so the result is deterministic. With `outer`, a response with no items yields one row
    with a null `item_no`.
    """
    explode_fn = F.posexplode_outer if outer else F.posexplode
    items = decode_pages(pages, columns).select(
        *keep,
        format_capture_time(F.col("fetched_at")).alias("captured_at"),
        explode_fn("data").alias("item_no", "item"),
    )
    fields = fields_as_text("item", {name: ITEM_FIELDS[name] for name in columns})
    return items.select(*keep, "item_no", "captured_at", *fields)


def page_links(decoded: DataFrame) -> DataFrame:
    """Select the pagination metadata of each decoded response, dropping its items."""
    return decoded.select(
        run_id(),
        "run_started_at",
        "fetch_id",
        "fetched_at",
        null_to_empty("after_cursor").alias("cursor"),
        "is_good",
        "item_count",
        "next_cursor",
    )


def read_links(pages: DataFrame) -> DataFrame:
    """Return the `page_links` of raw responses, checkpointed so each body is parsed only once."""
    return checkpoint(page_links(decode_pages(pages)))


def first_answers(links: DataFrame) -> DataFrame:
    """Return the earliest successful response per run and cursor, whether or not it is on the chain."""
    successful = links.filter("is_good").select(
        "run_id", "cursor", "fetched_at", "fetch_id", "item_count", "next_cursor"
    )
    return min_row_per_key(
        successful, ["run_id", "cursor"], ["fetched_at", "fetch_id"]
    ).drop("fetched_at")


def build_page_chain(links: DataFrame) -> DataFrame:
    """Return the pages on each run's chain with a 1-based `page_no`. Reads `links` more than once."""
    chain = compute_chain_positions(
        first_answers(links), "run_id", "cursor", "next_cursor"
    )
    return chain.withColumnRenamed("position", "page_no")


def compute_run_states(links: DataFrame, chain: DataFrame | None = None) -> DataFrame:
    """Return one row per run with its request counts, chain size, `run_state` and resume cursor."""
    chain = build_page_chain(links) if chain is None else chain
    request_stats = links.groupBy("run_id").agg(
        F.min("run_started_at").alias("run_started_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count("*").alias("requests"),
        F.count_if(~F.col("is_good")).alias("failures"),
    )
    # Every page except the last returns a new cursor, so a duplicate cursor indicates a cycle.
    run_state = F.expr("""CASE WHEN count(next_cursor) < count(*) THEN 'complete'
                WHEN count(DISTINCT next_cursor) < count(*) THEN 'looped'
                ELSE 'broken' END""")
    chain_stats = chain.groupBy("run_id").agg(
        run_state.alias("run_state"),
        F.count("*").alias("page_count"),
        F.sum("item_count").alias("item_count"),
        F.max_by("next_cursor", "page_no").alias("resume_cursor"),
    )
    return (
        request_stats.join(chain_stats, "run_id", "left")
        .fillna(
            {
                "run_state": "broken",
                "page_count": 0,
                "item_count": 0,
                "resume_cursor": "",
            }
        )
        .withColumn(
            "resume_cursor", F.expr("IF(run_state = 'broken', resume_cursor, NULL)")
        )
    )
