"""Parse the JSON response envelopes returned by the feed and the user service."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from airtally.functions.text import empty_to_null
from airtally.schemas import TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def decode(responses_df: DataFrame, element_type: DataType) -> DataFrame:
    """Replace `body` with the columns below, parsing each element of `data` as `element_type`.

    - `is_good`: true if the status is 200 and the body is a single complete JSON object.
    - `data`: the parsed elements; null if the request failed or the body has no `data`.
    - `item_count`: the number of elements, or 0 if `data` is null.
    - `next_cursor`: the pagination cursor; null if the request failed or this is the last page.
    """
    envelope_schema = struct(
        data=ArrayType(element_type), pagination=struct(cursor=TEXT), last=TEXT
    )
    # `from_json` ignores trailing content after the first value. Wrap the body in an array that ends
    # with a random sentinel, so trailing content either fails to parse or displaces the sentinel.
    sentinel = uuid.uuid4().hex
    wrapped_body = F.concat(
        F.lit('{"parts":['), "body", F.lit(f',{{"last":"{sentinel}"}}]}}')
    )
    parsed = F.from_json(
        wrapped_body,
        struct(parts=ArrayType(envelope_schema), flawed=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    # The corrupt record column `flawed` is set for both syntax errors and type mismatches. Only
    # those few bodies are parsed again, to distinguish the two cases.
    is_valid = F.expr(
        f"""(http_status = 200 AND size(parts) = 2 AND get(parts, 0) IS NOT NULL
             AND get(parts, 1).last = '{sentinel}'
             AND (flawed IS NULL OR try_parse_json(body) IS NOT NULL)) IS TRUE"""
    )
    envelope = F.when(F.col("is_good"), F.get("parts", 0))
    return (
        # Use a generator so the JSON is parsed once, however many filters and columns reference it.
        responses_df.select("*", F.inline(F.array(parsed)))
        .withColumn("is_good", is_valid)
        .select(
            *[name for name in responses_df.columns if name != "body"],
            "is_good",
            envelope["data"].alias("data"),
            F.coalesce(F.array_size(envelope["data"]), F.lit(0)).alias("item_count"),
            empty_to_null(envelope["pagination"]["cursor"]).alias("next_cursor"),
        )
    )
