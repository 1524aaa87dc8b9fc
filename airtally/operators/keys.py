"""Set operations and deduplication on simple or composite string keys.

Keys are compared field by field as exact strings. Null is treated as '', because the two are
indistinguishable in files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_key_columns(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select the columns at the 0-based `positions`, in the order given."""
    return df.select([df.columns[position] for position in positions]).fillna("")


def distinct_keys(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    return select_key_columns(df, positions).distinct()


def compare_keys(seen_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return one row per key in either input, with `is_seen` and `is_known` flags.

    All columns form the key; they are matched by position and take their names from `seen_df`. Each
    input is scanned once, and partial aggregation removes duplicates before the only shuffle.
    """
    combined_df = (
        seen_df.selectExpr("*", "true AS is_seen", "false AS is_known")
        .union(known_df.selectExpr("*", "false", "true"))
        .fillna("")
    )
    return combined_df.groupBy(seen_df.columns).agg(
        F.max("is_seen").alias("is_seen"), F.max("is_known").alias("is_known")
    )


def missing_keys(status_df: DataFrame) -> DataFrame:
    """Return the keys in a `compare_keys` result that are seen but not known."""
    return status_df.filter("is_seen AND NOT is_known").drop("is_seen", "is_known")


def matched_keys(status_df: DataFrame) -> DataFrame:
    """Return the keys in a `compare_keys` result that are both seen and known."""
    return status_df.filter("is_seen AND is_known").drop("is_seen", "is_known")


def key_count_aggregates() -> list[Column]:
    """Return aggregates that count the known, seen and missing keys in a `compare_keys` result."""
    return [
        F.expr("count_if(is_known)").alias("known_ids"),
        F.expr("count_if(is_seen)").alias("seen_ids"),
        F.expr("count_if(is_seen AND NOT is_known)").alias("missing_ids"),
    ]


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's maximum row by `order_by`, breaking ties on other columns left to right."""
    return _select_row_per_key(df, keys, order_by, F.max)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's minimum row by `order_by`, breaking ties on other columns left to right."""
    return _select_row_per_key(df, keys, order_by, F.min)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")
