"""Skew-tolerant joins that attach one row to each fact without dropping or duplicating facts.

Keys listed by `find_hot_keys` are handled separately. The list affects only performance, never the
result, so it can be computed from any cheap source with the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from airtally.operators.sliced import SlicedWindow
from airtally.scratch import checkpoint

MAX_BROADCAST_ROWS = 200_000

ROWS_PER_SALT = 10_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 10_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Use it to repartition before expensive work, where AQE would otherwise coalesce small partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Broadcasting avoids shuffling the other side, so a low-cardinality join key causes no skew.
    """
    df, row_count = _checkpoint_with_count(df)
    return F.broadcast(df) if row_count <= max_rows else df


def _checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    metrics = Observation()
    return (
        checkpoint(df.observe(metrics, F.count("*").alias("rows"))),
        metrics.get["rows"],
    )


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Filter `df` to the distinct keys in `keys_df`, ahead of any downstream processing.

    Small key sets are broadcast. Large ones use a join that salts the hot keys.
    """
    return _filter_by_keys(df, keys_df, max_rows, listed=True)


def leave_out(
    df: DataFrame, keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Anti join: return the rows that `semi_join_keys` drops, including those with a null key."""
    return _filter_by_keys(df, keys_df, max_rows, listed=False)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_rows: int, listed: bool
) -> DataFrame:
    (key,) = keys_df.columns
    keys_df, key_count = _checkpoint_with_count(
        keys_df.withColumn("_is_listed", F.lit(True))
    )
    if key_count <= max_rows:
        return df.join(F.broadcast(keys_df), key, "semi" if listed else "anti").select(
            df.columns
        )
    flagged_df = join_dimension(df, keys_df, key)
    return flagged_df.filter(F.isnotnull("_is_listed") == listed).select(df.columns)


def find_hot_keys(
    df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys with more than `rows_per_salt` rows, with each key's salt count in `_salts`.

    The result is capped at `MAX_HOT_KEYS` rows, so it is safe to broadcast. Any key excluded by the
    cap accounts for less than 1 / `MAX_HOT_KEYS` of the rows.
    """
    return F.broadcast(
        df.groupBy(key)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            f"`{key}`", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )


def join_dimension(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left join facts to a dimension table with one row per `key`.

    Facts with a hot key are salted, and the matching dimension row is replicated for each salt.
    """
    hot_keys_df = find_hot_keys(facts_df, key) if hot_keys_df is None else hot_keys_df
    num_salts = F.coalesce("_salts", F.lit(1))
    # Include the partition ID in the hash so that even duplicate rows are spread across salts.
    row_hash = F.xxhash64(F.spark_partition_id(), *facts_df.columns)
    salted_df = facts_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
    )
    replicated_df = dimension_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], "left")
        .drop("_salt")
    )


def join_as_of(
    facts_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    fact_time_col: str,
    update_order_cols: Sequence[str],
    hot_keys_df: DataFrame,
) -> DataFrame:
    """Left join each fact to the latest update for its `key` at or before `fact_time_col`.

    `update_order_cols` lists the update's timestamp column, followed by any tie-breakers.
    """
    value_cols = [
        name for name in updates_df.columns if name not in (key, *update_order_cols)
    ]
    updates_df = updates_df.select(
        key,
        F.col(update_order_cols[0]).alias(fact_time_col),
        F.struct(*update_order_cols, *value_cols).alias("_update"),
    )
    hot_keys_df = F.broadcast(checkpoint(hot_keys_df))
    if hot_keys_df.isEmpty():
        joined_df = _join_as_of_by_window(facts_df, updates_df, key, fact_time_col)
    else:
        unskewed_dfs = (
            df.join(hot_keys_df, key, "anti") for df in (facts_df, updates_df)
        )
        skewed_dfs = (
            df.join(hot_keys_df, key, "semi") for df in (facts_df, updates_df)
        )
        joined_df = _join_as_of_by_window(
            *unskewed_dfs, key, fact_time_col
        ).unionByName(_join_as_of_by_distinct_times(*skewed_dfs, key, fact_time_col))
    return joined_df.select(*facts_df.columns, "_update.*")


def _join_as_of_by_window(
    facts_df: DataFrame, updates_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Union facts with updates and forward-fill each key's latest update, in a single shuffle."""
    events_df = facts_df.withColumn("_is_fact", F.lit(True)).unionByName(
        updates_df, allowMissingColumns=True
    )
    latest_update = F.max("_update").over(Window.partitionBy(key).orderBy(time_col))
    return (
        events_df.withColumn("_update", latest_update)
        .filter("_is_fact")
        .drop("_is_fact")
    )


def _join_as_of_by_distinct_times(
    facts_df: DataFrame, updates_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Forward-fill updates over each key's distinct timestamps, sliced by day, then join the facts."""
    timestamps_df = (
        updates_df.unionByName(facts_df.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.max("_update").alias("_update"))
    )
    window = SlicedWindow([key], F.to_date(time_col), [time_col])
    effective_updates_df = window.max_before(
        timestamps_df, F.col("_update"), "_earlier"
    ).select(key, time_col, F.coalesce("_update", "_earlier").alias("_update"))
    return facts_df.join(effective_updates_df, [key, time_col], "left")
