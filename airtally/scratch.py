"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtally.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_stored: ContextVar[list[str]] = ContextVar("stored")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions default to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> Location:
    """Return a unique, unused location under the checkpoint directory."""
    return Location.of(_unique_scratch_path(spark, purpose))


def _unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/airtally-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_dates(df: DataFrame, column: str) -> tuple[DataFrame, list[date]]:
    """Checkpoint `df` and collect the distinct dates in `column` in the same pass."""
    metrics = Observation()
    df = checkpoint(
        df.observe(metrics, F.collect_set(F.to_date(column)).alias("dates"))
    )
    return df, list(metrics.get["dates"])


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. `compression` defaults to the session's codec.

    Use this in loops instead of `checkpoint`, which carries the optimizer's size estimate into the
    next iteration, where every self-join squares it. A written table reports its actual size.
    """
    path = _unique_scratch_path(df.sparkSession, "step")
    _stored.get([]).append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside this block."""
    token = _stored.set(created_paths := [])
    try:
        yield
    finally:
        _stored.reset(token)
        for location in map(Location.of, created_paths):
            location.system.remove_folder(location.path)
