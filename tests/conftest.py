import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airtally.plans.loader import StagingTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    # Failed tasks are retried once to mimic task retries on a cluster.
    shared_dir = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(
            "spark.hadoop.fs.viewfs.mounttable.cluster.link./shared",
            shared_dir.as_uri(),
        )
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session config for the duration of one test."""

    def restore_conf(name, value):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

    with ExitStack() as stack:

        def override_conf(name, value):
            stack.callback(restore_conf, name, spark.conf.get(name, None))
            spark.conf.set(name, value)

        yield override_conf


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def staging(spark, tmp_path) -> StagingTable:
    return StagingTable(
        spark, f"db_{uuid.uuid4().hex}.observations", tmp_path / "staging"
    )


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir
