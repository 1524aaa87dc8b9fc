"""Run jobs on a file system accessible only through Hadoop: a ViewFS mount of a local directory."""

import pytest

from airtally import scratch
from airtally.queries.catalog import get_all_queries
from airtally.sources.file_systems import HadoopFileSystem
from tests import odd_dataset
from tests.builders import to_multiset, run_sql, write_dataset
from tests.test_queries import get_reference_sql


@pytest.fixture
def remote(spark, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(scratch.CHECKPOINT_DIR_KEY, "viewfs://cluster/shared")
    scratch_dir = scratch.new_scratch_dir(spark, "test")
    assert isinstance(scratch_dir.system, HadoopFileSystem)
    return scratch_dir


def test_writes_lists_and_moves_files(remote):
    assert remote.files() == []
    (remote / "a b%20").write_once(b"text")
    (remote / "a b%20").move_to(remote / "below" / "c")
    assert [(file.name, file.size) for file in remote.files(recursive=True)] == [
        ("c", 4)
    ]
    assert (remote / "below" / "c").read_bytes() == b"text"
    with pytest.raises(OSError):
        (remote / "missing").move_to(remote / "anywhere")


@pytest.mark.parametrize(
    "name",
    [
        "collect_snapshots",
        "ingest_end_to_end",
        "staging_daily_loads",
        "promote_typed_observations",
        "adopt_flat_files",
        "erase_closed_accounts",
        "streaming_landing_load",
        "streaming_run_status",
    ],
)
def test_jobs_match_reference_sql(spark, tmp_path, remote, name):
    data_dir = write_dataset(tmp_path, **odd_dataset.build_tables())
    query = get_all_queries()[name]
    assert to_multiset(query(spark, data_dir)) == to_multiset(
        run_sql(data_dir, get_reference_sql(query))
    )
