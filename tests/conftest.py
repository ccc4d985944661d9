import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logwright.schemas import TableSpec
from logwright.sinks.table import Snapshot
from logwright.sinks.warehouse import Warehouse
from logwright.sources.archive import RawArchive
from tests.awkward_data import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and a non-UTC time zone, which must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*,2]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def archive(spark, tmp_path) -> RawArchive:
    return RawArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that simulates a crash at a table's commit and asserts it occurs."""

    @contextmanager
    def inject_commit_failure(spec: TableSpec):
        original_commit = Snapshot.commit

        def patched_commit(snapshot: Snapshot) -> None:
            if snapshot.table.spec is spec:
                raise OSError("killed before the commit")
            original_commit(snapshot)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="killed before"
        ):
            patch.setattr(Snapshot, "commit", patched_commit)
            yield

    return inject_commit_failure
