from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from logwright import filesystem, workspace
from logwright.schemas import TableSpec
from logwright.sinks import table as tables
from logwright.sinks.table import Table
from tests.samples import DAY, NEXT_DAY, rows


@pytest.fixture(params=[True, False], ids=["folder per date", "shared files"])
def table(request, spark, tmp_path) -> Table:
    spec = TableSpec(
        "numbers", {"log_date": "DATE", "n": "INT"}, folder_per_date=request.param
    )
    return Table(spark, str(tmp_path / "a table"), spec)


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(records, "log_date DATE, n INT")


def test_changes_are_visible_only_after_commit(table, frame):
    assert table.read().dtypes == [("log_date", "date"), ("n", "int")]
    pending = table.snapshot().adding(frame((DAY, 1))).noting(step=1)
    assert rows(pending.read()) == [(DAY, 1)]
    assert rows(table.read()) == []
    pending.commit()
    reopened = Table(table.spark, table.root, table.spec).snapshot()
    assert (rows(reopened.read()), reopened.notes) == ([(DAY, 1)], {"step": 1})


def test_date_overwrite_preserves_other_dates_and_earlier_snapshots(table, frame):
    table.snapshot().adding(frame((DAY, 1), (DAY, 2), (NEXT_DAY, 3))).commit()
    table.snapshot().replacing(frame((DAY, 4))).commit()
    assert rows(table.read()) == [(DAY, 4), (NEXT_DAY, 3)]
    assert rows(table.read([DAY])) == [(DAY, 4)]
    assert rows(table.snapshot(1).read([DAY])) == [(DAY, 1), (DAY, 2)]
    assert rows(table.snapshot().since(table.snapshot(1)).read()) == [(DAY, 4)]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.snapshot().adding(frame((DAY, 1))).commit()
    failing = when(col("n") == 3, raise_error("disk on fire")).otherwise(col("n"))
    with pytest.raises(Exception, match="disk on fire"):
        table.snapshot().replacing(
            frame((DAY, 2), (NEXT_DAY, 3)).withColumn("n", failing)
        ).commit()
    assert rows(table.read()) == [(DAY, 1)]


def test_task_retries_do_not_duplicate_or_drop_rows(table):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    df = table.spark.range(60_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id BIGINT"
    )
    for spec in (table.spec, replace(table.spec, shuffled=False)):
        snapshot = Table(table.spark, table.root, spec).snapshot()
        snapshot.replacing(
            df.selectExpr(f"DATE '{DAY}' AS log_date", "id AS n")
        ).commit()
        assert rows(table.read(), "count(*)", "count(DISTINCT n)") == [(60_000, 60_000)]


def test_second_concurrent_commit_fails(table, frame):
    first, second = (table.snapshot().adding(frame((DAY, n))) for n in (1, 2))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert rows(table.read()) == [(DAY, 1)]
    assert table.superseded_folders() == sorted(second.folders)


def test_noop_commit_does_not_create_version(table, frame):
    table.snapshot().adding(frame((DAY, 1))).commit()
    table.snapshot().replacing(frame()).without([NEXT_DAY]).commit()
    assert table.snapshot().version == 1


def test_compaction_merges_only_dates_exceeding_fan_in(table, frame, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 1)
    snapshot = table.snapshot().adding(frame((DAY, 1), (NEXT_DAY, 1), (NEXT_DAY, 1)))
    snapshot = snapshot.adding(frame((DAY, 2)))
    total = F.sum("n").alias("n")
    compacted = snapshot.compacted(lambda df: df.groupBy("log_date").agg(total))
    assert rows(compacted.read()) == [(DAY, 3), (NEXT_DAY, 1), (NEXT_DAY, 1)]


def test_compaction_skips_full_size_parts(spark, tmp_path, frame, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FAN_IN", 1)
    monkeypatch.setattr(tables, "FULL_PART_BYTES", 1)
    table = Table(
        spark, str(tmp_path), TableSpec("numbers", {"log_date": "DATE", "n": "INT"})
    )
    snapshot = table.snapshot().adding(frame((DAY, 1))).adding(frame((DAY, 2)))
    assert snapshot.compacted().folders == snapshot.folders


def test_commit_log_finds_latest_version_without_full_scan(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 3001):
        (tmp_path / f"{version:010d}.json").touch()
    probes, exists = [], filesystem.exists
    monkeypatch.setattr(
        filesystem, "exists", lambda *args: probes.append(args) or exists(*args)
    )
    assert filesystem.CommitLog(spark, str(tmp_path)).version() == 3000
    assert len(probes) < 50


def test_deletes_only_paths_owned_by_current_run(spark, tmp_path):
    unowned = tmp_path / "foreign"
    owned = Path(filesystem.allocate_unique_directory(str(tmp_path), "own-"))
    unowned.mkdir()
    (owned / "inner").mkdir(parents=True)
    protected_paths = [
        str(unowned),
        str(tmp_path),
        f"{owned}/../foreign",
        f"{owned}-lookalike",
    ]
    assert (
        filesystem.delete_owned_paths(spark, [*protected_paths, f"{owned}/inner"])
        == protected_paths
    )
    assert unowned.exists() and not (owned / "inner").exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace.scratch_tables(spark) as save:
        assert save(spark.range(3)).count() == 3
        assert list(checkpoint_dir.glob("scratch-*"))
    assert not list(checkpoint_dir.glob("scratch-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
