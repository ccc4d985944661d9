"""Exactly-once table changes from micro-batches, which Spark may hand over more than once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from logwright.filesystem import delete_owned_paths
from logwright.functions.clock import DAY, HOUR, date_to_epoch_seconds
from logwright.session import overridden
from logwright.sinks.table import Snapshot, Table

# Files superseded by a stream are retained for readers for this many further commits.
READER_GRACE_COMMITS = 20

# Maximum clock skew: how far a request's timestamp may fall outside its log file's date.
CLOCK_TOLERANCE = HOUR

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """One micro-batch of the streaming query with the id ``stream``."""

    rows: DataFrame
    stream: str
    number: int

    def append_once(
        self,
        table: Table,
        rows: DataFrame,
        before_commit: Callable[
            [Snapshot, Snapshot], None
        ] = lambda snapshot, added: None,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> bool:
        """Append rows idempotently, returning False if this batch was already committed.

        The batch id is committed atomically with its rows. ``before_commit`` receives the full
        snapshot and the newly added part, and may update derived tables. It runs again if the batch
        fails before the commit, so it must be idempotent. ``fold`` merges rows when a date is
        compacted.
        """
        current = table.snapshot()
        last_batch_ids = current.notes.get("batches", {})
        if last_batch_ids.get(self.stream, -1) >= self.number:
            return False
        current = current.compacted(fold)
        staged = current.adding(rows).noting(
            batches=last_batch_ids | {self.stream: self.number}
        )
        if staged.parts != current.parts:
            before_commit(staged, staged.since(current))
        staged.commit()
        return True


def start_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[Batch], Any],
    tables: Sequence[Table],
    trigger: dict[str, Any],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` and vacuums ``tables`` on each micro-batch."""

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(Batch(rows, query_id or checkpoint, batch_id))
        for table in tables:
            _remove_superseded_folders(table)

    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start(
        outputMode=output_mode
    )


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Use the RocksDB state store with changelog checkpointing for streams started in this block.

    The number of state ``partitions`` is fixed when a stream first starts, and defaults to the
    number of shuffle partitions.
    """
    with (
        _start_lock,
        overridden(spark, "spark.sql.shuffle.partitions", partitions),
        overridden(spark, f"{_STATE_STORE}.providerClass", _ROCKS_DB),
        overridden(
            spark, f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true"
        ),
    ):
        yield


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` in read order if the column is missing, as it is for text files."""
    if "line_id" in lines.columns:
        return lines
    return lines.withColumn("line_id", monotonically_increasing_id())


def _remove_superseded_folders(table: Table) -> None:
    min_version = table.journal.version() - READER_GRACE_COMMITS
    if min_version > 1:
        expired = (
            table.snapshot(min_version - 1).folders
            - table.snapshot(min_version).folders
        )
        delete_owned_paths(table.spark, expired)


def is_timestamp_plausible() -> Column:
    """Check that a request's timestamp is within ``CLOCK_TOLERANCE`` of its log file's date.

    Skewed clocks must not trigger live alerts.
    """
    offset_seconds = unix_seconds("timestamp") - date_to_epoch_seconds("log_date")
    return offset_seconds.between(-CLOCK_TOLERANCE, DAY + CLOCK_TOLERANCE - 1)
