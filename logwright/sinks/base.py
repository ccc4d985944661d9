"""The sink interface, which defines three idempotent load operations.

- Metrics are upserted by key. Measures are overwritten, never summed, and a key keeps its original
  ``log_date``. No rows are deleted.
- A dead letter is inserted unless the same ``raw_line`` already exists for that date.
- Client rankings are overwritten per date.

A batch may span many dates; the result is the same as loading each date separately, in order.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, when, xxhash64

from logwright.functions.pruning import window_date
from logwright.schemas import (
    HOURLY_METRICS,
    METRIC_KEY,
    REJECTED_LOGS,
    TOP_IPS,
    TableSpec,
)
from logwright.sinks.quarantine import Quarantine, violates_constraints
from logwright.workspace import scratch_tables, run_concurrently

Commit = Callable[[], None]


@dataclass(frozen=True)
class ValidatedBatch:
    """The rows of a batch that satisfy the table's constraints, and their partition dates."""

    rows: DataFrame
    dates: list[str]
    run_time: datetime


@dataclass(frozen=True)
class StagedLoad:
    """A load into one table that is staged but not yet committed."""

    table_name: str
    offered: int
    quarantined: int
    commits: list[Commit]

    def commit(self) -> None:
        """Commit the quarantined rows, then commit the table's changes atomically."""
        for commit in self.commits:
            commit()


class Sink(ABC):
    """Base class for sinks that store the three result tables and their quarantine.

    The ``stage_*`` methods scan their input batch several times, so materialize it first.
    """

    def __init__(self, spark: SparkSession, quarantine_root: str):
        self.spark = spark
        self.quarantine = Quarantine(spark, quarantine_root)

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read the committed rows of a result table."""

    @abstractmethod
    def create_views(self) -> None:
        """Register the result tables and daily metrics as Spark SQL views with standard names."""

    @abstractmethod
    def adopt(self, spec: TableSpec, history: DataFrame) -> None:
        """Import historical rows into a new table, preserving their ids and timestamps."""

    @abstractmethod
    def _merge_metrics(self, batch: ValidatedBatch) -> Commit: ...

    @abstractmethod
    def _add_dead_letters(self, batch: ValidatedBatch) -> Commit: ...

    @abstractmethod
    def _replace_ranking(self, batch: ValidatedBatch) -> Commit: ...

    @abstractmethod
    def metrics_spec(self) -> TableSpec:
        """Return the spec matching the current schema of the metrics table."""

    def limits(self, spec: TableSpec) -> TableSpec:
        """Return the table spec with any sink-specific constraints added."""
        return spec

    def stage_metrics(self, metrics: DataFrame, run_time: datetime) -> StagedLoad:
        """Stage a metrics upsert. Raises ``ValueError`` on duplicate keys within a date."""
        unique_key = ("log_date", *METRIC_KEY)
        return self._stage(
            HOURLY_METRICS, metrics, run_time, self._merge_metrics, unique_key
        )

    def stage_dead_letters(
        self, dead_letters: DataFrame, run_time: datetime
    ) -> StagedLoad:
        """Stage a dead-letter insert, keeping the lowest ``line_id`` among duplicates."""
        return self._stage(
            REJECTED_LOGS, dead_letters, run_time, self._add_first_dead_letters
        )

    def stage_ranking(self, ranking: DataFrame, run_time: datetime) -> StagedLoad:
        """Stage an overwrite of the client rankings for the dates in the batch."""
        return self._stage(TOP_IPS, ranking, run_time, self._replace_ranking)

    def upsert_metrics(self, metrics: DataFrame, run_time: datetime) -> int:
        """Upsert metrics and return the input row count."""
        return self._load(self.stage_metrics, metrics, run_time)

    def insert_dead_letters(self, dead_letters: DataFrame, run_time: datetime) -> int:
        """Insert new dead letters and return the input row count."""
        return self._load(self.stage_dead_letters, dead_letters, run_time)

    def replace_ranking(self, ranking: DataFrame, run_time: datetime) -> int:
        """Overwrite the client rankings for the batch's dates and return the input row count."""
        return self._load(self.stage_ranking, ranking, run_time)

    def _load(
        self, stage: Callable[..., StagedLoad], batch: DataFrame, run_time: datetime
    ) -> int:
        with scratch_tables(self.spark) as materialize:
            staged = stage(materialize(batch), run_time)
            staged.commit()
        return staged.offered

    def _add_first_dead_letters(self, batch: ValidatedBatch) -> Commit:
        first_reason = min_by("rejection_reason", "line_id").alias("rejection_reason")
        deduplicated = batch.rows.groupBy("log_date", "raw_line").agg(first_reason)
        return self._add_dead_letters(
            ValidatedBatch(deduplicated, batch.dates, batch.run_time)
        )

    def _stage(
        self,
        spec: TableSpec,
        batch: DataFrame,
        run_time: datetime,
        write: Callable[[ValidatedBatch], Commit],
        unique_key: tuple[str, ...] = (),
    ) -> StagedLoad:
        spec = self.limits(spec)
        is_invalid = violates_constraints(spec)
        partition_date = (
            window_date() if spec.date_column == "window_date" else col("log_date")
        )
        day = when(col("refused"), col("log_date")).otherwise(partition_date)
        flagged_rows = batch.withColumn("refused", is_invalid).withColumn("day", day)
        # Check for duplicates by hash first; compare full keys only to rule out hash collisions.
        stats = _collect_batch_stats(
            flagged_rows, [xxhash64(*unique_key)] if unique_key else []
        )
        if any(row.repeated for row in stats):
            stats = _collect_batch_stats(flagged_rows, unique_key)
        if duplicates := sum(row.repeated for row in stats):
            raise ValueError(
                f"{duplicates} keys for {spec.name} occur more than once in a date"
            )
        valid_counts = {row.day: row["count"] for row in stats if not row.refused}
        invalid_counts = {row.day: row["count"] for row in stats if row.refused}
        if None in invalid_counts:
            raise ValueError(
                f"{invalid_counts[None]} rows for {spec.name} have no log_date"
            )

        def stage_invalid_rows() -> Commit | None:
            return (
                self.quarantine.stage(spec, batch, invalid_counts).commit
                if invalid_counts
                else None
            )

        def stage_valid_rows() -> Commit:
            return write(
                ValidatedBatch(
                    batch.filter(~is_invalid), sorted(valid_counts), run_time
                )
            )

        commits = filter(
            None, run_concurrently(self.spark, stage_invalid_rows, stage_valid_rows)
        )
        quarantined = sum(invalid_counts.values())
        return StagedLoad(
            spec.name, sum(valid_counts.values()) + quarantined, quarantined, [*commits]
        )


def _collect_batch_stats(
    flagged_rows: DataFrame, key: Sequence[Column | str]
) -> list[Row]:
    """Count rows and duplicate keys by ``day`` and ``refused``. Only counts reach the driver."""
    row_counts = flagged_rows.withColumn("rows", lit(1))
    if key:
        max_exprs = (F.max(name).alias(name) for name in ("day", "refused"))
        row_counts = flagged_rows.groupBy(*key).agg(
            *max_exprs, count("*").alias("rows")
        )
    count_exprs = expr("sum(rows) AS count"), expr("count_if(rows > 1) AS repeated")
    stats = row_counts.groupBy("day", "refused").agg(*count_exprs)
    return stats.withColumn("day", col("day").cast("string")).collect()
