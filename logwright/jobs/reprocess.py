"""Reprocess the raw archive for corrected files, format changes and hourly partitioning."""

from collections.abc import Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, lpad

from logwright import filesystem
from logwright.formats import TIMED, LineFormat
from logwright.functions.clock import utc_date, utc_hour
from logwright.jobs.load import RunReport, load_dates
from logwright.operators.parsing import parse_lines
from logwright.session import overridden
from logwright.settings import Settings
from logwright.sinks.base import Sink
from logwright.sources.archive import RawArchive, partition_columns, write_text

UNKNOWN_HOUR = "unknown"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_HOURLY_SCHEMA = "raw_line STRING, year STRING, month STRING, day STRING, hour STRING"


class FormatComparison(NamedTuple):
    """Line counts for one date when parsed with the old and new formats."""

    log_date: date
    valid_before: int
    valid_after: int
    still_rejected: int


def reprocess_corrections(
    corrected_lines: DataFrame,
    archive: RawArchive,
    sink: Sink,
    settings: Settings = Settings(),
    run_time: datetime | None = None,
) -> RunReport:
    """Overwrite the affected archive dates with ``corrected_lines`` and reload only those dates."""
    return load_dates(
        archive, sink, archive.replace(corrected_lines), settings, run_time
    )


def compare_formats(
    lines: DataFrame, old_format: LineFormat, new_format: LineFormat
) -> list[FormatComparison]:
    """Count valid lines per date under both formats in a single scan."""
    baseline = parse_lines(lines, old_format, times=False).selectExpr(
        "log_date", "raw_line", "rejection_reason IS NULL AS was_valid"
    )
    counts = (
        parse_lines(baseline, new_format, times=False)
        .groupBy("log_date")
        .agg(
            expr("count_if(was_valid)"),
            expr("count_if(rejection_reason IS NULL)"),
            expr("count(rejection_reason)"),
        )
    )
    return sorted(FormatComparison(*row) for row in counts.collect())


def reprocess_format_change(
    archive: RawArchive,
    sink: Sink,
    dates: Iterable[date],
    old_format: LineFormat,
    settings: Settings,
    run_time: datetime | None = None,
) -> tuple[list[FormatComparison], RunReport]:
    """Reload the ``dates`` for which the format in ``settings`` yields more valid lines."""
    comparisons = compare_formats(archive.read(dates), old_format, settings.log_format)
    affected_dates = [c.log_date for c in comparisons if c.valid_after > c.valid_before]
    return comparisons, load_dates(archive, sink, affected_dates, settings, run_time)


def write_hourly_partitions(
    lines: DataFrame, root: str, line_format: LineFormat = TIMED
) -> None:
    """Write lines unchanged, partitioned by the ``year/month/day/hour`` of their UTC timestamp.

    Rejected lines have no timestamp and are written under their file date with ``hour=unknown``.
    ``root`` must not exist yet, because writing to it again would duplicate the lines.
    """
    if filesystem.exists(lines.sparkSession, root):
        raise ValueError(f"{root} exists already")
    hour = lpad(utc_hour("timestamp").cast("string"), 2, "0")
    hourly_lines = parse_lines(lines, line_format).select(
        "raw_line",
        coalesce(utc_date("timestamp"), "log_date").alias("date"),
        coalesce(hour, lit(UNKNOWN_HOUR)).alias("hour"),
    )
    partition_cols = partition_columns(col("date")) | {"hour": col("hour")}
    # File count dominates the cost of small partitions, so stop AQE coalescing them into few tasks.
    with overridden(lines.sparkSession, _MIN_PARTITION_SIZE_KEY, "1k"):
        write_text(hourly_lines.hint("rebalance", "date", "hour"), root, partition_cols)


def read_hourly_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Read ``raw_line`` and the partition columns. Filters on those columns prune partitions."""
    if not filesystem.glob_paths(spark, root, "year=*"):
        return spark.createDataFrame([], _HOURLY_SCHEMA)
    return spark.read.schema(_HOURLY_SCHEMA).text(root)
