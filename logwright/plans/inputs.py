"""Inputs for the named queries: parsed lines and working copies of the archive and tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logwright.operators.parsing import (
    dead_letter_may_collide,
    parse_lines,
    get_valid_requests,
)
from logwright.schemas import HOURLY_METRICS, REJECTED_LOGS, TOP_IPS, TableSpec
from logwright.sinks.base import Sink
from logwright.sinks.warehouse import Warehouse
from logwright.sources.archive import RawArchive
from logwright.sources.datasets import read_dataset
from logwright.workspace import new_temp_path, scratch_tables, run_concurrently

RESULT_TABLES = (HOURLY_METRICS, REJECTED_LOGS, TOP_IPS)

# Audit timestamp for rows loaded by the named queries.
RUN_TIME = datetime(2024, 4, 1, 2, tzinfo=UTC)

# Used as the end time of incidents that are still open.
REPORT_TIME = datetime(2024, 4, 1, tzinfo=UTC)

_HISTORY_DATASETS = {
    HOURLY_METRICS.name: "stored_metrics",
    REJECTED_LOGS.name: "stored_rejects",
    TOP_IPS.name: "stored_top_ips",
}


def parsed_lines(spark: SparkSession, data_dir: str, times: bool = True) -> DataFrame:
    """Parse all access log lines using the timed format."""
    return parse_lines(read_dataset(spark, data_dir, "access_lines"), times=times)


def requests(spark: SparkSession, data_dir: str, times: bool = True) -> DataFrame:
    """Parse all access log lines and return the valid requests."""
    return get_valid_requests(parsed_lines(spark, data_dir, times))


def new_archive(spark: SparkSession, data_dir: str) -> RawArchive:
    """Create a temporary raw text archive containing all access log lines."""
    archive = RawArchive(spark, new_temp_path(spark, "archive"))
    populate_archive(archive, read_dataset(spark, data_dir, "access_lines"))
    return archive


def populate_archive(archive: RawArchive, lines: DataFrame) -> None:
    """Append a stored table of lines to an archive without shuffling the full dataset.

    Line order only affects a load when different lines map to the same dead-letter record, which
    takes the first line's rejection reason. So only lines that may collide are sorted by
    ``line_id``.
    """
    archive.append(lines.filter(~dead_letter_may_collide()).drop("line_id"))
    with scratch_tables(archive.spark) as materialise:
        archive.append(materialise(lines.filter(dead_letter_may_collide())))


def new_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Warehouse:
    """Create a temporary warehouse and seed the given tables with historical data."""
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    seed_history(warehouse, data_dir, *seed_tables)
    return warehouse


def seed_history(sink: Sink, data_dir: str, *tables: TableSpec) -> None:
    """Seed new tables from the corresponding historical datasets."""

    def make_seed_task(spec: TableSpec):
        return lambda: sink.adopt(
            spec, read_dataset(sink.spark, data_dir, _HISTORY_DATASETS[spec.name])
        )

    run_concurrently(sink.spark, *map(make_seed_task, tables))


def archive_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[RawArchive, Warehouse]:
    """Create a raw archive and a warehouse seeded with history for all three result tables."""
    archive, warehouse = run_concurrently(
        spark,
        lambda: new_archive(spark, data_dir),
        lambda: new_warehouse(spark, data_dir, *RESULT_TABLES),
    )
    return archive, warehouse
