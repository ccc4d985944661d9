"""Queries on delivered files and the raw text archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from logwright.jobs import intake, reprocess, retention
from logwright.jobs.adhoc import query_archive
from logwright.operators import audits
from logwright.plans import inputs
from logwright.sources.archive import RawArchive, date_range
from logwright.sources.datasets import read_dataset
from logwright.workspace import new_temp_path

REQUESTS_BY_METHOD_AND_STATUS = """
    SELECT method, status_code, count(*) AS request_count, count(DISTINCT ip) AS unique_ips,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM requests
    GROUP BY method, status_code
"""


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid deliveries into a raw archive and return the outcome of every delivery."""
    archive = RawArchive(spark, new_temp_path(spark, "archive"))
    deliveries = read_dataset(spark, data_dir, "log_files")
    ingestion_log = intake.ingest(
        deliveries, archive, inputs.new_warehouse(spark, data_dir)
    )
    return ingestion_log.select(
        "file_id", "log_date", "outcome", "line_count", "valid_lines"
    )


def split_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered files into numbered lines and report files that are not valid UTF-8."""
    deliveries = read_dataset(spark, data_dir, "log_files")
    return intake.split_lines_and_report_invalid(
        deliveries, new_temp_path(spark, "undecodable-files")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that are byte-for-byte duplicates of an earlier delivery."""
    return audits.duplicate_deliveries(read_dataset(spark, data_dir, "log_files"))


def archive_date_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 28),
    last: date = date(2024, 3, 2),
) -> DataFrame:
    """Read archived lines for an inclusive date range, logging any missing dates."""
    archive = inputs.new_archive(spark, data_dir)
    return archive.read(archive.available(date_range(first, last)))


def raw_log_sql(
    spark: SparkSession, data_dir: str, sql: str = REQUESTS_BY_METHOD_AND_STATUS
) -> DataFrame:
    """Run ad hoc SQL against the raw archive, which is exposed as ``requests``."""
    return query_archive(inputs.new_archive(spark, data_dir), sql)


def hourly_archive_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines to hourly partitions and return line and character counts per partition."""
    root = new_temp_path(spark, "hourly-archive")
    reprocess.write_hourly_partitions(
        read_dataset(spark, data_dir, "access_lines"), root
    )
    sizes = _sizes(
        reprocess.read_hourly_partitions(spark, root), "year", "month", "day", "hour"
    )
    folder_expr = "concat('year=', year, '/month=', month, '/day=', day, '/hour=', hour) AS folder"
    return sizes.selectExpr(folder_expr, "line_count", "total_chars")


def retire_old_raw_logs(
    spark: SparkSession, data_dir: str, today: date = date(2024, 6, 10)
) -> DataFrame:
    """Move logs older than 90 days to compressed cold storage and return sizes by date and tier."""
    live_archive = inputs.new_archive(spark, data_dir)
    cold_archive = RawArchive(
        spark, new_temp_path(spark, "cold-archive"), compression="gzip"
    )
    retention.retire_raw_logs(live_archive, cold_archive, today)
    cold_lines, live_lines = (
        archive.read().withColumn("tier", lit(tier))
        for tier, archive in (("cold", cold_archive), ("live", live_archive))
    )
    return _sizes(cold_lines.union(live_lines), "log_date", "tier")


def _sizes(lines: DataFrame, *group_cols: str) -> DataFrame:
    return lines.groupBy(*group_cols).agg(
        expr("count(*) AS line_count"), expr("sum(length(raw_line)) AS total_chars")
    )
