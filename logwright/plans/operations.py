"""Operational reports on site reliability and log delivery."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import audits, history, incidents, servers
from logwright.plans import inputs
from logwright.sources.datasets import read_dataset


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the corrected files against the archive for review before a rerun."""
    archived_df = read_dataset(spark, data_dir, "access_lines")
    return audits.diff_corrections(
        archived_df, read_dataset(spark, data_dir, "resent_lines")
    )


def server_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where a server's file is missing or has under half its baseline line count."""
    return servers.delivery_gaps(read_dataset(spark, data_dir, "access_lines"))


def server_error_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's daily errors with the fleet baseline for the same endpoints."""
    return servers.error_excess(inputs.requests(spark, data_dir, times=False))


def outage_ticket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endpoint's outage hours and report whether an incident ticket covers them."""
    incidents_df = read_dataset(spark, data_dir, "incidents")
    return incidents.outage_coverage(
        inputs.requests(spark, data_dir), incidents_df, inputs.REPORT_TIME
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's error budget burn rate against a 99% availability SLO."""
    return history.error_budget(read_dataset(spark, data_dir, "stored_metrics"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's daily peak of concurrent requests, for capacity planning."""
    line_count = read_dataset(spark, data_dir, "access_lines").count()
    return servers.peak_concurrency(inputs.requests(spark, data_dir), line_count)


def traffic_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where an endpoint's traffic is zero, under half or over twice its baseline."""
    return history.volume_alerts(read_dataset(spark, data_dir, "stored_metrics"))
