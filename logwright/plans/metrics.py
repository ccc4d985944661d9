"""Traffic and latency metrics computed from raw lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logwright.functions.pruning import collect_distinct_dates
from logwright.jobs import late_safe
from logwright.jobs.mixed_fleet import compute_fleet_metrics
from logwright.operators import audits, configured, incidents, latency
from logwright.operators.metrics import compute_window_metrics
from logwright.operators.parsing import parse_requests
from logwright.plans import inputs
from logwright.settings import Settings
from logwright.sources.datasets import read_dataset


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly requests, error rate, mean/p95 latency and bytes by endpoint and status class."""
    return compute_window_metrics(inputs.requests(spark, data_dir))


def multi_hour_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(window_size_hours=6),
) -> DataFrame:
    """Compute the same metrics as ``hourly_metrics`` using the configured window size."""
    lines_df = read_dataset(spark, data_dir, "access_lines")
    return compute_window_metrics(
        parse_requests(lines_df, settings.log_format, settings.window_size_hours)
    )


def configured_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the configured aggregations per log date, window and endpoint."""
    lines_df = read_dataset(spark, data_dir, "access_lines")
    requests_df = parse_requests(
        lines_df, settings.log_format, settings.window_size_hours
    )
    return configured.configured_metrics(requests_df, settings.aggregations)


def multi_format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for a fleet that logs in four text formats and JSON."""
    lines_df = read_dataset(spark, data_dir, "mixed_lines")
    return compute_fleet_metrics(lines_df, inputs.new_warehouse(spark, data_dir))


def late_safe_metrics(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2024, 3, 15)
) -> DataFrame:
    """Return the metrics after two loads, where late data in the second corrects the first."""
    lines_df = read_dataset(spark, data_dir, "access_lines")
    dates = set(map(date.fromisoformat, collect_distinct_dates(lines_df, "log_date")))
    earlier_dates = {day for day in dates if day < second_load_from}
    warehouse = inputs.new_warehouse(spark, data_dir)
    requests_df = parse_requests(lines_df)
    for batch_dates in (earlier_dates, dates - earlier_dates):
        late_safe.load_late_safe(warehouse, requests_df, batch_dates)
    return late_safe.late_safe_metrics(warehouse)


def reconcile_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between stored and raw request counts for dates present in both."""
    stored_df = read_dataset(spark, data_dir, "stored_metrics")
    lines_df = read_dataset(spark, data_dir, "access_lines")
    dates = set(collect_distinct_dates(stored_df, "log_date")) & set(
        collect_distinct_dates(lines_df, "log_date")
    )
    return audits.reconcile_counts(stored_df, parse_requests(lines_df), sorted(dates))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per log date and endpoint."""
    return latency.daily_percentiles(inputs.requests(spark, data_dir, times=False))


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week increases in p95 latency per endpoint."""
    return latency.weekly_regressions(inputs.requests(spark, data_dir))


def slowest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by p95 latency, grouping endpoints that differ only by an ID."""
    return latency.slowest_routes(inputs.requests(spark, data_dir, times=False))


def incident_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed requests during each incident, with their clients and servers."""
    incidents_df = read_dataset(spark, data_dir, "incidents")
    requests_df = inputs.requests(spark, data_dir)
    failed_df = incidents.failed_requests(requests_df, incidents_df, inputs.REPORT_TIME)
    request_columns = (
        "timestamp",
        "ip",
        "method",
        "endpoint",
        "status_code",
        "response_time_ms",
    )
    return failed_df.select("incident_id", "line_id", "server_name", *request_columns)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's errors, affected clients and p95 latency with a prior-day baseline."""
    incidents_df = read_dataset(spark, data_dir, "incidents")
    return incidents.incident_impact(
        inputs.requests(spark, data_dir), incidents_df, inputs.REPORT_TIME
    )
