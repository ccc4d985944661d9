"""Dashboard queries on the stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import dashboards, history
from logwright.sources.datasets import read_dataset


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_metrics").drop("loaded_at")


def metrics_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten metric rows as a post-load sanity check."""
    return dashboards.decimals_to_doubles(
        dashboards.preview(_read_metrics(spark, data_dir))
    )


def metrics_time_slice(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2024, 2, 5, 12, tzinfo=UTC),
    last: datetime = datetime(2024, 2, 12, 14, tzinfo=UTC),
) -> DataFrame:
    """Return metrics for windows starting between ``first`` and ``last``, inclusive."""
    metrics = dashboards.filter_metrics(
        _read_metrics(spark, data_dir), between=(first, last)
    )
    return dashboards.decimals_to_doubles(metrics)


def metrics_endpoint_slice(
    spark: SparkSession, data_dir: str, endpoint: str = "/api/checkout/pay"
) -> DataFrame:
    """Return all stored metrics for one endpoint."""
    metrics = dashboards.filter_metrics(
        _read_metrics(spark, data_dir), endpoint=endpoint
    )
    return dashboards.decimals_to_doubles(metrics)


def metrics_status_slice(
    spark: SparkSession, data_dir: str, category: str = "5xx"
) -> DataFrame:
    """Return all stored metrics for one status category."""
    metrics = dashboards.filter_metrics(
        _read_metrics(spark, data_dir), status_category=category
    )
    return dashboards.decimals_to_doubles(metrics)


def stored_rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored dead-letter records per rejection reason, most frequent first."""
    return dashboards.stored_rejection_breakdown(
        read_dataset(spark, data_dir, "stored_rejects")
    )


def heaviest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (client, date) pairs by request count."""
    return dashboards.heaviest_clients(read_dataset(spark, data_dir, "stored_top_ips"))


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored windows and list the missing hours for each date."""
    return dashboards.window_coverage(_read_metrics(spark, data_dir))


def status_mix_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide request counts per window and status category."""
    return dashboards.status_mix(_read_metrics(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by date and endpoint, with subtotals and a grand total."""
    return dashboards.traffic_rollup(_read_metrics(spark, data_dir))


def error_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which an endpoint had a high error rate."""
    return history.error_episodes(_read_metrics(spark, data_dir))


def clipped_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's latency mean and standard deviation, sigma-clipping outages."""
    return history.clipped_baseline(_read_metrics(spark, data_dir))


def latency_trend(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 3, 1, tzinfo=UTC)
) -> DataFrame:
    """Fit a linear latency trend per endpoint and project it 30 days ahead."""
    return history.latency_trend(_read_metrics(spark, data_dir), now)
