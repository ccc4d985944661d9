"""Approximate queries and forecasts, whose results are accurate only within error bounds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logwright.functions.pruning import collect_distinct_dates
from logwright.jobs import summaries
from logwright.models.forecast import forecast_week
from logwright.operators import sketches
from logwright.plans import inputs
from logwright.sources.datasets import read_dataset


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per endpoint across all dates, using bounded memory."""
    return sketches.approximate_percentiles(
        inputs.requests(spark, data_dir, times=False)
    )


def mergeable_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p95 latency per endpoint by merging stored hourly histograms."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    dates = collect_distinct_dates(
        read_dataset(spark, data_dir, "access_lines"), "log_date"
    )
    summaries.store_latency_summaries(
        warehouse, inputs.requests(spark, data_dir), dates
    )
    return sketches.daily_latency(warehouse.read(summaries.LATENCY_SUMMARIES))


def approx_rolling_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct clients per endpoint from stored daily sketches."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    dates = collect_distinct_dates(
        read_dataset(spark, data_dir, "access_lines"), "log_date"
    )
    summaries.store_client_sketches(
        warehouse, inputs.requests(spark, data_dir, times=False), dates
    )
    return sketches.rolling_clients(warehouse.read(summaries.CLIENT_SKETCHES))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.1% of requests) using a sketch instead of per-IP counts."""
    return sketches.heavy_clients(inputs.requests(spark, data_dir, times=False))


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 22, tzinfo=UTC),
) -> DataFrame:
    """Return forecast and actual hourly request counts per endpoint for the week from ``start``."""
    return forecast_week(read_dataset(spark, data_dir, "stored_metrics"), start)
