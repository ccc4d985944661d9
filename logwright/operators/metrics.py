"""Traffic, error, latency and byte metrics per time window, endpoint and status class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, try_sum

from logwright.functions import measures
from logwright.functions.clock import DAY, HOUR, utc_window_start
from logwright.operators import hot_groups
from logwright.operators.percentiles import (
    LATENCY,
    latency_percentiles,
    build_histogram,
)
from logwright.schemas import METRIC_KEY, METRIC_MEASURES

# Endpoint hash buckets per window. Their counts bound the largest group without a row per endpoint.
_ENDPOINT_SHARES = 16


def compute_window_metrics(
    requests: DataFrame,
    scope: Sequence[str] = ("log_date",),
    num_partitions: int | None = None,
    **further: Column,
) -> DataFrame:
    """Compute the five standard measures per ``scope``, window, endpoint and status class.

    By default each file date is aggregated separately; an empty ``scope`` merges late-arriving
    lines into their event-time window. ``further`` adds named aggregates over the histogram, such
    as ``percentile(99)``. Passing ``num_partitions`` from ``task_count_unless_skewed`` shuffles the
    requests once instead of shuffling the histogram twice.
    """
    if num_partitions:
        requests = requests.repartition(
            num_partitions, *scope, "window_start", "endpoint"
        )
    total_bytes = try_sum("bytes_sent").alias("total_bytes")
    histogram = build_histogram(requests, (*scope, *METRIC_KEY), total_bytes)
    return metrics_from_histogram(
        histogram, scope, grouped=bool(num_partitions), **further
    )


def task_count_unless_skewed(
    requests: DataFrame, scope: Sequence[str] = ("log_date",)
) -> int | None:
    """Return the number of tasks needed to process the requests.

    Return ``None`` if the input is empty or one endpoint's window may exceed ``ROWS_PER_TASK``.
    """
    bucket = pmod(F.hash("endpoint"), lit(_ENDPOINT_SHARES))
    bucket_sizes = requests.groupBy(*scope, "window_start", bucket).count()
    total_rows, max_bucket_size = bucket_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if total_rows and max_bucket_size <= hot_groups.ROWS_PER_TASK:
        return hot_groups.task_count(requests.sparkSession, total_rows)
    return None


def metrics_from_histogram(
    histogram: DataFrame, scope: Sequence[str], grouped: bool = False, **further: Column
) -> DataFrame:
    """Like ``compute_window_metrics``, but take a latency histogram that has ``total_bytes``.

    The percentile, sums and error rate share one shuffle by window and endpoint. Set ``grouped`` to
    skip it when the histogram is already partitioned that way.
    """
    keys = (*scope, *METRIC_KEY)
    partition_keys = (*scope, "window_start", "endpoint")
    latency_sum = F.sum(measures.to_hundredths(LATENCY) * col("request_count"))
    per_class = latency_percentiles(
        histogram if grouped else histogram.repartition(*partition_keys),
        keys,
        [95],
        measures.rounded_mean(latency_sum, timed_count()).alias("avg_response_ms"),
        measures.try_sum_bytes("total_bytes").alias("total_bytes"),
        *(column.alias(name) for name, column in further.items()),
    )
    return _with_error_rate(per_class, partition_keys).select(
        *keys, *METRIC_MEASURES, *further
    )


def timed_count() -> Column:
    """Return a histogram aggregate that counts requests with a non-null latency."""
    return expr(f"sum(IF({LATENCY} IS NULL, 0, request_count))")


def _with_error_rate(per_class: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Add the error rate across status classes. It repeats on each class's row, so never sum it."""
    window = Window.partitionBy(*partition_keys)
    error_count = F.sum(measures.error_request_count()).over(window)
    error_rate = measures.rounded_percent(
        error_count, F.sum("request_count").over(window)
    )
    return per_class.withColumn("error_rate", error_rate)


def with_capacity_columns(metrics: DataFrame, window_hours: int = 1) -> DataFrame:
    """Add the small-sample flag and byte throughput, both derived from the stored measures."""
    return metrics.withColumns(
        {
            "sample_size_warning": col("request_count")
            < measures.MIN_RELIABLE_SAMPLE_SIZE,
            "bytes_per_second": col("total_bytes") / (window_hours * HOUR),
        }
    )


def daily_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up stored metrics by UTC day. Percentiles cannot be merged and are set to null."""
    truncated = metrics.withColumn(
        "window_start", utc_window_start("window_start", DAY)
    )
    latency_sum = F.sum(
        measures.to_hundredths("avg_response_ms") * col("request_count")
    )
    per_class = truncated.groupBy(*METRIC_KEY).agg(
        F.sum("request_count").alias("request_count"),
        measures.rounded_mean(latency_sum, F.sum("request_count")).alias(
            "avg_response_ms"
        ),
        expr("CAST(NULL AS DOUBLE) AS p95_response_ms"),
        measures.try_sum_bytes("total_bytes").alias("total_bytes"),
    )
    with_rate = _with_error_rate(per_class, ("window_start", "endpoint"))
    return with_rate.select(*METRIC_KEY, *METRIC_MEASURES)
