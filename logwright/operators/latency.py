"""Exact latency reports over requests: daily percentiles, weekly regressions and slow routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, unix_date, weekday

from logwright.functions.clock import utc_date
from logwright.functions.measures import MIN_RELIABLE_SAMPLE_SIZE, to_hundredths
from logwright.functions.text import normalize_route
from logwright.operators.percentiles import (
    LATENCY,
    latency_percentiles,
    build_histogram,
    build_histogram_with_distinct,
    with_ranks_in_bands,
)
from logwright.operators.ranking import number_rows


def daily_percentiles(requests: DataFrame) -> DataFrame:
    """Compute p50, p95, p99 and maximum latency per date and endpoint, flagging small samples."""
    keys = ("log_date", "endpoint")
    max_latency = F.max(LATENCY).alias("max_response_ms")
    histogram = build_histogram(requests, keys)
    stats = latency_percentiles(
        histogram, keys, [50, 95, 99], max_latency, rank=with_ranks_in_bands
    )
    return stats.withColumn(
        "sample_size_warning", col("request_count") < MIN_RELIABLE_SAMPLE_SIZE
    )


def weekly_regressions(requests: DataFrame) -> DataFrame:
    """Find endpoints whose p95 latency rose week over week (UTC), excluding small samples."""
    day = utc_date("timestamp")
    keys = ("endpoint", "week_start")
    histogram = build_histogram(
        requests.withColumn("week_start", date_sub(day, weekday(day))), keys
    )
    weekly = latency_percentiles(histogram, keys, [95], rank=with_ranks_in_bands)
    weekly = weekly.filter(f"request_count >= {MIN_RELIABLE_SAMPLE_SIZE}")
    previous_week_window = (
        Window.partitionBy("endpoint")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    increase_ms = (
        to_hundredths("p95_response_ms") - to_hundredths("previous_p95_ms")
    ) / 100
    return (
        weekly.withColumn(
            "previous_p95_ms", F.max("p95_response_ms").over(previous_week_window)
        )
        .filter("p95_response_ms > previous_p95_ms")
        .withColumn("increase_ms", increase_ms)
    )


def slowest_routes(requests: DataFrame) -> DataFrame:
    """Rank routes by descending p95 latency, excluding small samples."""
    with_route = requests.withColumn("route", normalize_route("endpoint"))
    histogram = build_histogram_with_distinct(with_route, ["route"], col("endpoint"))
    endpoint_count = F.sum("distinct_count").alias("endpoint_count")
    stats = latency_percentiles(
        histogram, ["route"], [95], endpoint_count, rank=with_ranks_in_bands
    )
    eligible_routes = stats.filter(f"request_count >= {MIN_RELIABLE_SAMPLE_SIZE}")
    ranked = number_rows(eligible_routes, [desc("p95_response_ms"), "route"])
    return ranked.select(
        "route", "rank_no", "request_count", "endpoint_count", "p95_response_ms"
    )
