"""Activity per client IP: daily profiles, rankings, high-volume hours and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_sum,
    unix_seconds,
    when,
)

from logwright.functions.clock import HOUR, utc_window_start
from logwright.functions.measures import (
    try_sum_bytes,
    to_hundredths,
    is_error,
    percent,
    rounded_mean,
)
from logwright.operators.ranking import top_per_group
from logwright.workspace import materialize

TOP_CLIENTS = 10
PROFILE_MEASURES = ("request_count", "unique_endpoints", "avg_response_ms")


def aggregate_client_requests(requests: DataFrame) -> DataFrame:
    """Count requests and sum latency per date, client and endpoint. Additive across batches."""
    return requests.groupBy("log_date", "ip", "endpoint").agg(
        count("*").alias("request_count"),
        F.sum(to_hundredths("response_time_ms")).alias("latency_hundredths"),
    )


def client_profile_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``client_profile`` from aggregates with one row per date, client and endpoint."""
    return counts.groupBy("log_date", "ip").agg(
        F.sum("request_count").alias("request_count"),
        count("*").alias("unique_endpoints"),
        rounded_mean(F.sum("latency_hundredths"), F.sum("request_count")).alias(
            "avg_response_ms"
        ),
    )


def client_profile(requests: DataFrame) -> DataFrame:
    """Return request count, exact distinct endpoint count and mean latency per date and client."""
    return client_profile_from_counts(aggregate_client_requests(requests))


def rank_clients(profiles: DataFrame, limit: int = TOP_CLIENTS) -> DataFrame:
    """Return each date's top clients by request count, breaking ties by IP in string order."""
    return _top_by_request_count(profiles, limit).select(
        "log_date", "ip", "rank_no", *PROFILE_MEASURES
    )


def top_client_keys(requests: DataFrame, limit: int = TOP_CLIENTS) -> DataFrame:
    """Return ``log_date`` and ``ip`` of the ``top_clients``, using only request counts.

    When requests are cheap to scan twice, use these keys to profile only the top clients.
    """
    counts = requests.groupBy("log_date", "ip").agg(count("*").alias("request_count"))
    return _top_by_request_count(counts, limit).select("log_date", "ip")


def _top_by_request_count(clients: DataFrame, limit: int) -> DataFrame:
    return top_per_group(clients, ["log_date"], [desc("request_count"), "ip"], limit)


def top_clients(requests: DataFrame, limit: int = TOP_CLIENTS) -> DataFrame:
    """Return ranked profiles of each date's top ``limit`` clients by request count."""
    return rank_clients(client_profile(requests), limit)


def high_volume_clients(
    requests: DataFrame, min_requests: int = 20, bot_threshold: int = 1000
) -> DataFrame:
    """Return clients with at least ``min_requests`` in a UTC hour and their share of its traffic."""
    with_hour = requests.withColumn("hour_start", utc_window_start("timestamp", HOUR))
    per_endpoint = with_hour.groupBy("hour_start", "ip", "endpoint").agg(
        count("*").alias("request_count"),
        count_if(is_error()).alias("error_count"),
        lit(1).alias("unique_endpoints"),
        try_sum("bytes_sent").alias("total_bytes"),
    )
    count_columns = ("request_count", "error_count", "unique_endpoints")
    sums = [
        *(F.sum(name).alias(name) for name in count_columns),
        try_sum_bytes("total_bytes"),
    ]
    columns = ("ip", "hour_start", *count_columns, "total_bytes")
    per_client = per_endpoint.groupBy("ip", "hour_start").agg(*sums).toDF(*columns)
    # Low-volume clients are only needed for the hourly total, so collapse them into one row.
    high_volume_ip = when(col("request_count") >= min_requests, col("ip"))
    collapsed = materialize(
        per_client.groupBy(high_volume_ip, "hour_start").agg(*sums).toDF(*columns)
    )
    hourly_totals = collapsed.groupBy("hour_start").agg(
        F.sum("request_count").alias("hour_total")
    )
    return (
        collapsed.filter("ip IS NOT NULL")
        .join(hourly_totals, "hour_start")
        .select(
            *columns,
            percent(col("request_count"), col("hour_total")).alias("traffic_pct"),
            (col("request_count") >= bot_threshold).alias("likely_bot"),
        )
    )


def client_sessions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each client's requests, ordered by timestamp and ``line_id``.

    A gap longer than ``gap_seconds`` starts a new session. No such gap fits in a time bucket of
    that width, so requests are pre-aggregated per bucket. With the default gap, the per-client
    window processes at most 48 rows a day, even for the busiest IP.
    """
    event = struct("timestamp", "line_id", "endpoint")
    buckets = requests.groupBy(
        "ip", utc_window_start("timestamp", gap_seconds).alias("slot")
    ).agg(
        F.min(event).alias("entry"),
        F.max(event).alias("exit"),
        count("*").alias("request_count"),
        count_if(is_error()).alias("error_count"),
        try_sum("bytes_sent").alias("total_bytes"),
    )
    client_window = Window.partitionBy("ip").orderBy("slot")
    previous_exit = lag("exit.timestamp").over(client_window)
    idle_seconds = unix_seconds("entry.timestamp") - unix_seconds(previous_exit)
    sessionized = buckets.withColumn("pause", idle_seconds).withColumn(
        "visit", count_if(col("pause") > gap_seconds).over(client_window)
    )
    return (
        sessionized.groupBy("ip", "visit")
        .agg(
            F.min("entry.timestamp").alias("session_start"),
            F.max("exit.timestamp").alias("session_end"),
            min_by("entry.endpoint", "slot").alias("entry_endpoint"),
            max_by("exit.endpoint", "slot").alias("exit_endpoint"),
            F.sum("request_count").alias("request_count"),
            F.sum("error_count").alias("error_count"),
            try_sum_bytes("total_bytes").alias("total_bytes"),
        )
        .drop("visit")
    )
