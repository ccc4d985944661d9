"""Streaming alerts for high endpoint error rates and client request bursts.

Both count only requests with plausible timestamps.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.clock import HOUR, MINUTE, floor_to_multiple, utc_date
from logwright.functions.measures import is_error, percent
from logwright.functions.pruning import prune_to_matching_windows
from logwright.operators.parsing import parse_requests
from logwright.schemas import TableSpec
from logwright.settings import Settings
from logwright.sinks.table import Snapshot
from logwright.sinks.warehouse import Warehouse
from logwright.streaming.batches import (
    Batch,
    is_timestamp_plausible,
    start_batches,
    state_on_disk,
)

# An endpoint is failing when a window reaches both the error count and error rate thresholds.
ALERT_WINDOW = "15 minutes"
ALERT_SLIDE = "5 minutes"
ALERT_ERRORS, ALERT_ERROR_PCT = 5, 20

# Minimum number of requests from one client within a minute that counts as a burst.
BURST_THRESHOLD = 20
_CLIENT_HOUR_KEY = ["ip", "window_start"]

ERROR_ALERTS = TableSpec(
    "error_alerts",
    {
        "window_start": "TIMESTAMP",
        "window_end": "TIMESTAMP",
        "endpoint": "STRING",
        "request_count": "BIGINT",
        "error_count": "BIGINT",
        "error_rate": "DOUBLE",
    },
    date_column="window_date",
    folder_per_date=False,
)
CLIENT_SECONDS = TableSpec(
    "client_seconds",
    {
        "ip": "STRING",
        "window_start": "TIMESTAMP",
        "second": "BIGINT",
        "count": "BIGINT",
    },
    date_column="window_date",
    order=("window_start",),
)
CLIENT_BURSTS = TableSpec(
    "client_bursts",
    {
        "ip": "STRING",
        "burst_date": "DATE",
        "first_burst_at": "TIMESTAMP",
        "last_burst_at": "TIMESTAMP",
        "peak_load": "BIGINT",
    },
    date_column="burst_date",
    folder_per_date=False,
)


def start_error_alerts(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    state_partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start a query that writes exactly one alert per failing endpoint and finalized sliding window.

    A window is finalized when the watermark passes its end. The watermark lags the latest event
    time by ``settings.alert_wait_minutes``.
    """
    table = warehouse.table(ERROR_ALERTS)
    counts_df = (
        parse_requests(lines, settings.log_format)
        .filter(is_timestamp_plausible())
        .select("timestamp", "endpoint", is_error().cast("int").alias("failed"))
        .withWatermark("timestamp", f"{settings.alert_wait_minutes} minutes")
        .groupBy(window("timestamp", ALERT_WINDOW, ALERT_SLIDE), "endpoint")
        .agg(count("*").alias("request_count"), F.sum("failed").alias("error_count"))
    )

    def process_batch(batch: Batch) -> None:
        if not batch.append_once(table, batch.rows):
            # Force evaluation: Spark only commits a batch's state when its rows are consumed.
            batch.rows.count()

    with state_on_disk(lines.sparkSession, state_partitions):
        return start_batches(
            _build_error_alerts(counts_df), checkpoint, process_batch, [table], trigger
        )


def flush_error_alerts(warehouse: Warehouse, checkpoint: str) -> None:
    """Write alerts for windows that are still open after the stream has stopped permanently."""
    snapshot = warehouse.table(ERROR_ALERTS).snapshot()
    if not snapshot.notes.get("batches"):
        return
    state_df = warehouse.spark.read.format("statestore").load(checkpoint)
    counts_df = state_df.selectExpr(
        "key.*", "value.count AS request_count", "value.sum AS error_count"
    )
    pending_df = _build_error_alerts(counts_df).join(
        snapshot.read(), ["window_start", "endpoint"], "left_anti"
    )
    snapshot.adding(pending_df).commit()


def is_failing(request_count: Column, error_count: Column) -> Column:
    """Return whether an endpoint's counts for a window reach both alert thresholds."""
    return (error_count >= ALERT_ERRORS) & (
        error_count * 100 >= request_count * ALERT_ERROR_PCT
    )


def _build_error_alerts(counts_df: DataFrame) -> DataFrame:
    request_count = col("request_count")
    error_count = col("error_count")
    return counts_df.filter(is_failing(request_count, error_count)).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "endpoint",
        request_count,
        error_count,
        percent(error_count, request_count).alias("error_rate"),
    )


def start_client_bursts(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    **trigger: Any,
) -> StreamingQuery:
    """Start a query that upserts one alert per client and UTC date as soon as a burst is detected.

    Additional requests can only extend a burst or raise its peak, so no watermark is needed. Each
    micro-batch recomputes the affected client-hours and merges the results into the existing alerts.
    """
    seconds_table = warehouse.table(CLIENT_SECONDS)
    bursts_table = warehouse.table(CLIENT_BURSTS)

    def upsert_alerts(full_snapshot: Snapshot, delta: Snapshot) -> None:
        counts_df = delta.read()
        base_snapshot = full_snapshot.since(delta)
        if overlapping_dates := set(delta.dates).intersection(base_snapshot.dates):
            existing_df = prune_to_matching_windows(
                base_snapshot.read(overlapping_dates), counts_df
            )
            affected_keys_df = counts_df.select(_CLIENT_HOUR_KEY).distinct()
            counts_df = counts_df.unionByName(
                existing_df.join(affected_keys_df, _CLIENT_HOUR_KEY, "left_semi")
            )
        bursts_snapshot = bursts_table.snapshot()
        bursts_df = _bursting_seconds(counts_df).union(
            bursts_snapshot.read(delta.dates)
        )
        merged_df = bursts_df.groupBy("ip", "burst_date").agg(
            F.min("first_burst_at").alias("first_burst_at"),
            F.max("last_burst_at").alias("last_burst_at"),
            F.max("peak_load").alias("peak_load"),
        )
        bursts_snapshot.replacing(merged_df).commit()

    def process_batch(batch: Batch) -> None:
        requests_df = parse_requests(batch.rows, settings.log_format).filter(
            is_timestamp_plausible()
        )
        batch.append_once(seconds_table, _counts_per_second(requests_df), upsert_alerts)

    return start_batches(
        lines, checkpoint, process_batch, [seconds_table, bursts_table], trigger
    )


def _counts_per_second(requests_df: DataFrame) -> DataFrame:
    """Count requests per client and second, assigned to each hour whose rolling counts they affect.

    An hour's last minute is replicated into the next hour, so client-hours can be evaluated
    independently.
    """
    counts_df = requests_df.groupBy(
        "ip", unix_seconds("timestamp").alias("second")
    ).count()
    first_hour, last_hour = (
        floor_to_multiple(col("second") + offset, HOUR) for offset in (0, MINUTE - 1)
    )
    exploded_df = counts_df.withColumn(
        "hour", explode(sequence(first_hour, last_hour, lit(HOUR)))
    )
    return exploded_df.withColumn("window_start", timestamp_seconds("hour"))


def _bursting_seconds(counts_df: DataFrame) -> DataFrame:
    rolling_window = (
        Window.partitionBy(_CLIENT_HOUR_KEY)
        .orderBy("second")
        .rangeBetween(1 - MINUTE, 0)
    )
    event_time = timestamp_seconds("second")
    return (
        counts_df.withColumn("peak_load", F.sum("count").over(rolling_window))
        .filter(
            f"peak_load >= {BURST_THRESHOLD} AND second >= unix_seconds(window_start)"
        )
        .select(
            "ip",
            utc_date("window_start").alias("burst_date"),
            event_time.alias("first_burst_at"),
            event_time.alias("last_burst_at"),
            "peak_load",
        )
    )
