"""Streaming queries. Each replays its full input in several micro-batches, with one restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date, unix_seconds

from logwright.jobs.late_safe import late_safe_metrics
from logwright.plans import inputs
from logwright.schemas import REJECTED_LOGS
from logwright.sinks.warehouse import Warehouse
from logwright.sources.datasets import read_dataset
from logwright.streaming import alerts, files, lifecycle, lines, metrics
from logwright.streaming.replay import StreamJob, replay_log_files, replay_rows


def stream_parse_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log lines to the request and rejected tables, then aggregate by date and outcome."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    replay_log_files(
        read_dataset(spark, data_dir, "access_lines"), lines.start_routing, warehouse
    )
    requests = warehouse.read(lines.REQUESTS).selectExpr(
        "log_date", "status_category AS outcome", "bytes_sent"
    )
    rejected = warehouse.read(lines.REJECTED_LINES).selectExpr(
        "log_date", "substring_index(rejection_reason, '=', 1)", "NULL"
    )
    return (
        requests.union(rejected)
        .groupBy("log_date", "outcome")
        .agg(expr("count(*) AS line_count"), expr("try_sum(bytes_sent) AS total_bytes"))
    )


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming hourly metrics after all input is processed."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    _replay_in_line_order(data_dir, metrics.start_hourly_metrics, warehouse)
    return late_safe_metrics(warehouse).drop("late_count")


def stream_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's top ten clients by request count after all input is processed."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    _replay_in_line_order(
        data_dir,
        _with_state_partition_per_core(spark, metrics.start_top_clients),
        warehouse,
    )
    return warehouse.read(metrics.LIVE_TOP_IPS)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead letters that the stream appends to the existing table."""
    warehouse = inputs.new_warehouse(spark, data_dir, REJECTED_LOGS)
    last_stored_id = warehouse.table(REJECTED_LOGS).snapshot().notes.get("last_id", 0)
    _replay_in_line_order(data_dir, lines.start_dead_letters, warehouse)
    new_rows = warehouse.read(REJECTED_LOGS).filter(col("id") > last_stored_id)
    return new_rows.select("log_date", "raw_line", "rejection_reason")


def stream_rolling_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return endpoint error-rate alerts over a 15-minute sliding window."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    job = _with_state_partition_per_core(spark, alerts.start_error_alerts)
    alerts.flush_error_alerts(
        warehouse, checkpoint=_replay_by_date(data_dir, job, warehouse)
    )
    return warehouse.read(alerts.ERROR_ALERTS)


def stream_alert_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error alerts raised by individual lines and whether the full window confirmed them."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    _replay_by_date(data_dir, lifecycle.start_alert_lifecycle, warehouse)
    lifecycle.finalize_open_alerts(warehouse)
    return lifecycle.alert_history(warehouse)


def stream_client_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for clients with 20 or more requests in any 60-second window."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    _replay_by_date(data_dir, alerts.start_client_bursts, warehouse)
    return warehouse.read(alerts.CLIENT_BURSTS)


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals for all delivered files, deduplicated by file content."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    deliveries = read_dataset(spark, data_dir, "log_files")
    job = _with_state_partition_per_core(spark, files.start_file_intake)
    replay_rows(deliveries, unix_seconds("delivered_at"), job, warehouse)
    return files.delivered_traffic(warehouse)


def _with_state_partition_per_core(spark: SparkSession, job: StreamJob) -> StreamJob:
    return partial(job, state_partitions=spark.sparkContext.defaultParallelism)


def _replay_in_line_order(data_dir: str, job: StreamJob, warehouse: Warehouse) -> str:
    access_lines = read_dataset(warehouse.spark, data_dir, "access_lines")
    return replay_rows(access_lines, col("line_id"), job, warehouse)


def _replay_by_date(data_dir: str, job: StreamJob, warehouse: Warehouse) -> str:
    access_lines = read_dataset(warehouse.spark, data_dir, "access_lines")
    return replay_rows(access_lines, unix_date("log_date"), job, warehouse)
