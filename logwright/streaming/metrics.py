"""Incrementally update hourly metrics and daily client rankings, allowing arbitrarily late data.

Lateness is unbounded, so no watermark can close a window or a date. The metrics need exact
percentiles, so their state is a table of latency histograms. The ranking needs only running
totals, which are kept in Spark's state store.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.measures import to_hundredths, rounded_mean
from logwright.functions.pruning import collect_distinct_dates
from logwright.jobs import late_safe
from logwright.operators.clients import PROFILE_MEASURES, rank_clients
from logwright.operators.parsing import parse_requests
from logwright.schemas import TableSpec
from logwright.settings import Settings
from logwright.sinks.table import Snapshot
from logwright.sinks.warehouse import Warehouse
from logwright.streaming.batches import Batch, start_batches, state_on_disk
from logwright.workspace import scratch_tables

_CLIENT_KEY = {"log_date": "DATE", "ip": "STRING"}
LIVE_TOP_IPS = TableSpec(
    "live_top_ips",
    _CLIENT_KEY
    | {
        "rank_no": "INT",
        "request_count": "BIGINT",
        "unique_endpoints": "BIGINT",
        "avg_response_ms": "DOUBLE",
    },
    folder_per_date=False,
)


def start_hourly_metrics(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    **trigger: Any,
) -> StreamingQuery:
    """After each batch, upsert the late-safe metrics for the affected endpoints and hours."""
    histograms = warehouse.table(late_safe.LATENCY_HISTOGRAMS)

    def refresh_metrics(snapshot: Snapshot, added: Snapshot) -> None:
        late_safe.refresh_metrics(warehouse, snapshot, added.read(), added.dates)

    def process_batch(batch: Batch) -> None:
        requests = parse_requests(
            batch.rows, settings.log_format, settings.window_size_hours
        )
        batch_histograms = late_safe.build_latency_histograms(requests)
        batch.append_once(
            histograms, batch_histograms, refresh_metrics, late_safe.merge_tallies
        )

    tables = [histograms, warehouse.table(late_safe.METRIC_REVISIONS)]
    return start_batches(lines, checkpoint, process_batch, tables, trigger)


def start_top_clients(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    state_partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """After each batch, overwrite the client ranking for the affected dates.

    Counts never decrease, so the new top N come from the previous top N and the batch's clients.
    """
    ranking = warehouse.table(LIVE_TOP_IPS)

    def process_batch(batch: Batch) -> None:
        with scratch_tables(warehouse.spark) as save:
            batch_top_n = save(rank_clients(batch.rows, settings.top_clients))
            current = ranking.snapshot()
            candidates = batch_top_n.unionByName(
                current.read(collect_distinct_dates(batch_top_n, "log_date"))
            )
            latest_aggs = (
                max_by(name, "request_count").alias(name) for name in PROFILE_MEASURES
            )
            profiles = candidates.groupBy(*_CLIENT_KEY).agg(*latest_aggs)
            current.replacing(rank_clients(profiles, settings.top_clients)).commit()

    profiles = _aggregate_client_profiles(
        parse_requests(lines, settings.log_format, times=False)
    )
    with state_on_disk(lines.sparkSession, state_partitions):
        return start_batches(
            profiles, checkpoint, process_batch, [ranking], trigger, "update"
        )


def _aggregate_client_profiles(requests: DataFrame) -> DataFrame:
    """Aggregate a stream into client profiles, deduplicating visits to count distinct endpoints."""
    latencies = requests.select(
        *_CLIENT_KEY, to_hundredths("response_time_ms").alias("latency")
    )
    endpoints = requests.select(*_CLIENT_KEY, "endpoint").dropDuplicates()
    return (
        latencies.unionByName(endpoints, allowMissingColumns=True)
        .groupBy(*_CLIENT_KEY)
        .agg(
            count("latency").alias("request_count"),
            count("endpoint").alias("unique_endpoints"),
            rounded_mean(F.sum("latency"), count("latency")).alias("avg_response_ms"),
        )
    )
