"""Incremental hourly metrics that late-arriving lines add to rather than overwrite.

Exact percentiles cannot be merged, but their underlying latency histograms can. These are stored in
a second table, partitioned by window date. Each load appends its histograms and recomputes only the
affected endpoint-hours, without rereading the raw logs of earlier loads. The recomputed rows are
appended as a new revision of their keys, so a late line does not rewrite its whole date partition.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, try_sum

from logwright.functions.clock import utc_date
from logwright.functions.measures import try_sum_bytes
from logwright.functions.pruning import (
    collect_distinct_dates,
    is_in_dates,
    prune_to_matching_windows,
)
from logwright.operators.metrics import metrics_from_histogram
from logwright.operators.percentiles import LATENCY, build_histogram
from logwright.schemas import METRIC_KEY, TableSpec
from logwright.sinks.table import Dates, Snapshot
from logwright.sinks.warehouse import Warehouse

_KEY_COLUMNS = {
    "window_start": "TIMESTAMP",
    "endpoint": "STRING",
    "status_category": "STRING",
}
_SUM_COLUMNS = {"total_bytes": "BIGINT", "late_count": "BIGINT"}
_DERIVED_COLUMNS = {
    "error_rate": "DOUBLE",
    "avg_response_ms": "DOUBLE",
    "p95_response_ms": "DOUBLE",
}
_METADATA_COLUMNS = {"log_date": "DATE", "revision": "BIGINT"}
_WINDOW_ENDPOINT_KEY = ["window_start", "endpoint"]

LATENCY_HISTOGRAMS = TableSpec(
    "latency_tallies",
    _KEY_COLUMNS
    | {"log_date": "DATE", LATENCY: "DOUBLE", "request_count": "BIGINT"}
    | _SUM_COLUMNS,
    date_column="window_date",
    order=("window_start",),
)
METRIC_REVISIONS = TableSpec(
    "late_safe_revisions",
    _KEY_COLUMNS
    | {"request_count": "BIGINT"}
    | _DERIVED_COLUMNS
    | _SUM_COLUMNS
    | _METADATA_COLUMNS,
    date_column="window_date",
    order=("endpoint", "window_start"),
)


def late_safe_metrics(
    warehouse: Warehouse, window_dates: Dates | None = None
) -> DataFrame:
    """Return the latest revision of each metric key, optionally limited to ``window_dates``."""
    revisions = warehouse.table(METRIC_REVISIONS).read(window_dates)
    return _get_latest_revisions(revisions).drop(*_METADATA_COLUMNS)


def load_late_safe(
    warehouse: Warehouse, requests: DataFrame, dates: Iterable[date]
) -> None:
    """Load requests for the given file dates, replacing earlier batch or streaming loads of them.

    The histograms are committed last, so a retry after a failure starts from the same state.
    """
    dates = set(map(str, dates))
    date_filter = is_in_dates("log_date", dates)
    current = warehouse.table(LATENCY_HISTOGRAMS).snapshot()
    loaded_dates = set(current.notes.get("log_dates", ()))

    maybe_loaded = dates & loaded_dates or "batches" in current.notes
    stale = (
        current.reached_by(dates).scan(None if maybe_loaded else ()).filter(date_filter)
    )
    stale_dates = collect_distinct_dates(stale, "window_date")
    cleared = current
    if stale_dates:
        cleared = current.without(stale_dates).adding(
            current.read(stale_dates).filter(~date_filter)
        )

    updated = cleared.adding(build_latency_histograms(requests.filter(date_filter)))
    added = updated.since(cleared)
    affected_keys = (
        added.read()
        .select(_WINDOW_ENDPOINT_KEY)
        .union(stale.select(_WINDOW_ENDPOINT_KEY))
    )
    refresh_metrics(warehouse, updated, affected_keys, added.dates, stale_dates)
    updated.noting(log_dates=sorted(loaded_dates | dates)).commit()


def build_latency_histograms(requests: DataFrame) -> DataFrame:
    """Build latency histogram rows. A request is late if its UTC date precedes its file date."""
    late_count = count_if(utc_date("timestamp") < col("log_date")).alias("late_count")
    total_bytes = try_sum("bytes_sent").alias("total_bytes")
    return build_histogram(requests, (*METRIC_KEY, "log_date"), total_bytes, late_count)


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Compact the histograms to one row per metric key, file date and latency."""
    return tallies.groupBy(*METRIC_KEY, "log_date", LATENCY).agg(
        F.sum("request_count").alias("request_count"),
        try_sum_bytes("total_bytes").alias("total_bytes"),
        F.sum("late_count").alias("late_count"),
    )


def refresh_metrics(
    warehouse: Warehouse,
    tallies: Snapshot,
    affected: DataFrame,
    insert_dates: Dates,
    delete_dates: Dates = (),
) -> None:
    """Recompute and commit metrics for the (window, endpoint) pairs in ``affected``.

    All status categories of a pair are recomputed together because they share its error rate.
    ``insert_dates`` and ``delete_dates`` are the window dates where histogram rows were added and
    removed. Keys can disappear only from ``delete_dates``, so only those partitions are rewritten.
    """
    table = (
        warehouse.table(METRIC_REVISIONS).snapshot().compacted(_get_latest_revisions)
    )
    keys = affected.select(_WINDOW_ENDPOINT_KEY).distinct()
    existing_dates = {*insert_dates, *delete_dates}.intersection(table.dates)
    histograms = tallies.read({*insert_dates, *delete_dates} - existing_dates)
    if existing_dates:
        matched = prune_to_matching_windows(
            tallies.read(existing_dates), affected
        ).join(keys, _WINDOW_ENDPOINT_KEY, "semi")
        histograms = histograms.unionByName(matched)
    extra_aggs = {"late_count": F.sum("late_count"), "log_date": F.min("log_date")}
    metrics = metrics_from_histogram(histograms, (), **extra_aggs)
    metrics = metrics.withColumn("revision", lit(table.version + 1))
    if delete_dates:
        metrics = metrics.unionByName(
            table.read(delete_dates).join(keys, _WINDOW_ENDPOINT_KEY, "left_anti")
        )
    table.without(delete_dates).adding(metrics).commit()


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    value_cols = (name for name in revisions.columns if name not in METRIC_KEY)
    return revisions.groupBy(*METRIC_KEY).agg(
        *(max_by(c, "revision").alias(c) for c in value_cols)
    )
