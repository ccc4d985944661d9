"""Raise error alerts at the exact line that crosses the threshold, and finalize them later.

An alert is written in the same batch as the line that triggers it. Once its window closes, a
verdict confirms it, or withdraws it if later successful requests have lowered the error rate. Both
tables are append-only. The underlying counts are committed last, so a retried batch produces the
same result as its first attempt.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.measures import is_error
from logwright.functions.pruning import window_date, prune_to_matching_windows
from logwright.operators.parsing import parse_requests
from logwright.schemas import TableSpec
from logwright.settings import Settings
from logwright.sinks.table import Dates, Snapshot
from logwright.sinks.warehouse import Warehouse
from logwright.streaming.alerts import ALERT_SLIDE, ALERT_WINDOW, is_failing
from logwright.streaming.batches import (
    Batch,
    is_timestamp_plausible,
    start_batches,
    with_line_id,
)
from logwright.workspace import scratch_tables

_KEY = {"window_start": "TIMESTAMP", "endpoint": "STRING"}
_COUNTS = {"request_count": "BIGINT", "error_count": "BIGINT"}
_RAISE = {
    "raised_line_id": "BIGINT",
    "requests_at_raise": "BIGINT",
    "errors_at_raise": "BIGINT",
}
_CHUNK = [*_KEY, "log_date", "chunk"]

# Maximum line ids per chunk. Bounds the sort in each task, even for a hot endpoint.
CHUNK_LINES = 1 << 16

WINDOW_COUNTS = TableSpec(
    "alert_window_counts", _KEY | _COUNTS, "window_date", ("window_start",)
)
RAISED_ALERTS = TableSpec(
    "raised_alerts", _KEY | _RAISE, "window_date", folder_per_date=False
)
ALERT_VERDICTS = TableSpec(
    "alert_verdicts",
    _KEY | _COUNTS | {"outcome": "STRING"},
    "window_date",
    folder_per_date=False,
)


def start_alert_lifecycle(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    **trigger: Any,
) -> StreamingQuery:
    """Raise alerts immediately, in ``log_date`` and ``line_id`` order, and finalize them later.

    A window closes once requests arrive with event times ``settings.alert_wait_minutes`` past its
    end. Requests with implausible timestamps are ignored.
    """
    tables = [
        warehouse.table(spec) for spec in (WINDOW_COUNTS, RAISED_ALERTS, ALERT_VERDICTS)
    ]
    counts, alerts, verdicts = tables
    delay = expr(
        f"INTERVAL {ALERT_WINDOW} + INTERVAL {settings.alert_wait_minutes} minutes"
    )

    def finalize_closed_windows(snapshot: Snapshot, added: Snapshot) -> None:
        watermark = F.max("window_start") - delay
        watermark_exprs = unix_seconds(watermark), window_date(watermark).cast("string")
        watermark_secs, watermark_date = added.read().agg(*watermark_exprs).first()
        current = verdicts.snapshot().compacted()
        open_dates = {
            day for day in snapshot.dates if day >= current.notes.get("horizon", "")
        }
        outcomes = _evaluate_open_alerts(
            warehouse, snapshot, open_dates.union(added.dates)
        )
        closed = outcomes.filter(
            col("window_start") <= timestamp_seconds(lit(watermark_secs))
        )
        current.adding(closed).noting(horizon=watermark_date).commit()

    def process_batch(batch: Batch) -> None:
        with scratch_tables(warehouse.spark) as save:
            parsed = parse_requests(with_line_id(batch.rows), settings.log_format)
            valid = parsed.filter(is_timestamp_plausible())
            failed = is_error().cast("long").alias("failed")
            requests = save(
                valid.select("log_date", "line_id", "timestamp", "endpoint", failed)
            )
            requests = _assign_windows_and_chunks(requests)
            chunks = save(
                requests.groupBy(_CHUNK).agg(*_count_aggregates(lit(1), col("failed")))
            )

            def update_alerts(snapshot: Snapshot, added: Snapshot) -> None:
                prior = prune_to_matching_windows(
                    snapshot.since(added).read(added.dates), chunks
                )
                candidates = _find_candidate_chunks(chunks, prior)
                new_candidates = candidates.join(
                    alerts.read(added.dates), [*_KEY], "left_anti"
                )
                batch.append_once(
                    alerts, _find_first_threshold_crossings(requests, new_candidates)
                )
                finalize_closed_windows(snapshot, added)

            batch.append_once(
                counts, _merge_counts(chunks), update_alerts, _merge_counts
            )

    return start_batches(lines, checkpoint, process_batch, tables, trigger)


def finalize_open_alerts(warehouse: Warehouse) -> None:
    """Confirm or withdraw all open alerts. Call this only when no more input will arrive."""
    counts = warehouse.table(WINDOW_COUNTS).snapshot()
    warehouse.table(ALERT_VERDICTS).snapshot().adding(
        _evaluate_open_alerts(warehouse, counts, None)
    ).commit()


def alert_history(warehouse: Warehouse) -> DataFrame:
    """Return all raised alerts. Final counts and ``outcome`` are null for open alerts."""
    return warehouse.read(RAISED_ALERTS).join(
        warehouse.read(ALERT_VERDICTS), [*_KEY], "left"
    )


def _assign_windows_and_chunks(requests: DataFrame) -> DataFrame:
    window_start = window("timestamp", ALERT_WINDOW, ALERT_SLIDE)["start"].alias(
        "window_start"
    )
    return requests.select(
        "*", window_start, expr(f"line_id DIV {CHUNK_LINES} AS chunk")
    )


def _count_aggregates(requests: Column, errors: Column) -> list[Column]:
    return [F.sum(requests).alias("request_count"), F.sum(errors).alias("error_count")]


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY).agg(
        *_count_aggregates(col("request_count"), col("error_count"))
    )


def _find_candidate_chunks(chunks: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Return the chunks that would cross the threshold if all their errors came first.

    Each row includes the running request and error totals before that chunk.
    """
    window_spec = Window.partitionBy(*_KEY).orderBy("log_date", "chunk")
    requests, errors = (F.sum(c).over(window_spec) - col(c) for c in _COUNTS)
    # Counts from earlier batches have a null log_date and chunk, so they sort first.
    running_totals = chunks.unionByName(
        prior_counts, allowMissingColumns=True
    ).withColumns({"requests_before": requests, "errors_before": errors})
    worst_case = (
        col(c) + col("error_count") for c in ("requests_before", "errors_before")
    )
    return running_totals.filter(is_failing(*worst_case)).drop(*_COUNTS)


def _find_first_threshold_crossings(
    requests: DataFrame, chunks: DataFrame
) -> DataFrame:
    window_spec = Window.partitionBy(_CHUNK).orderBy("line_id")
    cumulative = requests.join(chunks, _CHUNK).select(
        *_CHUNK,
        col("line_id").alias("raised_line_id"),
        (col("requests_before") + count("*").over(window_spec)).alias(
            "requests_at_raise"
        ),
        (col("errors_before") + F.sum("failed").over(window_spec)).alias(
            "errors_at_raise"
        ),
    )
    crossings = cumulative.filter(
        is_failing(col("requests_at_raise"), col("errors_at_raise"))
    )
    first_crossing = F.min(struct("log_date", *_RAISE)).alias("first")
    return crossings.groupBy(*_KEY).agg(first_crossing).select(*_KEY, "first.*")


def _evaluate_open_alerts(
    warehouse: Warehouse, counts: Snapshot, dates: Dates | None
) -> DataFrame:
    """Compute outcomes for open alerts on ``dates`` (all dates if None) from the current counts."""
    verdicts = warehouse.table(ALERT_VERDICTS).read(dates)
    open_alerts = (
        warehouse.table(RAISED_ALERTS).read(dates).join(verdicts, [*_KEY], "left_anti")
    )
    totals = _merge_counts(counts.read(dates).join(open_alerts, [*_KEY], "left_semi"))
    is_confirmed = is_failing(col("request_count"), col("error_count"))
    return totals.withColumn(
        "outcome", when(is_confirmed, "confirmed").otherwise("withdrawn")
    )
