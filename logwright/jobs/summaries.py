"""Store compact, mergeable summaries that retain percentiles and client counts after logs expire.

Both tables are partitioned by file date. Recomputing a date after a correction or late-arriving
files overwrites only that partition and leaves other dates unchanged.
"""

from pyspark.sql import DataFrame

from logwright.functions.pruning import is_in_dates
from logwright.operators.sketches import (
    client_sketches,
    latency_summaries,
    merge_latency_summaries,
)
from logwright.schemas import TableSpec
from logwright.sinks.table import Dates
from logwright.sinks.warehouse import Warehouse

LATENCY_SUMMARIES = TableSpec(
    "latency_summaries",
    {
        "log_date": "DATE",
        "window_start": "TIMESTAMP",
        "endpoint": "STRING",
        "buckets": "MAP<INT, BIGINT>",
    },
    order=("endpoint",),
)
CLIENT_SKETCHES = TableSpec(
    "client_sketches",
    {
        "log_date": "DATE",
        "endpoint": "STRING",
        "request_count": "BIGINT",
        "clients": "BINARY",
    },
    order=("endpoint",),
)


def store_latency_summaries(
    warehouse: Warehouse, requests: DataFrame, dates: Dates
) -> None:
    """Compute latency summaries from ``requests`` and overwrite the given file dates."""
    _replace(warehouse, LATENCY_SUMMARIES, latency_summaries(requests), list(dates))


def store_client_sketches(
    warehouse: Warehouse, requests: DataFrame, dates: Dates
) -> None:
    """Compute client sketches from ``requests`` and overwrite the given file dates."""
    _replace(warehouse, CLIENT_SKETCHES, client_sketches(requests), list(dates))


def merge_hourly_latency_summaries(warehouse: Warehouse) -> DataFrame:
    """Merge summaries across file dates into one per window and endpoint, including late data."""
    return merge_latency_summaries(warehouse.read(LATENCY_SUMMARIES))


def _replace(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, dates: list
) -> None:
    snapshot = warehouse.table(spec).snapshot()
    snapshot.without(dates).adding(rows.filter(is_in_dates("log_date", dates))).commit()
