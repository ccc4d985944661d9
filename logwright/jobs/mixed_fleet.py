"""Compute combined hourly metrics for servers that use different log formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logwright.operators.metrics import timed_count, compute_window_metrics
from logwright.operators.mixed_formats import parse_mixed_lines
from logwright.operators.parsing import get_rejected_lines, get_valid_requests
from logwright.schemas import TableSpec
from logwright.sinks.warehouse import Warehouse
from logwright.workspace import materialize, scratch_tables

QUARANTINED_LINES = TableSpec(
    "quarantine/mixed_lines",
    {
        "line_id": "BIGINT",
        "log_date": "DATE",
        "server_name": "STRING",
        "raw_line": "STRING",
        "log_format": "STRING",
        "rejection_reason": "STRING",
    },
    folder_per_date=False,
)


def compute_fleet_metrics(
    lines: DataFrame, warehouse: Warehouse, window_hours: int = 1
) -> DataFrame:
    """Compute metrics across all dates and formats, and quarantine rejected lines in full.

    Not every format includes latency, so ``timed_count`` reports how many requests contribute to
    the mean and the percentile.
    """
    rejected_text = expr("IF(rejection_reason IS NULL, NULL, raw_line)")
    pruned = parse_mixed_lines(lines, window_hours).withColumn(
        "raw_line", rejected_text
    )
    unused_cols = ("ip", "timestamp", "method", "status_code")
    with scratch_tables(warehouse.spark) as save:
        parsed = save(pruned.drop(*unused_cols))
        warehouse.table(QUARANTINED_LINES).snapshot().replacing(
            get_rejected_lines(parsed)
        ).commit()
        return materialize(
            compute_window_metrics(
                get_valid_requests(parsed), scope=(), timed_count=timed_count()
            )
        )
