"""Route incoming log lines to the request, rejected-line and dead-letter tables."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from logwright.operators.parsing import (
    dead_letters_of,
    parse_lines,
    get_rejected_lines,
    get_valid_requests,
)
from logwright.schemas import REJECTED_LOGS, TableSpec
from logwright.settings import Settings
from logwright.sinks.publication import publish
from logwright.sinks.quarantine import violates_constraints, get_invalid_rows
from logwright.sinks.warehouse import Warehouse
from logwright.streaming.batches import Batch, start_batches, with_line_id
from logwright.workspace import scratch_tables, run_concurrently

REQUESTS = TableSpec(
    "requests",
    {
        "ip": "STRING",
        "timestamp": "TIMESTAMP",
        "method": "STRING",
        "endpoint": "STRING",
        "status_code": "INT",
        "status_category": "STRING",
        "bytes_sent": "BIGINT",
        "response_time_ms": "DOUBLE",
        "window_start": "TIMESTAMP",
        "log_date": "DATE",
    },
    shuffled=False,
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    {"raw_line": "STRING", "rejection_reason": "STRING", "log_date": "DATE"},
)


def start_routing(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    **trigger: Any,
) -> StreamingQuery:
    """Append each line exactly once, as a typed request or as a rejected line with its reason."""
    requests = warehouse.table(REQUESTS)
    rejected = warehouse.table(REJECTED_LINES)

    def process_batch(batch: Batch) -> None:
        parsed = parse_lines(
            batch.rows, settings.log_format, settings.window_size_hours
        )
        rejected_text = when(isnotnull("rejection_reason"), col("raw_line"))
        parsed = parsed.withColumn("raw_line", rejected_text).persist()
        try:
            run_concurrently(
                warehouse.spark,
                lambda: batch.append_once(requests, get_valid_requests(parsed)),
                lambda: batch.append_once(rejected, get_rejected_lines(parsed)),
            )
        finally:
            parsed.unpersist()

    return start_batches(
        lines, checkpoint, process_batch, [requests, rejected], trigger
    )


def start_dead_letters(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    **trigger: Any,
) -> StreamingQuery:
    """Append malformed lines to the dead-letter table, deduplicated by text and date.

    Lines are deduplicated against the table itself, so a retried batch adds nothing. Lines that
    violate its constraints are all quarantined, including duplicates, and the batch id makes that
    write idempotent.
    """
    tables = [warehouse.table(REJECTED_LOGS), warehouse.quarantine.table(REJECTED_LOGS)]

    def write_dead_letters(dead_letters: DataFrame) -> None:
        valid = dead_letters.filter(~violates_constraints(REJECTED_LOGS))
        warehouse.stage_dead_letters(valid, datetime.now(UTC)).commit()
        publish(warehouse, REJECTED_LOGS, settings.catalog_schema)

    def process_batch(batch: Batch) -> None:
        parsed = parse_lines(with_line_id(batch.rows), settings.log_format, times=False)
        with scratch_tables(warehouse.spark) as save:
            dead_letters = save(dead_letters_of(parsed))
            run_concurrently(
                warehouse.spark,
                lambda: write_dead_letters(dead_letters),
                lambda: batch.append_once(
                    tables[1], get_invalid_rows(REJECTED_LOGS, dead_letters)
                ),
            )

    return start_batches(lines, checkpoint, process_batch, tables, trigger)
