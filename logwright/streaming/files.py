"""Aggregate traffic from log files with at-least-once delivery."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, nvl2
from pyspark.sql.streaming import StreamingQuery

from logwright.functions.clock import utc_date
from logwright.functions.measures import try_sum_bytes
from logwright.operators.parsing import parse_requests
from logwright.schemas import TableSpec
from logwright.settings import Settings
from logwright.sinks.warehouse import Warehouse
from logwright.sources import deliveries as files
from logwright.streaming.batches import Batch, start_batches, state_on_disk
from logwright.workspace import scratch_tables, run_concurrently

_TRAFFIC_KEY = {"window_start": "TIMESTAMP", "status_category": "STRING"}
TRAFFIC_COUNTS = TableSpec(
    "delivered_traffic",
    _TRAFFIC_KEY | {"request_count": "BIGINT", "total_bytes": "BIGINT"},
    date_column="window_date",
    folder_per_date=False,
)
QUARANTINED_FILES = TableSpec(
    "quarantine/streamed_deliveries",
    {
        "file_id": "BIGINT",
        "object_key": "STRING",
        "delivered_at": "TIMESTAMP",
        "body": "BINARY",
        "defect": "STRING",
        "delivery_date": "DATE",
    },
    date_column="delivery_date",
    folder_per_date=False,
)


def start_file_intake(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = Settings(),
    state_partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start a stream that deduplicates files by content and aggregates their requests.

    Content digests stay in Spark's state store indefinitely, so duplicates are dropped however
    late they arrive. Each batch looks up only its own digests.
    """
    traffic = warehouse.table(TRAFFIC_COUNTS)
    quarantine = warehouse.table(QUARANTINED_FILES)
    validated = deliveries.withColumns(
        {"defect": files.defect(), "delivery_date": utc_date("delivered_at")}
    )
    # Key unreadable files by file id rather than content, so that every one is quarantined.
    dedup_key = nvl2(
        "defect", col("file_id").cast("string").cast("binary"), files.content_digest()
    )
    deduped = validated.withColumn("identity", dedup_key).dropDuplicates(["identity"])

    def aggregate_traffic(valid_files: DataFrame) -> DataFrame:
        lines = valid_files.select(explode(files.body_lines()).alias("raw_line"))
        requests = parse_requests(
            lines, settings.log_format, settings.window_size_hours
        )
        return _merge_traffic(
            requests.selectExpr(
                *_TRAFFIC_KEY, "1 request_count", "bytes_sent total_bytes"
            )
        )

    def process_batch(batch: Batch) -> None:
        with scratch_tables(warehouse.spark) as save:
            batch_df = save(batch.rows)
            counts = aggregate_traffic(batch_df.filter("defect IS NULL"))
            run_concurrently(
                warehouse.spark,
                lambda: batch.append_once(traffic, counts, fold=_merge_traffic),
                lambda: batch.append_once(
                    quarantine, batch_df.filter("defect IS NOT NULL")
                ),
            )

    with state_on_disk(deliveries.sparkSession, state_partitions):
        return start_batches(
            deduped, checkpoint, process_batch, [traffic, quarantine], trigger
        )


def delivered_traffic(warehouse: Warehouse) -> DataFrame:
    """Return request and byte totals per window and status category for all ingested files."""
    return _merge_traffic(warehouse.read(TRAFFIC_COUNTS))


def _merge_traffic(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_TRAFFIC_KEY).agg(
        F.sum("request_count").alias("request_count"),
        try_sum_bytes("total_bytes").alias("total_bytes"),
    )
