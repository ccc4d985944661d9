"""Table definitions (columns, constraints, keys and layout) shared by sinks and checks."""

from dataclasses import dataclass, replace

METRIC_KEY = ("window_start", "endpoint", "status_category")
METRIC_MEASURES = (
    "request_count",
    "error_rate",
    "avg_response_ms",
    "p95_response_ms",
    "total_bytes",
)

# Columns populated by the sink.
AUDIT_COLUMNS = ("id", "loaded_at", "rejected_at")


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and layout of a date-partitioned table.

    Attributes:
        columns: the SQL type of each column. ``VARCHAR`` and ``DECIMAL`` sizes act as constraints.
        date_column: the partition column. ``window_date`` is derived from ``window_start``.
        order: the sort order within a date, which lets filters on these columns skip row groups.
        optional: the nullable columns.
        years: the inclusive range of years allowed in timestamps, or ``None`` if unrestricted.
        takes_nul: whether strings may contain the NUL character (U+0000).
        folder_per_date: false if partitions are so small that a load's dates should share files.
        shuffled: false if the input is already grouped by date and too large to shuffle again.
    """

    name: str
    columns: dict[str, str]
    date_column: str = "log_date"
    order: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    years: tuple[int, int] | None = None
    takes_nul: bool = True
    folder_per_date: bool = True
    shuffled: bool = True

    @property
    def spark_types(self) -> dict[str, str]:
        """The Spark type of each column, with ``VARCHAR`` mapped to ``STRING``."""
        return {
            name: "STRING" if sql_type.startswith("VARCHAR") else sql_type
            for name, sql_type in self.columns.items()
        }

    @property
    def data_columns(self) -> list[str]:
        """The non-audit columns that an input batch must provide."""
        return [name for name in self.columns if name not in AUDIT_COLUMNS]


def ddl(types: dict[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


HOURLY_METRICS = TableSpec(
    "hourly_metrics",
    {
        "window_start": "TIMESTAMP",
        "endpoint": "VARCHAR(200)",
        "status_category": "VARCHAR(10)",
        "request_count": "BIGINT",
        "error_rate": "DECIMAL(5,2)",
        "avg_response_ms": "DECIMAL(10,2)",
        "p95_response_ms": "DECIMAL(10,2)",
        "total_bytes": "BIGINT",
        "log_date": "DATE",
        "loaded_at": "TIMESTAMP",
    },
    date_column="window_date",
    order=("endpoint", "window_start", "status_category"),
    optional=("loaded_at",),
)

UPGRADED_METRICS = replace(
    HOURLY_METRICS,
    columns=HOURLY_METRICS.columns
    | {
        "sample_size_warning": "BOOLEAN",
        "bytes_per_second": "DOUBLE",
        "p99_response_ms": "DOUBLE",
    },
    optional=("loaded_at", "p99_response_ms"),
)

DAILY_METRICS = replace(
    HOURLY_METRICS,
    name="daily_metrics",
    columns={
        name: HOURLY_METRICS.columns[name] for name in METRIC_KEY + METRIC_MEASURES
    },
    optional=("error_rate", "avg_response_ms", "p95_response_ms"),
    folder_per_date=False,
)

REJECTED_LOGS = TableSpec(
    "rejected_logs",
    {
        "id": "BIGINT",
        "raw_line": "STRING",
        "rejection_reason": "VARCHAR(200)",
        "log_date": "DATE",
        "rejected_at": "TIMESTAMP",
    },
    order=("rejection_reason",),
    optional=("rejected_at",),
)

TOP_IPS = TableSpec(
    "top_ips",
    {
        "id": "BIGINT",
        "ip": "VARCHAR(45)",
        "request_count": "BIGINT",
        "unique_endpoints": "BIGINT",
        "avg_response_ms": "DECIMAL(10,2)",
        "log_date": "DATE",
        "loaded_at": "TIMESTAMP",
    },
    optional=("loaded_at",),
    folder_per_date=False,
)
