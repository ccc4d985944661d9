"""Sample data and test helpers. All log lines and IP addresses, valid or malformed, are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logwright.operators.parsing import parse_requests
from logwright.sources.archive import RawArchive, day_folder

DAY = date(2024, 1, 15)
NEXT_DAY = date(2024, 1, 16)

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
LINES_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "log_date": pa.date32(),
        "server_name": "string",
        "raw_line": "string",
    }
)
DELIVERIES = pa.schema(
    {
        "file_id": pa.int64(),
        "object_key": "string",
        "delivered_at": UTC_TIMESTAMP,
        "body": pa.binary(),
    }
)


def at(hour: int = 0, minute: int = 0, second: int = 0, day: date = DAY) -> datetime:
    return datetime(day.year, day.month, day.day, hour, minute, second, tzinfo=UTC)


def line(
    ip="10.0.0.1",
    time: str | datetime = "15/Jan/2024:10:15:32 +0000",
    method="GET",
    target="/api/items?page=2",
    status=200,
    size=512,
    seconds="0.123",
) -> str:
    if isinstance(time, datetime):
        time = time.strftime("%d/%b/%Y:%H:%M:%S %z")
    return f'{ip} - - [{time}] "{method} {target} HTTP/1.1" {status} {size} {seconds}'


GOLDEN_LINES = [
    line("10.0.0.1", at(10, 0), "GET", "/a", 200, 100, "0.010"),
    line("10.0.0.1", at(10, 10), "GET", "/a?x=1", 200, 200, "0.020"),
    line("10.0.0.2", at(10, 20), "POST", "/a", 201, 300, "0.030"),
    line("10.0.0.2", at(10, 59, 59), "GET", "/a", 200, 400, "0.100"),
    line("10.0.0.1", at(10, 30), "GET", "/a", 404, 50, "0.005"),
    line("10.0.0.3", at(10, 40), "POST", "/a", 503, 0, "2.000"),
    line("10.0.0.1", at(11, 0), "GET", "/b", 302, 10, "0.001"),
    line("10.0.0.3", at(11, 15), "GET", "/b", 304, 20, "0.004"),
    "garbage",
    "",
    "garbage",
    line("10.0.0.4", at(11, 20), "GET", "/b", 999, 1, "0.001"),
]


def make_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_lines_df(spark: SparkSession, raw_lines: list | dict[date, list]) -> DataFrame:
    """Build a DataFrame of numbered log lines from a list (dated ``DAY``) or a dict keyed by date."""
    lines_by_date = raw_lines if isinstance(raw_lines, dict) else {DAY: raw_lines}
    records = [
        (day, "web-1", text) for day, lines in lines_by_date.items() for text in lines
    ]
    return spark.createDataFrame(
        make_arrow_table(((i, *row) for i, row in enumerate(records)), LINES_SCHEMA)
    )


def make_requests_df(
    spark: SparkSession, raw_lines: list | dict[date, list]
) -> DataFrame:
    return parse_requests(make_lines_df(spark, raw_lines))


def object_key(day: date = DAY, name: str = "web") -> str:
    return f"raw-logs/{day_folder(day)}/{name}.log"


def write_log_file(
    archive: RawArchive, day: date, content: list[str] | bytes, name="server.log"
) -> Path:
    """Write a log file to a local archive, simulating a server's log shipper."""
    path = Path(archive.root, archive.layout.folder(day), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    data = (
        content
        if isinstance(content, bytes)
        else "".join(f"{x}\n" for x in content).encode()
    )
    path.write_bytes(data)
    return path


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for value, in rows(df, column)]
