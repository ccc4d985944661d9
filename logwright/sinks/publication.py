"""Publish manifests so that the Parquet tables can be read without this package.

Table directories also contain superseded and uncommitted rows, so each table has versioned
manifests at a fixed location, ``published/<table>``. A manifest is one line of JSON, written
atomically, with its version in ``edition``. Its ``sql`` is a Spark SQL query that returns each row
of one committed snapshot exactly once. For other engines, ``parts`` lists the directories and the
date to read from each. No data is copied.
"""

import re

from logwright import filesystem
from logwright.schemas import (
    DAILY_METRICS,
    HOURLY_METRICS,
    REJECTED_LOGS,
    TOP_IPS,
    TableSpec,
)
from logwright.sinks.table import Snapshot, empty_result_sql
from logwright.sinks.warehouse import Warehouse

PUBLISHED_TABLES = (HOURLY_METRICS, DAILY_METRICS, REJECTED_LOGS, TOP_IPS)


def location(warehouse: Warehouse, spec: TableSpec) -> str:
    """Return the directory containing a table's published manifests."""
    return f"{warehouse.root}/published/{spec.name}"


def publish(warehouse: Warehouse, spec: TableSpec, schema: str | None = None) -> int:
    """Publish a new manifest if the table has changed, and return the latest version.

    If ``schema`` is set, also create or update a view named after the table in that catalog schema.
    """
    manifest_log = filesystem.CommitLog(warehouse.spark, location(warehouse, spec))
    snapshot = warehouse.table(spec).snapshot()
    version = manifest_log.version()
    sql = _snapshot_sql(snapshot)
    if manifest_log.read(version).get("sql") != sql:
        version += 1
        parts = [
            {"folder": snapshot.table.folder(p), "date": p.date}
            for p in sorted(snapshot.parts)
        ]
        manifest_log.write(version, {"edition": version, "sql": sql, "parts": parts})
    if schema:
        if not re.fullmatch(r"\w+(\.\w+)?", schema):
            raise ValueError(f"not a plain schema name: {schema}")
        warehouse.spark.sql(f"CREATE VIEW IF NOT EXISTS {schema}.{spec.name} AS {sql}")
        warehouse.spark.sql(f"ALTER VIEW {schema}.{spec.name} AS {sql}")
    return version


def publish_all(warehouse: Warehouse, schema: str | None = None) -> None:
    """Publish the result tables and the daily metrics."""
    for spec in PUBLISHED_TABLES:
        publish(warehouse, spec, schema)


def _snapshot_sql(snapshot: Snapshot) -> str:
    base_path = filesystem.qualify_path(
        snapshot.table.spark, snapshot.table.data_folder
    )
    escaped_base_path = base_path.replace("\\", "\\\\").replace("'", "\\'")
    selects = (
        f"SELECT {', '.join(snapshot.types)} "
        f"FROM parquet.`{filesystem.escape_glob(base_path)}/{{{','.join(selection.folders)}}}` "
        f"WITH ('basePath' = '{escaped_base_path}') WHERE {selection.condition}"
        for selection in snapshot.selections()
    )
    return " UNION ALL ".join(selects) or empty_result_sql(snapshot.types)
