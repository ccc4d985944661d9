"""Parquet input datasets for the named queries, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from logwright.schemas import HOURLY_METRICS, REJECTED_LOGS, TOP_IPS, ddl

LINES_SCHEMA = "line_id BIGINT, log_date DATE, server_name STRING, raw_line STRING"
DELIVERIES_SCHEMA = (
    "file_id BIGINT, object_key STRING, delivered_at TIMESTAMP, body BINARY"
)

SCHEMAS = {
    "access_lines": LINES_SCHEMA,
    "resent_lines": LINES_SCHEMA,
    "mixed_lines": LINES_SCHEMA,
    "log_files": DELIVERIES_SCHEMA,
    "stored_metrics": ddl(HOURLY_METRICS.spark_types),
    "stored_rejects": ddl(REJECTED_LOGS.spark_types),
    "stored_top_ips": ddl(TOP_IPS.spark_types),
    "incidents": "incident_id BIGINT, endpoint STRING, started_at TIMESTAMP, ended_at TIMESTAMP",
    "ip_labels": "ip STRING, is_bot BOOLEAN, reviewed_at TIMESTAMP",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
