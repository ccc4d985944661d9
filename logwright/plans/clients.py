"""Client queries: request volume, sessions and abuse detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logwright.models.anomalies import compute_anomaly_scores
from logwright.models.bots import score_bots
from logwright.operators import clients, scanners
from logwright.plans import inputs
from logwright.sources.datasets import read_dataset


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, distinct endpoints and mean latency per log date and client."""
    return clients.client_profile(inputs.requests(spark, data_dir, times=False))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by request count for each log date."""
    return clients.top_clients(inputs.requests(spark, data_dir, times=False))


def suspicious_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with 20+ requests in a UTC hour, flagging those with 1,000+ as likely bots."""
    return clients.high_volume_clients(inputs.requests(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's requests into sessions with a 30-minute inactivity timeout."""
    return clients.client_sessions(inputs.requests(spark, data_dir))


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that probe nonexistent paths and group those connected by shared paths."""
    return scanners.scanner_groups(inputs.requests(spark, data_dir, times=False))


def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2024, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Predict each client's bot probability and log evaluation metrics on held-out labels."""
    labels = read_dataset(spark, data_dir, "ip_labels")
    return score_bots(inputs.requests(spark, data_dir), labels, test_from).scores


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores per client and identify the most anomalous feature."""
    return compute_anomaly_scores(inputs.requests(spark, data_dir))
