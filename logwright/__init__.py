"""Web-server access-log analytics on Spark: parsing, metrics, idempotent loads and alerts."""

__version__ = "0.1.0"
