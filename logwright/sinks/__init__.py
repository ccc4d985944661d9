"""Sinks for Parquet tables and relational databases, with a quarantine for invalid rows."""
