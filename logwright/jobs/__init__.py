"""Batch jobs that read sources and write tables. Each is safe to retry after a failure."""
