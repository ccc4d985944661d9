"""Structured Streaming jobs that update tables incrementally as log lines arrive.

Each ``start_*`` function takes a streaming DataFrame, a warehouse and a checkpoint location, and
returns the running query. Restarting from the same checkpoint resumes without loss or duplicates.
Extra keyword arguments configure the trigger, for example ``processingTime="1 minute"``.
"""
