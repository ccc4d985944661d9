"""Named queries: functions of ``(spark, data_dir)`` that run an operator or a job end to end.

Queries treat the datasets in ``logwright.sources.datasets`` as read-only. A query that writes uses
its own archive and tables in the shared directory, and reads its result back from there.

Each module has a companion ``*_sql`` module that defines the expected results in DuckDB SQL. This
reference SQL shares no code with the Spark jobs, and the tests compare the two.
"""
