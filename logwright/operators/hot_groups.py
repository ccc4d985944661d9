"""Skew-safe aggregations and joins for data in which one group may hold most of the rows.

A window function sends each group to a single task, so it is used only when ``row_count``, an upper
bound on the total rows, is small enough. Otherwise rows are salted, partially aggregated per salt,
merged per group, and the result is joined back on key and salt. The salted path reads ``rows``
twice. Group keys must not be null.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

# Maximum number of narrow rows from one group that a single task should process.
ROWS_PER_TASK = 500_000

# Salts are hash-partitioned, so several small buckets per task balance better than one large one.
_SALTS_PER_TASK = 16


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and averages at most ``ROWS_PER_TASK`` rows each."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def with_group_minimum(
    rows: DataFrame, group: Sequence[str], value: str, name: str, row_count: int
) -> DataFrame:
    """Add a column with the minimum ``value`` in each row's group."""
    return _with_aggregate(rows, group, F.min, col(value), name, row_count)


def with_group_size(
    rows: DataFrame, group: Sequence[str], name: str, row_count: int
) -> DataFrame:
    """Add a column with the number of rows in each row's group."""
    return _with_aggregate(rows, group, F.sum, lit(1), name, row_count)


def salted_join(
    rows: DataFrame, lookup: DataFrame, group: Sequence[str], how: str, row_count: int
) -> DataFrame:
    """Join a lookup table with at most one row per group, replicated across the group's salts."""
    if row_count <= ROWS_PER_TASK:
        return rows.join(lookup, list(group), how)
    salted = _with_salt(rows, row_count)
    replicated = salted.select(*group, "_salt").distinct().join(lookup, list(group))
    return salted.join(replicated, [*group, "_salt"], how).drop("_salt")


def _with_salt(rows: DataFrame, row_count: int) -> DataFrame:
    num_salts = _SALTS_PER_TASK * math.ceil(row_count / ROWS_PER_TASK)
    return rows.withColumn("_salt", pmod(xxhash64(*rows.columns), lit(num_salts)))


def _with_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
    name: str,
    row_count: int,
) -> DataFrame:
    group_window = Window.partitionBy(*group)
    if row_count <= ROWS_PER_TASK:
        return rows.withColumn(name, agg_func(value).over(group_window))
    salted = _with_salt(rows, row_count)
    per_salt = salted.groupBy(*group, "_salt").agg(agg_func(value).alias(name))
    per_group = per_salt.withColumn(name, agg_func(col(name)).over(group_window))
    return salted.join(per_group, [*group, "_salt"]).select(*rows.columns, name)
