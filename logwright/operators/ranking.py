"""Ranking operators that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from logwright.operators.hot_groups import with_group_minimum
from logwright.workspace import materialize

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame, order: Order, limit: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    top_n = df.orderBy(*order).limit(limit)
    return top_n.select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``rank_no``.

    Spark also applies the limit before the shuffle, so tasks emit at most ``limit`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def number_rows(df: DataFrame, order: Order, group: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank_no`` within each group. ``order`` must not produce ties.

    A ranking window would sort each group in a single task. This uses a range-partitioned sort and
    collects only each partition's size and first ID to convert local positions into global ones.
    """
    position_cols = {
        "_chunk": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*group, *order).withColumns(position_cols))
    partitions = sorted(
        ordered.groupBy("_chunk").agg(count("*"), F.min("_place")).collect()
    )
    starts = accumulate((size for _, size, _ in partitions), initial=0)
    offsets = {
        pid: start - first_id for (pid, _, first_id), start in zip(partitions, starts)
    }
    literals = ", ".join(
        f"{offsets.get(pid, 0)}L" for pid in range(max(offsets, default=0) + 1)
    )
    indexed = ordered.withColumn("_place", expr(f"_place + array({literals})[_chunk]"))
    if group:
        indexed = with_group_minimum(
            indexed, group, "_place", "_first", sum(p[1] for p in partitions)
        )
        indexed = indexed.withColumn("_place", expr("_place - _first"))
    return indexed.selectExpr(*df.columns, "CAST(_place + 1 AS INT) AS rank_no")
