"""Skew-resistant joins and aggregations for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from logwright.workspace import materialize

BROADCAST_BYTES = 16 << 20


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt(rows: DataFrame, spread_by: Sequence[str]) -> Column:
    return pmod(xxhash64(*spread_by), lit(get_shuffle_partitions(rows)))


def with_salted_aggregate(
    rows: DataFrame,
    group_keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
    name: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add column ``name`` with the sum, minimum or maximum of ``value`` over each row's group.

    Groups are salted by the ``spread_by`` columns. The final aggregation sees only one partial
    result per salt, and is joined back on the group keys and salt. Keys must not be null, and
    ``rows`` is read twice.
    """
    salted = rows.withColumn("salt", _salt(rows, spread_by))
    partials = salted.groupBy(*group_keys, "salt").agg(agg_func(value).alias(name))
    totals = partials.withColumn(
        name, agg_func(col(name)).over(Window.partitionBy(*group_keys))
    )
    return salted.join(totals, [*group_keys, "salt"]).drop("salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, using null-safe equality.

    Broadcast the table if its measured size is within ``BROADCAST_BYTES``, and fall back to
    ``join_salted_lookup`` otherwise.
    """
    entries = materialize(lookup)
    size_bytes = entries.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes > BROADCAST_BYTES:
        return join_salted_lookup(rows, entries, key, spread_by)
    entries = broadcast(entries.withColumnRenamed(key, "entry_key"))
    return rows.join(entries, col(key).eqNullSafe(col("entry_key")), "left").drop(
        "entry_key"
    )


def join_salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join like ``join_lookup``, using salting for a lookup table that grows with the input.

    Rows are salted by the ``spread_by`` columns, and each lookup entry is replicated only to the
    salts that occur for its key.
    """
    salted = rows.withColumn("salt", _salt(rows, spread_by))
    keys_match = col(key).eqNullSafe(col("entry_key"))
    key_salts = salted.select(key, col("salt").alias("entry_salt")).distinct()
    replicated = key_salts.join(
        lookup.withColumnRenamed(key, "entry_key"), keys_match
    ).drop(key)
    joined = salted.join(
        replicated, keys_match & (col("salt") == col("entry_salt")), "left"
    )
    return joined.drop("salt", "entry_key", "entry_salt")
