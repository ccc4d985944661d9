"""Exact percentiles that remain efficient on skewed data.

Requests are first reduced to a histogram of counts per group and value. That aggregation combines
map-side and distributes a hot key across all tasks. It leaves one row per group and distinct value,
so its size is bounded by the log's precision regardless of request volume. A cumulative count over
those rows, using a sort that can spill to disk, then finds the two values around each rank.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from logwright.operators import hot_groups
from logwright.workspace import materialize

LATENCY = "response_time_ms"


def build_histogram(
    df: DataFrame, keys: Sequence[str], *sums: Column, value: str = LATENCY
) -> DataFrame:
    """Compute ``request_count`` and any additional ``sums`` per group and value."""
    return df.groupBy(*keys, value).agg(expr("count(*) AS request_count"), *sums)


def build_histogram_with_distinct(
    df: DataFrame, keys: Sequence[str], item: Column
) -> DataFrame:
    """Build a latency histogram and count the non-null values of ``item`` in the same pass.

    Each group gets one row with a null latency, where ``item_count`` is the number of non-null
    values and ``distinct_count`` is the number of distinct ones. Both are 0 on all other rows.
    """
    item_flag = expr(
        "explode(IF(_item IS NULL, array(false), array(false, true))) AS _as_item"
    )
    counts = (
        df.withColumn("_item", item)
        .select(*keys, LATENCY, "_item", item_flag)
        .groupBy(
            *keys,
            expr(f"IF(_as_item, NULL, {LATENCY}) AS {LATENCY}"),
            expr("IF(_as_item, _item, NULL) AS _item"),
        )
        .count()
    )
    return counts.groupBy(*keys, LATENCY).agg(
        expr("sum(IF(_item IS NULL, count, 0)) AS request_count"),
        expr("sum(IF(_item IS NULL, 0, count)) AS item_count"),
        expr("count(_item) AS distinct_count"),
    )


def with_ranks(
    tallies: DataFrame, keys: Sequence[str], value: str = LATENCY
) -> DataFrame:
    """Add the cumulative and total counts that ``percentile`` needs to a histogram.

    A value may appear in several rows. Null values are excluded from the counts.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    count = expr(f"sum(IF({value} IS NULL, 0, request_count))")
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return tallies.withColumns(
        {"_through": count.over(running_frame), "_size": count.over(full_frame)}
    )


def with_ranks_in_bands(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``with_ranks``, for groups of a day or more with up to millions of distinct latencies.

    If the histogram exceeds ``ROWS_PER_TASK`` rows, each group is split into latency bands that fit
    in one task. A row's rank is its rank within its band plus the total count of preceding bands.
    """
    tallies = materialize(tallies)
    if tallies.count() <= hot_groups.ROWS_PER_TASK:
        return with_ranks(tallies, keys)
    band = expr(f"coalesce(floor({LATENCY} * 100 / {hot_groups.ROWS_PER_TASK}), 0)")
    band_keys = [*keys, "_band"]
    ranked = with_ranks(tallies.withColumn("_band", band), band_keys)
    band_sizes = ranked.groupBy(*band_keys).agg(F.max("_size").alias("request_count"))
    band_offsets = with_ranks(band_sizes, keys, "_band").selectExpr(
        *band_keys, "_through - request_count AS _earlier", "_size"
    )
    with_offsets = ranked.drop("_size").join(band_offsets, band_keys)
    return with_offsets.withColumn("_through", expr("_earlier + _through"))


def percentile(percent: int, value: str = LATENCY) -> Column:
    """Return an exact percentile aggregate over ``with_ranks`` output, grouped by the same keys.

    It interpolates at zero-based rank ``(n - 1) * percent / 100`` and rounds half to even at two
    decimals. Ranks and values are scaled to whole hundredths to avoid floating-point error. The
    result is null for a group with no non-null values.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentile lies from 0 to 100, not at {percent}")
    rank = f"((_size - 1) * {percent})"
    lower = f"rint(min(IF(_through * 100 > {rank}, {value}, NULL)) * 100D)"
    upper = f"rint(min(IF((_through - 1) * 100 >= {rank}, {value}, NULL)) * 100D)"
    return expr(f"rint({lower} + ({upper} - {lower}) * max({rank} % 100) / 100) / 100")


def latency_percentiles(
    tallies: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    *measures: Column,
    rank: Callable[[DataFrame, Sequence[str]], DataFrame] = with_ranks,
) -> DataFrame:
    """Compute ``request_count``, each requested ``p<N>_response_ms`` and ``measures`` per group."""
    percentile_cols = [
        percentile(percent).alias(f"p{percent}_response_ms") for percent in percents
    ]
    request_count = expr("sum(request_count) AS request_count")
    return (
        rank(tallies, keys)
        .groupBy(*keys)
        .agg(request_count, *percentile_cols, *measures)
    )
