"""Approximate aggregations using sketches whose size is bounded regardless of traffic volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    rint,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from logwright.functions.clock import utc_date
from logwright.functions.measures import to_hundredths
from logwright.operators.percentiles import LATENCY, latency_percentiles

# Width ratio between consecutive latency buckets. Each bucket's value is within 1.5 percent of
# every latency in it, and fewer than 3,000 buckets cover the full latency range.
BUCKET_GROWTH = 1.015
_ZERO_BUCKET = -1

# HyperLogLog sketches have 2 ** 13 registers: 8 KiB at most, and a standard error near 1 percent.
CLIENT_SKETCH_BITS = 13

# Merge frequent-item sketches in two stages so that no single task receives all partial sketches.
_MERGE_FAN_IN = 256


def approximate_percentiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate latency percentiles per endpoint, with relative rank error up to ``rank_error``."""
    quantiles = [pct / 100 for pct in percentiles]
    estimates = requests.groupBy("endpoint").agg(
        count("*").alias("request_count"),
        percentile_approx(LATENCY, quantiles, math.ceil(1 / rank_error)).alias(
            "estimates"
        ),
    )
    pct_exprs = (
        f"estimates[{i}] AS p{pct}_response_ms" for i, pct in enumerate(percentiles)
    )
    return estimates.selectExpr("endpoint", "request_count", *pct_exprs)


def latency_summaries(requests: DataFrame) -> DataFrame:
    """Build a log-scale latency histogram (bucket to count) per log date, window and endpoint."""
    latency = to_hundredths(LATENCY)
    bucket = when(latency > 0, rint(log(BUCKET_GROWTH, latency))).otherwise(
        _ZERO_BUCKET
    )
    counts = requests.withColumns({"bucket": bucket.cast("int"), "count": lit(1)})
    return _build_latency_summaries(counts, "log_date", "window_start", "endpoint")


def merge_latency_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the histograms for each window and endpoint by summing their bucket counts."""
    counts = summaries.select("*", explode("buckets").alias("bucket", "count"))
    return _build_latency_summaries(counts, "window_start", "endpoint")


def _build_latency_summaries(counts: DataFrame, *group_cols: str) -> DataFrame:
    bucket_counts = counts.groupBy(*group_cols, "bucket").agg(
        F.sum("count").alias("count")
    )
    buckets = map_from_entries(collect_list(struct("bucket", "count")))
    return bucket_counts.groupBy(*group_cols).agg(buckets.alias("buckets"))


def daily_latency(
    summaries: DataFrame, percentiles: Sequence[int] = (95,)
) -> DataFrame:
    """Roll up histograms into exact counts and estimated percentiles per UTC date and endpoint."""
    buckets = summaries.select(
        utc_date("window_start").alias("window_date"),
        "endpoint",
        explode("buckets").alias("bucket", "request_count"),
    )
    latency_expr = (
        f"IF(bucket = {_ZERO_BUCKET}, 0, rint(pow({BUCKET_GROWTH}, bucket)) / 100)"
    )
    latency_counts = buckets.withColumn(LATENCY, expr(latency_expr))
    return latency_percentiles(latency_counts, ("window_date", "endpoint"), percentiles)


def client_sketches(requests: DataFrame) -> DataFrame:
    """Count requests and build an HLL client sketch per date and endpoint, storing no raw IPs."""
    return requests.groupBy("log_date", "endpoint").agg(
        count("*").alias("request_count"),
        hll_sketch_agg("ip", CLIENT_SKETCH_BITS).alias("clients"),
    )


def rolling_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per endpoint, daily and over the trailing seven calendar days."""
    window = (
        Window.partitionBy("endpoint")
        .orderBy(unix_date("log_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "log_date",
        "endpoint",
        "request_count",
        hll_sketch_estimate("clients").alias("daily_clients"),
        hll_sketch_estimate(hll_union_agg("clients").over(window)).alias(
            "weekly_clients"
        ),
    )


def heavy_clients(requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every client with at least ``min_share`` of all requests, and none below half of it.

    A frequent-items sketch tracking k IPs overestimates counts by less than 3.5 / k of all
    requests. The chosen k bounds that error at a quarter of ``min_share``, and the filter
    threshold is three quarters of ``min_share``.
    """
    capacity = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = (spark_partition_id() % _MERGE_FAN_IN).alias("lane")
    partial_sketches = requests.groupBy(merge_group).agg(
        expr(f"approx_top_k_accumulate(ip, {capacity}) AS sketch"),
        expr("count(*) AS requests"),
    )
    # Group by a constant so empty partitions emit no rows; Spark cannot serialise their sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        expr("sum(requests) AS total_requests"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_requests"
        )
        .filter(col("count") >= col("total_requests") * (0.75 * min_share))
        .selectExpr("item AS ip", "count AS estimated_requests", "total_requests")
    )
