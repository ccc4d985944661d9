"""Queries over the stored tables for dashboards and post-load checks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, try_divide

from logwright.functions.clock import utc_date, utc_hour
from logwright.functions.measures import (
    STATUS_CATEGORIES,
    error_request_count,
    to_hundredths,
    percent,
)
from logwright.functions.pruning import window_date
from logwright.operators.ranking import number_rows, top_rows
from logwright.schemas import METRIC_KEY


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    return df.selectExpr(
        *(
            f"CAST({name} AS DOUBLE) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )


def preview(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows in metric key order, with row numbers."""
    measure_columns = (
        "request_count",
        "error_rate",
        "avg_response_ms",
        "p95_response_ms",
    )
    return top_rows(
        metrics.select(*METRIC_KEY, *measure_columns), METRIC_KEY, limit, "row_no"
    )


def filter_metrics(
    metrics: DataFrame,
    between: tuple[datetime, datetime] | None = None,
    endpoint: str | None = None,
    status_category: str | None = None,
) -> DataFrame:
    """Return rows that match all given filters. Both bounds of ``between`` are inclusive."""
    if between is not None:
        start, end = map(lit, between)
        metrics = metrics.filter(col("window_start").between(start, end))
        if "window_date" in metrics.columns:
            metrics = metrics.filter(
                col("window_date").between(*map(window_date, (start, end)))
            )
    for name, value in (("endpoint", endpoint), ("status_category", status_category)):
        if value is not None:
            metrics = metrics.filter(col(name) == value)
    return metrics


def stored_rejection_breakdown(dead_letters: DataFrame) -> DataFrame:
    """Count stored dead letters per rejection reason, ranked by frequency."""
    counts = dead_letters.groupBy("rejection_reason").agg(count("*").alias("row_count"))
    return number_rows(counts, [desc("row_count"), "rejection_reason"])


def heaviest_clients(rankings: DataFrame, limit: int = 5) -> DataFrame:
    """The largest daily client counts over all dates. An address can appear more than once."""
    top_clients = top_rows(
        rankings, [desc("request_count"), "ip", "log_date", "id"], limit
    )
    return top_clients.select(
        "rank_no", "ip", "request_count", "unique_endpoints", "log_date"
    )


def window_coverage(metrics: DataFrame) -> DataFrame:
    """Report coverage counts and missing UTC hours for every date in the table's date range."""
    with_hour = metrics.withColumns(
        {"window_date": utc_date("window_start"), "hour": utc_hour("window_start")}
    )
    daily_coverage = with_hour.groupBy("window_date").agg(
        expr("count(*) AS metric_rows"),
        expr("count(DISTINCT window_start) AS window_count"),
        expr("count(DISTINCT endpoint) AS endpoint_count"),
        expr("bit_or(shiftleft(1, hour)) AS hours_seen"),
    )
    date_range = with_hour.selectExpr(
        "sequence(min(window_date), max(window_date)) AS dates"
    )
    date_spine = date_range.selectExpr("explode(dates) AS window_date")
    missing_hours = (
        "filter(sequence(0, 23), hour -> bit_get(coalesce(hours_seen, 0), hour) = 0)"
    )
    return date_spine.join(daily_coverage, "window_date", "left").selectExpr(
        "window_date",
        *(
            f"coalesce({n}, 0) AS {n}"
            for n in ("metric_rows", "window_count", "endpoint_count")
        ),
        f"array_join(transform({missing_hours}, hour -> lpad(hour, 2, '0')), ',') AS missing_hours",
    )


def _total_latency_hundredths() -> Column:
    """Reconstruct total latency from stored means, for computing request-weighted averages."""
    return F.sum(to_hundredths("avg_response_ms") * col("request_count"))


def status_mix(metrics: DataFrame) -> DataFrame:
    """Aggregate site-wide traffic per window, with one column per status category."""
    request_count = F.sum("request_count")
    return metrics.groupBy("window_start").agg(
        request_count.alias("request_count"),
        *(
            expr(
                f"sum(IF(status_category = '{name}', request_count, 0)) AS requests_{name}"
            )
            for name in STATUS_CATEGORIES
        ),
        percent(F.sum(error_request_count()), request_count).alias("error_rate"),
        (try_divide(_total_latency_hundredths(), request_count) / 100).alias(
            "avg_response_ms"
        ),
    )


def traffic_rollup(metrics: DataFrame) -> DataFrame:
    """Cube traffic by UTC date and endpoint, with ``grain`` identifying the aggregation level."""
    daily_totals = metrics.groupBy(
        utc_date("window_start").alias("window_date"), "endpoint"
    ).agg(
        F.sum("request_count").alias("requests"),
        F.sum(error_request_count()).alias("errors"),
        _total_latency_hundredths().alias("latency"),
        F.sum("total_bytes").alias("bytes"),
    )
    grains = "array('date_endpoint', 'date', 'endpoint', 'total')"
    cube = daily_totals.cube("window_date", "endpoint").agg(
        expr(f"{grains}[CAST(grouping_id() AS INT)] AS grain"),
        expr("sum(requests) AS request_count"),
        expr("sum(errors) AS error_count"),
        expr("try_divide(sum(latency), sum(requests)) / 100 AS avg_response_ms"),
        expr("sum(bytes) AS total_bytes"),
    )
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))
