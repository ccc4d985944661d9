"""Detect per-server anomalies in log delivery, error rate and load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    floor,
    lead,
    lit,
    posexplode,
    sequence,
    unix_seconds,
)

from logwright.functions.clock import DAY, MINUTE
from logwright.functions.measures import to_hundredths, is_error
from logwright.operators import hot_groups

# The slot duration must divide a day evenly.
_SLOT = 10 * MINUTE


def delivery_gaps(
    lines: DataFrame, baseline_files: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Find dates on which a server delivered no lines, or fewer than ``min_ratio`` of its baseline.

    Ingestion cannot detect this while other servers still deliver. A server is expected on every
    date from its first delivery to the latest date of any server. The baseline, ``usual_lines``, is
    the mean of its previous ``baseline_files`` deliveries, so it persists through any outage.
    """
    latest_date = lit(lines.agg(F.max("log_date")).first()[0]).cast("date")
    server_window = Window.partitionBy("server_name").orderBy("log_date")
    gap_end = coalesce(date_sub(lead("log_date").over(server_window), 1), latest_date)
    deliveries = (
        lines.groupBy("server_name", "log_date")
        .count()
        .select(
            "server_name",
            "count",
            sequence("log_date", gap_end).alias("dates"),
            avg("count")
            .over(server_window.rowsBetween(-baseline_files, -1))
            .alias("usual_before"),
            avg("count")
            .over(server_window.rowsBetween(1 - baseline_files, 0))
            .alias("usual_after"),
        )
    )
    daily_counts = deliveries.select(
        "*", posexplode("dates").alias("age", "log_date")
    ).selectExpr(
        "log_date",
        "server_name",
        "IF(age = 0, count, 0) AS line_count",
        "IF(age = 0, usual_before, usual_after) AS usual_lines",
    )
    return daily_counts.filter(
        col("line_count") < col("usual_lines") * min_ratio
    ).withColumn("finding", expr("IF(line_count = 0, 'missing', 'low')"))


def error_excess(requests: DataFrame) -> DataFrame:
    """Compare each server's daily errors with the count expected from fleet-wide endpoint rates.

    ``z_score`` is the excess in standard deviations. Using per-endpoint rates avoids flagging a
    healthy server just because it serves endpoints that fail everywhere.
    """
    counts = requests.groupBy("log_date", "endpoint", "server_name").agg(
        count("*").alias("requests"), count_if(is_error()).alias("errors")
    )
    window = Window.partitionBy("log_date", "endpoint")
    with_rate = counts.withColumn(
        "rate", F.sum("errors").over(window) / F.sum("requests").over(window)
    )
    expected = "sum(requests * rate)"
    variance = "sum(requests * rate * (1 - rate))"
    return with_rate.groupBy("log_date", "server_name").agg(
        expr("sum(requests) AS request_count"),
        expr("sum(errors) AS error_count"),
        expr(f"{expected} AS expected_errors"),
        expr(f"try_divide(sum(errors) - {expected}, sqrt({variance})) AS z_score"),
    )


def peak_concurrency(requests: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compute peak in-flight requests per server and UTC date, and when the peak first occurred.

    A sweep line measures concurrency at request starts, which fall on whole seconds. Each request
    emits +1 at its start and -1 at its end, rounded up to a second. Running sums find the peak per
    ten-minute slot and then per date. A final one over dates adds requests in flight at midnight.

    Each task holds its slots' per-second counts in memory, so the partition count scales with
    ``row_count``, an upper bound on the requests. If it is omitted, the requests are counted first.
    """
    row_count = requests.count() if row_count is None else row_count
    num_partitions = hot_groups.task_count(requests.sparkSession, 2 * row_count)
    start = unix_seconds("timestamp")
    end = start + ceil(to_hundredths("response_time_ms") / 100_000)
    events = requests.select(
        "server_name", posexplode(array(start, end)).alias("ends", "second")
    )
    per_second = (
        events.withColumn("slot", floor(col("second") / _SLOT))
        .repartition(num_partitions, "server_name", "slot")
        .groupBy("server_name", "slot", "second")
        .agg(
            expr("count_if(ends = 0) AS request_count"),
            expr("sum(1 - 2 * ends) AS change"),
        )
    )
    per_slot = _merge_span_peaks(
        per_second.withColumn("gain", col("change")), "second", "slot"
    )
    per_day = _merge_span_peaks(
        per_slot.withColumn("day", floor(col("slot") * _SLOT / DAY)), "slot", "day"
    )
    carryover = _change_before("day", "server_name")
    return (
        per_day.withColumn("carried", carryover)
        .filter("request_count > 0")
        .selectExpr(
            "server_name",
            "date_from_unix_date(INT(day)) AS request_date",
            "request_count",
            "carried + gain AS peak_in_flight",
            "timestamp_seconds(second) AS peak_at",
        )
    )


def _merge_span_peaks(
    spans: DataFrame, span_col: str, parent_span_col: str
) -> DataFrame:
    """Roll up concurrency peaks from ``span_col`` to the coarser ``parent_span_col``.

    ``second`` is when a span peaks, and ``gain`` is that peak minus the concurrency at its start.
    """
    relative_peak = _change_before(span_col, "server_name", parent_span_col) + col(
        "gain"
    )
    merged = (
        spans.withColumn("gain", relative_peak)
        .groupBy("server_name", parent_span_col)
        .agg(
            expr(
                "max(IF(request_count > 0, struct(gain, -second AS earliness), NULL)) AS peak"
            ),
            expr("sum(request_count) AS request_count"),
            expr("sum(change) AS change"),
        )
    )
    return merged.selectExpr(
        "* EXCEPT (peak)", "peak.gain", "-peak.earliness AS second"
    )


def _change_before(span_col: str, *keys: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(span_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("change").over(window) - col("change")
