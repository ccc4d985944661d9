"""Time series analysis of stored metrics: error episodes, latency baselines and trends."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    last,
    lit,
    pmod,
    row_number,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
)

from logwright.functions.clock import DAY, HOUR, utc_date
from logwright.functions.measures import (
    MIN_RELIABLE_SAMPLE_SIZE,
    error_request_count,
    to_hundredths,
    percent,
)

CLIPPING_DEVIATIONS = 3

_HOUR_MICROS = HOUR * 1_000_000


def error_episodes(
    metrics: DataFrame,
    min_requests: int = MIN_RELIABLE_SAMPLE_SIZE,
    min_error_pct: int = 20,
) -> DataFrame:
    """Group each endpoint's high-error windows that start exactly one hour apart into episodes."""
    window_totals = metrics.groupBy("endpoint", "window_start").agg(
        F.sum("request_count").alias("requests"),
        F.sum(error_request_count()).alias("errors"),
    )
    is_failing = (
        f"requests >= {min_requests} AND errors * 100 >= requests * {min_error_pct}"
    )
    failing_windows = window_totals.filter(is_failing)
    # Gaps and islands: among windows with the same offset into the hour, start minus the row
    # number in hours is constant within an episode.
    start = unix_micros("window_start")
    offset_window = Window.partitionBy(
        "endpoint", pmod(start, lit(_HOUR_MICROS))
    ).orderBy(start)
    islands = failing_windows.withColumn(
        "run", start - row_number().over(offset_window) * _HOUR_MICROS
    )
    return (
        islands.groupBy("endpoint", "run")
        .agg(
            F.min("window_start").alias("started_at"),
            timestamp_micros(F.max(start) + _HOUR_MICROS).alias("ended_at"),
            count("*").alias("window_count"),
            F.sum("requests").alias("request_count"),
            F.sum("errors").alias("error_count"),
            F.max(percent(col("errors"), col("requests"))).alias("peak_error_rate"),
        )
        .drop("run")
    )


def clipped_baseline(metrics: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Estimate each endpoint's baseline 2xx latency by iteratively sigma-clipping slow hours.

    Each iteration drops values more than three standard deviations above the mean, so the rest
    always form a prefix of the sorted values. Cumulative sums give the cutoff for every prefix.
    An iteration then only selects a shorter prefix and needs no additional shuffle.
    """
    grouped = metrics.filter("status_category = '2xx'").groupBy(
        "endpoint", to_hundredths("avg_response_ms").alias("value")
    )
    value_window = Window.partitionBy("endpoint").orderBy("value")
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Shift values by the minimum to avoid catastrophic cancellation in the sums of squares.
    histogram = grouped.count().withColumns(
        {
            "lowest": F.min("value").over(full_window),
            "window_count": F.sum("count").over(full_window),
        }
    )
    prefix_stats = histogram.withColumns(
        {
            "n": F.sum("count").over(cumulative_window),
            "sum": expr("sum(count * (value - lowest))").over(cumulative_window),
            "squares": expr("sum(count * (value - lowest) * (value - lowest))").over(
                cumulative_window
            ),
            "passes": lit(0),
        }
    ).withColumn("scatter", expr("greatest(n * squares - sum * sum, 0)"))
    scaled_margin = f"sqrt({CLIPPING_DEVIATIONS**2} * n * scatter / greatest(n - 1, 1))"
    with_cutoff = prefix_stats.withColumn(
        "cutoff", expr(f"lowest + (sum + {scaled_margin}) / n")
    )

    # Dropping outliers only lowers the cutoff, so the longest prefix with no outliers of its own is
    # never clipped. The iterations only need its last row and the few rows after it.
    converged_max = expr("max(IF(value <= cutoff, value, NULL))").over(full_window)
    remaining = with_cutoff.withColumn("settled", converged_max).filter(
        "value >= settled"
    )
    current_bounds = {
        "limit": last("cutoff").over(full_window),
        "highest": last("value").over(full_window),
    }
    for _ in range(max_iterations):
        remaining = (
            remaining.withColumns(current_bounds)
            .filter("value <= limit")
            .withColumn("passes", expr("passes + INT(highest > limit)"))
        )
    return remaining.groupBy("endpoint").agg(
        expr("max(window_count) AS window_count"),
        expr("max(n) AS kept_count"),
        expr("max(passes) AS rounds"),
        expr("max_by(lowest + sum / n, n) / 100 AS baseline_mean_ms"),
        expr(
            "max_by(sqrt(try_divide(scatter / n, n - 1)), n) / 100 AS baseline_stddev_ms"
        ),
    )


def latency_trend(metrics: DataFrame, now: datetime, days_ahead: int = 30) -> DataFrame:
    """Fit a linear trend to each endpoint's 2xx latency, weighted by request count.

    Moments are summed as exact decimals before being centred on the endpoint's mean. This takes
    one pass and preserves precision even if an endpoint has only two close windows far in the past.
    """
    offset_ms = unix_millis("window_start") - unix_millis(lit(now))
    points = metrics.filter("status_category = '2xx' AND request_count > 0").select(
        "endpoint",
        expr("CAST(request_count AS DECIMAL(19)) AS w"),
        offset_ms.cast("decimal(15)").alias("t"),
        to_hundredths("avg_response_ms").cast("decimal(19)").alias("y"),
    )
    moments = points.groupBy("endpoint").agg(
        expr("count(*) AS window_count"),
        *(
            expr(f"sum({'*'.join(name)}) AS {name}")
            for name in ("w", "wt", "wy", "wtt", "wty")
        ),
    )
    coefficients = (
        moments.filter("window_count >= 2")
        .selectExpr(
            "*", "wt DIV w AS t0", "wy DIV w AS y0", "wt % w AS dt", "wy % w AS dy"
        )
        .selectExpr(
            "endpoint",
            "window_count",
            "t0 + DOUBLE(dt) / w AS mean_t",
            "y0 + DOUBLE(dy) / w AS mean_y",
            """(DOUBLE(wty - t0 * wy - y0 * dt) - DOUBLE(dt) * dy / w)
               / (DOUBLE(wtt - t0 * wt - t0 * dt) - DOUBLE(dt) * dt / w) AS slope""",
        )
    )
    ms_per_day = DAY * 1000
    return coefficients.selectExpr(
        "endpoint",
        "window_count",
        f"slope * {ms_per_day} / 100 AS slope_ms_per_day",
        "(mean_y - slope * mean_t) / 100 AS current_ms",
        f"(mean_y + slope * ({days_ahead * ms_per_day} - mean_t)) / 100 AS projected_ms",
    )


def error_budget(
    metrics: DataFrame, allowed_pct: float = 1, period_days: int = 28
) -> DataFrame:
    """Return the 5xx error rate as a multiple of ``allowed_pct``, per UTC date and endpoint.

    ``burn_rate`` covers the date and ``budget_used`` covers the rolling period ending on it.
    Values above 1 exceed the error budget.
    """
    daily_totals = metrics.groupBy(
        utc_date("window_start").alias("window_date"), "endpoint"
    ).agg(
        expr("sum(request_count) AS request_count"),
        expr("sum(IF(status_category = '5xx', request_count, 0)) AS server_errors"),
    )
    date_window = Window.partitionBy("endpoint").orderBy(unix_date("window_date"))
    rolling_window = date_window.rangeBetween(1 - period_days, 0)
    errors = col("server_errors")
    requests = col("request_count")
    period_pct = percent(
        F.sum(errors).over(rolling_window), F.sum(requests).over(rolling_window)
    )
    return daily_totals.select(
        "*",
        (percent(errors, requests) / allowed_pct).alias("burn_rate"),
        (period_pct / allowed_pct).alias("budget_used"),
    )


def volume_alerts(
    metrics: DataFrame, min_requests: int = MIN_RELIABLE_SAMPLE_SIZE
) -> DataFrame:
    """Flag UTC hours where an endpoint's traffic is zero, or under half or over twice its baseline.

    The baseline is the median of the same hour over the previous seven days, counting missing hours
    as 0. An hour is only evaluated if the table has a week of history before it. Each stored hour
    is exploded to the dates whose baseline includes it, avoiding a full endpoint-by-hour grid.
    """
    epoch_hour = floor(unix_seconds("window_start") / HOUR)
    first_hour, last_hour = metrics.agg(F.min(epoch_hour), F.max(epoch_hour)).first()
    with_hour = metrics.select("endpoint", "request_count", epoch_hour.alias("hour"))
    # Exploded rows keep their endpoint and hour of day, so aggregating them needs no extra shuffle.
    exploded = (
        with_hour.withColumn("of_day", expr("pmod(hour, 24)"))
        .repartition("endpoint", "of_day")
        .withColumn("age", expr("explode(sequence(0, 7))"))
        .withColumn("hour", expr("hour + 24 * age"))
        .filter(col("hour").between(lit(first_hour) + 7 * 24, lit(last_hour)))
    )
    current_count, *prior_counts = (
        f"sum(IF(age = {age}, request_count, 0))" for age in range(8)
    )
    with_baseline = exploded.groupBy("endpoint", "of_day", "hour").agg(
        expr(f"{current_count} AS request_count"),
        expr(f"sort_array(array({', '.join(prior_counts)}))[3] AS usual_requests"),
    )
    findings = with_baseline.selectExpr(
        "endpoint",
        f"timestamp_seconds(hour * {HOUR}) AS hour_start",
        "request_count",
        "usual_requests",
        """CASE WHEN request_count = 0 THEN 'silent'
                WHEN 2 * request_count < usual_requests THEN 'drop'
                WHEN request_count > 2 * usual_requests THEN 'surge' END AS finding""",
    )
    meets_min_volume = f"greatest(request_count, usual_requests) >= {min_requests}"
    return findings.filter(f"finding IS NOT NULL AND {meets_min_volume}")
