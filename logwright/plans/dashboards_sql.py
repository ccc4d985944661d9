"""DuckDB reference SQL for the dashboard queries."""

from logwright.plans.lines_sql import STORED_METRICS

_WITH_METRICS = f"WITH metrics AS (SELECT * EXCLUDE (loaded_at) FROM {STORED_METRICS})"
_ERRORS = "sum(IF(status_category IN ('4xx', '5xx'), request_count, 0))::BIGINT"
_WEIGHTED_MEAN = "sum(avg_response_ms * request_count) / nullif(sum(request_count), 0)"

METRICS_PREVIEW = f"""{_WITH_METRICS}
    SELECT row_number() OVER (ORDER BY window_start, endpoint, status_category)::INT AS row_no,
        * EXCLUDE (total_bytes, log_date)
    FROM metrics QUALIFY row_no <= 10"""

METRICS_TIME_SLICE = f"""{_WITH_METRICS}
    SELECT * FROM metrics WHERE window_start BETWEEN '2024-02-05 12:00' AND '2024-02-12 14:00'"""

METRICS_ENDPOINT_SLICE = f"""{_WITH_METRICS}
    SELECT * FROM metrics WHERE endpoint = '/api/checkout/pay'"""

METRICS_STATUS_SLICE = (
    f"{_WITH_METRICS} SELECT * FROM metrics WHERE status_category = '5xx'"
)

STORED_REJECTION_BREAKDOWN = """
    SELECT rejection_reason, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, rejection_reason)::INT AS rank_no
    FROM stored_rejects GROUP BY rejection_reason"""

HEAVIEST_CLIENTS = """
    SELECT row_number() OVER (ORDER BY request_count DESC, ip, log_date, id)::INT AS rank_no,
        ip, request_count, unique_endpoints, log_date
    FROM stored_top_ips QUALIFY rank_no <= 5"""

WINDOW_COVERAGE = f"""{_WITH_METRICS},
    calendar AS (
        SELECT unnest(generate_series(min(window_start::DATE), max(window_start::DATE),
                                      INTERVAL 1 DAY))::DATE AS window_date
        FROM metrics),
    days AS (
        SELECT window_date, count(endpoint) AS metric_rows,
            count(DISTINCT window_start) AS window_count,
            count(DISTINCT endpoint) AS endpoint_count,
            list(DISTINCT coalesce(hour(window_start), -1)) AS seen
        FROM calendar LEFT JOIN metrics ON window_start::DATE = window_date GROUP BY window_date)
    SELECT * EXCLUDE (seen), coalesce(array_to_string(
        [printf('%02d', h) FOR h IN range(24) IF NOT list_contains(seen, h)], ','
    ), '') AS missing_hours
    FROM days"""

_PER_CLASS = ", ".join(
    f"sum(IF(status_category = '{digit}xx', request_count, 0))::BIGINT AS requests_{digit}xx"
    for digit in range(1, 6)
)
STATUS_MIX_TIMELINE = f"""{_WITH_METRICS}
    SELECT window_start, sum(request_count)::BIGINT AS request_count, {_PER_CLASS},
        100.0::DOUBLE * {_ERRORS} / nullif(sum(request_count), 0) AS error_rate,
        {_WEIGHTED_MEAN} AS avg_response_ms
    FROM metrics GROUP BY window_start"""

TRAFFIC_ROLLUP = f"""{_WITH_METRICS},
    dated AS (SELECT *, window_start::DATE AS window_date FROM metrics)
    SELECT CASE WHEN window_date IS NULL THEN IF(endpoint IS NULL, 'total', 'endpoint')
                ELSE IF(endpoint IS NULL, 'date', 'date_endpoint') END AS grain,
        window_date, endpoint, sum(request_count)::BIGINT AS request_count,
        {_ERRORS} AS error_count, {_WEIGHTED_MEAN} AS avg_response_ms,
        sum(total_bytes)::BIGINT AS total_bytes
    FROM dated GROUP BY CUBE (window_date, endpoint) HAVING count(*) > 0"""

ERROR_SPIKE_EPISODES = f"""{_WITH_METRICS},
    bad AS (
        SELECT endpoint, window_start, sum(request_count) AS requests, {_ERRORS} AS errors
        FROM metrics GROUP BY ALL HAVING requests >= 20 AND 5 * errors >= requests),
    firsts AS (
        SELECT endpoint, window_start AS started_at FROM bad
        EXCEPT SELECT endpoint, window_start + INTERVAL 1 HOUR FROM bad),
    assigned AS (
        SELECT bad.*, max(started_at) AS started_at FROM bad JOIN firsts USING (endpoint)
        WHERE started_at <= window_start
            AND (epoch_us(window_start) - epoch_us(started_at)) % 3600000000 = 0
        GROUP BY ALL)
    SELECT endpoint, started_at, max(window_start) + INTERVAL 1 HOUR AS ended_at,
        count(*) AS window_count, sum(requests)::BIGINT AS request_count,
        sum(errors)::BIGINT AS error_count, max(100 * errors / requests) AS peak_error_rate
    FROM assigned GROUP BY endpoint, started_at"""

_OVER_ENDPOINT = "OVER (PARTITION BY endpoint)"
_CLIPPING_PASSES = ", ".join(f"""kept_{iteration} AS MATERIALIZED (
        SELECT endpoint, x, total, drops + (max(x) {_OVER_ENDPOINT} > cutoff)::INT AS drops
        FROM (SELECT *, avg(x) {_OVER_ENDPOINT} + 3 * coalesce(stddev_samp(x) {_OVER_ENDPOINT}, 0) AS cutoff
              FROM kept_{iteration - 1})
        QUALIFY x <= cutoff)""" for iteration in range(1, 11))
CLIPPED_LATENCY_BASELINE = f"""
    WITH kept_0 AS (
        SELECT endpoint, (avg_response_ms * 100)::BIGINT AS x, 0 AS drops,
            count(*) OVER (PARTITION BY endpoint) AS total
        FROM stored_metrics WHERE status_category = '2xx'), {_CLIPPING_PASSES}
    SELECT endpoint, max(total) AS window_count, count(*) AS kept_count, max(drops) AS rounds,
        avg(x) / 100 AS baseline_mean_ms, stddev_samp(x) / 100 AS baseline_stddev_ms
    FROM kept_10 GROUP BY endpoint"""

LATENCY_TREND = f"""{_WITH_METRICS},
    points AS (
        SELECT endpoint, request_count AS w, avg_response_ms AS y,
            (epoch(window_start) - epoch(TIMESTAMP '2024-03-01')) / 86400 AS t
        FROM metrics WHERE status_category = '2xx' AND request_count > 0),
    centres AS (
        SELECT endpoint, sum(w * t) / sum(w) AS t0, sum(w * y) / sum(w) AS y0
        FROM points GROUP BY endpoint HAVING count(*) >= 2)
    SELECT endpoint, count(*) AS window_count,
        sum(w * (t - t0) * (y - y0)) / sum(w * (t - t0) * (t - t0)) AS slope_ms_per_day,
        y0 - slope_ms_per_day * t0 AS current_ms, y0 + slope_ms_per_day * (30 - t0) AS projected_ms
    FROM points JOIN centres USING (endpoint) GROUP BY endpoint, t0, y0"""
