"""DuckDB SQL equivalents of the maintenance queries."""

from logwright.plans.lines_sql import (
    STORED_METRICS,
    WITH_REQUESTS,
    percentile,
    two_decimals,
    utc,
)

PURGE_OLD_REJECTS = f"""
    SELECT * REPLACE ({utc("rejected_at")} AS rejected_at) FROM stored_rejects
    WHERE log_date >= '2024-01-31'"""

_OVER_DAY_AND_ENDPOINT = "OVER (PARTITION BY midnight, endpoint)"
_ERRORS = f"sum(IF(status_category IN ('4xx', '5xx'), sum(request_count), 0)) {_OVER_DAY_AND_ENDPOINT}"
_LATENCY = "sum(round(avg_response_ms * 100)::HUGEINT * request_count)"

ROLLUP_OLD_METRICS = f"""
    WITH metrics AS (SELECT *, window_start::DATE::TIMESTAMP AS midnight FROM {STORED_METRICS})
    SELECT 'hour' AS grain, * EXCLUDE (log_date, loaded_at, midnight) FROM metrics
    WHERE window_start >= '2024-02-01'
    UNION ALL
    SELECT 'day', midnight, endpoint, status_category, sum(request_count)::BIGINT,
        {two_decimals(f"10000 * {_ERRORS}", f"sum(sum(request_count)) {_OVER_DAY_AND_ENDPOINT}")},
        {two_decimals(_LATENCY, "sum(request_count)")}, NULL, sum(total_bytes)::BIGINT
    FROM metrics WHERE window_start < '2024-02-01' GROUP BY midnight, endpoint, status_category"""

UPGRADE_METRICS_SCHEMA = f"""{WITH_REQUESTS},
    tails AS (
        SELECT window_start, endpoint, status_category, {percentile(99)} AS p99_response_ms
        FROM requests GROUP BY window_start, endpoint, status_category)
    SELECT stored.* EXCLUDE (loaded_at), request_count < 20 AS sample_size_warning,
        total_bytes / 3600 AS bytes_per_second, p99_response_ms
    FROM {STORED_METRICS} stored LEFT JOIN tails USING (window_start, endpoint, status_category)"""

RELATIONAL_UPKEEP = f"""
    WITH runs(run_date) AS (VALUES (DATE '2024-03-01'), (DATE '2026-02-01')),
    aged AS (
        SELECT *, window_start::DATE AS row_date, row_date < run_date - INTERVAL 2 YEAR AS is_old
        FROM runs, ({UPGRADE_METRICS_SCHEMA})
        WHERE length(endpoint) <= 200 AND length(status_category) <= 10)
    SELECT run_date, 'hourly_metrics' AS table_name, row_date, count(*) AS row_count,
        sum(request_count)::BIGINT AS request_total,
        count(*) FILTER (sample_size_warning) AS warning_rows, count(p99_response_ms) AS p99_rows
    FROM aged WHERE NOT is_old GROUP BY run_date, row_date
    UNION ALL
    SELECT run_date, 'daily_metrics', row_date, count(DISTINCT (endpoint, status_category)),
        sum(request_count)::BIGINT, NULL, NULL
    FROM aged WHERE is_old GROUP BY run_date, row_date
    UNION ALL
    SELECT run_date, 'rejected_logs', log_date, count(*), NULL, NULL, NULL FROM runs, stored_rejects
    WHERE run_date - log_date <= 30 AND length(rejection_reason) <= 200 GROUP BY run_date, log_date
    UNION ALL
    SELECT run_date, 'top_ips', log_date, count(*), sum(request_count)::BIGINT, NULL, NULL
    FROM runs, stored_top_ips WHERE length(ip) <= 45 GROUP BY run_date, log_date"""
