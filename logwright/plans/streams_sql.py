"""DuckDB SQL that computes the final result of each streaming query in a single batch."""

from logwright.plans import lines_sql as lines
from logwright.plans.archive_sql import WITH_FILES
from logwright.plans.clients_sql import TOP_IPS
from logwright.plans.lines_sql import ERRORS, WITH_REQUESTS, instant
from logwright.plans.parsing_sql import DEAD_LETTERS

_BYTES = "try_cast(sum(bytes_sent) AS BIGINT) AS total_bytes"
_WITH_ON_TIME_REQUESTS = f"""{WITH_REQUESTS},
    timely AS (SELECT * FROM requests WHERE second - epoch(log_date) BETWEEN -3600 AND 89999)"""

STREAM_PARSE_AND_ROUTE = f"""{WITH_REQUESTS}
    SELECT log_date, coalesce(status_category, split_part(rejection_reason, '=', 1)) AS outcome,
        count(*) AS line_count, {_BYTES}
    FROM parsed GROUP BY log_date, outcome"""

STREAM_HOURLY_METRICS = (
    f"{WITH_REQUESTS} SELECT * FROM {lines.metrics('requests', scope='')}"
)

STREAM_TOP_IPS = TOP_IPS

STREAM_DEAD_LETTERS = f"""{WITH_REQUESTS}
    SELECT log_date, raw_line, arg_min(rejection_reason, line_id) AS rejection_reason
    FROM {DEAD_LETTERS} ANTI JOIN stored_rejects USING (log_date, raw_line)
    WHERE length(rejection_reason) <= 200 GROUP BY log_date, raw_line"""

_WITH_SLIDING_WINDOWS = f"""{_WITH_ON_TIME_REQUESTS},
    spread AS (
        SELECT *, {lines.floored("second", 300)} - unnest([0, 300, 600]) AS opens FROM timely)"""

STREAM_ALERT_LIFECYCLE = f"""{_WITH_SLIDING_WINDOWS},
    running AS (
        SELECT {instant("opens")} AS window_start, endpoint, log_date, line_id AS raised_line_id,
            count(*) OVER so_far AS requests_at_raise, {ERRORS} OVER so_far AS errors_at_raise,
            count(*) OVER whole AS request_count, {ERRORS} OVER whole AS error_count
        FROM spread
        WINDOW whole AS (PARTITION BY opens, endpoint),
            so_far AS (PARTITION BY opens, endpoint ORDER BY log_date, line_id))
    SELECT * EXCLUDE (log_date),
        IF(5 * error_count >= request_count, 'confirmed', 'withdrawn') AS outcome
    FROM running WHERE errors_at_raise >= 5 AND 5 * errors_at_raise >= requests_at_raise
    QUALIFY requests_at_raise = min(requests_at_raise) OVER (PARTITION BY window_start, endpoint)"""

STREAM_ROLLING_ERROR_ALERTS = f"""{_WITH_SLIDING_WINDOWS}
    SELECT {instant("opens")} AS window_start, {instant("opens + 900")} AS window_end, endpoint,
        count(*) AS request_count, {ERRORS} AS error_count,
        100.0::DOUBLE * error_count / request_count AS error_rate
    FROM spread GROUP BY opens, endpoint
    HAVING error_count >= 5 AND 5 * error_count >= request_count"""

STREAM_CLIENT_BURSTS = f"""{_WITH_ON_TIME_REQUESTS},
    loads AS (
        SELECT *, count(*) OVER (PARTITION BY ip ORDER BY second RANGE 59 PRECEDING) AS recent
        FROM timely)
    SELECT ip, "timestamp"::DATE AS burst_date, min("timestamp") AS first_burst_at,
        max("timestamp") AS last_burst_at, max(recent) AS peak_load
    FROM loads WHERE recent >= 20 GROUP BY ip, burst_date"""

STREAM_FILE_INTAKE = f"""{WITH_FILES},
    taken AS (
        SELECT unnest(any_value(lines)) AS raw_line FROM files WHERE log_date IS NOT NULL
        GROUP BY body)
    SELECT window_start, status_category, count(*) AS request_count, {_BYTES}
    FROM {lines.requests("taken")} GROUP BY window_start, status_category"""
