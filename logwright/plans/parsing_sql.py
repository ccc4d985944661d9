"""DuckDB SQL equivalents of the parsing queries."""

from logwright.plans import lines_sql as lines
from logwright.plans.lines_sql import WITH_REQUESTS, two_decimals

_REQUEST_COLUMNS = """ip, "timestamp", method, endpoint, status_code, status_category, bytes_sent,
    response_time_ms, window_start"""

LINE_FORMATS = f"""(
    SELECT *, CASE
        WHEN line = '' THEN 'empty'
        WHEN regexp_full_match(line, '{lines.TIMED}') THEN 'timed'
        WHEN regexp_full_match(line, '{lines.EXTENDED}') THEN 'extended'
        WHEN regexp_full_match(line, '{lines.COMBINED}') THEN 'combined'
        WHEN regexp_full_match(line, '{lines.COMMON}') THEN 'common'
        WHEN line LIKE '{{%}}' THEN 'json'
        ELSE 'unknown' END AS log_format
    FROM (SELECT *, {lines.STRIPPED} AS line FROM mixed_lines))"""

DEAD_LETTERS = """(
    SELECT line_id, left(coalesce(raw_line, ''), 500) AS raw_line, rejection_reason, log_date
    FROM parsed WHERE rejection_reason IS NOT NULL)"""

PARSE_REQUESTS = (
    f"{WITH_REQUESTS} SELECT line_id, {_REQUEST_COLUMNS}, log_date FROM requests"
)

REJECT_LINES = f"{WITH_REQUESTS} SELECT * FROM {DEAD_LETTERS}"

PARSE_CUSTOM_PATTERN = f"""
    SELECT line_id, rejection_reason, {_REQUEST_COLUMNS}
    FROM {lines.parsed("mixed_lines", lines.LOOSE)}"""

PARSE_HEALTH = f"""{WITH_REQUESTS}
    SELECT log_date, count(*) AS total_lines, count(ip) AS valid_lines,
        count(rejection_reason) AS rejected_lines,
        {two_decimals("10000 * rejected_lines", "total_lines")} AS rejected_pct,
        CASE WHEN valid_lines = 0 THEN 'halted'
             WHEN 2 * rejected_lines > total_lines THEN 'critical'
             WHEN 20 * rejected_lines > 3 * total_lines THEN 'format_change'
             WHEN 20 * rejected_lines > total_lines THEN 'investigate'
             ELSE 'normal' END AS band
    FROM parsed GROUP BY log_date"""

REJECTION_BREAKDOWN = f"""{WITH_REQUESTS}
    SELECT log_date, rejection_reason, count(*) AS line_count,
        row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, rejection_reason)::INT
            AS rank_no
    FROM parsed WHERE rejection_reason IS NOT NULL GROUP BY log_date, rejection_reason"""

FAILURE_MODES_BY_SERVER = f"""{WITH_REQUESTS}
    SELECT log_date, server_name, count(*) AS total_lines,
        count(*) FILTER (rejection_reason = 'empty_line') AS empty_lines,
        count(*) FILTER (rejection_reason = 'pattern_mismatch') AS pattern_mismatches,
        count(*) FILTER (rejection_reason LIKE 'invalid_field:%') AS invalid_fields,
        min(line_id) FILTER (rejection_reason IS NOT NULL) AS first_line_id,
        max(line_id) FILTER (rejection_reason IS NOT NULL) AS last_line_id,
        CASE sign(pattern_mismatches - invalid_fields)
            WHEN 1 THEN 'collection' WHEN -1 THEN 'application' END AS suspect
    FROM parsed GROUP BY log_date, server_name HAVING count(rejection_reason) > 0"""

REJECTION_RATE_ALERTS = f"""{WITH_REQUESTS},
    rates AS (
        SELECT log_date, 100.0::DOUBLE * count(rejection_reason) / count(*) AS rejected_pct
        FROM parsed GROUP BY log_date)
    SELECT today.log_date, today.rejected_pct, count(past.log_date)::INT AS baseline_days,
        avg(past.rejected_pct) AS baseline_mean, stddev_samp(past.rejected_pct) AS baseline_stddev,
        CASE WHEN baseline_days < 2 THEN 'no_baseline'
             WHEN today.rejected_pct - baseline_mean > 3 * baseline_stddev THEN 'critical'
             WHEN today.rejected_pct - baseline_mean > 2 * baseline_stddev THEN 'warning'
             ELSE 'ok' END AS alert
    FROM rates today LEFT JOIN rates past ON today.log_date - past.log_date BETWEEN 1 AND 7
    GROUP BY today.log_date, today.rejected_pct"""

DELIVERY_AUDIT = f"""{WITH_REQUESTS}
    SELECT log_date, server_name, count(*) AS request_count,
        count(*) FILTER ("timestamp"::DATE < log_date) AS late_count,
        count(*) FILTER ("timestamp"::DATE > log_date) AS future_count,
        greatest(max(epoch(log_date)::BIGINT - second), 0) AS max_late_seconds,
        count(*) - count(DISTINCT raw_line) AS repeated_count
    FROM requests GROUP BY log_date, server_name"""

DETECT_LOG_FORMATS = f"""
    SELECT log_date, server_name, log_format, count(*) AS line_count,
        1 = row_number() OVER (
            PARTITION BY log_date, server_name ORDER BY count(*) DESC, log_format) AS is_main
    FROM {LINE_FORMATS} GROUP BY log_date, server_name, log_format"""

_REPLAYABLE_DEAD_LETTERS = """(
    SELECT min(id) AS id, raw_line FROM stored_rejects WHERE length(raw_line) < 500
    GROUP BY raw_line, log_date)"""

REPLAY_DEAD_LETTERS = f"""
    SELECT id, log_date,
        CASE WHEN id > min(id) OVER (PARTITION BY stored.raw_line, log_date) THEN 'duplicate'
             WHEN length(stored.raw_line) >= 500 THEN 'cut'
             WHEN ip IS NOT NULL THEN 'recovered'
             ELSE 'rejected' END AS outcome,
        ip, "timestamp", endpoint, status_code, bytes_sent, response_time_ms
    FROM stored_rejects stored
    LEFT JOIN {lines.requests(_REPLAYABLE_DEAD_LETTERS, lines.TIMED_OR_EXTENDED)} USING (id)"""
