"""DuckDB SQL equivalents of the operational reports."""

from logwright.plans.lines_sql import ERRORS, STORED_METRICS, WITH_REQUESTS, parsed, utc

_CHANGES = """(
    SELECT *, false AS added FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM corrected)
    UNION ALL
    SELECT *, true FROM (SELECT * FROM corrected EXCEPT ALL SELECT * FROM earlier))"""

CORRECTION_DIFF = f"""
    WITH corrected AS (SELECT log_date, coalesce(raw_line, '') AS raw_line FROM resent_lines),
    earlier AS (
        SELECT log_date, coalesce(raw_line, '') AS raw_line
        FROM access_lines SEMI JOIN resent_lines USING (log_date)),
    sizes AS (SELECT log_date, count(*) AS size FROM corrected GROUP BY log_date)
    SELECT log_date, size - count(*) FILTER (added) AS lines_kept,
        count(*) FILTER (NOT added) AS lines_removed, count(*) FILTER (added) AS lines_added,
        count(ip) FILTER (NOT added) AS requests_removed, count(ip) FILTER (added) AS requests_added
    FROM sizes LEFT JOIN {parsed(_CHANGES)} USING (log_date) GROUP BY log_date, size"""

SERVER_DELIVERY_GAPS = """
    WITH files AS (SELECT log_date, server_name, count(*) AS lines FROM access_lines GROUP BY ALL),
    calendar AS (
        SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS day
        FROM files),
    recent AS (
        SELECT day, server_name, lines FROM calendar JOIN files ON files.log_date < day
        QUALIFY row_number() OVER (PARTITION BY day, server_name ORDER BY log_date DESC) <= 7),
    usual AS (
        SELECT day AS log_date, server_name, avg(lines) AS usual_lines FROM recent GROUP BY ALL)
    SELECT log_date, server_name, coalesce(lines, 0) AS line_count, usual_lines,
        IF(lines IS NULL, 'missing', 'low') AS finding
    FROM usual LEFT JOIN files USING (log_date, server_name) WHERE 2 * line_count < usual_lines"""

SERVER_ERROR_EXCESS = f"""{WITH_REQUESTS},
    rated AS (
        SELECT *, avg((status_code >= 400)::INT) OVER (PARTITION BY log_date, endpoint) AS rate
        FROM requests)
    SELECT log_date, server_name, count(*) AS request_count, {ERRORS} AS error_count,
        fsum(rate) AS expected_errors,
        (error_count - expected_errors) / nullif(sqrt(fsum(rate * (1 - rate))), 0) AS z_score
    FROM rated GROUP BY log_date, server_name"""

OUTAGE_TICKET_COVERAGE = f"""{WITH_REQUESTS},
    outages AS (
        SELECT date_trunc('hour', "timestamp") AS hour_start, endpoint, count(*) AS request_count,
            count(*) FILTER (status_code >= 500) AS server_errors
        FROM requests GROUP BY 1, 2
        HAVING server_errors >= 5 AND 5 * server_errors >= request_count)
    SELECT o.*, count(incident_id) AS incident_count, min(incident_id) AS first_incident_id
    FROM outages o LEFT JOIN incidents i ON coalesce(i.endpoint, o.endpoint) = o.endpoint
        AND greatest(hour_start, {utc("started_at")})
            < least(hour_start + INTERVAL 1 HOUR, coalesce({utc("ended_at")}, '2024-04-01'))
    GROUP BY ALL"""

ERROR_BUDGET_BURN = f"""
    WITH days AS (
        SELECT window_start::DATE AS window_date, endpoint,
            sum(request_count)::BIGINT AS request_count,
            sum(IF(status_category = '5xx', request_count, 0))::BIGINT AS server_errors
        FROM {STORED_METRICS} GROUP BY 1, 2)
    SELECT today.*, 100 * today.server_errors / nullif(today.request_count, 0) AS burn_rate,
        100 * sum(past.server_errors) / nullif(sum(past.request_count), 0) AS budget_used
    FROM days today JOIN days past
        ON today.endpoint = past.endpoint AND today.window_date - past.window_date BETWEEN 0 AND 27
    GROUP BY ALL"""

PEAK_CONCURRENCY = f"""{WITH_REQUESTS},
    spans AS (SELECT *, second::HUGEINT * 100000 AS began, began + h AS ended FROM requests),
    moments AS (
        SELECT server_name, "timestamp", began AS moment, 1 AS change FROM spans
        UNION ALL SELECT server_name, NULL, ended, -1 FROM spans),
    loads AS (
        SELECT *, sum(change) OVER (PARTITION BY server_name ORDER BY moment)::BIGINT AS in_flight
        FROM moments)
    SELECT server_name, "timestamp"::DATE AS request_date, count(*) AS request_count,
        max(in_flight) AS peak_in_flight,
        first("timestamp" ORDER BY in_flight DESC, "timestamp") AS peak_at
    FROM loads WHERE change = 1 GROUP BY server_name, request_date"""

TRAFFIC_VOLUME_ALERTS = f"""
    WITH traffic AS (
        SELECT endpoint, date_trunc('hour', window_start) AS hour_start, sum(request_count) AS total
        FROM {STORED_METRICS} GROUP BY ALL),
    candidates AS (
        SELECT DISTINCT endpoint, hour_start + to_days(ahead::INT) AS hour_start
        FROM traffic, range(8) days(ahead)),
    judged AS (
        SELECT c.*, max(coalesce(total, 0)) FILTER (back = 0)::BIGINT AS request_count,
            quantile_disc(coalesce(total, 0), 0.5) FILTER (back > 0)::BIGINT AS usual_requests
        FROM candidates c CROSS JOIN range(8) days(back) LEFT JOIN traffic t
            ON t.endpoint = c.endpoint AND t.hour_start = c.hour_start - to_days(back::INT)
        GROUP BY c.endpoint, c.hour_start)
    SELECT *, CASE WHEN request_count = 0 THEN 'silent'
                   WHEN request_count < usual_requests / 2 THEN 'drop'
                   WHEN request_count > usual_requests * 2 THEN 'surge' END AS finding
    FROM judged
    WHERE finding IS NOT NULL AND (request_count >= 20 OR usual_requests >= 20)
        AND hour_start >= (SELECT min(hour_start) + INTERVAL 168 HOUR FROM traffic)
        AND hour_start <= (SELECT max(hour_start) FROM traffic)"""
