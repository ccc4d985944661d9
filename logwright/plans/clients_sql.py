"""DuckDB reference SQL for the client queries."""

from logwright.plans.lines_sql import ERRORS, MEAN, WITH_REQUESTS

_PROFILES = f"""(
    SELECT log_date, ip, count(*) AS request_count, count(DISTINCT endpoint) AS unique_endpoints,
        {MEAN} AS avg_response_ms
    FROM requests GROUP BY log_date, ip)"""

RANKING = f"""(
    SELECT log_date, ip,
        row_number() OVER (PARTITION BY log_date ORDER BY request_count DESC, ip)::INT AS rank_no,
        request_count, unique_endpoints, avg_response_ms
    FROM {_PROFILES} QUALIFY rank_no <= 10)"""

CLIENT_PROFILE = f"{WITH_REQUESTS} SELECT * FROM {_PROFILES}"

TOP_IPS = f"{WITH_REQUESTS} SELECT * FROM {RANKING}"

SUSPICIOUS_CLIENTS = f"""{WITH_REQUESTS},
    hours AS (SELECT *, date_trunc('hour', "timestamp") AS hour_start FROM requests)
    SELECT ip, hour_start, count(*) AS request_count, {ERRORS} AS error_count,
        count(DISTINCT endpoint) AS unique_endpoints,
        try_cast(sum(bytes_sent) AS BIGINT) AS total_bytes,
        100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS traffic_pct,
        count(*) >= 1000 AS likely_bot
    FROM hours GROUP BY ip, hour_start QUALIFY request_count >= 20"""

CLIENT_SESSIONS = f"""{WITH_REQUESTS},
    gaps AS (
        SELECT *, second - lag(second) OVER (PARTITION BY ip ORDER BY second, line_id) AS gap
        FROM requests),
    visits AS (
        SELECT *,
            count(*) FILTER (gap > 1800) OVER (PARTITION BY ip ORDER BY second, line_id) AS visit
        FROM gaps)
    SELECT ip, min("timestamp") AS session_start, max("timestamp") AS session_end,
        first(endpoint ORDER BY second, line_id) AS entry_endpoint,
        last(endpoint ORDER BY second, line_id) AS exit_endpoint,
        count(*) AS request_count, {ERRORS} AS error_count,
        try_cast(sum(bytes_sent) AS BIGINT) AS total_bytes
    FROM visits GROUP BY ip, visit"""

SCANNER_GROUPS = f"""{WITH_REQUESTS},
    probes AS MATERIALIZED (
        SELECT DISTINCT ip, endpoint FROM requests WHERE status_code = 404
            AND endpoint NOT IN (SELECT endpoint FROM requests WHERE status_code < 400)),
    spokes AS (SELECT ip, min(ip) OVER (PARTITION BY endpoint) AS hub FROM probes),
    links AS MATERIALIZED (SELECT ip, hub AS other FROM spokes UNION SELECT hub, ip FROM spokes),
    reached(ip, origin) AS (
        SELECT ip, ip FROM links GROUP BY ip HAVING ip <= min(other)
        UNION
        SELECT other, origin FROM reached JOIN links USING (ip) WHERE origin < other),
    grouped AS (SELECT ip, min(origin) AS group_ip FROM reached GROUP BY ip)
    SELECT ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_size,
        count(*) AS probed_endpoints
    FROM grouped JOIN probes USING (ip) GROUP BY ip, group_ip"""
