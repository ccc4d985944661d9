"""DuckDB SQL equivalents of the metric queries."""

from logwright.plans import lines_sql as lines
from logwright.plans.lines_sql import (
    ERRORS,
    MEAN,
    WITH_REQUESTS,
    metrics,
    percentile,
    utc,
)
from logwright.plans.parsing_sql import LINE_FORMATS

HOURLY_METRICS = f"{WITH_REQUESTS} SELECT * FROM {metrics('requests')}"

MULTI_HOUR_METRICS = f"SELECT * FROM {metrics(lines.requests(window_hours=6))}"

CONFIGURED_METRICS = f"""{WITH_REQUESTS}
    SELECT log_date, window_start, endpoint, count(*) AS request_count,
        {lines.two_decimals(f"10000 * {ERRORS}", "count(*)")} AS error_rate,
        {MEAN} AS avg_response_ms, {percentile(95)} AS p95_response_ms
    FROM requests GROUP BY log_date, window_start, endpoint"""

_ISO_TIME = r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:?\d\d)$"
# DuckDB accepts trailing commas, which are invalid JSON, so reject them explicitly.
_OUTSIDE_STRINGS = r"""regexp_replace(line, '"(\\.|[^"\\])*"', '0', 'g')"""
_WELL_FORMED = (
    rf"json_valid(line) AND NOT regexp_matches({_OUTSIDE_STRINGS}, ',\s*[\]}}]')"
)
_MIXED_FIELDS = f"""(
    WITH shaped AS (
        SELECT *, IF(log_format = 'json' AND {_WELL_FORMED}, line, NULL)::JSON AS j,
            regexp_extract(line, '^{lines.COMMON}', {lines.FIELDS[:-1]}) AS untimed
        FROM {LINE_FORMATS})
    SELECT line, CASE
        WHEN log_format IN ('timed', 'extended')
            THEN regexp_extract(line, '^{lines.TIMED_OR_EXTENDED}$', {lines.FIELDS})
        WHEN log_format IN ('common', 'combined') THEN struct_pack(
            ip := untimed.ip, time := untimed.time, method := untimed.method,
            target := untimed.target, status := untimed.status,
            bytes := replace(untimed.bytes, '-', '0'), seconds := NULL)
        WHEN json_type(j, ['time', 'client', '$.request.method', '$.request.target'])
                = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
            AND json_type(j, 'status') LIKE '%BIGINT' AND json_type(j, 'bytes') LIKE '%BIGINT'
            AND json_type(j, 'seconds') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN struct_pack(
            ip := j ->> 'client',
            time := strftime(try_cast(left(j ->> 'time', 10) AS DATE), '%d/%b/%Y')
                || regexp_replace(j ->> 'time', '{_ISO_TIME}', ':\\2 \\3'),
            method := j ->> '$.request.method', target := j ->> '$.request.target',
            status := j ->> 'status', bytes := j ->> 'bytes', seconds := j ->> 'seconds')
        END AS f
    FROM shaped)"""

MULTI_FORMAT_METRICS = f"""
    WITH parsed AS MATERIALIZED {lines.validated(_MIXED_FIELDS)},
    requests AS (SELECT * FROM parsed WHERE rejection_reason IS NULL AND "timestamp" IS NOT NULL)
    SELECT * FROM {metrics("requests", scope="", further=", count(h) AS timed_count")}"""

_LATE = ', count(*) FILTER ("timestamp"::DATE < log_date) AS late_count'
LATE_SAFE_METRICS = (
    f"{WITH_REQUESTS} SELECT * FROM {metrics('requests', scope='', further=_LATE)}"
)

RECONCILE_STORED_METRICS = f"""{WITH_REQUESTS},
    counted AS (
        SELECT window_start, endpoint, status_category, count(*) AS raw_count
        FROM requests GROUP BY ALL)
    SELECT window_start, endpoint, status_category, request_count AS stored_count, raw_count,
        CASE WHEN raw_count IS NULL THEN 'only_stored' WHEN request_count IS NULL THEN 'only_raw'
             ELSE 'count_differs' END AS finding
    FROM {lines.STORED_METRICS} FULL JOIN counted USING (window_start, endpoint, status_category)
    WHERE request_count IS DISTINCT FROM raw_count AND window_start::DATE IN (
        SELECT log_date FROM stored_metrics INTERSECT SELECT log_date FROM access_lines)"""

LATENCY_PERCENTILES = f"""{WITH_REQUESTS}
    SELECT log_date, endpoint, count(*) AS request_count, {percentile(50)} AS p50_response_ms,
        {percentile(95)} AS p95_response_ms, {percentile(99)} AS p99_response_ms,
        max(response_time_ms) AS max_response_ms, count(*) < 20 AS sample_size_warning
    FROM requests GROUP BY log_date, endpoint"""

LATENCY_REGRESSIONS = f"""{WITH_REQUESTS},
    weeks AS (
        SELECT endpoint, date_trunc('week', "timestamp")::DATE AS week_start,
            count(*) AS request_count, {percentile(95)} AS p95_response_ms
        FROM requests GROUP BY 1, 2 HAVING count(*) >= 20)
    SELECT this.*, past.p95_response_ms AS previous_p95_ms,
        round(this.p95_response_ms - past.p95_response_ms, 2) AS increase_ms
    FROM weeks this JOIN weeks past
        ON this.endpoint = past.endpoint AND this.week_start = past.week_start + 7
    WHERE this.p95_response_ms > past.p95_response_ms"""

SLOWEST_ROUTES = f"""{WITH_REQUESTS},
    routes AS (
        SELECT array_to_string([IF(regexp_full_match(part, '[0-9]+|[0-9a-f]{{16,}}'), ':id', part)
                                FOR part IN string_split(endpoint, '/')], '/') AS route,
            count(*) AS request_count, count(DISTINCT endpoint) AS endpoint_count,
            {percentile(95)} AS p95_response_ms
        FROM requests GROUP BY 1 HAVING count(*) >= 20)
    SELECT route, row_number() OVER (ORDER BY p95_response_ms DESC, route)::INT AS rank_no,
        request_count, endpoint_count, p95_response_ms
    FROM routes"""


def _covered(days_back: int) -> str:
    shifted_ts = f'r."timestamp" + INTERVAL {days_back} DAY'
    return f"""incidents i LEFT JOIN requests r
        ON coalesce(i.endpoint, r.endpoint) = r.endpoint AND {shifted_ts} >= {utc("started_at")}
        AND {shifted_ts} < coalesce({utc("ended_at")}, TIMESTAMP '2024-04-01')"""


INCIDENT_FAILED_REQUESTS = f"""{WITH_REQUESTS}
    SELECT incident_id, line_id, server_name, "timestamp", ip, method, r.endpoint, status_code,
        response_time_ms
    FROM {_covered(0)} WHERE status_code >= 400"""

INCIDENT_IMPACT = f"""{WITH_REQUESTS}
    SELECT * FROM (
        SELECT incident_id, count(line_id) AS request_count, {ERRORS} AS error_count,
            count(DISTINCT ip) FILTER (status_code >= 400) AS affected_ips,
            {percentile(95)} AS p95_response_ms
        FROM {_covered(0)} GROUP BY incident_id
    ) JOIN (
        SELECT incident_id, count(line_id) AS prior_request_count, {ERRORS} AS prior_error_count,
            {percentile(95)} AS prior_p95_response_ms
        FROM {_covered(1)} GROUP BY incident_id
    ) USING (incident_id)"""
