"""DuckDB SQL equivalents of the load queries. IDs of new rows are arbitrary, so are omitted."""

from logwright.plans import lines_sql as lines
from logwright.plans.archive_sql import INGEST_LOG_FILES, WITH_FILES
from logwright.plans.clients_sql import RANKING
from logwright.plans.lines_sql import STORED_METRICS, WITH_REQUESTS, metrics, utc
from logwright.plans.parsing_sql import DEAD_LETTERS

_KEY = "window_start, endpoint, status_category"
_MEASURES = "request_count, error_rate, avg_response_ms, p95_response_ms, total_bytes"
_RUN_TIME = "TIMESTAMP '2024-04-01 02:00:00'"


def _latest_by_key(batch: str) -> str:
    """Build SQL for a batch's storable rows after upserting in date order into an empty table."""
    return f"""(
    SELECT {_KEY}, {_MEASURES}, min(log_date) OVER (PARTITION BY {_KEY}) AS log_date FROM {batch} b
    WHERE length(endpoint) <= 200 AND avg_response_ms < 1e8 AND p95_response_ms < 1e8
        AND total_bytes IS NOT NULL
    QUALIFY b.log_date = max(b.log_date) OVER (PARTITION BY {_KEY}))"""


def _upserted(table: str, batch: str, audit_expr: str) -> str:
    """Build SQL for ``table`` after an upsert that writes ``audit_expr`` to the last column."""
    return f"""(
    SELECT * FROM {table} ANTI JOIN {_latest_by_key(batch)} USING ({_KEY})
    UNION ALL
    SELECT fresh.* REPLACE (coalesce(kept.log_date, fresh.log_date) AS log_date), {audit_expr}
    FROM {_latest_by_key(batch)} fresh LEFT JOIN {table} kept USING ({_KEY}))"""


def _row_counts_by_date(metric_rows: str, dead_letters: str, ranking: str) -> str:
    return f"""(
    SELECT table_name, log_date, count(*) AS row_count, sum(request_count)::BIGINT AS request_total
    FROM (SELECT 'hourly_metrics' AS table_name, log_date, request_count FROM {metric_rows}
          UNION ALL SELECT 'rejected_logs', log_date, NULL FROM {dead_letters}
          UNION ALL SELECT 'top_ips', log_date, request_count FROM {ranking})
    GROUP BY table_name, log_date)"""


_BATCHES = f"""
    hourly AS MATERIALIZED {metrics("requests")},
    letters AS (
        SELECT raw_line, arg_min(rejection_reason, line_id) AS rejection_reason, log_date
        FROM {DEAD_LETTERS}
        WHERE length(rejection_reason) <= 200 AND log_date IN (SELECT log_date FROM requests)
        GROUP BY raw_line, log_date),
    ranking AS (
        SELECT ip, request_count, unique_endpoints, avg_response_ms, log_date FROM {RANKING}
        WHERE length(ip) <= 45 AND avg_response_ms < 1e8)"""
_WITH_BATCHES = f"{WITH_REQUESTS}, {_BATCHES}"

_ALL_METRICS = _upserted(STORED_METRICS, "hourly", _RUN_TIME)
_ALL_DEAD_LETTERS = f"""(
    SELECT raw_line, rejection_reason, log_date, {utc("rejected_at")} AS rejected_at
    FROM stored_rejects
    UNION ALL
    SELECT *, {_RUN_TIME} FROM letters ANTI JOIN stored_rejects USING (raw_line, log_date))"""
_ALL_RANKINGS = """(
    SELECT * FROM ranking
    UNION ALL
    SELECT ip, request_count, unique_endpoints, avg_response_ms::DOUBLE, log_date
    FROM stored_top_ips ANTI JOIN ranking USING (log_date))"""
_FIRST_LOAD = _row_counts_by_date(_latest_by_key("hourly"), "letters", "ranking")

UPSERT_METRICS = f"{_WITH_BATCHES} SELECT * FROM {_ALL_METRICS}"

DEAD_LETTERS_WITHOUT_IDS = f"{_WITH_BATCHES} SELECT * FROM {_ALL_DEAD_LETTERS}"

RANKINGS_WITHOUT_IDS = f"{_WITH_BATCHES} SELECT * FROM {_ALL_RANKINGS}"

QUARANTINE_UNSTORABLE_ROWS = f"""{_WITH_BATCHES},
    candidates AS (
        SELECT 'hourly_metrics' AS table_name, log_date, endpoint AS subject, window_start,
            status_category,
            unnest([IF(length(endpoint) > 200, 'endpoint', NULL),
                    IF(avg_response_ms >= 1e8, 'avg_response_ms', NULL),
                    IF(p95_response_ms >= 1e8, 'p95_response_ms', NULL)]) AS column_name
        FROM hourly
        UNION ALL
        SELECT 'rejected_logs', log_date, rejection_reason, NULL, NULL, 'rejection_reason'
        FROM parsed WHERE length(rejection_reason) > 200
        UNION ALL
        SELECT 'top_ips', log_date, ip, NULL, NULL, unnest([IF(length(ip) > 45, 'ip', NULL),
            IF(avg_response_ms >= 1e8, 'avg_response_ms', NULL)])
        FROM {RANKING})
    SELECT *, IF(column_name LIKE '%_ms', 'out_of_range', 'too_long') AS problem
    FROM candidates WHERE column_name IS NOT NULL"""

DAILY_RUN = f"""{_WITH_BATCHES},
    yesterday AS (SELECT * FROM hourly WHERE log_date = '2024-02-29')
    SELECT * FROM {_upserted(STORED_METRICS, "yesterday", "TIMESTAMP '2024-03-01 02:00:00'")}"""

BACKFILL_RUN = f"""{_WITH_BATCHES}
    SELECT * FROM {_row_counts_by_date(_ALL_METRICS, _ALL_DEAD_LETTERS, _ALL_RANKINGS)}"""

RUN_GATES = f"""{WITH_REQUESTS},
    calendar AS (
        SELECT unnest(range(min(log_date), max(log_date) + 1, INTERVAL 1 DAY))::DATE AS log_date
        FROM access_lines)
    SELECT log_date, count(line_id) AS lines_ingested, count(ip) AS lines_parsed,
        CASE WHEN lines_ingested = 0 THEN 'missing_file' WHEN lines_parsed = 0 THEN 'no_valid_lines'
             ELSE 'loaded' END AS outcome
    FROM calendar LEFT JOIN parsed USING (log_date) GROUP BY log_date"""

_METRIC_ROWS = f"count(DISTINCT ({_KEY})) FILTER (rejection_reason IS NULL)"

RUN_SUMMARY = f"""{WITH_REQUESTS}
    SELECT log_date, count(*) AS lines_ingested, count(ip) AS lines_parsed,
        count(rejection_reason) AS lines_rejected,
        {lines.two_decimals("10000 * lines_rejected", "lines_ingested")} AS rejected_pct,
        {_METRIC_ROWS} AS metric_rows, least(count(DISTINCT ip), 10) AS top_ips_tracked,
        count(DISTINCT endpoint) AS endpoints_tracked,
        count(DISTINCT window_start) AS windows_tracked
    FROM parsed GROUP BY log_date HAVING count(ip) > 0"""

RERUN_UNCHANGED = f"""{_WITH_BATCHES},
    names AS (SELECT unnest(['hourly_metrics', 'rejected_logs', 'top_ips']) AS table_name)
    SELECT table_name, coalesce(sum(row_count), 0)::BIGINT AS rows_first, rows_first AS rows_second,
        0::BIGINT AS rows_differing,
        IF(table_name = 'rejected_logs', 0, rows_first) AS rows_restamped
    FROM names LEFT JOIN {_FIRST_LOAD} USING (table_name) GROUP BY table_name"""

RERUN_CORRECTED_DAYS = f"""{_WITH_BATCHES},
    loaded AS MATERIALIZED (SELECT *, false AS refreshed FROM {_latest_by_key("hourly")}),
    corrected AS MATERIALIZED {metrics(lines.requests("resent_lines"))}
    SELECT * FROM {_upserted("loaded", "corrected", "true")}"""

RESUME_AFTER_STOP = f"""{_WITH_BATCHES}
    SELECT table_name, log_date,
        IF(table_name = 'hourly_metrics' OR log_date < '2024-03-10', row_count, 0) AS rows_at_stop,
        row_count AS rows_final, request_total
    FROM {_FIRST_LOAD}"""

REPROCESS_FORMAT_CHANGE = f"""{WITH_REQUESTS},
    earlier AS (SELECT log_date, count(ip) AS valid_before FROM parsed GROUP BY log_date)
    SELECT log_date, valid_before, count(ip) AS valid_after,
        count(rejection_reason) AS still_rejected, valid_after > valid_before AS reprocessed,
        {_METRIC_ROWS} AS metric_rows
    FROM {lines.parsed(pattern=lines.TIMED_OR_EXTENDED)} JOIN earlier USING (log_date)
    GROUP BY log_date, valid_before"""

RELATIONAL_LOAD = f"{_WITH_BATCHES} SELECT * FROM {_latest_by_key('hourly')}"

MULTI_ARCHIVE_RUN = f"""
    WITH requests AS (
        FROM {lines.requests()} UNION ALL FROM {lines.requests("mixed_lines", lines.LOOSE)})
    SELECT * FROM {_latest_by_key(metrics("requests"))}"""

_SECOND_PUBLICATION = _row_counts_by_date(
    _upserted("first_metrics", "hourly", "true"),
    "(SELECT raw_line, log_date FROM first_letters UNION SELECT raw_line, log_date FROM letters)",
    "(FROM ranking UNION ALL FROM first_ranking ANTI JOIN ranking USING (log_date))",
)

PUBLISH_DASHBOARD_TABLES = f"""{_WITH_BATCHES},
    first_metrics AS MATERIALIZED (SELECT *, false AS refreshed FROM {_latest_by_key("hourly")}),
    first_letters AS MATERIALIZED (FROM letters),
    first_ranking AS MATERIALIZED (FROM ranking)
    SELECT 1 AS edition, * FROM {_FIRST_LOAD}
    UNION ALL (
        WITH parsed AS MATERIALIZED {lines.parsed("resent_lines")},
        requests AS (SELECT * FROM parsed WHERE rejection_reason IS NULL), {_BATCHES}
        SELECT 2, * FROM {_SECOND_PUBLICATION})"""


def _metrics_of_run(run_number: int) -> str:
    return metrics(
        f"(FROM taken WHERE run_no = {run_number} AND rejection_reason IS NULL)"
    )


CATCH_UP_RUN = f"""{WITH_FILES},
    sound AS MATERIALIZED (
        SELECT log_date, unnest(lines) AS raw_line, {utc("delivered_at")} >= '2024-03-21' AS late
        FROM files WHERE file_id IN (SELECT file_id FROM ({INGEST_LOG_FILES})
                                     WHERE outcome = 'archived')),
    at_first AS (
        SELECT log_date, raw_line FROM access_lines
        UNION ALL SELECT log_date, raw_line FROM sound WHERE NOT late),
    arrived AS (
        SELECT log_date, raw_line FROM resent_lines
        UNION ALL SELECT log_date, raw_line FROM sound WHERE late),
    texts AS (
        SELECT 1 AS run_no, * FROM at_first
        UNION ALL SELECT 2, * FROM arrived
        UNION ALL SELECT 2, * FROM at_first SEMI JOIN arrived USING (log_date)
                                            ANTI JOIN resent_lines USING (log_date)),
    taken AS MATERIALIZED {lines.parsed("texts")},
    loaded AS MATERIALIZED (SELECT *, false AS refreshed FROM {_latest_by_key(_metrics_of_run(1))}),
    reloaded AS MATERIALIZED {_metrics_of_run(2)},
    stored AS (
        SELECT run_no, log_date, count(*) AS size, sum(request_count)::BIGINT AS total
        FROM (SELECT 1 AS run_no, * FROM loaded
              UNION ALL SELECT 2, * FROM {_upserted("loaded", "reloaded", "true")})
        GROUP BY run_no, log_date)
    SELECT run_no, log_date, count(*) AS lines_ingested, count(ip) AS lines_parsed,
        IF(lines_parsed > 0, 'loaded', 'no_valid_lines') AS outcome,
        coalesce(size, 0) AS metric_rows, coalesce(total, 0) AS request_total
    FROM taken LEFT JOIN stored USING (run_no, log_date) GROUP BY run_no, log_date, size, total"""
