"""DuckDB reference SQL for the delivery and raw archive queries."""

from logwright.plans.lines_sql import WITH_REQUESTS, parsed

_KEY = r"raw-logs/year=\d{4}/month=\d\d/day=\d\d/[^/]+\.log"

# WITH clause defining the ``files`` CTE: each delivery with its log date, decoded text and lines.
WITH_FILES = rf"""
    WITH decoded AS (
        SELECT *, try(decode(body)) AS text,
            IF(regexp_full_match(object_key, '{_KEY}') AND object_key[15:18] > '0000', try_cast(
                concat_ws('-', object_key[15:18], object_key[26:27], object_key[33:34]) AS DATE
            ), NULL) AS log_date
        FROM log_files),
    pieces AS (
        SELECT *,
            string_split_regex(regexp_replace(text, '^\x{{feff}}', ''), '\r\n|\r|\n') AS pieces
        FROM decoded),
    files AS MATERIALIZED (
        SELECT *, IF(pieces[-1] = '', array_pop_back(pieces), pieces) AS lines FROM pieces)"""

SPLIT_LOG_FILES = f"""{WITH_FILES}
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, log_date, unnest(lines) AS raw_line
    FROM files"""

INGEST_LOG_FILES = f"""{WITH_FILES},
    valid AS (
        SELECT file_id, count(ip) AS valid_lines
        FROM {parsed("(SELECT file_id, unnest(lines) AS raw_line FROM files)")} GROUP BY file_id),
    readable AS (
        SELECT *, CASE WHEN log_date IS NULL THEN 'bad_key'
                       WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
                       WHEN text IS NULL THEN 'bad_encoding' END AS defect,
            defect IS NULL AND coalesce(valid_lines, 0) > 0 AS sound
        FROM files LEFT JOIN valid USING (file_id)),
    firsts AS (
        SELECT *, sound AND row_number() OVER (
            PARTITION BY sound, body ORDER BY delivered_at, file_id) = 1 AS original
        FROM readable)
    SELECT file_id, log_date,
        CASE WHEN NOT sound THEN coalesce(defect, 'wrong_format')
             WHEN NOT original THEN 'duplicate'
             WHEN row_number() OVER (PARTITION BY original, object_key
                                     ORDER BY delivered_at DESC, file_id DESC) > 1 THEN 'replaced'
             ELSE 'archived' END AS outcome,
        IF(defect IS NULL, len(lines), NULL) AS line_count,
        IF(defect IS NULL, coalesce(valid_lines, 0), NULL) AS valid_lines
    FROM firsts"""

DUPLICATE_DELIVERIES = """
    SELECT file_id, first(file_id) OVER copies AS original_file_id,
        object_key = first(object_key) OVER copies AS same_key,
        (epoch_us(delivered_at) - epoch_us(first(delivered_at) OVER copies)) // 1000000
            AS delay_seconds,
        octet_length(body) AS size_bytes
    FROM log_files WHERE octet_length(body) > 0
    WINDOW copies AS (PARTITION BY body ORDER BY delivered_at, file_id)
    QUALIFY file_id != original_file_id"""

ARCHIVE_DATE_SCAN = """
    SELECT log_date, coalesce(raw_line, '') AS raw_line FROM access_lines
    WHERE log_date BETWEEN '2024-02-28' AND '2024-03-02'"""

RAW_LOG_SQL = f"""{WITH_REQUESTS}
    SELECT method, status_code, count(*) AS request_count, count(DISTINCT ip) AS unique_ips,
        min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM requests GROUP BY method, status_code"""

_SIZES = (
    "count(*) AS line_count, sum(length(coalesce(raw_line, '')))::BIGINT AS total_chars"
)

HOURLY_ARCHIVE_LAYOUT = f"""{WITH_REQUESTS}
    SELECT coalesce(strftime("timestamp", 'year=%Y/month=%m/day=%d/hour=%H'),
                    strftime(log_date, 'year=%Y/month=%m/day=%d/hour=unknown')) AS folder, {_SIZES}
    FROM parsed GROUP BY folder"""

RETIRE_OLD_RAW_LOGS = f"""
    SELECT log_date, IF(log_date < '2024-03-12', 'cold', 'live') AS tier, {_SIZES}
    FROM access_lines GROUP BY log_date"""
