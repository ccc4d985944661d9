"""DuckDB SQL fragments for log parsing and metric rounding, shared by the ``*_sql`` modules.

Column ``h`` holds latency in integer hundredths of a millisecond. Rounding uses integer arithmetic.
"""

_WHITESPACE = r"\t-\r\x{85}\p{Z}"
_GAP = f"[{_WHITESPACE}]+"
_TOKEN = f"[^{_WHITESPACE}]+"
_DIGIT = r"\p{Nd}"
_WORD = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+"
_REQUEST = rf'\[([^\]]+)\]{_GAP}"({_WORD}){_GAP}({_TOKEN}){_GAP}HTTP/[{_DIGIT}.]+"'
_ANONYMOUS_REQUEST = f"({_TOKEN}){_GAP}-{_GAP}-{_GAP}{_REQUEST}"
_REQUEST_AND_RESPONSE = f"{_ANONYMOUS_REQUEST}{_GAP}({_DIGIT}{{3}}){_GAP}({_DIGIT}+)"
_REFERRER_AND_USER_AGENT = f'{_GAP}"[^"]*"{_GAP}"[^"]*"'
_SECONDS = f"{_GAP}([{_DIGIT}.]+)"

TIMED = _REQUEST_AND_RESPONSE + _SECONDS
EXTENDED = _REQUEST_AND_RESPONSE + _REFERRER_AND_USER_AGENT + _SECONDS
TIMED_OR_EXTENDED = f"{_REQUEST_AND_RESPONSE}(?:{_REFERRER_AND_USER_AGENT})?{_SECONDS}"
LOOSE = _ANONYMOUS_REQUEST + f"{_GAP}({_TOKEN})" * 3
COMMON = (
    f"({_TOKEN}){_GAP}{_TOKEN}{_GAP}{_TOKEN}{_GAP}{_REQUEST}"
    f"{_GAP}({_DIGIT}{{3}}){_GAP}({_DIGIT}+|-)"
)
COMBINED = COMMON + _REFERRER_AND_USER_AGENT

FIELDS = ["ip", "time", "method", "target", "status", "bytes", "seconds"]
STRIPPED = f"regexp_replace(coalesce(raw_line, ''), '^{_GAP}|{_GAP}$', '', 'g')"

_TIMESTAMP_FIELDS = [
    "day",
    "month",
    "year",
    "hour",
    "minute",
    "second",
    "sign",
    "hh",
    "mm",
]
_LOCAL_TIMESTAMP = r"(\d\d?)/([A-Za-z]{3})/(\d{4}):(\d\d?):(\d\d?):(\d\d?)"
_TIMESTAMP = rf"^{_LOCAL_TIMESTAMP}{_GAP}(?:Z|([+-])(\d\d):?(\d\d))$"
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_MONTH_NUMBER = f"list_position({_MONTHS}, lower(c.month))"


def half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides two non-negative integers, rounding half to even."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    return f"({n} // {d} + (2 * ({n} % {d}) + ({n} // {d}) % 2 > {d})::INT)"


def two_decimals(total_hundredths: str, count: str) -> str:
    """Build SQL for the mean of values given in hundredths, as a double with two decimal places."""
    return f"({half_even(total_hundredths, count)}::DOUBLE / 100)"


def percentile(percent: int) -> str:
    """Build an aggregate expression for the interpolated percentile of ``h``, in milliseconds."""
    rank = f"((count(h) - 1) * {percent})"
    ordered = "list_sort(list(h) FILTER (h IS NOT NULL))"
    lower = f"{ordered}[{rank} // 100 + 1]"
    upper = f"{ordered}[({rank} + 99) // 100 + 1]"
    interpolated = (
        f"{lower}::HUGEINT * 100 + ({upper} - {lower})::HUGEINT * ({rank} % 100)"
    )
    return two_decimals(interpolated, "100")


def instant(epoch_seconds: str) -> str:
    """Build SQL that converts epoch seconds to a timezone-naive UTC timestamp."""
    return f"make_timestamp((({epoch_seconds}) * 1000000)::BIGINT)"


def utc(column: str) -> str:
    """Build SQL that converts a stored timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def floored(seconds: str, width: int) -> str:
    """Build SQL that rounds ``seconds`` down to a multiple of ``width``."""
    return f"(({seconds}) - (({seconds}) % {width} + {width}) % {width})"


def validated(source: str, window_hours: int = 1) -> str:
    """Build a subquery that validates rows and adds ``rejection_reason`` and the request columns.

    ``source`` must provide ``line`` and the struct of extracted fields, ``f``.
    """
    int_pattern = r"[+-]?\d+"
    float_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""(
    WITH typed AS (
        SELECT *, regexp_extract(f.time, '{_TIMESTAMP}', {_TIMESTAMP_FIELDS}) AS c,
            IF(f.status SIMILAR TO '{int_pattern}', try_cast(f.status AS BIGINT), NULL) AS code,
            IF(f.bytes SIMILAR TO '{int_pattern}', try_cast(f.bytes AS BIGINT), NULL) AS size,
            IF(f.seconds SIMILAR TO '{float_pattern}',
               replace(try_cast(IF(try_cast(f.seconds AS DOUBLE) = 0, '0', f.seconds)
                                AS DECIMAL(38, 22))::VARCHAR, '.', '')::HUGEINT,
               NULL) AS fine
        FROM {source}
    ), timed AS (
        SELECT *, try_cast({half_even("abs(fine)", str(10**17))} AS BIGINT) AS latency,
            IF(c.sign = '-', -60, 60)
                * coalesce(try_cast(c.hh AS INT) * 60 + try_cast(c.mm AS INT), 0) AS zone,
            IF(try_cast(c.hour AS INT) < 24 AND try_cast(c.minute AS INT) < 60 AND c.year > '0000'
                   AND try_cast(c.second AS INT) < 60 AND coalesce(try_cast(c.mm AS INT), 0) < 60,
               (try_cast(c.year || '-' || {_MONTH_NUMBER} || '-' || c.day AS DATE)
                    - DATE '1970-01-01') * 86400::BIGINT + try_cast(c.hour AS INT) * 3600
                    + try_cast(c.minute AS INT) * 60 + try_cast(c.second AS INT), NULL) AS wall
        FROM typed
    ), judged AS (
        SELECT *, CASE
            WHEN line = '' THEN 'empty_line'
            WHEN f IS NULL THEN 'pattern_mismatch'
            WHEN code IS NULL THEN 'invalid_field:status_not_integer=' || f.status
            WHEN code NOT BETWEEN 100 AND 599 THEN 'invalid_field:status=' || f.status
            WHEN latency IS NULL AND f.seconds IS NOT NULL
                THEN 'invalid_field:response_time_not_float'
            WHEN fine < 0 THEN 'invalid_field:negative_response_time'
            WHEN wall IS NULL OR abs(zone) > 64800
                THEN 'invalid_field:unparseable_timestamp=' || f.time
            WHEN size IS NULL THEN 'invalid_field:bytes_not_integer=' || f.bytes
        END AS rejection_reason FROM timed
    )
    SELECT * EXCLUDE (line, f, c, code, size, fine, latency, zone, wall),
        unnest(IF(rejection_reason IS NULL, struct_pack(
            ip := f.ip, "timestamp" := {instant("wall - zone")}, method := f.method,
            endpoint := split_part(f.target, '?', 1), status_code := try_cast(code AS INT),
            status_category := (code // 100) || 'xx', bytes_sent := size,
            response_time_ms := latency::DOUBLE / 100,
            window_start := {instant(floored("wall", 3600 * window_hours) + " - zone")},
            h := latency, second := wall - zone), NULL))
    FROM judged)"""


def parsed(
    source: str = "access_lines", pattern: str = TIMED, window_hours: int = 1
) -> str:
    """Build a subquery that parses each row into request columns or a ``rejection_reason``."""
    fields_sql = f"""(
        SELECT *, IF(regexp_full_match(line, '{pattern}'),
                     regexp_extract(line, '^{pattern}$', {FIELDS}), NULL) AS f
        FROM (SELECT *, {STRIPPED} AS line FROM {source}))"""
    return validated(fields_sql, window_hours)


def requests(
    source: str = "access_lines", pattern: str = TIMED, window_hours: int = 1
) -> str:
    """Build a subquery that selects the valid requests from ``source``."""
    parsed_sql = parsed(source, pattern, window_hours)
    return f"(WITH p AS MATERIALIZED {parsed_sql} SELECT * FROM p WHERE rejection_reason IS NULL)"


def metrics(source: str, scope: str = "log_date,", further: str = "") -> str:
    """Build a subquery that computes the five standard metrics for the requests in ``source``."""
    over_clause = f"OVER (PARTITION BY {scope} window_start, endpoint)"
    error_count = f"sum(count(*) FILTER (status_code >= 400)) {over_clause}"
    return f"""(
    SELECT {scope} window_start, endpoint, status_category, count(*) AS request_count,
        {two_decimals(f"10000 * {error_count}", f"sum(count(*)) {over_clause}")} AS error_rate,
        {MEAN} AS avg_response_ms, {percentile(95)} AS p95_response_ms,
        try_cast(sum(bytes_sent) AS BIGINT) AS total_bytes {further}
    FROM {source} GROUP BY {scope} window_start, endpoint, status_category)"""


MEAN = two_decimals("sum(h)", "count(h)")
ERRORS = "count(*) FILTER (status_code >= 400)"

# WITH clause defining the ``parsed`` and ``requests`` CTEs over the access log lines.
WITH_REQUESTS = f"""
    WITH RECURSIVE parsed AS MATERIALIZED {parsed()},
    requests AS (SELECT * FROM parsed WHERE rejection_reason IS NULL)"""

STORED_METRICS = f"""(
    SELECT * REPLACE ({utc("window_start")} AS window_start, {utc("loaded_at")} AS loaded_at,
        error_rate::DOUBLE AS error_rate, avg_response_ms::DOUBLE AS avg_response_ms,
        p95_response_ms::DOUBLE AS p95_response_ms)
    FROM stored_metrics)"""
