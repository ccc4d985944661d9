"""Parse raw log lines into typed requests and dead-letter records.

Nearly all lines take the *fast path*: one cheap regex validates them, and fields are extracted by
position only when a query uses them. All other lines take the *slow path*: they are stripped,
matched against the format's regex and validated field by field.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    instr,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    when,
)

from logwright.formats import FIELDS, FAST_PATH_LINE_PATTERN, TIMED, LineFormat
from logwright.functions import clock, numbers
from logwright.functions.measures import status_category
from logwright.functions.text import byte_slice, extract_endpoint, is_ascii, strip

REQUEST_COLUMNS = (
    "ip",
    "timestamp",
    "method",
    "endpoint",
    "status_code",
    "status_category",
    "bytes_sent",
    "response_time_ms",
    "window_start",
)

# Dead-letter text is truncated to this many characters. Validation still uses the full line.
DEAD_LETTER_LENGTH = 500

# Rejection reasons, in validation order. Those ending in "=" are followed by the invalid value.
EMPTY_LINE = "empty_line"
PATTERN_MISMATCH = "pattern_mismatch"
STATUS_NOT_INTEGER = "invalid_field:status_not_integer="
STATUS_OUT_OF_RANGE = "invalid_field:status="
RESPONSE_TIME_NOT_FLOAT = "invalid_field:response_time_not_float"
NEGATIVE_RESPONSE_TIME = "invalid_field:negative_response_time"
UNPARSEABLE_TIMESTAMP = "invalid_field:unparseable_timestamp="
BYTES_NOT_INTEGER = "invalid_field:bytes_not_integer="


def parse_lines(
    lines: DataFrame,
    line_format: LineFormat = TIMED,
    window_hours: int = 1,
    times: bool = True,
) -> DataFrame:
    """Parse ``raw_line``, adding ``rejection_reason`` and the ``REQUEST_COLUMNS``.

    Valid lines have a null reason, and rejected lines have nulls in all request columns. Malformed
    input never fails the job. ``window_start`` is the start of a ``window_hours`` tumbling window
    aligned to the line's local time. Spark cannot prune timestamp parsing, so set ``times=False``
    when neither ``timestamp`` nor ``window_start`` is needed; validation is the same either way.
    """
    return parse_fields(lines, _fields_unless_plain(line_format), window_hours, times)


def get_valid_requests(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_lines`` output."""
    return parsed.filter("rejection_reason IS NULL").drop(
        "raw_line", "rejection_reason"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected rows from ``parse_lines`` output, with ``raw_line`` untruncated."""
    return parsed.filter("rejection_reason IS NOT NULL").drop(*REQUEST_COLUMNS)


def dead_letter_text() -> Column:
    """Return ``raw_line`` as valid UTF-8, truncated to ``DEAD_LETTER_LENGTH`` but not stripped."""
    return substring(
        make_valid_utf8(coalesce("raw_line", lit(""))), 1, DEAD_LETTER_LENGTH
    )


def dead_letter_may_collide() -> Column:
    """Check if truncation or UTF-8 repair could give another line the same ``dead_letter_text``."""
    line = coalesce("raw_line", lit(""))
    has_replacement = ~is_ascii(line) & make_valid_utf8(line).contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    return (octet_length(line) >= DEAD_LETTER_LENGTH) | has_replacement


def dead_letters_of(parsed: DataFrame) -> DataFrame:
    """Return the rejected rows from ``parse_lines`` output, formatted for the dead-letter table."""
    return get_rejected_lines(parsed).withColumn("raw_line", dead_letter_text())


def parse_requests(
    lines: DataFrame,
    line_format: LineFormat = TIMED,
    window_hours: int = 1,
    times: bool = True,
) -> DataFrame:
    """Parse lines into typed requests, dropping invalid lines."""
    return get_valid_requests(parse_lines(lines, line_format, window_hours, times))


def capture_fields(stripped_line: Column, line_format: LineFormat) -> Column:
    """Extract a stripped line's ``FIELDS`` as strings, or an empty array on a format mismatch.

    A single replacement joins the capture groups with newlines, which cannot occur within a line,
    so the regex runs once per line instead of once per field.
    """
    groups = line_format.groups
    template = "".join(f"\n${groups[field]}" for field in FIELDS if field in groups)
    joined = regexp_replace(stripped_line, line_format.spark_pattern, template)
    if not line_format.has_latency:
        joined = regexp_replace(joined, r"\n-\z", "\n0")
    return F.slice(split(joined, "\n"), 2, len(FIELDS))


def parse_fields(
    lines: DataFrame, fields: Column, window_hours: int = 1, times: bool = True
) -> DataFrame:
    """Like ``parse_lines``, but take an array of field strings that is null for fast-path lines."""
    validated = (
        lines.withColumn("_fields", fields)
        .withColumns(_typed_fields())
        .withColumn("_ms", _latency())
        .withColumn("_inspected", _validation_result())
        .withColumns(_time_and_status())
    )
    if times:
        validated = validated.withColumn("_clock", _timestamp_components())
    return validated.select(*lines.columns, *_request_columns(window_hours, times))


def pushdown_barrier(value: Column, condition: Column) -> Column:
    """Prevent ``value`` from being inlined into downstream filters and join keys.

    Predicate pushdown inlines projected expressions, which would duplicate the regexes and grow the
    generated method beyond the JVM's compilation limit. Spark cannot inline a generator's output,
    so the value is wrapped in a single-element ``explode``. The result is null unless ``condition``
    is true.
    """
    return explode_outer(when(condition, array(value)))


@cache
def _fields_unless_plain(line_format: LineFormat) -> Column:
    line = coalesce("raw_line", lit(""))
    captured = capture_fields(strip(line), line_format)
    fields = when(is_valid_utf8(line), captured).otherwise(array())
    return (
        when(~line.rlike(FAST_PATH_LINE_PATTERN), fields)
        if line_format.accepts_plain_lines
        else fields
    )


def _field(name: str) -> Column:
    return get("_fields", FIELDS.index(name))


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        "_status": numbers.parse_integer(_field("status")),
        "_seconds": numbers.parse_double(_field("response_time")),
        "_time": clock.pad_log_time(_field("timestamp")),
        "_bytes": numbers.parse_integer(_field("bytes")),
    }


@cache
def _latency() -> Column:
    return numbers.seconds_to_ms(_field("response_time"), col("_seconds"))


@cache
def _validation_result() -> Column:
    """Return a struct of the rejection reason and parsed values, or null for fast-path lines."""

    def format_reason(reason: str, field: str) -> Column:
        return concat(lit(reason), _field(field))

    status, latency, time, bytes_sent = map(col, ("_status", "_ms", "_time", "_bytes"))
    unmatched_reason = when(strip("raw_line") == "", EMPTY_LINE).otherwise(
        PATTERN_MISMATCH
    )
    reason = (
        when(size("_fields") == 0, unmatched_reason)
        .when(status.isNull(), format_reason(STATUS_NOT_INTEGER, "status"))
        .when(~status.between(100, 599), format_reason(STATUS_OUT_OF_RANGE, "status"))
        .when(
            latency.isNull() & _field("response_time").isNotNull(),
            RESPONSE_TIME_NOT_FLOAT,
        )
        .when(col("_seconds") < 0, NEGATIVE_RESPONSE_TIME)
        .when(time.isNull(), format_reason(UNPARSEABLE_TIMESTAMP, "timestamp"))
        .when(bytes_sent.isNull(), format_reason(BYTES_NOT_INTEGER, "bytes"))
    )
    string_fields = [_field(name).alias(name) for name in ("ip", "method", "endpoint")]
    result = struct(
        reason.alias("reason"), *string_fields, status, latency, time, bytes_sent
    )
    return pushdown_barrier(result, isnotnull("_fields"))


def _value(slow_path_field: str, fast_path_value: Column) -> Column:
    """Return a field's value from the fast or slow path, or null if the line was rejected."""
    return when(isnull("_inspected"), fast_path_value).when(
        isnull("_inspected.reason"), col(f"_inspected.{slow_path_field}")
    )


def _word_from_end(position: int) -> Column:
    return substring_index(substring_index("raw_line", " ", -position), " ", 1)


@cache
def _time_and_status() -> dict[str, Column]:
    time_start_pos = instr("raw_line", " ") + len(" - - [")
    time = byte_slice("raw_line", time_start_pos, clock.MAX_PADDED_TIME_LENGTH)
    return {
        "_time": _value("_time", time),
        "_status": _value("_status", _word_from_end(3).cast("bigint")).cast("int"),
    }


@cache
def _timestamp_components() -> Column:
    local = clock.local_epoch_seconds(col("_time"))
    offset = clock.utc_offset_seconds(col("_time"))
    components = struct(local.alias("local"), offset.alias("offset"))
    return pushdown_barrier(components, isnotnull("_time"))


@cache
def _request_columns(window_hours: int, times: bool) -> list[Column]:
    if window_hours < 1:
        raise ValueError(f"a window must last at least one hour, not {window_hours}")
    local, offset, status = map(col, ("_clock.local", "_clock.offset", "_status"))
    local_window_start = clock.floor_to_multiple(local, window_hours * clock.HOUR)
    latency_seconds = substring_index("raw_line", " ", -1).cast("double")
    columns = {
        "rejection_reason": col("_inspected.reason"),
        "ip": _value("ip", substring_index("raw_line", " ", 1)),
        "timestamp": timestamp_seconds(local - offset),
        "method": _value("method", substr(_word_from_end(6), lit(2))),
        "endpoint": extract_endpoint(_value("endpoint", _word_from_end(5))),
        "status_code": status,
        "status_category": status_category(status),
        "bytes_sent": _value("_bytes", _word_from_end(2).cast("bigint")),
        "response_time_ms": _value("_ms", numbers.seconds_to_ms_fast(latency_seconds)),
        "window_start": timestamp_seconds(local_window_start - offset),
    }
    if not times:
        del columns["timestamp"], columns["window_start"]
    return [column.alias(name) for name, column in columns.items()]
