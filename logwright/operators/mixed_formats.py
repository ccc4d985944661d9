"""Format detection and parsing for fleets whose servers log in different text and JSON formats."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    from_json,
    get,
    is_valid_utf8,
    lit,
    row_number,
    when,
)

from logwright.formats import (
    COMBINED,
    COMMON,
    EXTENDED,
    FIELDS,
    FAST_PATH_LINE_PATTERN,
    TIMED,
)
from logwright.functions.clock import iso_to_log_time
from logwright.functions.text import strip
from logwright.operators.parsing import (
    REQUEST_COLUMNS,
    capture_fields,
    pushdown_barrier,
    parse_fields,
)

# Text formats, in the order in which they are matched.
TEXT_FORMATS = (TIMED, EXTENDED, COMBINED, COMMON)
EMPTY, JSON, UNKNOWN = "empty", "json", "unknown"

# Spark coerces any JSON value to STRING, and JSON strings to fractional types.
# Those fields are declared as VARIANT so that their actual type can be validated.
JSON_SCHEMA = """STRUCT<time: VARIANT, client: VARIANT,
                        request: STRUCT<method: VARIANT, target: VARIANT>,
                        status: BIGINT, bytes: BIGINT, seconds: VARIANT>"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DIGEST = "sha2(_line, 256)"


def with_format(lines: DataFrame) -> DataFrame:
    """Add each line's ``log_format``, detected from its structure without validating values."""
    return _stripped_with_format(lines).select(*lines.columns, "log_format")


def formats_by_server(lines: DataFrame) -> DataFrame:
    """Count lines per date, server and format. ``is_main`` marks the server's top daily format."""
    grouped = with_format(lines).groupBy("log_date", "server_name", "log_format")
    frequency_window = Window.partitionBy("log_date", "server_name").orderBy(
        desc("line_count"), "log_format"
    )
    return grouped.agg(count("*").alias("line_count")).withColumn(
        "is_main", row_number().over(frequency_window) == 1
    )


def parse_mixed_lines(lines: DataFrame, window_hours: int = 1) -> DataFrame:
    """Like ``parse_lines``, but parse each line using its detected ``log_format``.

    ``response_time_ms`` is null for formats without a latency field. JSON that is malformed, or has
    a missing or wrongly typed field, is rejected as ``pattern_mismatch``.
    """
    extracted = (
        _stripped_with_format(lines)
        .withColumn("_captured", _text_fields())
        .withColumn("_objects", _json_objects())
        .withColumn("_members", _json_members())
        .withColumn("_decoded", _json_fields())
    )
    fields = when(~col("_plain"), coalesce("_captured", "_decoded", array()))
    parsed = parse_fields(extracted, fields, window_hours)
    return parsed.select(
        *lines.columns, "log_format", "rejection_reason", *REQUEST_COLUMNS
    )


def _stripped_with_format(lines: DataFrame) -> DataFrame:
    is_fast_path = coalesce(col("raw_line").rlike(FAST_PATH_LINE_PATTERN), lit(False))
    stripped = lines.withColumns({"_line": strip("raw_line"), "_plain": is_fast_path})
    return stripped.withColumn("log_format", _detected_format())


@cache
def _detected_format() -> Column:
    line = col("_line")
    # No text format ends in a brace, so checking for JSON early only affects performance.
    detected = (
        when(col("_plain"), TIMED.name)
        .when(line == "", EMPTY)
        .when(~is_valid_utf8(line), UNKNOWN)
        .when(line.startswith("{") & line.endswith("}"), JSON)
    )
    for line_format in TEXT_FORMATS:
        detected = detected.when(
            line.rlike(line_format.spark_pattern), line_format.name
        )
    return detected.otherwise(UNKNOWN)


@cache
def _json_objects() -> Column:
    """Parse the line inside a JSON array, since Spark ignores text after a top-level object.

    The second element is a sentinel holding the line's digest. A line cannot contain its own
    digest, so it cannot forge the sentinel and close the array early.
    """
    wrapped = concat(lit("["), "_line", lit(',{"client":"'), expr(_DIGEST), lit('"}]'))
    objects = from_json(wrapped, f"ARRAY<{JSON_SCHEMA}>", _STRICT_JSON)
    return when(col("log_format") == JSON, objects)


@cache
def _json_members() -> Column:
    """Extract the seven JSON fields as strings in ``FIELDS`` order; null if missing or mistyped."""

    def field_sql(path: str, *allowed_types: str) -> str:
        value = f"get(_objects, 0).{path}"
        dtype = f"substring_index(schema_of_variant({value}), '(', 1)"
        is_valid = (
            f"{dtype} IN ({', '.join(map(repr, allowed_types))})"
            if allowed_types
            else "true"
        )
        return f"IF({is_valid}, CAST({value} AS STRING), NULL)"

    string_paths = ("client", "time", "request.method", "request.target")
    strings = (field_sql(path, "STRING") for path in string_paths)
    numbers = (
        field_sql("status"),
        field_sql("bytes"),
        field_sql("seconds", "BIGINT", "DECIMAL", "DOUBLE"),
    )
    is_one_object = expr(
        f"size(_objects) = 2 AND STRING(get(_objects, 1).client) <=> {_DIGEST}"
    )
    return pushdown_barrier(
        expr(f"array({', '.join((*strings, *numbers))})"), is_one_object
    )


@cache
def _json_fields() -> Column:
    client = get("_members", 0)
    time = get("_members", 1)
    # Quote timestamps that are not ISO 8601 so they cannot be accepted as log-format timestamps.
    log_time = coalesce(iso_to_log_time(time), concat(lit('"'), time, lit('"')))
    fields = concat(array(client, log_time), F.slice("_members", 3, len(FIELDS)))
    has_all_fields = " AND ".join(
        f"get(_members, {i}) IS NOT NULL" for i in range(len(FIELDS))
    )
    return pushdown_barrier(fields, expr(has_all_fields))


@cache
def _text_fields() -> Column:
    fields = when(col("_plain"), None)
    for line_format in TEXT_FORMATS:
        captured = capture_fields(col("_line"), line_format)
        fields = fields.when(col("log_format") == line_format.name, captured)
    return pushdown_barrier(fields, ~col("_plain"))
