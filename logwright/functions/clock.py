"""Timestamp, window and date expressions. Epoch arithmetic makes the session time zone irrelevant.

A *padded time* is a valid, zero-padded timestamp string such as ``05/Jan/2024:09:03:07 +0530``. Its
fields are at fixed positions, so slicing them out is much cheaper than using a date formatter.
Any text after the UTC offset is ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_from_unix_date,
    floor,
    get,
    initcap,
    lit,
    make_date,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from logwright.functions.text import byte_slice

MINUTE = 60
HOUR = 3_600
DAY = 86_400

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_VALID_DAY = rf"(?:0[1-9]|1\d|2[0-8]|29(?!/Feb/(?!{_LEAP_YEAR}))|30(?!/Feb)|31(?!/(?:Feb|Apr|Jun|Sep|Nov)))"
_TIME_OF_DAY = r"(?:[0-1]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"(?:[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)|Z)"
PADDED_TIME = (
    rf"{_VALID_DAY}/(?:{'|'.join(MONTHS)})/(?!0000)\d\d\d\d:{_TIME_OF_DAY} {_OFFSET}"
)
MAX_PADDED_TIME_LENGTH = len("05/Jan/2024:09:03:07 +05:30")

_ANCHORED_PADDED_TIME = rf"\A{PADDED_TIME}\z"
_LOG_TIME = (
    r"(?U)\A([0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}(?::[0-9]{1,2}){3})\s+(Z|[+-]\d\d:?\d\d)\z"
)
_SINGLE_DIGIT = r"\b([0-9])\b"
# ISO 8601 has either all separators (extended format) or none (basic format).
_ISO_TIME = (
    r"\A(?=\d{4}-\d\d-\d\dT\d\d:\d\d\D|\d{8}T\d++[^:])"
    r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?"
    r"(?:(Z)|([+-]\d\d)(?::?(\d\d))?)\z"
)


def pad_log_time(text: Column) -> Column:
    """Normalize a log timestamp to a padded time, or return null if it is invalid.

    Accepts single-digit fields, case-insensitive month names and any whitespace before the offset.
    """
    zero_padded = regexp_replace(
        regexp_replace(text, _LOG_TIME, "$1 $2"), _SINGLE_DIGIT, "0$1"
    )
    normalized = overlay(zero_padded, initcap(substring(zero_padded, 4, 3)), 4)
    validated = get(regexp_extract_all(normalized, lit(_ANCHORED_PADDED_TIME), 0), 0)
    return when(text.rlike(_ANCHORED_PADDED_TIME), text).when(
        text.rlike(_LOG_TIME), validated
    )


def iso_to_log_time(text: Column) -> Column:
    """Convert ISO 8601 with an offset to a log timestamp in whole seconds; null for other input."""
    reordered = regexp_replace(text, _ISO_TIME, "$3/$2/$1:$4:$5:$6 $7$8:$9")
    zero_filled = regexp_replace(
        replace(reordered, lit("Z:"), lit("Z")), r":(?!\d)", ":00"
    )
    month = get(
        lit(list(MONTHS)), regexp_extract(text, _ISO_TIME, 2).try_cast("int") - 1
    )
    return when(text.rlike(_ISO_TIME), overlay(zero_filled, month, 4, 2))


def _parse_int_at(text: Column, position: Column | int, length: int = 2) -> Column:
    return byte_slice(text, position, length).cast("int")


def local_epoch_seconds(padded_time: Column) -> Column:
    """Convert a padded time to local wall-clock seconds since 1970, ignoring its UTC offset."""
    month = array_position(lit(list(MONTHS)), byte_slice(padded_time, 4, 3)).cast("int")
    days = unix_date(
        make_date(
            _parse_int_at(padded_time, 8, 4), month, _parse_int_at(padded_time, 1)
        )
    )
    hour, minute, second = (
        _parse_int_at(padded_time, position) for position in (13, 16, 19)
    )
    return days.cast("bigint") * DAY + hour * HOUR + minute * MINUTE + second


def utc_offset_seconds(padded_time: Column) -> Column:
    """Return a padded time's UTC offset in seconds, positive when ahead of UTC."""
    sign = byte_slice(padded_time, 22, 1)
    minutes_pos = when(byte_slice(padded_time, 25, 1) == ":", 26).otherwise(25)
    abs_offset = (
        _parse_int_at(padded_time, 23) * HOUR
        + _parse_int_at(padded_time, minutes_pos) * MINUTE
    )
    return when(sign == "Z", 0).otherwise(
        abs_offset * when(sign == "-", -1).otherwise(1)
    )


def floor_to_multiple(seconds: Column, width: int) -> Column:
    """Round seconds down to a multiple of ``width``, including negative (pre-1970) values."""
    return seconds - pmod(seconds, lit(width))


def utc_window_start(timestamp: Column | str, width: int) -> Column:
    """Return the start of the timestamp's UTC-aligned tumbling window of ``width`` seconds."""
    return timestamp_seconds(floor_to_multiple(unix_seconds(timestamp), width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(DAY)) / HOUR).cast("int")


def date_to_epoch_seconds(day: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day).cast("bigint") * DAY
