"""Strict parsers for numeric log fields. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, octet_length, regexp_replace, rint, when

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\z"
_DIGITS_PAST_TWENTY = r"(?<=\.[0-9]{20})0*+[1-9][0-9]*+\z"

# Seconds in this format are a whole number of nanoseconds that a double can represent exactly.
SHORT_SECONDS = r"\d{1,6}\.\d{1,9}"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double, rejecting ``nan`` and ``inf``."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def seconds_to_ms(text: Column, parsed_seconds: Column) -> Column:
    """Convert seconds to milliseconds, rounded half-even to two decimals.

    ``parsed_seconds`` must be ``parse_double(text)``. Rounding uses the decimal string, because a
    double cannot identify exact ties. Digits beyond Spark's decimal precision are collapsed into
    one sticky digit, which preserves the rounding direction. Returns null if the result in
    hundredths overflows 64 bits.
    """
    seconds = regexp_replace(text, _DIGITS_PAST_TWENTY, "1").try_cast("decimal(38,24)")
    rounded_ms = (bround(seconds, 5) * 100_000).try_cast("bigint") / 100
    magnitude = F.abs(parsed_seconds)
    # With at most eight characters, values of a microsecond or more have no sub-nanosecond digits.
    is_short = (octet_length(text) <= 8) & (magnitude < 1e6)
    return (
        when(magnitude < 1e-6, 0.0)
        .when(is_short, seconds_to_ms_fast(parsed_seconds))
        .when(magnitude < 1e14, rounded_ms)
    )


def seconds_to_ms_fast(seconds: Column) -> Column:
    """Compute ``seconds_to_ms`` without decimal arithmetic, for values within ``SHORT_SECONDS``."""
    return rint(rint(seconds * 1e9) / 10_000) / 100
