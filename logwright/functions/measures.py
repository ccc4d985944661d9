"""Column expressions for computing traffic metrics.

Results are rounded half-even to two decimals. Small groups often produce exact ties, which
floating-point error would round unpredictably, so latencies are summed as whole hundredths of a
millisecond. Doubles sum these integers exactly, in any order, up to about 1,400 years of
request time per group, and do not overflow on extreme outliers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, rint, try_divide, when

MIN_ERROR_STATUS = 400
STATUS_CATEGORIES = ("1xx", "2xx", "3xx", "4xx", "5xx")
ERROR_CATEGORIES = ("4xx", "5xx")

# Percentiles of fewer requests than this are statistically unreliable.
MIN_RELIABLE_SAMPLE_SIZE = 20


def status_category(status_code: Column) -> Column:
    """Map an HTTP status code to its category, e.g. 404 to ``4xx``."""
    return get(lit(list(STATUS_CATEGORIES)), (status_code / 100).cast("int") - 1)


def is_error() -> Column:
    """Return whether ``status_code`` indicates a failed request."""
    return col("status_code") >= MIN_ERROR_STATUS


def error_request_count() -> Column:
    """Return ``request_count`` if ``status_category`` is an error category, otherwise 0."""
    is_error_category = col("status_category").isin(*ERROR_CATEGORIES)
    return when(is_error_category, col("request_count")).otherwise(0)


def to_hundredths(latency_column: str) -> Column:
    """Convert a two-decimal latency in milliseconds to whole hundredths of a millisecond."""
    return expr(f"rint(CAST({latency_column} AS DOUBLE) * 100)")


def rounded_mean(total_hundredths: Column, count: Column) -> Column:
    """Compute a two-decimal mean from a sum in hundredths; null if ``count`` is 0."""
    return rint(try_divide(total_hundredths, count)) / 100


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a two-decimal percentage of ``total``; null if ``total`` is 0."""
    return rounded_mean(part * 10_000.0, total)


def try_sum_bytes(column: str) -> Column:
    """Sum 64-bit subtotals. If the sum or a subtotal overflows, return null instead of failing."""
    return expr(f"IF(bool_or({column} IS NULL), NULL, try_sum({column}))")
