"""Literal date and range predicates. Unlike joins, they push down to the scan and skip files."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, greatest, least, lit, pmod, unix_seconds

from logwright.functions.clock import DAY, HOUR, utc_date

# Log timestamps can have any year. Windows outside this century are clamped to these sentinel
# dates, which caps every table at 36,527 date partitions regardless of the input.
BEFORE_CENTURY = date(1999, 12, 31)
AFTER_CENTURY = date(2100, 1, 1)

WINDOW_DATE_SQL = (
    f"least(greatest(date_from_unix_date(INT(floor(unix_seconds(window_start) / {DAY}))), "
    f"DATE '{BEFORE_CENTURY}'), DATE '{AFTER_CENTURY}')"
)

_HOUR_SLOTS = 127


def window_date(instant: Column | str = "window_start") -> Column:
    """Return a window's partition date: its UTC date, clamped to the century bounds."""
    return least(greatest(utc_date(instant), lit(BEFORE_CENTURY)), lit(AFTER_CENTURY))


def is_in_dates(date_column: str, dates: Iterable[date | str]) -> Column:
    """Build a predicate that checks whether ``date_column`` is in ``dates``."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{date_column} IN ({literals})" if literals else "false")


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[str]:
    """Collect the distinct file dates or ``window_date`` values as sorted ISO strings."""
    dates_df = df.select(date_column).distinct().selectExpr(f"STRING({date_column})")
    return sorted(row[0] for row in dates_df.collect())


def prune_to_matching_windows(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter to a superset of the rows whose ``window_start`` appears in ``reference_df``.

    Hours are bucketed modulo a fixed count, and only each bucket's min and max window are
    collected. This keeps the predicate small without one late line pulling in every later hour.
    """
    seconds = unix_seconds("window_start")
    buckets = reference_df.groupBy(pmod(floor(seconds / HOUR), lit(_HOUR_SLOTS)))
    bounds = buckets.agg(F.min(seconds), F.max(seconds)).collect()
    ranges: list[list[int]] = []
    for start, end in sorted(row[1:] for row in bounds):
        if ranges and start <= ranges[-1][1] + HOUR:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    between_sql = "window_start BETWEEN timestamp_seconds({}) AND timestamp_seconds({})"
    return df.filter(
        " OR ".join(between_sql.format(*interval) for interval in ranges) or "false"
    )
