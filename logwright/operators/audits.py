"""Audit stored tables and deliveries against the raw logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from logwright.formats import TIMED, LineFormat
from logwright.functions.clock import utc_date
from logwright.functions.pruning import collect_distinct_dates, is_in_dates
from logwright.operators.hot_groups import with_group_minimum
from logwright.operators.parsing import DEAD_LETTER_LENGTH, REQUEST_COLUMNS, parse_lines
from logwright.schemas import METRIC_KEY
from logwright.sources.deliveries import content_digest
from logwright.workspace import materialize


def reconcile_counts(
    metrics: DataFrame, requests: DataFrame, dates: list[str]
) -> DataFrame:
    """Return metric keys whose stored and raw request counts differ, for windows on ``dates``."""
    combined = metrics.selectExpr(
        *METRIC_KEY, "request_count AS stored", "NULL AS raw"
    ).union(requests.selectExpr(*METRIC_KEY, "NULL", "1L"))
    with_date = combined.withColumn("window_date", utc_date("window_start"))
    counts = (
        with_date.filter(is_in_dates("window_date", dates))
        .groupBy(*METRIC_KEY)
        .agg(F.sum("stored").alias("stored_count"), F.sum("raw").alias("raw_count"))
    )
    finding = expr("""CASE WHEN raw_count IS NULL THEN 'only_stored'
                WHEN stored_count IS NULL THEN 'only_raw'
                ELSE 'count_differs' END""")
    return counts.filter("stored_count IS DISTINCT FROM raw_count").withColumn(
        "finding", finding
    )


def diff_corrections(
    archived: DataFrame, corrected: DataFrame, line_format: LineFormat = TIMED
) -> DataFrame:
    """Count the lines and valid requests that a correction would add or remove, per date.

    Lines are compared as multisets, so duplicates count. Null lines are treated as empty strings.
    """
    original = archived.filter(
        is_in_dates("log_date", collect_distinct_dates(corrected, "log_date"))
    )
    raw_line_sql = "coalesce(raw_line, '') AS raw_line"
    combined = original.selectExpr(
        "log_date", raw_line_sql, "1 AS was", "0 AS now"
    ).union(corrected.selectExpr("log_date", raw_line_sql, "0", "1"))
    line_diffs = combined.groupBy("log_date", "raw_line").agg(
        expr("least(sum(was), sum(now)) AS kept"),
        expr("greatest(sum(was - now), 0) AS removed"),
        expr("greatest(sum(now - was), 0) AS added"),
    )
    parsed = parse_lines(line_diffs, line_format, times=False)
    return parsed.groupBy("log_date").agg(
        *(
            expr(f"sum({status}) AS lines_{status}")
            for status in ("kept", "removed", "added")
        ),
        expr("sum(IF(rejection_reason IS NULL, removed, 0)) AS requests_removed"),
        expr("sum(IF(rejection_reason IS NULL, added, 0)) AS requests_added"),
    )


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find duplicate deliveries by content digest and pair each with the earliest delivery."""
    digests = deliveries.filter("octet_length(body) > 0").select(
        struct("delivered_at", "file_id", "object_key").alias("copy"),
        content_digest().alias("digest"),
        expr("BIGINT(octet_length(body)) AS size_bytes"),
    )
    digests = materialize(digests)
    with_original = with_group_minimum(
        digests, ["digest"], "copy", "original", digests.count()
    )
    delay_micros = "unix_micros(copy.delivered_at) - unix_micros(original.delivered_at)"
    return with_original.filter("copy.file_id != original.file_id").selectExpr(
        "copy.file_id",
        "original.file_id AS original_file_id",
        "copy.object_key = original.object_key AS same_key",
        f"({delay_micros}) DIV 1000000 AS delay_seconds",
        "size_bytes",
    )


def replay_dead_letters(dead_letters: DataFrame, line_format: LineFormat) -> DataFrame:
    """Reparse dead letters with a corrected format, returning outcomes and recovered requests.

    The ``outcome`` is ``duplicate`` if a row with a lower ``id`` has the same line and date. A line
    at the length limit is ``cut``: it may be truncated, so it is not recovered even if it parses.
    All other rows are ``recovered`` or ``rejected``.
    """
    deduplicated = dead_letters.groupBy("raw_line", "log_date").agg(
        F.min("id").alias("id")
    )
    outcome = expr(f"""CASE WHEN length(raw_line) >= {DEAD_LETTER_LENGTH} THEN 'cut'
                 WHEN rejection_reason IS NULL THEN 'recovered'
                 ELSE 'rejected' END""")
    recovered_columns = (
        f"IF(outcome = 'recovered', {name}, NULL) AS {name}" for name in REQUEST_COLUMNS
    )
    parsed = parse_lines(deduplicated, line_format).withColumn("outcome", outcome)
    return (
        dead_letters.select("id", "log_date")
        .join(parsed.selectExpr("id", "outcome", *recovered_columns), "id", "left")
        .fillna({"outcome": "duplicate"})
    )
