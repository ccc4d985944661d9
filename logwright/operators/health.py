"""Data quality metrics for logs: rejection rates and reasons, alerts and delivery issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    lit,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from logwright.functions.clock import DAY, date_to_epoch_seconds
from logwright.functions.measures import percent, rounded_percent
from logwright.operators.parsing import EMPTY_LINE, PATTERN_MISMATCH, get_rejected_lines
from logwright.operators.ranking import number_rows
from logwright.schemas import METRIC_KEY

# Rejected percentage above which each severity band applies, most severe first.
HEALTH_BANDS = {"critical": 50, "format_change": 15, "investigate": 5}

# Alert thresholds in standard deviations above the baseline, most severe first.
ALERT_LEVELS = {"critical": 3, "warning": 2}

# Prevents false alerts caused by floating-point error in the mean of identical rates.
_FLOAT_TOLERANCE = 1e-11


def parse_health(parsed: DataFrame) -> DataFrame:
    """Count valid and rejected lines per date, with the rejected percentage and severity band."""
    counts = parsed.groupBy("log_date").agg(
        expr("count(*) AS total_lines"),
        expr("count_if(rejection_reason IS NULL) AS valid_lines"),
        expr("count(rejection_reason) AS rejected_lines"),
    )
    rejected = col("rejected_lines")
    total = col("total_lines")
    band = when(rejected == total, "halted")
    for name, threshold in HEALTH_BANDS.items():
        band = band.when(rejected * 100 > total * threshold, name)
    return counts.withColumns(
        {
            "rejected_pct": rounded_percent(rejected, total),
            "band": band.otherwise("normal"),
        }
    )


def rejection_breakdown(parsed: DataFrame) -> DataFrame:
    """Count rejected lines per date and full rejection reason, ranked by frequency.

    Reasons include the invalid value, so their cardinality can be as high as the line count.
    """
    grouped = get_rejected_lines(parsed).groupBy("log_date", "rejection_reason")
    counts = grouped.agg(count("*").alias("line_count"))
    return number_rows(counts, [desc("line_count"), "rejection_reason"], ["log_date"])


def failure_modes_by_server(parsed: DataFrame) -> DataFrame:
    """Count each server's daily rejections by type and identify the likely source.

    Pattern mismatches suggest a log collection issue; invalid fields suggest an application issue.
    """
    rejected_id = "IF(rejection_reason IS NULL, NULL, line_id)"
    counts = parsed.groupBy("log_date", "server_name").agg(
        expr("count(*) AS total_lines"),
        expr(f"count_if(rejection_reason = '{EMPTY_LINE}') AS empty_lines"),
        expr(
            f"count_if(rejection_reason = '{PATTERN_MISMATCH}') AS pattern_mismatches"
        ),
        expr(
            "count_if(startswith(rejection_reason, 'invalid_field')) AS invalid_fields"
        ),
        expr(f"min({rejected_id}) AS first_line_id"),
        expr(f"max({rejected_id}) AS last_line_id"),
    )
    likely_source = expr(
        """CASE WHEN pattern_mismatches > invalid_fields THEN 'collection'
                WHEN invalid_fields > pattern_mismatches THEN 'application' END"""
    )
    return counts.filter("first_line_id IS NOT NULL").withColumn(
        "suspect", likely_source
    )


def rejection_rate_alerts(health: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each date's rejection rate with a rolling baseline of the preceding calendar days.

    ``health`` is the output of ``parse_health``. Each rate is exploded to its own date and every
    date whose baseline includes it, so missing days need no special handling.
    """
    exploded = health.select(
        "log_date",
        percent(col("rejected_lines"), col("total_lines")).alias("rate"),
        explode(sequence(lit(0), lit(baseline_days))).alias("age"),
    )
    baseline_rate = "IF(age > 0, rate, NULL)"
    with_baseline = exploded.groupBy(date_add("log_date", "age").alias("log_date")).agg(
        expr("max(IF(age = 0, rate, NULL)) AS rejected_pct"),
        expr("CAST(count_if(age > 0) AS INT) AS baseline_days"),
        expr(f"avg({baseline_rate}) AS baseline_mean"),
        expr(f"stddev_samp({baseline_rate}) AS baseline_stddev"),
    )
    excess = col("rejected_pct") - col("baseline_mean") - _FLOAT_TOLERANCE
    alert = when(col("baseline_days") < 2, "no_baseline")
    for level, num_stddevs in ALERT_LEVELS.items():
        alert = alert.when(excess > col("baseline_stddev") * num_stddevs, level)
    return with_baseline.filter("rejected_pct IS NOT NULL").withColumn(
        "alert", alert.otherwise("ok")
    )


def delivery_audit(parsed: DataFrame) -> DataFrame:
    """Count late-arriving, future-dated and duplicate requests per date and server.

    Duplicates are detected by a 128-bit fingerprint of the whole line to avoid shuffling raw text.
    """
    offset_seconds = unix_seconds("timestamp") - date_to_epoch_seconds("log_date")
    fingerprint = [
        xxhash64(lit(seed), "raw_line").alias(f"half_{seed}") for seed in (1, 2)
    ]
    distinct_lines = (
        parsed.filter("rejection_reason IS NULL")
        .groupBy("log_date", "server_name", *fingerprint)
        .agg(count("*").alias("copies"), F.min(offset_seconds).alias("into_day"))
    )
    return distinct_lines.groupBy("log_date", "server_name").agg(
        expr("sum(copies) AS request_count"),
        expr("sum(IF(into_day < 0, copies, 0)) AS late_count"),
        expr(f"sum(IF(into_day >= {DAY}, copies, 0)) AS future_count"),
        expr("greatest(-min(into_day), 0) AS max_late_seconds"),
        expr("sum(copies) - count(*) AS repeated_count"),
    )


def run_summary(
    parsed: DataFrame,
    client_limit: int,
    results: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Summarize input line counts and output table row counts per date.

    Grouping sets aggregate by metric key and by client in one pass. If ``results`` provides
    precomputed metrics and rankings, they are reused and only rejected lines need to be counted.
    """
    metric_keys = ("log_date", *METRIC_KEY)
    client_keys = ("log_date", "ip")
    if results:
        metrics, ranking = results
        rejected_lines = parsed.filter("rejection_reason IS NOT NULL").selectExpr(
            "log_date", "1 AS lines"
        )
        groups = (
            metrics.selectExpr(*metric_keys, "request_count AS lines")
            .unionByName(
                ranking.selectExpr(*client_keys, "0 AS lines"), allowMissingColumns=True
            )
            .unionByName(rejected_lines, allowMissingColumns=True)
        )
    else:
        groups = parsed.groupingSets(
            [metric_keys, client_keys], *metric_keys, "ip"
        ).agg(expr("IF(grouping(ip) = 1, count(*), 0) AS lines"))
    ingested = F.sum("lines")
    rejected = expr("sum(IF(endpoint IS NULL, lines, 0))")
    return groups.groupBy("log_date").agg(
        ingested.alias("lines_ingested"),
        (ingested - rejected).alias("lines_parsed"),
        rejected.alias("lines_rejected"),
        rounded_percent(rejected, ingested).alias("rejected_pct"),
        expr("count(endpoint) AS metric_rows"),
        expr(f"least(count(ip), {client_limit}) AS top_ips_tracked"),
        expr("count(DISTINCT endpoint) AS endpoints_tracked"),
        expr("count(DISTINCT window_start) AS windows_tracked"),
    )
