"""Correlate raw request logs with the incidents reported by on-call engineers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from logwright.functions.clock import DAY, HOUR, utc_date, utc_window_start
from logwright.functions.measures import is_error
from logwright.operators.percentiles import (
    latency_percentiles,
    build_histogram_with_distinct,
    with_ranks_in_bands,
)

# Broadcast threshold: incident spans with a larger estimated size use a shuffle join instead.
BROADCAST_BYTES = 32 * 1024 * 1024
_SPAN_BYTES = 96
_SALTS = 16

_MICROS = 1_000_000


def failed_requests(
    requests: DataFrame, incidents: DataFrame, now: datetime
) -> DataFrame:
    """Return the failed requests within each incident. Open incidents extend to ``now``."""
    matched = _covered(
        requests.filter(is_error()),
        _explode_incident_days(incidents, now, days_back=[0]),
    )
    return matched.select("incident_id", *requests.columns)


def incident_impact(
    requests: DataFrame, incidents: DataFrame, now: datetime
) -> DataFrame:
    """Compare each incident's traffic, errors and p95 latency with the same span a day earlier."""
    keys = ("incident_id", "days_back")
    matched = _covered(
        requests, _explode_incident_days(incidents, now, days_back=[0, 1])
    )
    span_metrics = latency_percentiles(
        build_histogram_with_distinct(matched, keys, when(is_error(), col("ip"))),
        keys,
        [95],
        F.sum("item_count").alias("error_count"),
        F.sum("distinct_count").alias("affected_ips"),
        rank=with_ranks_in_bands,
    )
    current_cols = ("request_count", "error_count", "affected_ips", "p95_response_ms")
    prior_cols = ("request_count", "error_count", "p95_response_ms")
    pivoted = span_metrics.groupBy("incident_id").agg(
        *(
            expr(f"max(IF(days_back = 0, {name}, NULL)) AS {name}")
            for name in current_cols
        ),
        *(
            expr(f"max(IF(days_back = 1, {name}, NULL)) AS prior_{name}")
            for name in prior_cols
        ),
    )
    impact = incidents.select("incident_id").join(pivoted, "incident_id", "left")
    return impact.fillna(
        0, [name for name in impact.columns if not name.endswith("_ms")]
    )


def outage_coverage(
    requests: DataFrame,
    incidents: DataFrame,
    now: datetime,
    min_errors: int = 5,
    min_pct: int = 20,
) -> DataFrame:
    """Find UTC hours in which an endpoint had many server errors and count overlapping incidents.

    An ``incident_count`` of 0 indicates an unreported outage.
    """
    hourly = requests.groupBy(
        utc_window_start("timestamp", HOUR).alias("timestamp"), "endpoint"
    ).agg(
        expr("count(*) AS request_count"),
        expr("count_if(status_code >= 500) AS server_errors"),
    )
    outages = hourly.filter(
        f"server_errors >= {min_errors} AND server_errors * 100 >= request_count * {min_pct}"
    )
    return (
        _covered(
            outages,
            _explode_incident_days(incidents, now, days_back=[0]),
            HOUR * _MICROS,
            "left",
        )
        .groupBy(*outages.columns)
        .agg(
            count("incident_id").alias("incident_count"),
            F.min("incident_id").alias("first_incident_id"),
        )
        .withColumnRenamed("timestamp", "hour_start")
    )


def _explode_incident_days(
    incidents: DataFrame, now: datetime, days_back: list[int]
) -> DataFrame:
    """Explode each incident span into one row per UTC day, with its bounds in microseconds."""
    with_offsets = incidents.withColumn("days_back", explode(lit(days_back)))
    offset_micros = col("days_back") * (DAY * _MICROS)
    spans = with_offsets.select(
        "incident_id",
        "days_back",
        col("endpoint").alias("_scope"),
        (unix_micros("started_at") - offset_micros).alias("_from"),
        (unix_micros(coalesce("ended_at", lit(now))) - offset_micros).alias("_until"),
    )
    first, last = (
        unix_date(utc_date(timestamp_micros(bound))) for bound in ("_from", "_until")
    )
    return spans.filter("_from < _until").withColumn(
        "_day", explode(sequence(first, last))
    )


def _covered(
    rows: DataFrame, spans: DataFrame, lasting: int = 1, how: str = "inner"
) -> DataFrame:
    """Join rows to the incident spans that they overlap.

    Each row has a duration of ``lasting`` microseconds and must fall within one UTC day. The range
    join runs as an equi-join on day and endpoint to avoid a Cartesian product. Each row is probed
    with two join keys: its endpoint, and null for site-wide incidents.
    """
    probes = rows.withColumn("_probe", expr("explode(array(endpoint, NULL))"))
    overlaps = (unix_date(utc_date("timestamp")) == col("_day")) & expr(
        f"""_probe <=> _scope
            AND unix_micros(timestamp) + {lasting} > _from AND unix_micros(timestamp) < _until"""
    )
    span_bytes = f"{_SPAN_BYTES} + 2 * coalesce(octet_length(_scope), 0)"
    if (
        spans.selectExpr(f"coalesce(sum({span_bytes}), 0)").first()[0]
        <= BROADCAST_BYTES
    ):
        return probes.join(broadcast(spans), overlaps, how)
    salted = probes.withColumn("_salt", expr(f"pmod(hash(timestamp), {_SALTS})"))
    replicated = spans.withColumn("_copy", expr(f"explode(sequence(0, {_SALTS - 1}))"))
    return salted.join(replicated.hint("merge"), overlaps & expr("_salt = _copy"), how)
