"""Unsupervised anomaly scoring that compares each client with other clients on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from logwright.models.behaviour import aggregate_behaviour
from logwright.workspace import materialize

# Indicators for which an elevated rate suggests abuse.
SIGNALS = (
    "not_found",
    "denied",
    "throttled",
    "server_error",
    "posting",
    "unusual_method",
    "by_id",
)


def _excess_log_likelihood_sql(signal: str) -> str:
    """Build SQL for the log-likelihood ratio of observed to baseline rate, or 0 if not higher."""
    rate = f"({signal} / request_count)"
    baseline = f"normal_{signal}"
    non_event_term = (
        f"(request_count - {signal}) * ln(try_divide(1 - {rate}, 1 - {baseline}))"
    )
    event_term = f"{signal} * ln(try_divide({rate}, {baseline}))"
    return f"IF({rate} > {baseline}, greatest({event_term} + coalesce({non_event_term}, 0), 0), 0)"


def compute_anomaly_scores(requests: DataFrame) -> DataFrame:
    """Return a non-negative ``anomaly_score`` and its ``main_signal`` for each date and client.

    The score sums the surprisal, in nats, of the client's request volume and each of the
    ``SIGNALS``. It grows with sample size, so fifty failed logins outweigh one. Baselines are
    computed per date so that an outage does not flag clients, and weight clients equally so that
    the busiest one cannot dominate.
    """
    columns = ("log_date", "ip", "request_count")
    daily_counts = materialize(
        aggregate_behaviour(requests, ["log_date", "ip"]).select(*columns, *SIGNALS)
    )
    baselines = daily_counts.groupBy("log_date").agg(
        F.expr("avg(ln(request_count)) AS normal_volume"),
        F.expr("greatest(stddev_pop(ln(request_count)), 0.5) AS volume_spread"),
        *(
            F.expr(f"avg({signal} / request_count) AS normal_{signal}")
            for signal in SIGNALS
        ),
    )
    volume_score = (
        "pow(greatest(ln(request_count) - normal_volume, 0) / volume_spread, 2) / 2"
    )
    score_exprs = {"volume": volume_score} | {
        signal: _excess_log_likelihood_sql(signal) for signal in SIGNALS
    }
    score_structs = ", ".join(
        f"named_struct('size', {name}, 'name', '{name}')" for name in score_exprs
    )
    # Baselines have one narrow row per date, so they are always small enough to broadcast.
    return (
        daily_counts.join(broadcast(baselines), "log_date")
        .selectExpr(
            *columns, *(f"{expr} AS {name}" for name, expr in score_exprs.items())
        )
        .withColumn("anomaly_score", F.expr(" + ".join(score_exprs)))
        .withColumn(
            "main_signal",
            F.expr(f"IF(anomaly_score > 0, greatest({score_structs}).name, NULL)"),
        )
        .drop(*score_exprs)
    )
