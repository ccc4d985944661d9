import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import count_distinct, lit

from logwright.operators import hot_groups
from logwright.operators.clients import client_sessions, top_clients
from logwright.operators.configured import (
    STANDARD_MEASURES,
    Measure,
    configured_metrics,
)
from logwright.operators.health import parse_health, rejection_rate_alerts
from logwright.operators.history import clipped_baseline, latency_trend
from logwright.operators.metrics import compute_window_metrics
from logwright.operators.parsing import parse_lines
from logwright.operators.percentiles import (
    latency_percentiles,
    build_histogram,
    with_ranks,
    with_ranks_in_bands,
)
from tests.samples import (
    DAY,
    GOLDEN_LINES,
    at,
    line,
    make_lines_df,
    make_requests_df,
    rows,
    values,
)


def test_window_metrics_on_golden_dataset(spark):
    assert rows(compute_window_metrics(make_requests_df(spark, GOLDEN_LINES))) == [
        (DAY, at(10), "/a", "2xx", 4, 33.33, 40.0, 89.5, 1000),
        (DAY, at(10), "/a", "4xx", 1, 33.33, 5.0, 5.0, 50),
        (DAY, at(10), "/a", "5xx", 1, 33.33, 2000.0, 2000.0, 0),
        (DAY, at(11), "/b", "3xx", 2, 0.0, 2.5, 3.85, 30),
    ]


def test_top_clients_breaks_ties_by_ip(spark):
    requests_df = make_requests_df(spark, GOLDEN_LINES)
    expected = [
        (DAY, "10.0.0.1", 1, 4, 2, 9.0),
        (DAY, "10.0.0.2", 2, 2, 1, 65.0),
        (DAY, "10.0.0.3", 3, 2, 2, 1002.0),
    ]
    assert rows(top_clients(requests_df)) == expected
    assert rows(top_clients(requests_df, limit=2)) == expected[:2]


def test_means_round_half_to_even(spark):
    latencies = {"/down": ("0.00002", "0.00003"), "/up": ("0.00101", "0.00102")}
    log_lines = [
        line(target=path, seconds=s) for path, pair in latencies.items() for s in pair
    ]
    metrics_df = compute_window_metrics(make_requests_df(spark, log_lines))
    assert rows(metrics_df, "endpoint", "avg_response_ms") == [
        ("/down", 0.02),
        ("/up", 1.02),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("rank", [with_ranks, with_ranks_in_bands])
def test_percentiles_match_exact_linear_interpolation(
    spark, monkeypatch, partitions, rank
):
    monkeypatch.setattr(hot_groups, "ROWS_PER_TASK", 500)
    rng = random.Random(1)
    percentiles = [0, 1, 50, 95, 99, 100]
    sizes = [*range(1, 120), 5_000]
    groups = [
        sorted(int(10 ** rng.uniform(-1, 10)) for _ in range(size)) for size in sizes
    ]

    def compute_exact_percentile(sorted_values: list[int], percentile: int) -> float:
        lower_index, remainder = divmod((len(sorted_values) - 1) * percentile, 100)
        delta = (
            sorted_values[lower_index + bool(remainder)] - sorted_values[lower_index]
        )
        return (
            round(sorted_values[lower_index] + Fraction(delta * remainder, 100)) / 100
        )

    samples = [
        (key, value / 100) for key, group in enumerate(groups) for value in group
    ]
    df = spark.createDataFrame(samples, "key INT, response_time_ms DOUBLE")
    histogram_df = build_histogram(df.repartition(partitions), ["key"])
    assert rows(latency_percentiles(histogram_df, ["key"], percentiles, rank=rank)) == [
        (key, len(group), *(compute_exact_percentile(group, p) for p in percentiles))
        for key, group in enumerate(groups)
    ]


def test_total_bytes_overflow_nulls_only_affected_totals(spark):
    max_int64 = 2**63 - 1
    log_lines = [
        *(line(target="/in-one-tally", size=max_int64) for _ in range(2)),
        line(target="/in-one-tally", seconds="9.0"),
        *(
            line(target="/in-two-tallies", size=max_int64, seconds=s)
            for s in ("1.0", "2.0")
        ),
        line(target="/sound", size=max_int64),
    ]
    assert values(
        compute_window_metrics(make_requests_df(spark, log_lines)), "total_bytes"
    ) == [None, None, max_int64]


def test_configured_metrics_support_all_measure_types(spark):
    measures = [
        *STANDARD_MEASURES,
        Measure("median size", "percentile_50", "bytes"),
        Measure("bytes", "sum", "bytes_sent"),
        Measure("busy_ms", "sum", "response_time"),
        Measure("first", "min", "timestamp"),
        Measure("worst", "max", "status"),
    ]
    requests_df = make_requests_df(spark, GOLDEN_LINES)
    result_df = configured_metrics(
        requests_df, measures, ["endpoint"], clients=count_distinct("ip")
    )
    assert result_df.columns == [
        "endpoint",
        *(measure.name for measure in measures),
        "clients",
    ]
    assert rows(result_df) == [
        ("/a", 6, 33.33, 360.83, 1525.0, 150.0, 1050, 2165.0, at(10), 503, 3),
        ("/b", 2, 0.0, 2.5, 3.85, 15.0, 30, 5.0, at(11), 304, 2),
    ]
    counts_df = configured_metrics(requests_df, measures[:1], ["endpoint"])
    assert rows(counts_df) == [("/a", 6), ("/b", 2)]


@pytest.mark.parametrize(
    "func, column, complaint",
    [
        ("median", "bytes", "unknown function"),
        ("percentile_101", "bytes", "unknown function"),
        ("mean", "latency", "unknown column"),
        ("mean", "ip", "cannot take"),
        ("error_rate", "bytes", "cannot take"),
    ],
)
def test_invalid_measure_raises_value_error(func, column, complaint):
    with pytest.raises(ValueError, match=complaint):
        Measure("measure", func, column)


def _make_parse_health_df(spark, rejected_counts: list[int], lines_per_day: int):
    lines_by_date = {
        DAY + timedelta(i): ["?"] * n + [line()] * (lines_per_day - n)
        for i, n in enumerate(rejected_counts)
    }
    return parse_health(parse_lines(make_lines_df(spark, lines_by_date)))


def test_health_band_lower_thresholds_are_exclusive(spark):
    expected_bands = {
        5: "normal",
        6: "investigate",
        15: "investigate",
        16: "format_change",
    }
    expected_bands |= {
        50: "format_change",
        51: "critical",
        99: "critical",
        100: "halted",
    }
    health_df = _make_parse_health_df(spark, list(expected_bands), 100)
    assert dict(rows(health_df, "rejected_lines", "band")) == expected_bands


def test_rejection_rate_alerts_on_spike_but_not_steady_rate(spark):
    alerts_df = rejection_rate_alerts(_make_parse_health_df(spark, [1] * 9 + [2], 29))
    expected = ["no_baseline"] * 2 + ["ok"] * 7 + ["critical"]
    assert [alert for _, alert in rows(alerts_df, "log_date", "alert")] == expected


def _make_stored_metrics_df(spark, points):
    schema = "endpoint STRING, window_start TIMESTAMP, request_count BIGINT, avg_response_ms DOUBLE"
    return spark.createDataFrame(points, schema).withColumn(
        "status_category", lit("2xx")
    )


def test_sigma_clipping_stops_after_ten_iterations_and_keeps_boundary_value(spark):
    series = {
        "/endless": [1.0] * 30 + [4.0**power for power in range(1, 14)],
        "/equal": [0.07] * 30,
        "/on-the-limit": [0.0, 6.0] + [3.0] * 17,
        "/single": [5.0],
    }
    metrics_df = _make_stored_metrics_df(
        spark, [(endpoint, at(), 1, x) for endpoint, xs in series.items() for x in xs]
    )
    baseline_df = clipped_baseline(metrics_df)
    assert rows(baseline_df, "endpoint", "window_count", "kept_count", "rounds") == [
        ("/endless", 43, 33, 10),
        ("/equal", 30, 30, 0),
        ("/on-the-limit", 19, 19, 0),
        ("/single", 1, 1, 0),
    ]
    assert rows(baseline_df, "endpoint", "baseline_mean_ms", "baseline_stddev_ms")[
        1:
    ] == [
        ("/equal", 0.07, 0.0),
        ("/on-the-limit", 3.0, 1.0),
        ("/single", 5.0, None),
    ]


def test_sigma_clipping_matches_reference_implementation(spark):
    rng = random.Random(5)
    series = {
        str(i): [
            int(rng.paretovariate(0.4)) % 10**6 for _ in range(rng.randint(1, 150))
        ]
        for i in range(300)
    }

    def run_reference_clipping(samples: list[int]) -> tuple[int, int]:
        for iteration in range(10):
            mean = Fraction(sum(samples), len(samples))
            variance = sum((x - mean) ** 2 for x in samples) / max(len(samples) - 1, 1)
            inliers = [
                x for x in samples if x <= mean or (x - mean) ** 2 <= 9 * variance
            ]
            if inliers == samples:
                return len(samples), iteration
            samples = inliers
        return len(samples), 10

    metrics_df = _make_stored_metrics_df(
        spark,
        [(endpoint, at(), 1, x / 100) for endpoint, xs in series.items() for x in xs],
    )
    assert rows(
        clipped_baseline(metrics_df), "endpoint", "kept_count", "rounds"
    ) == sorted(
        (endpoint, *run_reference_clipping(xs)) for endpoint, xs in series.items()
    )


def test_latency_trend_is_numerically_stable_for_old_closely_spaced_windows(spark):
    first_window = at() - timedelta(days=20_000)
    points = [
        ("/a", first_window, 10**9, 100.0),
        ("/a", first_window + timedelta(minutes=15), 1, 100.01),
    ]
    ((_, _, *trend_values),) = rows(
        latency_trend(_make_stored_metrics_df(spark, points), at())
    )
    assert trend_values == pytest.approx([0.96, 19_300.0, 19_328.8], rel=1e-12)


def test_session_continues_when_gap_equals_timeout(spark):
    times = [
        at(23, 59) + timedelta(seconds=offset)
        for offset in (0, 0, 1800, 3600, 5401, 5401)
    ]
    log_lines = [line(time=time, target=f"/{9 - i}") for i, time in enumerate(times)]
    sessions_df = client_sessions(make_requests_df(spark, log_lines))
    assert rows(sessions_df, "request_count", "entry_endpoint", "exit_endpoint") == [
        (2, "/5", "/4"),
        (4, "/9", "/6"),
    ]
