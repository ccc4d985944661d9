"""Threshold and boundary tests for reports, using small inputs and hand-computed results."""

import math
import re
from datetime import date, datetime, timedelta

import pytest

from logwright.operators import (
    audits,
    clients,
    dashboards,
    health,
    history,
    hot_groups,
    incidents,
    latency,
    servers,
)
from logwright.operators.parsing import parse_lines, parse_requests
from tests.samples import (
    DAY,
    LINES_SCHEMA,
    NEXT_DAY,
    at,
    line,
    make_lines_df,
    make_requests_df,
    rows,
    make_arrow_table,
)

METRICS_SCHEMA = """window_start TIMESTAMP, endpoint STRING, status_category STRING, request_count BIGINT,
    avg_response_ms DOUBLE, total_bytes BIGINT, error_rate DOUBLE, p95_response_ms DOUBLE"""
INCIDENTS_SCHEMA = (
    "incident_id BIGINT, endpoint STRING, started_at TIMESTAMP, ended_at TIMESTAMP"
)


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def make_metric_row(
    start: datetime, endpoint: str, category: str, request_count: int, mean=1.0
) -> tuple:
    return start, endpoint, category, request_count, mean, 10 * request_count, 0.0, mean


@pytest.fixture
def stored(spark):
    return lambda *records: spark.createDataFrame(records, METRICS_SCHEMA)


@pytest.fixture
def fleet(spark):
    """Return a factory that builds a log lines DataFrame from (date, server, text) tuples."""

    def build(entries):
        return spark.createDataFrame(
            make_arrow_table(((i, *row) for i, row in enumerate(entries)), LINES_SCHEMA)
        )

    return build


def test_delivery_gaps_reports_one_row_per_missing_day(fleet):
    counts = {0: 90, **dict.fromkeys(range(1, 8), 10), 20: 10}
    lines_df = fleet(
        (day(offset), "a", "") for offset, n in counts.items() for _ in range(n)
    )
    missing_df = servers.delivery_gaps(lines_df).filter("finding = 'missing'")
    assert rows(missing_df) == [
        (day(offset), "a", 0, 10, "missing") for offset in range(8, 20)
    ]


def test_delivery_gaps_flags_volume_below_half_baseline_and_missing_days_through_latest_date(
    fleet,
):
    daily_counts = {"half": [10, 5], "under": [10, 4], "gone": [3], "new": [0, 1]}
    lines_df = fleet(
        (day(offset), server, "")
        for server in daily_counts
        for offset, count in enumerate(daily_counts[server])
        for _ in range(count)
    )
    assert rows(servers.delivery_gaps(lines_df)) == [
        (NEXT_DAY, "gone", 0, 3, "missing"),
        (NEXT_DAY, "under", 4, 10, "low"),
    ]


def test_error_excess_adjusts_for_fleet_wide_endpoint_error_rates(fleet):
    responses = [
        ("a", "/x", 400),
        ("a", "/x", 500),
        ("b", "/x", 399),
        ("b", "/x", 200),
        ("b", "/y", 500),
    ]
    requests_df = parse_requests(
        fleet((DAY, s, line(target=path, status=c)) for s, path, c in responses)
    )
    assert rows(servers.error_excess(requests_df)) == [
        (DAY, "a", 2, 2, 1, pytest.approx(math.sqrt(2))),
        (DAY, "b", 3, 1, 2, pytest.approx(-math.sqrt(2))),
    ]


def test_peak_concurrency_uses_half_open_request_intervals(fleet):
    spans = [
        ("exact", at(1, 0, 0), "2"),
        ("exact", at(1, 0, 2), "1"),
        ("longer", at(1, 0, 0), "2.00001"),
        ("longer", at(1, 0, 2), "1"),
        ("instant", at(1), "0"),
        ("stuck", at(23), "500000"),
        ("stuck", at(5, day=day(3)), "0"),
        ("stuck", at(5, day=day(9)), "1"),
    ]
    requests_df = parse_requests(
        fleet((DAY, s, line(time=t, seconds=secs)) for s, t, secs in spans)
    )
    assert rows(servers.peak_concurrency(requests_df)) == [
        ("exact", DAY, 2, 1, at(1)),
        ("instant", DAY, 1, 0, at(1)),
        ("longer", DAY, 2, 2, at(1, 0, 2)),
        ("stuck", DAY, 1, 1, at(23)),
        ("stuck", day(3), 1, 1, at(5, day=day(3))),
        ("stuck", day(9), 1, 1, at(5, day=day(9))),
    ]


def test_volume_alerts_require_over_2x_change_and_20_requests(stored):
    daily_counts = {
        "/silent": [0, 0, 0, 20, 20, 20, 900, 0],
        "/rare": [0, 0, 0, 0, 90, 90, 90, 0],
        "/quiet": [19] * 7 + [0],
        "/half": [40] * 7 + [20],
        "/drop": [40] * 7 + [19],
        "/double": [10] * 7 + [20],
        "/surge": [10] * 7 + [21],
        "/new": [0] * 7 + [20],
    }
    metrics_df = stored(
        *(
            make_metric_row(at(9, 30, day=day(offset)), endpoint, "2xx", request_count)
            for endpoint in daily_counts
            for offset, request_count in enumerate(daily_counts[endpoint])
            if request_count
        )
    )
    hour = at(9, day=day(7))
    assert rows(history.volume_alerts(metrics_df)) == [
        ("/drop", hour, 19, 40, "drop"),
        ("/new", hour, 20, 0, "surge"),
        ("/silent", hour, 0, 20, "silent"),
        ("/surge", hour, 21, 10, "surge"),
    ]
    assert history.volume_alerts(stored()).isEmpty()


def test_delivery_audit_uses_midnight_cutoff_and_exact_duplicate_matching(spark):
    times = [
        at(23, 59, 59, day=day(-1)),
        at(23, day=day(-1)),
        at(),
        at(23, 59, 59),
        at(day=NEXT_DAY),
    ]
    raw_lines = [
        *(line(time=time) for time in times),
        line(),
        line(),
        f" {line()}",
        "bad",
        "bad",
    ]
    audit_df = health.delivery_audit(parse_lines(make_lines_df(spark, raw_lines)))
    assert rows(audit_df) == [(DAY, "web-1", 8, 2, 1, 3600, 1)]


def test_diff_corrections_counts_each_duplicate_line(spark):
    archived_df = make_lines_df(
        spark, {DAY: [line(), line(), line(), "bad", None], NEXT_DAY: [line()]}
    )
    corrected_df = make_lines_df(spark, [line(), "", line("new"), "worse"])
    assert rows(audits.diff_corrections(archived_df, corrected_df)) == [
        (DAY, 2, 3, 2, 2, 1)
    ]


def test_error_budget_uses_28_day_rolling_window(stored):
    metrics_df = stored(
        make_metric_row(at(), "/a", "5xx", 3),
        make_metric_row(at(23), "/a", "4xx", 97),
        *(
            make_metric_row(at(day=day(offset)), "/a", "2xx", 100)
            for offset in (27, 28)
        ),
    )
    assert rows(history.error_budget(metrics_df)) == [
        (DAY, "/a", 100, 3, 3, 3),
        (day(27), "/a", 100, 0, 0, 1.5),
        (day(28), "/a", 100, 0, 0, 0),
    ]


def test_outage_coverage_applies_5xx_thresholds_and_matches_overlapping_incidents(
    spark,
):
    status_counts = {
        "/edge": (5, 20),
        "/diluted": (5, 21),
        "/few": (4, 0),
        "/unreported": (5, 0),
    }
    raw_lines = [
        line(time=at(10, 30), target=path, status=status)
        for path, (server_errors, client_errors) in status_counts.items()
        for status in [500] * server_errors + [499] * client_errors
    ]
    tickets = [
        (1, None, at(9), at(10)),
        (2, "/edge", at(10, 59, 59), None),
        (3, None, at(11), None),
    ]
    incidents_df = spark.createDataFrame(tickets, INCIDENTS_SCHEMA)
    assert rows(
        incidents.outage_coverage(
            make_requests_df(spark, raw_lines), incidents_df, now=at(12)
        )
    ) == [
        (at(10), "/edge", 25, 5, 1, 2),
        (at(10), "/unreported", 5, 5, 0, None),
    ]


def test_incident_interval_includes_start_and_excludes_end(spark):
    raw_lines = [
        line("early", at(9, 59, 59), target="/a", status=500),
        line("first", at(10), target="/a", status=400, seconds="0.1"),
        line("fine", at(10, 30), target="/a", status=399, seconds="0.3"),
        line("other", at(10, 30), target="/b", status=500, seconds="0.3"),
        line("last", at(11), target="/a", status=500, seconds="0.3"),
        line("now", at(12), target="/a", status=500),
        line("yesterday", at(10, day=day(-1)), target="/a", seconds="0.05"),
    ]
    tickets = [
        (1, "/a", at(10), at(11)),
        (2, None, at(10, 30), None),
        (3, "/a", at(11), at(10)),
    ]
    args = (
        make_requests_df(spark, raw_lines),
        spark.createDataFrame(tickets, INCIDENTS_SCHEMA),
        at(12),
    )
    failed = rows(incidents.failed_requests(*args), "incident_id", "ip")
    assert failed == [(1, "first"), (2, "last"), (2, "other")]
    assert rows(incidents.incident_impact(*args)) == [
        (1, 2, 1, 1, 290, 1, 0, 50),
        (2, 3, 2, 2, 300, 0, 0, None),
        (3, 0, 0, 0, None, 0, 0, None),
    ]


def test_client_is_high_volume_at_20_requests_per_hour_and_bot_at_1000(spark):
    counts = {"quiet": 19, "busy": 20, "heavy": 999, "bot": 1000}
    raw_lines = [line(ip, at(10, 59, 59)) for ip in counts for _ in range(counts[ip])]
    clients_df = clients.high_volume_clients(
        make_requests_df(spark, [*raw_lines, line("quiet", at(11))])
    )
    assert rows(clients_df, "request_count", "ip", "traffic_pct", "likely_bot") == [
        (20, "busy", pytest.approx(2000 / 2038), False),
        (999, "heavy", pytest.approx(99_900 / 2038), False),
        (1000, "bot", pytest.approx(100_000 / 2038), True),
    ]


def test_error_episodes_merge_consecutive_hours_with_20_requests_and_20_percent_errors(
    stored,
):
    counts = {1: (4, 16), 2: (30, 10), 3: (4, 17), 4: (20, 0), 5: (19, 0)}
    metrics_df = stored(
        *(
            make_metric_row(at(hour), "/a", "4xx", errors)
            for hour, (errors, _) in counts.items()
        ),
        *(
            make_metric_row(at(hour), "/a", "3xx", others)
            for hour, (_, others) in counts.items()
        ),
    )
    assert rows(history.error_episodes(metrics_df)) == [
        ("/a", at(1), at(3), 2, 60, 34, 75),
        ("/a", at(4), at(5), 1, 20, 20, 100),
    ]


def test_latency_regression_requires_two_consecutive_weeks_with_20_requests(spark):
    sunday, monday = at(23, 59, 59, day=day(-1)), at()
    weekly_traffic = {
        "/slower": [(sunday, 20, "0.1"), (monday, 20, "0.10001")],
        "/same": [(sunday, 20, "0.1"), (monday, 20, "0.1")],
        "/thin": [(sunday, 19, "0.1"), (monday, 20, "0.2")],
        "/gap": [(sunday, 20, "0.1"), (at(day=day(7)), 20, "0.2")],
    }
    raw_lines = [
        line(time=time, target=path, seconds=seconds)
        for path in weekly_traffic
        for time, count, seconds in weekly_traffic[path]
        for _ in range(count)
    ]
    regressions_df = latency.weekly_regressions(make_requests_df(spark, raw_lines))
    assert rows(regressions_df) == [("/slower", DAY, 20, 100.01, 100, 0.01)]


def test_dashboard_queries(stored):
    metrics_df = stored(
        make_metric_row(at(1), "/a", "2xx", 3, mean=10.0),
        make_metric_row(at(1), "/b", "4xx", 1, mean=50.0),
        make_metric_row(at(2, 30, day=day(2)), "/a", "5xx", 4, mean=30.0),
    )

    def get_request_counts(**filters) -> list:
        return rows(dashboards.filter_metrics(metrics_df, **filters), "request_count")

    assert get_request_counts(between=(at(1), at(1))) == [(1,), (3,)]
    assert get_request_counts(between=(at(1, 0, 1), at(2, 29, day=day(2)))) == []
    assert get_request_counts(endpoint="/a", status_category="5xx") == [(4,)]
    assert rows(dashboards.preview(metrics_df, 2), "row_no", "endpoint") == [
        (1, "/a"),
        (2, "/b"),
    ]
    assert rows(dashboards.status_mix(metrics_df))[0] == (
        at(1),
        4,
        0,
        3,
        0,
        1,
        0,
        25,
        20,
    )
    coverage_df = dashboards.window_coverage(metrics_df)
    assert rows(coverage_df, *coverage_df.columns[:-1], "left(missing_hours, 8)") == [
        (DAY, 2, 1, 2, "00,02,03"),
        (NEXT_DAY, 0, 0, 0, "00,01,02"),
        (day(2), 1, 1, 1, "00,01,03"),
    ]
    assert rows(
        dashboards.traffic_rollup(metrics_df).filter("grain != 'date_endpoint'")
    ) == [
        ("date", DAY, None, 4, 1, 20, 40),
        ("date", day(2), None, 4, 4, 30, 40),
        ("endpoint", None, "/a", 7, 4, pytest.approx(150 / 7), 70),
        ("endpoint", None, "/b", 1, 1, 50, 10),
        ("total", None, None, 8, 5, 25, 80),
    ]


def test_dashboard_rankings_break_ties_deterministically(spark):
    reasons_df = spark.createDataFrame(
        [(reason,) for reason in "cbcba"], "rejection_reason STRING"
    )
    breakdown_df = dashboards.stored_rejection_breakdown(reasons_df)
    assert rows(breakdown_df) == [("a", 1, 3), ("b", 2, 1), ("c", 2, 2)]
    top_ips = [
        ("b", 9, DAY),
        ("a", 9, NEXT_DAY),
        ("a", 9, DAY),
        *(("c", n, DAY) for n in (1, 2, 3)),
    ]
    top_ips_df = spark.createDataFrame(
        top_ips, "ip STRING, request_count BIGINT, log_date DATE"
    )
    ranked_df = dashboards.heaviest_clients(
        top_ips_df.selectExpr("*", "1 id", "1 unique_endpoints")
    )
    assert [row[1:] for row in rows(ranked_df, "rank_no", *top_ips_df.columns)] == [
        *top_ips[2::-1],
        ("c", 3, DAY),
        ("c", 2, DAY),
    ]


def test_peak_concurrency_spans_time_buckets_and_scales_partitions(
    fleet, monkeypatch, capsys
):
    spans = [(at(23) + timedelta(seconds=20 * step), "1300") for step in range(300)]
    requests_df = parse_requests(
        fleet((DAY, "web", line(time=t, seconds=secs)) for t, secs in spans)
    )
    monkeypatch.setattr(hot_groups, "ROWS_PER_TASK", 2)
    peaks_df = servers.peak_concurrency(requests_df)
    peaks_df.explain()
    assert re.search(r"hashpartitioning\(server_name.*, 300\)", capsys.readouterr().out)
    assert rows(peaks_df) == [
        ("web", DAY, 180, 65, at(23, 21, 20)),
        ("web", NEXT_DAY, 120, 65, at(day=NEXT_DAY)),
    ]
