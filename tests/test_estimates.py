"""Validate sketches against exact results, and models against held-out or synthetic ground truth."""

import math
import random
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from logwright.models.anomalies import compute_anomaly_scores
from logwright.models.bots import score_bots
from logwright.models.forecast import forecast_week
from logwright.models.templates import mine_line_templates
from logwright.operators.sketches import (
    approximate_percentiles,
    client_sketches,
    heavy_clients,
    rolling_clients,
)
from logwright.plans import clients, estimates, parsing
from logwright.plans.lines_sql import STORED_METRICS, WITH_REQUESTS
from tests.comparison import run_sql
from tests.samples import (
    DAY,
    NEXT_DAY,
    at,
    line,
    make_lines_df,
    make_requests_df,
    rows,
    values,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def get_exact_groups(
    data_dir: str, group_keys: str, value_col: str
) -> dict[tuple, list]:
    sql = f"{WITH_REQUESTS} SELECT {group_keys}, list_sort(list({value_col})) FROM requests GROUP BY ALL"
    result_rows = zip(
        *(column.to_pylist() for column in run_sql(sql, data_dir).columns)
    )
    return {tuple(key): group for *key, group in result_rows}


def test_approximate_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_groups = get_exact_groups(data_dir, "endpoint", "response_time_ms")
    for endpoint, count, *estimated in rows(
        estimates.approx_latency_percentiles(spark, data_dir)
    ):
        sorted_latencies = exact_groups.pop((endpoint,))
        assert count == len(sorted_latencies) and estimated == sorted(estimated)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimated):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )
    assert not exact_groups


def test_merged_summaries_are_within_relative_tolerance(spark, data_dir):
    exact_groups = get_exact_groups(
        data_dir, "window_start::DATE, endpoint", "response_time_ms"
    )
    for day, endpoint, count, estimate in rows(
        estimates.mergeable_latency_rollup(spark, data_dir)
    ):
        sorted_latencies = exact_groups.pop((day, endpoint))
        rank = 95 * (count - 1) / 100
        assert count == len(sorted_latencies)
        assert (
            0.98 * sorted_latencies[math.floor(rank)]
            <= estimate
            <= 1.02 * sorted_latencies[math.ceil(rank)]
        )
    assert not exact_groups


def test_daily_and_weekly_distinct_clients_are_within_tolerance(spark, data_dir):
    exact_groups = get_exact_groups(data_dir, "log_date, endpoint", "ip")
    actual = rows(estimates.approx_rolling_unique_clients(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in exact_groups.items()
    )
    for day, endpoint, _, *estimated in actual:
        for window_days, estimate in zip((1, 7), estimated):
            window_dates = (day - timedelta(offset) for offset in range(window_days))
            distinct_ips = {
                ip
                for log_date in window_dates
                for ip in exact_groups.get((log_date, endpoint), ())
            }
            assert estimate >= 1 and abs(estimate - len(distinct_ips)) <= max(
                2, 0.05 * len(distinct_ips)
            )


def test_error_bounds_hold_for_groups_much_larger_than_sketch_size(spark):
    requests_df = spark.range(800_000, numPartitions=16).selectExpr(
        "'/hot' AS endpoint",
        f"date_add('{DAY}', INT(id DIV 100000)) AS log_date",
        "STRING(id % 100000 + id DIV 100000 * 50000) AS ip",
        "DOUBLE(id * 7919 % 800000) AS response_time_ms",
    )
    ((_, count, *estimated),) = rows(approximate_percentiles(requests_df))
    assert estimated == pytest.approx(
        [0.5 * count, 0.95 * count, 0.99 * count], abs=0.005 * count
    )
    sketches_df = client_sketches(requests_df)
    assert max(values(sketches_df, "length(clients)")) < 9_000
    for day_index, (*_, daily, weekly) in enumerate(rows(rolling_clients(sketches_df))):
        assert daily == pytest.approx(100_000, rel=0.05)
        assert weekly == pytest.approx(100_000 + 50_000 * min(day_index, 6), rel=0.05)


def assert_heavy_hitters(
    actual: list[tuple], counts: dict[str, int], total: int
) -> None:
    assert {ip for ip, *_ in actual} >= {
        ip for ip, count in counts.items() if count >= total / 1000
    }
    for ip, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[ip] >= total / 2000 >= abs(estimate - counts[ip])


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    counts = {
        ip: len(group)
        for (ip,), group in get_exact_groups(data_dir, "ip", "line_id").items()
    }
    actual = rows(estimates.approx_heavy_clients(spark, data_dir))
    assert_heavy_hitters(actual, counts, sum(counts.values()))


def test_finds_heavy_hitters_when_ip_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = """CASE WHEN id % 1000 = 0 THEN 'just heavy' WHEN id % 2500 = 1 THEN 'too light'
                 WHEN id % 10 > 6 THEN 'hot' ELSE STRING(id) END AS ip"""
    requests_df = spark.range(1_000_000, numPartitions=20).selectExpr(ip_expr)
    assert_heavy_hitters(
        rows(heavy_clients(requests_df)), {"just heavy": 1000, "hot": 300_000}, 10**6
    )
    assert heavy_clients(requests_df.where("false")).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline_on_holdout_week(spark, data_root, scale):
    data_dir = str(data_root / scale)
    start = pd.Timestamp("2024-02-22")
    metrics_pdf = run_sql(f"SELECT * FROM {STORED_METRICS}", data_dir).to_pandas()
    train_pdf = metrics_pdf[metrics_pdf.window_start < start]
    train_hours = (start - train_pdf.window_start.min().floor("h")) / pd.Timedelta(
        hours=1
    )
    baseline = train_pdf.groupby("endpoint").request_count.sum() / train_hours
    holdout_pdf = metrics_pdf[
        metrics_pdf.window_start.between(start, start + pd.Timedelta(days=7), "left")
    ]

    forecast_pdf = estimates.traffic_forecast(spark, data_dir).toArrow().to_pandas()
    assert len(forecast_pdf) == 168 * len(baseline)
    known_endpoints_pdf = holdout_pdf[holdout_pdf.endpoint.isin(baseline.index)]
    assert forecast_pdf.actual_requests.sum() == known_endpoints_pdf.request_count.sum()
    error = (forecast_pdf.forecast_requests - forecast_pdf.actual_requests).abs().sum()
    assert (
        error
        < 0.75
        * (forecast_pdf.endpoint.map(baseline) - forecast_pdf.actual_requests)
        .abs()
        .sum()
    )


def test_forecast_ignores_future_data_and_history_gaps(spark):
    def get_request_count(hour: int) -> int:
        return (100 + hour % 24) * (1 if hour // 24 % 7 < 5 else 3)

    observed_hours = [hour for hour in range(-3 * 168, 0) if hour // 24 != -4]
    history = [
        ("/a", at() + timedelta(hours=hour), get_request_count(hour))
        for hour in observed_hours
    ]
    future = [("/a", at(0, 30), 10**6), ("/new", at(), 5)]
    schema = "endpoint STRING, window_start TIMESTAMP, request_count BIGINT"
    forecast_rows = rows(
        forecast_week(spark.createDataFrame(history + future, schema), at())
    )
    assert [row[:3] for row in forecast_rows[:2]] == [
        ("/a", at(0), 10**6),
        ("/a", at(1), 0),
    ]
    assert [row[3] for row in forecast_rows] == pytest.approx(
        [get_request_count(hour) for hour in range(168)]
    )


def test_forecast_is_finite_on_sparse_history(spark, awkward_dir):
    forecasts = values(
        estimates.traffic_forecast(spark, awkward_dir), "forecast_requests"
    )
    assert forecasts and all(0 <= value < math.inf for value in forecasts)


def compute_roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    bots, humans = (
        [score for label, score in labelled_scores if label is is_bot]
        for is_bot in (True, False)
    )
    return sum((b > h) + (b == h) / 2 for b in bots for h in humans) / (
        len(bots) * len(humans)
    )


def test_classifier_detects_bots_in_test_split(spark, data_root, caplog):
    caplog.set_level("INFO", "logwright")
    scores_df = clients.bot_classifier(spark, str(data_root / "sf0.01"))
    assert (
        compute_roc_auc(rows(scores_df.where("split = 'test'"), "label", "bot_score"))
        > 0.85
    )
    assert all(0 <= score <= 1 for score in values(scores_df, "bot_score"))
    assert "ROC AUC" in caplog.text


@pytest.fixture
def score(spark):
    def score_clients(labels: list[tuple], prefix: str = ""):
        log_lines = [
            line(f"{prefix}{n}", status=404 if n % 2 else 200) for n in range(8)
        ] * 3
        label_rows = [(f"{prefix}{n}", *label_fields) for n, *label_fields in labels]
        labels_df = spark.createDataFrame(
            label_rows, "ip STRING, is_bot BOOLEAN, reviewed_at TIMESTAMP"
        )
        return score_bots(make_requests_df(spark, log_lines), labels_df, at(12))

    return score_clients


def test_bot_scores_are_independent_of_test_labels_and_ip_values(score):
    train_labels = [
        (0, False, None),
        (1, True, at(1)),
        (1, False, at(2)),
        (2, False, at(11, 59)),
    ]
    ignored_labels = [(2, None, at(13)), (5, None, at(1)), (99, True, at(1))]
    result = score(
        [
            *train_labels,
            *ignored_labels,
            (3, True, at(12)),
            (4, False, at(1)),
            (4, False, at(13)),
        ]
    )
    assert rows(result.scores, "ip", "label", "split")[:6] == [
        ("0", False, "train"),
        ("1", True, "train"),
        ("2", False, "train"),
        ("3", True, "test"),
        ("4", False, "test"),
        ("5", None, "unlabelled"),
    ]
    flipped = score(
        [*train_labels, (3, False, at(12)), (4, True, at(13))], prefix="renamed-"
    )
    assert (result.test_auc, flipped.test_auc) == (1.0, 0.0)
    before, after = (
        [s for _, s in rows(r.scores, "ip", "bot_score")] for r in (result, flipped)
    )
    assert after == pytest.approx(before)


def test_bot_scores_fall_back_to_base_rate_without_both_classes(score):
    assert set(values(score([]).scores, "bot_score")) == {0.5}
    assert set(
        values(score([(1, True, None), (3, True, None)]).scores, "bot_score")
    ) == {0.75}


def test_injected_abusive_clients_get_highest_anomaly_scores(spark):
    rng = random.Random(4)
    normal_lines = [
        line(f"10.0.0.{n}", status=rng.choice([200] * 30 + [404, 401]))
        for n in range(200)
        for _ in range(rng.randint(1, 15))
    ]
    abusive_lines = [line("scanner", target=f"/x{n}", status=404) for n in range(12)]
    abusive_lines += [line("guesser", status=401)] * 12 + [line("flooder")] * 2_000
    outage_lines = [line(f"10.0.0.{n}", status=503) for n in range(200)]
    scores_df = compute_anomaly_scores(
        make_requests_df(
            spark, {DAY: normal_lines + abusive_lines, NEXT_DAY: outage_lines}
        )
    )
    top_anomalies = rows(scores_df, "anomaly_score", "ip", "main_signal")[-3:]
    assert {ip: signal for _, ip, signal in top_anomalies} == {
        "scanner": "not_found",
        "guesser": "denied",
        "flooder": "volume",
    }
    outage_scores_df = scores_df.where(col("log_date") == NEXT_DAY)
    assert set(rows(outage_scores_df, "anomaly_score", "main_signal")) == {(0, None)}


def test_every_client_day_gets_a_finite_anomaly_score(spark, data_dir):
    exact_groups = get_exact_groups(data_dir, "log_date, ip", "line_id")
    actual = rows(clients.client_anomaly_scores(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in exact_groups.items()
    )
    assert all(0 <= row[3] < math.inf for row in actual)


def test_template_mining_recovers_source_templates(spark):
    # These malformed lines are synthetic test data.
    names = ["ann", "bo", "cy", "dee"]
    new_rejects = [f"  at shop.{name}.handle(line {n})" for n, name in enumerate(names)]
    new_rejects += [
        line(f"10.0.0.{n}", target=f"/{n}", seconds=f'"-" "{n} x" 0.5')
        for n in range(3)
    ]
    new_rejects += [
        None,
        " ",
        "x" * 600 + " 1",
        "x" * 600 + " 2!",
        "disk full",
        "link down",
    ]
    stored_rejects_df = make_lines_df(
        spark, {NEXT_DAY: ["at shop.eve.handle(line 77)"]}
    )
    templates_df = mine_line_templates(
        make_lines_df(spark, new_rejects), stored_rejects_df
    )
    extended_template = (
        '<ip> - - [<time> <zone>] "GET <path> HTTP/<n>" <n> <n> <quoted> <quoted> <n>'
    )
    assert rows(
        templates_df, "template", "rejected_lines", "stored_lines", "last_seen"
    ) == [
        ("", 2, 0, DAY),
        (extended_template, 3, 0, DAY),
        ("at shop.<*>.handle(line <n>)", 4, 1, NEXT_DAY),
        ("disk full", 1, 0, DAY),
        ("link down", 1, 0, DAY),
        ("x" * 600 + " <n>", 1, 0, DAY),
        ("x" * 600 + " <n>!", 1, 0, DAY),
    ]


def test_templates_cover_all_rejected_lines(spark, data_dir):
    sql = f"""{WITH_REQUESTS}
        SELECT count(rejection_reason) AS fresh, (SELECT count(*) FROM stored_rejects) AS stored
        FROM parsed"""
    (expected,) = run_sql(sql, data_dir).to_pylist()
    templates_df = parsing.dead_letter_templates(spark, data_dir)
    ((new_count, stored_count),) = rows(
        templates_df, "sum(rejected_lines)", "sum(stored_lines)"
    )
    assert {"fresh": new_count, "stored": stored_count} == expected
    assert templates_df.count() < new_count / 5
