"""Check the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from logwright.jobs.adhoc import query_archive
from logwright.operators import hot_groups, incidents
from logwright.operators.dashboards import filter_metrics
from logwright.operators.mixed_formats import parse_mixed_lines
from logwright.plans import (
    archive_sql,
    clients_sql,
    inputs,
    metrics_sql,
    operations_sql,
)
from logwright.plans.catalogue import QUERIES
from logwright.schemas import HOURLY_METRICS
from logwright.sources.datasets import read_dataset
from tests.comparison import assert_same_table, run_sql
from tests.samples import DAY, NEXT_DAY, at, line, write_log_file, rows

# Methods with more bytecode than this are interpreted by the JVM instead of JIT-compiled.
JIT_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("parse_requests", 0),
        ("reject_lines", 0),
        ("parse_health", 1),
        ("latency_trend", 1),
        ("hourly_metrics", 2),
        ("configured_metrics", 2),
        ("traffic_volume_alerts", 1),
        ("peak_concurrency", 3),
        ("client_profile", 2),
        ("client_sessions", 2),
        ("clipped_latency_baseline", 2),
        ("top_ips", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    spark, awkward_dir, explain, name, shuffles
):
    plan = explain(QUERIES[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("Join|Python|SinglePartition", plan)


def test_ranking_applies_window_group_limit_before_shuffle(spark, awkward_dir, explain):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(QUERIES["top_ips"](spark, awkward_dir))
    )


def test_filters_do_not_duplicate_regexes_or_exceed_jit_limit(
    spark, awkward_dir, explain
):
    condition = """timestamp BETWEEN '2024-01-01' AND '2025-01-01' AND hour(window_start) > 3
                   AND status_code >= 400 AND endpoint LIKE '/api%' AND response_time_ms > 5"""
    timed_df = inputs.requests(spark, awkward_dir)
    mixed_df = parse_mixed_lines(read_dataset(spark, awkward_dir, "mixed_lines"))
    for requests_df in (timed_df, mixed_df):
        filtered_df = requests_df.filter(condition)
        assert explain(filtered_df).count("RLIKE") == explain(requests_df).count(
            "RLIKE"
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(filtered_df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT


def test_filters_are_pushed_down_to_scan(spark, awkward_dir, explain):
    plan = explain(QUERIES["metrics_endpoint_slice"](spark, awkward_dir), "formatted")
    assert "EqualTo(endpoint,/api/checkout/pay)" in plan
    table = inputs.new_warehouse(spark, awkward_dir, HOURLY_METRICS).table(
        HOURLY_METRICS
    )
    plan = explain(
        filter_metrics(table.snapshot().scan(), between=(at(1), at(2))), "formatted"
    )
    assert re.search(r"PartitionFilters:.*window_date#\d+ >= 2024-01-15", plan)


def test_sql_date_filter_prunes_other_partitions(archive):
    write_log_file(archive, DAY, [line()])
    write_log_file(
        archive, NEXT_DAY, b"made up for the test: not really gzip", "broken.log.gz"
    )
    sql = f"SELECT count(*) FROM requests WHERE log_date = '{DAY}'"
    assert rows(query_archive(archive, sql)) == [(1,)]


@pytest.mark.parametrize(
    "name, statements",
    [
        ("incident_failed_requests", metrics_sql),
        ("incident_impact", metrics_sql),
        ("outage_ticket_coverage", operations_sql),
    ],
)
def test_incident_join_above_broadcast_threshold_matches_reference_sql(
    spark, awkward_dir, explain, monkeypatch, name, statements
):
    joined_dfs, original_join = [], incidents._covered
    monkeypatch.setattr(
        incidents,
        "_covered",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    QUERIES[name](spark, awkward_dir)
    assert "BroadcastHashJoin" in explain(joined_dfs[-1])
    monkeypatch.setattr(incidents, "BROADCAST_BYTES", 0)
    result_df = QUERIES[name](spark, awkward_dir)
    assert re.search("SortMergeJoin.*_salt", explain(joined_dfs[-1]))
    assert_same_table(
        result_df, run_sql(getattr(statements, name.upper()), awkward_dir)
    )


@pytest.mark.parametrize(
    "name, statements",
    [
        ("slowest_routes", metrics_sql),
        ("latency_percentiles", metrics_sql),
        ("latency_regressions", metrics_sql),
        ("incident_impact", metrics_sql),
        ("scanner_groups", clients_sql),
        ("duplicate_deliveries", archive_sql),
    ],
)
def test_skewed_group_handling_matches_reference_sql(
    spark, awkward_dir, monkeypatch, name, statements
):
    monkeypatch.setattr(hot_groups, "ROWS_PER_TASK", 5)
    expected = run_sql(getattr(statements, name.upper()), awkward_dir)
    assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["dead_letter_templates", "rejection_breakdown"])
def test_salted_joins_match_unsalted_results(spark, awkward_dir, monkeypatch, name):
    unsalted = QUERIES[name](spark, awkward_dir).toArrow()
    monkeypatch.setattr(hot_groups, "ROWS_PER_TASK", 5)
    assert_same_table(QUERIES[name](spark, awkward_dir), unsalted)
