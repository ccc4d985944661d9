import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logwright import cli
from logwright.formats import TIMED
from logwright.jobs import summaries
from logwright.jobs.late_safe import late_safe_metrics
from logwright.operators.sketches import daily_latency, rolling_clients
from logwright.schemas import DAILY_METRICS, HOURLY_METRICS, REJECTED_LOGS, TOP_IPS
from logwright.settings import Settings
from logwright.sources.archive import RawArchive
from logwright.sources.layout import Layout
from logwright.streaming.alerts import ERROR_ALERTS
from logwright.streaming.files import delivered_traffic
from logwright.streaming.lifecycle import alert_history
from logwright.streaming.metrics import LIVE_TOP_IPS
from tests.samples import (
    DAY,
    DELIVERIES,
    GOLDEN_LINES,
    NEXT_DAY,
    at,
    line,
    make_lines_df,
    object_key,
    write_log_file,
    rows,
    make_arrow_table,
    values,
)


@pytest.fixture
def run(spark, archive, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    write_log_file(archive, DAY, GOLDEN_LINES)

    def run_cli(*arguments: str, **settings) -> int:
        path = tmp_path / "settings.json"
        default_paths = {"archive": archive.root, "warehouse": warehouse.root}
        path.write_text(json.dumps(default_paths | settings))
        return cli.main(["--settings", str(path), *map(str, arguments)])

    return run_cli


def test_example_settings_match_defaults():
    settings = Settings.from_file(
        Path(__file__).parent.parent / "settings.example.toml"
    )
    assert settings.log_format.accepts_plain_lines
    assert settings.log_format.spark_pattern == TIMED.spark_pattern
    normalised = replace(
        settings, archive=None, cold_archive=None, warehouse=None, log_format=TIMED
    )
    assert normalised == Settings()


def test_yaml_settings_accept_multiline_pattern(tmp_path):
    pytest.importorskip("yaml")
    multiline_pattern = TIMED.pattern.replace(
        r"\s+(?P<status>", "\\s+\n    (?P<status>"
    )
    path = tmp_path / "settings.yaml"
    path.write_text(
        f"batch_date: {DAY}\nlog_format:\n  pattern: >-\n    ^{multiline_pattern}$\n"
    )
    settings = Settings.from_file(path)
    assert settings.batch_date == DAY and settings.log_format.accepts_plain_lines


@pytest.mark.parametrize(
    "settings",
    [
        {"windows": 2},
        {"window_size_hours": 0},
        {"log_format": "apache"},
        {"log_format": {"pattern": "(?P<ip>.*)"}},
        {"aggregations": [{"name": "n", "func": "mode", "column": "ip"}]},
        {"retention": {"raw_log_days": -1}},
        {"archive": None},
        {"layout": "{year}/{month}"},
        {"archives": [{"prefix": "edge", "layout": "{day}"}]},
        {"alert_wait_minutes": 0},
    ],
)
def test_invalid_settings_exit_with_status_2(run, settings):
    assert run("daily", **settings) == 2


def test_loads_exit_with_status_1_if_any_date_halts(run, warehouse, capsys):
    assert run("daily", "--date", NEXT_DAY) == 1
    assert run("rehearse") == 0 and "33.33" in capsys.readouterr().out
    assert warehouse.read(HOURLY_METRICS).isEmpty()
    assert run("backfill", "--last", NEXT_DAY) == 1
    assert run("daily", batch_date=str(DAY), top_clients=1) == 0
    assert values(warehouse.read(TOP_IPS), "ip") == ["10.0.0.1"]


def test_sql_joins_raw_and_stored_data(run, spark, tmp_path):
    assert run("backfill") == run("upgrade") == 0
    sql = """SELECT ip, p99_response_ms FROM requests
             JOIN hourly_metrics USING (window_start, endpoint, status_category)
             WHERE status_code = 503"""
    assert run("sql", sql, "--output", tmp_path / "answer") == 0
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [("10.0.0.3", 2000.0)]


def test_sql_error_is_logged_on_one_line(run, caplog):
    assert run("sql", "SELECT nope FROM requests") == 2
    assert "`nope`" in caplog.messages[-1] and "\n" not in caplog.messages[-1]


def test_corrections_and_format_changes(run, spark, tmp_path, warehouse):
    corrected_archive = RawArchive(spark, str(tmp_path / "corrected"))
    write_log_file(
        corrected_archive, DAY, [line("a"), line("b", seconds='"-" "agent" 0.5')]
    )
    assert run("correct", corrected_archive.root) == 0
    assert values(warehouse.read(TOP_IPS), "ip") == ["a"]
    assert run("reprocess", log_format="timed_or_extended") == 0
    assert values(warehouse.read(TOP_IPS), "ip") == ["a", "b"]


def test_catch_up_refreshes_catalog_views(run, spark, archive):
    spark.sql("CREATE SCHEMA weblogs")
    assert run("catch-up", catalog_schema="weblogs") == 0
    write_log_file(archive, DAY, [line("late")], "late.log")
    assert run("catch-up", catalog_schema="weblogs") == 0
    dashboard_session = spark.newSession()
    assert rows(
        dashboard_session.sql("SELECT sum(request_count) FROM weblogs.hourly_metrics")
    ) == [(9,)]
    assert dashboard_session.table("weblogs.top_ips").count() == 4


def test_load_archives_combines_configured_archives(run, spark, tmp_path, warehouse):
    edge_archive = RawArchive(
        spark, str(tmp_path / "edge/logs"), layout=Layout("{day}.{month}.{year}")
    )
    write_log_file(edge_archive, DAY, [line("edge", seconds='"-" "agent" 0.5')])
    edge_config = {
        "prefix": "edge/logs",
        "layout": edge_archive.layout.template,
        "log_format": "extended",
    }
    assert (
        run(
            "load-archives",
            archive=str(tmp_path),
            archives=[{"prefix": "archive"}, edge_config],
        )
        == 0
    )
    assert values(warehouse.read(TOP_IPS), "ip") == [
        "10.0.0.1",
        "10.0.0.2",
        "10.0.0.3",
        "edge",
    ]


def test_alerts_respect_configured_wait_and_can_be_closed(run, archive, warehouse):
    outage_lines = [
        line(time=at(hour, 7), target="/down", status=500) for hour in (12, 14)
    ]
    write_log_file(archive, DAY, outage_lines * 5, "outages.log")
    for job in ("error-alerts", "prompt-alerts"):
        assert run("stream", job, alert_wait_minutes=10) == 0
    assert warehouse.read(ERROR_ALERTS).count() == 3
    assert values(alert_history(warehouse), "outcome") == [None] * 3 + ["confirmed"] * 3
    assert run("close-alerts") == 0
    assert warehouse.read(ERROR_ALERTS).count() == 6
    assert values(alert_history(warehouse), "outcome") == ["confirmed"] * 6


def test_retention_prints_deletable_files(run, tmp_path, warehouse, capsys):
    run("backfill")
    assert (
        run("retain", "--today", "2030-01-01", cold_archive=str(tmp_path / "cold")) == 0
    )
    assert (
        capsys.readouterr()
        .out.strip()
        .endswith("archive/year=2024/month=01/day=15/server.log")
    )
    assert (
        warehouse.read(REJECTED_LOGS).isEmpty()
        and warehouse.read(DAILY_METRICS).count() == 4
    )


def test_streams_and_late_safe_loads_read_ingested_files(run, tmp_path, warehouse):
    delivery = (1, object_key(NEXT_DAY), at(), line("late").encode())
    pq.write_table(
        make_arrow_table([delivery], DELIVERIES), tmp_path / "deliveries.parquet"
    )
    assert run("ingest", tmp_path / "deliveries.parquet") == 0
    assert run("stream", "top-clients", "--files-per-batch", 1, top_clients=1) == 0
    assert values(warehouse.read(LIVE_TOP_IPS), "ip") == ["10.0.0.1", "late"]
    assert run("late-safe") == 0
    assert sum(values(late_safe_metrics(warehouse), "late_count")) == 1


def test_stream_deliveries_aggregates_traffic(run, tmp_path, warehouse):
    delivery = (1, object_key(), at(), line().encode())
    pq.write_to_dataset(make_arrow_table([delivery], DELIVERIES), tmp_path / "landing")
    assert run("stream-deliveries", tmp_path / "landing") == 0
    assert rows(delivered_traffic(warehouse)) == [(at(10), "2xx", 1, 512)]


def test_split_hours_requires_new_output_directory(run, tmp_path):
    assert [run("split-hours", tmp_path / "hours") for _ in range(2)] == [0, 2]
    partition_dirs = (tmp_path / "hours").glob("year=2024/month=01/day=15/*")
    assert sorted(path.name for path in partition_dirs) == [
        "hour=10",
        "hour=11",
        "hour=unknown",
    ]


def test_summaries_process_each_date_once_and_merge_late_lines(run, archive, warehouse):
    assert run("summarise") == 0
    write_log_file(archive, NEXT_DAY, GOLDEN_LINES[:1])
    assert run("summarise") == 0
    summaries_df = summaries.merge_hourly_latency_summaries(warehouse)
    assert summaries_df.count() == 2
    assert rows(daily_latency(summaries_df), "endpoint", "request_count") == [
        ("/a", 7),
        ("/b", 2),
    ]
    clients_df = rolling_clients(warehouse.read(summaries.CLIENT_SKETCHES))
    assert rows(clients_df)[-1] == (NEXT_DAY, "/a", 1, 1, 3)


def test_corrected_date_replaces_its_contribution_to_summaries(
    run, spark, archive, warehouse
):
    def summarise_and_get_counts() -> list[int]:
        assert run("summarise") == 0
        return values(
            daily_latency(warehouse.read(summaries.LATENCY_SUMMARIES)), "request_count"
        )

    write_log_file(archive, NEXT_DAY, ["garbage"])
    assert summarise_and_get_counts() == [2, 6]
    archive.replace(
        make_lines_df(spark, {NEXT_DAY: [GOLDEN_LINES[0], line(time=at(day=NEXT_DAY))]})
    )
    assert summarise_and_get_counts() == summarise_and_get_counts() == [1, 2, 7]
    archive.replace(make_lines_df(spark, {NEXT_DAY: ["garbage"]}))
    assert summarise_and_get_counts() == [2, 6]


def test_measures_and_named_queries_are_printed(run, awkward_dir, capsys):
    assert (
        run(
            "measure", aggregations=[{"name": "sent", "func": "sum", "column": "bytes"}]
        )
        == 0
    )
    assert "1050" in capsys.readouterr().out
    assert run("queries") == run("query", "heaviest_clients", awkward_dir) == 0
    assert (
        "hourly_metrics" in (stdout := capsys.readouterr().out) and "rank_no" in stdout
    )
