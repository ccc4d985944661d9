"""Tests for streaming recovery from mid-batch failures and replayed micro-batches."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logwright.jobs.late_safe import (
    LATENCY_HISTOGRAMS,
    late_safe_metrics,
    load_late_safe,
)
from logwright.operators.clients import top_clients
from logwright.operators.metrics import compute_window_metrics
from logwright.schemas import REJECTED_LOGS
from logwright.settings import Settings
from logwright.sinks import table
from logwright.sinks.table import Snapshot
from logwright.sources import datasets
from logwright.streaming import alerts, batches, files, lifecycle, lines, metrics
from tests.samples import (
    DAY,
    DELIVERIES,
    GOLDEN_LINES,
    NEXT_DAY,
    at,
    line,
    object_key,
    write_log_file,
    make_requests_df,
    rows,
    make_arrow_table,
    values,
)


@pytest.fixture
def checkpoint(tmp_path) -> Path:
    return tmp_path / "checkpoint"


@pytest.fixture
def deliver(archive, warehouse, checkpoint):
    """Return a helper that optionally adds a log file, then runs a job on all available data."""

    def run(job, raw_lines=None, day=DAY, **options) -> None:
        if raw_lines is not None:
            write_log_file(
                archive,
                day,
                raw_lines,
                f"{len(list(Path(archive.root).rglob('*.log')))}.log",
            )
        query = job(
            archive.stream(), warehouse, str(checkpoint), availableNow=True, **options
        )
        query.awaitTermination()

    return run


def delete_last_commit(checkpoint: Path) -> None:
    """Force Spark to replay its last micro-batch, simulating a crash just before the commit."""
    commit_files = list((checkpoint / "commits").iterdir())
    last_batch_id = max(int(path.name) for path in commit_files if path.name.isdigit())
    for path in commit_files:
        if path.name.strip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def test_routing_appends_each_line_exactly_once(
    deliver, warehouse, checkpoint, failing_commit
):
    deliver(lines.start_routing, GOLDEN_LINES)
    with failing_commit(lines.REJECTED_LINES):
        deliver(lines.start_routing, GOLDEN_LINES, NEXT_DAY)
    deliver(lines.start_routing)
    delete_last_commit(checkpoint)
    deliver(lines.start_routing)
    assert (
        values(warehouse.read(lines.REQUESTS), "log_date") == [DAY] * 8 + [NEXT_DAY] * 8
    )
    assert values(warehouse.read(lines.REJECTED_LINES), "raw_line") == sorted(
        GOLDEN_LINES[8:] * 2
    )


def test_dead_letters_are_deduplicated_per_date(deliver, warehouse, checkpoint):
    deliver(lines.start_dead_letters, ["a", "a", line(time="?" * 200)])
    delete_last_commit(checkpoint)
    deliver(lines.start_dead_letters, ["a", "b"])
    deliver(lines.start_dead_letters, ["a"], NEXT_DAY)
    stored = rows(warehouse.read(REJECTED_LOGS), "log_date", "raw_line")
    assert stored == [(DAY, "a"), (DAY, "b"), (NEXT_DAY, "a")]
    assert warehouse.quarantine.table(REJECTED_LOGS).read().count() == 1


def test_quarantine_keeps_duplicates_within_and_across_batches(
    deliver, warehouse, checkpoint
):
    for copies in (2, 1):
        deliver(lines.start_dead_letters, [line(time="?" * 200)] * copies)
        delete_last_commit(checkpoint)
    assert warehouse.quarantine.table(REJECTED_LOGS).read().count() == 3


def test_streaming_metrics_match_batch(
    spark, deliver, warehouse, checkpoint, failing_commit
):
    deliver(metrics.start_hourly_metrics, GOLDEN_LINES[::2])
    with failing_commit(LATENCY_HISTOGRAMS):
        deliver(metrics.start_hourly_metrics, GOLDEN_LINES[1::2], DAY + timedelta(400))
    deliver(metrics.start_hourly_metrics)
    delete_last_commit(checkpoint)
    deliver(metrics.start_hourly_metrics, ["only garbage"])
    expected_df = compute_window_metrics(
        make_requests_df(spark, GOLDEN_LINES), scope=()
    )
    assert rows(late_safe_metrics(warehouse).drop("late_count")) == rows(expected_df)


def test_batch_load_overwrites_streamed_data_for_same_date(spark, deliver, warehouse):
    deliver(metrics.start_hourly_metrics, GOLDEN_LINES)
    load_late_safe(warehouse, make_requests_df(spark, GOLDEN_LINES[:2]), [DAY])
    assert values(late_safe_metrics(warehouse), "request_count") == [2]


def test_top_clients_accumulates_requests_across_batches(
    spark, deliver, warehouse, checkpoint, monkeypatch
):
    monkeypatch.setattr(batches, "READER_GRACE_COMMITS", 0)
    input_batches = [
        [line("a"), line("a"), line("b")],
        [line("b", target="/other")],
        [line("b")],
    ]
    for raw_lines in input_batches:
        deliver(metrics.start_top_clients, raw_lines, settings=Settings(top_clients=1))
        delete_last_commit(checkpoint)
    expected_df = top_clients(make_requests_df(spark, sum(input_batches, [])), limit=1)
    assert rows(expected_df) == [(DAY, "b", 1, 3, 2, 123.0)]
    assert rows(warehouse.read(metrics.LIVE_TOP_IPS)) == rows(expected_df)
    assert warehouse.table(metrics.LIVE_TOP_IPS).superseded_folders() == []


@pytest.mark.parametrize(
    "job",
    [
        lines.start_routing,
        lines.start_dead_letters,
        metrics.start_hourly_metrics,
        metrics.start_top_clients,
    ],
)
def test_small_batches_have_bounded_read_and_write_amplification(
    archive, warehouse, checkpoint, monkeypatch, job
):
    monkeypatch.setattr(table, "MERGE_FAN_IN", 2)
    rows_written, folder_counts = Counter(), []
    original_write = Snapshot._write
    original_selections = Snapshot.selections

    def counting_write(snapshot, df):
        parts = original_write(snapshot, df)
        for folder in set(map(snapshot.table.folder, parts)):
            rows_written[snapshot.table.root] += pq.read_table(
                folder, partitioning=None
            ).num_rows
        return parts

    monkeypatch.setattr(Snapshot, "_write", counting_write)
    monkeypatch.setattr(
        Snapshot,
        "selections",
        lambda s: folder_counts.append(len(s.folders)) or original_selections(s),
    )
    for hour in range(12):
        write_log_file(
            archive,
            DAY,
            [line(f"client-{hour}", at(hour)), f"garbage {hour}"],
            f"{hour}.log",
        )
    stream_df = archive.stream(files_per_batch=1)
    query = job(
        stream_df,
        warehouse,
        str(checkpoint),
        Settings(top_clients=1),
        availableNow=True,
    )
    query.awaitTermination()
    # Rewriting the date every batch would write 78 rows; never compacting would open 11 folders.
    assert 12 <= max(rows_written.values()) <= 3 * 12
    assert max(folder_counts, default=0) <= 5


def test_error_alerts_are_written_once_after_window_closes(
    deliver, warehouse, checkpoint
):
    def make_outage_lines(day, success_count: int) -> list[str]:
        event_time = at(10, 7, day=day)
        return [line(time=event_time, status=500)] * 5 + [
            line(time=event_time)
        ] * success_count

    def get_window_starts() -> list:
        return values(warehouse.read(alerts.ERROR_ALERTS), "window_start")

    later = DAY + timedelta(3)
    clock_skew_line = line(time=at(day=DAY + timedelta(999)))
    deliver(
        alerts.start_error_alerts, [*make_outage_lines(DAY, 0)[:3], clock_skew_line]
    )
    deliver(alerts.start_error_alerts, make_outage_lines(DAY, 20)[3:])
    deliver(alerts.start_error_alerts, make_outage_lines(NEXT_DAY, 21), NEXT_DAY)
    assert get_window_starts() == []
    deliver(alerts.start_error_alerts, make_outage_lines(later, 0), later)
    delete_last_commit(checkpoint)
    deliver(alerts.start_error_alerts)
    assert get_window_starts() == [at(9, 55), at(10, 0), at(10, 5)]
    for _ in range(2):
        alerts.flush_error_alerts(warehouse, str(checkpoint))
        assert get_window_starts()[3:] == [
            at(9, 55, day=later),
            at(10, 0, day=later),
            at(10, 5, day=later),
        ]


def test_alert_is_raised_at_threshold_and_finalized_when_window_closes(
    deliver, warehouse, checkpoint, failing_commit, monkeypatch
):
    def make_lines(statuses: list[int], target: str = "/a", day=DAY) -> list[str]:
        return [
            line(time=at(10, 7, day=day), target=target, status=status)
            for status in statuses
        ]

    def get_history() -> list[tuple]:
        history_df = lifecycle.alert_history(warehouse)
        assert (
            history_df.count() == 3 * history_df.select("endpoint").distinct().count()
        )
        return rows(history_df.drop("window_start").distinct())

    monkeypatch.setattr(lifecycle, "CHUNK_LINES", 4)
    job = lifecycle.start_alert_lifecycle
    later = DAY + timedelta(2)
    deliver(job, make_lines([200] * 21 + [500] * 4))
    assert get_history() == []
    # The error rate is below 20% at the fifth error (5/26) and exactly 20% at the sixth (6/30).
    with failing_commit(lifecycle.WINDOW_COUNTS):
        deliver(job, make_lines([500, 200, 200, 200, 404, 200]))
    deliver(job)
    assert get_history() == [("/a", 4, 30, 6, None, None, None)]
    delete_last_commit(checkpoint)
    deliver(job, make_lines([500] * 6, "/b", later), later)
    assert get_history() == [
        ("/a", 4, 30, 6, 31, 6, "withdrawn"),
        ("/b", 4, 5, 5, None, None, None),
    ]
    for _ in range(2):
        lifecycle.finalize_open_alerts(warehouse)
        assert get_history()[1] == ("/b", 4, 5, 5, 6, 6, "confirmed")


def test_detects_client_burst_across_batches_and_midnight(
    deliver, warehouse, failing_commit
):
    midnight = at(day=NEXT_DAY)

    def make_burst(ip: str, offset_seconds: int, count: int) -> list[str]:
        return [line(ip, midnight + timedelta(seconds=offset_seconds))] * count

    deliver(
        alerts.start_client_bursts,
        make_burst("fast", 29, 10) + make_burst("slow", 30, 10),
    )
    with failing_commit(alerts.CLIENT_SECONDS):
        deliver(
            alerts.start_client_bursts,
            make_burst("fast", -30, 10) + make_burst("slow", -30, 10),
        )
    deliver(alerts.start_client_bursts)
    burst_ts = midnight + timedelta(seconds=29)
    assert rows(warehouse.read(alerts.CLIENT_BURSTS)) == [
        ("fast", NEXT_DAY, burst_ts, burst_ts, 20)
    ]


def test_file_intake_deduplicates_content_across_restarts(
    spark, warehouse, tmp_path, checkpoint, failing_commit
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(*deliveries: tuple) -> None:
        if deliveries:
            filename = f"{deliveries[0][0]}.parquet"
            pq.write_table(
                make_arrow_table(deliveries, DELIVERIES), landing_dir / filename
            )
        stream_df = spark.readStream.schema(datasets.DELIVERIES_SCHEMA).parquet(
            str(landing_dir)
        )
        query = files.start_file_intake(
            stream_df, warehouse, str(checkpoint), availableNow=True
        )
        query.awaitTermination()

    one_line = line().encode()
    two_lines = f"{line()}\n{line()}".encode()
    run(
        (1, object_key(), at(), one_line),
        (2, object_key(), at(), one_line),
        (3, "bad key", at(), two_lines),
    )
    with failing_commit(files.TRAFFIC_COUNTS):
        late_duplicate = (
            4,
            object_key(NEXT_DAY),
            at(day=DAY + timedelta(999)),
            one_line,
        )
        run(late_duplicate, (5, object_key(), at(), two_lines))
    run()
    assert rows(files.delivered_traffic(warehouse)) == [(at(10), "2xx", 3, 1536)]
    assert rows(warehouse.read(files.QUARANTINED_FILES), "file_id", "defect") == [
        (3, "bad_key")
    ]
