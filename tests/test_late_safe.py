from datetime import timedelta

import pytest

from logwright.functions.pruning import prune_to_matching_windows
from logwright.jobs.late_safe import (
    LATENCY_HISTOGRAMS,
    late_safe_metrics,
    load_late_safe,
)
from tests.samples import DAY, GOLDEN_LINES, NEXT_DAY, at, line, make_requests_df, rows

FILES = {
    DAY: GOLDEN_LINES[:4],
    NEXT_DAY: [GOLDEN_LINES[3], GOLDEN_LINES[5], line(target="/late-only")],
}
EXPECTED_MERGED_METRICS = [
    (at(10), "/a", "2xx", 5, 16.67, 52.0, 100.0, 1400, 1),
    (at(10), "/a", "5xx", 1, 16.67, 2000.0, 2000.0, 0, 1),
    (at(10), "/late-only", "2xx", 1, 0.0, 123.0, 123.0, 512, 1),
]


@pytest.mark.parametrize(
    "loads", [[[DAY, NEXT_DAY]], [[DAY], [NEXT_DAY]], [[NEXT_DAY], [DAY], [DAY]]]
)
def test_metrics_are_independent_of_load_order_and_batching(spark, warehouse, loads):
    for dates in loads:
        load_late_safe(warehouse, make_requests_df(spark, FILES), dates)
    assert rows(late_safe_metrics(warehouse)) == EXPECTED_MERGED_METRICS


def test_corrected_date_replaces_previous_lines_after_failed_commit(
    spark, warehouse, failing_commit
):
    load_late_safe(warehouse, make_requests_df(spark, FILES), FILES)
    corrected_df = make_requests_df(spark, {NEXT_DAY: [line(time=at(day=NEXT_DAY))]})
    with failing_commit(LATENCY_HISTOGRAMS):
        load_late_safe(warehouse, corrected_df, [NEXT_DAY])
    load_late_safe(warehouse, corrected_df, [NEXT_DAY])
    assert rows(late_safe_metrics(warehouse)) == [
        (at(10), "/a", "2xx", 4, 0.0, 40.0, 89.5, 1000, 0),
        (at(day=NEXT_DAY), "/api/items", "2xx", 1, 0.0, 123.0, 123.0, 512, 0),
    ]


def test_reload_finds_clock_skewed_rows_without_full_scan(spark, warehouse):
    old_date = DAY - timedelta(100)
    lines_by_date = {
        old_date: [line(time=at(day=old_date))],
        DAY: [line(), line(time=at(day=old_date))],
    }
    for day in lines_by_date:
        load_late_safe(warehouse, make_requests_df(spark, lines_by_date), [day])
    pruned_snapshot = warehouse.table(LATENCY_HISTOGRAMS).snapshot().reached_by([DAY])
    assert rows(pruned_snapshot.read(), "log_date") == [(DAY,), (DAY,)]
    load_late_safe(warehouse, make_requests_df(spark, [line()]), [DAY])
    assert rows(late_safe_metrics(warehouse), "request_count", "late_count") == [
        (1, 0),
        (1, 0),
    ]


def test_window_pruning_keeps_all_matching_hours_and_skips_gaps(spark):
    hours_df = spark.range(-5000, 5000).selectExpr(
        "id", "timestamp_seconds(id * 3600) AS window_start"
    )
    assert rows(
        prune_to_matching_windows(hours_df, hours_df.filter("id IN (-4000, 7, 8, 30)")),
        "id",
    ) == [
        (-4000,),
        (7,),
        (8,),
        (30,),
    ]
    sparse_hours_df = hours_df.filter("id % 3 = 0")
    assert sparse_hours_df.exceptAll(
        prune_to_matching_windows(hours_df, sparse_hours_df)
    ).isEmpty()
    assert prune_to_matching_windows(hours_df, hours_df.limit(0)).isEmpty()
