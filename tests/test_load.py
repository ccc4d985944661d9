"""End-to-end load tests. Tests using ``sink`` run against both Parquet tables and a database."""

import json
from dataclasses import replace
from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import expr

from logwright.formats import LOOSE, TIMED
from logwright.jobs.catch_up import catch_up
from logwright.jobs.reprocess import reprocess_corrections
from logwright.operators.clients import top_clients
from logwright.operators.metrics import compute_window_metrics
from logwright.operators.parsing import dead_letters_of, parse_lines
from logwright.schemas import HOURLY_METRICS, REJECTED_LOGS, TOP_IPS
from tests.samples import (
    GOLDEN_LINES,
    NEXT_DAY,
    at,
    make_lines_df,
    make_requests_df,
    rows,
    values,
)

TABLES = (HOURLY_METRICS, REJECTED_LOGS, TOP_IPS)
FIRST_RUN = at(2, day=NEXT_DAY)
SECOND_RUN = at(3, day=NEXT_DAY)


@pytest.fixture(params=["warehouse", "database"])
def sink(request):
    return request.getfixturevalue(request.param)


def read_tables(sink) -> list[list[tuple]]:
    return [rows(sink.read(spec), *spec.data_columns) for spec in TABLES]


def test_upsert_rejects_duplicate_keys_and_quarantines_rows_with_missing_values(
    spark, warehouse
):
    metrics_df = compute_window_metrics(make_requests_df(spark, GOLDEN_LINES))
    with pytest.raises(ValueError, match="more than once"):
        warehouse.upsert_metrics(metrics_df.union(metrics_df), FIRST_RUN)
    assert warehouse.read(HOURLY_METRICS).isEmpty()
    incomplete_df = metrics_df.withColumn("total_bytes", expr("nullif(total_bytes, 0)"))
    assert warehouse.upsert_metrics(incomplete_df, FIRST_RUN) == 4
    assert warehouse.read(HOURLY_METRICS).count() == 3
    quarantined_df = warehouse.quarantine.table(HOURLY_METRICS).read()
    assert rows(quarantined_df, "inline(violations)") == [("total_bytes", "missing")]


def test_ids_scale_with_row_count_not_partition_count(spark, warehouse):
    for batch in range(3):
        lines_df = make_lines_df(
            spark, [f"garbage {batch} {number}" for number in range(1000)]
        )
        warehouse.insert_dead_letters(
            dead_letters_of(parse_lines(lines_df.repartition(6))), FIRST_RUN
        )
    ids = set(values(warehouse.read(REJECTED_LOGS), "id"))
    assert len(ids) == 3000 and max(ids) < 4000
