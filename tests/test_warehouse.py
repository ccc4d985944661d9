"""Tests for validating metrics against column constraints and upserting into the Parquet table."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from logwright.operators.metrics import compute_window_metrics
from logwright.schemas import HOURLY_METRICS, TableSpec
from logwright.sinks.quarantine import violates_constraints
from logwright.workspace import materialize
from tests.samples import GOLDEN_LINES, at, make_requests_df, rows, values


def test_upsert_uses_single_shuffle(spark, warehouse, monkeypatch, capsys):
    warehouse.upsert_metrics(
        compute_window_metrics(make_requests_df(spark, GOLDEN_LINES)), at(1)
    )
    corrected_df = materialize(
        compute_window_metrics(make_requests_df(spark, GOLDEN_LINES[:3]))
    )
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda w, path: w._df.explain() or write(w, path)
    )
    warehouse.stage_metrics(corrected_df, at(2)).commit()
    assert capsys.readouterr().out.count("Exchange") == 1
    stored = rows(warehouse.read(HOURLY_METRICS), "request_count", "loaded_at")
    assert stored == [(1, at(1)), (1, at(1)), (2, at(1)), (3, at(2))]


def test_duplicate_key_check_does_not_shuffle_endpoints(
    spark, warehouse, monkeypatch, capsys
):
    metrics_df = materialize(
        compute_window_metrics(make_requests_df(spark, GOLDEN_LINES))
    )
    collect = type(metrics_df).collect
    monkeypatch.setattr(
        type(metrics_df), "collect", lambda df: df.explain() or collect(df)
    )
    assert warehouse.upsert_metrics(metrics_df, at(1)) == 4
    shuffles = re.findall("Exchange.*", capsys.readouterr().out)
    assert shuffles and not any("endpoint" in shuffle for shuffle in shuffles)


def test_hash_collisions_are_not_treated_as_duplicate_keys(
    spark, warehouse, monkeypatch
):
    metrics_df = materialize(
        compute_window_metrics(make_requests_df(spark, GOLDEN_LINES))
    )
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0).cast("long"))
    with pytest.raises(ValueError, match="^1 keys"):
        warehouse.upsert_metrics(
            metrics_df.union(metrics_df.filter("endpoint = '/b'")), at(1)
        )
    with_nulls_df = metrics_df.withColumn("total_bytes", expr("nullif(total_bytes, 0)"))
    staged = warehouse.stage_metrics(with_nulls_df, at(1))
    staged.commit()
    assert (staged.offered, staged.quarantined) == (4, 1)
    assert values(warehouse.read(HOURLY_METRICS), "request_count") == [1, 2, 4]


def test_decimal_overflow_check_uses_rounded_value(spark):
    valid = [-999.994, -900.0, 0.0, 900.01, 999.994]
    invalid = [-999.995, 999.995, 1e300, float("inf"), float("-inf"), float("nan")]
    rates_df = spark.createDataFrame(
        [(rate,) for rate in valid + invalid], "rate DOUBLE"
    )
    is_invalid = violates_constraints(TableSpec("rates", {"rate": "DECIMAL(5,2)"}))
    assert values(rates_df.filter(~is_invalid), "rate") == valid
    assert rates_df.filter(is_invalid).count() == len(invalid)
