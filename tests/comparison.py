"""Compare Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def _strip_timezones(table: pa.Table) -> pa.Table:
    naive_fields = (
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    return table.cast(pa.schema(naive_fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    ordered = table.sort_by([(field.name, "ascending") for field in sort_fields])
    # Compare temporal values as strings, because Python's datetime only supports years up to 9999.
    columns = (
        c.cast(pa.string()) if pa.types.is_temporal(c.type) else c
        for c in ordered.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, allowing floating-point error from summation order."""
    actual = _strip_timezones(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _strip_timezones(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert actual.num_rows == expected.num_rows
