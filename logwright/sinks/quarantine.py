"""Quarantine rows that violate table constraints, without truncation, so the rest can load."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from logwright.schemas import TableSpec
from logwright.sinks.table import Dates, Snapshot, Table

_VIOLATIONS = "ARRAY<STRUCT<column_name: STRING, problem: STRING>>"


def _constraint_checks(spec: TableSpec) -> list[tuple[str, str, str]]:
    """Return the column, violation type and SQL failure condition for each constraint."""
    checks = []
    for name in spec.data_columns:
        sql_type = spec.columns[name]
        if name not in spec.optional:
            checks.append((name, "missing", f"{name} IS NULL"))
        if varchar := re.fullmatch(r"VARCHAR\((\d+)\)", sql_type):
            too_long = (
                f"octet_length({name}) > {varchar[1]} AND length({name}) > {varchar[1]}"
            )
            checks.append((name, "too_long", f"{name} IS NOT NULL AND {too_long}"))
        if spec.spark_types[name] == "STRING" and not spec.takes_nul:
            checks.append(
                (
                    name,
                    "nul_character",
                    f"{name} IS NOT NULL AND contains({name}, chr(0))",
                )
            )
        if decimal := re.fullmatch(r"DECIMAL(?:\((\d+)(?:, *(\d+))?\))?", sql_type):
            # The cast goes through a string and is slow, so skip it for values well within range.
            bound = 0.9 * 10 ** (int(decimal[1] or 10) - int(decimal[2] or 0))
            overflows = f"abs(DOUBLE({name})) > {bound}D AND try_cast({name} AS {sql_type}) IS NULL"
            checks.append((name, "out_of_range", f"{name} IS NOT NULL AND {overflows}"))
        if sql_type == "TIMESTAMP" and spec.years:
            first, last = spec.years
            span = f"TIMESTAMP '{first:04}-01-01 00:00:00Z' AND TIMESTAMP '{last}-12-31 23:59:59Z'"
            checks.append(
                (name, "out_of_range", f"coalesce({name} NOT BETWEEN {span}, false)")
            )
    return checks


def violates_constraints(spec: TableSpec) -> Column:
    """Return a predicate that is true for rows that violate any table constraint."""
    return expr(
        " OR ".join(f"({condition})" for _, _, condition in _constraint_checks(spec))
    )


def violations(spec: TableSpec) -> Column:
    """Return an array column with the ``column_name`` and ``problem`` of each violation."""
    violation_exprs = ", ".join(
        f"IF({condition}, named_struct('column_name', '{name}', 'problem', '{problem}'), NULL)"
        for name, problem, condition in _constraint_checks(spec)
    )
    return expr(f"array_compact(array({violation_exprs}))")


def get_invalid_rows(spec: TableSpec, batch: DataFrame) -> DataFrame:
    """Return the rows that violate a table constraint, with the quarantine table's columns."""
    invalid_rows = batch.filter(violates_constraints(spec))
    return invalid_rows.select(*spec.data_columns, violations(spec).alias("violations"))


class Quarantine:
    """Stores each target table's invalid rows in a separate, unconstrained table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, spec: TableSpec) -> Table:
        """Return the quarantine table for ``spec``, with its data columns plus ``violations``."""
        types = spec.spark_types
        columns = {
            name: "DOUBLE" if types[name].startswith("DECIMAL") else types[name]
            for name in spec.data_columns
        }
        quarantine_spec = TableSpec(
            spec.name, columns | {"violations": _VIOLATIONS}, folder_per_date=False
        )
        return Table(self.spark, f"{self.root}/{spec.name}", quarantine_spec)

    def stage(self, spec: TableSpec, batch: DataFrame, log_dates: Dates) -> Snapshot:
        """Stage invalid rows that are not already quarantined, so reruns are idempotent."""
        snapshot = self.table(spec).snapshot()
        invalid_rows = get_invalid_rows(spec, batch)
        if not set(snapshot.dates).isdisjoint(log_dates):
            invalid_rows = invalid_rows.exceptAll(snapshot.read(log_dates))
        return snapshot.adding(invalid_rows)
