"""Post-load checks on the result tables: row counts and changes caused by a rerun."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from logwright.schemas import AUDIT_COLUMNS

Tables = dict[str, DataFrame]


def row_counts_by_date(tables: Tables) -> DataFrame:
    """Count rows per table and ``log_date``, and sum ``request_count`` where the column exists."""

    def select_request_counts(name: str, df: DataFrame) -> DataFrame:
        count_expr = (
            "request_count" if "request_count" in df.columns else "BIGINT(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS table_name", "log_date", f"{count_expr} AS requests"
        )

    combined = reduce(
        DataFrame.union, (select_request_counts(*table) for table in tables.items())
    )
    return combined.groupBy("table_name", "log_date").agg(
        expr("count(*) AS row_count"), expr("sum(requests) AS request_total")
    )


def compare_states(before: Tables, after: Tables, rerun_time: datetime) -> DataFrame:
    """Compare two snapshots of each table, ignoring IDs and audit timestamps.

    Returns both row counts, the number of rows found in only one snapshot, and the number of rows
    in ``after`` whose audit timestamp equals ``rerun_time``.
    """

    def compare_table(name: str) -> DataFrame:
        data_cols = [
            column for column in before[name].columns if column not in AUDIT_COLUMNS
        ]
        (timestamp_col,) = (
            column for column in before[name].columns if column.endswith("_at")
        )
        has_rerun_timestamp = col(timestamp_col).eqNullSafe(lit(rerun_time)).cast("int")
        tagged = (
            before[name]
            .selectExpr(*data_cols, "1 AS was", "0 AS now", "0 AS restamped")
            .union(after[name].select(*data_cols, lit(0), lit(1), has_rerun_timestamp))
        )
        counts = (F.sum(column).alias(column) for column in ("was", "now", "restamped"))
        return (
            tagged.groupBy(*data_cols)
            .agg(*counts)
            .selectExpr(
                f"'{name}' AS table_name",
                "coalesce(sum(was), 0) AS rows_first",
                "coalesce(sum(now), 0) AS rows_second",
                "coalesce(sum(abs(was - now)), 0) AS rows_differing",
                "coalesce(sum(restamped), 0) AS rows_restamped",
            )
        )

    return reduce(DataFrame.union, map(compare_table, before))
