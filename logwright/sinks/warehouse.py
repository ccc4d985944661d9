"""A sink that stores the result tables as date-partitioned Parquet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from logwright.functions.pruning import window_date
from logwright.schemas import (
    DAILY_METRICS,
    HOURLY_METRICS,
    METRIC_KEY,
    REJECTED_LOGS,
    TOP_IPS,
    UPGRADED_METRICS,
    TableSpec,
)
from logwright.sinks.base import Commit, Sink, ValidatedBatch
from logwright.sinks.table import Snapshot, Table


class Warehouse(Sink):
    """A sink with one folder per table under ``root``. Loads read and write only affected dates."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root}/quarantine")
        self.root = root
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, cached by name."""
        table = Table(self.spark, f"{self.root}/{spec.name}", spec)
        return self._tables.setdefault(spec.name, table)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def metrics_spec(self) -> TableSpec:
        is_upgraded = (
            self.table(HOURLY_METRICS).snapshot().types == UPGRADED_METRICS.spark_types
        )
        return UPGRADED_METRICS if is_upgraded else HOURLY_METRICS

    def create_views(self) -> None:
        for spec in (HOURLY_METRICS, DAILY_METRICS, REJECTED_LOGS, TOP_IPS):
            self.table(spec).snapshot().scan().createOrReplaceTempView(spec.name)

    def adopt(self, spec: TableSpec, history: DataFrame) -> None:
        empty_snapshot = self.table(spec).snapshot(version=0)
        _record_last_id(empty_snapshot.adding(history), empty_snapshot).commit()

    def _merge_metrics(self, batch: ValidatedBatch) -> Commit:
        snapshot = self.table(HOURLY_METRICS).snapshot()
        if not batch.dates:
            return snapshot.commit
        value_columns = [
            name for name in snapshot.types if name not in (*METRIC_KEY, "log_date")
        ]
        incoming_df = batch.rows.withColumn(
            "loaded_at", lit(batch.run_time)
        ).selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in snapshot.types.items()
            ),
            "CAST(unix_date(log_date) AS DOUBLE) AS turn",
        )
        existing_df = snapshot.read(batch.dates).withColumn("turn", lit(float("-inf")))
        # A single shuffle both co-locates rows by key and limits the dates each task writes.
        combined_df = existing_df.union(incoming_df).withColumn("day", window_date())
        partitioned_df = combined_df.repartitionByRange("day", *HOURLY_METRICS.order)
        merged_df = partitioned_df.groupBy("day", *METRIC_KEY).agg(
            *(expr(f"max_by({name}, turn) AS {name}") for name in value_columns),
            expr("min_by(log_date, turn) AS log_date"),
        )
        return snapshot.replacing(merged_df, grouped=True).commit

    def _add_dead_letters(self, batch: ValidatedBatch) -> Commit:
        snapshot = self.table(REJECTED_LOGS).snapshot()
        if not batch.dates:
            return snapshot.commit
        snapshot = snapshot.compacted()
        new_df = batch.rows.join(
            snapshot.read(batch.dates), ["log_date", "raw_line"], "left_anti"
        )
        output_df = _with_ids(new_df, snapshot).withColumn(
            "rejected_at", lit(batch.run_time)
        )
        return _record_last_id(snapshot.adding(output_df), snapshot).commit

    def _replace_ranking(self, batch: ValidatedBatch) -> Commit:
        snapshot = self.table(TOP_IPS).snapshot()
        if not batch.dates:
            return snapshot.commit
        output_df = _with_ids(batch.rows, snapshot).withColumn(
            "loaded_at", lit(batch.run_time)
        )
        return _record_last_id(snapshot.replacing(output_df), snapshot).commit


def _with_ids(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Assign distinct rows unique ids above the last assigned id, leaving few gaps.

    Rows are hashed evenly into buckets, and ids are interleaved across the buckets.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = df.withColumn("lane", expr(f"pmod(xxhash64(*), {num_buckets})"))
    row_index = (
        row_number().over(Window.partitionBy("lane").orderBy(*df.columns)).cast("long")
        - 1
    )
    first_id = snapshot.notes.get("last_id", 0) + 1
    return bucketed_df.withColumn(
        "id", first_id + row_index * num_buckets + col("lane")
    )


def _record_last_id(new_snapshot: Snapshot, base_snapshot: Snapshot) -> Snapshot:
    delta = new_snapshot.since(base_snapshot)
    if "id" not in new_snapshot.types or not delta.parts:
        return new_snapshot
    return new_snapshot.noting(last_id=delta.read().agg(F.max("id")).first()[0])
