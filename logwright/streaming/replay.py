"""Replay stored rows through a streaming job to backfill its tables and test restart recovery."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from logwright import filesystem
from logwright.sinks.warehouse import Warehouse
from logwright.sources.archive import RawArchive
from logwright.workspace import new_temp_path

StreamJob = Callable[..., StreamingQuery]

_MIN_ROWS_PER_FILE = 5_000


def _range_bucket(df: DataFrame, order_col: Column, num_buckets: int) -> Column:
    """Return each row's zero-based index among equal-width buckets of a numeric column."""
    value = order_col.cast("double")
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value == max_value:
        return lit(0)
    normalized = (value - min_value) / (max_value - min_value)
    return least(floor(normalized * num_buckets), lit(num_buckets - 1))


def replay_rows(
    df: DataFrame,
    order_col: Column,
    job: StreamJob,
    warehouse: Warehouse,
    num_batches: int = 3,
) -> str:
    """Replay rows as Parquet batches by ascending ``order_col`` and return the checkpoint path.

    The job is stopped before the last batch and restarted from its checkpoint.
    """
    spark = warehouse.spark
    root = new_temp_path(spark, "replay")
    staging, landing, checkpoint = (
        f"{root}/{name}" for name in ("waiting", "landing", "state")
    )
    bucketed = df.withColumn("instalment", _range_bucket(df, order_col, num_batches))
    # Aim for one file per core in each batch, since the stream parallelizes by file.
    rows_per_file = math.ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    writer = bucketed.write.option(
        "maxRecordsPerFile", max(rows_per_file, _MIN_ROWS_PER_FILE)
    )
    writer.partitionBy("instalment").parquet(staging)
    partitions = sorted(
        filesystem.glob_paths(spark, staging, "instalment=*"), key=lambda p: (len(p), p)
    )

    def publish_partition(partition: str) -> None:
        filesystem.publish(spark, f"{staging}/{partition}", f"{landing}/{partition}")

    stream_df = spark.readStream.schema(df.schema).parquet(f"{landing}/*")
    query = job(stream_df, warehouse, checkpoint)
    try:
        for partition in partitions[:-1]:
            publish_partition(partition)
            query.processAllAvailable()
    finally:
        query.stop()
    if partitions:
        publish_partition(partitions[-1])
        job(stream_df, warehouse, checkpoint, availableNow=True).awaitTermination()
    return checkpoint


def replay_log_files(lines: DataFrame, job: StreamJob, warehouse: Warehouse) -> None:
    """Replay lines as date-partitioned text files, restarting halfway through the date range."""
    spark = warehouse.spark
    root = new_temp_path(spark, "replay")
    archive = RawArchive(spark, f"{root}/archive")
    date_bucket = _range_bucket(lines, unix_date("log_date"), 2)
    for bucket_id in range(2):
        archive.append(lines.filter(date_bucket == bucket_id))
        num_files = len(filesystem.glob_paths(spark, archive.root, "year=*/*/*/part-*"))
        stream_df = archive.stream(files_per_batch=math.ceil(num_files * 2 / 3))
        job(stream_df, warehouse, f"{root}/state", availableNow=True).awaitTermination()
