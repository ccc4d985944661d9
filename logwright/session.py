"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps statistics for this timestamp type, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, opening files, listing files and launching small tasks are all cheap.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("logwright")
    spark = builder.config(map=DEFAULTS | (settings or {})).getOrCreate()
    if is_local(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
        }
        for name, value in (LOCAL_DEFAULTS | shuffle_conf).items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(
    spark: SparkSession, setting: str, value: str | int | None
) -> Iterator[None]:
    """Temporarily override a session setting. A value of ``None`` leaves it unchanged."""
    previous_value = spark.conf.get(setting, None)
    if value is not None:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)
