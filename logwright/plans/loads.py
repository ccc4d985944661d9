"""Load plans for the three result tables: single-table loads, full runs, reruns and recovery."""

import logging
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from logwright.formats import LOOSE, TIMED, TIMED_OR_EXTENDED
from logwright.jobs import intake, load, reprocess
from logwright.jobs.catch_up import catch_up
from logwright.jobs.reports import report_table
from logwright.operators.clients import top_clients
from logwright.operators.dashboards import decimals_to_doubles
from logwright.operators.metrics import compute_window_metrics
from logwright.operators.parsing import parse_lines
from logwright.operators.table_checks import compare_states, row_counts_by_date
from logwright.plans import inputs
from logwright.plans.inputs import RESULT_TABLES, RUN_TIME
from logwright.schemas import HOURLY_METRICS, REJECTED_LOGS, TOP_IPS
from logwright.settings import ArchiveSettings, Settings
from logwright.sinks import publication
from logwright.sinks.database import Database, in_memory_database
from logwright.sinks.warehouse import Warehouse
from logwright.sources.archive import RawArchive, date_range
from logwright.sources.datasets import read_dataset
from logwright.sources.layout import Layout
from logwright.workspace import (
    materialize,
    new_temp_path,
    run_concurrently,
    write_and_read,
)

log = logging.getLogger(__name__)

NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)

# Archive settings for each log line dataset.
ARCHIVES = {
    "access_lines": ArchiveSettings("raw-logs"),
    "mixed_lines": ArchiveSettings("edge/logs", Layout("{day}-{month}-{year}"), LOOSE),
}


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metrics for all access lines and return the metrics table."""
    warehouse = inputs.new_warehouse(spark, data_dir, HOURLY_METRICS)
    warehouse.upsert_metrics(
        compute_window_metrics(inputs.requests(spark, data_dir)), RUN_TIME
    )
    return decimals_to_doubles(warehouse.read(HOURLY_METRICS))


def insert_new_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dead letters for dates with at least one valid line and return the table."""
    warehouse = inputs.new_warehouse(spark, data_dir, REJECTED_LOGS)
    load.load_dead_letters(
        read_dataset(spark, data_dir, "access_lines"), warehouse, RUN_TIME
    )
    return warehouse.read(REJECTED_LOGS)


def replace_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the top IP rankings for the dates in the access lines and return the table."""
    warehouse = inputs.new_warehouse(spark, data_dir, TOP_IPS)
    warehouse.replace_ranking(
        top_clients(inputs.requests(spark, data_dir, times=False)), RUN_TIME
    )
    return decimals_to_doubles(warehouse.read(TOP_IPS).drop("loaded_at"))


def quarantine_unstorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the results for all dates and return each quarantined row's constraint violations."""
    warehouse = inputs.new_warehouse(spark, data_dir)
    with load.results_of(
        parse_lines(read_dataset(spark, data_dir, "access_lines"))
    ) as results:
        load.store(results, warehouse, RUN_TIME)
    null_window_exprs = ("CAST(NULL AS TIMESTAMP)", "CAST(NULL AS STRING)")
    table_id_exprs = (
        ("endpoint AS subject", "window_start", "status_category"),
        ("rejection_reason", *null_window_exprs),
        ("ip", *null_window_exprs),
    )
    violation_dfs = (
        warehouse.quarantine.table(spec)
        .read()
        .selectExpr(
            f"'{spec.name}' AS table_name", "log_date", *id_exprs, "inline(violations)"
        )
        for spec, id_exprs in zip(RESULT_TABLES, table_id_exprs)
    )
    return reduce(DataFrame.union, violation_dfs)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2024, 3, 1, 2, tzinfo=UTC),
) -> DataFrame:
    """Run the nightly load for the day before ``started_at`` and return the metrics table."""
    archive, warehouse = inputs.archive_and_history(spark, data_dir)
    load.daily_run(archive, warehouse, run_time=started_at)
    return decimals_to_doubles(warehouse.read(HOURLY_METRICS))


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole archive and return row counts per table and date."""
    archive, warehouse = inputs.archive_and_history(spark, data_dir)
    load.backfill(archive, warehouse, run_time=RUN_TIME)
    return row_counts_by_date(_tables(warehouse))


def run_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates in the archive's range a backfill loads, and why it skips the others."""
    archive, warehouse = _fresh_start(spark, data_dir)
    report = load.backfill(archive, warehouse, run_time=RUN_TIME)
    return report.to_frame(spark).select(
        "log_date", "lines_ingested", "lines_parsed", "outcome"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run summary counts for each loadable date. The run ID and duration are logged."""
    report = load.rehearse(read_dataset(spark, data_dir, "access_lines"))
    passed_df = report.to_frame(spark).filter(col("outcome") == load.LOADED)
    return passed_df.drop("outcome", "run_id", "duration_seconds")


def rerun_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a backfill a day later and diff each table. Only load timestamps should change."""
    archive, warehouse = _fresh_start(spark, data_dir)
    load.backfill(archive, warehouse, run_time=RUN_TIME)
    first_snapshot = _tables(warehouse)
    load.backfill(archive, warehouse, run_time=NEXT_RUN_TIME)
    return compare_states(first_snapshot, _tables(warehouse), NEXT_RUN_TIME)


def rerun_corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite archived dates with corrected files, reload them and return the metrics table."""
    archive, warehouse = _fresh_start(spark, data_dir)
    load.backfill(archive, warehouse, run_time=RUN_TIME)
    corrected_df = read_dataset(spark, data_dir, "resent_lines")
    reprocess.reprocess_corrections(
        corrected_df, archive, warehouse, run_time=NEXT_RUN_TIME
    )
    metrics_df = decimals_to_doubles(warehouse.read(HOURLY_METRICS))
    is_refreshed = col("loaded_at") == lit(NEXT_RUN_TIME)
    return metrics_df.withColumn("refreshed", is_refreshed).drop("loaded_at")


def resume_after_stop(
    spark: SparkSession, data_dir: str, stopped_from: date = date(2024, 3, 10)
) -> DataFrame:
    """Count rows per table and date when a load stops after writing metrics, and after a retry."""
    archive, warehouse = _fresh_start(spark, data_dir)
    earlier_dates = [day for day in archive.dates() if day < stopped_from]
    later_dates = [day for day in archive.dates() if day >= stopped_from]
    load.load_dates(archive, warehouse, earlier_dates, run_time=RUN_TIME)

    def stop_after_metrics(next_table: str) -> bool:
        return next_table != HOURLY_METRICS.name

    try:
        load.load_dates(archive, warehouse, later_dates, should_stop=stop_after_metrics)
    except load.LoadStopped as exc:
        log.error("the load failed, as rehearsed: %s", exc)
    counts_at_stop_df = row_counts_by_date(_tables(warehouse))

    reopened_warehouse = Warehouse(spark, warehouse.root)
    load.load_dates(RawArchive(spark, archive.root), reopened_warehouse, later_dates)
    join_keys = ["table_name", "log_date"]
    return (
        row_counts_by_date(_tables(reopened_warehouse))
        .join(
            counts_at_stop_df.selectExpr(*join_keys, "row_count AS stopped"),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys,
            "coalesce(stopped, 0) AS rows_at_stop",
            "row_count AS rows_final",
            "request_total",
        )
    )


def reprocess_format_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload with referrer and user agent accepted, and compare valid line counts per date."""
    archive, warehouse = _fresh_start(spark, data_dir)
    backfill_report = load.backfill(archive, warehouse, run_time=RUN_TIME)
    updated_settings = Settings(log_format=TIMED_OR_EXTENDED)
    comparisons, rerun_report = reprocess.reprocess_format_change(
        archive, warehouse, archive.dates(), TIMED, updated_settings, NEXT_RUN_TIME
    )
    latest_reports = {
        day.log_date: day for day in backfill_report.days + rerun_report.days
    }
    counts_df = report_table(spark, load.DayReport, [*latest_reports.values()])
    return (
        report_table(spark, reprocess.FormatComparison, comparisons)
        .withColumn("reprocessed", expr("valid_after > valid_before"))
        .join(counts_df.select("log_date", "metric_rows"), "log_date")
    )


def relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an in-memory database, rerun the last loaded date and return the metrics table."""
    archive = inputs.new_archive(spark, data_dir)
    with in_memory_database(spark) as settings:
        database = Database(spark, settings, new_temp_path(spark, "quarantine"))
        database.create_tables()
        report = load.backfill(archive, database, run_time=RUN_TIME)
        load.load_dates(
            archive, database, report.loaded_dates[-1:], run_time=NEXT_RUN_TIME
        )
        metrics_df = decimals_to_doubles(
            database.read(HOURLY_METRICS).drop("loaded_at")
        )
        return write_and_read(metrics_df, new_temp_path(spark, "database-export"))


def catch_up_run(
    spark: SparkSession,
    data_dir: str,
    late_from: datetime = datetime(2024, 3, 21, tzinfo=UTC),
) -> DataFrame:
    """Report three catch-up runs by date. Corrections and late files arrive after the first run."""
    archive, warehouse = _fresh_start(spark, data_dir)
    deliveries_df = read_dataset(spark, data_dir, "log_files")
    outcomes_df = intake.assign_outcomes(
        materialize(intake.inspect_files(deliveries_df))
    )
    valid_files_df = materialize(outcomes_df.filter(col("outcome") == intake.ARCHIVED))
    is_late = col("delivered_at") >= lit(late_from)

    def run_catch_up(run_number: int) -> DataFrame:
        report = catch_up(
            archive, warehouse, f"{warehouse.root}/_catch_up", run_time=RUN_TIME
        )
        counts_df = row_counts_by_date(
            {HOURLY_METRICS.name: warehouse.read(HOURLY_METRICS)}
        )
        return (
            report.to_frame(spark)
            .join(counts_df, "log_date", "left")
            .selectExpr(
                f"{run_number} AS run_no",
                "log_date",
                "lines_ingested",
                "lines_parsed",
                "outcome",
                "coalesce(row_count, 0) AS metric_rows",
                "coalesce(request_total, 0) AS request_total",
            )
        )

    archive.append(intake.extract_lines(valid_files_df.filter(~is_late), deliveries_df))
    first_run_df = run_catch_up(1)
    archive.replace(read_dataset(spark, data_dir, "resent_lines"))
    archive.append(intake.extract_lines(valid_files_df.filter(is_late), deliveries_df))
    return first_run_df.union(run_catch_up(2)).union(run_catch_up(3))


def multi_archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two archives with different layouts and formats in one run and return the metrics."""
    settings = Settings(
        archive=new_temp_path(spark, "bucket"), archives=tuple(ARCHIVES.values())
    )
    sources = load.configured_sources(spark, settings)
    warehouse = inputs.new_warehouse(spark, data_dir)
    for name, (archive, _) in zip(ARCHIVES, sources):
        inputs.populate_archive(archive, read_dataset(spark, data_dir, name))
    if dates := [day for archive, _ in sources for day in archive.dates()]:
        load.load_sources(
            sources, warehouse, date_range(min(dates), max(dates)), settings, RUN_TIME
        )
    return decimals_to_doubles(warehouse.read(HOURLY_METRICS).drop("loaded_at"))


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published rows per table and date, read via plain SQL, after a load and a rerun."""
    archive, warehouse = _fresh_start(spark, data_dir)

    def read_published_table(location: str) -> DataFrame:
        latest_query_df = spark.sql(
            f"SELECT max_by(sql, edition) FROM json.`{location}/*.json`"
        )
        return spark.sql(latest_query_df.first()[0])

    def publish_and_count(edition: int) -> DataFrame:
        publication.publish_all(warehouse)
        locations = {
            spec.name: publication.location(warehouse, spec) for spec in RESULT_TABLES
        }
        tables = {
            name: read_published_table(location) for name, location in locations.items()
        }
        return row_counts_by_date(tables).select(lit(edition).alias("edition"), "*")

    load.backfill(archive, warehouse, run_time=RUN_TIME)
    first_counts_df = publish_and_count(1)
    corrected_df = read_dataset(spark, data_dir, "resent_lines")
    reprocess.reprocess_corrections(
        corrected_df, archive, warehouse, run_time=NEXT_RUN_TIME
    )
    return first_counts_df.union(publish_and_count(2))


def _fresh_start(spark: SparkSession, data_dir: str) -> tuple[RawArchive, Warehouse]:
    return inputs.new_archive(spark, data_dir), inputs.new_warehouse(spark, data_dir)


def _tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a snapshot of the three result tables, unaffected by later commits."""
    dfs = run_concurrently(
        warehouse.spark, *(warehouse.table(spec).read for spec in RESULT_TABLES)
    )
    return {spec.name: df for spec, df in zip(RESULT_TABLES, dfs)}
