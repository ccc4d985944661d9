"""The command line. Exit status 1 means that a job halted or stopped, and 2 that it was misused."""

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logwright import filesystem
from logwright.formats import BUILT_IN_FORMATS
from logwright.jobs import intake, load, reprocess, retention, summaries
from logwright.jobs.adhoc import query_archive
from logwright.jobs.catch_up import catch_up
from logwright.jobs.late_safe import late_safe_metrics, load_late_safe
from logwright.jobs.upgrade import upgrade_metrics
from logwright.operators.configured import configured_metrics
from logwright.operators.parsing import parse_requests
from logwright.plans.catalogue import QUERIES
from logwright.session import build_session
from logwright.settings import Settings
from logwright.sinks.database import Database
from logwright.sinks.publication import publish_all
from logwright.sinks.warehouse import Warehouse
from logwright.sources.archive import MissingDatesError, RawArchive, date_range
from logwright.sources.datasets import DELIVERIES_SCHEMA
from logwright.streaming import alerts, files, lifecycle, lines, metrics
from logwright.streaming.replay import StreamJob

log = logging.getLogger(__name__)

JOB_FAILURES = (
    load.LoadHalted,
    load.LoadStopped,
    retention.IncompleteCopy,
    MissingDatesError,
)

STREAMS = {
    "routing": lines.start_routing,
    "dead-letters": lines.start_dead_letters,
    "hourly-metrics": metrics.start_hourly_metrics,
    "top-clients": metrics.start_top_clients,
    "error-alerts": alerts.start_error_alerts,
    "prompt-alerts": lifecycle.start_alert_lifecycle,
    "client-bursts": alerts.start_client_bursts,
}


class Commands:
    """One public method per command. Spark starts only when a command first needs it."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.settings = (
            Settings.from_file(options.settings) if options.settings else Settings()
        )

    def __call__(self) -> None:
        """Run the chosen command, and publish the Parquet tables if it may have changed them."""
        try:
            self.options.command(self)
        finally:
            sink = vars(self).get("_sink")
            if isinstance(sink, Warehouse) and filesystem.exists(
                self._spark, sink.root
            ):
                self.publish()

    def daily(self) -> None:
        """Load one date into the three result tables; by default yesterday in UTC."""
        load.daily_run(self._archive, self._sink, self.options.date, self.settings)

    def backfill(self) -> None:
        """Load a range of dates in one run. SIGTERM stops it before its next commit."""
        stop = threading.Event()
        usual_handler = signal.signal(signal.SIGTERM, lambda *_: stop.set())
        try:
            span = self.options.first, self.options.last
            report = load.backfill(
                self._archive,
                self._sink,
                *span,
                self.settings,
                should_stop=lambda _: stop.is_set(),
            )
        finally:
            signal.signal(signal.SIGTERM, usual_handler)
        report.raise_if_halted()

    def catch_up(self) -> None:
        """Load the dates whose files are new, late or corrected since this command last ran."""
        state = f"{self._warehouse.root}/_catch_up"
        catch_up(self._archive, self._sink, state, self.settings).raise_if_halted()

    def load_archives(self) -> None:
        """Load a range of dates from all configured archives into one set of tables."""
        for name in ("archive", "archives"):
            self._required(name)
        sources = load.configured_sources(self._spark, self.settings)
        archived = [day for archive, _ in sources for day in archive.dates()]
        first = self.options.first or min(archived, default=self.options.last)
        last = self.options.last or max(archived, default=first)
        dates = date_range(first, last) if first else []
        load.load_sources(sources, self._sink, dates, self.settings).raise_if_halted()

    def publish(self) -> None:
        """Publish the Parquet tables for dashboards. Commands that change them do so themselves."""
        publish_all(self._warehouse, self.settings.catalog_schema)

    def rehearse(self) -> None:
        """Report what a load of some dates would count, without writing any table."""
        report = load.rehearse(self._archive.read(self._dates), self.settings)
        self._deliver(report.to_frame(self._spark))

    def correct(self) -> None:
        """Replace dates by the corrected files in another folder, and load them again."""
        delivered = RawArchive(
            self._spark, self.options.folder, layout=self.settings.layout
        )
        corrected = delivered.read(numbered=True)
        report = reprocess.reprocess_corrections(
            corrected, self._archive, self._sink, self.settings
        )
        report.raise_if_halted()

    def reprocess(self) -> None:
        """Load again the dates that the configured format reads better than an earlier one."""
        earlier = BUILT_IN_FORMATS[self.options.earlier_format]
        reprocess.reprocess_format_change(
            self._archive, self._sink, self._dates, earlier, self.settings
        )

    def late_safe(self) -> None:
        """Load dates into the metrics table in which late lines add to their window."""
        load_late_safe(self._warehouse, self._requests(), self._dates)

    def summarise(self) -> None:
        """Store the latency and client sketches of some dates, which outlive the raw logs."""
        summaries.store_latency_summaries(
            self._warehouse, self._requests(), self._dates
        )
        summaries.store_client_sketches(self._warehouse, self._requests(), self._dates)

    def measure(self) -> None:
        """Compute the configured aggregations per date, window and endpoint."""
        self._deliver(configured_metrics(self._requests(), self.settings.aggregations))

    def ingest(self) -> None:
        """Check a Parquet table of delivered files, and file the sound ones in the archive."""
        deliveries = self._spark.read.schema(DELIVERIES_SCHEMA).parquet(
            self.options.folder
        )
        ledger = intake.ingest(
            deliveries, self._archive, self._warehouse, self.settings.log_format
        )
        ledger.groupBy("outcome").count().show()

    def retain(self) -> None:
        """Apply the retention periods, and print the files and folders that may now be deleted."""
        terms = self.options.today or datetime.now(UTC).date(), self.settings.retention
        superseded = retention.purge_dead_letters(self._sink, *terms)
        superseded += retention.roll_up_metrics(self._sink, *terms)
        if self.settings.cold_archive:
            cold = RawArchive(
                self._spark, self.settings.cold_archive, "gzip", self.settings.layout
            )
            superseded += retention.retire_raw_logs(self._archive, cold, *terms)
        print(*superseded, sep="\n")

    def upgrade(self) -> None:
        """Add a thin-sample flag, a byte rate and p99 latency to the stored metrics."""
        upgrade_metrics(self._sink, self._requests(), self.settings.window_size_hours)

    def sql(self) -> None:
        """Run SQL on the archive's requests and rejected_lines, and on the stored tables."""
        if self.settings.warehouse or self.settings.database:
            (self._sink if self.settings.database else self._warehouse).create_views()
            late_safe_metrics(self._warehouse).createOrReplaceTempView(
                "late_safe_metrics"
            )
            lifecycle.alert_history(self._warehouse).createOrReplaceTempView(
                "prompt_alerts"
            )
        statement = self.options.statement
        if self.settings.archive:
            self._deliver(
                query_archive(self._archive, statement, self.settings, self._live_dates)
            )
        else:
            self._deliver(self._spark.sql(statement))

    def split_hours(self) -> None:
        """Copy the lines of some dates into a new folder, laid out by their own UTC hour."""
        archived = self._archive.read(self._live_dates)
        reprocess.write_hourly_partitions(
            archived, self.options.folder, self.settings.log_format
        )

    def stream(self) -> None:
        """Run a streaming job on the files that arrive in the archive."""
        name = self.options.job
        starts = filesystem.CommitLog(self._spark, f"{self._checkpoint(name)}-start")
        if not starts.version():
            starts.write(1, {"archive_version": self._archive.version()})
        version = starts.read(1)["archive_version"]
        if version != self._archive.version():
            log.warning(
                "stream %s does not follow corrections made after its first start", name
            )
        arriving = self._archive.stream(self.options.files_per_batch, version)
        self._follow(name, STREAMS[name], arriving)

    def close_alerts(self) -> None:
        """After the alert streams have ended for good, judge the windows that they left open."""
        alerts.flush_error_alerts(self._warehouse, self._checkpoint("error-alerts"))
        lifecycle.finalize_open_alerts(self._warehouse)

    def stream_deliveries(self) -> None:
        """Count the traffic in a growing Parquet table of deliveries, each content once."""
        arriving = self._spark.readStream.schema(DELIVERIES_SCHEMA).parquet(
            self.options.folder
        )
        self._follow("deliveries", files.start_file_intake, arriving)

    def query(self) -> None:
        """Run a named query on a folder of Parquet data sets."""
        self._deliver(QUERIES[self.options.name](self._spark, self.options.folder))

    def queries(self) -> None:
        """List the named queries."""
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session(self.settings.spark)

    @cached_property
    def _archive(self) -> RawArchive:
        root = self._required("archive")
        return RawArchive(self._spark, root, layout=self.settings.layout)

    @cached_property
    def _warehouse(self) -> Warehouse:
        root = self._required("warehouse")
        return Warehouse(self._spark, root)

    @cached_property
    def _sink(self) -> Warehouse | Database:
        if self.settings.database is None:
            return self._warehouse
        database = Database(
            self._spark, self.settings.database, self._warehouse.quarantine.root
        )
        database.create_tables()
        return database

    @cached_property
    def _dates(self) -> list[date]:
        """The chosen dates whose lines are all in the archive, and none in the cold one."""
        retired = {day for day, past in self._archive.history().items() if past.retired}
        for day in retired.intersection(self._live_dates):
            log.warning("skipping %s: all but its late files are retired", day)
        return [day for day in self._live_dates if day not in retired]

    @cached_property
    def _live_dates(self) -> list[date]:
        first = self.options.first or date.min
        last = self.options.last or date.max
        return [day for day in self._archive.dates() if first <= day <= last]

    def _required(self, name: str) -> str:
        if not (value := getattr(self.settings, name)):
            raise ValueError(
                f"this command needs {name!r} in the file given with --settings"
            )
        return value

    def _requests(self) -> DataFrame:
        archived = self._archive.read(self._dates)
        return parse_requests(
            archived, self.settings.log_format, self.settings.window_size_hours
        )

    def _checkpoint(self, stream: str) -> str:
        return f"{self._warehouse.root}/_streams/{stream}"

    def _follow(self, name: str, job: StreamJob, arriving: DataFrame) -> None:
        every = self.options.every
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = self._checkpoint(name)
        job(
            arriving, self._warehouse, checkpoint, self.settings, **trigger
        ).awaitTermination()

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    span, result, folder, pace = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    span.add_argument("--first", **day, help="default: the archive's first date")
    span.add_argument("--last", **day, help="default: the archive's last date")
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    folder.add_argument("folder")
    pace.add_argument(
        "--every", help="such as '1 minute'; default: catch up, then stop"
    )

    parser = argparse.ArgumentParser(
        prog="logwright", description="Access-log analytics on Spark."
    )
    parser.add_argument("--settings", help="a TOML, JSON or YAML settings file")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(name, parents=parents, help=text, description=text)
        added.set_defaults(command=command)
        return added

    add(Commands.daily).add_argument("--date", **day)
    add(Commands.backfill, span)
    add(Commands.catch_up)
    add(Commands.load_archives, span)
    add(Commands.publish)
    add(Commands.rehearse, span, result)
    add(Commands.correct, folder)
    earlier = {
        "choices": BUILT_IN_FORMATS,
        "default": "timed",
        "help": "the format of the earlier loads",
    }
    add(Commands.reprocess, span).add_argument("--earlier-format", **earlier)
    add(Commands.late_safe, span)
    add(Commands.summarise, span)
    add(Commands.measure, span, result)
    add(Commands.ingest, folder)
    add(Commands.retain).add_argument("--today", **day)
    add(Commands.upgrade, span)
    add(Commands.sql, span, result).add_argument("statement")
    add(Commands.split_hours, span, folder)
    add(Commands.stream_deliveries, folder, pace)
    stream = add(Commands.stream, pace)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int)
    add(Commands.close_alerts)
    query = add(Commands.query, result)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder")
    add(Commands.queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logwright").setLevel(logging.INFO)
    try:
        Commands(options)()
    except JOB_FAILURES as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        # Spark appends the whole query plan to its message.
        log.error("%s", str(error).strip().partition("\n")[0])
        return 2
    return 0
